"""Spelling variants against comparing all words with each other."""

from __future__ import annotations

import random
import re
from collections import Counter
from zlib import crc32

import pytest

from isotherm.llm import spelling


def edits(word, letters):
    """All strings that one edit makes of a word."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + c + b for a, b in cuts for c in letters}) - {word}


def plainly(counts, ratio=5):
    letters, found = sorted(set("".join(counts))), {}
    for word, n in counts.items():
        near = sorted((-counts[other], other) for other in edits(word, letters) if other in counts)
        form = near[0][1] if near and -near[0][0] >= ratio * n else None
        found[word] = (form, n, len(near), counts[form] if form else None)

    def root(word):
        return root(found[word][0]) if found[word][0] else word

    return {(word, form, root(word), *rest) for word, (form, *rest) in found.items()}


@pytest.mark.parametrize("seed,alphabet,longest", [(1, "ab", 7), (2, "aé😀", 5), (3, "abcdefgh", 6)])
def test_forms_match_brute_force(spark, seed, alphabet, longest):
    rng = random.Random(seed)
    counts = {"".join(rng.choices(alphabet, k=rng.randint(1, longest))): int(5 ** rng.uniform(0, 6)) for _ in range(300)}
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    assert {tuple(row) for row in spelling.group_spellings(words).collect()} == plainly(counts)


def test_very_long_words_and_an_empty_table(spark):
    long = "ab" * 4_000
    counts = {long: 100, long[:5_000] + "x" + long[5_000:]: 5, "x" + long: 1, long + "yy": 1, "b" + long[1:]: 1}
    found = spelling.group_spellings(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert {(row.n, row.n_near, row.root == long) for row in found.collect()} == {(100, 3, True), (5, 0 + 1, True), (1, 1, True), (1, 0, False)}
    assert spelling.group_spellings(spark.createDataFrame([], "word string, n long")).collect() == []


def words_plainly(rows, least_letters=6, least=5):
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = crc32(f"{doc_id}:{run}".encode())
            counts[run if h % 199 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    return {word: n for word, n in counts.items() if len(word) >= least_letters and n >= least}


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_forms_of_the_sample_tables(spark, data_root, sample):
    folder = f"{data_root}/{sample}"
    rows = [tuple(row) for row in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    assert {tuple(row) for row in spelling.spelling_variants(spark, folder).collect()} == plainly(words_plainly(rows))
