"""Phrases against a brute-force count over plain Python lists."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from isotherm.llm import collocations


def plainly(rows, longest, least, best=2000):
    f, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            f.update((lang, tuple(words[i:i + n])) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    candidates = {key: a for key, a in f.items() if len(key[1]) > 1 and a >= least}
    covered = {(lang, words[i:i + n]) for (lang, words), a in candidates.items() for n in range(2, len(words)) for i in range(len(words) - n + 1)
               if 100 * a >= 50 * f[lang, words[i:i + n]]}
    found = defaultdict(list)
    for (lang, words), a in candidates.items():
        if (lang, words) not in covered:
            parts = [(f[lang, words[:k]], f[lang, words[k:]]) for k in range(1, len(words))]
            score, k = min((1_000_000 * a * a // (left * right), k) for k, (left, right) in enumerate(parts))
            found[lang].append((-score, -a, " ".join(words).encode(), *parts[k]))
    return {(lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
            for lang, phrases in found.items() for rank, (score, a, phrase, left, right) in enumerate(sorted(phrases)[:best], start=1)}


def made_texts():
    """Made-up texts of few words, with odd characters, repeats and a very long one."""
    rng = random.Random(5)
    words = ["The", "the", "a", "é", "a\x01", "zu", "ĳ", "😀", "New", "york", "b", "c"]
    ends = [" ", " ", " ", " ", "\t ", ". ", ",", "\r\n", "! "]
    rows = [(rng.choice(["en", "de", None, "und"]), "".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randint(0, 40)))) for _ in range(150)]
    return [*rows, ("en", None), (None, ""), ("en", " \t\n"), rows[0], ("en", "a a a a " * 3000), ("xx", "only here")]


@pytest.mark.parametrize("longest,least,best", [(3, 5, 2000), (4, 3, 20), (2, 5, 7)])
def test_phrases_match_brute_force(spark, longest, least, best):
    rows = made_texts()
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "lang string, text string, phrase string, length int").repartition(4)
    found = collocations.find_collocations(docs, longest, least, best=best)
    assert {tuple(row) for row in found.collect()} == plainly(rows, longest, least, best)


def test_parts_are_known_across_partitions(spark):
    texts = ["hot " + word for word in "abcdefghijklmnopqrstuvwxyz"] * 3
    docs = spark.createDataFrame([("en", text) for text in texts], "lang string, text string")
    found = collocations.find_collocations(docs, 3, 3).collect()
    assert len(found) == 26 and {(row.l, row.r) for row in found} == {(78, 3)}


def test_scores_stay_exact_beyond_64_bits(spark):
    times, left, right = 3_000_000_019, 9_000_000_011, 4_000_000_007
    score = spark.range(1).select(collocations._score(F.lit(times), F.lit(left), F.lit(right))).first()[0]
    assert score == 1_000_000 * times * times // (left * right)


def test_an_empty_table_gives_no_phrases(spark):
    assert collocations.find_collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_phrases_of_the_sample_tables(spark, data_root, sample):
    folder = f"{data_root}/{sample}"
    rows = [tuple(row) for row in spark.read.parquet(f"{folder}/documents.parquet").select("lang", "text").collect()]
    assert {tuple(row) for row in collocations.collocations(spark, folder).collect()} == plainly(rows, 3, 10)
