"""Scoring, rules, deduplication and mixing against brute-force versions on small tables."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from isotherm.llm import boilerplate, fingerprints, language_model, line_rules, mixing, quality, vectors
from isotherm.llm.backoff_automaton import KEPT
from isotherm.llm.components import components

DOCS = "doc_id long, text string, source string, line string, count int, document string"


def table(spark, texts, sources=None):
    """Documents with columns whose names the operators use themselves."""
    rows = [(i, text, (sources or ["a", "b", None])[i % len(sources or "abc")], "x", 1, "y") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def sentences(count, seed=1):
    """Made-up texts, with null, empty, blank, repeated and very long ones."""
    rng = random.Random(seed)
    words = [a + b for a in ("ba", "ko", "ri", "tu", "me") for b in ("n", "la", "st", "vo")]
    made = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(count)]
    return [None, "", " \n\t", *made, made[0], made[0].upper(), "ba ko ri tu me " * 2000]


def test_rules_match_brute_force(spark):
    texts = sentences(60) + ["a b c d e f\na b c d e f\n# | x", "one\none\n\none two"]
    rows = {row.doc_id: row for row in line_rules.apply_rules(table(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        repeated = {k + j for k in range(len(words) - 4) if runs[tuple(words[k:k + 5])] > 1 for j in range(5)}
        lines = [line for line in (text or "").split("\n") if line.strip()]
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_dup_lines, rows[i].n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert rows[i].base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_lines_shared_on_a_host_reject_depleted_documents(spark):
    menu = "home products news about contact terms privacy help login search"
    texts = [f"{menu}\nshort {i}" for i in range(8)] + [f"{menu}\n" + " ".join(f"w{i}x{k}" for k in range(40)) for i in range(8)]
    rows = line_rules.apply_rules(table(spark, texts, ["a"]), most_documents=5).collect()
    assert {row.doc_id for row in rows if row.kept} == set(range(8, 16))
    assert {row.doc_id: row.text for row in rows} == {i: text.removeprefix(f"{menu}\n") for i, text in enumerate(texts)}
    assert {row.removed_words for row in rows} == {len(menu.split())}


@pytest.mark.parametrize("times", [1, 10])
def test_the_line_limit_grows_with_the_host(spark, times):
    """A menu on a fifth of a host's documents goes, a common sentence on one in 15 stays, whatever the host's size."""
    rows = [(i, f"{'Home News Contact' if i % 5 == 0 else f'own {i}'}\n{'It rained.' if i % 15 == 1 else f'line {i}'}", "a") for i in range(150 * times)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {row.doc_id: row.text for row in line_rules.apply_rules(docs, most_documents=8).collect()}
    assert found == {i: text.removeprefix("Home News Contact\n") for i, text, _ in rows}


def test_lines_frequent_on_one_host_stay_on_others(spark):
    texts = [f"Own {i}\n Site   MENU here\n\nsite menu here\nend {i}" for i in range(12)] + [None]
    hosts = ["a", "a", "a", "b", None, None, None]
    rows = {row.doc_id: row for row in line_rules.apply_rules(table(spark, texts, hosts), most_documents=3).collect()}
    expected = {i: text if i % 7 == 3 or text is None else f"Own {i}\n\nend {i}" for i, text in enumerate(texts)}
    assert {i: row.text for i, row in rows.items()} == expected
    assert all(row.removed_words == (0 if texts[i] in (None, row.text) else 6) for i, row in rows.items())


@pytest.mark.parametrize("sites,removed", [(9, False), (10, True), (40, True)])
def test_spread_lines_stay_in_one_document(spark, sites, removed):
    texts = [f"Own text number {i}\n Shared   notice of all\nend" for i in range(sites)] + [None, ""]
    docs = table(spark, texts, [f"site{i}" for i in range(sites + 2)])
    rows = {row.doc_id: row for row in boilerplate.remove_spread_lines(docs).collect()}
    assert set(docs.columns) <= set(rows[0].asDict()) and rows[0].text == texts[0] and rows[sites].text is None
    assert rows[1].text == (f"Own text number 1\nend" if removed else texts[1])
    assert rows[1].removed_lines == removed


@pytest.mark.parametrize("words,sites,removed", [(20, 1, False), (20, 2, True), (19, 2, False)])
def test_long_lines_are_spread_from_two_sites_on(spark, words, sites, removed):
    passage = " ".join(f"w{i}" for i in range(words))
    texts = [f"Own text number {i}\n{passage}" for i in range(6)]
    rows = {row.doc_id: row for row in boilerplate.remove_spread_lines(table(spark, texts, ["a", "b"][:sites])).collect()}
    assert [rows[i].text for i in range(6)] == [texts[0], *(f"Own text number {i}" if removed else texts[i] for i in range(1, 6))]


def flips(bits, count, rng):
    for bit in rng.sample(range(64), count):
        bits ^= 1 << bit
    return bits


@pytest.mark.parametrize("family", [5, 300])
def test_fingerprint_links_are_complete(spark, family):
    rng = random.Random(family)
    center = rng.getrandbits(64)
    values = {flips(center, rng.randint(0, 3), rng) for _ in range(family)} | {flips(rng.getrandbits(64), 0, rng) for _ in range(200)}
    values |= {flips(value, 2, rng) for value in list(values)[:50]}
    signed = sorted(int(np.uint64(value).view(np.int64)) for value in values)
    root = {value: value for value in signed}

    def top(value):
        while root[value] != value:
            value = root[value]
        return value

    for i, one in enumerate(signed):
        for other in signed[i + 1:]:
            if ((one ^ other) & (1 << 64) - 1).bit_count() <= 2 and top(one) != top(other):
                root[max(top(one), top(other))] = min(top(one), top(other))
    links = fingerprints.near_fingerprints(spark.createDataFrame([(value,) for value in signed], "bits long"))
    found = {row.node: row.component for row in components(links).collect()}
    assert {value: found.get(value, value) for value in signed} == {value: top(value) for value in signed}


def test_keys_equal_by_chance_do_not_link():
    rows = pa.RecordBatch.from_arrays([pa.array([5, 5, 5, 6]), pa.array([0b1, 0b11111000, 1 << 40 | 1, 1 << 40])], ["key", "bits"])
    (links,) = fingerprints._same_key(2)(iter([rows]))
    assert links.to_pydict() == {"a": [1 << 40 | 1], "b": [1]}


def test_near_duplicate_documents(spark):
    long_text = " ".join(f"w{i}" for i in range(400))
    texts = [None, long_text, "", long_text.upper(), "other words here", " "]
    rows = {row.doc_id: row for row in fingerprints.near_duplicates(table(spark, texts)).collect()}
    assert [rows[i].component_id for i in range(6)] == [0, 1, 0, 1, 4, 0]
    assert rows[0].fingerprint == "0" * 16
    assert fingerprints.near_duplicates(table(spark, texts).limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    found = components(spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")).collect()
    assert {row.node: row.component for row in found} == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_vectors_match_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(4)
    centers = rng.standard_normal((12, 32))
    made = [center + 0.2 * rng.standard_normal(32) for center in centers for _ in range(12)]
    rows = [(i, [float(x) for x in vector.astype("f4")], i % 2) for i, vector in enumerate(made)]
    rows += [(500 + i, rows[0][1], 0) for i in range(3)]
    odd = [None, [], [0.0] * 32, [None] * 32, [float("nan")] * 32, [float("inf")] * 32]
    rows += [(600 + i, value, 0) for i, value in enumerate(odd)] + [(700, rows[0][1], None), (701, rows[0][1][:16], 0)]
    found = {row.vec_id: row for row in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    plain = [row for row in rows if row[0] < 600]
    unit = vectors.unit(np.array([row[1] for row in plain]))
    linked = (unit @ unit.T >= 0.93) & (np.array([r[2] for r in plain])[:, None] == np.array([r[2] for r in plain]))
    np.fill_diagonal(linked, False)
    counts = linked.sum(axis=1)
    assert sum(found[row[0]].n_links for row in plain) >= 0.9 * counts.sum() > 0
    assert all(found[row[0]].n_links <= count for row, count in zip(plain, counts))
    assert found[500].component_id == 0 and not found[500].kept
    for row, links in zip(plain, linked):
        reached = {i for i, hit in enumerate(links) if hit} | {plain.index(row)}
        while len(wider := reached | {int(i) for i in np.flatnonzero(linked[sorted(reached)].any(axis=0))}) > len(reached):
            reached = wider
        assert found[row[0]].component_id == min(plain[i][0] for i in reached)
    assert all(found[row[0]].n_links == 0 and found[row[0]].kept for row in rows if row[0] >= 600)


def test_vector_blocks_find_the_same_links(spark, monkeypatch):
    rng = np.random.default_rng(8)
    center = rng.standard_normal(16)
    rows = [(i, [float(x) for x in center + 0.2 * rng.standard_normal(16)], 1) for i in range(60)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    whole = sorted(vectors.near_vectors(table).collect())
    monkeypatch.setattr(vectors, "BLOCK", 7)
    assert sorted(vectors.near_vectors(table).collect()) == whole
    assert sum(row.n_links for row in whole) > 60


def test_no_vectors_give_no_rows(spark):
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []


@pytest.mark.parametrize("size", [2_000, 16_000, 128_000])
def test_near_vectors_meet_at_every_table_size(size):
    """Pairs exactly at the limit meet in a list, and others seldom, however many vectors there are."""
    rng = np.random.default_rng(size)
    one = vectors.unit(rng.standard_normal((1_500, 64)))
    aside = rng.standard_normal(one.shape)
    aside = vectors.unit(aside - (aside * one).sum(axis=1, keepdims=True) * one)
    count = vectors.pivots_for(size)
    homes = vectors.homes_for(count)

    def met(a, b):
        home, shared = vectors.meeting(a, b, homes)
        return (np.maximum(home, shared) < count).mean()

    near = vectors.nearest_pivots(one, count)
    assert met(near, vectors.nearest_pivots(0.93 * one + np.sqrt(1 - 0.93 ** 2) * aside, count)) >= 0.93
    assert np.mean([met(near, np.roll(near, turn, axis=0)) for turn in range(1, 100)]) * size < 150


def test_vectors_of_another_size_between_labels(spark):
    rng = np.random.default_rng(6)
    rows = []
    for label, size in enumerate([32, 16, 32, 16, 32]):
        vector = rng.standard_normal(size)
        rows += [(10 * label + i, [float(x) for x in vector + 0.001 * i], label) for i in range(3)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").coalesce(1)
    shuffled = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        found = vectors.near_vectors(docs).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", shuffled)
    assert {row.vec_id: (row.n_links, row.component_id) for row in found} == {row[0]: (2, row[0] // 10 * 10) for row in rows}


def model_plainly(texts, learned):
    """Probability of a token after those before it, from dictionaries of all counts."""
    met = Counter()
    for text in learned:
        words = ["", *text]
        met.update(tuple(words[i - n:i + 1]) for i in range(1, len(words)) for n in range(3) if i >= n)
    starts, total = len(learned), sum(len(text) for text in learned)
    kinds = sum(len(key) == 1 for key in met)

    def chance(words, i):
        found = (met[words[i],] or kinds + 1) / (total + kinds + 1)
        for n in (1, 2):
            context = met[tuple(words[i - n:i])] if (n, i) != (1, 1) else starts
            if i >= n and context:
                found = (met[tuple(words[i - n:i + 1])] + KEPT[n - 1] * found) / (context + KEPT[n - 1])
        return found

    return met, [sum(math.log10(chance(["", *text], i)) for i in range(1, len(text) + 1)) for text in texts], chance


def test_language_model_matches_brute_force(spark):
    texts = sentences(300, seed=3) + ["new words only", "ban " * 700 + "kola"]
    rows = {row.doc_id: row for row in language_model.score_texts(table(spark, texts), F.col("doc_id") % 5 != 1).collect()}
    tokens = [(text or "").lower().split() + [""] for text in texts]
    learned = [words for i, words in enumerate(tokens) if i % 5 != 1]
    met, total = Counter(word for words in learned for word in words), sum(map(len, learned))
    _, scores, _ = model_plainly(tokens, learned)
    for i, words in enumerate(tokens):
        base = sum(math.log10((met[word] + 0.5) / (total + 0.5 * (len(met) + 1))) for word in words)
        assert (rows[i].base_score, rows[i].score) == (pytest.approx(base), pytest.approx(scores[i]))
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(words), sum(met[word] > 0 for word in words), total)
    held_out = [row for i, row in rows.items() if i % 5 == 1]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_language_model_without_texts_to_learn_from(spark):
    texts = sentences(20)
    rows = language_model.score_texts(table(spark, texts), F.lit(False)).collect()
    assert len(rows) == len(texts) and all(row.n_known == 0 and math.isfinite(row.score) for row in rows)
    assert language_model.score_texts(table(spark, texts).limit(0), F.lit(True)).collect() == []


def test_probabilities_sum_to_one():
    learned = [(text or "").split() + [""] for text in sentences(40)]
    met, _, chance = model_plainly([], learned)
    kinds = {key[0] for key in met if len(key) == 1}
    for before in (["", "ban"], ["", "ban", "kola"], ["", "kola", "tun", "mevo"]):
        unseen = sum(chance([*before, word], len(before)) for word in [*kinds, "never seen"])
        assert unseen == pytest.approx(1)


def test_language_model_knows_rare_ngrams(spark):
    """Two texts in a large corpus share words that occur nowhere else; their order counts as well."""
    rare = [f"rare{i}" for i in range(12)]
    texts = [" ".join(rare)] * 3 + [" ".join(rare[::-1])] + [f"common words fill text {i} " * 500 for i in range(40)]
    rows = {row.doc_id: row for row in language_model.score_texts(table(spark, texts), ~F.col("doc_id").isin(2, 3)).collect()}
    assert rows[2].base_score == pytest.approx(rows[3].base_score)
    assert rows[2].score > rows[3].score + 10


def test_quality_on_held_out_texts(spark):
    good = sentences(200, seed=7)
    texts = good + [" ".join(word + "###" for word in (text or "x").split()) for text in good]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, int(i < len(good))) for i in range(len(texts)) if (texts[i] or "").strip()], "doc_id long, quality int")
    model = quality.learn_quality(docs, labels, F.col("doc_id") % 4 != 0)
    rows = docs.select("doc_id", quality.quality_score(spark, model).alias("score")).collect()
    checked = [row for row in rows if row.doc_id % 4 == 0 and (texts[row.doc_id] or "").strip()]
    assert np.mean([(row.score >= 0.3) == (row.doc_id < len(good)) for row in checked]) > 0.95
    assert all(0 <= row.score <= 1 for row in rows)
    unlearned = quality.learn_quality(docs, labels.limit(0), F.lit(True))
    assert {row.score for row in docs.select(quality.quality_score(spark, unlearned).alias("score")).collect()} == {0.5}


def test_targets_are_filled_by_weight():
    assert mixing.fill_targets([100, 100, 100], [3, 1, 2], 450, 2) == pytest.approx([200, 250 / 3, 500 / 3])
    assert mixing.fill_targets([0, 10], [1, 1], 100, 2) == [0, 20]
    assert mixing.fill_targets([], [], 0, 2) == []


def test_mix_meets_its_targets(spark):
    texts = sentences(900, seed=9)[:-1]
    docs = table(spark, texts)
    taken, plan = mixing.mix(docs)
    rows = taken.collect()
    source = {row.doc_id: row.source for row in docs.select("doc_id", "source").collect()}
    for name in ("a", "b", None):
        mine = [row for row in rows if source[row.doc_id] == name]
        assert sum(row.taken for row in mine) == pytest.approx(mine[0].target, abs=60)
        assert sum(row.size for row in mine) == mine[0].source_size
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    ordered = mixing.training_order(docs, plan)
    assert ordered.columns == docs.columns
    assert sum(len((row.text or "").split()) for row in ordered.collect()) == sum(row.taken for row in rows)
    assert mixing.mix(docs.limit(0))[0].count() == 0


def test_spread_lines_match_brute_force(spark):
    """Random texts over many sites, with lines that differ in case and spacing only, against plain counting."""
    rng = np.random.default_rng(12)
    pool = [f"line number {i} " + "word " * int(rng.choice([0, 1, 25])) for i in range(40)] + ["two words", "", "  "]
    rows = []
    for i in range(240):
        lines = [pool[j] for j in np.minimum(rng.geometric(0.08, rng.integers(0, 9)) - 1, len(pool) - 1)]
        text = "\n".join(line.upper().replace(" ", "  ") if rng.random() < 0.2 else line for line in lines)
        rows.append((i, None if i % 50 == 7 else f"site {rng.integers(0, 14)}", None if i % 60 == 9 else text))

    def plain(line):
        return " ".join(line.lower().split())

    sites, first = {}, {}
    for doc_id, site, text in rows:
        for line in map(plain, (text or "").split("\n")):
            sites.setdefault(line, set()).update({site} - {None})
            first.setdefault(line, doc_id)

    def stays(doc_id, line):
        words = len(line.split())
        return words < 3 or len(sites[line]) < (2 if words >= 20 else 10) or first[line] == doc_id

    expected = {}
    for doc_id, _, text in rows:
        left = [line for line in (text or "").split("\n") if stays(doc_id, plain(line))]
        expected[doc_id] = (None if text is None else "\n".join(left), len((text or "").split("\n")) - len(left))
    found = boilerplate.remove_spread_lines(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    assert {row.doc_id: (row.text, row.removed_lines) for row in found.collect()} == expected
    assert sum(removed for _, removed in expected.values()) > 50


def test_fingerprints_match_brute_force(spark):
    texts = [None, "", "One", "one TWO", "a b c", "a b c a b c a b c", "\u00c9t\u00e9 \u00e9t\u00e9\tx\ny z", "w " * 5000 + "end of it"]
    texts += [" ".join(f"w{(i * j) % 17}" for j in range(30 + i)) for i in range(1, 20)]

    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
        return f"{sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)):016x}"

    folder_rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: row.fingerprint for row in fingerprints.near_duplicates(folder_rows).collect()}
    assert found == {i: fingerprint(text) for i, text in enumerate(texts)}


def test_empty_tables_give_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, text string")
    assert boilerplate.remove_spread_lines(empty).collect() == []
    assert fingerprints.near_duplicates(empty).collect() == []
