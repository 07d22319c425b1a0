"""Each stage of the corpus pipeline on small made-up documents, and all of them in a row."""

from __future__ import annotations

import random
from statistics import correlation

import pytest

import corpus_pipeline as pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars int, removed_lines int"


@pytest.fixture
def documents(spark, tmp_path):
    """Writes rows of ``doc_id, text, source`` as a documents table and reads it."""
    def written(rows, name="documents"):
        full = [(doc_id, text, "en", source, len(text or ""), -1) for doc_id, text, source in rows]
        spark.createDataFrame(full, DOCS).write.parquet(str(tmp_path / f"{name}.parquet"))
        return spark.read.parquet(str(tmp_path / f"{name}.parquet"))
    return written


def prose(seed, count):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(count))


def test_spread_lines_go_and_columns_stay(spark, documents):
    shared = prose(0, 30)
    rows = [(i, f"{shared}\n{prose(i + 1, 12)}" if i < 3 else shared if i == 3 else None, f"s{i}") for i in range(5)]
    kept = {row.doc_id: row for row in pipeline.drop_spread_lines(spark, documents(rows), "").collect()}
    assert set(kept) == {0, 1, 2, 4} and kept[0].text == rows[0][1] and kept[4].text is None
    assert all(kept[i].text == prose(i + 1, 12) and kept[i].n_chars == len(kept[i].text) for i in (1, 2))
    assert {row.removed_lines for row in kept.values()} == {-1}


def test_one_row_of_each_group_stays_whatever_its_id(spark, documents):
    one, two, three = prose(1, 80), prose(2, 80), prose(3, 80)
    rows = [(1, one, "a"), (1, two, "a"), (1, one, "b"), (2, two, "a"), (2, three, "a"), (None, three, "a"), (3, None, "a"), (4, "", "a")]
    kept = pipeline.drop_near_duplicates(spark, documents(rows), "").collect()
    assert sorted(row.text or "" for row in kept) == sorted([one, two, three, ""])


def test_sequences_follow_the_mix(spark, documents, tmp_path, monkeypatch):
    monkeypatch.setattr(pipeline, "WINDOW", 50)
    rows = [(i, prose(i, 20 + i % 90), "abc"[i % 3]) for i in range(400)]
    pipeline.mix_sources(spark, documents(rows), "").write.parquet(str(tmp_path / "mix"))
    mix = spark.read.parquet(str(tmp_path / "mix"))
    ordered = [row.doc_id for row in mix.select("doc_id", "_metadata.file_name", "_metadata.row_index").orderBy("file_name", "row_index").collect()]
    places = {}
    for place, doc_id in enumerate(ordered):
        places.setdefault(doc_id, []).append(place)
    packed = pipeline.pack_sequences(spark, mix, "").where("piece = 0").orderBy("sequence_id").collect()
    assert len(packed) == len(ordered)
    # Copies of a document cannot be told apart, so the first one packed counts as the first one in the mix.
    assert correlation(range(len(packed)), [places[row.doc_id].pop(0) for row in packed]) > 0.9


def test_all_stages_on_an_empty_table(spark, documents, tmp_path):
    documents([])
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert pipeline.run(spark, str(tmp_path)).collect() == []


def test_all_stages_on_the_sample_tables(spark, data_root):
    packed = pipeline.run(spark, f"{data_root}/sf0.001")
    assert packed.count() > 100 and {"doc_id", "sequence_id", "offset"} <= set(packed.columns)
