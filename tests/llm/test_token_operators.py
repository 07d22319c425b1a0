"""Token counts, token files and packing against the tokenizer library itself."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from isotherm.llm import simple8b
from isotherm.llm.packing import pack, plan_slots
from isotherm.llm.pretokens import CHUNK, character_kinds, pieces
from isotherm.llm.token_counts import count_tokens, tokenizer_definition
from isotherm.llm.token_files import read_token_files, write_token_files

ALPHABET = ["'", "s", "re", "ll", "d", " ", "  ", "\n", "\t", "a", "the", "é", "1", "!", "’", "　", "😀", " '", "²", "\r"]


@pytest.fixture(scope="module")
def definition():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizer_definition()


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: null, empty, blank, an end mark inside, repeated and very long ones."""
    rng = random.Random(5)
    mixed = ["".join(rng.choices(ALPHABET, k=rng.randint(1, 80))) for _ in range(150)]
    return [None, "", "   ", "one<|endoftext|> two", *mixed, *mixed[:5], "word " * 3000, "=" * 2500, "".join(rng.choices(ALPHABET, k=4 * CHUNK))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int").repartition(3)


def encoded(definition, texts):
    found = Tokenizer.from_str(definition).encode_batch([text or "" for text in texts], add_special_tokens=False)
    return [encoding.ids for encoding in found]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_pieces_join_to_the_text(definition, texts):
    kinds = character_kinds(Tokenizer.from_str(definition))
    found, counts = pieces(kinds, pa.array(texts))
    found, at = found.to_pylist(), 0
    for text, count in zip(texts, counts):
        assert b"".join(found[at:at + count]).decode() == (text or "")
        at += count


def test_counts_equal_the_library(definition, docs, texts):
    rows = {row.doc_id: row for row in count_tokens(docs, definition, limit=100).collect()}
    for i, ids in enumerate(encoded(definition, texts)):
        assert (rows[i].n_bytes, rows[i].n_tokens, rows[i].over_limit) == (len((texts[i] or "").encode()), len(ids), len(ids) > 100)


def test_token_files_round_trip(spark, definition, docs, texts, scratch):
    folder = os.path.join(scratch, "token-files")
    write_token_files(docs, definition, folder)
    start = 0
    for row, ids in zip(read_token_files(spark, folder).orderBy("doc_id").collect(), encoded(definition, texts)):
        ids = ids + [0]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), crc(ids))
        start += len(ids)


@pytest.mark.parametrize("count", [0, 1, 1023, 1024, 1025, 4000])
@pytest.mark.parametrize("most", [1, 2, 300, 50_257, 2**40])
def test_simple8b_round_trip(count, most):
    values = np.random.default_rng(count).integers(0, most, count)
    words, blocks = simple8b.encode(values)
    assert (simple8b.decode(words, blocks, count) == values).all()


@pytest.mark.parametrize("window", [None, 200])
def test_packing_fills_sequences_without_gaps(definition, docs, texts, window):
    limit, rows = 64, pack(docs, definition, limit=64, window=window).collect()
    expected = encoded(definition, texts)
    by_doc, by_sequence = {}, {}
    for row in rows:
        by_doc.setdefault(row.doc_id, []).append(row)
        by_sequence.setdefault(row.sequence_id, []).append(row)
    for doc, ids in enumerate(expected):
        ids, start = ids + [2], 0
        for number, row in enumerate(sorted(by_doc[doc], key=lambda row: row.piece)):
            assert (row.piece, row.start) == (number, start)
            assert np.frombuffer(row.ids, "<u4").tolist() == ids[start:start + row.length] and len(row.ids) == 4 * row.length
            assert row.length == limit or number == 0
            start += row.length
        assert start == len(ids)
    for members in by_sequence.values():
        end = 0
        for row in sorted(members, key=lambda row: row.offset):
            assert row.offset == end
            end += row.length
        assert end <= limit
    assert len(by_sequence) <= -(-sum(len(ids) + 1 for ids in expected) // limit) + 1 + (len(rows) // window if window else 0)


def test_sequences_follow_the_given_order(spark, definition):
    rows = [(i % 7, "word " * (1 + i * 37 % 50), 1000 - i) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, turn int").repartition(5)
    packed = pack(docs.withColumn("doc_id", F.col("turn").cast("long")), definition, limit=64, order=["turn"]).collect()
    earliest = {}
    for row in packed:
        earliest[row.sequence_id] = min(row.doc_id, earliest.get(row.sequence_id, row.doc_id))
    assert [earliest[sequence] for sequence in sorted(earliest)] == sorted(earliest.values())
    assert min(earliest) == 1 and len(packed) == len(rows)


def test_plan_matches_best_fit_over_single_documents():
    rng = random.Random(2)
    for _ in range(50):
        counts = {rng.randint(1, 20): rng.randint(1, 12) for _ in range(6)}
        open_ = []
        for length in sorted(counts, reverse=True):
            for _ in range(counts[length]):
                fits = [i for i, room in enumerate(open_) if room >= length]
                if fits:
                    open_[min(fits, key=lambda i: open_[i])] -= length
                else:
                    open_.append(20 - length)
        rows, used = plan_slots(counts, 20), set()
        for at, (length, first, each, sequence, _) in enumerate(rows.tolist()):
            stop = rows[at + 1][1] if at + 1 < len(rows) and rows[at + 1][0] == length else counts[length]
            used |= {sequence + (number - first) // each for number in range(first, stop)}
        assert len(used) == len(open_)


def test_empty_table_gives_no_rows(spark, definition, scratch):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert count_tokens(none, definition).count() == 0
    assert pack(none, definition).count() == 0
    write_token_files(none, definition, os.path.join(scratch, "no-tokens"))
    assert read_token_files(spark, os.path.join(scratch, "no-tokens")).count() == 0
