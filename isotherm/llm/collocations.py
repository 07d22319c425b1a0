"""Find word sequences that occur together more often than their parts suggest.

Phrases are counted once and kept as a stream of ``language, words, times``.
The stream is laid out twice. In prefix order a phrase comes after its first
words, in suffix order after its last words. So one pass over each layout knows
the counts of a phrase's left or right parts from the rows just read: the last
phrase of one word and the last of two. No part is looked up.

A phrase is at most as frequent as any part of it. So the stream leaves out
everything below the least count, and long phrases are counted only where both
their shorter halves may be frequent. A bit field of fixed size tells where.
With a very large corpus it fills up and spares less, but never hides a phrase.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotherm.llm.columns import documents, stored, text_slices
from isotherm.sources.files import checkpointed

FIELD_BITS = 26  # the bit field has two to this power bits, 8 MB
_COUNTED = "lang string, phrase string, length int, times long"
# A-Z to lower case, tabs to spaces, and what ends a piece to line breaks.
_READ = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")


class Words:
    """The words of some texts in order, as codes into ``distinct``, and how many follow each in its piece."""

    def __init__(self, texts: list[str]):
        content = np.frombuffer("\n".join(texts).encode().translate(_READ) + b"\n", np.uint8)
        inside = (content != 0x20) & (content != 0x0A)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).view(np.int8)))
        starts, stops = edges[::2], edges[1::2]
        offsets = np.append(0, np.cumsum(stops - starts))
        coded = pa.Array.from_buffers(
            pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(content[inside])]).dictionary_encode()
        self.code = coded.indices.to_numpy().astype(np.int64)
        self.distinct = coded.dictionary
        piece = np.searchsorted(np.flatnonzero(content == 0x0A), starts)
        self.follow = np.searchsorted(piece, piece, side="right") - np.arange(len(piece)) - 1

    def hashes(self) -> np.ndarray:
        return np.array([xxhash.xxh64_intdigest(word) for word in self.distinct.to_pylist()], np.uint64)


def _slots(lang: str, words: list[np.ndarray]) -> np.ndarray:
    """The place in the bit field of each phrase, given the hashes of its first words, second words and so on."""
    mixed = np.full(len(words[0]), xxhash.xxh64_intdigest(lang.encode()), np.uint64)
    for word in words:
        mixed = (mixed ^ word) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return mixed >> np.uint64(64 - FIELD_BITS)


def _phrases(words: Words, length: int, lang: str, field: np.ndarray | None) -> tuple[pa.Array, np.ndarray]:
    """Distinct phrases of a length and their counts; with a bit field, those whose two shorter halves it holds."""
    at = np.flatnonzero(words.follow >= length - 1)
    if field is not None:
        hashed = words.hashes()[words.code] if len(at) else np.zeros(0, np.uint64)
        for half in (0, 1):
            slot = _slots(lang, [hashed[at + half + k] for k in range(length - 1)])
            at = at[np.unpackbits(field[slot >> np.uint64(3)][:, None], axis=1, bitorder="little")[np.arange(len(at)), slot & np.uint64(7)] == 1]
    number, parts = words.code[at], []
    for k in range(1, length):  # numbers the phrases of k + 1 words, so that they stay small however long phrases are
        known, number = np.unique(number, return_inverse=True)
        parts.append(known)
        number = number * len(words.distinct) + words.code[at + k]
    number, times = np.unique(number, return_counts=True)
    columns = []
    for known in reversed(parts):
        columns.append(words.distinct.take(pa.array(number % len(words.distinct))))
        number = known[number // len(words.distinct)]
    columns.append(words.distinct.take(pa.array(number)))
    space = pa.scalar(b" ", pa.large_binary())
    return pc.binary_join_element_wise(*reversed(columns), space).cast(pa.large_string()).cast(pa.string()), times


def _counter(lengths: range, field: np.ndarray | None) -> Callable:
    """Counts phrases by language; the phrase of length 0 stands for all words."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            for lang in pc.unique(batch.column("lang")).to_pylist():
                words = Words(batch.filter(pc.equal(batch.column("lang"), lang)).column("text").to_pylist())
                for length in lengths:
                    phrases, times = (pa.array([""]), np.array([len(words.code)])) if not length else _phrases(words, length, lang, field)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(times), pa.string()), phrases, pa.array(np.full(len(times), length, np.int32)), pa.array(times)],
                        ["lang", "phrase", "length", "times"])

    return counted


def _bit_field(frequent: DataFrame) -> np.ndarray:
    """The bit field of some phrases. Its bits reach the driver in words of 64, at most a 64th of its size in rows."""

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch.column("lang")).to_pylist():
                split = [phrase.encode().split(b" ") for phrase in batch.filter(pc.equal(batch.column("lang"), lang)).column("phrase").to_pylist()]
                slot = _slots(lang, [np.array([xxhash.xxh64_intdigest(word) for word in words], np.uint64) for words in zip(*split)])
                bit = (np.uint64(1) << (slot & np.uint64(63))).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array((slot >> np.uint64(6)).astype(np.int64)), pa.array(bit)], ["place", "bits"])

    found = frequent.select("lang", "phrase").mapInArrow(marked, "place long, bits long").groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    field = np.zeros(1 << FIELD_BITS - 6, np.int64)
    field[found.column("place").to_numpy()] = found.column("bits").to_numpy()
    return field.view(np.uint8)


def count_phrases(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """``lang, phrase, length, times`` of all phrases of up to ``longest`` words that occur ``least`` times or more.

    The row with length 0 has the number of words of a language.
    """
    texts = docs.select(
        F.coalesce(F.col("lang"), F.lit("und")).alias("lang"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    tables, field = [], None
    for lengths in [range(0, min(2, longest) + 1), *(range(length, length + 1) for length in range(3, longest + 1))]:
        counts = texts.mapInArrow(_counter(lengths, field), _COUNTED).groupBy("lang", "phrase", "length").agg(F.sum("times").alias("times"))
        tables.append(stored(counts.where((F.col("times") >= least) | (F.col("length") == 0)), "phrases"))
        if lengths[-1] < longest:
            field = _bit_field(tables[-1].where(F.col("length") == lengths[-1]))
    return reduce(DataFrame.unionByName, tables)


def with_parts(stream: DataFrame, order: str, name: str, longest: int) -> DataFrame:
    """Add ``name``, the counts of the parts that a phrase of ``stream`` begins with, shortest first.

    ``order`` is the column with the words in the order to read them. The
    sorted stream is saved, so its partitions stay as they are. Each takes up
    where those before it end: of every length, the last count read.
    """
    laid = checkpointed(stream.repartitionByRange("lang", order).sortWithinPartitions("lang", order))
    ends = laid.where(F.col("length") < longest).groupBy(F.spark_partition_id().alias("part"), "length").agg(
        F.max(F.struct("lang", order, "times")).alias("last"))
    last = {(row.part, row.length): row.last.times for row in ends.collect()}
    begin = [[0] * longest]  # what each partition starts with; the last entry serves any that follow
    for part in range(max((part for part, _ in last), default=-1) + 1):
        begin.append([last.get((part, length), count) for length, count in enumerate(begin[-1])])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = list(begin[min(TaskContext.get().partitionId(), len(begin) - 1)])
        for batch in batches:
            length, times = batch.column("length").to_numpy(), batch.column("times").to_numpy()
            parts = []
            for size in range(1, longest):
                newest = np.maximum.accumulate(np.where(length == size, np.arange(len(length)), -1))
                parts.append(np.where(newest < 0, known[size], times[newest]))
                known[size] = int(parts[-1][-1]) if len(times) else known[size]
            counts = np.stack(parts, axis=1)
            inner = np.arange(1, longest) < length[:, None]
            offsets = np.append(0, np.cumsum(inner.sum(axis=1))).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(counts[inner].astype(np.int64)))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, name])

    kinds = ", ".join(f"{column} {kind}" for column, kind in laid.dtypes)
    return laid.mapInArrow(read, f"{kinds}, {name} array<long>")


def _score(times: Column, left: Column, right: Column) -> Column:
    """A million times the squared count over the product of the parts' counts, rounded down."""
    exact = [value.cast("decimal(18,0)") for value in (times, left, right)]
    return F.call_function("div", F.lit(1_000_000) * (exact[0] * exact[0]), exact[1] * exact[2])


def find_collocations(docs: DataFrame, longest: int = 3, least: int = 10, most_covered: float = 0.5, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of 2 to ``longest`` words of each language in ``docs`` (``lang, text``).

    Texts are cut into pieces at ``.,;:!?`` and line breaks, and those into
    words at spaces and tabs; A-Z count as a-z. A phrase that occurs ``a``
    times, ``least`` or more, is cut in two at each word, which gives parts
    with ``l`` and ``r`` occurrences; its score is that of its weakest cut. A
    phrase is left out if a longer one that holds it occurs at least
    ``most_covered`` times as often.

    Returns ``lang, rank, phrase, a, l, r, n, score`` with the number of words
    ``n`` of the language. Equal scores rank by count, then by phrase. A null
    language counts as ``und``, and a null text has no words. Repeated rows
    count each time. An empty table gives no rows.
    """
    counts = count_phrases(docs, longest, least)
    words = F.split("phrase", " ")
    stream = counts.where("length > 0").select("lang", words.alias("words"), "length", "times")
    left = with_parts(stream, "words", "left", longest).withColumn("words", F.reverse("words"))
    both = with_parts(left, "words", "right", longest).where("length > 1").withColumn("words", F.reverse("words"))
    phrases = checkpointed(both)

    covering = phrases.where("length > 2")
    halves = [(F.slice("words", 1, F.col("length") - 1), "left"), (F.slice("words", 2, F.col("length") - 1), "right")]
    covered = reduce(DataFrame.unionByName, [
        covering.where(F.col("times") * 100 >= F.element_at(parts, -1) * round(100 * most_covered)).select("lang", half.alias("words"))
        for half, parts in halves]).distinct()
    kept = phrases.join(covered.hint("merge"), ["lang", "words"], "left_anti")

    cuts = F.transform(F.sequence(F.lit(1), F.col("length") - 1), lambda k: F.struct(
        _score(F.col("times"), F.get("left", k - 1), F.get("right", F.col("length") - k - 1)).alias("score"), k.alias("k"),
        F.get("left", k - 1).alias("l"), F.get("right", F.col("length") - k - 1).alias("r")))
    scored = kept.select("lang", F.array_join("words", " ").alias("phrase"), F.col("times").alias("a"), F.array_min(cuts).alias("cut"))
    scored = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    # A language's phrases are ranked in parts first, so that no task has to sort them all.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    first = scored.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= best)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= best)
    total = counts.where("length = 0").select("lang", F.col("times").alias("n"))
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two and three words of each language in ``documents``."""
    return find_collocations(documents(spark, folder))
