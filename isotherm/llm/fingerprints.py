"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits.

Fingerprints at most two bits apart are found without comparing each with
each. Cut into two halves, one half differs by at most one bit. So every half
is indexed under 32 variants, each with one bit left out, and such a pair has
a variant in common. The halves are long, which keeps the lists under a
variant short.

Only distinct fingerprints are indexed; copies share theirs. Inside a variant's
list the fingerprints are compared and reduced to one link for each, never all
pairs. A family of near copies can still crowd a list. The members of a
crowded list are indexed once more with two of all 64 bits left out: whatever
shares such a key is linked to its neighbour there, after a check that the keys
are not equal by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm.columns import documents, lower_words, text_slices
from isotherm.llm.components import components, smallest_reachable
from isotherm.sources.files import checkpointed

CROWDED = 64
_HALVES = [np.uint64(0xFFFFFFFF), np.uint64(0xFFFFFFFF00000000)]


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the text's word shingles, repeats included; 0 without words."""
    words = lower_words(text)
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(word) + 1 for word in words]).tolist()
    starts, stops = [0, *ends[:-1]], ends[min(shingle, len(words)) - 1:]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b - 1], 42) for a, b in zip(starts, stops)], "<u8")
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        set_bits += np.unpackbits(hashes[at:at + 65536, None].view(np.uint8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, bits``: each document's fingerprint as a signed 64-bit number."""

    def taken(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            bits = np.array([fingerprint(text, shingle) for text in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(taken, "doc_id long, bits long")


def _indexed(rows: DataFrame, masks: list[np.uint64]) -> DataFrame:
    """``key, bits`` for each mask of bits that count: rows equal under a mask share a key."""
    salts = np.random.default_rng(7).integers(1, 1 << 62, len(masks)).astype(np.uint64)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column("bits").to_numpy()
            for start in range(0, len(bits), 2048):
                part = bits[start:start + 2048]
                keys = (part.view(np.uint64)[:, None] & np.array(masks)) * np.uint64(0x9E3779B97F4A7C15) ^ salts
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(part, len(masks)))], ["key", "bits"])

    return rows.mapInArrow(keyed, "key long, bits long").repartition("key").sortWithinPartitions("key", "bits")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sorted rows as ``key, bits, place``, the place counting from the start of the key's list.

    A batch begins with the end of the one before, so neighbours up to
    ``CROWDED`` places apart always meet.
    """
    key, bits, place = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        tail = slice(max(0, len(key) - CROWDED), None)
        held = len(key[tail])
        key = np.concatenate([key[tail], batch.column("key").to_numpy()])
        bits = np.concatenate([bits[tail], batch.column("bits").to_numpy()])
        first = np.append(True, key[1:] != key[:-1])
        start = np.maximum.accumulate(np.where(first, np.arange(len(key)), 0))
        carried = place[tail][0] if held else 0  # the list may have begun earlier
        place = np.arange(len(key)) - start + np.where(start == 0, carried, 0)
        yield key, bits, place


def _near_in_lists(most: int):
    """Links ``a, b`` inside the lists, and ``a, null`` for members of crowded ones."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, bits, place in _runs(batches):
            one, other, values = [], [], bits.view(np.uint64)
            for apart in range(1, min(CROWDED, int(place.max(initial=0))) + 1):
                near = np.flatnonzero((key[apart:] == key[:-apart]) & (np.bitwise_count(values[apart:] ^ values[:-apart]) <= most))
                one.append(near)
                other.append(near + apart)
            if one:
                root = smallest_reachable(np.concatenate(one), np.concatenate(other), len(key))
                moved = np.flatnonzero(root != np.arange(len(key)))
                yield pa.RecordBatch.from_arrays([pa.array(bits[moved]), pa.array(bits[root[moved]])], ["a", "b"])
            over = np.flatnonzero(place >= CROWDED)
            crowd = np.unique(bits[np.unique(np.concatenate([over, over - CROWDED]))]) if len(over) else bits[:0]
            yield pa.RecordBatch.from_arrays([pa.array(crowd), pa.nulls(len(crowd), pa.int64())], ["a", "b"])

    return linked


def _same_key(most: int):
    """Link each row to the one before it in its list, or past one that has the key by chance."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, bits, _ in _runs(batches):
            values = bits.view(np.uint64)
            near = [(key[apart:] == key[:-apart]) & (np.bitwise_count(values[apart:] ^ values[:-apart]) <= most) for apart in (1, 2)]
            one, two = np.flatnonzero(near[0]), np.flatnonzero(near[1] & ~near[0][1:])
            yield pa.RecordBatch.from_arrays(
                [pa.array(bits[np.concatenate([one + 1, two + 2])]), pa.array(bits[np.concatenate([one, two])])], ["a", "b"])

    return linked


def near_fingerprints(distinct: DataFrame, most: int = 2) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints (``bits``) at most ``most`` bits apart.

    ``most`` is 1 or 2, which two halves with one free bit cover.
    """
    if most not in (1, 2):
        raise ValueError("fingerprints are linked at one or two differing bits")
    free = [np.uint64(1 << bit) for bit in range(64)]
    halves = [half & ~bit for half in _HALVES for bit in free if half & bit]
    found = checkpointed(_indexed(distinct, halves).mapInArrow(_near_in_lists(most), "a long, b long").distinct())
    crowd = found.where("b is null").select(F.col("a").alias("bits"))
    pairs = [~(one | other) for one, other in combinations(free, 2)] if most == 2 else [~bit for bit in free]
    return found.where("b is not null").unionByName(_indexed(crowd, pairs).mapInArrow(_same_key(most), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 3, most: int = 2) -> DataFrame:
    """Group ``docs`` (``doc_id, text``) by near-equal SimHash fingerprints.

    Returns ``doc_id, fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` reachable over links of at most
    ``most`` differing bits. Null, empty and blank texts have fingerprint zero
    and are linked like any other. Rows that share an id keep a row each. An
    empty table gives none.
    """
    rows = checkpointed(fingerprints(docs, shingle))
    classes = rows.groupBy("bits").agg(F.min("doc_id").alias("first"))
    joined = components(near_fingerprints(classes.select("bits"), most)).withColumnRenamed("node", "bits")
    grouped = classes.join(joined, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(smallest, "component").select("bits", "component_id")
    return rows.join(named, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, two bits apart at most."""
    return near_duplicates(documents(spark, folder))
