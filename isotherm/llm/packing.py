"""Pack documents into training sequences of a fixed length, with little space lost.

Best-fit packing looks for the fullest sequence that still has room. Doing so
document by document would need one task to see them all. Documents of equal
length are interchangeable though, so the plan is made over the **histogram**
of lengths, which has one count for each possible length however many
documents there are. Sequences that are filled alike stay together as a range
of sequence numbers. The documents are then numbered within their length, and
each takes the planned slot of its number.

One plan for all documents wastes the least space, but joins early and late
ones. To keep a training order, it is cut into windows that are planned each on
their own. Only places and lengths are moved for this; the token ids join at
the end.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotherm.llm.columns import documents, stored, text_slices
from isotherm.llm.encoder import shared_encoder
from isotherm.llm.token_counts import tokenizer_definition
from isotherm.llm.token_files import with_end
from isotherm.operators.ordering import with_position

RANKED_TOGETHER = 100_000  # pieces


def plan_slots(counts: dict[int, int], limit: int) -> np.ndarray:
    """Best-fit decreasing over a histogram of lengths.

    A row ``length, first, each, sequence, offset`` says where documents of
    that length go, from number ``first`` on: ``each`` of them one after the
    other into every sequence from ``sequence`` on, beginning at ``offset``.
    Rows are in order of length and number.
    """
    rows, open_, sequences = [], [], 0  # open_: (room left, first sequence, how many)
    for length in sorted(counts, reverse=True):
        left, numbered, rest = counts[length], 0, []
        heapq.heapify(open_)
        while left:
            while open_ and open_[0][0] < length:
                rest.append(heapq.heappop(open_))
            room, first, many = heapq.heappop(open_) if open_ else (limit, sequences, left)
            fresh = first == sequences
            each = room // length
            full, over = divmod(left, each)
            used = min(many, full)
            if used:
                rows.append((length, numbered, each, first, limit - room))
                rest.append((room - each * length, first, used))
                numbered, left = numbered + used * each, left - used * each
            if left and used < many:  # fewer documents than one more sequence takes
                rows.append((length, numbered, over, first + used, limit - room))
                rest.append((room - over * length, first + used, 1))
                used, numbered, left = used + 1, numbered + over, 0
            if fresh:
                sequences += used
            elif used < many:
                rest.append((room, first + used, many - used))
        open_ += rest
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def token_pieces(docs: DataFrame, definition: str, limit: int, end: int) -> DataFrame:
    """Documents (``doc_id, text, place``) as token ids, at most ``limit`` in a piece; the first piece of a longer one takes the rest."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(shared.value)
        for batch in text_slices(batches):
            ids, sizes = with_end(*encoder.encode(batch.column("text")), end)
            many = -(-sizes // limit)
            doc = np.repeat(np.arange(len(sizes)), many)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(many) - many, many)
            first = (sizes - (many - 1) * limit)[doc]
            start = np.where(piece > 0, first + (piece - 1) * limit, 0)
            length = np.where(piece > 0, limit, first)
            ends = np.append(0, 4 * np.cumsum(length)).astype(np.int32)  # pieces follow each other as their ids do
            content = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                 content, batch.column("place").take(pa.array(doc))], ["doc_id", "piece", "start", "length", "ids", "place"])

    return docs.mapInArrow(cut, f"doc_id long, piece int, start long, length long, ids binary, place {docs.schema['place'].dataType.simpleString()}")


def numbered_by_length(pieces: DataFrame) -> DataFrame:
    """Add ``number``, counting the pieces of each length from 0 by ``position``.

    Half of all pieces may have the same length. So positions are split into
    groups of bounded size, which are numbered on their own and moved up by
    the counts of the groups before them.
    """
    rows = pieces.withColumn("group", F.floor(F.col("position") / RANKED_TOGETHER))
    earlier = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("length", "group").agg(F.count(F.lit(1)).alias("many"))
    offsets = counts.select("length", "group", F.coalesce(F.sum("many").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "group").orderBy("position")
    return (rows.withColumn("rank", F.row_number().over(within) - 1).join(offsets, ["length", "group"])
            .withColumn("number", F.col("rank") + F.col("before")).drop("group", "rank", "before"))


def slots_taken(slots: np.ndarray, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of pieces, given by length and number within it, in a plan."""
    size, first, each, sequence, offset = slots.T
    slot = np.searchsorted(size << 44 | first, length << 44 | number, "right") - 1
    ahead = number - first[slot]
    return sequence[slot] + ahead // each[slot], offset[slot] + ahead % each[slot] * length


def _planned_together(pieces: DataFrame, limit: int) -> DataFrame:
    """``key, position, sequence, offset`` of all pieces in one plan."""
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}  # at most ``limit`` rows
    slots = pieces.sparkSession.sparkContext.broadcast(plan_slots(counts, limit))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            taken = slots_taken(slots.value, batch.column("length").to_numpy(), batch.column("number").to_numpy())
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("position"), *map(pa.array, taken)], ["key", "position", "sequence", "offset"])

    return numbered_by_length(pieces).mapInArrow(placed, "key long, position long, sequence long, offset long")


def _planned_by_window(pieces: DataFrame, limit: int, window: int) -> DataFrame:
    """``key, position, sequence, offset`` of pieces, each ``window`` of them planned on their own."""

    def placed(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "ascending"), ("position", "ascending")])
        length = group.column("length").to_numpy()
        sizes, starts, counts = np.unique(length, return_index=True, return_counts=True)
        slots = plan_slots(dict(zip(sizes.tolist(), counts.tolist())), limit)
        sequence, offset = slots_taken(slots, length, np.arange(len(length)) - np.repeat(starts, counts))
        return pa.table({"key": group.column("key"), "position": group.column("position"),
                         "sequence": group.column("window").to_numpy() * window + sequence, "offset": offset})

    windows = pieces.select("key", "position", "length", F.floor((F.col("position") - 1) / window).alias("window"))
    return windows.groupBy("window").applyInArrow(placed, "key long, position long, sequence long, offset long")


def pack(docs: DataFrame, definition: str, limit: int = 1024, end: int = 2, order: Sequence[str] = ("doc_id",),
         window: int | None = None) -> DataFrame:
    """Pack ``docs`` (``doc_id, text`` and the columns of ``order``) into sequences of at most ``limit`` tokens.

    Returns one row per piece: ``doc_id, piece, start, length, ids,
    sequence_id, offset``. ``ids`` holds the piece's tokens as little-endian
    unsigned 32-bit integers; laid at ``offset``, the pieces of a sequence
    fill it from its start without gaps. Sequence ids ascend with the earliest
    document by ``order`` that a sequence holds, and may skip numbers. With a
    ``window``, a sequence only joins pieces of the same so many in that order.
    Every document ends with the id ``end``; a null or empty text is that id
    alone. Repeated rows are packed each. An empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.struct(*order).alias("place"))
    pieces = stored(token_pieces(texts, definition, limit, end).withColumn("key", F.monotonically_increasing_id()), "token-pieces", "zstd")
    light = with_position(pieces.select("key", "length", "piece", "place"), "place", "piece")
    planned = _planned_by_window(light, limit, window) if window else _planned_together(light, limit)
    places = planned.select("key", F.min("position").over(Window.partitionBy("sequence")).alias("sequence_id"), "offset")
    return pieces.drop("place").join(places, "key").drop("key")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where all documents lie in sequences of 1,024 tokens, with a CRC-32 of the ids packed there."""
    return pack(documents(spark, folder), tokenizer_definition()).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
