"""Texts written as token ids in a compact binary format, and read back.

A **token file** is one part of a Parquet table; the parts follow each other
in the order of document ids. A row holds a stretch of documents: their ids
and token counts, and all their tokens in Simple-8b words with the places of
the blocks (:mod:`isotherm.llm.simple8b`). ``before`` counts the tokens that
the part holds before the row. Every document ends with one end token.

Spark's writer commits the parts, so lost executors leave no half-written
file, and any store that Spark reads will do.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotherm.llm import simple8b
from isotherm.llm.columns import documents, text_slices
from isotherm.llm.encoder import shared_encoder
from isotherm.llm.token_counts import tokenizer_definition
from isotherm.sources.files import scratch_path

ROW = pa.schema([("part", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                 ("sizes", pa.list_(pa.int64())), ("blocks", pa.binary()), ("words", pa.binary())])
ROW_DDL = "part int, before long, doc_ids array<long>, sizes array<long>, blocks binary, words binary"


def with_end(ids: np.ndarray, sizes: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of consecutive texts with the id ``end`` after each text."""
    return np.insert(ids, np.cumsum(sizes), end), sizes + 1


def write_token_files(docs: DataFrame, definition: str, folder: str, end: int = 0) -> None:
    """Write ``docs`` (``doc_id, text``) as token files under ``folder``, which must not exist.

    Null and empty texts hold the end token only. Rows that share an id are
    written one after the other in the order of their texts; a null id comes
    first. Each text is moved once, to the part that its id falls in.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = shared_encoder(shared.value), 0
        for batch in text_slices(batches):
            ids, sizes = with_end(*encoder.encode(batch.column("text")), end)
            words, blocks = simple8b.encode(ids)
            yield pa.RecordBatch.from_pylist([{
                "part": TaskContext.get().partitionId(), "before": before, "doc_ids": batch.column("doc_id").to_pylist(),
                "sizes": sizes.tolist(), "blocks": blocks.astype(np.uint32).tobytes(), "words": words.tobytes(),
            }], ROW)
            before += len(ids)

    rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    rows.mapInArrow(encoded, ROW_DDL).write.option("compression", "none").parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each document in the token files.

    ``start`` counts the tokens of all documents before it; ``ids_crc32`` is
    the CRC-32 of its ids as little-endian unsigned 32-bit integers.
    """

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.array(row["sizes"], np.int64)
                ids = simple8b.decode(np.frombuffer(row["words"], np.uint64), np.frombuffer(row["blocks"], np.uint32),
                                      int(sizes.sum())).astype("<u4").tobytes()
                ends = np.append(0, np.cumsum(sizes))
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["part"]] * len(sizes), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                    pa.array(ends[:-1] + row["before"]), pa.array(sizes),
                    pa.array([zlib.crc32(ids[a:b]) for a, b in zip((4 * ends).tolist(), (4 * ends[1:]).tolist())], pa.int64()),
                ], ["part", "doc_id", "start", "n_tokens", "ids_crc32"])

    table = spark.read.schema(ROW_DDL).parquet(folder)
    parts = table.groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("held"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each part
    offsets = parts.select("part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("offset"))
    documents_read = table.mapInArrow(decoded, "part int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return documents_read.join(offsets, "part").select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write all documents as token files under ``output`` (a new scratch folder) and read them back."""
    output = output or scratch_path(spark, "token-files")
    write_token_files(documents(spark, folder), tokenizer_definition(), output)
    return read_token_files(spark, output)
