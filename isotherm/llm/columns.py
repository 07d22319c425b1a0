"""What every text operator agrees on: words, letter case, and table access.

A **word** is a run of characters other than space and the controls from tab
to carriage return, which is how ``bytes.split`` cuts as well. Only A-Z are
lower-cased, so letters outside ASCII keep their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.sources.files import scratch_path

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]"
SLICE_BYTES = 4 << 20


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a data folder: ``doc_id, text, lang, source, n_chars``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def stored(table: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """``table`` written to a fresh scratch folder and read back, so that Spark knows its size."""
    path = scratch_path(table.sparkSession, label)
    table.write.option("compression", compression).parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def fold(doc_id: str | Column, folds: int = 5) -> Column:
    """A document's fold: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds


def word_count(text: str) -> Column:
    """Number of words in a text column; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def lower_words(text: str | None) -> list[bytes]:
    """A text's words as UTF-8, with A-Z in lower case."""
    return (text or "").encode().lower().split()


def text_slices(batches: Iterator[pa.RecordBatch], text: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that a slice holds about ``limit`` bytes of text.

    Keeps the memory of a task level whatever the batch size of the session.
    A single longer text makes a slice of its own.
    """
    for batch in batches:
        sizes = pc.binary_length(batch.column(text)).fill_null(0).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            if held and held + size > limit:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < batch.num_rows:
            yield batch.slice(start)
