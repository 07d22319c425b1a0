"""From raw documents to packed training sequences.

Each stage works on what the one before it kept. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm.boilerplate import remove_spread_lines
from isotherm.llm.columns import WORD, documents, fold, stored
from isotherm.llm.fingerprints import near_duplicates
from isotherm.llm.mixing import mix, training_order
from isotherm.llm.packing import pack
from isotherm.llm.quality import ACCEPT, learn_quality, quality_score
from isotherm.llm.token_counts import tokenizer_definition
from isotherm.sources.files import scratch_path

WINDOW = 10_000  # pieces that are packed together


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Null and empty texts are scored like any other, and repeated rows alike. An
    empty table stays empty.
    """
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    model = learn_quality(docs, labels, fold("doc_id") != 0)
    return docs.where(quality_score(spark, model) >= ACCEPT)


def drop_spread_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that many sources share, and the documents that held nothing else.

    Null texts, and those without such a line, stay as they are. Rows that
    share an id lose the same lines. An empty table stays empty.
    """
    cleaned = remove_spread_lines(docs.select(F.struct("*").alias("document"), "doc_id", "source", "text"))
    changed = F.col("removed_lines") > 0
    new = {"text": F.col("text"), "n_chars": F.when(changed, F.length("text")).otherwise(F.col("document.n_chars"))}
    return cleaned.where(~changed | F.col("text").rlike(WORD)).select(
        *(new.get(name, F.col(f"document.`{name}`")).cast(docs.schema[name].dataType).alias(name) for name in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group with nearly equal fingerprints.

    Rows are told apart by number, so equal ids mean nothing. Null and empty
    texts form one group. An empty table stays empty.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "numbered", "zstd")
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "document.text"))
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row"))
    return rows.join(kept, "row", "left_semi").select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source to its target, repeating documents where needed, in training order.

    Texts without words are taken as often as their neighbours, and rows that
    share an id alike. An empty table stays empty.
    """
    return training_order(docs, mix(docs)[1])


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the mix into sequences of 1,024 tokens, which follow the order of its files and rows.

    A sequence only joins pieces of the same ``WINDOW``, so early documents stay early.

    A null or empty text is an end mark alone. An empty table gives no rows.
    """
    places = docs.select("*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    return pack(places, tokenizer_definition(), order=["file", "row"], window=WINDOW)


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_spread_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; each result but the last is written and read back."""
    docs = documents(spark, folder)
    for name, stage in STAGES[:-1]:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, folder)
