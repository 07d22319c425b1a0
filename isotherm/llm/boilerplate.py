"""Remove lines that have spread over many sites.

How far a line has spread is the number of distinct sites that carry it. A
HyperLogLog sketch for each line takes a fixed few bytes whatever the line's
fame, and sketches of the same line merge before and after the shuffle. An
estimate near the threshold decides nothing: those lines get an exact count.

Short lines recur by chance, so they need many sites. A long line does not: it
has spread as soon as a second site carries it, which the smallest and the
largest site tell without a count.

One document keeps each spread line, the one with the smallest id, so text
that was copied as a whole survives once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm.columns import WORD, documents
from isotherm.sources.files import checkpointed

SKETCH_ERROR = 0.2  # relative standard deviation of the spread estimate: 32 registers a line


def line_hash(line: Column) -> Column:
    """Hash of a line in lower case with single spaces."""
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(line, "[\\x20\\x09\\x0B-\\x0D]+", " "))))


def text_lines(text: str = "text") -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n")


def spread_lines(lines: DataFrame, least_sites: int) -> DataFrame:
    """``line, keeper`` for the lines on ``least_sites`` distinct sites or more, long ones on two or more.

    ``lines``: ``doc_id, site, line, is_long``. A null site counts as none.
    """
    site = F.when(F.col("site").isNotNull(), F.xxhash64("site"))
    found = lines.groupBy("line", "is_long").agg(
        F.approx_count_distinct("site", SKETCH_ERROR).alias("sites"), F.min("doc_id").alias("keeper"),
        (F.min(site) < F.max(site)).alias("shared"))
    spread = found.where(~F.col("is_long"))
    wide = spread.where(F.col("sites") >= least_sites * (1 - 2.5 * SKETCH_ERROR))
    sure = F.col("sites") > least_sites * (1 + 5 * SKETCH_ERROR)
    by_site = lines.groupBy("line", "site").agg(F.min("doc_id").alias("keeper"))
    exact = (by_site.join(wide.where(~sure).select("line"), "line")
             .groupBy("line").agg(F.count("site").alias("sites"), F.min("keeper").alias("keeper"))
             .where(F.col("sites") >= least_sites))
    certain = found.where(F.when(F.col("is_long"), F.col("shared")).otherwise(sure))
    return certain.select("line", "keeper").unionByName(exact.select("line", "keeper"))


def remove_spread_lines(docs: DataFrame, site: str = "source", least_sites: int = 10, least_words: int = 3,
                        long_words: int = 20) -> DataFrame:
    """``docs`` with the text of each document freed of lines on ``least_sites`` sites or more.

    Lines of ``long_words`` words or more are taken out from two sites on.
    Adds ``removed_lines``, the number of lines taken out; a column of that name is
    replaced. Lines with fewer
    than ``least_words`` words stay, as short lines recur by chance. Other
    lines keep their text and order. A null text stays null. Rows that share
    an id are treated as one document. An empty table stays empty.
    """
    counted = F.transform(text_lines(), lambda line: F.struct(line.alias("line"), F.regexp_count(line, F.lit(WORD)).alias("words")))
    wordy = F.transform(F.filter(counted, lambda line: line.words >= least_words), lambda line: F.struct(
        line_hash(line.line).alias("line"), (line.words >= long_words).alias("is_long")))
    hashed = checkpointed(docs.select("doc_id", F.col(site).alias("site"), F.array_distinct(wordy).alias("lines")))
    lines = hashed.select("doc_id", "site", F.inline("lines"))
    taken = (lines.select("doc_id", "line").join(spread_lines(lines, least_sites), "line")
             .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
             .groupBy("doc_id").agg(F.collect_set("line").alias("taken")).withColumnRenamed("doc_id", "found"))
    document = docs.select(F.struct("*").alias("document"), "doc_id", "text")
    joined = document.join(taken, F.col("doc_id").eqNullSafe(F.col("found")), "left")
    left = F.filter(text_lines(), lambda line: ~F.array_contains("taken", line_hash(line)))
    cleaned = joined.withColumn("left", F.when(F.col("taken").isNotNull() & F.col("text").isNotNull(), left))
    return cleaned.select(
        *(F.coalesce(F.array_join("left", "\n"), "text").alias(name) if name == "text" else F.col(f"document.`{name}`") for name in docs.columns if name != "removed_lines"),
        F.when(F.col("left").isNotNull(), F.size(text_lines()) - F.size("left")).otherwise(0).alias("removed_lines"))


def cleaned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that ten or more sources share, or two if the line is long."""
    return remove_spread_lines(documents(spark, folder).select("doc_id", "source", "text"))
