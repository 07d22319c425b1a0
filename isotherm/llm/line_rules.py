"""Quality rules for web text: repetition inside a document and lines shared on its host.

Three signs of poor text are counted in each document: repeated lines,
repeated runs of five words, and markup characters. A fourth comes from
comparing documents: a line that many documents of one host carry is a menu, a
notice or a template. Such lines are taken out of the text, and a document that
keeps too little without them is rejected.

Everything is built from DataFrame functions. A document's lines are reduced
to one small row for each distinct line before any row moves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm.boilerplate import line_hash, text_lines
from isotherm.llm.columns import SPACE, WORD, documents, word_count

RUN = 5


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once even if ``body`` uses it for every array element."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column) -> Column:
    """How many words lie in a run of five that the text holds twice or more, the first included.

    Runs are sorted by hash with their place in the low bits, so equal ones
    become neighbours without comparing each with each.
    """
    def hashes(word: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(word) - RUN),
                           lambda i: F.xxhash64(*(F.get(word, i + k) for k in range(RUN))))

    def repeats(runs: Column) -> Column:
        place_bits = F.pow(F.lit(2), F.length(F.bin(F.size(runs)))).cast("long") - 1

        def neighbours(mask: Column) -> Column:
            placed = F.sort_array(F.transform(runs, lambda run, i: run.bitwiseAND(F.bitwise_not(mask)).bitwiseOR(i.cast("long"))))
            return _let(placed, lambda line: F.filter(F.transform(line, lambda entry, k: F.when(
                same(entry, F.get(line, k - 1), mask) | same(entry, F.get(line, k + 1), mask), entry.bitwiseAND(mask))),
                lambda place: place.isNotNull()))

        def same(one: Column, other: Column, mask: Column) -> Column:
            return F.coalesce(F.get(runs, one.bitwiseAND(mask).cast("int")) == F.get(runs, other.bitwiseAND(mask).cast("int")), F.lit(False))

        return _let(F.sort_array(_let(place_bits, neighbours)), covered)

    def covered(places: Column) -> Column:
        lengths = F.transform(places, lambda place, k: F.least(F.lit(RUN).cast("long"), F.coalesce(F.get(places, k + 1) - place, F.lit(RUN).cast("long"))))
        return F.aggregate(lengths, F.lit(0).cast("long"), lambda total, length: total + length)

    counted = _let(_let(words, hashes), lambda runs: F.when(F.size(F.array_distinct(runs)) < F.size(runs), repeats(runs)).otherwise(0))
    return F.when(F.size(words) > RUN, counted).otherwise(0).cast("long")


def text_statistics(docs: DataFrame, *kept: str) -> DataFrame:
    """``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of each row, after the columns ``kept``."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    words = F.array_remove(F.split(text, f"{SPACE}+"), "")
    return docs.select(
        F.struct(*kept).alias("row"),
        _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words"))).alias("w"),
        (F.length(text) - F.regexp_count(text, F.lit(SPACE))).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _let(lines, lambda line: F.size(line) - F.size(F.array_distinct(line))).cast("long").alias("n_dup_lines"),
    ).select("row.*", "w.n_words", "word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words")


def host_lines(docs: DataFrame, host: str) -> DataFrame:
    """``doc_id, host, line``: each document's distinct lines by hash.

    Lines are compared in lower case with single spaces. Lines without a word are left out.
    """
    worded = F.filter(text_lines(), lambda line: line.rlike(WORD))
    return docs.select("doc_id", F.col(host).alias("host"), F.explode(F.transform(worded, line_hash)).alias("line")).distinct()


def apply_rules(docs: DataFrame, host: str = "source", most_share: float = 0.1, most_documents: int = 20, least_content: float = 0.5,
                least_words: int = 10, most_repeated: float = 0.2) -> DataFrame:
    """Judge each document of ``docs`` (``doc_id, text`` and the ``host`` column) and clean its text.

    A line found in more than ``most_share`` of a host's documents is removed
    there, if these are more than ``most_documents``; a share is no sign on a
    small host. ``text`` is what remains, and ``removed_words`` tells how
    many words went. The other columns describe the text as it was. ``kept`` is false for a document with fewer than
    ``least_words`` words, with more than ``most_repeated`` of its words in
    repeated runs, or with less than ``least_content`` of its words left.

    A null text has no words and stays null. Documents with a null host form one host. Rows
    that share an id count as one document when lines are compared, and each
    gets its own row in the result. An empty table gives none.
    """
    lines = host_lines(docs, host)
    sizes = docs.groupBy(F.col(host).alias("on")).agg((F.count(F.lit(1)) * most_share).alias("most"))
    frequent = (lines.groupBy("host", "line").count().where(F.col("count") > most_documents)
                .join(sizes, F.col("host").eqNullSafe(F.col("on"))).where(F.col("count") > F.col("most")).select("host", "line"))
    removed = (lines.alias("l").join(frequent.alias("f"), F.expr("l.line = f.line AND l.host <=> f.host"))
               .groupBy(F.col("l.doc_id").alias("found"), F.col("l.host").alias("on")).agg(F.collect_set("l.line").alias("taken")))
    described = text_statistics(docs.select("doc_id", "text", F.col(host).alias("host")), "doc_id", "text", "host")
    joined = described.join(removed, F.col("doc_id").eqNullSafe(F.col("found")) & F.col("host").eqNullSafe(F.col("on")), "left")
    remaining = F.array_join(F.filter(text_lines(), lambda line: ~F.array_contains("taken", line_hash(line))), "\n")
    cleaned = joined.withColumn("text", F.when(F.col("taken").isNull(), F.col("text")).otherwise(remaining))
    judged = cleaned.withColumn("left", F.when(F.col("taken").isNull(), F.col("n_words")).otherwise(word_count("text")))
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * int(100 * most_repeated))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (F.col("left") >= F.col("n_words") * least_content)).alias("kept"), (F.col("n_words") - F.col("left")).alias("removed_words"), "text")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality rules over all documents, each source being a host."""
    return apply_rules(documents(spark, folder)).drop("text")
