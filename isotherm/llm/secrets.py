"""Find secrets such as passwords and access keys, scanning every text once.

A text is known by the SHA-256 of its content, and so is each of its earlier
versions. A ledger table records which contents were searched by which version
of which rule, and what they found there. A run searches only what the ledger
lacks: new contents with all rules, known ones with new or changed rules.
Findings are then joined back to every row that holds the content.

Copies of a text are one content, so a group of them is searched once, by one
task, however large it is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm.columns import documents, text_slices
from isotherm.sources import files

LEDGER = "content string, rules array<string>, spans array<struct<rule: string, start: int, stop: int>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a pattern, whose last group must have ``least`` characters or more.

    Raise ``version`` whenever a change alters what the rule finds, so that
    contents searched before are searched again. With ``hints``, only texts
    that hold one of them, in any letter case, are searched.
    """

    kind: str
    pattern: str
    least: int = 0
    hints: tuple[str, ...] = ()
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}/{self.version}"

    def spans(self, text: str, lower: str) -> list[tuple[int, int]]:
        """Start and end of each match, in code points."""
        if self.hints and not any(hint in lower for hint in self.hints):
            return []
        found = re.finditer(self.pattern, text)
        return [match.span() for match in found if len(match[match.re.groups]) >= self.least]


RULES = (
    Rule("assign", r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6,
         ("passw", "secret", "token", "api")),
    Rule("access", "AKIA[A-Z0-9]+", 20, ("akia",)),
    Rule("hex", "[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z0-9]+ )*PRIVATE KEY-----", 0, ("private key",)),
)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """The ledger's rows; none if it does not exist yet."""
    return spark.read.schema(LEDGER).parquet(ledger) if files.exists(spark, ledger) else spark.createDataFrame([], LEDGER)


def _search(rules: Sequence[Rule]):
    by_name = {rule.name: rule for rule in rules}

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = []
            for text, names in zip(batch.column("text").to_pylist(), batch.column("rules").to_pylist()):
                lower = text.lower()
                found.append([{"rule": name, "start": start, "stop": stop}
                              for name in names for start, stop in by_name[name].spans(text, lower)])
            spans = pa.array(found, pa.list_(pa.struct([("rule", pa.string()), ("start", pa.int32()), ("stop", pa.int32())])))
            yield pa.RecordBatch.from_arrays([batch.column("content"), batch.column("rules"), spans], ["content", "rules", "spans"])

    return searched


def find_secrets(docs: DataFrame, ledger: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Search the texts of ``docs`` (``doc_id, text``) and add what is new to the table at ``ledger``.

    Returns ``doc_id, spans`` for every row, with ``rule, start, stop`` of each
    finding by start, then in the order of ``rules``; places are code points,
    the end excluded. A null text counts as empty and has none. Rows that
    repeat or share an id each get their own row. An empty table gives none.

    The ledger grows by one set of files a run, which appear when all are
    written. A run that stops before adds nothing. If two runs search the same
    content at once, their equal findings count once.
    """
    spark, names = docs.sparkSession, [rule.name for rule in rules]
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", F.sha2(text, 256).alias("content"), text.alias("text"))
    every = F.array(*(F.lit(name) for name in names))
    known = read_ledger(spark, ledger).groupBy("content").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("known"))
    # One row stands for all that hold a content, so a text moves only if it is to be searched.
    unseen = (rows.groupBy("content").agg(F.min("doc_id").alias("holder")).join(known, "content", "left")
              .select("content", "holder", F.array_except(every, F.coalesce("known", F.array().cast("array<string>"))).alias("rules"))
              .where(F.size("rules") > 0))
    held = rows.withColumnRenamed("content", "held").join(
        unseen, (F.col("held") == F.col("content")) & F.col("doc_id").eqNullSafe(F.col("holder")))
    held.select("content", "text", "rules").mapInArrow(_search(rules), LEDGER).write.mode("append").parquet(ledger)

    place = F.array_position(every, F.col("span.rule"))
    found = (read_ledger(spark, ledger).select("content", F.explode("spans").alias("span")).where(F.col("span.rule").isin(names))
             .groupBy("content").agg(F.array_sort(F.collect_set(F.struct("span.start", place.alias("place"), "span.stop", "span.rule"))).alias("spans")))
    return rows.drop("text").join(found, "content", "left").select(
        "doc_id", F.transform(F.coalesce("spans", F.array().cast(found.schema["spans"].dataType)),
                              lambda span: F.struct(span.rule.alias("rule"), span.start.alias("start"), span.stop.alias("stop"))).alias("spans"))


def documents_with_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of the secrets in each document; its ledger starts empty."""
    found = find_secrets(documents(spark, folder).select("doc_id", "text"), files.scratch_path(spark, "secrets-ledger"))

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda span: F.substring_index(span.rule, "/", 1).isin(*kinds))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(
            ":", F.substring_index(span.rule, "/", 1), span.start.cast("string"), span.stop.cast("string"))), ",")

    base = ("assign", "access", "hex")
    return found.select(
        "doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(written(of(*base)), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
