"""Mix sources to target weights, with a curriculum over the training run.

A mix says how many words each source contributes. Sources whose share is
smaller than their text are taken in part, others are repeated. How a source
is spread over the run follows its **weight schedule**, which rises, stays
level or falls with time. The integral of the schedule is the source's
cumulative demand; inverting it gives each document the position at which the
run reaches its words, and sorting by position gives the training order.

Within a source, documents come in the order of a hash of their id. A
histogram of words over that order is enough to find the cut of a partly taken
source and the demand ahead of each document, so no task sees a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm.columns import documents, word_count
from isotherm.sources.files import checkpointed

BINS = 256
_LEVELS = 4  # histogram refinements of the cut; the last bins hold 1 / 256**4 of the order


def fill_targets(sizes: Sequence[float], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight, no more than ``most`` times each size; the excess is shared anew."""
    targets, open_ = [0.0] * len(sizes), [i for i, size in enumerate(sizes) if size]
    total = min(total, most * sum(sizes))
    while open_:
        level = total / sum(weights[i] for i in open_)
        full = [i for i in open_ if most * sizes[i] <= level * weights[i]]
        for i in full or open_:
            targets[i] = most * sizes[i] if full else level * weights[i]
        total -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)] if full else []
    return targets


def order_key(doc_id: str) -> Column:
    """A document's place in its source, evenly spread over 0 to 2**32 - 1; reruns agree."""
    return F.shiftrightunsigned(F.xxhash64(F.col(doc_id), F.lit("mix")), 32)


def _histogram(rows: DataFrame, key: Column) -> dict[tuple, list[int]]:
    """Words by source and bin: at most ``BINS`` numbers for each source."""
    found: dict[tuple, list[int]] = {}
    for source, place, words in rows.groupBy("source", key).agg(F.sum("size")).collect():
        found.setdefault(source, [0] * BINS)[place] = words
    return found


def _cuts(rows: DataFrame, wanted: dict) -> dict:
    """For each source, the key below which documents hold about the wanted number of words."""
    low, left = dict.fromkeys(wanted, 0), dict(wanted)
    for level in range(_LEVELS):
        shift = 24 - 8 * level
        inside = rows
        if level:
            table = rows.sparkSession.createDataFrame([(s, k >> shift + 8) for s, k in low.items()], "source string, bin long")
            inside = rows.alias("r").join(table.alias("t"), F.expr(f"r.source <=> t.source AND shiftright(r.key, {shift + 8}) = t.bin"))
            inside = inside.select("r.*")
        bins = _histogram(inside, F.shiftright("key", shift).bitwiseAND(F.lit(BINS - 1)).cast("int"))
        for source in wanted:
            for place, words in enumerate(bins.get(source, [0] * BINS)):
                if words > left[source]:
                    nearer = level == _LEVELS - 1 and 2 * left[source] > words  # the last bin holds one document
                    low[source] += place + nearer << shift
                    break
                left[source] -= words
            else:
                low[source] += BINS - 1 << shift
    return low


def plan_mix(rows: DataFrame, weights: Sequence[float], slopes: Sequence[float], total: float, most: float) -> DataFrame:
    """One row per source: target, whole copies, cut of a last part copy, schedule and words by bin.

    ``rows``: ``source, key, size``. What the driver gathers is a few hundred
    numbers per source; sources are the entries of a mix, not data.
    """
    bins = _histogram(rows, F.shiftright("key", 24).cast("int"))
    names = sorted(bins, key=lambda name: (name is None, name and name.encode()))
    sizes = [sum(bins[name]) for name in names]
    targets = fill_targets(sizes, [weights[i % len(weights)] for i in range(len(names))], total * sum(sizes), most)
    copies = [int(target // size) if size else 0 for target, size in zip(targets, sizes)]
    part = {name: target - copy * size for name, target, copy, size in zip(names, targets, copies, sizes)}
    cuts = _cuts(rows, part) if names else {}
    plan = []
    for i, name in enumerate(names):
        ahead = [0]
        for words in bins[name]:
            ahead.append(ahead[-1] + words)
        plan.append((name, sizes[i], float(targets[i]), copies[i], cuts[name], slopes[i % len(slopes)], ahead))
    return rows.sparkSession.createDataFrame(
        plan, "mix_source string, source_size long, target double, copies int, cut long, slope double, ahead array<long>")


def scheduled(reached: Column, slope: Column) -> Column:
    """When a schedule of weight ``1 + slope * (2t - 1)`` has met the share ``reached`` of its demand."""
    return F.when(slope == 0, reached).otherwise(
        (slope - 1 + F.sqrt((1 - slope) * (1 - slope) + 4 * slope * reached)) / (2 * slope))


def mixed(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``taken_copies`` and ``positions`` (0 to 1, one for each copy) to rows with ``source, key``."""
    joined = rows.join(plan, F.col("source").eqNullSafe(F.col("mix_source")), "left")
    bin_ = F.shiftright("key", 24).cast("int")
    inside = F.col("key").bitwiseAND(F.lit((1 << 24) - 1)) / F.lit(1 << 24)
    before = F.get("ahead", bin_) + inside * (F.get("ahead", bin_ + 1) - F.get("ahead", bin_))
    joined = (joined.withColumn("words_ahead", before)
              .withColumn("taken_copies", F.col("copies") + (F.col("key") < F.col("cut")).cast("int")))
    reached = lambda copy: F.least(F.lit(1.0), (F.col("words_ahead") + copy * F.col("source_size")) / F.greatest("target", F.lit(1.0)))
    return joined.withColumn("positions", F.when(F.col("taken_copies") > 0, F.transform(
        F.sequence(F.lit(0), F.greatest(F.col("taken_copies") - 1, F.lit(0))), lambda copy: scheduled(reached(copy), F.col("slope"))))
        .otherwise(F.array().cast("array<double>")))


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), slopes: Sequence[float] = (0.5, 0.0, -0.5),
        total: float = 1.5, most: float = 2.0) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of ``docs`` (``doc_id, text, source``).

    Returns one small row per document (``doc_id, size, source_size, target,
    taken, position``, in training order) and the plan behind them. ``total``
    is the mix's size as a share of all words; ``weights`` and ``slopes``
    repeat over the sources in code-point order, null last. A null text has no
    words. Documents without words are taken as often as their neighbours. An
    empty table gives an empty mix. Rows that share an id are taken alike.
    """
    rows = checkpointed(docs.select("doc_id", F.col("source").cast("string"), order_key("doc_id").alias("key"), word_count("text").alias("size")))
    plan = plan_mix(rows, weights, slopes, total, most)
    taken = mixed(rows, plan).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("taken_copies")).alias("taken"),
        F.get("positions", F.lit(0)).alias("position"))
    return taken.orderBy(F.col("position").asc_nulls_last(), "doc_id"), plan


def training_order(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The documents of a planned mix in training order, repeated as often as they are taken; ties go by ``doc_id``.

    Keeps the columns of ``docs``; clashing names cannot arise, since the
    plan's columns are added to a single struct of the row.
    """
    kept = docs.select(F.struct("*").alias("document"), F.col("source").cast("string"), order_key("doc_id").alias("key"))
    return mixed(kept, plan).select("document", F.explode("positions").alias("position")).orderBy("position", "document.doc_id").select("document.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix takes that weighs the sources 3, 1, 2 in turn."""
    return mix(documents(spark, folder))[0]
