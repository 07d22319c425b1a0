"""Near-duplicate embeddings found through the order of their nearest pivots.

A vector is described by the reference points, or pivots, nearest to it, in
order. Vectors that nearly coincide see nearly the same pivots first, so they
are looked up in inverted lists instead of being compared with every other
vector. A vector is posted under its first few pivots, its homes. Two vectors
of a list are compared if they share another pivot besides it, two at least.
They may meet several times; the pair counts where their first common home and
their first other common pivot come together.

Pivots grow in number with the square root of the table, so pairs of pivots
grow with the table itself and a vector is compared with about as many others
at every size.

The check is the exact cosine in double precision. Equal vectors are looked up
once. A list longer than a block is dealt over several tasks, each of which
compares one block with another.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm.components import components, smallest_reachable
from isotherm.sources.files import checkpointed

LEAST_PIVOTS = 128
NEAREST = 10  # pivots that describe a vector
BLOCK = 2_000
GROUP = ["label", "size", "list", "block", "other_block"]


def pivots_for(vectors: int) -> int:
    """How many pivots serve a group of vectors: six times the square root of their number."""
    return max(LEAST_PIVOTS, round(6 * math.sqrt(vectors)))


def homes_for(count: int) -> int:
    """How many of its nearest pivots a vector is posted under; with more pivots, near vectors agree less on the first."""
    return max(4, (count.bit_length() - 1) // 3 + 1)


@lru_cache(maxsize=4)
def pivots(size: int, count: int) -> np.ndarray:
    """Reference directions for vectors of a size; fixed, so every task sees the same."""
    points = np.random.default_rng(size).standard_normal((count, size))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one in double precision, without overflow on the way."""
    scaled = vectors.astype(np.float64)
    scaled /= np.abs(scaled).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def nearest_pivots(vectors: np.ndarray, count: int) -> np.ndarray:
    """The numbers of each unit vector's nearest pivots among ``count``, nearest first."""
    closeness = vectors @ pivots(vectors.shape[1], count).T
    near = np.argpartition(-closeness, NEAREST, axis=1)[:, :NEAREST]
    order = np.argsort(-np.take_along_axis(closeness, near, axis=1), axis=1, kind="stable")
    return np.take_along_axis(near, order, axis=1)


def _describe(count: int):
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rows of each batch with the nearest pivots of their vectors."""
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes).tolist():
                same = batch.filter(pa.array(sizes == size))
                for start in range(0, same.num_rows, 256):
                    part = same.slice(start, 256)
                    near = nearest_pivots(unit(part.column("embedding").flatten().to_numpy().reshape(-1, size)), count)
                    ends = pa.array(np.arange(len(near) + 1, dtype=np.int32) * NEAREST)
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns, pa.ListArray.from_arrays(ends, pa.array(near.ravel().astype(np.int32)))],
                        [*part.schema.names, "near"])

    return described


def meeting(one: np.ndarray, other: np.ndarray, homes: int) -> tuple[np.ndarray, np.ndarray]:
    """The first home that the vectors of each pair share, and the first other pivot; above all pivots if none."""
    none = np.iinfo(one.dtype).max
    home = np.where((one[:, :homes, None] == other[:, None, :homes]).any(axis=2), one[:, :homes], none).min(axis=1)
    shared = (one[:, :, None] == other[:, None, :]).any(axis=2) & (one != home[:, None])
    return home, np.where(shared, one, none).min(axis=1)


def _compare(group: pa.Table, least: float, homes: int) -> pa.RecordBatch:
    """Links found in whole lists (sorted by ``GROUP``): each row's count, and one linked id."""
    keys = np.stack([group.column(name).to_numpy() for name in GROUP], axis=1)
    ids, copies = group.column("vec_id").to_numpy(), group.column("copies").to_numpy()
    side, lists = group.column("side").to_numpy(), group.column("list").to_numpy()
    near = group.column("near").combine_chunks().flatten().to_numpy().reshape(-1, NEAREST)
    number = np.cumsum(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))
    whole = keys[:, 3] == keys[:, 4]
    found, one, other = np.zeros(len(ids), np.int64), [], []
    sizes = group.column("size").to_numpy()
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        vectors = unit(group.column("embedding").take(pa.array(rows)).combine_chunks().flatten().to_numpy().reshape(-1, size))
        # Within a list, the vectors that share a second pivot come to stand together.
        place, column = np.nonzero(near[rows] != lists[rows, None])
        second = near[rows[place], column]
        order = np.lexsort((second, number[rows[place]]))
        place, second = place[order], second[order]
        row = rows[place]
        new = np.append(True, (second[1:] != second[:-1]) | (number[row[1:]] != number[row[:-1]]))
        end = np.append(np.flatnonzero(new)[1:], len(row))[np.cumsum(new) - 1]
        left, apart = np.arange(len(row)), 1
        while len(left := left[left + apart < end[left]]):
            # Two different blocks are compared with each other only, a block with itself in full.
            pairs = left[whole[row[left]] | (side[row[left]] != side[row[left + apart]])]
            for at in range(0, len(pairs), 65536):
                a = pairs[at:at + 65536]
                a = a[np.einsum("ij,ij->i", vectors[place[a]], vectors[place[a + apart]]) >= least]
                i, j = row[a], row[a + apart]
                home, shared = meeting(near[i], near[j], homes)
                first = (home == lists[i]) & (shared == second[a])
                i, j = i[first], j[first]
                np.add.at(found, i, copies[j])
                np.add.at(found, j, copies[i])
                one.append(i)
                other.append(j)
            apart += 1
    root = smallest_reachable(np.concatenate(one), np.concatenate(other), len(ids)) if one else np.arange(len(ids))
    linked = np.flatnonzero(found)
    return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]]), pa.array(found[linked])], ["a", "b", "links"])


def _compare_lists(least: float, homes: int):
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            last = [batch.column(name)[batch.num_rows - 1] for name in GROUP]
            same = np.logical_and.reduce([batch.column(name).to_numpy() == value.as_py() for name, value in zip(GROUP, last)])
            cut = int(np.argmax(same))  # where the batch's last list begins, which the next batch may continue
            if cut or held and any(held[-1].column(name)[held[-1].num_rows - 1] != value for name, value in zip(GROUP, last)):
                done = pa.Table.from_batches([*held, batch.slice(0, cut)])
                yield _compare(done, least, homes)
                held = []
            held.append(batch.slice(cut))
        if held:
            yield _compare(pa.Table.from_batches(held), least, homes)

    return compared


def _dealt(postings: DataFrame) -> DataFrame:
    """Lists with their vectors together; a list over ``BLOCK`` rows as one group for each two of its blocks."""
    long_lists = (postings.groupBy("label", "size", "list").count().where(F.col("count") > BLOCK)
                  .withColumn("blocks", F.ceil(F.col("count") / BLOCK).cast("int")).drop("count"))
    rows = postings.join(long_lists, ["label", "size", "list"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    rows = rows.withColumn("side", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    rows = rows.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.withColumn("block", F.least("side", "with")).withColumn("other_block", F.greatest("side", "with"))
    return rows.drop("blocks", "with").repartition(*GROUP).sortWithinPartitions(*GROUP)


def near_vectors(table: DataFrame, least: float = 0.93) -> DataFrame:
    """Link the vectors of ``table`` (``vec_id, embedding, label``) with equal labels and a cosine of ``least`` or more.

    Returns one row per row: ``vec_id, n_links`` (other vectors linked
    directly), ``component_id`` (smallest ``vec_id`` reachable over links,
    itself included) and ``kept``, true for the one vector that stands for its
    component. A vector with a null label links with nothing, nor does one
    that is null, empty or zero or holds a null or non-finite component.
    Vectors of different sizes never link. Repeated rows are links of each
    other. An empty table gives no rows.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.col("label").isNotNull() & F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = table.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
    distinct = checkpointed(rows.where(usable).groupBy("label", "embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")).withColumn("size", F.size("embedding")))
    largest = distinct.groupBy("label", "size").count().agg(F.max("count")).first()[0] or 0
    count = pivots_for(largest)
    homes = homes_for(count)
    kind = dict(table.dtypes)["embedding"]
    described = checkpointed(distinct.select("vec_id", "copies", "label", "size", "embedding").mapInArrow(
        _describe(count), f"vec_id long, copies long, label long, size int, embedding {kind}, near array<int>"))
    postings = described.withColumn("list", F.explode(F.slice("near", 1, homes)))
    found = checkpointed(_dealt(postings).mapInArrow(_compare_lists(least, homes), "a long, b long, links long"))
    links = found.groupBy(F.col("a").alias("vec_id")).agg(F.sum("links").alias("links"))
    joined = components(found.select("a", "b")).select(F.col("node").alias("vec_id"), "component")
    grouped = distinct.join(links, "vec_id", "left").join(joined, "vec_id", "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component", "vec_id").alias("component"))
    return rows.join(grouped, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        (F.col("vec_id") == F.coalesce("component", "vec_id")).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all rows of ``embeddings``."""
    return near_vectors(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))
