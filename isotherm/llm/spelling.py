"""Group the spellings of a word: frequent words that differ by one letter.

All words form a trie. Its nodes are the beginnings at which words part, and
its edges carry the letters between two nodes, so a long word has few of them.
The edges are a table. A search state is a word's remaining letters, the node
reached, and whether an edit was made on the way there. All states move on by
joining with the edges, one level of the trie at a time. A state that ends with
an edit where a word ends has found a neighbour.

Near the root nearly every edit leads somewhere. So a state starts at the first
half of its word, read without an edit. Two words that differ in their first
halves agree in the second ones, so they meet in a second trie, of the words
read backwards.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce
from zlib import crc32

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm.columns import documents, stored, text_slices

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
SLIP = 199  # one in so many words of a text is read with a letter missing
END = ""


def as_read(doc_id: object, run: str) -> str:
    """A word as a careless reader has it: by chance, set by document and word, one letter is missing."""
    chance = crc32(f"{doc_id}:{run}".encode())
    if chance % SLIP:
        return run
    place = chance % len(run)
    return run[:place] + run[place + 1:]


def frequent_words(docs: DataFrame, read: Callable[[object, str], str], least_letters: int, least: int) -> DataFrame:
    """``word, n`` of all words with at least so many letters and occurrences."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            times: Counter[str] = Counter()
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                for run, count in Counter(LETTERS.findall((text or "").encode().lower().decode())).items():
                    if len(run) >= least_letters:
                        times[read(doc_id, run)] += count
            kept = [(word, count) for word, count in times.items() if len(word) >= least_letters]
            yield pa.RecordBatch.from_arrays([pa.array([word for word, _ in kept], pa.string()), pa.array([count for _, count in kept], pa.int64())], ["word", "n"])

    words = docs.select("doc_id", "text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return stored(words.where(F.col("n") >= least), "words")


def _half(length: int, backwards: bool) -> int:
    """Letters that are read without an edit; the halves of both directions make up the word."""
    return length - length // 2 if backwards else length // 2


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The beginnings of each word (``key, word``), forwards and backwards, from one letter less than half of it on.

    ``node`` names a beginning and ``next`` is the letter after it. ``rest``
    has the letters left at the half, where searches set out, and is null elsewhere.
    """
    for batch in batches:
        rows = []
        for key, word in zip(batch.column("key").to_pylist(), batch.column("word").to_pylist()):
            for backwards in (False, True):
                letters, half = word[::-1] if backwards else word, _half(len(word), backwards)
                first = max(half - 1, 0)
                read = xxhash.xxh64(letters[:first].encode(), seed=int(backwards))
                for depth in range(first, len(letters) + 1):
                    rows.append((key, backwards, depth, read.intdigest() - (1 << 63), letters[depth:depth + 1], letters[half:] if depth == half else None))
                    read.update(letters[depth:depth + 1].encode())
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(
                zip(*rows) if rows else [()] * 6, (pa.int64(), pa.bool_(), pa.int32(), pa.int64(), pa.string(), pa.string()))],
            ["key", "backwards", "depth", "node", "next", "rest"])


def trie(words: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Edges of each node (``node, edges``), word ends (``node, key``) and first search states of ``words`` (``key, word``)."""
    beginnings = stored(words.select("key", "word").mapInArrow(
        _beginnings, "key long, backwards boolean, depth int, node long, next string, rest string"), "beginnings")
    parting = beginnings.groupBy("node").agg(
        (F.min("next") != F.max("next")).alias("parts"), F.max(F.col("rest").isNotNull()).alias("starts"), F.min("next").alias("least"))
    nodes = parting.where(F.col("parts") | F.col("starts") | (F.col("least") == END)).select("node")
    path = F.array_sort(F.collect_list(F.struct("depth", "node")))
    paths = beginnings.join(nodes, "node").groupBy("key", "backwards").agg(path.alias("path")).join(words.select("key", "word"), "key")
    letters = F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word"))
    steps = F.transform(F.slice("path", 2, F.size("path")), lambda to, i: F.struct(
        F.get("path", i).node.alias("node"), letters.substr(F.get("path", i).depth + 1, to.depth - F.get("path", i).depth).alias("label"), to.node.alias("child")))
    edges = paths.select(F.inline(steps)).groupBy("node").agg(F.collect_set(F.struct("label", "child")).alias("edges"))
    ends = beginnings.where(F.col("next") == END).select("node", "key")
    starts = beginnings.where("rest IS NOT NULL").select("key", "node", F.explode(_arrived(F.col("rest"))).alias("state")).select("key", "node", "state.*")
    return stored(edges, "edges"), ends, starts


def _arrived(rest: Column) -> Column:
    """States at a node reached without an edit: go on, or leave out the word's last letter."""
    go_on = F.struct(rest.alias("rest"), F.lit(False).alias("edited"))
    return F.when(F.length(rest) == 1, F.array(go_on, F.struct(F.lit("").alias("rest"), F.lit(True).alias("edited")))).otherwise(F.array(go_on))


def _after(label: Column, rest: Column) -> Column:
    """States after an edge: the word has its letters, or one in place of a later one, or one more."""
    def edited(more: int) -> Column:
        size = F.length(label) + more
        part = rest.substr(F.lit(1), size)
        one_edit = (F.length(rest) >= size) & (F.levenshtein(label, part, 1) == 1)
        return F.when(one_edit if more else one_edit & (part < label), F.struct(_without(rest, size).alias("rest"), F.lit(True).alias("edited")))

    return F.when(rest.startswith(label), _arrived(_without(rest, F.length(label)))).otherwise(F.array_compact(F.array(edited(0), edited(1))))


def _without(rest: Column, size: Column) -> Column:
    return rest.substr(size + 1, F.length(rest))


def near_words(words: DataFrame) -> DataFrame:
    """``key, near`` for every two of ``words`` (``key, word``) that differ by one letter, in both orders.

    The search goes from the longer word to the shorter one, and from the
    earlier letter to the later one.
    """
    edges, ends, states = trie(words)
    states = stored(states, "states")
    found = [states.where("edited AND rest = ''").select("key", "node")]
    while not states.isEmpty():
        def moved(edge: Column) -> Column:
            exact = F.struct(_without(F.col("rest"), F.length(edge.label)).alias("rest"), F.lit(True).alias("edited"))
            after = F.when(~F.col("edited"), _after(edge.label, F.col("rest"))).when(F.col("rest").startswith(edge.label), F.array(exact))
            return F.transform(after, lambda state: F.struct(edge.child.alias("node"), state.rest.alias("rest"), state.edited.alias("edited")))

        states = stored(states.where("NOT edited OR rest != ''").join(edges, "node").select(
            "key", F.inline(F.flatten(F.array_compact(F.transform("edges", moved))))), "states")
        found.append(states.where("edited AND rest = ''").select("key", "node"))
    one_way = reduce(DataFrame.unionByName, found).join(ends.withColumnRenamed("key", "near"), "node").select("key", "near")
    return one_way.select(F.explode(F.array(F.struct("key", "near"), F.struct(F.col("near").alias("key"), F.col("key").alias("near")))).alias("pair")).select("pair.*").distinct()


def group_spellings(words: DataFrame, ratio: int = 5) -> DataFrame:
    """Find the usual form of each of ``words`` (``word``, unique, and its count ``n``).

    Two words are near if one inserted, deleted or replaced letter turns one
    into the other. A word's ``form`` is the most frequent near word (of equal
    ones the first in code-point order), if that is ``ratio`` times as
    frequent, else null. ``root`` follows the forms to the last one.

    Returns ``word, form, root, n, n_near, form_n``. An empty table gives no rows.
    """
    words = words.select(F.xxhash64("word").alias("key"), "word", "n")
    other = words.select(F.col("key").alias("near"), F.col("word").alias("near_word"), F.col("n").alias("near_n"))
    # Beginnings go by hash, so the few pairs found are checked letter by letter.
    pairs = near_words(words).join(words, "key").join(other, "near").where(F.levenshtein("word", "near_word", 1) == 1)
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near_word"))
    near = pairs.groupBy("word").agg(F.count("near").alias("n_near"), best.alias("best"))
    usual = -F.col("best.less") >= ratio * F.col("n")
    formed = stored(words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.near_word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n")), "forms")

    # Each round doubles how many forms a root is ahead of its word. Counts grow by the ratio with each form, so there are few.
    ahead = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(ahead.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        ahead = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            break
    return formed.join(ahead, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Forms of all words with six letters and five occurrences or more in ``documents``, as a careless reader has them."""
    return group_spellings(frequent_words(documents(spark, folder), as_read, 6, 5))
