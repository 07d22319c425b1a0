"""Score texts with a language model learned from the corpus.

A text is a sequence of words and one end mark. The model holds every word and
every n-gram of two and three words, and reads texts with a weighted backoff
automaton (:mod:`isotherm.llm.backoff_automaton`). A word that the corpus does
not hold costs the share kept for new ones.

The model grows with the corpus, so no task holds it. Texts are kept in slices
of a few megabytes. Each slice asks for the n-grams it has, and says how often
it has them itself, in sorted blocks: one for each range of keys. The task of a
range adds up what all slices say and answers each with a list of counts, in
the order of its block. So an n-gram crosses the network once for each slice
that has it, in about five bytes, and comes back as a number.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm.backoff_automaton import Automaton, Passage
from isotherm.llm.columns import documents, fold, lower_words, stored, text_slices

_SLICES = "doc_id array<long>, learned array<boolean>, tokens long, content binary"
_BLOCKS = "slice long, length int, range int, keys binary, times binary"


def spelled(texts: list[str | None]) -> bytes:
    """Texts with a space after each word and a line break after each text."""
    return b"".join(b" ".join([*lower_words(text), b"\n"]) for text in texts)


def passage(content: bytes) -> Passage:
    """The tokens of spelled texts: each word, and an end mark after each text."""
    letters = np.frombuffer(content, np.uint8)
    ends = np.flatnonzero((letters == 0x20) | (letters == 0x0A)) + 1
    coded = pa.Array.from_buffers(
        pa.large_binary(), len(ends), [None, pa.py_buffer(np.append(0, ends).astype(np.int64)), pa.py_buffer(content)]).dictionary_encode()
    keys = hashes(coded.dictionary.to_numpy(zero_copy_only=False))
    order = np.argsort(keys)
    sizes = np.diff(np.append(-1, np.flatnonzero(letters[ends - 1] == 0x0A)))
    return Passage(np.argsort(order)[coded.indices.to_numpy()], keys[order], sizes, int(np.searchsorted(keys[order], _END)))


def hashes(values: Iterable[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(value) for value in values], np.uint64)


_END = hashes([b"\n"])[0]


def squeezed(content: bytes) -> bytes:
    """Compressed bytes, with their number in front."""
    return len(content).to_bytes(8, "little") + pa.compress(content, "zstd", asbytes=True)


def released(content: bytes) -> bytes:
    return pa.decompress(content[8:], int.from_bytes(content[:8], "little"), "zstd", asbytes=True)


def packed(numbers: np.ndarray) -> bytes:
    """Numbers with all first bytes together, then all second bytes and so on, so that small ones compress well."""
    return squeezed(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes())


def unpacked(content: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(released(content), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        content = [spelled([text]) for text in batch.column("text").to_pylist()]
        sizes = np.array([text.count(b" ") + 1 for text in content])
        lists = [pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(name)) for name in ("doc_id", "learned")]
        learned = int(sizes[np.asarray(batch.column("learned").to_pylist(), bool)].sum())
        yield pa.RecordBatch.from_arrays(
            [*lists, pa.array([learned]), pa.array([squeezed(b"".join(content))])], ["doc_id", "learned", "tokens", "content"])


def _ask(ranges: int):
    """The blocks of a slice: its words (length 1) and its longer n-grams (length 2), with their counts in texts to learn from."""
    bounds = np.array([(part << 56) // ranges for part in range(1, ranges)], np.uint64)

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1)
                read = passage(released(row.column("content")[0].as_py()))
                learned = np.array(row.column("learned")[0].as_py(), float)
                counts, blocks = read.counted(np.repeat(learned, read.sizes)), []
                for length, (keys, times) in enumerate(zip((read.words >> np.uint64(8), read.ngrams), counts), start=1):
                    cuts = [0, *np.searchsorted(keys, bounds), len(keys)]
                    blocks += [(row.column("slice")[0].as_py(), length, part, packed(np.diff(keys[a:b], prepend=np.uint64(0))), packed(times[a:b]))
                               for part, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*blocks), (pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary()))],
                    ["slice", "length", "range", "keys", "times"])

    return asked


def _answer(blocks: pa.Table) -> pa.Table:
    """Replace each block's counts by those of all slices; ``distinct`` has the number of different keys learned, in one row."""
    keys = [np.cumsum(unpacked(block.as_py(), np.uint64), dtype=np.uint64) for block in blocks.column("keys")]
    known, number = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(number, np.concatenate([unpacked(block.as_py(), np.int64) for block in blocks.column("times")]), len(known)).astype(np.int64)
    answers = np.split(totals[number], np.cumsum([len(block) for block in keys])[:-1])
    distinct = np.zeros(len(keys), np.int64)
    distinct[0] = np.count_nonzero(totals)
    return pa.table({"slice": blocks.column("slice"), "length": blocks.column("length"), "range": blocks.column("range"),
                     "times": pa.array([packed(answer) for answer in answers], pa.binary()), "distinct": distinct})


def score_texts(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Score every row of ``docs`` (``doc_id, text``) by a model of the rows that ``learn_from`` admits.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``. The scores are
    log10 probabilities of the whole text; ``base_score`` takes single tokens
    with half a count added to each. A null or empty text is its end mark
    alone. Rows that share an id are scored as one document of several texts.
    An empty table gives no rows; without any text to learn from, all tokens
    are new.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(learn_from, F.lit(False)).alias("learned"))
    slices = stored(rows.mapInArrow(_in_slices, _SLICES).withColumn("slice", F.monotonically_increasing_id()), "slices")
    many, total = slices.agg(F.count("slice"), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    blocks = slices.mapInArrow(_ask(1 + many // 2), _BLOCKS)
    answers = stored(blocks.groupBy("length", "range").applyInArrow(
        _answer, "slice long, length int, range int, times binary, distinct long"), "counts")
    kinds = answers.where("length = 1").agg(F.coalesce(F.sum("distinct"), F.lit(0))).first()[0]

    def read(row: pa.Table, counts: pa.Table) -> pa.Table:
        counts = counts.sort_by([("length", "ascending"), ("range", "ascending")])
        texts = passage(released(row.column("content")[0].as_py()))
        times = np.concatenate([unpacked(block.as_py(), np.int64) for block in counts.column("times")])
        words, ngrams = np.split(times, [len(texts.words)])
        single = np.where(words > 0, words, kinds + 1) / (total + kinds + 1)
        base = np.log10((words + 0.5) / (total + 0.5 * (kinds + 1)))
        document = np.repeat(np.arange(len(texts.sizes)), texts.sizes)

        def summed(values: np.ndarray) -> np.ndarray:
            return np.bincount(document, values, len(texts.sizes))

        return pa.table({
            "doc_id": row.column("doc_id")[0].values, "n_tokens": texts.sizes, "n_known": summed(words[texts.code] > 0).astype(np.int64),
            "base_score": summed(base[texts.code]), "score": summed(Automaton(texts, words, ngrams, single).read())})

    scored = slices.drop("learned", "tokens").groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(
        read, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        F.sum("base_score").alias("base_score"), F.sum("score").alias("score"))


def scored_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents, learned from those outside the held-out fold 1 of 5."""
    docs = documents(spark, folder)
    scored = score_texts(docs, F.coalesce(fold("doc_id") != 1, F.lit(True)))
    return scored.select("doc_id", (fold("doc_id") == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
