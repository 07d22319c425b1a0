"""Token counts of whole texts, by running a tokenizer as finite-state transducers.

A first transducer cuts the text into pieces; long texts are read in chunks
whose state maps a prefix scan composes (:mod:`isotherm.llm.pretokens`). A
second one, compiled from the vocabulary, counts the tokens of each distinct
piece (:mod:`isotherm.llm.bpe_transducer`). No ids are made.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from isotherm.llm.bpe_transducer import TokenCounter
from isotherm.llm.columns import documents, text_slices
from isotherm.llm.encoder import added_tokens, holds_any
from isotherm.llm.pretokens import character_kinds, pieces

BYTE_BPE = "byte_bpe_50k.json"


def tokenizer_definition(name: str = BYTE_BPE, folder: str | None = None) -> str:
    """The content of a tokenizer file in ``folder``, by default the one ``TOKENIZER_DIR`` names.

    Read on the driver and sent with the job, so executors need no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class TextCounter:
    """Counts the tokens of whole texts for a byte-level BPE tokenizer definition."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._kinds, self._counter = character_kinds(self._tokenizer), TokenCounter(self._tokenizer)
        self._added = added_tokens(self._tokenizer)

    def count(self, texts: pa.Array) -> np.ndarray:
        special = holds_any(texts, self._added)
        plain = pc.if_else(pa.array(special), None, texts) if special.any() else texts
        content, counts = pieces(self._kinds, plain)
        coded = content.dictionary_encode()
        sums = np.append(0, np.cumsum(self._counter.count(coded.dictionary)[coded.indices.to_numpy()]))
        tokens = np.diff(sums[np.append(0, np.cumsum(counts))])
        for at in np.flatnonzero(special).tolist():  # an added token such as an end mark inside a text
            tokens[at] = len(self._tokenizer.encode(texts[at].as_py(), add_special_tokens=False))
        return tokens


@lru_cache(maxsize=1)
def shared_counter(definition: str) -> TextCounter:
    """The counter of this Python process, so later tasks find transitions of earlier ones compiled."""
    return TextCounter(definition)


def count_tokens(docs: DataFrame, definition: str, limit: int = 512) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for each row of ``docs`` (``doc_id, text``).

    A null text counts as empty: no bytes, no tokens. Other columns are
    ignored, repeated rows are counted each, and an empty table gives none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = shared_counter(shared.value)
        for batch in text_slices(batches):
            texts = batch.column("text")
            tokens = pa.array(counter.count(texts), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.binary_length(texts).fill_null(0).cast(pa.int64()), tokens,
                 pc.greater(tokens, limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        counted, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, and whether it exceeds a context of 512 tokens."""
    return count_tokens(documents(spark, folder), tokenizer_definition())
