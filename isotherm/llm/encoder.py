"""Token ids of whole texts, encoding each distinct piece once.

Byte-level BPE encodes a text piece by piece, and most pieces of a corpus
repeat. So the tokenizer's model is asked once for each distinct piece, and
the ids of the texts are put together from its answers with array operations.
That gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)``
several times faster.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from isotherm.llm.bpe_transducer import byte_letters
from isotherm.llm.pretokens import character_kinds, pieces


def added_tokens(tokenizer: Tokenizer) -> list[str]:
    """Strings that the tokenizer takes as one token wherever they stand in a text."""
    return [token["content"] for token in json.loads(tokenizer.to_str())["added_tokens"]]


def holds_any(texts: pa.Array, strings: list[str]) -> np.ndarray:
    """Which texts hold one of the strings."""
    found = np.zeros(len(texts), bool)
    for string in strings:
        found |= pc.match_substring(texts, string).fill_null(False).to_numpy(zero_copy_only=False)
    return found


class TextEncoder:
    """Encodes batches of texts with a byte-level BPE tokenizer file's content.

    ``remembered`` bounds the distinct pieces kept between batches.
    """

    def __init__(self, definition: str, remembered: int = 400_000):
        self._tokenizer = Tokenizer.from_str(definition)
        self._kinds, self._letters = character_kinds(self._tokenizer), byte_letters()
        self._added, self._remembered = added_tokens(self._tokenizer), remembered
        self._clear()

    def _clear(self) -> None:
        self._known: dict[bytes, int] = {}
        self._ids, self._ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _places(self, distinct: list[bytes]) -> np.ndarray:
        """Where the ids of each piece are kept; unknown pieces are encoded first."""
        if len(self._known) > self._remembered:
            self._clear()
        known, encode = self._known, self._tokenizer.model.tokenize
        fresh = [piece for piece in distinct if piece not in known]
        ids, ends, end = [], [], int(self._ends[-1])
        for piece in fresh:
            known[piece] = len(known)
            ids += [token.id for token in encode(piece.decode("latin-1").translate(self._letters))]
            ends.append(end + len(ids))
        if ends:
            self._ids = np.concatenate([self._ids, np.array(ids, np.uint32)])
            self._ends = np.concatenate([self._ends, np.array(ends, np.int64)])
        return np.fromiter(map(known.__getitem__, distinct), np.int64, len(distinct))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order (uint32), and how many each text has; null is empty."""
        special = holds_any(texts, self._added)
        if special.any():
            return self._encode_with_added(texts, special)
        content, counts = pieces(self._kinds, texts)
        coded = content.dictionary_encode()
        place = self._places(coded.dictionary.to_numpy(zero_copy_only=False).tolist())[coded.indices.to_numpy()]
        begin, size = self._ends[place], self._ends[place + 1] - self._ends[place]
        out = np.append(0, np.cumsum(size))
        ids = self._ids[np.repeat(begin - out[:-1], size) + np.arange(out[-1])]
        return ids, np.diff(out[np.append(0, np.cumsum(counts))])

    def _encode_with_added(self, texts: pa.Array, special: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`encode`; the texts that hold an added token go through the tokenizer whole."""
        ids, counts = self.encode(pc.if_else(pa.array(special), None, texts))
        parts = np.split(ids, np.cumsum(counts)[:-1])
        for at in np.flatnonzero(special).tolist():
            parts[at] = np.array(self._tokenizer.encode(texts[at].as_py(), add_special_tokens=False).ids, np.uint32)
        return np.concatenate(parts), np.array([len(part) for part in parts])


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> TextEncoder:
    """The encoder of this Python process; later tasks find the pieces of earlier ones encoded."""
    return TextEncoder(definition)
