"""Byte-pair encoding of a piece as a deterministic transducer that counts tokens.

Reading a piece byte by byte, the encoding of what has been read ends in one
last token. Which token that is follows from two facts about byte-pair merges:
every stretch of neighbouring tokens in an encoding is the encoding of its own
bytes, and a token sequence is an encoding as soon as each neighbouring pair
is one. So the last token after a byte is the one vocabulary entry that ends
there and forms a valid pair with the last token before its own beginning.

Only the places where an unfinished token may have begun matter for what
follows. A **state** is therefore the longest unfinished token, with the last
token and the relative token count at each place inside it. Two pieces that
reach the same state go on alike, which makes the automaton finite. A
transition carries the change in the number of tokens, so the sum over a piece
is its token count.

The vocabulary has far more states than any text visits. Transitions are
compiled when a text first needs them and kept for the rest of the task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer


def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(0x100 + i) for i, b in enumerate(rest)}


class TokenCounter:
    """Counts the tokens of pieces with transitions compiled on demand.

    ``most_states`` bounds the memory: a fuller automaton is dropped and
    compiled anew, which changes no count.
    """

    def __init__(self, tokenizer: Tokenizer, most_states: int = 250_000):
        letters = byte_letters()
        back = {letter: byte for byte, letter in letters.items()}
        self._encode, self._letters, self._most = tokenizer.model.tokenize, letters, most_states
        self._vocabulary = {bytes(back[c] for c in word) for word in tokenizer.get_vocab(with_added_tokens=False)
                            if all(c in back for c in word)}
        self._unfinished = {word[:n] for word in self._vocabulary for n in range(len(word))}
        self._pairs: dict[tuple[bytes, bytes], bool] = {}
        self._clear()

    def _clear(self) -> None:
        start = (b"", (b"",), (0,))
        self._keys, self._numbers = [start], {start: 0}
        self._column = np.full(256, -1)  # of each byte seen so far
        self._next = np.full((4096, 0), -1, np.int32)
        self._change = np.zeros((4096, 0), np.int16)

    def _grow(self, rows: int, columns: int) -> None:
        self._next = np.pad(self._next, ((0, rows), (0, columns)), constant_values=-1)
        self._change = np.pad(self._change, ((0, rows), (0, columns)))

    def _valid(self, before: bytes, token: bytes) -> bool:
        """Whether the two are each other's neighbours in the encoding of their bytes."""
        known = self._pairs.get((before, token))
        if known is None:
            found = self._encode((before + token).decode("latin-1").translate(self._letters))
            known = len(found) == 1 + bool(before) and (not before or len(found[0].value) == len(before))
            if len(self._pairs) > 500_000:
                self._pairs.clear()
            self._pairs[before, token] = known
        return known

    def _compile(self, state: int, byte: int) -> None:
        open_, last, counts = self._keys[state]
        read = open_ + bytes([byte])
        for begin in range(len(read)):
            token = read[begin:]
            if token in self._vocabulary and self._valid(last[begin], token):
                break
        else:
            raise ValueError(f"no token of the vocabulary ends in byte {byte}")
        change = counts[begin] + 1
        keep = next(i for i in range(len(read) + 1) if read[i:] in self._unfinished)
        key = (read[keep:], (*last, token)[keep:], tuple(c - change for c in (*counts, change)[keep:]))
        number = self._numbers.setdefault(key, len(self._keys))
        if number == len(self._keys):
            self._keys.append(key)
            if number == len(self._next):
                self._grow(max(4096, number // 4), 0)
        self._next[state, self._column[byte]], self._change[state, self._column[byte]] = number, change

    def count(self, pieces: pa.Array) -> np.ndarray:
        """Tokens of each piece (large binary values); all pieces are read side by side."""
        if len(self._keys) > self._most:
            self._clear()
        offsets = np.frombuffer(pieces.buffers()[1], np.int64)[pieces.offset:pieces.offset + len(pieces) + 1]
        content = np.frombuffer(pieces.buffers()[2] or b"", np.uint8)
        fresh = np.flatnonzero((np.bincount(content, minlength=256) > 0) & (self._column < 0))
        self._column[fresh] = self._next.shape[1] + np.arange(len(fresh))
        self._grow(0, len(fresh))
        longest_first = np.argsort(-np.diff(offsets), kind="stable")
        begin, size = offsets[:-1][longest_first], np.diff(offsets)[longest_first]
        tokens, state = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
        live = len(pieces)
        for at in range(int(size[0]) if len(size) else 0):
            live = int(np.searchsorted(-size[:live], -at, "left"))
            here, read = state[:live], content[begin[:live] + at]
            column = self._column[read]
            follow = self._next[here, column]
            if (missing := follow < 0).any():
                for place in np.unique(here[missing] << 8 | read[missing]).tolist():
                    self._compile(place >> 8, place & 255)
                follow = self._next[here, column]
            tokens[:live] += self._change[here, column]
            state[:live] = follow
        out = np.empty_like(tokens)
        out[longest_first] = tokens
        return out
