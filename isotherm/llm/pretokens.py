"""Cut texts into the pieces that byte-level BPE encodes one by one.

The cut is the one that the published byte-level BPE vocabularies were made
with: contractions, then letters, digits or other marks with one space before
them, then white space. It is run as a deterministic transducer over character
kinds, which marks the characters that begin a piece.

A transducer reads from left to right, but any stretch of text can be summed
up as a map from the state before it to the state after it. The characters are
laid out in chunks; all chunks build their maps side by side; a prefix scan
composes the maps, which gives each chunk the state it begins in; and a second
pass marks the pieces of all chunks at once.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

LETTER, DIGIT, MARK, SHORT, LONG, SPACE_LAST, BLANK_LAST, BLANK = range(8)
_START, _IN_LETTERS, _IN_DIGITS, _IN_MARKS, _AFTER_SPACE, _IN_BLANKS, _ONE_MORE, _TWO_MORE = range(8)
_FRESH = 8  # added to the kind of a text's first character: whatever came before is forgotten
CHUNK = 512


def character_kinds(tokenizer: Tokenizer) -> np.ndarray:
    """The kind of each code point: letter, digit, mark, space or other white space.

    The characters that newer Unicode versions add count as letters or digits
    only if the tokenizer's own version has them. So it is asked about each:
    between ``1`` and ``a``, a digit joins the first and a letter the second.
    """
    kinds = np.full(0x110000, MARK, np.uint8)
    below, above = "".join(map(chr, range(0xD800))), "".join(map(chr, range(0xE000, 0x110000)))
    for kind, pattern in ((LETTER, r"\p{L}+"), (DIGIT, r"\p{N}+"), (BLANK_LAST, r"\s+")):
        for base, text in ((0, below), (0xE000, above)):
            for found in regex.finditer(pattern, text):
                kinds[base + found.start():base + found.end()] = kind
    kinds[0x20] = SPACE_LAST
    recent = [p for p in np.flatnonzero(kinds <= DIGIT).tolist() if unicodedata.category(chr(p)) == "Cn"]
    cuts = {end for _, (_, end) in tokenizer.pre_tokenizer.pre_tokenize_str("".join(f"1{chr(p)}a\n" for p in recent))}
    for i, point in enumerate(recent):
        kinds[point] = DIGIT if 4 * i + 1 not in cuts else LETTER if 4 * i + 2 not in cuts else MARK
    return kinds


def _rules() -> tuple[np.ndarray, np.ndarray]:
    """Next state, and whether the character begins a piece, by (state, kind)."""
    follow, begins = np.zeros((8, 16), np.uint8), np.zeros((8, 16), np.uint8)
    for state in range(8):
        for kind in range(16):
            before = _START if kind >= _FRESH else state
            read = kind % _FRESH
            if read == LETTER and before in (_ONE_MORE, _TWO_MORE):
                step = (_START if before == _ONE_MORE else _ONE_MORE, 0)
            elif read == LETTER:
                step = (_IN_LETTERS, before not in (_IN_LETTERS, _AFTER_SPACE))
            elif read == DIGIT:
                step = (_IN_DIGITS, before not in (_IN_DIGITS, _AFTER_SPACE))
            elif read == MARK or before in (_IN_MARKS, _AFTER_SPACE) and read in (SHORT, LONG):
                step = (_IN_MARKS, before not in (_IN_MARKS, _AFTER_SPACE))
            elif read in (SHORT, LONG):
                step = (_ONE_MORE if read == SHORT else _TWO_MORE, 1)
            elif read == BLANK:
                step = (_IN_BLANKS, before != _IN_BLANKS)
            else:
                step = (_AFTER_SPACE if read == SPACE_LAST else _START, 1)
            follow[state, kind], begins[state, kind] = step
    return follow.ravel(), begins.ravel()


@lru_cache(maxsize=1)
def _steps() -> tuple[np.ndarray, np.ndarray]:
    """The rules for four characters at once, by (state, four kinds of four bits).

    Gives the state after them, and a bit for each that begins a piece.
    """
    follow, begins = _rules()
    state = np.repeat(np.arange(8, dtype=np.int64), 1 << 16)
    kinds, marks = np.tile(np.arange(1 << 16), 8), np.zeros(8 << 16, np.uint8)
    for i in range(4):
        place = state << 4 | kinds >> 4 * i & 15
        marks |= begins[place] << i
        state = follow[place].astype(np.int64)
    return state << 16, marks


def _kinds(table: np.ndarray, points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Transducer input for each character; ``first`` holds the places where texts begin."""
    kinds = table[points]
    blank = kinds >= SPACE_LAST
    more = np.ones(len(points), bool)  # white space or the end of the text comes next
    more[:-1] = blank[1:]
    more[first[first > 0] - 1] = True
    text_end = np.append(first[1:], len(points))
    for at in np.flatnonzero(points == 0x27).tolist():
        end = text_end[np.searchsorted(first, at, "right") - 1]
        tail = "".join(map(chr, points[at + 1:min(at + 3, end)]))
        if tail[:1] in ("s", "t", "m", "d") and tail:
            kinds[at] = SHORT
        elif tail in ("re", "ve", "ll"):
            kinds[at] = LONG
    kinds[blank & more] = BLANK
    kinds[first] += _FRESH
    return kinds


def piece_starts(table: np.ndarray, points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Places of the characters (code points) that begin a piece.

    ``table``: the kind of each code point. ``first``: ascending places where
    non-empty texts begin, 0 included.
    """
    if not len(points):
        return np.zeros(0, np.int64)
    follow, begins = _steps()
    chunks = -(-len(points) // CHUNK)
    kinds = np.full(chunks * CHUNK, BLANK, np.uint8)
    kinds[:len(points)] = _kinds(table, points, first)
    four = kinds.reshape(-1, 4)
    four = (four[:, 0] | four[:, 1] << 4).astype(np.int64) | (four[:, 2] | four[:, 3] << 4).astype(np.int64) << 8
    steps = np.ascontiguousarray(four.reshape(chunks, -1).T)
    maps = np.repeat(np.arange(8)[:, None] << 16, chunks, axis=1)
    for read in steps:
        maps = follow[maps | read]
    maps >>= 16
    reach = 1
    while reach < chunks:  # afterwards a column maps the state before all chunks to the one after its own
        maps[:, reach:] = np.take_along_axis(maps[:, reach:], maps[:, :-reach].copy(), axis=0)
        reach *= 2
    state = np.append(_START, maps[_START, :-1]) << 16
    marks = np.empty(steps.shape, np.uint8)
    for row, read in enumerate(steps):
        place = state | read
        marks[row] = begins[place]
        state = follow[place]
    bits = np.unpackbits(marks.T.ravel()[:, None], axis=1, bitorder="little")[:, :4]
    return np.flatnonzero(bits.ravel()[:len(points)])


def pieces(table: np.ndarray, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All pieces of the texts in order, as binary values, and how many each text has.

    ``table``: the kind of each code point, from :func:`character_kinds`.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    content = (texts.buffers()[2] or pa.py_buffer(b""))[int(offsets[0]):int(offsets[-1])].to_pybytes()
    offsets = offsets - offsets[0]
    points = np.frombuffer(content.decode().encode("utf-32-le"), np.uint32)
    place = np.flatnonzero((np.frombuffer(content, np.uint8) & 0xC0) != 0x80)
    first = np.searchsorted(place, np.unique(offsets[:-1][np.diff(offsets) > 0]))
    starts = place[piece_starts(table, points, first)]
    counts = np.diff(np.searchsorted(starts, offsets))
    ends = np.append(starts, len(content)).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(content)]), counts
