"""Simple-8b coding: whole numbers packed into 64-bit words.

The top four bits of a word, its selector, tell how many values it holds and
how many bits each takes. The last selector is the escape: one value with 60
bits to itself, for a value too wide for any other. Values are coded in blocks
of 1,024 that start on a word of their own. The place of each block's first
word is kept, so all blocks are decoded at once, or any one alone.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS


def _selectors(values: np.ndarray) -> np.ndarray:
    """For each place, the selector that packs the most values from there on."""
    width = np.frexp(values.astype(np.float64))[1].astype(np.uint8)
    widest, span, best = width, 1, np.full(len(values), len(COUNTS) - 1, np.uint8)
    for selector in range(len(COUNTS) - 2, -1, -1):
        count = int(COUNTS[selector])
        while span < count:  # widest value of the next ``span`` places, grown step by step
            step = min(span, count - span)
            grown = widest.copy()
            np.maximum(grown[:-step], widest[step:], out=grown[:-step])
            widest, span = grown, span + step
        best[widest <= WIDTHS[selector]] = selector
    return best


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words (uint64) for values below 2**60, and the place of each block's first word."""
    values = values.astype(np.uint64)
    begin = np.arange(0, len(values), BLOCK)
    end = np.minimum(begin + BLOCK, len(values))
    best = _selectors(values)
    at, open_, starts = begin.copy(), np.arange(len(begin)), []
    while len(open_):  # all blocks take their next word together
        starts.append(at[open_])
        at[open_] += COUNTS[best[at[open_]]]
        open_ = open_[at[open_] < end[open_]]
    start = np.sort(np.concatenate(starts)) if starts else np.zeros(0, np.int64)
    words = best[start].astype(np.uint64) << np.uint64(60)
    padded = np.append(values, np.zeros(60, np.uint64))
    # The last word of a block may also hold values of the next one; decoding drops them.
    for selector, (count, width) in enumerate(zip(COUNTS.tolist(), WIDTHS.tolist())):
        mine = np.flatnonzero(best[start] == selector)
        packed, place = words[mine], start[mine]
        for i in range(count if len(mine) else 0):
            packed |= padded[place + i] << np.uint64(width * i)
        words[mine] = packed
    return words, np.searchsorted(start, begin)


def decode(words: np.ndarray, blocks: np.ndarray, total: int) -> np.ndarray:
    """The ``total`` values behind :func:`encode`'s words and block places (uint64)."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    out = np.zeros(len(blocks) * BLOCK + 60, np.uint64)
    before = np.append(0, np.cumsum(COUNTS[selector]))[:-1]
    sizes = np.diff(np.append(blocks, len(words)))
    block = np.repeat(np.arange(len(blocks)), sizes)
    start = before - before[blocks][block] + block * BLOCK if len(words) else before
    limit = (block + 1) * BLOCK
    for which, (count, width) in enumerate(zip(COUNTS.tolist(), WIDTHS.tolist())):
        mine = np.flatnonzero(selector == which)
        mask = np.uint64((1 << width) - 1)
        for i in range(count if len(mine) else 0):
            inside = mine[start[mine] + i < limit[mine]]
            out[start[inside] + i] = words[inside] >> np.uint64(width * i) & mask
    return out[:total]
