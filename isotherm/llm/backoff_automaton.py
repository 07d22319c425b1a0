"""A smoothed n-gram model as a weighted automaton that reads texts from left to right.

A state is a known context: the last two words, the last one, or none. Each
n-gram that the model holds is an arc from its context to the state of its last
words. For other words a state has a failure arc to the context of one word
less, which costs the weight kept for the unseen. A state seen often keeps
little, as a fixed number of readings is shared out by the shorter context.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

KEPT = (100.0, 10.0)  # readings that the shorter context shares out, after contexts of one and of two words
STRETCH = 256


def joined(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The key of a context followed by a word."""
    mixed = context * np.uint64(0x9E3779B97F4A7C15) + word
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ mixed >> np.uint64(32)


@dataclass
class Passage:
    """Texts one after the other: each token as a code into ``words`` (keys of 64 bits), and the texts' ``sizes`` in tokens.

    Every text ends with the token ``end``, and is read as if one stood before
    it. N-grams go by keys of 56 bits: of a million million, one in 70,000
    shares the key, and so the count, of another.
    """

    code: np.ndarray
    words: np.ndarray
    sizes: np.ndarray
    end: int

    def __post_init__(self) -> None:
        """Number the distinct n-grams of two and three words by ascending key, in ``ngrams``."""
        key, starts = self.words[self.code], np.cumsum(self.sizes) - self.sizes
        self.before = np.append(self.end, self.code[:-1])
        self.before[starts] = self.end
        self.inner = np.ones(len(key), bool)  # whether a context of two words exists
        self.inner[starts] = False
        two = joined(self.words[self.before], key)
        three = joined(np.append(two[:1], two[:-1]), key)[self.inner]
        self.ngrams, number = np.unique(np.concatenate([two, three]) >> np.uint64(8), return_inverse=True)
        first = np.zeros(len(self.ngrams), np.int64)
        first[number[::-1]] = np.arange(len(number))[::-1]
        self.two, self.three = number[:len(two)], np.full(len(two), -1)
        self.three[self.inner] = number[len(two):]
        # Where each n-gram occurs first, for those of two words and those of three.
        places = np.flatnonzero(self.inner)
        self.first_two = first[first < len(two)]
        self.first_three = places[first[first >= len(two)] - len(two)]

    def counted(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each word and each n-gram occurs at the tokens marked in ``counts``."""
        ngrams = np.bincount(self.two, counts, len(self.ngrams)) + np.bincount(self.three[self.inner], counts[self.inner], len(self.ngrams))
        return np.bincount(self.code, counts, len(self.words)).astype(np.int64), ngrams.astype(np.int64)


class Automaton:
    """The part of the model that reads a passage.

    ``words`` and ``ngrams`` have the model's count of each word and n-gram of
    the passage, ``single`` each word's probability without a context.
    """

    def __init__(self, passage: Passage, words: np.ndarray, ngrams: np.ndarray, single: np.ndarray):
        self.passage, many = passage, len(words)
        code, before, two = passage.code, passage.before, passage.two
        self.after_word = np.where(words > 0, 1 + np.arange(many), 0)  # state 0 has no context
        self.after_pair = np.where(ngrams > 0, 1 + many + np.arange(len(ngrams)), 0)
        self.fail = np.zeros(1 + many + len(ngrams), np.int64)
        self.fail[1 + many + two] = self.after_word[code]
        self.failing = np.log10(np.concatenate([[1.0], KEPT[0] / (words + KEPT[0]), KEPT[1] / (ngrams + KEPT[1])]))

        def after_one(at: np.ndarray) -> np.ndarray:
            return (ngrams[two[at]] + KEPT[0] * single[code[at]]) / (words[before[at]] + KEPT[0])

        pairs = passage.first_two[ngrams[two[passage.first_two]] > 0]
        triples = passage.first_three[ngrams[passage.three[passage.first_three]] > 0]
        context = two[triples - 1]
        after_two = (ngrams[passage.three[triples]] + KEPT[1] * after_one(triples)) / (ngrams[context] + KEPT[1])
        arc = np.concatenate([self.after_word[before[pairs]], self.after_pair[context]]) * many + code[np.concatenate([pairs, triples])]
        order = np.argsort(arc)
        self.arc = np.append(arc[order], -1)
        self.to = self.after_pair[two[np.concatenate([pairs, triples])]][order]
        self.cost = np.log10(np.concatenate([after_one(pairs), after_two]))[order]
        self.single = np.log10(single)

    def read(self) -> np.ndarray:
        """Log10 probability of every token.

        Long texts are read in stretches side by side. A stretch begins in the
        state that the two words before it lead to.
        """
        passage, many = self.passage, len(self.passage.words)
        ends = np.cumsum(passage.sizes)
        starts = ends - passage.sizes
        stretches = -(-passage.sizes // STRETCH)
        nth = np.arange(stretches.sum()) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        at, stop = np.repeat(starts, stretches) + nth * STRETCH, np.repeat(ends, stretches)
        pair = self.after_pair[passage.two[at - 1]]
        state = np.where(nth == 0, self.after_word[passage.end], np.where(pair > 0, pair, self.after_word[passage.code[at - 1]]))
        costs = np.zeros(len(passage.code))
        for _ in range(STRETCH):
            going = at < stop
            at, stop, state = at[going], stop[going], state[going]
            waiting = np.arange(len(at))
            while len(waiting):
                place, word = at[waiting], passage.code[at[waiting]]
                arc = state[waiting] * many + word
                found = np.searchsorted(self.arc[:-1], arc)
                known, bare = self.arc[found] == arc, state[waiting] == 0
                costs[place[known]] += self.cost[found[known]]
                costs[place[bare]] += self.single[word[bare]]
                state[waiting[known]] = self.to[found[known]]
                state[waiting[bare]] = self.after_word[word[bare]]
                waiting = waiting[~known & ~bare]
                costs[at[waiting]] += self.failing[state[waiting]]
                state[waiting] = self.fail[state[waiting]]
            at = at + 1
        return costs
