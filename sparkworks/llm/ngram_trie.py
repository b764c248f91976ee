"""An n-gram trie in flat arrays, with smoothed probabilities in two bytes each.

A level lists its nodes by their context, then by word.  Where each context's nodes start is a rising
sequence in Elias-Fano form: one bit per node and one per context, with a directory of ones per 64 bits.
A word is looked up among the successors of its context alone.
"""

from __future__ import annotations

import numpy as np

STEPS = 2048                # codes per power of ten
PART = 1 << 17              # tokens that are looked up together


class Pointers:
    """Starts of consecutive groups, given the size of each: a zero per member, a one behind each group."""

    def __init__(self, sizes: np.ndarray):
        self.count = len(sizes)
        bits = np.zeros((len(sizes) + int(sizes.sum()) + 63) // 64 * 64, np.uint8)
        bits[np.cumsum(sizes + 1) - 1] = 1
        self.words = np.packbits(bits, bitorder="little").view(np.uint64)
        self.ones = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def start(self, group: np.ndarray) -> np.ndarray:
        """How many members the groups before this one have."""
        number = np.maximum(group.astype(np.int64) - 1, 0)  # the one that closes the group before
        at = np.searchsorted(self.ones, number, "right") - 1
        left, word, place = number - self.ones[at], self.words[at] if len(self.words) else at.astype(np.uint64), at * 64
        for width in (32, 16, 8, 4, 2, 1):
            held = np.bitwise_count(word & np.uint64((1 << width) - 1)).astype(np.int64)
            on = left >= held
            left = np.where(on, left - held, left)
            word = np.where(on, word >> np.uint64(width), word)
            place = place + width * on
        return np.where(group > 0, place - number, 0)


def to_codes(log10: np.ndarray) -> np.ndarray:
    """Logarithms from 0 down to -31 in steps of 1/2048."""
    return np.clip(np.rint(-log10 * STEPS), 0, 65535).astype(np.uint16)


class Trie:
    """Level by level: ``parents`` (rising node numbers of the level above), ``words``, log10 probabilities of
    the word in this context, and the log10 weight that shorter contexts have behind this node."""

    def __init__(self, known: np.ndarray, backoff: np.ndarray):
        self.roots = np.where(known, np.cumsum(known) - 1, -1).astype(np.int32)  # node of each word
        self.backoffs = [to_codes(backoff[known])]
        self.pointers: list[Pointers] = []
        self.words: list[np.ndarray] = []
        self.codes: list[np.ndarray] = []

    def add_level(self, parents: np.ndarray, words: np.ndarray, log10: np.ndarray, backoff: np.ndarray) -> None:
        self.pointers.append(Pointers(np.bincount(parents, minlength=len(self.backoffs[-1]))))
        self.words.append(words.astype(np.uint32))
        self.codes.append(to_codes(log10))
        self.backoffs.append(to_codes(backoff))

    def successors(self, level: int, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The node of each word behind its context, -1 where it never followed."""
        held = self.words[level]
        low, high = self.pointers[level].start(contexts), self.pointers[level].start(contexts + 1)
        ends = high.copy()
        todo = np.flatnonzero(low < high)
        while len(todo):
            middle = (low[todo] + high[todo]) // 2
            less = held[middle] < words[todo]
            low[todo[less]] = middle[less] + 1
            high[todo[~less]] = middle[~less]
            todo = todo[low[todo] < high[todo]]
        found = low < ends
        found[found] = held[low[found]] == words[found]
        return np.where(found, low, -1)

    def score(self, tokens: np.ndarray, first: np.ndarray, log10: np.ndarray) -> np.ndarray:
        """log10 probability of each token behind those before it; ``first`` marks where texts start and
        ``log10`` has every token's probability without context."""
        node, value = self.roots[tokens], log10
        for level in range(len(self.words)):
            context = np.roll(node, 1)
            context[first] = -1
            node, value = np.full(len(tokens), -1, np.int32), value.copy()
            known = np.flatnonzero(context >= 0)
            for at in np.split(known, range(PART, len(known), PART)):
                node[at] = self.successors(level, context[at], tokens[at])
                value[at] = np.where(node[at] >= 0, self.codes[level][node[at]] / -STEPS,
                                     value[at] - self.backoffs[level][context[at]] / STEPS)
        return value
