"""A run-length compressed index of one text, and its matching statistics against itself.

The Burrows-Wheeler transform of a repetitive text has few runs of equal bytes. Only
at the ends of runs does the index keep text positions, with the length that the two
neighbouring suffixes there have in common. That is enough to stream the longest
match of every position: where a suffix isn't at a run's end, its match is that of the
position before, less one byte.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def leading_words(text: np.ndarray) -> np.ndarray:
    """For each position the next eight bytes as one number; zeros follow the end."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    words = np.zeros(len(text), np.uint64)
    for k in range(8):
        words = (words << np.uint64(8)) | padded[k:len(text) + k]
    return words


def suffix_order(words: np.ndarray) -> np.ndarray:
    """Suffixes in lexicographic order, by doubling the compared length for those still tied."""
    size = len(words)
    order = np.argsort(words)
    rank = np.zeros(size, np.int64)

    def settle(slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Rank the suffixes in ``slots`` by their sorted keys; the slots that are still tied."""
        first = np.ones(len(keys), bool)
        first[1:] = keys[1:] != keys[:-1]
        heads = np.maximum.accumulate(np.where(first, np.arange(len(keys)), 0))
        rank[order[slots]] = slots[heads]
        tied = ~first
        tied[:-1] |= ~first[1:]
        return slots[tied]

    tied, length = settle(np.arange(size), words[order]), 8
    while len(tied):
        own = order[tied]
        at = own + length
        # A suffix that ends here comes before all that go on, the shortest first.
        later = np.where(at < size, rank[np.minimum(at, size - 1)] + size, size - 1 - own)
        keys = (rank[own] << 32) | later
        by_key = np.argsort(keys)
        order[tied] = own[by_key]
        tied, length = settle(tied, keys[by_key]), length * 2
    return order


def common_lengths(words: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many bytes the suffixes at ``left`` and ``right`` have in common."""
    size = len(words)
    common = np.zeros(len(left), np.int64)
    live = np.arange(len(left))
    while len(live):
        a, b = left[live] + common[live], right[live] + common[live]
        inside = np.maximum(a, b) < size
        live, a, b = live[inside], a[inside], b[inside]
        differ = words[a] ^ words[b]
        same = differ == 0
        rest = live[~same]
        # The first set bit tells the first byte that differs.
        common[rest] += (63 - np.floor(np.log2(differ[~same].astype(np.longdouble))).astype(np.int64)) // 8
        live = live[same]
        common[live] += 8
    return np.minimum(common, size - np.maximum(left, right))


@dataclass
class RunIndex:
    """Runs of the transform: their bytes and starts, and samples at both ends.

    ``heads`` and ``tails`` hold the text positions of each run's first and last
    suffix, ``before`` and ``after`` what these have in common with the suffix before
    the run and the one after it.
    """

    size: int
    symbols: np.ndarray
    starts: np.ndarray
    heads: np.ndarray
    before: np.ndarray
    tails: np.ndarray
    after: np.ndarray

    @classmethod
    def build(cls, text: np.ndarray) -> RunIndex:
        words = leading_words(text)
        order = suffix_order(words)
        # The byte before each suffix; the text's first has none, so it ends a run on both sides.
        transform = np.where(order > 0, text[order - 1].astype(np.int16), -1)
        changes = np.flatnonzero(transform[1:] != transform[:-1]) + 1
        starts = np.concatenate([[0], changes])[:len(text)]
        heads, tails = order[starts], order[np.concatenate([changes, [len(text)]])[:len(starts)] - 1]
        between = common_lengths(words, tails[:-1], heads[1:])
        before, after = np.zeros((2, len(starts)), np.int64)
        before[1:] = after[:-1] = between
        return cls(len(text), transform[starts], starts, heads, before, tails, after)

    def longest_matches(self) -> np.ndarray:
        """For each position, the length of the longest string that starts there and also somewhere else."""
        places = np.arange(self.size)
        longest = np.zeros(self.size, np.int64)
        for samples, common in ((self.heads, self.before), (self.tails, self.after)):
            ends = np.zeros(self.size, np.int64)
            ends[samples] = common + samples
            longest = np.maximum(longest, np.maximum.accumulate(ends) - places)
        return longest
