"""A compact trie of words and their successors.

Level one holds the contexts in order, level two every context's successors side
by side. The places where a context's successors begin only rise, so they are
Elias-Fano coded: the low byte of each is stored as it is, the rest as the gaps
between set bits. Successors are kept as 32-bit hashes, which only have to be
told apart within one context, and counts as 16-bit codes. Every level lies in an
unnamed temporary file that is mapped into memory.
"""

from __future__ import annotations

import tempfile

import numpy as np

EXACT = 1 << 12  # smaller counts are their own codes
STEPS = 1500  # code steps per doubling of a larger count


def mapped(values: np.ndarray) -> np.ndarray:
    """The same values, read from a temporary file that goes with them."""
    if not values.size:
        return values
    with tempfile.TemporaryFile() as f:
        values.tofile(f)
        f.flush()
        return np.memmap(f, values.dtype, "r", shape=values.shape)


def quantise(counts: np.ndarray) -> np.ndarray:
    """Counts as 16-bit codes: themselves up to EXACT, then logarithms rounded down, less than 0.05% off."""
    codes = EXACT + np.floor(STEPS * np.log2(np.maximum(counts, EXACT) / EXACT) + 1e-9)
    return np.where(counts < EXACT, counts, np.minimum(codes, 0xFFFF)).astype(np.uint16)


DECODED = np.concatenate([np.arange(EXACT), EXACT * 2.0 ** (np.arange((1 << 16) - EXACT) / STEPS)])


class EliasFano:
    """Random access to a sequence that never falls, in little more than ten bits an entry."""

    def __init__(self, values: np.ndarray):
        values = values.astype(np.uint64)
        self.low = mapped((values & np.uint64(255)).astype(np.uint8))
        at = (values >> np.uint64(8)).astype(np.int64) + np.arange(len(values))
        bits = np.zeros(((at[-1] if len(at) else 0) // 64 + 1) * 64, bool)
        bits[at] = True
        words = np.packbits(bits, bitorder="little").view("<u8")
        self.words, self.ranks = mapped(words), np.cumsum(np.bitwise_count(words), dtype=np.int64)

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        """The values at the given places: each one's set bit is found by rank, then by halving its word."""
        word = np.searchsorted(self.ranks, index, "right")
        left = index - np.where(word > 0, self.ranks[word - 1], 0)
        rest, at = self.words[word], word * 64
        for half in (32, 16, 8, 4, 2, 1):
            ones = np.bitwise_count(rest & np.uint64((1 << half) - 1)).astype(np.int64)
            beyond = left >= ones
            left, at = left - ones * beyond, at + half * beyond
            rest = np.where(beyond, rest >> np.uint64(half), rest)
        return ((at - index) << 8) + self.low[index]


class SuccessorTrie:
    """Counts of (context, successor) pairs; contexts are 64-bit and successors 32-bit hashes."""

    def __init__(self, contexts: np.ndarray, successors: np.ndarray, counts: np.ndarray):
        known = np.unique(contexts)
        keys = np.searchsorted(known, contexts).astype(np.uint64) << np.uint64(32) | successors
        order = np.argsort(keys)
        keys = keys[order]
        fresh = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
        total = np.add.reduceat(counts[order].astype(np.int64), fresh) if len(fresh) else np.zeros(0, np.int64)
        keys = keys[fresh]
        self.contexts = mapped(known)
        self.pointers = EliasFano(np.searchsorted(keys >> np.uint64(32), np.arange(len(known) + 1, dtype=np.uint64)))
        self.successors, self.codes = mapped(keys.astype(np.uint32)), mapped(quantise(total))

    def codes_of(self, contexts: np.ndarray, sizes: np.ndarray, successors: np.ndarray) -> np.ndarray:
        """Count codes of `successors`, of which sizes[i] in turn follow contexts[i]; 0 where a pair is unknown."""
        out = np.zeros(len(successors), np.uint16)
        if not len(self.contexts):
            return out
        root = np.minimum(np.searchsorted(self.contexts, contexts), len(self.contexts) - 1)
        found = np.repeat(self.contexts[root] == contexts, sizes)
        low, end = np.repeat(self.pointers[root], sizes)[found], np.repeat(self.pointers[root + 1], sizes)[found]
        wanted, high, open_ = successors[found], end.copy(), np.arange(found.sum())
        while len(open_):  # a binary search per pair, within its context's successors
            middle = (low[open_] + high[open_]) >> 1
            less = self.successors[middle] < wanted[open_]
            low[open_[less]], high[open_[~less]] = middle[less] + 1, middle[~less]
            open_ = open_[low[open_] < high[open_]]
        at = np.minimum(low, len(self.successors) - 1)
        out[found] = np.where((low < end) & (self.successors[at] == wanted), self.codes[at], 0)
        return out
