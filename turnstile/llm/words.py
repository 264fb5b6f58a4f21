"""Words and word windows of many texts at once, as 64-bit hashes.

A word is a run of bytes other than space and the control characters 0x09 to
0x0D, with A-Z lower-cased. The functions take the UTF-8 bytes of a whole Arrow
batch and use array operations throughout, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SEGMENT_BYTES = 1 << 20
SLICE_BYTES = 8 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, SEGMENT_BYTES * 2), base, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if size <= SEGMENT_BYTES * 2:  # a table for one huge word is not worth keeping
            _powers[base] = table
    return table[:size]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column end to end, and where each text starts (one more entry than texts); null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose texts hold at most `limit` bytes together; a longer text comes alone."""
    _, offsets = text_bytes(batch.column(text))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def _segments(data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the bytes into stretches of about SEGMENT_BYTES that split no word."""
    at, n = 0, len(data)
    while at < n:
        end = min(at + SEGMENT_BYTES, n)
        while end < n:
            stop = min(end + 4096, n)
            text = np.searchsorted(starts, end)
            near = starts[text] if text < len(starts) else n
            gap = np.flatnonzero(_SPACE[data[end:stop]])
            cut = min(end + gap[0] if len(gap) else n, near)
            if cut <= stop:
                end = int(cut)
                break
            end = stop
        yield at, end
        at = end


class Words(NamedTuple):
    """Every word in order: its hash, first byte and the byte after it; and where each text's words start."""

    hashes: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    bounds: np.ndarray


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every lower-cased word in order, and where each text's words start (one more entry than texts)."""
    words = find_words(data, offsets)
    return words.hashes, words.bounds


def find_words(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> Words:
    """The words of texts given as `text_bytes` returns them; `lower` False keeps A-Z as they are."""
    hashes, starts, stops = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for at, end in _segments(data, offsets):
        low = _LOWER[data[at:end]] if lower else data[at:end]
        word = ~_SPACE[low]
        first = word.copy()
        first[1:] &= ~word[:-1]
        inner = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, end)] - at
        first[inner] = word[inner]
        last = word.copy()
        last[:-1] &= ~word[1:] | first[1:]
        begin, stop = np.flatnonzero(first), np.flatnonzero(last) + 1
        total = np.zeros(len(low) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[low] * _power_table(_BASE, len(low)), out=total[1:])
        hashes.append(mix((total[stop] - total[begin]) * _power_table(_INVERSE, len(low))[begin]))
        starts.append(begin + at)
        stops.append(stop + at)
    begin = np.concatenate(starts)
    return Words(np.concatenate(hashes), begin, np.concatenate(stops), np.searchsorted(begin, offsets))


def windows(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of `size` consecutive words within one text, and the position of its first word."""
    count = np.maximum(np.diff(offsets) - size + 1, 0)
    before = np.concatenate([[0], np.cumsum(count)])
    at = np.arange(before[-1]) + np.repeat(offsets[:-1] - before[:-1], count)
    out = np.full(len(at), size, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + words[at + k]
    return mix(out), at


def shingle_sets(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct word shingles in ascending order, and where each set starts.

    A text with fewer than `size` words has its whole sequence as its one shingle; one without words has none.
    """
    length = np.diff(offsets)
    long_hash, at = windows(words, offsets, size)
    owner = [np.searchsorted(offsets, at, "right") - 1]
    found = [long_hash]
    for k in range(1, size):
        short = np.flatnonzero(length == k)
        ends = np.column_stack([offsets[short], offsets[short] + k]).ravel()
        picked = words[(ends[::2, None] + np.arange(k)).ravel()]
        found.append(windows(picked, np.arange(len(short) + 1) * k, k)[0])
        owner.append(short)
    owner, found = np.concatenate(owner), np.concatenate(found)
    if len(owner) > len(long_hash):
        order = np.argsort(owner, kind="stable")
        owner, found = owner[order], found[order]
    bounds = np.searchsorted(owner, np.arange(len(length) + 1))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        found[a:b].sort()
    fresh = np.ones(len(found), bool)
    fresh[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[fresh], np.concatenate([[0], np.cumsum(fresh)])[bounds]
