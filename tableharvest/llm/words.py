"""Words and word shingles of Arrow text columns as 64-bit hashes.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z.  Texts are taken in slices of
bounded size and a long text in segments cut between words, so the memory
needed beyond the text itself is about one hash per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 250_000
BLOCK_WORDS = 16_384
_RNG = np.random.default_rng(20)
_BYTE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xFF51AFD7ED558CCD)


class Words(NamedTuple):
    """Hashes of all words of some texts; text i has hashes[bounds[i]:bounds[i + 1]]."""

    hashes: np.ndarray
    bounds: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(33))) * _MIX
    return x ^ (x >> np.uint64(29))


class Lookup:
    """Finds the row of a 64-bit key by open addressing, for whole arrays at once."""

    def __init__(self, keys: np.ndarray):
        bits = max(4, int(len(keys) * 4).bit_length())
        self.shift, self.last = np.uint64(64 - bits), 2**bits - 1
        self.keys, self.rows = np.zeros(2**bits, np.uint64), np.full(2**bits, -1, np.int32)
        rows, slots = np.arange(len(keys), dtype=np.int32), self._slots(keys)
        while len(rows):
            free = self.rows[slots] < 0
            self.rows[slots[free]] = rows[free]  # of several rows, one gets the slot
            self.keys[slots] = keys[self.rows[slots]]
            left = self.rows[slots] != rows
            rows, slots = rows[left], (slots[left] + 1) & self.last

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _BASE) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key, -1 for keys that are not there."""
        slots = self._slots(keys)
        found = self.rows[slots]
        open_ = np.flatnonzero((found >= 0) & (self.keys[slots] != keys))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & self.last
            now = self.rows[slots[open_]]
            found[open_] = now
            open_ = open_[(now >= 0) & (self.keys[slots[open_]] != keys[open_])]
        return found


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and where each begins; nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a column into runs of texts of about ``most`` bytes; a longer text stands alone."""
    _, bounds = text_bytes(texts)
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(bounds, bounds[start] + most, side="right")) - 1
        end = min(max(end, start + 1), len(texts))
        yield texts.slice(start, end - start)
        start = end


def _segments(data: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of about ``most`` bytes that end at white space."""
    start = 0
    while start < len(data):
        end = start + most
        while end < len(data):
            space = np.flatnonzero(_SPACE[data[end : end + 4096]])
            if len(space):
                end += int(space[0])
                break
            end += 4096
        end = min(end, len(data))
        yield start, end
        start = end


def words_of(texts: pa.Array) -> Words:
    """The word hashes of each text."""
    data, bounds = text_bytes(texts)
    first = np.zeros(len(data) + 1, bool)
    first[bounds[:-1]] = True
    hashes, begins = [], []
    for start, end in _segments(data, SLICE_BYTES):
        part = data[start:end]
        inside = ~_SPACE[part]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1] | first[start + 1 : end]
        begin = np.flatnonzero(opens)
        if not len(begin):
            continue
        at = np.cumsum(inside)[begin] - 1
        kept = part[inside]
        place = np.arange(len(kept)) - np.repeat(at, np.diff(at, append=len(kept)))
        powers = np.full(int(place.max()) + 1, _BASE)
        powers[0] = 1
        powers = np.multiply.accumulate(powers)
        hashes.append(mixed(np.add.reduceat(_BYTE[kept] * powers[place], at)))
        begins.append(begin + start)
    if not hashes:
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    return Words(np.concatenate(hashes), np.searchsorted(np.concatenate(begins), bounds))


def shingles_at(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` words from each position on, where so many follow."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    out = words[: len(words) - size + 1].copy()
    # In blocks that stay in the processor's cache, so that no copy of the whole is needed on the way.
    for start in range(0, len(out) if size > 1 else 0, BLOCK_WORDS):
        part = out[start : start + BLOCK_WORDS]
        for k in range(1, size):
            part[:] = mixed(part * _BASE + words[start + k : start + k + len(part)])
    return out


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles in hash order.

    A text of fewer than ``size`` words has its whole sequence as the only
    shingle; one without words has none.
    """
    for part in slices(texts):
        words = words_of(part)
        runs = shingles_at(words.hashes, size)
        for start, end in zip(words.bounds[:-1], words.bounds[1:], strict=True):
            if end - start >= size:
                yield np.unique(runs[start : end - size + 1])
            elif end > start:
                yield shingles_at(words.hashes[start:end], int(end - start)) + np.uint64(end - start)
            else:
                yield np.zeros(0, np.uint64)
