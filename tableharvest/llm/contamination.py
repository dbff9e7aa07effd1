"""Benchmark items that occur in training texts, also with their parts in another order.

Runs of MIN_MATCH words that a text shares with an item are the seeds that make
the two a pair.  Greedy string tiling then covers the item with pieces of the
text: the longest common run of words not yet covered is marked on both sides,
again and again, down to MIN_MATCH words.  Runs of one length are compared by
their Karp-Rabin hashes.  A text is contaminated by an item of which at least
the share COVERAGE is covered.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableharvest.llm.words import Lookup, Words, shingles_at, slices, words_of

MIN_MATCH = 5
COVERAGE = 0.5
BLOCK_BYTES = 16_000_000
MATCHES = "array<struct<item_id:bigint, item_words:int, covered_words:int, coverage:double>>"
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


class Items(NamedTuple):
    """The words of some benchmark items, and where their seeds stand.

    Seed ``seeds[i]`` begins at the words ``places[begins[i]:begins[i + 1]]``.
    """

    ids: np.ndarray
    words: Words
    seeds: np.ndarray
    begins: np.ndarray
    places: np.ndarray


def items_of(ids: np.ndarray, texts: pa.Array) -> Items:
    """Index benchmark items by their runs of MIN_MATCH words."""
    words = words_of(texts)
    runs = shingles_at(words.hashes, MIN_MATCH)
    own = np.flatnonzero(_within(words.bounds, np.arange(len(runs))))
    order = own[np.argsort(runs[own], kind="stable")]
    seeds, begins = np.unique(runs[order], return_index=True)
    return Items(ids, words, seeds, np.append(begins, len(order)), order)


def _within(bounds: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which runs of MIN_MATCH words, given by their first word, lie in one text."""
    return at + MIN_MATCH <= bounds[np.searchsorted(bounds, at, side="right").clip(max=len(bounds) - 1)]


class _Runs:
    """Karp-Rabin hashes of all runs of a given number of words."""

    def __init__(self, words: np.ndarray):
        powers, inverse = np.full((2, len(words) + 1), 1, np.uint64)
        powers[1:], inverse[1:] = _BASE, _INVERSE
        self.inverse = np.multiply.accumulate(inverse)
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * np.multiply.accumulate(powers)[:-1], out=self.sums[1:])
        self.taken = np.zeros(len(words) + 1, np.int64)

    def free(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of the runs without a marked word."""
        marked = np.cumsum(self.taken)
        marked = np.concatenate(([0], marked[:-1]))
        at = np.flatnonzero(marked[size:] == marked[: len(marked) - size])
        return at, (self.sums[at + size] - self.sums[at]) * self.inverse[at]


def covered(item: np.ndarray, text: np.ndarray, least: int = MIN_MATCH) -> int:
    """How many words of ``item`` greedy string tiling covers with runs of ``text``."""
    a, b = _Runs(item), _Runs(text)
    for size in range(min(len(item), len(text)), least - 1, -1):
        at_a, hash_a = a.free(size)
        at_b, hash_b = b.free(size)
        if not np.isin(hash_a, hash_b).any():
            continue
        places: dict[int, list[int]] = {}
        for j, h in zip(at_b.tolist(), hash_b.tolist(), strict=True):
            places.setdefault(h, []).append(j)
        for i, h in zip(at_a.tolist(), hash_a.tolist(), strict=True):
            if a.taken[i : i + size].any():
                continue
            for j in places.get(h, ()):
                if not b.taken[j : j + size].any():
                    a.taken[i : i + size] = b.taken[j : j + size] = 1
                    break
    return int(a.taken.sum())


class Tiler:
    """Finds the items that cover texts."""

    def __init__(self, items: Items, least: float):
        self.items, self.least, self.lookup = items, least, Lookup(items.seeds)

    def matches(self, texts: pa.Array) -> list[list[dict]]:
        """Per text the items covered by at least the wanted share, in order of their position."""
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        words, items = words_of(texts), self.items
        seed = self.lookup.find(shingles_at(words.hashes, MIN_MATCH))
        at = np.flatnonzero(seed >= 0)
        at = at[_within(words.bounds, at)]
        counts = (items.begins[seed[at] + 1] - items.begins[seed[at]])
        places = items.places[np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - items.begins[seed[at]], counts)]
        at = np.repeat(at, counts)
        text = np.searchsorted(words.bounds, at, side="right") - 1
        item = np.searchsorted(items.words.bounds, places, side="right") - 1
        pair = text * len(items.ids) + item
        order = np.argsort(pair, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(pair[order])) + 1) if len(order) else ():
            i, t = int(item[own[0]]), int(text[own[0]])
            start, end = items.words.bounds[i : i + 2]
            near = np.zeros(end - start, bool)
            for k in range(MIN_MATCH):
                near[places[own] - start + k] = True
            if near.sum() < self.least * (end - start):
                continue  # even all shared runs together cover too little
            n = covered(items.words.hashes[start:end], self._shared(words, at[own]))
            if n >= self.least * (end - start):
                out[t].append({"item_id": int(items.ids[i]), "item_words": int(end - start), "covered_words": n,
                               "coverage": n / float(end - start)})
        return out

    @staticmethod
    def _shared(words: Words, at: np.ndarray) -> np.ndarray:
        """The words of a text in shared runs, with a gap after each run that nothing matches."""
        keep = np.unique(at[:, None] + np.arange(MIN_MATCH))
        gaps = np.flatnonzero(np.diff(keep) > 1) + 1
        return np.insert(words.hashes[keep], gaps, np.arange(len(gaps), dtype=np.uint64))


def _matches(text: Column | str, shared: Broadcast, least: float) -> Column:
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("item_words", pa.int32()),
                               ("covered_words", pa.int32()), ("coverage", pa.float64())]))

    def find(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tiler = Tiler(shared.value, least)
        for texts in columns:
            yield pa.array([m for part in slices(texts) for m in tiler.matches(part)], kind)

    return F.arrow_udf(find, MATCHES)(text)


def item_matches(text: Column | str, items: DataFrame, least: float = COVERAGE) -> list[Column]:
    """Columns of the benchmark items found in a text; each one covers a block of the items.

    ``items`` has ``item_id`` and ``text``.  It is taken in blocks of about
    BLOCK_BYTES, so that what the executors hold is bounded however long it is.
    Null texts match nothing; an item of fewer than MIN_MATCH words, or without
    an id, is left out.
    """
    items = items.select("item_id", "text").dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(size / BLOCK_BYTES)
    columns = []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        index = items_of(own["item_id"].to_numpy(), pa.concat_arrays([pa.array([], pa.string()), *own["text"].chunks]))
        shared = items.sparkSession.sparkContext.broadcast(index)
        columns.append(_matches(text, shared, least))
    return columns


def contaminated(docs: DataFrame, items: DataFrame, least: float = COVERAGE) -> DataFrame:
    """One row per document and benchmark item found in it, with the covered share of the item."""
    found = item_matches("text", items, least) or [F.array().cast(MATCHES)]
    pairs = docs.select("doc_id", F.explode(F.concat(*found)).alias("match"))
    return pairs.select("doc_id", "match.*")
