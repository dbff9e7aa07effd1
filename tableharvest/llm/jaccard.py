"""Groups of texts that share most of their word shingles.

Two texts are linked when the Jaccard similarity of their shingle sets reaches a
threshold; no link is missed.  Texts with equal sets are taken as one.  The others
are searched for by T-occurrence:

1. Shingles are dealt into parts by their hash, into more parts than two linked
   texts can have different shingles.  So some part is the same in both.  Texts
   without an equal part are apart; the others fall into blocks.
2. Within a block, each shingle has a list of the texts with it.  DivideSkip merges
   the short lists of a text's shingles, keeps the texts that occur often enough to
   reach the overlap T that a partner needs, and looks these up in the long lists
   by binary search.

A block of many texts is cut into shards and each pair of shards is searched by itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableharvest.llm.components import components
from tableharvest.llm.storage import stored
from tableharvest.llm.words import mixed, shingle_sets, slices
from tableharvest.session import materialize

SHINGLE_WORDS = 5
PERCENT = 80
BLOCK_SHINGLES = 1_000_000
BROADCAST_ROWS = 2_000_000
#: Parts per shingle that two linked texts at the start of a level may differ in: enough
#: that most texts have more full parts than that, and so few that the parts are full.
PARTS = 2.8
#: Shingles of which the keys are compared at once, until there are MOST_PASSES passes over the keys.
PASS_SHINGLES = 40_000_000
MOST_PASSES = 16


def least_shared(n: int | np.ndarray, percent: int) -> int | np.ndarray:
    """How many of its n shingles a text shares at least with any partner."""
    return -(-n * percent // 100)


class Parts:
    """Keys of which two linked texts have one in common.

    Texts are compared within levels of similar size, each with its own number of
    parts.  A text with n shingles differs from a partner in at most
    d = n * (1 - threshold) / threshold of them, so all parts but d are equal in both.
    The key of a part is the hash of its shingles.  A part with a single shingle
    or none would tie texts that only share a common phrase, so it gets a key
    only in a text with at most d fuller parts: in others, a fuller one is equal too.
    """

    def __init__(self, percent: int):
        self.percent, self.begins, self.parts = percent, [1], []

    def _grow(self, n: int) -> None:
        """Add levels until one begins above ``n``."""
        p = self.percent
        while self.begins[-1] <= n:
            begin = self.begins[-1]
            end = max(2 * begin, -(-begin * 100 // p))
            differ = (100 - p) * 2 * (end - 1) // (100 + p)
            self.parts.append(max(differ + 1, 2 + int(PARTS * begin * (100 - p) / p)))
            self.begins.append(end)

    def keys(self, own: np.ndarray) -> np.ndarray:
        """The keys of a set of shingles, given in hash order.

        A set so small that one more shingle makes it too different has only equal
        sets as partners.  These are found by their digest, so it needs no keys.
        """
        if len(own) * 100 < self.percent * (len(own) + 1):
            return own[:0]
        most = len(own) * 100 // self.percent
        self._grow(most)
        level = int(np.searchsorted(self.begins, len(own), side="right")) - 1
        levels = [level, level + 1] if most >= self.begins[level + 1] else [level]
        return np.concatenate([self._at(own, x) for x in levels])

    def _at(self, own: np.ndarray, level: int) -> np.ndarray:
        n = self.parts[level]
        part = ((own >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32)
        first = np.flatnonzero(np.diff(part, prepend=np.uint64(n)))
        content, part = np.add.reduceat(mixed(own), first), part[first]
        full = np.diff(first, append=len(own)) > 1
        if full.sum() > len(own) * (100 - self.percent) // self.percent:
            content, part = content[full], part[full]
        else:
            empty = np.setdiff1d(np.arange(n, dtype=np.uint64), part)
            content, part = np.append(content, np.zeros(len(empty), np.uint64)), np.append(part, empty)
        return mixed(content + mixed(part + np.uint64(level * 2**32)))


def shingle_keys(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per text: ``n_shingles``, a ``digest`` of the set, and the ``keys`` of which a partner has one."""

    def describe(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parts = Parts(percent)
        for texts in columns:
            # Handed on slice by slice, since the keys of a whole batch take more room than its texts.
            for part in slices(texts):
                numbers, digests, keys = [], [], []
                for own in shingle_sets(part, size):
                    numbers.append(len(own))
                    digests.append(hashlib.blake2b(own, digest_size=16).digest())
                    keys.append(parts.keys(own).view(np.int64))
                bounds = np.concatenate(([0], np.cumsum([len(k) for k in keys]))).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate([np.zeros(0, np.int64), *keys])))
                yield pa.StructArray.from_arrays(
                    [pa.array(numbers, pa.int64()), pa.array(digests, pa.binary()), lists], ["n_shingles", "digest", "keys"])

    found = F.arrow_udf(describe, "struct<n_shingles:bigint, digest:binary, keys:array<bigint>>")("text")
    return docs.where(F.col("doc_id").isNotNull()).select("doc_id", found.alias("k")).select("doc_id", "k.*")


class Lists:
    """The inverted lists of some texts' shingles."""

    def __init__(self, sets: list[np.ndarray]):
        every = np.concatenate(sets)
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        order = np.argsort(every, kind="stable")
        self.owners = owner[order]
        self.shingles, begins = np.unique(every[order], return_index=True)
        self.begins = np.append(begins, len(order))

    def search(self, own: np.ndarray, least: int, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The wanted texts with at least ``least`` of the shingles ``own``, and how many they have."""
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.searchsorted(self.shingles, own)
        at = at[at < len(self.shingles)]
        at = at[np.isin(self.shingles[at], own, assume_unique=True)]
        if len(at) < least:
            return none
        begins, sizes = self.begins[at], self.begins[at + 1] - self.begins[at]
        order = np.argsort(sizes, kind="stable")
        n_long = min(least - 1, int(least / (0.01 * np.log2(sizes.max() + 1) + 1)))
        short, long = order[: len(order) - n_long], order[len(order) - n_long :]
        total = sizes[short].sum()
        place = np.arange(total) - np.repeat(np.cumsum(sizes[short]) - sizes[short] - begins[short], sizes[short])
        counts = np.bincount(self.owners[place], minlength=len(wanted))
        found = np.flatnonzero((counts >= least - n_long) & wanted)
        counts = counts[found]
        for k, i in enumerate(long[::-1]):
            if not len(found):
                return none
            owners = self.owners[begins[i] : begins[i] + sizes[i]]
            place = np.searchsorted(owners, found).clip(max=len(owners) - 1)
            counts = counts + (owners[place] == found)
            stay = counts + (n_long - k - 1) >= least
            found, counts = found[stay], counts[stay]
        return found, counts


def linked_groups(sets: list[np.ndarray], side: np.ndarray, percent: int) -> np.ndarray:
    """The group of each text: texts tied by links between texts of different ``side``.

    If all are on one side, any two can be linked.  Texts already in one group are
    not compared again.
    """
    group, sizes = np.arange(len(sets)), np.array([len(s) for s in sets])
    lists = Lists(sets)
    apart = len(np.unique(side)) > 1
    for i in np.argsort(sizes, kind="stable"):
        n = sizes[i]
        wanted = (group != group[i]) & (sizes * percent <= n * 100) & (sizes * 100 >= n * percent)
        if apart:
            wanted &= side != side[i]
        if n and wanted.any():
            found, shared = lists.search(sets[i], int(least_shared(n, percent)), wanted)
            for other in found[shared * 100 >= percent * (n + sizes[found] - shared)]:
                if group[other] != group[i]:
                    group[group == group[other]] = group[i]
    return group


def _ties(own: DataFrame, passes: int) -> DataFrame:
    """Each text with the least one that has a key in common with it: ``doc_id``, ``least``.

    Every pass compares the keys of one remainder, so the disk holds only its share of them in shuffle files.
    """
    found = []
    for n in range(passes):
        keys = own.select("doc_id", F.explode("keys").alias("key")).where(F.pmod("key", F.lit(passes)) == n)
        shared = keys.groupBy("key").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
        shared = sent(stored(shared.where("least < most").select("key", "least")))
        found.append(stored(keys.join(shared, "key").where("doc_id > least").select("doc_id", "least").distinct()))
    return reduce(DataFrame.unionByName, found)


def _blocks(edges: DataFrame, sizes: DataFrame) -> DataFrame:
    """The blocks in which each text is searched: ``doc_id``, ``block``, ``one``, ``two`` and its ``shard``."""
    members = components(edges).join(sizes, F.col("id") == F.col("doc_id")).select("doc_id", "component", "n_shingles")
    total = members.groupBy(F.col("component").alias("block")).agg(F.sum("n_shingles").alias("total"))
    shards = F.ceil(F.col("total") / BLOCK_SHINGLES)
    placed = members.join(total, F.col("component") == F.col("block")).withColumn("shards", shards)
    placed = placed.withColumn("shard", F.pmod(F.xxhash64("doc_id"), "shards"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)).alias("other")
    return placed.select("doc_id", "block", "shard", other).select(
        "doc_id", "block", "shard", F.least("shard", "other").alias("one"), F.greatest("shard", "other").alias("two"))


def sent(rows: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """The rows, marked for a broadcast if there are at most ``most``."""
    return F.broadcast(rows) if rows.count() <= most else rows


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is not among ``ids``; those without an id stay."""
    return docs.join(sent(materialize(ids)), "doc_id", "left_anti").select(docs.columns)


def similar_texts(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """The class of each text: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id that links reach from the text, itself
    included.  A text of fewer than ``size`` words has its whole sequence as its
    only shingle; a null text or one without words has none and no links.  Rows
    without an id are left out; rows with the same id are one member.
    """
    sets = stored(shingle_keys(docs, size, percent))
    digests = sets.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    copies = sent(materialize(digests.where("n > 1").select("digest", "first")))
    named = sets.join(copies, "digest", "left").withColumn("first", F.coalesce("first", "doc_id"))
    own = named.where(F.col("doc_id") == F.col("first"))

    passes = min(MOST_PASSES, (sets.agg(F.sum("n_shingles")).first()[0] or 0) // PASS_SHINGLES + 1)
    edges = _ties(own, passes)
    blocks = materialize(_blocks(edges, own.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))))

    def search(table: pa.Table) -> pa.Table:
        ids, texts = table["doc_id"].to_numpy(), pa.concat_arrays(table["text"].chunks)
        group = linked_groups(list(shingle_sets(texts, size)), table["shard"].to_numpy(), percent)
        least = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(least, group, ids)
        return pa.table({"doc_id": ids, "least": least[group]})

    texts = docs.select("doc_id", "text").join(sent(blocks), "doc_id")
    found = stored(texts.groupBy("block", "one", "two").applyInArrow(search, "doc_id long, least long"))
    classes = components(found).withColumnRenamed("id", "first")
    return named.join(classes, "first", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id"))
