"""The tree of common beginnings of conversations, and what sharing them would save.

Each distinct sequence of first turns is a node.  Conversations that begin alike share
its prompt, so a cache or a packed batch needs its text once instead of once for each.

Conversations are reduced to digests of their turns and equal ones are counted first,
so a conversation repeated a million times is one row.  The distinct sequences are
sorted and cut into ranges.  Each range encodes its turns as numbers and builds a
ternary search tree: at each turn a binary tree of the alternatives, which stays
shallow because the median sequence of every half goes in first.  One pass back over
the nodes adds up members, leaves and savings.

Only nodes on the path of a range's first or last sequence can go on in another
range.  They are summed over all ranges and finished in one small table, which has two
paths for every ``spark.sql.execution.arrow.maxRecordsPerBatch`` sequences.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableharvest.session import materialize

ROOT = hashlib.sha256(b"").digest()
IDS_AT_ONCE = 512
NONE = -1

NODE = "node_id binary, parent_id binary, depth long, conv_id long, parent_conv_id long, n_convs long, " \
       "n_children long, n_leaves long, saved_tokens long"
PART = NODE + ", size long, shard binary, done boolean, parent_done boolean"


def members(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every conversation with the node where it ends: ``conv_id, node_id, turns`` (digest and bytes of each turn).

    ``turns`` has ``conv_id, turn, role, text``.  Turns go by ``turn``, null first; ties
    and repeated rows all count, in a fixed order.  A null role or text is empty.
    ``conversations`` (``conv_id``) may name the conversations to take; those without
    turns end at the root.  Rows without a ``conv_id`` are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(F.concat_ws(":", F.octet_length(role), F.concat(role, text)).cast("binary"), 256))
    said = turns.select("conv_id", F.struct("turn", digest.alias("key"), F.octet_length(text).cast("long").alias("size")).alias("t"),
                        F.lit(conversations is None).alias("wanted"))
    if conversations is not None:
        said = said.unionByName(conversations.select("conv_id", F.lit(None).alias("t"), F.lit(True).alias("wanted")))
    whole = said.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(
        F.sort_array(F.collect_list("t")).alias("t"), F.max("wanted").alias("wanted")).where("wanted")
    end = F.aggregate("t", F.lit(ROOT), lambda path, t: F.unhex(F.sha2(F.concat(path, t["key"]), 256)))
    return materialize(whole.select(
        F.col("conv_id").cast("long").alias("conv_id"), end.alias("node_id"),
        F.transform("t", lambda t: F.struct(t["key"], t["size"])).alias("turns")))


def median_first(n: int) -> Iterator[int]:
    """The numbers below ``n``, the middle of every range before its halves."""
    ranges = [(0, n)]
    while ranges:
        low, high = ranges.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(middle + 1, high), (low, middle)]


class Tree:
    """A ternary search tree over sequences of numbers; node 0 is the root, and parents come before their children."""

    def __init__(self) -> None:
        self.code, self.parent, self.depth = [NONE], [NONE], [0]
        self.lower, self.next, self.higher = [NONE], [NONE], [NONE]
        self.count, self.least = [0], [None]

    def _new(self, code: int, parent: int) -> int:
        for column, value in ((self.code, code), (self.parent, parent), (self.depth, self.depth[parent] + 1), (self.lower, NONE),
                              (self.next, NONE), (self.higher, NONE), (self.count, 0), (self.least, None)):
            column.append(value)
        return len(self.code) - 1

    def child(self, node: int, code: int) -> int:
        """The node that follows ``node`` with ``code``, made if it is not there."""
        links, at = self.next, node
        while links[at] != NONE:
            at = links[at]
            if self.code[at] == code:
                return at
            links = self.lower if code < self.code[at] else self.higher
        links[at] = self._new(code, node)
        return links[at]

    def add(self, codes: list[int], count: int, least: int) -> list[int]:
        """Count ``count`` conversations, ``least`` the smallest, along a sequence; returns its path."""
        path = [0]
        for code in codes:
            path.append(self.child(path[-1], code))
        for node in path:
            self.count[node] += count
            if self.least[node] is None or least < self.least[node]:
                self.least[node] = least
        return path


def add_up(parent: list[int], count: list[int], size: list[int], done: list[bool], children: list[int], leaves: list[int],
           saved: list[int]) -> None:
    """Add children, leaves and savings of every finished node to those of its parent, from the ends to the root."""
    for node in range(len(parent) - 1, -1, -1):
        if done[node]:
            if not children[node]:
                leaves[node] = 1
            saved[node] += (count[node] - 1) * size[node]
            above = parent[node]
            if above != NONE:
                children[above] += 1
                leaves[above] += leaves[node]
                saved[above] += saved[node]


def range_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of each batch of sorted distinct sequences; those that may go on elsewhere are not done."""
    for batch in batches:
        if not len(batch):
            continue
        turns = batch["turns"]
        keys, sizes = turns.flatten().flatten() if len(turns.flatten()) else (pa.array([], pa.binary()), pa.array([], pa.int64()))
        known = keys.dictionary_encode()
        words = known.dictionary.to_pylist()
        rank = np.empty(len(words), np.int64)
        rank[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
        codes = rank[known.indices.to_numpy()].tolist() if words else []
        words.sort()
        size_of = dict(zip(codes, sizes.to_pylist(), strict=True))
        bounds = np.concatenate([[0], np.cumsum(turns.value_lengths().to_numpy())]).tolist()
        counts, least = batch["n"].to_pylist(), batch["conv_id"].to_pylist()
        tree, edge = Tree(), set()
        for i in median_first(len(batch)):
            path = tree.add(codes[bounds[i] : bounds[i + 1]], counts[i], least[i])
            if i in (0, len(batch) - 1):
                edge.update(path)
        n = len(tree.code)
        done = [node not in edge for node in range(n)]
        size = [0, *(size_of[c] for c in tree.code[1:])]
        children, leaves, saved = [0] * n, [0] * n, [0] * n
        add_up(tree.parent, tree.count, size, done, children, leaves, saved)
        ids = [ROOT]
        for code, parent in zip(tree.code[1:], tree.parent[1:], strict=True):
            ids.append(hashlib.sha256(ids[parent] + words[code]).digest())
        above = [None, *tree.parent[1:]]
        yield pa.RecordBatch.from_pydict({
            "node_id": ids, "parent_id": [None if p is None else ids[p] for p in above], "depth": tree.depth, "conv_id": tree.least,
            "parent_conv_id": pa.array([None if p is None else tree.least[p] for p in above], pa.int64()), "n_convs": tree.count,
            "n_children": children, "n_leaves": leaves, "saved_tokens": saved, "size": size, "shard": [batch["node_id"][0].as_py()] * n,
            "done": done, "parent_done": [p is not None and done[p] for p in above]},
            pa.schema([(c, pa.binary() if c in ("node_id", "parent_id", "shard") else pa.bool_() if "done" in c else pa.int64())
                       for c in (f.split()[0] for f in PART.split(", "))]))


def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finish the nodes summed over ranges, which together form the top of the tree."""
    rows = sorted((row for batch in batches for row in batch.to_pylist()), key=lambda r: r["depth"])
    if rows:
        at = {row["node_id"]: i for i, row in enumerate(rows)}
        parent = [at.get(row["parent_id"], NONE) for row in rows]
        columns = {c: [row[c] for row in rows] for c in rows[0]}
        add_up(parent, columns["n_convs"], columns.pop("size"), [True] * len(rows), columns["n_children"], columns["n_leaves"],
               columns["saved_tokens"])
        columns["parent_conv_id"] = pa.array([None if p == NONE else rows[p]["conv_id"] for p in parent], pa.int64())
        yield pa.RecordBatch.from_pydict({c: columns[c] for c in (f.split()[0] for f in NODE.split(", "))})


def prefix_tree(ended: DataFrame) -> DataFrame:
    """Every node of the conversations in ``ended`` (see ``members``).

    ``node_id`` and ``parent_id`` name a node and the one above it (the root has none),
    ``depth`` its turns, ``conv_id`` and ``parent_conv_id`` the smallest conversation of
    each, ``n_convs`` the conversations that begin with it, ``n_children`` the nodes right
    below, ``n_leaves`` those without children in its subtree, itself included, and
    ``saved_tokens`` the UTF-8 bytes that storing each node of its subtree once would save.
    No conversations give no nodes.
    """
    distinct = ended.groupBy("node_id").agg(F.any_value("turns").alias("turns"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n"))
    order = F.transform("turns", lambda t: t["key"])
    ranges = distinct.withColumn("order", order).repartitionByRange("order").sortWithinPartitions("order").drop("order")
    parts = materialize(ranges.mapInArrow(range_nodes, PART))
    open_ = parts.where("not done")
    summed = open_.groupBy("node_id").agg(
        F.any_value("parent_id").alias("parent_id"), F.any_value("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.any_value("size").alias("size"), *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")))
    top = materialize(summed.repartition(1).mapInArrow(finish, NODE))
    # A finished node below an open one learns its parent's smallest conversation, range by range.
    parents = open_.select("shard", F.col("node_id").alias("parent_id")).join(
        top.select(F.col("node_id").alias("parent_id"), F.col("conv_id").alias("least")), "parent_id")
    below = parts.where("done and not parent_done").drop("parent_conv_id").join(parents, ["shard", "parent_id"])
    columns = [f.split()[0] for f in NODE.split(", ")]
    return top.unionByName(parts.where("done and parent_done").select(columns)).unionByName(
        below.withColumnRenamed("least", "parent_conv_id").select(columns))


def id_digests(ended: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids, joined by commas, of the conversations that end at each node: ``node_id, sha256``.

    The ids of a node come in pieces of neighbouring ids, in order, and are hashed as
    they come, so no list of all its conversations is ever held.
    """
    piece = F.floor(F.col("conv_id") / IDS_AT_ONCE)
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string"))
    pieces = ended.groupBy("node_id", piece.alias("piece")).agg(F.array_join(ids, ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            names, found = [], []
            for now, text in zip(batch["node_id"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                if now == node:
                    state.update(b"," + text.encode())
                    continue
                if state:
                    names.append(node)
                    found.append(state.hexdigest())
                node, state = now, hashlib.sha256(text.encode())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.array(found, pa.string())], ["node_id", "sha256"])
        if state:
            yield pa.RecordBatch.from_pydict({"node_id": [node], "sha256": [state.hexdigest()]})

    ordered = pieces.repartition("node_id").sortWithinPartitions("node_id", "piece").select("node_id", "ids")
    return ordered.mapInArrow(digest, "node_id binary, sha256 string")
