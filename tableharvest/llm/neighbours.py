"""Approximate nearest neighbours by inner product, by counting collisions on projections.

Inner products become distances: every vector gets one more component that brings it
to the length of the longest, so that the nearest to a query is the one of greatest
inner product.  All vectors of a batch are projected on random directions, and the
projections on each direction are kept as a sorted array.

A query opens a window around its own projection in every array and widens all windows
step by step.  A vector that lies in enough windows, as its places in the arrays tell,
has collided often enough to be verified by its exact inner product.  The
search ends when the windows are so wide that a vector as near as the last place held
would have collided often enough with probability ``SURE``.  Nothing else ends it: the
number of vectors verified has no cap.  The first windows are a step narrower than those
that ended the search before, since queries of one batch end at much the same width and
each step has a fixed cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb, erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableharvest.llm.searches import best, matrices, query_blocks, ranked
from tableharvest.llm.vectors import usable
from tableharvest.session import fresh_path

PROJECTIONS = 64
COLLISIONS = 44
SURE = 0.97
WIDEN = 1.2
#: By how much a product of a matrix may differ from one summed row by row, as a share of the lengths.
ROUNDING = 1e-12


def window_per_distance(projections: int, collisions: int, sure: float) -> float:
    """How wide, in distances, half a window must be for a vector at that distance to collide ``collisions`` times."""

    def enough(width: float) -> float:
        p = erf(width / sqrt(2))  # a projected difference is normal with the distance as its deviation
        return sum(comb(projections, k) * p**k * (1 - p) ** (projections - k) for k in range(collisions, projections + 1))

    low, high = 0.0, 10.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if enough(middle) >= sure else (middle, high)
    return high


class SortedProjections:
    """The vectors of a batch with a sorted array of their projections on each direction."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, projections: int):
        self.ids, self.vectors = ids, vectors
        self.length = np.linalg.norm(vectors, axis=1).max()
        filled = np.sqrt(np.maximum(self.length**2 - (vectors**2).sum(axis=1), 0.0))
        draw = np.random.default_rng(vectors.shape[1])
        self.directions = draw.normal(size=(projections, vectors.shape[1]))
        placed = self.directions @ vectors.T + draw.normal(size=(projections, 1)) * filled
        order = np.argsort(placed, axis=1, kind="stable")
        self.sorted = np.take_along_axis(placed, order, axis=1)
        self.places = np.empty(placed.shape, np.min_scalar_type(len(ids)))  # of each vector in each array
        np.put_along_axis(self.places, order, np.arange(len(ids), dtype=self.places.dtype)[None], axis=1)
        # Half windows, from a small share of the length up to one that covers every array.
        widest = np.ptp(placed) + np.abs(self.directions).sum(axis=1).max() * self.length
        steps = int(np.ceil(np.log(widest / (0.1 * self.length)) / np.log(WIDEN))) + 1
        self.halves = 0.1 * self.length * WIDEN ** np.arange(steps)

    def windows(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each window of each query begins and ends in each array, as queries by widths by arrays."""
        at = queries / np.linalg.norm(queries, axis=1, keepdims=True) * self.length @ self.directions.T
        shape = len(queries), len(self.halves), len(self.sorted)
        begin, end = np.empty(shape, np.int32), np.empty(shape, np.int32)
        for j, row in enumerate(self.sorted):
            begin[:, :, j] = np.searchsorted(row, at[:, j, None] - self.halves)
            end[:, :, j] = np.searchsorted(row, at[:, j, None] + self.halves, side="right")
        return begin, end

    def collisions(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """In how many arrays each vector lies within the window from ``begin`` to ``end``."""
        kind = self.places.dtype
        # Places before the window wrap round to large numbers.
        inside = self.places - begin.astype(kind)[:, None] < (end - begin).astype(kind)[:, None]
        return np.add.reduce(inside.view(np.uint8), axis=0, dtype=np.min_scalar_type(len(begin)))

    def distance(self, score: float, query: np.ndarray) -> float:
        """How far a vector of that inner product is from the query, both at full length."""
        return sqrt(max(0.0, 2 * self.length * (self.length - score / np.linalg.norm(query))))


def search_batch(index: SortedProjections, query: np.ndarray, own: int, windows: tuple[np.ndarray, np.ndarray],
                 k: int, held, collisions: int, per_distance: float, first: int = 0):
    """The ``k`` best vectors for a query among those held before and those of the batch, and the step that ended the search.

    The windows begin at step ``first``, or where those held before show the last step.
    """
    begin, end = windows

    def wide_enough(half: float) -> bool:
        return len(held[0]) == k and half >= per_distance * index.distance(held[0][-1], query)

    first = next((i for i, half in enumerate(index.halves) if wide_enough(half)), first)
    verified = index.ids == own
    for step in range(first, len(index.halves)):
        often = np.flatnonzero((index.collisions(begin[step], end[step]) >= collisions) & ~verified)
        if len(often):
            verified[often] = True
            rows = index.vectors.take(often, axis=0)
            if len(often) > k:
                products = rows @ query
                near = products >= np.partition(products, -k)[-k] - ROUNDING * index.length * np.linalg.norm(query)
                rows, often = rows[near], often[near]
            # Summed row by row, so that equal vectors have equal scores.
            held = best((rows * query).sum(axis=1), index.ids[often], k, held)
        if wide_enough(index.halves[step]):
            break
    return held, step


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, projections: int = PROJECTIONS,
            collisions: int = COLLISIONS, sure: float = SURE) -> DataFrame:
    """The ``k`` vectors of greatest inner product with each query: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``embedding``; a query's own id is not among its
    results.  Greater scores come first, ties by the smaller id; where there are fewer
    vectors, all are given.  Vectors that are null or zero or hold null or non-finite
    numbers take no part, and neither do rows without an id.  Repeated rows count once.
    Only vectors of equal length are compared.  An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    per_distance = window_per_distance(projections, collisions, sure)

    def ready(table: DataFrame) -> DataFrame:
        return table.where(F.col("vec_id").isNotNull() & usable("embedding")).select(
            F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"))

    path = fresh_path(spark, "neighbours")
    schema = "query_id long, rank int, vec_id long, score double"
    spark.createDataFrame([], schema).write.parquet(path)
    for block in query_blocks(ready(queries), "id"):
        shared = spark.sparkContext.broadcast(
            {q.shape[1]: (block["id"].to_numpy()[at], q) for at, q in matrices(block["id"], block["vector"])})

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            found: dict[int, tuple[np.ndarray, np.ndarray]] = {}
            nothing = np.empty(0), np.empty(0, np.int64)
            for batch in batches:
                for at, rows in matrices(batch["id"], batch["vector"]):
                    if rows.shape[1] not in shared.value:
                        continue
                    index = SortedProjections(batch["id"].to_numpy()[at], rows, projections)
                    asking, wanted = shared.value[rows.shape[1]]
                    last = 0
                    for start in range(0, len(asking), 256):
                        begin, end = index.windows(wanted[start : start + 256])
                        for i, query in enumerate(wanted[start : start + 256]):
                            own = int(asking[start + i])
                            found[own], last = search_batch(index, query, own, (begin[i], end[i]), k, found.get(own, nothing),
                                                            collisions, per_distance, max(0, last - 1))
            for query_id, (scores, ids) in found.items():
                yield pa.RecordBatch.from_pydict({"query_id": np.full(len(ids), query_id), "id": ids, "score": scores})

        found = ready(vectors).mapInArrow(search, "query_id long, id long, score double")
        ranked(found, ["query_id"], k).select("query_id", "rank", F.col("id").alias("vec_id"), "score").write.mode(
            "append").parquet(path)
    return spark.read.schema(schema).parquet(path)
