"""What searches of many query vectors over all vectors have in common.

The queries are taken in blocks of bounded size.  Each block is broadcast once and
meets all vectors where they lie, so no vector is shuffled; every task keeps the
best rows of each query over its whole partition and returns only those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableharvest.session import materialize

BLOCK_QUERIES = 20_000


def query_blocks(queries: DataFrame, key: str, size: int = BLOCK_QUERIES) -> Iterator[pa.RecordBatch]:
    """The rows of ``queries``, one per ``key``, in batches of about ``size`` rows."""
    queries = materialize(queries.dropDuplicates([key]))
    blocks = -(-queries.count() // size)
    for block in range(blocks):
        found = queries.where(F.pmod(F.xxhash64(key), F.lit(blocks)) == block).toArrow()
        yield from found.combine_chunks().to_batches()


def matrices(ids: pa.Array, vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and double-precision matrix of the vectors of each length, one row per id."""
    _, first = np.unique(ids.to_numpy(zero_copy_only=False), return_index=True)
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)[first]
    for size in np.unique(sizes):
        at = first[sizes == size]
        numbers = vectors.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False)
        yield at, numbers.astype(np.float64).reshape(len(at), size)


def best(scores: np.ndarray, ids: np.ndarray, k: int, before: tuple[np.ndarray, np.ndarray] | None = None):
    """The ``k`` greatest scores with their ids, ties to the smaller id, together with those found before."""
    if len(scores) > k:
        near = scores >= np.partition(scores, -k)[-k]
        scores, ids = scores[near], ids[near]
    if before is not None:
        scores, ids = np.concatenate([before[0], scores]), np.concatenate([before[1], ids])
    order = np.lexsort((ids, -scores))
    scores, ids = scores[order], ids[order]
    fresh = np.ones(len(ids), bool)  # a repeated row may have come up in an earlier batch
    fresh[1:] = ids[1:] != ids[:-1]
    return scores[fresh][:k], ids[fresh][:k]


def ranked(found: DataFrame, key: list[str], k: int) -> DataFrame:
    """The first ``k`` rows of each key by ``score`` (greatest first), then ``id``, with their ``rank``."""
    order = Window.partitionBy(*key).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.dense_rank().over(order)).where(F.col("rank") <= k).distinct()
