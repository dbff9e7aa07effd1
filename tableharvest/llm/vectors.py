"""Near copies among embedding vectors, by an exact range join in metric space.

Vectors of length one with a cosine of at least c are at most r = sqrt(2 - 2c)
apart.  Every vector belongs to the cell of its nearest pivot.  By the triangle
inequality a vector can have neighbours in another cell only if it is within r
of the plane between the two pivots; it is copied to those cells as a visitor.
Each cell then finds all neighbours of its own vectors by itself.

A cell is joined in blocks of own vectors by blocks of visitors, so a task holds
two blocks however full the cell is.  Equal vectors are joined once, with their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableharvest.llm.components import components
from tableharvest.session import materialize

COSINE = 0.9
BLOCK_VECTORS = 4000
MOST_PIVOTS = 500
#: Rounding in products of unit vectors; the distance of two pivots magnifies it, most of all where they nearly agree.
ROUNDING = 1e-7


def usable(vector: Column | str) -> Column:
    """Whether a vector has a direction: no null, only finite numbers, not all zero."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Vectors of one dimension, in double precision and scaled to length one."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def cells(vectors: DataFrame, cosine: float) -> DataFrame:
    """The cells of each vector: its own one (``own``) and those that it visits.

    The pivots are vectors drawn by a hash, one for about BLOCK_VECTORS, so that
    a cell is about as large as a block; beyond MOST_PIVOTS the cells grow and the
    blocks do not.
    """
    wanted = min(MOST_PIVOTS, vectors.count() // BLOCK_VECTORS + 1)
    drawn = vectors.select("vector").orderBy(F.xxhash64("vector")).limit(wanted).toArrow()["vector"].combine_chunks()
    drawn = pa.concat_arrays(drawn.chunks) if isinstance(drawn, pa.ChunkedArray) else drawn
    radius = np.sqrt(2 - 2 * cosine) + 1e-9
    sizes = drawn.value_lengths().to_numpy()
    pivots = {int(n): unit_rows(drawn.filter(pa.array(sizes == n))) for n in np.unique(sizes)}
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)

    def assign(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            out: list[list[dict]] = [[]] * len(column)
            sizes = column.value_lengths().to_numpy()
            for n in np.unique(sizes).tolist():
                at = np.flatnonzero(sizes == n)
                near = shared.value.get(n)
                if near is None:  # too rare to have a pivot: one cell for the dimension
                    near = np.eye(1, n)
                close = unit_rows(column.take(pa.array(at))) @ near.T
                own = close.argmax(axis=1)
                apart = np.sqrt(np.maximum(2 - 2 * near @ near.T, 0))[own]
                visits = close.max(axis=1, keepdims=True) - close <= radius * apart + ROUNDING
                for i, o, cells_ in zip(at.tolist(), own.tolist(), visits, strict=True):
                    out[i] = [{"cell": n * MOST_PIVOTS + c, "own": c == o} for c in np.flatnonzero(cells_).tolist()]
            yield pa.array(out, pa.list_(pa.struct([("cell", pa.int64()), ("own", pa.bool_())])))

    found = F.arrow_udf(assign, "array<struct<cell:bigint, own:boolean>>")("vector")
    return vectors.select("id", "vector", "n", F.explode(found).alias("at")).select("id", "vector", "n", "at.*")


def blocks(placed: DataFrame) -> DataFrame:
    """Every pair of a block of own vectors and a block of vectors in the cell, with its rows."""
    sizes = placed.groupBy(F.col("cell").alias("of")).agg(
        F.ceil(F.count_if("own") / BLOCK_VECTORS).alias("rows"), F.ceil(F.count("*") / BLOCK_VECTORS).alias("columns"))
    sized = placed.join(F.broadcast(sizes), F.col("cell") == F.col("of"))
    mark = F.xxhash64("id")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    own = sized.where("own").select("id", "vector", "n", "cell", F.lit(True).alias("own"),
                                    F.pmod(mark, "rows").alias("row"), every("columns").alias("column"))
    met = sized.where("rows > 0").select("id", "vector", "n", "cell", F.lit(False).alias("own"),
                                         every("rows").alias("row"), F.pmod(mark, "columns").alias("column"))
    return own.unionByName(met)


def _join_block(table: pa.Table, cosine: float) -> pa.Table:
    """The links of a block's own vectors, counted, and the smallest id that links in the block reach."""
    own = table["own"].to_numpy()
    ids, place = np.unique(table["id"].to_numpy(), return_inverse=True)
    vectors = unit_rows(pa.concat_arrays(table["vector"].chunks))
    rows, met, met_n = vectors[own], vectors[~own], table["n"].to_numpy()[~own]
    row_at, met_at = place[own], place[~own]
    links, group = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for start in range(0, len(rows) if len(met) else 0, 500):
        near = rows[start : start + 500] @ met.T >= cosine
        at = row_at[start : start + 500]
        links[at] = near @ met_n
        for i in np.flatnonzero(near.sum(axis=1) > 0):
            groups = np.unique(group[np.append(met_at[near[i]], at[i])])
            if len(groups) > 1:
                group[np.isin(group, groups)] = groups[0]
    return pa.table({"id": ids, "links": links, "least": ids[group]})


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """The links of each vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors with at least the wanted cosine,
    ``component_id`` is the smallest id that links reach, itself included, and
    ``kept`` marks that vector.  Vectors that are null or zero or hold null or
    non-finite numbers, and vectors of different lengths, are not linked.  Rows
    without an id are left out.
    """
    rows = vectors.where(F.col("vec_id").isNotNull()).select("vec_id", F.col("embedding").alias("vector"))
    good = rows.where(usable("vector"))
    key = [F.xxhash64("vector").alias("k1"), F.xxhash64(F.lit(1), "vector").alias("k2")]
    keyed = good.select("vec_id", "vector", *key)
    distinct = materialize(keyed.groupBy("k1", "k2").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("n"), F.any_value("vector").alias("vector")))
    parts = blocks(materialize(cells(distinct.select("id", "vector", "n"), cosine)))

    def join(table: pa.Table) -> pa.Table:
        return _join_block(table, cosine)

    found = materialize(parts.groupBy("cell", "row", "column").applyInArrow(join, "id long, links long, least long"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = components(found.select("id", "least")).withColumnRenamed("id", "member")
    named = distinct.select("k1", "k2", "id").join(links, "id").join(classes, F.col("id") == F.col("member"), "left")
    ids = rows.select("vec_id", *(F.when(usable("vector"), k).alias(a) for k, a in zip(
        (F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector")), ("k1", "k2"), strict=True)))
    component = F.coalesce("component", "id", "vec_id")
    return ids.join(named, ["k1", "k2"], "left").select(
        "vec_id", F.coalesce(F.col("links") - 1, F.lit(0)).alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"))
