"""Hard negatives for contrastive training, by a vertical scan with branch and bound.

An anchor's positives are the nearest rows of its own label.  Its hard negatives for
a positive are the nearest rows of other labels that score between two shares of the
positive's score: close enough to teach something, not so close that they are
probably mislabelled.

The vectors of a batch are laid out by dimension.  An anchor reads the dimensions in
descending order of its own magnitude there, so that its score is soon known in the
main.  What the dimensions not yet read can add at least and at most follows from
their smallest and greatest value in the batch; rows that can no longer reach any of
the wanted score windows leave the candidates, and the few that remain are read to
the end.  Components are taken in whole steps, so scores are exact integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableharvest.llm.searches import best, matrices, query_blocks, ranked
from tableharvest.session import fresh_path

STEPS = 256
READ_AT_ONCE = 8


class Anchor(NamedTuple):
    """An anchor with the score windows that it looks for: the least and greatest score of each."""

    id: int
    label: int
    vector: np.ndarray
    least: np.ndarray
    most: np.ndarray


class Batch(NamedTuple):
    """Vectors of one length by dimension, with the smallest and greatest value of each."""

    ids: np.ndarray
    labels: np.ndarray
    columns: np.ndarray
    low: np.ndarray
    high: np.ndarray


def whole_steps(vectors: np.ndarray, steps: int) -> np.ndarray:
    """Components in steps of 1/``steps``, cut where an inner product might no longer be exact."""
    limit = np.floor(2.0**26 / np.sqrt(max(1, vectors.shape[-1])))
    return np.clip(np.floor(steps * vectors), -limit, limit)


def batches_of(batch: pa.RecordBatch, steps: int) -> Iterator[Batch]:
    ids, labels = (batch[c].to_numpy(zero_copy_only=False) for c in ("id", "label"))
    for at, rows in matrices(batch["id"], batch["vector"]):
        columns = np.ascontiguousarray(whole_steps(rows, steps).T)
        yield Batch(ids[at], labels[at], columns, columns.min(axis=1), columns.max(axis=1))


def scan(anchor: Anchor, batch: Batch, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Those of ``rows`` whose score lies in a window of the anchor, with their scores."""
    order = np.argsort(-np.abs(anchor.vector), kind="stable")
    ends = np.stack([anchor.vector * batch.low, anchor.vector * batch.high])[:, order]
    # What the dimensions from each one on can still add, at least and at most.
    rest_low, rest_high = (np.append(np.cumsum(e[::-1])[::-1], 0.0) for e in (ends.min(axis=0), ends.max(axis=0)))
    score = np.zeros(len(rows))
    for start in range(0, len(order), READ_AT_ONCE):
        read = order[start : start + READ_AT_ONCE]
        score += anchor.vector[read] @ batch.columns[read[:, None], rows]
        after = min(start + READ_AT_ONCE, len(order))
        open_ = np.zeros(len(rows), bool)
        for least, most in zip(anchor.least, anchor.most, strict=True):
            open_ |= (score + rest_high[after] >= least) & (score + rest_low[after] <= most)
        if not open_.all():
            rows, score = rows[open_], score[open_]
        if not len(rows):
            break
    return rows, score


def _search(anchors: list[Anchor], same_label: bool, k: int, steps: int):
    """A task that finds the ``k`` best rows in each window of each anchor, over its whole partition."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        for record in batches:
            for batch in batches_of(record, steps):
                for a in shared_anchors(anchors, len(batch.columns)):
                    rows = np.flatnonzero(((batch.labels == a.label) == same_label) & (batch.ids != a.id))
                    # A full window asks no less than its last place.
                    held = [found.get((a.id, w), (a.least[:0],))[0] for w in range(len(a.least))]
                    floors = np.array([h[-1] if len(h) == k else low for h, low in zip(held, a.least, strict=True)])
                    rows, scores = scan(a._replace(least=floors), batch, rows)
                    for w, (low, high) in enumerate(zip(a.least, a.most, strict=True)):
                        fits = (scores >= low) & (scores <= high)
                        if fits.any():
                            found[a.id, w] = best(scores[fits], batch.ids[rows[fits]], k, found.get((a.id, w)))
        for (anchor, window), (scores, ids) in found.items():
            yield pa.RecordBatch.from_pydict({
                "anchor": np.full(len(ids), anchor), "window": np.full(len(ids), window, np.int32), "id": ids,
                "score": scores.astype(np.int64)})

    return search


def shared_anchors(anchors, dimensions: int) -> Iterator[Anchor]:
    """The anchors, taken from their broadcast, that have this many dimensions."""
    return (a for a in anchors.value if len(a.vector) == dimensions)


FOUND = "anchor long, window int, id long, score long"


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90, steps: int = STEPS) -> DataFrame:
    """Hard negatives for the rows of ``vectors`` (``vec_id, embedding, label``) that ``anchors`` selects.

    A row's score is the inner product with the anchor, of components in whole
    steps of 1/``steps``.  The first ``positives`` other rows of the anchor's label are its
    positives.  For each of them come the first ``negatives`` rows of other labels
    that score from ``low`` to ``high`` percent of the positive's score: ``anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score``.  Greater scores
    come first, ties by the smaller id; where there are fewer rows, all are given.

    Rows with a null id, label or vector, or with a null or non-finite component, take
    no part.  Repeated rows count once.  Only vectors of equal length are compared.
    Components so great that scores might pass 2^53 are cut.  An empty table gives an
    empty result.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
        F.col("embedding").alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
    scanned = rows.select("id", "label", "vector")
    path = fresh_path(spark, "hard_negatives")
    schema = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    spark.createDataFrame([], schema).write.parquet(path)
    for block in query_blocks(rows.where("anchor").drop("anchor"), "id"):
        ids, labels = block["id"].to_pylist(), block["label"].to_pylist()
        vectors_of = dict(zip(ids, (whole_steps(np.array(v, np.float64), steps) for v in block["vector"].to_pylist()), strict=True))
        label_of = dict(zip(ids, labels, strict=True))
        every = np.array([-np.inf]), np.array([np.inf])
        near = spark.sparkContext.broadcast([Anchor(i, label_of[i], vectors_of[i], *every) for i in ids])
        found = scanned.mapInArrow(_search(near, True, positives, steps), FOUND)
        # At most `positives` rows for each anchor of the block.
        pairs = ranked(found, ["anchor"], positives).select("anchor", "rank", "id", "score").toArrow().to_pylist()
        windows: dict[int, list[dict]] = {}
        for pair in sorted(pairs, key=lambda p: (p["anchor"], p["rank"])):
            windows.setdefault(pair["anchor"], []).append(pair)
        wanted = spark.sparkContext.broadcast([
            Anchor(i, label_of[i], vectors_of[i], np.array([-(-low * p["score"] // 100) for p in of], np.float64),
                   np.array([high * p["score"] // 100 for p in of], np.float64)) for i, of in windows.items()])
        hard = ranked(scanned.mapInArrow(_search(wanted, False, negatives, steps), FOUND), ["anchor", "window"], negatives)
        named = spark.createDataFrame(
            [(p["anchor"], p["rank"] - 1, p["id"], p["score"]) for p in pairs], "anchor long, window int, positive_id long, positive_score long")
        hard.join(named, ["anchor", "window"]).select(
            F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)
