"""Hard negatives and nearest neighbours against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tableharvest.llm import neighbours, searches
from tableharvest.llm.negatives import hard_negatives

ODD = [None, [], [float("nan")] + [1.0] * 11, [float("-inf")] + [1.0] * 11, [None] + [1.0] * 11, [1.0, 2.0]]


@pytest.fixture(scope="module")
def rows():
    """Vectors around a few centres, with equal ones, multiples and a zero vector."""
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(12, 12))
    made = centres[draw.integers(0, 12, 600)] + draw.normal(size=(600, 12)) * 0.4
    made[100:130] = made[7]
    made[130:140] = made[8] * 3
    made[140] = 0
    return made.astype(np.float32).astype(float)


def brute_negatives(ids, vectors, labels, anchors, positives, negatives):
    whole = np.floor(256 * vectors).astype(int)
    out = set()
    for a in anchors:
        scores = whole @ whole[a]
        order = sorted((i for i in range(len(ids)) if i != a and labels[i] is not None), key=lambda i: (-scores[i], ids[i]))
        for p in [i for i in order if labels[i] == labels[a]][:positives]:
            fits = [i for i in order if labels[i] != labels[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            out |= {(ids[a], ids[p], r + 1, ids[n], int(scores[p]), int(scores[n])) for r, n in enumerate(fits[:negatives])}
    return out


@pytest.mark.parametrize("block", [20_000, 7])
def test_hard_negatives_equal_brute_force(spark, rows, monkeypatch, block):
    monkeypatch.setattr(searches.query_blocks, "__defaults__", (block,))
    draw = np.random.default_rng(1)
    labels = [None if i % 50 == 3 else int(x) for i, x in enumerate(np.where(draw.random(600) < 0.4, 0, draw.integers(0, 5, 600)))]
    ids = [int(x) for x in draw.permutation(600)]
    data = [(i, v, y, "extra") for i, v, y in zip(ids, rows.tolist(), labels, strict=True)]
    table = spark.createDataFrame(data + data[:40] + [(1000 + i, v, 0, None) for i, v in enumerate(ODD)],
                                  "vec_id long, embedding array<double>, label int, id string").repartition(3)
    found = [tuple(r) for r in hard_negatives(table, F.col("vec_id") % 20 == 0).collect()]
    anchors = [i for i in range(600) if ids[i] % 20 == 0 and labels[i] is not None]
    assert len(found) == len(set(found)) and set(found) == brute_negatives(ids, rows, labels, anchors, 5, 10)


def test_hard_negatives_of_an_empty_table_and_without_partners(spark):
    table = spark.createDataFrame([(0, [1.0, 0.5], 1), (1, [1.0, 0.5], 2)], "vec_id long, embedding array<double>, label int")
    assert hard_negatives(table, F.lit(True)).count() == 0
    assert hard_negatives(table.where("false"), F.lit(True)).count() == 0


def test_nearest_vectors_recall_and_exact_scores(spark, rows):
    data = list(enumerate(rows.tolist()))
    table = spark.createDataFrame(data + data[:40] + [(1000 + i, v) for i, v in enumerate(ODD[:5])],
                                  "vec_id long, embedding array<double>").repartition(2)
    found: dict[int, list] = {}
    for r in neighbours.nearest(table, table.where("vec_id % 5 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r)
    hits = 0
    queries = [i for i in range(0, 600, 5) if i != 140]
    assert sorted(found) == queries
    for q in queries:
        scores = (rows * rows[q]).sum(axis=1)
        order = sorted((i for i in range(600) if i not in (q, 140)), key=lambda i: (-scores[i], i))[:20]
        assert [r["rank"] for r in found[q]] == list(range(1, 21))
        assert all(r["score"] == pytest.approx(scores[r["vec_id"]], abs=1e-12) for r in found[q])
        assert [(-r["score"], r["vec_id"]) for r in found[q]] == sorted((-r["score"], r["vec_id"]) for r in found[q])
        hits += len({r["vec_id"] for r in found[q]} & set(order))
    assert hits >= 0.95 * 20 * len(queries)


def test_a_search_that_begins_near_the_last_width_takes_few_steps_and_finds_the_same(rows, monkeypatch):
    index = neighbours.SortedProjections(np.arange(140), rows[:140], neighbours.PROJECTIONS)
    counted = []
    monkeypatch.setattr(index, "collisions", lambda *window, count=index.collisions: counted.append(1) or count(*window))
    begin, end = index.windows(rows[:100])
    wide = neighbours.window_per_distance(neighbours.PROJECTIONS, neighbours.COLLISIONS, neighbours.SURE)
    last, steps = 0, []
    for i in range(100):
        search = (index, rows[i], i, (begin[i], end[i]), 5, (np.empty(0), np.empty(0, np.int64)), neighbours.COLLISIONS, wide)
        whole, _ = neighbours.search_batch(*search)
        counted.clear()
        found, last = neighbours.search_batch(*search, max(0, last - 1))
        steps.append(len(counted))
        assert (found[0] >= whole[0]).all()
    assert np.mean(steps[1:]) < 4


def test_nearest_vectors_of_few_and_no_rows(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 1.0]), (3, [3.0, 3.0, 3.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in neighbours.nearest(table, table).orderBy("query_id").collect()] == [(1, 1, 2, 1.0), (2, 1, 1, 1.0)]
    assert neighbours.nearest(table.where("false"), table).count() == neighbours.nearest(table, table.where("false")).count() == 0
