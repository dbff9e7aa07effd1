"""Distributed ordering helpers against brute force, with a hot group."""

from __future__ import annotations

from pyspark.sql import functions as F

from tableharvest.functions.ordering import (
    consecutive_pair_counts, dense_rank_desc, row_index, top_k, with_previous,
)


def test_row_index_is_dense_and_follows_order(spark):
    df = spark.range(0, 500).select(((F.col("id") * 7919) % 500).alias("k")).repartition(7)
    out = row_index(df, [F.col("k")], "i").collect()
    pairs = sorted((r.i, r.k) for r in out)
    assert [i for i, _ in pairs] == list(range(1, 501))
    assert [k for _, k in pairs] == list(range(500))


def test_top_k_with_a_hot_group(spark):
    # A third of the rows fall in group 0.
    rows = [(0 if i % 3 == 0 else i % 5, i, float((i * 37) % 101)) for i in range(900)]
    df = spark.createDataFrame(rows, "g int, id int, v double")
    got = {(r.g, r.rank): r.id for r in top_k(df, ["g"], [F.col("v").desc(), F.col("id")], 4, salt_by=["id"]).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        best = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:4]
        expected.update({(g, i + 1): r[1] for i, r in enumerate(best)})
    assert got == expected


def test_dense_rank_desc(spark):
    df = spark.createDataFrame([("a", 5), ("b", 3), ("c", 5), ("d", 1)], "m string, n int")
    got = {r.m: r.rank for r in dense_rank_desc(df, "n").collect()}
    assert got == {"a": 1, "c": 1, "b": 2, "d": 3}


def test_consecutive_pair_counts_across_blocks(spark):
    # Group 0 holds a third of the rows, with gaps in seq and a null value;
    # a block width of 4 makes most pairs straddle block edges.
    rows = []
    for i in range(300):
        g = 0 if i % 3 == 0 else i % 4
        v = None if i == 42 else (i * 13) % 5
        rows.append((g, i * 2 + (i % 7), v))
    df = spark.createDataFrame(rows, "g int, s long, v int").repartition(5)
    tests = {
        "changed": lambda prev, cur: cur["v"] != prev["v"],
        "fell": lambda prev, cur: cur["v"] < prev["v"],
    }
    got = {r.g: (r.changed, r.fell) for r in
           consecutive_pair_counts(df, ["g"], "s", ["v"], tests, block_width=4).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        seq = [r[2] for r in sorted((r for r in rows if r[0] == g), key=lambda r: r[1])]
        pairs = [(a, b) for a, b in zip(seq, seq[1:]) if a is not None and b is not None]
        expected[g] = (sum(a != b for a, b in pairs), sum(b < a for a, b in pairs))
    assert got == expected


def test_with_previous_links_blocks_and_breaks_ties(spark):
    # Group "a" holds half the rows; times repeat, so the id breaks ties, and
    # blocks of ten time units leave some blocks empty.
    rows = [("a" if i % 2 == 0 else f"g{i % 3}", (i * 7) % 45 + (30 if i > 60 else 0), i) for i in range(90)]
    # A group with a null key spans several blocks too.
    rows += [(None, t, 100 + i) for i, t in enumerate((3, 14, 14, 27, 58))]
    df = spark.createDataFrame(rows, "g string, t int, id int").repartition(4)
    out = with_previous(df, ["g"], ["t", "id"], F.floor(F.col("t") / 10), ["id", "t"])
    got = {r.id: (r.prev.id if r.prev is not None else None) for r in out.collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
        expected.update({r[2]: (p[2] if p else None) for p, r in zip([None, *ordered], ordered)})
    assert got == expected
    assert sorted(out.columns) == ["g", "id", "prev", "t"]
