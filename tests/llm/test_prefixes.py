"""The tree of common beginnings against a plain dictionary of prefixes."""

import hashlib
import random

import pytest

from tableharvest.llm import prefixes, reports

TURNS = "conv_id long, turn int, role string, text string"


def plain_tree(conversations):
    """Every prefix of the given turn lists with its figures."""
    nodes = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv_id)
    out = set()
    for path, ids in nodes.items():
        below = [p for p in nodes if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:-1] == p for q in below if q)]
        saved = sum((len(nodes[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(path))
        out.add((min(ids), len(path), min(nodes[path[:-1]]) if path else None, len(ids), len(children), len(leaves), saved,
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("batch", [10_000, 7, 1])
def test_tree_equals_all_prefixes(spark, monkeypatch, batch):
    """With few sequences to a range, long paths go through many ranges."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    draw = random.Random(4)
    said = [("user", "a"), ("user", "é"), ("system", "a"), ("", ""), ("user", "bb")]
    made = {c: [draw.choice(said[:3] if i < 3 else said) for i in range(draw.randrange(7))] for c in range(0, 240, 2)}
    made |= {c: list(made[4]) for c in range(1001, 2600)} | {7: [said[0]] * 300}
    rows = [(c, i, *t) for c, turns in made.items() for i, t in enumerate(turns)]
    draw.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in made], "conv_id long")
    try:
        found = [tuple(r) for r in reports.shared_beginnings(spark.createDataFrame(rows, TURNS), ids).collect()]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(found) == len(set(found)) and set(found) == plain_tree(made)


def test_odd_turns(spark):
    rows = [(1, None, None, "first"), (1, 0, "user", None), (1, 0, "user", None), (2, 5, "", "first"), (None, 1, "user", "x"), (3, 1, "us", "er")]
    table = spark.createDataFrame(rows, TURNS).selectExpr("*", "'odd' AS size", "'odd' AS node_id")
    expected = {1: [("", "first"), ("user", ""), ("user", "")], 2: [("", "first")], 3: [("us", "er")]}
    assert {tuple(r) for r in reports.shared_beginnings(table).collect()} == plain_tree(expected)
    assert reports.shared_beginnings(table.where("false")).count() == 0


def test_median_goes_in_first():
    assert list(prefixes.median_first(7)) == [3, 1, 0, 2, 5, 4, 6]
    tree = prefixes.Tree()
    for i in prefixes.median_first(1023):
        tree.add([i], 1, i)
    steps, at = 0, tree.next[0]
    while at != prefixes.NONE:
        steps, at = steps + 1, tree.higher[at]
    assert steps == 10
