"""Workbook versions against a plain loop, and their archive across runs."""

import datetime as dt
import hashlib
import itertools

import pytest

from tableharvest.operators.history import VERSION_COLUMNS, workbook_versions
from tableharvest.plans import history, reports

OUTCOMES = "url string, request_id long, first_fetched_at timestamp, outcome string, md5 string, size long, response_id long"


def plain_versions(outcomes):
    out = set()
    order = sorted((r for r in outcomes if r["outcome"] != "failed"), key=lambda r: (r["url"], r["first_fetched_at"], r["request_id"]))
    for url, requests in itertools.groupby(order, key=lambda r: r["url"]):
        runs = [list(g) for _, g in itertools.groupby(requests, key=lambda r: r["md5"])]
        ends = [run[0]["first_fetched_at"] for run in runs[1:]] + [None]
        good = [(run, end) for run, end in zip(runs, ends) if run[0]["md5"]]
        out |= {(url, n, run[0]["first_fetched_at"], end, run[0]["md5"], run[0]["size"], run[0]["response_id"], len(run))
                for n, (run, end) in enumerate(good, 1)}
    return out


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_versions_over_the_tables(spark, data_root, name, tmp_path):
    folder = f"{data_root}/{name}"
    expected = plain_versions(reports.fetch_outcomes(spark, folder).collect())
    found = reports.workbook_history(spark, folder, str(tmp_path))
    assert found.columns == VERSION_COLUMNS and expected
    rows = found.collect()
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected

    archive = history.history(spark, str(tmp_path))
    contents = archive.contents.read().collect()
    assert sorted(r["md5"] for r in contents) == sorted({r[4] for r in expected})
    assert all(hashlib.md5(r["content"]).hexdigest() == r["md5"] for r in contents)
    reports.workbook_history(spark.newSession(), folder, str(tmp_path))
    assert archive.versions.version() == archive.contents.version() == 1


def test_archive_goes_on(spark, tmp_path):
    """Later runs add new versions and contents, and correct what a late request changes."""
    day = [dt.datetime(2024, 1, d) for d in range(1, 20)]
    archive = history.history(spark, str(tmp_path))
    texts = {i: text.encode() for i, text in enumerate("aabbac")}
    payloads = spark.createDataFrame([(i, t) for i, t in texts.items()] * 2, "response_id long, content binary")

    def run(*requests):
        """``requests``: url, day, response id or None for "not found"."""
        rows = [(u, d, day[d], "success" if i is not None else "not_found", i is not None and hashlib.md5(texts[i]).hexdigest() or None,
                 None if i is None else 1, i) for u, d, i in requests]
        failed = [("u", 90, day[3], "failed", None, None, None)]
        history.update(workbook_versions(spark.createDataFrame(rows + failed, OUTCOMES)), payloads, archive)

    def at(d):
        return {(r["url"], r["version"], bytes(r["content"])) for r in history.collection_at(archive, day[d]).collect()}

    first = [("u", 1, 0), ("u", 4, 1), ("u", 8, 2), ("v", 2, 3)]
    run(*first)
    assert at(0) == set() and at(4) == {("u", 1, b"a"), ("v", 1, b"b")} and at(8) == {("u", 2, b"b"), ("v", 1, b"b")}
    assert archive.contents.read().count() == 2

    run(*first, ("v", 9, None), ("v", 11, 3), ("u", 6, None))
    assert at(7) == {("v", 1, b"b")} and at(10) == {("u", 2, b"b")} and at(12) == {("u", 2, b"b"), ("v", 2, b"b")}
    assert archive.contents.version() == 1

    run(("u", 1, 0), ("u", 4, 1), ("v", 2, 5))
    assert at(12) == {("u", 1, b"a"), ("v", 1, b"c")}
    assert archive.versions.version() == 3 and archive.contents.version() == 2


def test_no_requests(spark):
    assert workbook_versions(spark.createDataFrame([], OUTCOMES)).count() == 0
