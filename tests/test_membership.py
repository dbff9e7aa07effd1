"""Rows picked by id without a shuffle of the others."""

import datetime as dt
import hashlib

import pytest

from tableharvest import schemas
from tableharvest.operators import corpus, payloads
from tableharvest.operators.catalog import catalog_counts
from tableharvest.operators.links import link_coverage
from tableharvest.operators.membership import rows_of, with_likely, without_copies
from tableharvest.plans import reports
from tableharvest.sources import files, tables


def test_every_wanted_row_and_few_others_pass(spark):
    rows = spark.range(0, 50_000).selectExpr("id AS k", "repeat('x', 10) AS content")
    wanted = spark.range(0, 60_000, 7).selectExpr("id AS k", "id * 2 AS more")
    marked = with_likely(rows, "k", wanted.select("k")).where("likely")
    assert marked.where("k % 7 = 0").count() == 7143 and marked.count() < 7200
    found = rows_of(rows, "k", wanted)
    assert found.columns == ["k", "content", "more"] and found.count() == 7143
    assert rows_of(rows, "k", wanted.where("false")).count() == 0


def test_copies_are_dropped_without_moving_single_rows(spark):
    rows = spark.createDataFrame([(i // 2 if i < 20 else i, b"x") for i in range(500)] + [(None, b"y")] * 3, "k long, content binary")
    kept = without_copies(rows, "k")
    assert sorted((r["k"] is None, r["k"] or 0) for r in kept.collect()) == [(False, k) for k in [*range(10), *range(20, 500)]] + [(True, 0)]


def test_repeated_export_task_loses_no_row(spark, tmp_path):
    at = dt.datetime(2024, 1, 1)
    root = str(tmp_path / "tree")
    files.write_file(root, "old.xls", b"old")
    new = spark.createDataFrame([("old.xls", b"other", 5, at), ("a/new.xls", b"new", 3, at)], schemas.STORED_FILES)
    files.with_ownership(new, root).write.parquet(str(tmp_path / "decided"))
    stored = spark.read.parquet(str(tmp_path / "decided"))
    for _ in range(2):  # the second time stands for a task that is run again
        rows = {r["file_path"]: (r["written"], r["md5"]) for r in files.export_files(stored, root).collect()}
        assert rows["a/new.xls"] == (True, hashlib.md5(b"new").hexdigest()) and not rows["old.xls"][0]
    assert (tmp_path / "tree/old.xls").read_bytes() == b"old" and (tmp_path / "tree/a/new.xls").read_bytes() == b"new"


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_scanned_tree_has_exact_times_and_empty_files(spark, data_root, tmp_path, name):
    stored = tables.stored_files(spark, f"{data_root}/{name}")
    more = spark.createDataFrame([("d20/empty.xls", b"", 0, dt.datetime(2024, 1, 1, 1, 1, 1, 123456))], schemas.STORED_FILES)
    files.write_tree(stored.unionByName(more), str(tmp_path))
    found = reports.scan_stored_files(spark, str(tmp_path))
    expected = payloads.inventory(stored.unionByName(more))
    assert found.columns == expected.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))


def test_totals_of_an_empty_crawl(spark):
    assert [tuple(r) for r in catalog_counts(spark.createDataFrame([], schemas.CATALOG)).collect()] == [(None, 0, 0)]
    assert [tuple(r) for r in link_coverage(spark.createDataFrame([], schemas.LINKS)).collect()] == [(None, 0, 0, 0, 0, 0, 0)]


def test_indented_comments_document_nothing(spark):
    text = "#' Adds.\nadd <- function(a) {\n  #' Not this.\n  inner <- function(b) {\n#' Title\n  #' broken off\nlast <- function() 1"
    docs = spark.createDataFrame([("r/R/x.R", text)], schemas.REPO_TEXTS)
    found = {r["name"]: r["summary"] for r in corpus.function_docs(docs).collect()}
    assert found == {"add": "Adds.", "inner": corpus.NO_SUMMARY, "last": corpus.NO_SUMMARY}


def test_status_table_continues(spark, data_root, tmp_path):
    first = reports.table_status_upsert(spark, f"{data_root}/sf0.01", str(tmp_path)).collect()
    again = reports.table_status_upsert(spark.newSession(), f"{data_root}/sf0.01", str(tmp_path)).collect()
    assert sorted(map(str, first)) == sorted(map(str, again)) and first


def test_second_ingest_stores_nothing(spark, data_root, tmp_path):
    state = str(tmp_path / "state")
    first = reports.ingest_workbooks(spark, f"{data_root}/sf0.01", state).where("processing_status = 'success'").count()
    kept = [spark.read.parquet(f"{state}/{t}").count() for t in ("files", "registry")]
    assert first == kept[0] > 0
    later = reports.ingest_workbooks(spark.newSession(), f"{data_root}/sf0.01", state, reports.RUN_TS + dt.timedelta(days=28))
    assert later.where("processing_status = 'success'").count() == 0
    assert [spark.read.parquet(f"{state}/{t}").count() for t in ("files", "registry")] == kept
