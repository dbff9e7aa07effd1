"""Refreshing the workbook archive, over the tables and over made-up rows, across sessions."""

import datetime as dt
import hashlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tableharvest import schemas
from tableharvest.operators import registry as reg
from tableharvest.plans import refresh, reports
from tableharvest.sources import tables
from tableharvest.sources.versions import VersionConflict


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def plain_refresh(spark, folder):
    """What each path should hold and why, from the links and the fetch outcomes."""
    numbers = {(r["menu_url"], r["link_pos"]): r["row_index"] for r in reports.number_rows(spark, folder).collect()}
    responses = {r["response_id"]: r for r in pq.read_table(f"{folder}/workbook_responses.parquet").to_pylist()}
    latest = {}
    for r in reports.fetch_outcomes(spark, folder).where("outcome = 'success'").collect():
        latest[r["url"]] = max((r["first_fetched_at"], r["request_id"], r["response_id"]), latest.get(r["url"], (dt.datetime.min,)))
    paths = {}
    for r in reports.artifact_paths(spark, folder).collect():
        if r["excel_url"] in latest:
            found = (numbers[r["menu_url"], r["link_pos"]], latest[r["excel_url"]][2])
            paths[r["file_path"]] = min(found, paths.get(r["file_path"], found))
    stored = {r["file_path"]: r for r in pq.read_table(f"{folder}/stored_files.parquet").to_pylist()}
    out = set()
    for path, (_, response_id) in paths.items():
        content, old = responses[response_id]["content"], stored.get(path)
        same = old and old["content"] == content
        later = old and old["modification_date"].replace(tzinfo=None) > responses[response_id]["fetched_at"].replace(tzinfo=None)
        action = "new" if not old else "unchanged" if same else "kept" if later else "replaced"
        out.add((path, action, response_id, hashlib.md5(content).hexdigest(), len(content), old and hashlib.md5(old["content"]).hexdigest()))
    return out


def test_refresh_over_the_tables(spark, folder, tmp_path):
    root = str(tmp_path / "archive")
    expected = plain_refresh(spark, folder)
    found = reports.refresh_workbooks(spark, folder, root)
    assert found.columns == refresh.REFRESH_COLUMNS and {tuple(r) for r in found.collect()} == expected
    archive = refresh.archive(spark, root)
    stored = {r["file_path"]: r for r in archive.read().collect()}
    assert stored.keys() == {r[0] for r in expected if r[1] in ("new", "replaced")}
    assert all(hashlib.md5(r["content"]).hexdigest() == r["md5"] for r in stored.values())
    again = reports.refresh_workbooks(spark.newSession(), folder, root).collect()
    assert {r["action"] for r in again} <= {"unchanged", "kept"} and len(again) == len(expected)
    assert archive.version() == 1

    # The registry goes on from its last entry, one entry for every stored file.
    old = reg.read_registry(tables.hash_registry(spark, folder))
    entries = refresh.current_registry(old, archive.read()).orderBy(F.desc("entry_seq")).limit(len(stored)).collect()
    first = old.agg(F.max("entry_seq")).first()[0] + 1
    assert [(e["file_path"], e["hash"], e["entry_seq"]) for e in reversed(entries)] == [
        (p, stored[p]["md5"], first + i) for i, p in enumerate(sorted(stored))]


def book(text):
    return b"PK" + text.encode() * 6000


def test_replaced_bytes_are_kept(spark, tmp_path):
    day = [dt.datetime(2024, 1, d) for d in range(1, 30)]
    links = spark.createDataFrame([("p", 1, "u"), ("p", 2, "v"), ("q", 3, "w"), ("r", 4, ""), ("s", 5, None)], "file_path string, row_index long, excel_url string")
    base = spark.createDataFrame([("p", book("0"), 1, day[1]), ("other", b"x", 1, day[1])], schemas.STORED_FILES)
    registry = spark.createDataFrame([], "entry_seq long, file_path string, hash string, download_date date, entry_ts timestamp, valid boolean, reason string")
    archive = refresh.archive(spark, str(tmp_path))

    def run(now, *fetched):
        """``fetched``: url, response id, text of the workbook, day."""
        successes = spark.createDataFrame(
            [(u, i, i, hashlib.md5(book(t)).hexdigest(), 6002, day[d], day[d]) for u, i, t, d in fetched],
            "url string, request_id long, response_id long, md5 string, size long, first_fetched_at timestamp, fetched_at timestamp")
        payloads = spark.createDataFrame([(i, book(t)) for _, i, t, _ in fetched] * 2, "response_id long, content binary")
        rows = refresh.refresh(spark, links, successes, payloads, base, registry, archive, day[now]).collect()
        return {r["file_path"]: r["action"] for r in rows}

    assert run(5, ("v", 2, "2", 4), ("w", 3, "3", 4)) == {"p": "replaced", "q": "new"}
    assert run(9, ("u", 4, "4", 8), ("v", 2, "2", 4), ("w", 5, "5", 3)) == {"p": "replaced", "q": "kept"}
    assert run(11, ("u", 4, "4", 8), ("w", 3, "3", 4)) == {"p": "unchanged", "q": "unchanged"}
    assert archive.version() == 2
    assert {(r["file_path"], bytes(r["content"])) for r in archive.read().collect()} == {("p", book("2")), ("q", book("3")), ("p", book("4"))}
    now = refresh.current_files(base, archive.read()).collect()
    assert sorted((r["file_path"], bytes(r["content"])) for r in now) == [("other", b"x"), ("p", book("4")), ("q", book("3"))]
    assert [r["entry_seq"] for r in archive.read().orderBy("entry_seq").collect()] == [1, 2, 3]


def test_two_refreshes_at_once(spark, tmp_path, monkeypatch):
    """A run that another one overtakes stores nothing."""
    archive = refresh.archive(spark, str(tmp_path))
    rows = spark.createDataFrame([("p", b"x", 1, dt.datetime(2024, 1, 1), "m", 1, "new", None, 1)], schemas.ARCHIVE)
    version = archive.version()
    archive.append(rows)
    with pytest.raises(VersionConflict):
        archive.append(rows, computed_from=version)
    assert archive.read().count() == 1
