"""The archive audit and the header checks, over the tables and over made-up rows for every verdict."""

import datetime as dt
import email.utils
import hashlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tableharvest import schemas
from tableharvest.operators import audit, freshness
from tableharvest.plans import reports


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_archive_audit(spark, folder):
    listed = {r["file_path"] for r in reports.artifact_paths(spark, folder).collect()}
    logged = {}
    for r in reports.combine_logs(spark, folder).collect():
        times = logged.setdefault(r["file_path"], [])
        if r["processing_status"] == "success":
            times.append(r["download_timestamp"])
    stored = {r["file_path"]: hashlib.md5(r["content"]).hexdigest() for r in pq.read_table(f"{folder}/stored_files.parquet").to_pylist()}
    registered = {r["file_path"]: r["hash"] for r in reports.latest_registry(spark, folder).collect()}
    expected = set()
    for path in listed | logged.keys() | stored.keys() | registered.keys():
        flags = path in listed, path in logged, path in stored, path in registered
        last = max(logged.get(path, []), default=None)
        if path not in stored:
            state = "lost" if path in registered or last else "missing"
        elif path not in registered:
            state = "unregistered"
        else:
            state = "altered" if stored[path] != registered[path] else "sound" if path in listed else "unlisted"
        expected.add((path, *flags, last, stored.get(path), registered.get(path), state))
    found = reports.archive_audit(spark, folder)
    assert found.columns == ["file_path", *audit.SOURCES, "last_success", "md5", "registered_hash", "state"]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected


def test_every_state(spark):
    x = hashlib.md5(b"x").hexdigest()
    at = dt.datetime(2024, 1, 1)
    listed = spark.createDataFrame([(p,) for p in ("sound", "sound", "missing", "altered", None)], "file_path string")
    logs = spark.createDataFrame([("missing", "failed", at), ("lost1", "success", at), ("sound", "success", at)],
                                 "file_path string, processing_status string, download_timestamp timestamp")
    stored = spark.createDataFrame([(p, b"x", 1, at) for p in ("sound", "altered", "unlisted", "unregistered", "badly registered")], schemas.STORED_FILES)
    entries = [(1, "altered", x, True), (2, "altered", "y", True), (3, "sound", "y", True), (4, "sound", x, True), (5, "unlisted", x, True),
               (6, "lost2", x, True), (7, "badly registered", x, False)]
    registry = spark.createDataFrame(entries, "entry_seq long, file_path string, hash string, valid boolean")
    found = {r["file_path"]: r["state"] for r in audit.archive_audit(listed, logs, stored, registry).collect()}
    assert found == {"sound": "sound", "altered": "altered", "unlisted": "unlisted", "unregistered": "unregistered", "missing": "missing",
                     "lost1": "lost", "lost2": "lost", "badly registered": "unregistered"}


def plain_validators(record):
    found = {}
    for h in (record or {}).get("headers") or []:
        found.setdefault((h["name"] or "").lower(), (h["value"] or "").strip())
    tag, time = found.get("etag"), found.get("last-modified")
    try:
        time = email.utils.parsedate_to_datetime(time) if time else None
    except ValueError:
        time = None
    return (tag or "").removeprefix("W/") or None, time


def test_server_changed_workbooks(spark, folder):
    responses = {r["response_id"]: r for r in pq.read_table(f"{folder}/workbook_responses.parquet").to_pylist()}
    headers = sorted(pq.read_table(f"{folder}/workbook_headers.parquet").to_pylist(), key=lambda r: r["header_id"])
    latest = {}
    for r in reports.fetch_outcomes(spark, folder).where("outcome = 'success'").collect():
        latest.setdefault(r["url"], []).append((responses[r["response_id"]]["fetched_at"], r["response_id"]))
    expected = set()
    for url, ok in latest.items():
        at, response_id = max(ok)
        old = next((h for h in headers if h["response_id"] == response_id), None)
        checks = [h for h in headers if h["response_id"] is None and h["url"] == url and h["status_code"] in (200, 404) and h["seen_at"] > at]
        new = max(checks, key=lambda h: (h["seen_at"], h["header_id"]), default=None)
        verdict = "gone" if new and new["status_code"] == 404 else "unknown"
        for a, b in list(zip(plain_validators(old), plain_validators(new)))[::-1]:
            if verdict != "gone" and a and b:
                verdict = "unchanged" if a == b else "changed"
        expected.add((url, response_id, new and new["seen_at"].replace(tzinfo=None), verdict))
    found = reports.server_changed_workbooks(spark, folder)
    assert found.columns == ["url", "response_id", "checked_at", "verdict"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


DATE, SAME = "Sun, 06 Oct 2024 08:49:37 GMT", "Sunday, 06-Oct-24 08:49:37 GMT"


@pytest.mark.parametrize("old, new, verdict", [
    ([("ETag", '"a"')], [("etag", ' W/"a" ')], "unchanged"),
    ([("ETag", '"a"'), ("Last-Modified", DATE)], [("ETAG", '"A"'), ("Last-Modified", DATE)], "changed"),
    ([("ETag", ""), ("ETag", '"a"'), ("Last-Modified", DATE)], [("ETag", '"b"'), ("last-modified", SAME)], "unchanged"),
    ([("Last-Modified", DATE)], [("Last-Modified", "Sun Oct  6 08:49:38 2024")], "changed"),
    ([("Last-Modified", DATE)], [("Last-Modified", "yesterday")], "unknown"),
    ([("ETag", '"a"')], [("Last-Modified", DATE)], "unknown"),
    ([("ETag", '"a"')], None, "unknown"),
    (None, [("ETag", '"a"')], "unknown"),
])
def test_every_verdict(spark, old, new, verdict):
    day = [dt.datetime(2024, 1, d) for d in range(1, 9)]
    done = spark.createDataFrame([("u", 1, day[0]), ("u", 2, day[3])], "url string, response_id long, fetched_at timestamp")
    rows = [(1, 2, "u", 200, day[3], old), (2, 2, "u", 200, day[3], [("ETag", "later record")]), (3, None, "u", 200, day[5], new),
            (4, None, "u", 503, day[6], None), (5, None, "u", 404, day[1], None)]
    assert [tuple(r) for r in freshness.server_changed_workbooks(done, spark.createDataFrame(rows, schemas.WORKBOOK_HEADERS)).collect()] == [
        ("u", 2, day[5], verdict)]
    gone = [*rows, (6, None, "u", 404, day[5], None)]
    assert freshness.server_changed_workbooks(done, spark.createDataFrame(gone, schemas.WORKBOOK_HEADERS)).first()["verdict"] == "gone"


def test_http_dates(spark):
    instant = dt.datetime(2024, 10, 6, 8, 49, 37)
    texts = {DATE: instant, SAME: instant, "Sun Oct  6 08:49:37 2024": instant, "Sun, 6 Oct 2024 10:49:37 +0200": instant,
             "Sun, 06 Oct 2024 04:19:37 -0430": instant, "Sun, 36 Oct 2024 08:49:37 GMT": None, "2024-10-06": None, "": None, None: None}
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", freshness.http_date(F.col("t")).alias("at")).collect()
    assert {r["t"]: r["at"] for r in found} == texts
