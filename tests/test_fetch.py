"""Menu seeds and the bulk fetcher, against file: URLs and an in-process transport (no network)."""

from __future__ import annotations

import datetime as dt
import sys
import urllib.parse
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tableharvest import schemas
from tableharvest.operators import payloads as pay
from tableharvest.plans import fetch as job
from tableharvest.plans import reports
from tableharvest.sources import fetch

ZIP_BOOK = b"PK\x03\x04" + b"\x00" * 6000
HTML = b"<html><body>Sign in</body></html>" * 200

# The fake transport below runs on Spark's Python workers: ship this module by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CALLS: dict[str, int] = {}


def fake_transport(url: str, timeout: float, user_agent: str) -> tuple:
    """A made-up server: ``flaky`` fails twice then serves a page; the rest answer by name."""
    _CALLS[url] = _CALLS.get(url, 0) + 1
    name = url.rsplit("/", 1)[-1]
    if name == "flaky":
        if _CALLS[url] == 1:
            return 503, b"busy", "text/html"
        if _CALLS[url] == 2:
            return 200, b"", "text/html"
        return 200, b"<html><title>t</title></html>", "text/html"
    if name == "gone":
        return 404, b"not here", "text/html"
    if name == "down":
        raise ConnectionError("connection refused")
    return 200, b"<html>ok</html>", "text/html"


def _no_sleep(seconds: float) -> None:
    return None


def _types(schema) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def test_menu_seeds(spark):
    rows = fetch.menu_seeds(spark, [22, "d13", "5", "22"], "https://stats.example/yearbook/").collect()
    assert [tuple(r) for r in rows] == [
        ("d05", "https://stats.example/yearbook/2005menu_tables.asp"),
        ("d13", "https://stats.example/yearbook/2013menu_tables.asp"),
        ("d22", "https://stats.example/yearbook/2022menu_tables.asp"),
    ]


def test_workbook_fetch_over_file_urls(spark, tmp_path):
    (tmp_path / "good.xlsx").write_bytes(ZIP_BOOK)
    (tmp_path / "signin.xlsx").write_bytes(HTML)
    base = f"file://{tmp_path}"
    targets = spark.createDataFrame(
        [(f"{base}/good.xlsx",), (f"{base}/good.xlsx",), (f"{base}/signin.xlsx",), (f"{base}/missing.xls",),
         (None,), ("",)],
        "url string",
    )
    got = fetch.fetch_urls(targets, fetch.WORKBOOK_POLICY, sleep=_no_sleep, run_id=7)
    assert _types(got.schema) == _types(schemas.WORKBOOK_RESPONSES)
    rows = got.collect()
    by_url: dict[str, list] = {}
    for r in rows:
        by_url.setdefault(r["url"].rsplit("/", 1)[-1], []).append(r)
    assert sorted(by_url) == ["good.xlsx", "missing.xls", "signin.xlsx"]
    assert [(r["attempt"], r["status_code"]) for r in by_url["good.xlsx"]] == [(1, 200)]
    assert bytes(by_url["good.xlsx"][0]["content"]) == ZIP_BOOK
    # A sign-in page served with 200 is not a workbook: retried up to the limit.
    assert [r["attempt"] for r in sorted(by_url["signin.xlsx"], key=lambda r: r["attempt"])] == [1, 2, 3, 4, 5]
    assert all(r["status_code"] is None and r["error"] for r in by_url["missing.xls"])
    assert len(by_url["missing.xls"]) == 5
    assert {r["run_id"] for r in rows} == {7}
    assert len({r["response_id"] for r in rows}) == len(rows)
    assert len({r["request_id"] for r in by_url["signin.xlsx"]}) == 1

    # The fetched rows feed the outcome reduction like a recorded log.
    outcomes = {r["url"].rsplit("/", 1)[-1]: r for r in pay.fetch_outcomes(got).collect()}
    assert outcomes["good.xlsx"]["outcome"] == "success"
    assert outcomes["signin.xlsx"]["outcome"] == "failed"
    assert outcomes["missing.xls"]["outcome"] == "failed"


def test_page_and_workbook_policies(spark):
    urls = ["fake://h1/flaky", "fake://h1/gone", "fake://h2/down", "fake://h2/fine"]
    targets = spark.createDataFrame([(u,) for u in urls], "url string")
    pages = fetch.fetch_urls(targets, fetch.PAGE_POLICY, transport=fake_transport, sleep=_no_sleep)
    assert _types(pages.schema) == _types(schemas.CRAWL_RESPONSES)
    attempts = {}
    for r in pages.collect():
        attempts.setdefault(r["url"].rsplit("/", 1)[-1], []).append(r["status_code"])
    # Pages: an empty 200 and a 404 are retried.
    assert sorted(attempts["flaky"], key=str) == [200, 200, 503]
    assert attempts["gone"] == [404] * 5
    assert attempts["down"] == [None] * 5
    assert attempts["fine"] == [200]

    books = fetch.fetch_urls(targets.where(F.col("url").endswith("gone")), fetch.WORKBOOK_POLICY,
                             transport=fake_transport, sleep=_no_sleep)
    # Workbooks: a 404 is final.
    assert [r["status_code"] for r in books.collect()] == [404]


def test_fetch_to_log_writes_once(spark, tmp_path):
    targets = spark.createDataFrame([("fake://h/fine",)], "url string")
    fetched = fetch.fetch_urls(targets, fetch.PAGE_POLICY, transport=fake_transport, sleep=_no_sleep)
    log = str(tmp_path / "crawl_log")
    first = fetch.fetch_to_log(spark, fetched, log)
    ids = [r["response_id"] for r in first.collect()]
    # Reading the stored rows again does not fetch again.
    assert [r["response_id"] for r in first.collect()] == ids
    fetch.fetch_to_log(spark, fetched, log)
    assert spark.read.parquet(log).select("fetch").distinct().count() == 2


START = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
COLUMNS = ["kind", "url", "attempt", "host", "status_code", "body", "error", "elapsed_s", "fetched_at"]


def _attempts(rows) -> dict:
    """What each fetch got, by kind and url, without the times."""
    out: dict = {}
    for r in sorted(rows, key=lambda r: r["attempt"]):
        out.setdefault((r["kind"], r["url"]), []).append((r["attempt"], r["host"], r["status_code"], r["body"], r["error"], r["elapsed_s"]))
    return out


def _check_pace(rows) -> None:
    """On each host a request starts 3 s after the one before and not before its end; attempts keep their order."""
    hosts: dict = {}
    for r in rows:
        hosts.setdefault(r["host"], []).append(r)
    for host in hosts.values():
        host.sort(key=lambda r: r["fetched_at"])
        for a, b in zip(host, host[1:]):
            assert (b["fetched_at"] - a["fetched_at"]).total_seconds() >= max(3, a["elapsed_s"])
    by_url: dict = {}
    for r in sorted(rows, key=lambda r: r["fetched_at"]):
        by_url.setdefault((r["kind"], r["url"]), []).append(r["attempt"])
    assert all(a == list(range(1, len(a) + 1)) for a in by_url.values())


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_recorded_fetch_equals_plain_python(spark, data_root, name):
    queue, replies = (pq.read_table(f"{data_root}/{name}/{t}.parquet").to_pylist() for t in ("fetch_queue", "transport_replies"))
    answer = {(r["url"], r["attempt"]): r for r in replies}
    expected: dict = {}
    for kind, url in {("workbook" if r["kind"] == "workbook" else "page", r["url"]) for r in queue if r["url"]}:
        host = urllib.parse.urlsplit(url).hostname
        for attempt in range(1, 6):
            r = answer.get((url, attempt), {"status_code": None, "body": None, "error": "No recorded reply", "elapsed_s": 0.0})
            expected.setdefault((kind, url), []).append((attempt, host, r["status_code"], r["body"], r["error"], r["elapsed_s"]))
            policy = fetch.WORKBOOK_POLICY if kind == "workbook" else fetch.PAGE_POLICY
            if fetch._accepted(policy, url, r["status_code"], r["body"]) or (kind == "workbook" and r["status_code"] == 404):
                break
    found = reports.fetch_urls(spark, f"{data_root}/{name}")
    rows = found.collect()
    assert found.columns == COLUMNS and len(rows) == sum(len(a) for a in expected.values())
    assert _attempts(rows) == expected
    assert min(r["fetched_at"] for r in rows) == START.replace(tzinfo=None)
    _check_pace(rows)


def test_hot_host_and_resumed_queue(spark, tmp_path):
    """One host has most URLs; a second run fetches only what is new and goes on after the first."""
    urls = [f"http://Hot.example:80/{i}" for i in range(300)] + [f"http://h{i}/x" for i in range(20)] + ["no host"]
    queue = spark.createDataFrame([(u, "page") for u in urls] + [(None, "page"), ("", None)], "url string, kind string")
    replies = spark.createDataFrame([(u, a, 200 if a == 2 else 500, b"x", None, float(i % 9)) for i, u in enumerate(urls[:-1]) for a in (1, 2, 3)],
                                    schemas.TRANSPORT_REPLIES)
    log = job.fetch_log(spark, str(tmp_path / "log"))
    first = job.fetch_queue(queue.where("url like '%1%'"), job.recorded_network(replies, START), log).count()
    assert first > 0
    again = job.fetch_log(spark.newSession(), str(tmp_path / "log"))
    later = START + dt.timedelta(days=1)
    rows = job.fetch_queue(queue, job.recorded_network(replies, later), again).collect()
    assert len(rows) == 2 * 320 + 5 and len({(r["url"], r["attempt"]) for r in rows}) == len(rows)
    assert sum(r["fetched_at"] < later.replace(tzinfo=None) for r in rows) == first
    _check_pace(rows)


def test_live_fetch_requests_no_finished_url_again(spark, tmp_path):
    """The first run stops at a URL that breaks its task; the next one requests only that and later ones."""
    asked = tmp_path / "asked"
    asked.mkdir()
    broken = tmp_path / "broken"
    broken.touch()

    def transport(url, timeout, user_agent):
        (asked / f"{url.rsplit('/', 1)[-1]}-{uuid.uuid4().hex}").touch()
        if url.endswith("c") and broken.exists():
            raise SystemExit("the worker is lost")
        return 200, b"<html>ok</html>", "text/html"

    queue = spark.createDataFrame([(f"http://one/{c}", "page") for c in "abcd"], "url string, kind string")
    log = job.fetch_log(spark, str(tmp_path / "log"))
    network = job.live_network(str(tmp_path / "journal"), transport, _no_sleep)
    with pytest.raises(Exception):
        job.fetch_queue(queue, network, log)
    assert log.version() == 0
    broken.unlink()
    rows = job.fetch_queue(queue, network, log).collect()
    assert sorted((r["url"][-1], r["attempt"], r["host"], bytes(r["body"])) for r in rows) == [(c, 1, "one", b"<html>ok</html>") for c in "abcd"]
    job.fetch_queue(queue, network, log)
    names = [p.name[0] for p in asked.iterdir()]
    assert [names.count(c) for c in "abd"] == [1, 1, 1]
