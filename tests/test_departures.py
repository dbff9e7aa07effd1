"""Rows that are rare in the logs: text with white space, nulls, copies that differ, unclosed markup, large parts."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from pyspark.sql import functions as F

from tableharvest import schemas
from tableharvest.functions.html import parse_page
from tableharvest.functions.workbook import workbook_metadata
from tableharvest.operators import payloads, registry
from tableharvest.plans import reports
from tableharvest.sources import download_log

NOW = dt.datetime(2024, 5, 1, 12)
ZIP = bytes.fromhex("504B0304") + b"." * 6000


def _response(**changes):
    row = {"response_id": 1, "request_id": 1, "run_id": 1, "url": "https://h/a.xlsx", "attempt": 1, "status_code": 200,
           "content": ZIP, "content_type": None, "error": None, "fetched_at": NOW, "recorded_at": NOW, "elapsed_s": 0.5}
    return tuple({**row, **changes}.values())


def test_a_failure_with_acceptable_bytes_keeps_its_reason(spark):
    rows = [_response(status_code=None, error="connection reset")]
    outcome = payloads.fetch_outcomes(spark.createDataFrame(rows, schemas.WORKBOOK_RESPONSES)).first()
    assert (outcome["outcome"], outcome["reason"]) == ("failed", "connection reset")


def test_registry_paths_lose_all_white_space_around_them(spark):
    raw = spark.createDataFrame([(1, "\td22/a.xlsx \n", "0" * 32, "2024-01-01", "2024-01-01 00:00:00")],
                                "entry_seq long, file_path string, hash string, download_date string, entry_time string")
    assert registry.read_registry(raw).first()["file_path"] == "d22/a.xlsx"


def test_a_content_that_returns_on_the_same_day_is_a_new_entry(spark):
    day, schema = dt.date(2024, 5, 1), "file_path string, hash string, download_date date, entry_ts timestamp"
    old = spark.createDataFrame([("a", "A", day, NOW), ("a", "B", day, NOW + dt.timedelta(hours=1))], schema)
    again = spark.createDataFrame([("a", "A", day, NOW + dt.timedelta(hours=2)), ("a", "B", day, NOW + dt.timedelta(hours=1))], schema)
    assert [r["hash"] for r in registry.new_entries_only(again, old).collect()] == ["A"]


def test_download_logs_keep_outer_white_space(spark, tmp_path):
    log = spark.createDataFrame([(1, " timeout ")], "row_index long, error_message string")
    path = download_log.write_download_log(log, str(tmp_path), NOW)
    assert download_log.read_download_log(spark, path, log.schema).first()["error_message"] == " timeout "


def test_unclosed_links_end_with_their_list_item():
    anchors = parse_page("<ul><li><a href=1>One<li>Two <a href=2>Three</ul>")["anchors"]
    assert [a["link_text"] for a in anchors] == ["One", "Three"]
    nested = parse_page("<ul><li><a href=1>One <ul><li>inner</ul></a></ul>")["anchors"]
    assert [a["link_text"] for a in nested] == ["One inner"]


def test_workbook_parts_of_any_size_are_read():
    body = io.BytesIO()
    with zipfile.ZipFile(body, "w", zipfile.ZIP_DEFLATED) as archive:
        filler = "<x>" + "y" * 1000 + "</x>"
        archive.writestr("xl/workbook.xml", f"<workbook>{filler * 66_000}<sheets><sheet/><sheet/></sheets></workbook>")
    assert workbook_metadata("a.xlsx", body.getvalue())["number_of_sheets"] == 2


def test_the_run_time_is_an_instant(spark):
    assert spark.range(1).select(F.unix_seconds(F.lit(reports.RUN_TS))).first()[0] == 1_735_689_600
