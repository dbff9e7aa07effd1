"""Signatures, validation, digests and workbook metadata of binary payloads."""

from __future__ import annotations

import io
import zipfile

from pyspark.sql import functions as F

from tableharvest.functions import payloads as pl
from tableharvest.functions.workbook import workbook_metadata
from tableharvest.operators import payloads as pay

OLE = bytes.fromhex("D0CF11E0A1B11AE1")
ZIP = bytes.fromhex("504B030414000600")


def test_signatures_and_validation(spark):
    rows = [(OLE, "xls"), (ZIP, ".xls"), (b"<!DOCTYPE html><html>", "xls"), (None, None), (b"", "xlsx"),
            (b"PK", "XLSX"), (OLE, "xlsx")]
    df = spark.createDataFrame(rows, "c binary, e string").select(
        pl.detected_format(F.col("c")), pl.signature_hex(F.col("c")),
        pl.validation_reason(F.col("c"), F.col("e"), 0),
    )
    assert [tuple(r) for r in df.collect()] == [
        ("xls", "D0 CF 11 E0 A1 B1 1A E1", None),
        ("xlsx", "50 4B 03 04 14 00 06 00", None),
        ("unknown", "3C 21 44 4F 43 54 59 50", "bad_signature"),
        ("unknown", None, "bad_signature"),
        ("unknown", "", "not_zip"),
        ("xlsx", "50 4B", None),
        ("xls", "D0 CF 11 E0 A1 B1 1A E1", "not_zip"),
    ]


def test_size_boundary(spark):
    rows = [(ZIP + b"." * (4999 - len(ZIP)),), (ZIP + b"." * (5000 - len(ZIP)),)]
    df = spark.createDataFrame(rows, "c binary").select(pl.validation_reason(F.col("c"), F.lit("xlsx")))
    assert [r[0] for r in df.collect()] == ["too_small", None]


def test_md5_vectors(spark):
    rows = [(b"hello world\n",), (b"consistent content\n",), (b"aaa\n",), (b"bbb\n",), (None,)]
    df = spark.createDataFrame(rows, "c binary").select(pl.md5_hex(F.col("c")))
    assert [r[0] for r in df.collect()] == [
        "6f5902ac237024bdd0c176cb93063dc4", "9f7a7472aeacf6d89f3f029e5bf97085",
        "5c9597f3c8245907ea71a89d9d39d08e", "b8694d827c0f13f22ed3bc610c19ec15", None,
    ]


def _xlsx(core: str | None, sheets: int | None) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        if core is not None:
            z.writestr("docProps/core.xml", core)
        if sheets is not None:
            body = "".join(f'<sheet name="s{i}" sheetId="{i}"/>' for i in range(sheets))
            z.writestr("xl/workbook.xml",
                       '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                       f"<sheets>{body}</sheets></workbook>")
    return buf.getvalue()


CORE = (
    '<cp:coreProperties xmlns:cp="http://schemas.openxmlformats.org/package/2006/metadata/core-properties" '
    'xmlns:dc="http://purl.org/dc/elements/1.1/" xmlns:dcterms="http://purl.org/dc/terms/">'
    "<dc:creator>Desk</dc:creator><cp:lastModifiedBy></cp:lastModifiedBy><dc:title> T </dc:title>"
    "<dcterms:created>2022-01-01T00:00:00Z</dcterms:created></cp:coreProperties>"
)


def test_workbook_metadata_cases():
    good = workbook_metadata("a/b.XLSX", _xlsx(CORE, 3))
    assert good == {"creator": "Desk", "last_modified_by": None, "created": "2022-01-01T00:00:00Z",
                    "modified": None, "title": " T ", "number_of_sheets": 3}
    assert workbook_metadata("a/b.xls", _xlsx(CORE, 3))["creator"] is None
    assert workbook_metadata("a/b.xlsx", _xlsx(None, 2))["creator"] is None
    assert workbook_metadata("a/b.xlsx", _xlsx(None, 2))["number_of_sheets"] == 2
    assert workbook_metadata("a/b.xlsx", _xlsx("<broken", None)) == {
        "creator": None, "last_modified_by": None, "created": None, "modified": None, "title": None,
        "number_of_sheets": None}
    assert workbook_metadata("a/b.xlsx", _xlsx(CORE, 3)[:40])["number_of_sheets"] is None


def test_fetch_outcomes_rules(spark):
    big = ZIP + b"." * 6000
    rows = [
        # request 1: 500 then a valid ZIP; a later copy of attempt 2 repeats it.
        (1, 1, "https://h/a.xlsx", 1, 500, None, None), (2, 1, "https://h/a.xlsx", 2, 200, big, None),
        (2, 1, "https://h/a.xlsx", 2, 200, big, None),
        # request 2: a 404 decides even though a sixth success follows.
        (3, 2, "https://h/b.xlsx", 1, 404, None, None), (4, 2, "https://h/b.xlsx", 6, 200, big, None),
        # request 3: five failures; the last one is a transport error.
        *[(10 + i, 3, "https://h/c.xlsx", i, 503, None, None) for i in range(1, 5)],
        (15, 3, "https://h/c.xlsx", 5, None, None, "timeout"),
        (16, 3, "https://h/c.xlsx", 6, 200, big, None),
    ]
    schema = "response_id bigint, request_id bigint, url string, attempt int, status_code int, content binary, error string"
    df = spark.createDataFrame(rows, schema).withColumn("run_id", F.lit(1)).withColumn(
        "fetched_at", F.current_timestamp())
    got = {r.request_id: (r.outcome, r.attempts_used, r.reason, r.response_id)
           for r in pay.fetch_outcomes(df).collect()}
    assert got == {
        1: ("success", 2, None, 2),
        2: ("not_found", 1, "File not found (404 Not Found)", None),
        3: ("failed", 5, "timeout", None),
    }


def test_workbook_content_changes_across_days(spark):
    import datetime as dt

    t = dt.datetime(2024, 3, 1, 23, 0)
    rows = [
        # url a: same content twice on day 1, new content on day 3 (day 2 idle), back to the first on day 3.
        (1, "a", "success", t, "m1"),
        (2, "a", "success", t + dt.timedelta(minutes=30), "m1"),
        (3, "a", "failed", t + dt.timedelta(hours=2), None),
        (4, "a", "success", t + dt.timedelta(days=2), "m2"),
        (5, "a", "success", t + dt.timedelta(days=2, minutes=1), "m1"),
        # url b: a single success; ties on time are ordered by request id.
        (7, "b", "success", t, "x"),
        (6, "b", "success", t, "y"),
    ]
    outcomes = spark.createDataFrame(rows, "request_id bigint, url string, outcome string, "
                                           "first_fetched_at timestamp, md5 string")
    got = {r["url"]: tuple(r)[1:] for r in pay.workbook_content_changes(outcomes).collect()}
    assert got == {
        "a": (4, 2, 2, t, t + dt.timedelta(days=2, minutes=1), "m1"),
        "b": (2, 2, 1, t, t, "x"),
    }
