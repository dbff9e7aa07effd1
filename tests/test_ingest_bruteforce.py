"""The ingest job against a plain-Python recomputation of paths, plans, ownership and checksums.

Inputs are the Spark results already tested elsewhere (resolved links and
per-request fetch outcomes) plus the raw stored files; everything the ingest
decides from them is recomputed here row by row.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow.parquet as pq
import pytest

from tableharvest.plans import reports


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _path(r):
    url = r["excel_url"]
    ext = "xlsx"
    if url:
        m = re.search(r"\.([^./]*)$", re.sub(r"[?#].*$", "", url))
        if m and m.group(1).lower() in ("xls", "xlsx"):
            ext = m.group(1).lower()
    number = r["table_number"] if r["table_number"] is not None else "NA"
    ccc = number[:3] if re.fullmatch(r"\d{3}", number[:3]) else "NA"
    c = ccc[0] if ccc != "NA" else "NA"
    n = number.replace(".", "_")
    return f"{r['year']}/chapter_{c}/subchapter_{ccc}/{r['year']}_tabn{n}.{ext}"


def _recompute(spark, folder, stored):
    links = [r.asDict() for r in reports.resolve_workbook_links(spark, folder).collect()]
    links.sort(key=lambda r: (r["menu_seq"], r["link_pos"]))
    latest = {}
    for o in reports.fetch_outcomes(spark, folder).collect():
        key = (o["first_fetched_at"], o["request_id"])
        if o["url"] not in latest or key > latest[o["url"]][0]:
            latest[o["url"]] = (key, o)
    rows = []
    for i, r in enumerate(links, start=1):
        path = _path(r)
        row = {"row_index": i, "year": r["year"], "table_number": r["table_number"], "excel_url": r["excel_url"],
               "file_path": path, "table_title": r["table_title"], "attempt_count": 0, "checksum": None,
               "file_size": None, "action": "fetch", "outcome": None}
        if not r["excel_url"]:
            row.update(action="missing_url", processing_status="failed", error_message="Missing or empty URL")
        elif path in stored:
            row.update(action="present", processing_status="skipped", error_message="File already exists",
                       checksum=hashlib.md5(stored[path]).hexdigest(), file_size=len(stored[path]))
        else:
            o = latest.get(r["excel_url"], (None, None))[1]
            row["outcome"] = o
            if o is None:
                row.update(processing_status="failed", error_message="No recorded response")
            else:
                row["attempt_count"] = o["attempts_used"]
                if o["outcome"] == "success":
                    row.update(processing_status="success", error_message=None, checksum=o["md5"],
                               file_size=o["size"])
                elif o["outcome"] == "not_found":
                    row.update(processing_status="failed", error_message="File not found (404 Not Found)")
                else:
                    row.update(processing_status="failed", error_message=o["reason"])
        rows.append(row)
    owner = {}
    for row in rows:
        if row["processing_status"] == "success" and row["file_path"] not in owner:
            owner[row["file_path"]] = row
    for row in rows:
        first = owner.get(row["file_path"])
        row["owner_row"] = first["row_index"] if first is not None else None
        row["collision"] = (first is not None and row["row_index"] > first["row_index"]
                            and row["action"] != "missing_url")
        if row["collision"]:
            row.update(processing_status="skipped", error_message="File already exists",
                       checksum=first["checksum"], file_size=first["file_size"])
    return rows, owner


@pytest.fixture(scope="module")
def expected(spark, folder):
    stored = {r["file_path"]: r["content"] for r in pq.read_table(f"{folder}/stored_files.parquet").to_pylist()}
    return _recompute(spark, folder, stored)


def test_path_owners_before_anything_is_stored(spark, folder):
    rows, _ = _recompute(spark, folder, {})
    shared = {p for p in {r["file_path"] for r in rows} if sum(1 for r in rows if r["file_path"] == p) >= 2}
    want = sorted((r["row_index"], r["file_path"], r["owner_row"], r["collision"])
                  for r in rows if r["file_path"] in shared)
    got = sorted(tuple(r) for r in reports.path_owners(spark, folder).collect())
    assert got == want


def test_artifact_paths(spark, folder):
    got = reports.artifact_paths(spark, folder).collect()
    assert all(r["file_path"] == _path(r) for r in got)


def test_ingest_rows(spark, folder, expected):
    rows, _ = expected
    columns = ["row_index", "year", "table_number", "excel_url", "file_path", "table_title",
               "processing_status", "error_message", "attempt_count", "checksum", "file_size"]
    got = sorted((tuple(r) for r in reports.ingest_workbooks(spark, folder).select(columns).collect()),
                 key=lambda t: t[0])
    assert got == [tuple(r[c] for c in columns) for r in rows]


def test_written_files_are_the_owners_payloads(spark, folder, expected):
    _, owner = expected
    got = {r["file_path"]: (r["size"], r["md5"]) for r in reports.write_artifacts(spark, folder).collect()}
    assert got == {p: (r["file_size"], r["checksum"]) for p, r in owner.items()}


def test_download_log_reads_back_as_the_ingest_rows(spark, folder, expected):
    rows, _ = expected
    got = sorted(tuple(r) for r in reports.write_download_log(spark, folder).collect())
    assert got == sorted((r["row_index"], r["processing_status"], r["file_path"], r["checksum"]) for r in rows)
