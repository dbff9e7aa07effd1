"""Catalog and workbook-link resolution on pages built here, one case per rule."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tableharvest.operators import links as lnk
from tableharvest.plans import discover

BASE = "https://stats.example/yearbook/"
MENU = f"{BASE}2022menu_tables.asp"


def page(body: str, title: str = "Title") -> str:
    return f"<html><head><title>{title}</title></head><body>{body}</body></html>"


PAGES = [
    (MENU, page(
        '<a href="d22/tables/dt22_101.10.asp">Link one</a>'
        '<a href="d22/tables/dt22_102.20.asp">Two</a>'
        '<a href="d22/tables/dt22_103.30.asp">Three</a>'
        '<a href="d22/tables/dt22_104x40.asp">Four</a>'
        '<a href="d21/tables/dt21_101.10.asp">Other year</a>'
        '<a href="d22/tables/dt22_101.10.pdf">No asp</a>'
        '<a href="d22/tables/dt22_105.50.asp">Missing page</a>'
        '<a href="d22/tables/dt22_101.10.asp">Link one again</a>')),
    (f"{BASE}d22/tables/dt22_101.10.asp", page(
        '<table class="tableWidth"><tr><td class="title" width="9">Table 101.10.</td>'
        '<td class="title">Caption  text</td></tr></table>'
        '<a href="A.XLS">upper</a><a href="xls/tabn10110.xls">first</a><a href="b.xlsx">second</a>')),
    (f"{BASE}d22/tables/dt22_102.20.asp", page('<a href="notes.pdf">none</a>', title="")),
    (f"{BASE}d22/tables/dt22_103.30.asp", page('<a href="https://files.example/3.xlsx">abs</a>')),
    (f"{BASE}d22/tables/dt22_104x40.asp", page("<p>nothing</p>")),
]


@pytest.fixture(scope="module")
def resolved(spark):
    crawl = spark.createDataFrame(
        [(i, 1, u, 1, 200, h.encode("latin-1")) for i, (u, h) in enumerate(PAGES)],
        "response_id bigint, run_id int, url string, attempt int, status_code int, body binary",
    ).withColumn("fetched_at", F.current_timestamp())
    parsed = discover.parse_crawl(crawl)
    catalog = discover.catalog_from_pages(parsed, BASE)
    return catalog, discover.resolve_workbook_links(spark, catalog, parsed, base_url=BASE)


def test_catalog_keeps_own_year_asp_links_and_repeats(resolved):
    catalog, _ = resolved
    got = [(r.link_pos, r.table_number, r.chapter, r.menu_seq) for r in catalog.orderBy("link_pos").collect()]
    assert got == [(1, "101.10", "101", 1), (2, "102.20", "102", 1), (3, "103.30", "103", 1),
                   (4, None, "104", 1), (7, "105.50", "105", 1), (8, "101.10", "101", 1)]


def test_resolution_cases(resolved):
    _, links = resolved
    got = {r.link_pos: (r.excel_url, r.excel_url_source, r.error, r.table_title)
           for r in links.collect()}
    assert got[1] == (f"{BASE}d22/tables/xls/tabn10110.xls", "page", None, "Table 101.10. Caption text")
    assert got[2] == (f"{BASE}d22/tables/xls/tabn10220.xlsx", "page_url_construction", None, "Two")
    assert got[3] == ("https://files.example/3.xlsx", "page", None, "Title")
    assert got[4] == (None, None, lnk.ERR_NO_LINK, "Title")
    assert got[7] == (f"{BASE}d22/tables/xls/tabn10550.xlsx", "direct_construction", None, "Missing page")
    assert got[8][1] == "page"


def test_resolution_reads_the_stored_parse(resolved):
    _, links = resolved
    # The parsed pages are checkpointed, so resolving links does not parse again.
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "_parse_udf" not in plan
