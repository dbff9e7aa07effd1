"""Changes of a page's workbook link and caption between crawl runs."""

from __future__ import annotations

import datetime as dt

from tableharvest import schemas
from tableharvest.operators import pages

URL = "https://h/d22/tables/dt22_101.10.asp"


def _page(link, caption):
    cells = f"<table class=tableWidth><tr><td class=title width=9>T</td><td class=title>{caption}</td></tr></table>"
    return bytearray(f"{cells}<a href='{link}'>x</a>", "latin-1")


def test_changes_are_taken_against_the_last_run_that_retrieved_the_page(spark):
    now = dt.datetime(2024, 5, 1)
    rows = [  # run, attempt, status, body
        (1, 2, 200, _page("late.xls", "A")), (1, 1, 200, _page("xls/a.xls", "A")),
        (2, 1, 200, _page("https://h/d22/tables/xls/a.xls", "A ")), (3, 1, 503, None),
        (4, 1, 200, _page("xls/b.xls", "A")), (5, 1, 200, _page("none.pdf", "a")),
    ]
    crawl = spark.createDataFrame(
        [(i, run, URL, n, status, body, None, now, now, 0.1) for i, (run, n, status, body) in enumerate(rows + rows[:1])],
        schemas.CRAWL_RESPONSES)
    found = {r["run_id"]: (r["previous_run_id"], r["workbook_url"], r["link_changed"], r["caption_changed"])
             for r in pages.page_link_changes(crawl).collect()}
    assert found == {4: (2, "https://h/d22/tables/xls/b.xls", True, False), 5: (4, None, True, True)}


def test_each_page_is_parsed_once(spark):
    changes = pages.page_link_changes(spark.createDataFrame([], schemas.CRAWL_RESPONSES))
    plan = changes._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("_parse_udf(") == 1
