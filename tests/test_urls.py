"""URL construction, storage paths and URL flags as column expressions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tableharvest.functions import urls
from tableharvest.operators import catalog as cat

BASE = "https://stats.example/yearbook/"


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_url_from_table_number_vectors(spark):
    rows = [("d24", "101.10"), ("d22", "204.30"), ("d24", "101"), ("d24", "101."), ("d24", None),
            ("d24", "101.10.5"), ("d24", "101.10.")]
    got = _one(spark, urls.url_from_table_number(F.col("y"), F.col("n"), BASE), rows, "y string, n string")
    assert got == [
        f"{BASE}d24/tables/xls/tabn10110.xlsx", f"{BASE}d22/tables/xls/tabn20430.xlsx",
        None, None, None, None, f"{BASE}d24/tables/xls/tabn10110.xlsx",
    ]


def test_url_from_page_url(spark):
    rows = [("d22", f"{BASE}d22/tables/dt22_305.04a.asp"), ("d22", f"{BASE}d22/tables/dt22_305x04.asp")]
    got = _one(spark, urls.url_from_page_url(F.col("y"), F.col("u"), BASE), rows, "y string, u string")
    assert got == [f"{BASE}d22/tables/xls/tabn30504.xlsx", None]


def test_artifact_path(spark):
    rows = [("d22", "305.04", "https://x/a.XLS?v=1"), ("d22", None, None), ("d23", "101.10", "https://x/a.xls.html")]
    got = _one(spark, urls.artifact_path(F.col("y"), F.col("n"), F.col("u")), rows,
               "y string, n string, u string")
    assert got == [
        "d22/chapter_3/subchapter_305/d22_tabn305_04.xls",
        "d22/chapter_NA/subchapter_NA/d22_tabnNA.xlsx",
        "d23/chapter_1/subchapter_101/d23_tabn101_10.xlsx",
    ]


def test_workbook_url_flags(spark):
    rows = [("a.xls.html",), ("A.XLSX",), ("x.xls?v=1",), ("",), (None,)]
    got = _one(spark, F.struct(urls.is_missing_url(F.col("u")), urls.looks_like_workbook(F.col("u"))),
               rows, "u string")
    assert [tuple(r) for r in got] == [(False, False), (False, True), (False, True), (True, False), (True, False)]


def test_year_keys():
    assert urls.year_keys(["22", "d23", 2024, "5"]) == ["d22", "d23", "d24", "d05"]


@pytest.fixture(scope="module")
def catalog(spark):
    rows = [("d22", "101.10", 1), ("d22", "102.00", 2), ("d23", "101.10", 3), ("d23", None, 4)]
    return spark.createDataFrame(rows, "year string, table_number string, link_pos int")


@pytest.mark.parametrize("mode, years, tables, strict, expected", [
    ("all", [], [], False, [1, 2, 3, 4]),
    ("year_only", ["22"], [], False, [1, 2]),
    ("year_only", [], [], False, [1, 2, 3, 4]),
    ("table_only", [], ["101.10"], False, [1, 3]),
    ("table_only", [], [], False, []),
    ("custom", ["d22"], ["101.10"], False, [1, 3]),
    ("custom", ["d22"], ["101.10"], True, [1]),
])
def test_filter_modes(catalog, mode, years, tables, strict, expected):
    out = cat.filter_catalog(catalog, mode, years, tables, strict)
    assert sorted(r.link_pos for r in out.collect()) == expected


def test_unknown_filter_mode_raises(catalog):
    with pytest.raises(ValueError):
        cat.filter_catalog(catalog, "bogus")
