"""Column functions on URLs, table identifiers and storage paths."""

from __future__ import annotations

from urllib.parse import urldefrag, urljoin

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BASE_URL = "https://stats.example/yearbook/"

# Menu page of a publication year: "{base}20{yy}menu_tables.asp", optionally "?page=N".
MENU_URL_PATTERN = r"20(\d{2})menu_tables\.asp(\?page=(\d+))?$"
TABLE_NUMBER_PATTERN = r"\d{3}\.\d{2}"
PAGE_URL_NUMBER_PATTERN = r"dt\d+_(\d+)\.(\d+)"
ABSOLUTE_HTTP_PATTERN = r"^https?://"
HOST_PATTERN = r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)"


def _lit(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def year_key(year) -> str:
    """Normalise a year to its key ``d`` + two digits: ``22``, ``d22`` and ``2022`` give ``d22``."""
    text = str(year).strip()
    if text.lower().startswith("d"):
        text = text[1:]
    digits = int(text) % 100
    return f"d{digits:02d}"


def year_keys(years) -> list[str]:
    return [year_key(y) for y in (years or [])]


def table_number(href: Column) -> Column:
    """First ``ddd.dd`` in the href, null when absent."""
    return F.regexp_substr(href, F.lit(TABLE_NUMBER_PATTERN))


def host(url: Column) -> Column:
    """Lower-cased host of an absolute URL, null when there is none."""
    return F.nullif(F.lower(F.regexp_extract(url, HOST_PATTERN, 1)), F.lit(""))


def strip_query(url: Column) -> Column:
    return F.regexp_replace(url, r"[?#].*$", "")


def url_extension(url: Column) -> Column:
    """Lower-cased extension of the URL's last path segment, after query and fragment.

    Null when that segment has no dot.
    """
    segment = F.regexp_extract(strip_query(url), r"([^/]*)$", 1)
    return F.when(
        F.instr(segment, ".") > 0, F.lower(F.regexp_extract(segment, r"\.([^.]*)$", 1))
    )


def _tabn_url(base_url, year: Column, first: Column, second: Column) -> Column:
    return F.concat(_lit(base_url), year, F.lit("/tables/xls/tabn"), first, second, F.lit(".xlsx"))


def url_from_table_number(year: Column, number: Column, base_url=DEFAULT_BASE_URL) -> Column:
    """Conventional workbook URL from a ``ddd.dd`` table number; null unless two parts."""
    parts = F.split(F.regexp_replace(number, r"\.$", ""), r"\.", -1)
    first, second = F.get(parts, 0), F.get(parts, 1)
    ok = (F.size(parts) == 2) & (F.length(first) > 0) & (F.length(second) > 0)
    return F.when(number.isNotNull() & ok, _tabn_url(base_url, year, first, second))


def url_from_page_url(year: Column, page_url: Column, base_url=DEFAULT_BASE_URL) -> Column:
    """Conventional workbook URL from a table page URL ``…dt22_305.04.asp``; else null."""
    return F.when(
        page_url.rlike(PAGE_URL_NUMBER_PATTERN),
        _tabn_url(
            base_url,
            year,
            F.regexp_extract(page_url, PAGE_URL_NUMBER_PATTERN, 1),
            F.regexp_extract(page_url, PAGE_URL_NUMBER_PATTERN, 2),
        ),
    )


def artifact_path(year: Column, number: Column, excel_url: Column) -> Column:
    """Root-relative storage path ``{year}/chapter_{c}/subchapter_{ccc}/{year}_tabn{n}.{ext}``.

    A null table number is spelled ``NA`` in all three places, so such rows of
    one year share a path.
    """
    ext = url_extension(excel_url)
    ext = F.when(ext.isin("xls", "xlsx"), ext).otherwise(F.lit("xlsx"))
    has_digits = number.rlike(r"^\d{3}")
    ccc = F.when(has_digits, F.substring(number, 1, 3)).otherwise(F.lit("NA"))
    c = F.when(has_digits, F.substring(number, 1, 1)).otherwise(F.lit("NA"))
    n = F.coalesce(F.translate(number, ".", "_"), F.lit("NA"))
    return F.concat(
        year, F.lit("/chapter_"), c, F.lit("/subchapter_"), ccc, F.lit("/"),
        year, F.lit("_tabn"), n, F.lit("."), ext,
    )


def is_missing_url(url: Column) -> Column:
    return url.isNull() | (url == "")


def looks_like_workbook(url: Column) -> Column:
    return F.coalesce(F.lower(url).rlike(r"\.xlsx?(\?|$)"), F.lit(False))


def _join_one(base: str | None, href: str | None, drop_fragment: bool) -> str | None:
    if href is None:
        return None
    try:
        out = urljoin(base or "", href)
        return urldefrag(out)[0] if drop_fragment else out
    except ValueError:
        return None


@F.pandas_udf(T.StringType())
def _resolve_udf(base: pd.Series, href: pd.Series) -> pd.Series:
    return pd.Series([_join_one(b, h, False) for b, h in zip(base, href)], dtype=object)


@F.pandas_udf(T.StringType())
def _resolve_nofrag_udf(base: pd.Series, href: pd.Series) -> pd.Series:
    return pd.Series([_join_one(b, h, True) for b, h in zip(base, href)], dtype=object)


def absolute_url(href: Column, page_url: Column) -> Column:
    """Keep an ``http(s)://`` href; resolve any other against the page URL (RFC 3986)."""
    return F.when(href.rlike(ABSOLUTE_HTTP_PATTERN), href).otherwise(_resolve_udf(page_url, href))


def link_target(href: Column, page_url: Column) -> Column:
    """Href resolved against the page URL with any fragment removed."""
    return _resolve_nofrag_udf(page_url, href)
