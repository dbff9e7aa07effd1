"""Which downloaded workbooks have changed on the server since, by their response headers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableharvest.functions import text

# The three ways to write an HTTP date, each as day, month, year and time, and the last one's zone.
_MONTH, _TIME = "([A-Za-z]{3})", r"(\d{2}:\d{2}:\d{2})"
HTTP_DATES = [
    (rf"^[A-Za-z]{{3}}, (\d{{1,2}}) {_MONTH} (\d{{4}}) {_TIME} (GMT|UTC|[+-]\d{{4}})$", "$1 $2 $3 $4", 5),
    (rf"^[A-Za-z]{{6,9}}, (\d{{2}})-{_MONTH}-(\d{{2}}) {_TIME} GMT$", "$1 $2 20$3 $4", None),
    (rf"^[A-Za-z]{{3}} {_MONTH} {{1,2}}(\d{{1,2}}) {_TIME} (\d{{4}})$", "$2 $1 $4 $3", None),
]


def http_date(value: Column) -> Column:
    """The instant that an HTTP date names, null for any other text."""
    out = F.lit(None).cast("timestamp")
    for pattern, order, zone in HTTP_DATES:
        at = text.parse_utc(F.regexp_replace(value, pattern, order), "d MMM yyyy HH:mm:ss")
        if zone:
            offset = F.regexp_extract(value, pattern, zone)
            minutes = F.when(offset.rlike(r"\d"), F.concat(F.substring(offset, 1, 1), F.lit("1")).cast("int") * (
                F.substring(offset, 2, 2).cast("int") * 60 + F.substring(offset, 4, 2).cast("int"))).otherwise(0).cast("long")
            at = F.timestamp_micros(F.unix_micros(at) - minutes * 60_000_000)
        out = F.coalesce(out, F.when(value.rlike(pattern), at))
    return out


def header(name: str) -> Column:
    """The trimmed value of the first header with this name in any case; null if absent or empty."""
    first = F.get(F.filter("headers", lambda h: F.lower(h["name"]) == name), 0)["value"]
    return F.nullif(text.trim_ws(first), F.lit(""))


def validators() -> Column:
    """What a response says about its version: the entity tag, weak or not, and the time of the last change."""
    return F.struct(F.regexp_replace(header("etag"), r"^W/", "").alias("etag"), http_date(header("last-modified")).alias("modified"))


def server_changed_workbooks(successes: DataFrame, headers: DataFrame) -> DataFrame:
    """Whether each downloaded URL has changed on the server: ``url, response_id, checked_at, verdict``.

    ``successes`` has the successful requests (``url, response_id, fetched_at``), ``headers`` the
    observed headers (``header_id, response_id, url, status_code, seen_at, headers``), null in
    ``response_id`` for a check without a download.  The latest download of a URL is compared
    with the latest check after it that was answered 200 or 404.  The verdict is ``gone``,
    ``changed``, ``unchanged`` or, without a validator on both sides, ``unknown``.

    Only the latest row of each URL is kept on either side, by partial aggregates, so a URL
    that is polled constantly is no burden.
    """
    latest = successes.groupBy("url").agg(F.max(F.struct("fetched_at", "response_id")).alias("d")).select("url", "d.*")
    given = headers.where(F.col("response_id").isNotNull()).groupBy("response_id").agg(
        F.min_by(validators(), "header_id").alias("old"))
    checks = headers.where(F.col("response_id").isNull() & F.col("status_code").isin(200, 404)).groupBy("url").agg(
        F.max_by(F.struct("seen_at", "status_code", validators().alias("v")), F.struct("seen_at", "header_id")).alias("c"))
    both = latest.join(given, "response_id", "left").join(checks, "url", "left")
    # If the latest check is not after the download, none is.
    check = F.when(F.col("c.seen_at") > F.col("fetched_at"), F.col("c"))
    etags = F.col("old.etag"), check["v"]["etag"]
    times = F.col("old.modified"), check["v"]["modified"]

    def same(pair: tuple[Column, Column]) -> Column:
        return F.when(pair[0] == pair[1], "unchanged").when(pair[0] != pair[1], "changed")

    verdict = F.coalesce(F.when(check["status_code"] == 404, "gone"), same(etags), same(times), F.lit("unknown"))
    return both.select("url", "response_id", check["seen_at"].alias("checked_at"), verdict.alias("verdict"))
