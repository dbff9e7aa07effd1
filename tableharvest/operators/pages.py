"""From recorded page fetches to decoded pages and what they contain."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tableharvest import schemas
from tableharvest.functions import text, urls
from tableharvest.functions.html import parse_page

MAX_PAGE_ATTEMPTS = 5
PAGE_ENCODING = "ISO-8859-1"


def usable_page_attempts(crawl: DataFrame, max_attempts: int = MAX_PAGE_ATTEMPTS) -> DataFrame:
    """Attempts that delivered a page: status 200, a non-empty body, within the attempt limit."""
    return crawl.where(
        (F.col("status_code") == 200)
        & F.col("body").isNotNull()
        & (F.octet_length("body") > 0)
        & (F.col("attempt") <= max_attempts)
    )


def decode_pages(crawl: DataFrame, max_attempts: int = MAX_PAGE_ATTEMPTS) -> DataFrame:
    """One decoded page per URL: ``url, run_id, response_id, fetched_at, html``.

    The chosen attempt is the usable one with the greatest run, then the
    lowest attempt, then the lowest response id.  ``max_by`` runs as a partial
    aggregate, so each map task ships at most one body per URL to the shuffle.
    """
    usable = usable_page_attempts(crawl, max_attempts)
    chosen = usable.groupBy("url").agg(
        F.max_by(
            F.struct("run_id", "response_id", "fetched_at", "body"),
            F.struct(F.col("run_id"), -F.col("attempt"), -F.col("response_id")),
        ).alias("c")
    )
    return chosen.select(
        "url",
        F.col("c.run_id").alias("run_id"),
        F.col("c.response_id").alias("response_id"),
        F.col("c.fetched_at").alias("fetched_at"),
        F.decode(F.col("c.body"), PAGE_ENCODING).alias("html"),
    )


@F.pandas_udf(schemas.PARSED_PAGE)
def _parse_udf(html: pd.Series) -> pd.DataFrame:
    rows = []
    for text in html:
        parsed = parse_page(text)
        if parsed is None:
            parsed = {"page_title": None, "anchors": [], "number_cell": None,
                      "description_cell": None, "parse_error": None}
        rows.append(parsed)
    return pd.DataFrame(rows, columns=[f.name for f in schemas.PARSED_PAGE.fields])


# The optimizer copies a deterministic function into every expression that uses its result,
# which would parse a page once for each of them.
_parse_udf = _parse_udf.asNondeterministic()


def with_parse(pages: DataFrame) -> DataFrame:
    """Add the parsed struct ``p`` (title, anchors, caption cells), keeping ``html``.

    The parse is a Python step: persist the result before using it twice, or
    the optimizer may run the UDF once per consumer.
    """
    return pages.select("*", _parse_udf(F.col("html")).alias("p"))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add the parsed struct ``p`` and drop ``html``."""
    return with_parse(pages).drop("html")


def page_anchors(parsed: DataFrame) -> DataFrame:
    """Every anchor with an href in document order: ``url, link_pos, href, link_text``."""
    return parsed.select("url", F.explode("p.anchors").alias("a")).select(
        "url", "a.link_pos", "a.href", "a.link_text"
    )


def page_titles(parsed: DataFrame) -> DataFrame:
    return parsed.select("url", F.col("p.page_title").alias("page_title"))


def caption(number_cell, description_cell):
    return (
        F.when(number_cell.isNotNull() & description_cell.isNotNull(),
               F.concat_ws(" ", number_cell, description_cell))
        .when(description_cell.isNotNull(), description_cell)
    )


def table_captions(parsed: DataFrame) -> DataFrame:
    number = F.col("p.number_cell")
    description = F.col("p.description_cell")
    return parsed.select(
        "url",
        number.alias("number_cell"),
        description.alias("description_cell"),
        caption(number, description).alias("caption"),
    )


def first_workbook_anchor(parsed: DataFrame):
    """The first anchor whose href contains ``.xls`` (case-sensitive), or null."""
    return F.get(F.filter("p.anchors", lambda a: F.instr(a["href"], ".xls") > 0), 0)


def first_workbook_link(parsed: DataFrame) -> DataFrame:
    """Per page with a workbook link: ``url, link_pos, href, workbook_url``.

    No shuffle: the anchors are an array in document order.
    """
    first = parsed.select("url", first_workbook_anchor(parsed).alias("a")).where(
        F.col("a").isNotNull()
    )
    return first.select(
        "url",
        F.col("a.link_pos").alias("link_pos"),
        F.col("a.href").alias("href"),
        urls.absolute_url(F.col("a.href"), F.col("url")).alias("workbook_url"),
    )


def page_info(parsed: DataFrame) -> DataFrame:
    """One row per page with what link resolution needs."""
    first = first_workbook_anchor(parsed)
    return parsed.select(
        "url",
        F.lit(True).alias("has_page"),
        F.when(first.isNotNull(), urls.absolute_url(first["href"], F.col("url"))).alias(
            "workbook_url"
        ),
        caption(F.col("p.number_cell"), F.col("p.description_cell")).alias("caption"),
        F.col("p.parse_error").alias("parse_error"),
    )


def best_page_per_run(crawl: DataFrame) -> DataFrame:
    """The page that each run retrieved for each table page: ``url, run_id, body``, menus left out.

    It is the run's first usable attempt.  Runs without one are not there.
    """
    pages = usable_page_attempts(crawl).where(~F.contains(F.col("url"), F.lit("menu_tables.asp")))
    return pages.groupBy("url", "run_id").agg(F.min_by("body", F.struct("attempt", "response_id")).alias("body"))


def page_link_changes(crawl: DataFrame) -> DataFrame:
    """The crawl runs in which a table page's first workbook link or its caption changed.

    Each run that retrieved a page is compared with the one before that did, so
    a moved or reworded table shows up before its workbook fetch fails.  Runs
    without a usable response are passed over.  A page has one row per run, so
    the ordered group stays small however often a run retried.
    """
    parsed = best_page_per_run(crawl).select("url", "run_id", _parse_udf(F.decode(F.col("body"), PAGE_ENCODING)).alias("p"))
    first = first_workbook_anchor(parsed)
    seen = parsed.select(
        "url", "run_id", F.when(first.isNotNull(), urls.absolute_url(first["href"], F.col("url"))).alias("workbook_url"),
        text.squish(caption(F.col("p.number_cell"), F.col("p.description_cell"))).alias("caption"))
    order = Window.partitionBy("url").orderBy("run_id")
    compared = seen.select("*", *(F.lag(c).over(order).alias(f"previous_{c}") for c in ("run_id", "workbook_url", "caption")))
    changed = compared.where(F.col("previous_run_id").isNotNull()).select(
        "url", "run_id", "previous_run_id", "workbook_url", "previous_workbook_url", "caption", "previous_caption",
        (~F.col("workbook_url").eqNullSafe(F.col("previous_workbook_url"))).alias("link_changed"),
        (~F.col("caption").eqNullSafe(F.col("previous_caption"))).alias("caption_changed"))
    return changed.where(F.col("link_changed") | F.col("caption_changed"))
