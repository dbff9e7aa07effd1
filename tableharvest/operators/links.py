"""Workbook link resolution over the catalog, and what follows from a link."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableharvest import schemas
from tableharvest.functions import text, urls

# Error texts of the resolution decision table.
ERR_MISSING_PAGE_URL = "Invalid or missing page URL"
ERR_PAGE_NOT_RETRIEVED = "Failed to retrieve page"
ERR_NO_LINK = "No Excel links found on page and cannot construct direct URL"

SOURCE_PAGE = "page"
SOURCE_PAGE_URL = "page_url_construction"
SOURCE_DIRECT = "direct_construction"


def resolve_links(catalog: DataFrame, page_info: DataFrame,
                  base_url: str = urls.DEFAULT_BASE_URL) -> DataFrame:
    """One workbook URL, source, cleaned title and error per catalog row.

    First matching case: no page URL; page not retrieved; page could not be
    parsed; a workbook link on the page (title becomes the caption when
    there is one); a URL built from the page URL; a URL built from the table
    number.  The error is cleared whenever a URL results.  ``page_info`` has
    one row per page URL, so the left join keeps the row count.
    """
    info = page_info.select(
        F.col("url").alias("_purl"), "has_page", "workbook_url", "caption", "parse_error"
    )
    joined = catalog.join(info, F.col("url") == F.col("_purl"), "left")
    direct = urls.url_from_table_number(F.col("year"), F.col("table_number"), base_url)
    guess = urls.url_from_page_url(F.col("year"), F.col("url"), base_url)
    no_url = urls.is_missing_url(F.col("url"))
    no_page = F.col("has_page").isNull()
    broken = F.col("parse_error").isNotNull()
    linked = F.col("workbook_url").isNotNull()

    case = (
        F.when(no_url, F.lit(1)).when(no_page, F.lit(2)).when(broken, F.lit(0))
        .when(linked, F.lit(3)).when(guess.isNotNull(), F.lit(4)).otherwise(F.lit(5))
    )
    joined = joined.withColumn("_case", case)
    c = F.col("_case")
    excel_url = (
        F.when(c == 3, F.col("workbook_url")).when(c == 4, guess).otherwise(direct)
    )
    error = (
        F.when(c == 1, F.lit(ERR_MISSING_PAGE_URL))
        .when(c == 2, F.lit(ERR_PAGE_NOT_RETRIEVED))
        .when(c == 0, F.concat(F.lit("Error: "), F.col("parse_error")))
        .when(c == 5, F.lit(ERR_NO_LINK))
    )
    source = (
        F.when(c == 3, F.lit(SOURCE_PAGE)).when(c == 4, F.lit(SOURCE_PAGE_URL))
        .otherwise(F.lit(SOURCE_DIRECT))
    )
    title = F.when((c == 3) & F.col("caption").isNotNull(), F.col("caption")).otherwise(
        F.col("table_title")
    )
    out = joined.withColumn("excel_url", excel_url)
    has_url = F.col("excel_url").isNotNull()
    return out.select(
        "year",
        "chapter",
        "table_number",
        text.squish(title).alias("table_title"),
        F.col("url").alias("page_url"),
        "excel_url",
        F.when(~has_url, error).alias("error"),
        F.when(has_url, source).alias("excel_url_source"),
        "menu_seq",
        "link_pos",
        "menu_url",
    )


def link_coverage(links: DataFrame) -> DataFrame:
    """Tables with and without a workbook URL per year, plus a total row (null year), also for no links."""
    has_url = ~urls.is_missing_url(F.col("excel_url"))
    src = F.col("excel_url_source")
    counts = [
        F.count(F.lit(1)).alias("total_tables"),
        F.count_if(F.coalesce(has_url, F.lit(False))).alias("with_excel"),
        F.count_if(src == SOURCE_PAGE).alias("by_source_page"),
        F.count_if(src == SOURCE_PAGE_URL).alias("by_source_page_url_construction"),
        F.count_if(src == SOURCE_DIRECT).alias("by_source_direct_construction"),
    ]
    total = links.agg(*counts).select(F.lit(None).cast("string").alias("year"), "*")
    return links.groupBy("year").agg(*counts).unionByName(total).select(
        "year",
        "total_tables",
        "with_excel",
        (F.col("total_tables") - F.col("with_excel")).alias("missing_excel"),
        "by_source_page",
        "by_source_page_url_construction",
        "by_source_direct_construction",
    )


def workbook_url_flags(links: DataFrame) -> DataFrame:
    return links.select(
        "menu_url",
        "link_pos",
        "excel_url",
        urls.is_missing_url(F.col("excel_url")).alias("is_missing"),
        urls.looks_like_workbook(F.col("excel_url")).alias("looks_like_workbook"),
    )


def artifact_paths(links: DataFrame) -> DataFrame:
    return links.select(
        "menu_url",
        "link_pos",
        "year",
        "table_number",
        "excel_url",
        urls.artifact_path(F.col("year"), F.col("table_number"), F.col("excel_url")).alias(
            "file_path"
        ),
    )


def title_changes_across_years(links: DataFrame) -> DataFrame:
    """Table numbers whose normalised title differs between years."""
    title = F.regexp_replace(F.lower(text.squish(F.col("table_title"))), r": selected years.*$", "")
    per_year = links.where(F.col("table_number").isNotNull()).groupBy("table_number", "year").agg(
        F.min(title).alias("title")
    )
    grouped = per_year.groupBy("table_number").agg(
        F.count(F.lit(1)).alias("years"),
        F.count_distinct("title").alias("titles"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    return grouped.where(F.col("titles") >= 2)
