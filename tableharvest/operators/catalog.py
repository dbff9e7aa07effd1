"""The table catalog: menu pages to listed tables, titles, filters and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableharvest.functions import text, urls
from tableharvest.functions.ordering import row_index

CATALOG_COLUMNS = ["year", "chapter", "table_number", "table_title", "url", "menu_url", "link_pos"]
FILTER_MODES = ("all", "year_only", "table_only", "custom")


def menu_key(url_col) -> tuple:
    """Two-digit year and page number (-1 without ``?page=``) of a menu URL."""
    yy = F.regexp_extract(url_col, urls.MENU_URL_PATTERN, 1)
    page = F.regexp_extract(url_col, urls.MENU_URL_PATTERN, 3)
    page_no = F.when(page == "", F.lit(-1)).otherwise(page.cast("int"))
    return yy, page_no


def is_menu_url(url_col):
    return url_col.rlike(urls.MENU_URL_PATTERN)


def table_catalog(parsed_menus: DataFrame, base_url: str = urls.DEFAULT_BASE_URL,
                  years=None) -> DataFrame:
    """Table links of each year's menu pages, one row per kept anchor, in menu order.

    An anchor is kept when its href contains ``d{yy}/tables/dt{yy}_`` for the
    menu's own year and ``.asp``.  The URL is the base URL followed by the
    href as written.  Repeated anchors stay.
    """
    menus = parsed_menus.where(is_menu_url(F.col("url")))
    keys = [k[1:] for k in urls.year_keys(years)]
    yy, _ = menu_key(F.col("url"))
    menus = menus.withColumn("_yy", yy)
    if keys:
        menus = menus.where(F.col("_yy").isin(keys))
    anchors = menus.select("url", "_yy", F.explode("p.anchors").alias("a")).select(
        "url", "_yy", "a.link_pos", "a.href", "a.link_text"
    )
    kept = anchors.where(
        F.expr("instr(href, concat('d', _yy, '/tables/dt', _yy, '_')) > 0")
        & (F.instr("href", ".asp") > 0)
    )
    # The three characters right after the first "dt{yy}_" of the href.
    after = F.expr("substring(href, instr(href, concat('dt', _yy, '_')) + 5, 3)")
    chapter = F.when(after.rlike(r"^\d{3}$"), after)
    return kept.select(
        F.concat(F.lit("d"), F.col("_yy")).alias("year"),
        chapter.alias("chapter"),
        urls.table_number(F.col("href")).alias("table_number"),
        F.col("link_text").alias("table_title"),
        F.concat(F.lit(base_url), F.col("href")).alias("url"),
        F.col("url").alias("menu_url"),
        F.col("link_pos").cast("int").alias("link_pos"),
    )


def enrich_titles(catalog: DataFrame, titles: DataFrame) -> DataFrame:
    """Replace link texts by the linked page's title when it has one.

    ``titles`` has one row per URL, so the left join keeps the row count.
    """
    joined = catalog.join(
        titles.select(F.col("url").alias("_turl"), "page_title"),
        F.col("url") == F.col("_turl"),
        "left",
    )
    return joined.withColumn(
        "table_title", F.coalesce(F.col("page_title"), F.col("table_title"))
    ).drop("_turl", "page_title")


def menu_sequence(catalog: DataFrame, menus: DataFrame | None = None) -> DataFrame:
    """Add ``menu_seq``: rank of the menu page by year, then page number (none is -1)."""
    source = menus if menus is not None else catalog.select("menu_url")
    distinct = source.select(F.col("menu_url")).distinct()
    yy, page_no = menu_key(F.col("menu_url"))
    distinct = distinct.withColumn("_yy", yy.cast("int")).withColumn("_page", page_no)
    ranked = row_index(distinct, [F.col("_yy"), F.col("_page"), F.col("menu_url")], "_seq")
    seq = ranked.select("menu_url", F.col("_seq").cast("int").alias("menu_seq"))
    return catalog.join(seq, "menu_url").select(
        *[c for c in CATALOG_COLUMNS if c != "link_pos"], "menu_seq", "link_pos"
    )


def filter_catalog(catalog: DataFrame, mode: str = "all", years=None, tables=None,
                   strict: bool = False) -> DataFrame:
    """Select catalog rows by year and table number.

    ``custom`` keeps rows whose number is listed, like ``table_only``; with
    ``strict=True`` it also requires the year.  An empty year list means all
    years; an empty table list keeps nothing where tables are used.
    """
    if mode not in FILTER_MODES:
        raise ValueError(f"unknown filter mode {mode!r}; expected one of {FILTER_MODES}")
    year_list = urls.year_keys(years)
    table_list = [str(t) for t in (tables or [])]
    in_years = F.col("year").isin(year_list) if year_list else F.lit(True)
    in_tables = (
        F.coalesce(F.col("table_number").isin(table_list), F.lit(False))
        if table_list else F.lit(False)
    )
    if mode == "all":
        return catalog
    if mode == "year_only":
        return catalog.where(in_years)
    if mode == "table_only" or not strict:
        return catalog.where(in_tables)
    return catalog.where(in_years & in_tables)


def squish_titles(catalog: DataFrame) -> DataFrame:
    return catalog.select(
        "menu_url", "link_pos", "table_title", text.squish(F.col("table_title")).alias("clean_title")
    )


def catalog_counts(catalog: DataFrame) -> DataFrame:
    """Rows and distinct URLs per year, plus a total row with a null year, also for an empty catalog."""
    counts = F.count(F.lit(1)).alias("tables"), F.count_distinct("url").alias("distinct_urls")
    total = catalog.agg(*counts).select(F.lit(None).cast("string").alias("year"), "*")
    return catalog.groupBy("year").agg(*counts).unionByName(total)


def duplicate_catalog_entries(catalog: DataFrame) -> DataFrame:
    grouped = catalog.where(F.col("table_number").isNotNull()).groupBy("year", "table_number").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("url").alias("urls"),
        F.array_sort(F.collect_set("url")).alias("url_list"),
    )
    return grouped.where(F.col("rows") > 1)


def catalog_year_diff(catalog: DataFrame) -> DataFrame:
    """Tables added, dropped and retained between consecutive present years."""
    numbers = catalog.where(F.col("table_number").isNotNull()).select("year", "table_number").distinct()
    # Year keys are "d" and two digits, so there are at most 100 of them: a
    # window over the distinct years alone is bounded whatever the data size.
    by_digits = Window.orderBy(F.substring("year", 2, 2).cast("int"), F.col("year"))
    prev = numbers.select("year").distinct().select(
        "year", F.lag("year").over(by_digits).alias("previous_year")
    ).where(F.col("previous_year").isNotNull())
    previous_sets = numbers.join(
        prev.select(F.col("previous_year").alias("year"), F.col("year").alias("next_year")), "year"
    ).select(F.col("next_year").alias("year"), "table_number", F.lit(True).alias("in_prev"))
    current = numbers.join(prev.select("year"), "year").withColumn("in_cur", F.lit(True))
    both = current.join(previous_sets, ["year", "table_number"], "full_outer")
    counts = both.groupBy("year").agg(
        F.count_if(F.col("in_cur").isNotNull() & F.col("in_prev").isNull()).alias("added"),
        F.count_if(F.col("in_cur").isNull() & F.col("in_prev").isNotNull()).alias("dropped"),
        F.count_if(F.col("in_cur").isNotNull() & F.col("in_prev").isNotNull()).alias("retained"),
    )
    return prev.join(counts, "year", "left").select(
        "year", "previous_year",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("added", "dropped", "retained")],
    )
