"""Discovery and resolution jobs: crawl → parsed pages → catalog → workbook links.

Each page is decoded and parsed exactly once; the parsed table is
materialised (reliable checkpoint or a written table) before the catalog,
the titles and the link resolution read it.  ``stored_pages`` keeps the
parse of a crawl table for every later job over the same crawl.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableharvest import schemas
from tableharvest.functions import urls
from tableharvest.operators import catalog as cat
from tableharvest.operators import links as lnk
from tableharvest.operators import pages as pg
from tableharvest.session import materialize, work_path
from tableharvest.sources import files as file_io
from tableharvest.sources import tables, writers


def parse_crawl(crawl: DataFrame) -> DataFrame:
    """Decoded and parsed pages, one row per URL, computed once."""
    return materialize(pg.parse_pages(pg.decode_pages(crawl)))


def stored_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded pages with their parse (``html`` and ``p``), stored once per version of the crawl.

    The table lives under the session's working folder, keyed by a digest of
    the crawl table's file listing, so every later job over the same crawl
    reads the stored parse instead of running the parser again, and a
    rewritten crawl gets a parse of its own.  A write that did not finish
    leaves no success marker and is ignored.  Each writer takes a folder of
    its own under the version, so jobs parsing the same crawl at once never
    write over each other; any finished one is read.
    """
    source = tables.table_path(data_dir, "crawl_responses")
    base = work_path(spark, f"pages/{file_io.content_version(source)}")
    table = pg.with_parse(pg.decode_pages(tables.crawl_responses(spark, data_dir)))
    for name in sorted(file_io.list_names(base)):
        if file_io.path_exists(f"{base}/{name}/_SUCCESS"):
            return spark.read.schema(table.schema).parquet(f"{base}/{name}")
    return writers.replace_table(spark, table, f"{base}/{uuid.uuid4().hex[:12]}")


def parsed_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored parse of the crawl in ``data_dir`` without the page text."""
    return stored_pages(spark, data_dir).drop("html")


def catalog_from_pages(parsed: DataFrame, base_url: str = urls.DEFAULT_BASE_URL,
                       years=None) -> DataFrame:
    """Title-enriched catalog with ``menu_seq``, from parsed pages."""
    raw = cat.table_catalog(parsed, base_url, years)
    enriched = cat.enrich_titles(raw, pg.page_titles(parsed))
    menus = parsed.where(cat.is_menu_url(F.col("url"))).select(F.col("url").alias("menu_url"))
    keys = [k[1:] for k in urls.year_keys(years)]
    if keys:
        menus = menus.where(F.regexp_extract("menu_url", urls.MENU_URL_PATTERN, 1).isin(keys))
    return cat.menu_sequence(enriched, menus)


def discover_catalog(spark: SparkSession, crawl: DataFrame, out_path: str,
                     base_url: str = urls.DEFAULT_BASE_URL, years=None) -> DataFrame:
    """Whole discovery: write the catalog partitioned by year (replacing) and read it back."""
    return discover_catalog_from_parsed(spark, parse_crawl(crawl), out_path, base_url, years)


def discover_catalog_from_parsed(spark: SparkSession, parsed: DataFrame, out_path: str,
                                 base_url: str = urls.DEFAULT_BASE_URL, years=None) -> DataFrame:
    catalog = catalog_from_pages(parsed, base_url, years)
    return writers.replace_table(spark, catalog, out_path, schemas.CATALOG, partition_by=["year"])


def resolve_workbook_links(spark: SparkSession, catalog: DataFrame, parsed: DataFrame,
                           out_path: str | None = None, base_url: str = urls.DEFAULT_BASE_URL,
                           mode: str = "all", years=None, tables=None,
                           strict: bool = False) -> DataFrame:
    """Whole resolution: filter the catalog, resolve every row, write the links table."""
    selected = cat.filter_catalog(catalog, mode, years, tables, strict)
    links = lnk.resolve_links(selected, pg.page_info(parsed), base_url)
    if out_path is None:
        return links
    return writers.replace_table(spark, links, out_path, schemas.LINKS)
