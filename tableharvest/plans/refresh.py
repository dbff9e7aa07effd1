"""Bring the stored workbooks up to date with what was last downloaded, and keep what is replaced.

The workbook archive is a versioned table.  Each refresh adds one commit with the files it
stored, their registry entries in the same rows, so a run that stops half-way leaves
neither.  Earlier commits stay, and with them the bytes of every replaced file.  The
collection as it was found (a file tree with its registry) is the base that the commits
build on and is never written to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableharvest import schemas
from tableharvest.functions import payloads as pl
from tableharvest.functions import urls
from tableharvest.functions.ordering import row_index
from tableharvest.operators.membership import rows_of
from tableharvest.session import materialize
from tableharvest.sources.versions import VersionedTable

REFRESH_COLUMNS = ["file_path", "action", "response_id", "md5", "size", "old_md5"]
FILE_COLUMNS = ["file_path", "content", "file_size", "modification_date"]


def archive(spark: SparkSession, root: str) -> VersionedTable:
    """The workbook archive under ``root``, kept across sessions."""
    return VersionedTable(spark, root, schemas.ARCHIVE)


def current_digests(base: DataFrame, stored: DataFrame) -> DataFrame:
    """Digest and time of the current bytes at every path: ``file_path, md5, modification_date``.

    ``base`` is the collection as it was found, ``stored`` the rows of the archive.  The bytes
    are hashed in the scan and never moved.
    """
    found = base.select("file_path", pl.md5_hex(F.col("content")).alias("md5"), "modification_date", F.lit(0).cast("bigint").alias("entry_seq"))
    every = found.unionByName(stored.select("file_path", "md5", "modification_date", "entry_seq"))
    return every.groupBy("file_path").agg(F.max_by(F.struct("md5", "modification_date"), "entry_seq").alias("f")).select("file_path", "f.*")


def current_files(base: DataFrame, stored: DataFrame) -> DataFrame:
    """The files as they stand now, with their bytes; earlier versions are left where they are."""
    last = stored.groupBy("file_path").agg(F.max("entry_seq").alias("entry_seq"))
    renewed = stored.join(last, ["file_path", "entry_seq"], "left_semi").select(*FILE_COLUMNS)
    return base.select(*FILE_COLUMNS).join(last, "file_path", "left_anti").unionByName(renewed)


def current_registry(registry: DataFrame, stored: DataFrame) -> DataFrame:
    """The whole typed registry: the entries found at first, then one for every file that a refresh stored."""
    added = stored.select(
        "entry_seq", "file_path", F.col("md5").alias("hash"), F.to_date("modification_date").alias("download_date"),
        F.col("modification_date").alias("entry_ts"), F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason"))
    return registry.unionByName(added)


def published(links: DataFrame, successes: DataFrame) -> DataFrame:
    """The last downloaded content of every storage path: ``file_path, response_id, md5, size, fetched_at``.

    ``links`` are numbered links with their path.  A URL's latest successful request gives its
    content; where links share a path, the first link that has content decides.
    """
    content = F.struct("response_id", "md5", "size", "fetched_at")
    latest = successes.groupBy("url").agg(F.max_by(content, F.struct("first_fetched_at", "request_id")).alias("c"))
    wanted = links.where(~urls.is_missing_url(F.col("excel_url"))).select("file_path", "row_index", F.col("excel_url").alias("url"))
    return wanted.join(latest, "url").groupBy("file_path").agg(F.min_by("c", "row_index").alias("c")).select("file_path", "c.*")


def refresh(spark: SparkSession, links: DataFrame, successes: DataFrame, payloads: DataFrame, base: DataFrame, registry: DataFrame,
            stored: VersionedTable, run_ts: dt.datetime) -> DataFrame:
    """Store new and changed workbooks; returns one row per path with published content (``REFRESH_COLUMNS``).

    ``action`` is ``new``, ``unchanged``, ``kept`` (the stored file was modified after the
    download, so it is left alone) or ``replaced``.  ``payloads`` has the bytes by
    ``response_id``.  A second run, in this or a later session, finds nothing to store and
    writes nothing.  If another run commits in between, ``VersionConflict`` is raised and
    nothing is stored.
    """
    version = stored.version()
    before = stored.read(version)
    now = current_digests(base, before).select("file_path", F.col("md5").alias("old_md5"), "modification_date")
    action = (
        F.when(F.col("old_md5").isNull(), "new")
        .when(F.col("old_md5") == F.col("md5"), "unchanged")
        .when(F.col("modification_date") > F.col("fetched_at"), "kept")
        .otherwise("replaced")
    )
    decided = materialize(published(links, successes).join(now, "file_path", "left").withColumn("action", action).select(*REFRESH_COLUMNS))
    changed = decided.where(F.col("action").isin("new", "replaced"))
    if changed.isEmpty():
        return decided
    # Entries go on from the last one of the registry, in the order of their paths.
    last = current_registry(registry, before).agg(F.coalesce(F.max("entry_seq"), F.lit(0))).scalar()
    numbered = materialize(row_index(changed, [F.col("file_path")], "n").select("*", (last + F.col("n")).alias("entry_seq")))
    bytes_of = rows_of(payloads.select("response_id", "content"), "response_id", numbered).dropDuplicates(["file_path"])
    rows = bytes_of.select(
        "file_path", "content", F.col("size").alias("file_size"), F.lit(run_ts).cast("timestamp").alias("modification_date"),
        "md5", "response_id", "action", "old_md5", "entry_seq")
    stored.append(rows, computed_from=version)
    return decided
