"""An archive of every published workbook version, from which the collection of any past time can be read.

It has two versioned tables: the versions of each URL, and the bytes of each distinct
content, stored once whatever its URLs.  A later run adds what is new.  Requests recorded
late may also change earlier versions; these are added again under the number of the run,
and the last entry of a version counts.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableharvest import schemas
from tableharvest.functions import payloads as pl
from tableharvest.operators.history import VERSION_COLUMNS
from tableharvest.operators.membership import rows_of
from tableharvest.session import materialize
from tableharvest.sources.versions import VersionedTable


class History(NamedTuple):
    """The two tables of an archive."""

    versions: VersionedTable
    contents: VersionedTable


def history(spark: SparkSession, root: str) -> History:
    """The archive under ``root``, kept across sessions."""
    return History(VersionedTable(spark, f"{root}/versions", schemas.WORKBOOK_VERSIONS),
                   VersionedTable(spark, f"{root}/contents", schemas.WORKBOOK_CONTENTS))


def current_versions(entries: DataFrame) -> DataFrame:
    """The versions as the last runs left them."""
    last = F.max_by(F.struct(*VERSION_COLUMNS[2:], "withdrawn"), "run")
    return entries.groupBy("url", "version").agg(last.alias("v")).where(~F.col("v.withdrawn")).select(
        "url", "version", *(f"v.{c}" for c in VERSION_COLUMNS[2:]))


def update(found: DataFrame, payloads: DataFrame, archive: History) -> DataFrame:
    """Bring the archive up to the versions ``found`` and return these.

    ``payloads`` has the bytes by ``response_id``; only those of new contents leave the scan.
    Contents are stored before the versions that name them, so a run that stops half-way
    leaves no version without its bytes.  If another run commits in between,
    ``VersionConflict`` is raised.
    """
    found = materialize(found)
    held, at = archive.contents.version(), archive.versions.version()
    new = materialize(found.join(archive.contents.read(held).select("md5"), "md5", "left_anti").groupBy("md5").agg(
        F.min("response_id").alias("response_id")))
    if not new.isEmpty():
        bodies = rows_of(payloads.select("response_id", "content"), "response_id", new).dropDuplicates(["response_id"])
        archive.contents.append(bodies.select(pl.md5_hex(F.col("content")).alias("md5"), "content"), computed_from=held)
    known = materialize(current_versions(archive.versions.read(at)))
    key = ["url", "version"]
    gone = known.select(key).subtract(found.select(key)).withColumn("withdrawn", F.lit(True))
    entries = materialize(found.subtract(known).withColumn("withdrawn", F.lit(False)).unionByName(
        gone, allowMissingColumns=True).withColumn("run", F.lit(at + 1).cast("bigint")))
    if not entries.isEmpty():
        archive.versions.append(entries, computed_from=at)
    return found


def collection_at(archive: History, when: dt.datetime) -> DataFrame:
    """The whole collection as it stood at ``when``: ``url, version, md5, size, content``."""
    valid = (F.col("valid_from") <= F.lit(when)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(when)))
    return current_versions(archive.versions.read()).where(valid).join(archive.contents.read(), "md5").select(
        "url", "version", "md5", "size", "content")
