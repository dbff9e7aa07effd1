"""Where every workbook ever known stands, across catalog, logs, file tree and hash registry."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableharvest.functions import payloads as pl

SOURCES = ["listed", "logged", "stored", "registered"]


def archive_audit(listed: DataFrame, logs: DataFrame, stored: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per ``file_path`` of any source, with what each knows of it and the resulting ``state``.

    ``listed`` has the storage path of every catalog entry, ``logs`` the combined download
    logs, ``stored`` the file tree and ``registry`` the typed registry.  A path is

    - ``lost`` if it is not stored although it is registered or was once downloaded,
    - ``missing`` if it is not stored otherwise,
    - ``unregistered``, ``altered`` (the bytes are not those last registered) or
      ``unlisted`` if it is stored but something is amiss, the first that applies,
    - ``sound`` otherwise.

    Every source becomes rows of one shape, and one aggregate brings them together: a
    single shuffle of narrow rows, whichever sources a path is in.  Rows without a path
    are left out.
    """
    registered = registry.where("valid").select("file_path", F.struct("entry_seq", "hash").alias("entry"))
    logged = logs.select("file_path", F.when(F.col("processing_status") == "success", F.col("download_timestamp")).alias("last_success"))
    hashed = stored.select("file_path", pl.md5_hex(F.col("content")).alias("md5"))
    parts = [part.withColumn(name, F.lit(True)) for name, part in
             zip(SOURCES, (listed.select("file_path"), logged, hashed, registered), strict=True)]
    known = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).where(F.col("file_path").isNotNull())
    paths = known.groupBy("file_path").agg(
        *(F.coalesce(F.bool_or(name), F.lit(False)).alias(name) for name in SOURCES),
        F.max("last_success").alias("last_success"), F.max("md5").alias("md5"), F.max("entry")["hash"].alias("registered_hash"))
    state = (
        F.when(~F.col("stored") & (F.col("registered") | F.col("last_success").isNotNull()), "lost")
        .when(~F.col("stored"), "missing")
        .when(~F.col("registered"), "unregistered")
        .when(F.col("md5") != F.col("registered_hash"), "altered")
        .when(~F.col("listed"), "unlisted")
        .otherwise("sound")
    )
    return paths.withColumn("state", state)
