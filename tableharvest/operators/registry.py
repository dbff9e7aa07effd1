"""The hash registry: typing, latest entries, comparison with stored files, appends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableharvest import schemas
from tableharvest.functions import payloads as pl
from tableharvest.functions import text
from tableharvest.functions.ordering import consecutive_pair_counts, row_index

HASH_PATTERN = r"^[0-9A-Fa-f]{32}$"


def read_registry(raw: DataFrame) -> DataFrame:
    """Type the text registry; mark malformed entries ``valid = false`` with a reason.

    A hash must be 32 hex characters (kept lower-cased); times are
    ``yyyy-MM-dd`` and ``yyyy-MM-dd HH:mm:ss`` read as UTC.
    """
    good_hash = F.coalesce(F.col("hash").rlike(HASH_PATTERN), F.lit(False))
    date = F.try_to_date(F.col("download_date"), "yyyy-MM-dd")
    ts = text.parse_utc(F.col("entry_time"), "yyyy-MM-dd HH:mm:ss")
    typed = raw.select(
        "entry_seq",
        text.trim_ws(F.col("file_path")).alias("file_path"),
        F.when(good_hash, F.lower(F.col("hash"))).alias("hash"),
        date.alias("download_date"),
        ts.alias("entry_ts"),
        good_hash.alias("_good_hash"),
    )
    reason = F.when(~F.col("_good_hash"), F.lit("bad_hash")).when(
        F.col("download_date").isNull() | F.col("entry_ts").isNull(), F.lit("bad_time")
    )
    return typed.withColumn("reason", reason).select(
        "entry_seq", "file_path", "hash", "download_date", "entry_ts",
        F.col("reason").isNull().alias("valid"), "reason",
    )


def read_registry_csv(spark: SparkSession, path: str) -> DataFrame:
    """The registry as the text file a harvest keeps: four columns, ``NA`` for missing.

    Entries are numbered in file order; a missing file raises.
    """
    text_schema = "file_path string, hash string, download_date string, entry_time string"
    raw = (
        spark.read.schema(text_schema)
        .option("header", True).option("nullValue", "NA").option("escape", '"')
        .csv(path)
    )
    numbered = row_index(
        raw.withColumn("_file", F.input_file_name()).withColumn("_order", F.monotonically_increasing_id()),
        [F.col("_file"), F.col("_order")], "entry_seq",
    )
    return numbered.select("entry_seq", "file_path", "hash", "download_date", "entry_time")


def valid_entries(registry: DataFrame) -> DataFrame:
    return registry.where(F.col("valid"))


def latest_registry(registry: DataFrame, by: str = "seq") -> DataFrame:
    """Latest valid entry per path: greatest ``entry_seq``, or greatest time (then lowest seq)."""
    if by not in ("seq", "time"):
        raise ValueError("by must be 'seq' or 'time'")
    order = (
        F.col("entry_seq") if by == "seq"
        else F.struct(F.col("entry_ts"), -F.col("entry_seq"))
    )
    entry = F.struct("entry_seq", "hash", "entry_ts", "download_date")
    grouped = valid_entries(registry).groupBy("file_path").agg(
        F.max_by(entry, order).alias("e"), F.count(F.lit(1)).alias("entries")
    )
    return grouped.select(
        "file_path", "e.entry_seq", "e.hash", "e.entry_ts", "entries", "e.download_date"
    )


def check_registry(files: DataFrame, registry: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every stored file against its latest entry; flags are never null.

    ``keep`` names further columns of ``files`` to carry along.
    """
    latest = latest_registry(registry, "seq").select(
        F.col("file_path").alias("_rpath"), F.col("hash").alias("registered_hash"),
        F.col("download_date").alias("last_download"),
    )
    hashed = files.select("file_path", pl.md5_hex(F.col("content")).alias("md5"), *keep)
    joined = hashed.join(latest, F.col("file_path") == F.col("_rpath"), "left")
    return joined.select(
        "file_path",
        "md5",
        F.col("_rpath").isNotNull().alias("exists"),
        F.coalesce(F.col("registered_hash") == F.col("md5"), F.lit(False)).alias("hash_match"),
        "registered_hash",
        "last_download",
        *keep,
    )


def changed_files(files: DataFrame, registry: DataFrame) -> DataFrame:
    """Stored files whose digest differs from their latest entry, and whether an older entry had it."""
    checked = check_registry(files, registry, keep=("file_size", "modification_date")).where(
        F.col("exists") & ~F.col("hash_match")
    )
    known = valid_entries(registry).select(
        F.col("file_path").alias("_kpath"), F.col("hash").alias("_khash")
    ).distinct()
    out = checked.join(
        known, (F.col("file_path") == F.col("_kpath")) & (F.col("md5") == F.col("_khash")), "left"
    )
    return out.select(
        "file_path", "md5", "registered_hash", "last_download", "file_size", "modification_date",
        F.col("_kpath").isNotNull().alias("matched_earlier"),
    )


def backfill_registry(files: DataFrame, registry: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """New entries for stored files whose path has no valid entry."""
    registered = valid_entries(registry).select("file_path").distinct()
    # Hashed in the scan, so that the join moves digests and not contents.
    hashed = files.select("file_path", pl.md5_hex(F.col("content")).alias("hash"))
    fresh = hashed.join(registered, "file_path", "left_anti")
    return fresh.select(
        "file_path",
        "hash",
        F.to_date(F.lit(run_ts)).alias("download_date"),
        F.lit(run_ts).cast("timestamp").alias("entry_ts"),
    )


def number_new_entries(registry: DataFrame, entries: DataFrame) -> DataFrame:
    """``entries`` as registry rows numbered after the old maximum, by ``file_path``, ``hash``.

    Null hashes are dropped and repeats kept.
    """
    # The old maximum is a scalar subquery: computed once, attached without a join.
    start = registry.agg(F.coalesce(F.max("entry_seq"), F.lit(0))).scalar()
    new = row_index(
        entries.where(F.col("hash").isNotNull()).select("file_path", "hash", "download_date", "entry_ts"),
        [F.col("file_path"), F.col("hash")], "_n",
    )
    return new.select(
        (start + F.col("_n")).alias("entry_seq"), "file_path", "hash", "download_date", "entry_ts",
    )


def append_registry(registry: DataFrame, entries: DataFrame) -> DataFrame:
    """The whole registry after appending ``entries``: old rows unchanged, then the new ones."""
    old = registry.select(*[f.name for f in schemas.REGISTRY.fields])
    return old.unionByName(number_new_entries(registry, entries))


def new_entries_only(entries: DataFrame, registry: DataFrame) -> DataFrame:
    """Entries not yet in the registry with the same path, hash and time (rerun safety)."""
    have = registry.select("file_path", "hash", "entry_ts").distinct()
    return entries.join(have, ["file_path", "hash", "entry_ts"], "left_anti")


def orphan_registry_entries(registry: DataFrame, files: DataFrame) -> DataFrame:
    stored = files.select(text.trim_ws(F.col("file_path")).alias("file_path")).distinct()
    grouped = registry.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("entries"),
        F.max_by(F.struct("entry_seq", "hash"), F.col("entry_seq")).alias("e"),
    )
    return grouped.join(stored, "file_path", "left_anti").select(
        "file_path", "entries", F.col("e.entry_seq").alias("last_seq"), F.col("e.hash").alias("last_hash")
    )


def file_version_history(registry: DataFrame) -> DataFrame:
    """Per path: entries, distinct hashes, hash changes and time reversals between consecutive entries.

    One path may hold a large share of the registry (a file registered on
    every run), so consecutive entries are compared in two levels by
    ``entry_seq`` blocks rather than in one window over the whole path; the
    per-path totals come from the same aggregate.
    """
    v = valid_entries(registry).select("file_path", "entry_seq", "hash", "entry_ts")
    counted = consecutive_pair_counts(v, ["file_path"], "entry_seq", ["hash", "entry_ts"], {
        "changes": lambda prev, cur: cur["hash"] != prev["hash"],
        "out_of_order": lambda prev, cur: cur["entry_ts"] < prev["entry_ts"],
    }, extra=(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("hash").alias("versions"),
        F.min_by("entry_ts", "entry_seq").alias("first_ts"),
        F.max_by("entry_ts", "entry_seq").alias("last_ts"),
    ))
    return counted.select("file_path", "entries", "versions", "changes", "first_ts", "last_ts", "out_of_order")


def registry_ts_disagreement(registry: DataFrame) -> DataFrame:
    entry = F.struct("entry_seq", "hash")
    both = valid_entries(registry).groupBy("file_path").agg(
        F.max_by(entry, F.col("entry_seq")).alias("s"),
        F.max_by(entry, F.struct(F.col("entry_ts"), -F.col("entry_seq"))).alias("t"),
    )
    return both.where(F.col("s.entry_seq") != F.col("t.entry_seq")).select(
        "file_path",
        F.col("s.entry_seq").alias("seq_entry"), F.col("s.hash").alias("seq_hash"),
        F.col("t.entry_seq").alias("time_entry"), F.col("t.hash").alias("time_hash"),
        (F.col("s.hash") == F.col("t.hash")).alias("same_hash"),
    )
