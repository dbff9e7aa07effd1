"""Download logs: union of logs of different widths and the reports over them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableharvest import schemas
from tableharvest.functions import payloads as pl
from tableharvest.functions import text
from tableharvest.functions.ordering import dense_rank_desc, top_k

LOG_NAME_PATTERN = r"download_log_(\d{8}_\d{6})\.csv"
COMBINED_COLUMNS = [
    "log_file", "run_ts", "row_index", "year", "table_number", "excel_url", "file_path",
    "table_title", "processing_status", "error_message", "download_timestamp",
    "download_duration", "checksum", "file_size", "number_of_sheets",
]


def combine_batches(*dfs: DataFrame) -> DataFrame:
    """Union by column name, filling columns a batch lacks with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def run_time(log_file) -> F.Column:
    """Run time encoded in ``download_log_yyyyMMdd_HHmmss.csv`` (UTC)."""
    stamp = F.regexp_extract(log_file, LOG_NAME_PATTERN, 1)
    return text.parse_utc(F.nullif(stamp, F.lit("")), "yyyyMMdd_HHmmss")


def read_download_logs(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read download-log CSV files, each with its own header, then union them by name.

    Logs written before the metadata columns existed have fewer columns;
    those columns come out null.
    """
    types = {f.name: f.dataType for f in schemas.DOWNLOAD_LOG.fields}
    parts = []
    for path in paths:
        header = spark.read.option("header", True).csv(path).columns
        schema = ", ".join(f"`{c}` {types[c].simpleString() if c in types else 'string'}" for c in header)
        df = (
            spark.read.schema(schema).option("header", True).option("nullValue", "NA")
            .option("multiLine", True).option("escape", '"')
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")
            .csv(path)
            .withColumn("log_file", F.regexp_extract(F.input_file_name(), r"([^/]*)$", 1))
        )
        parts.append(df)
    return combine_batches(*parts)


def combine_logs(logs: DataFrame) -> DataFrame:
    """One typed row per ``(log_file, row_index)`` across all logs."""
    for c in schemas.RUN_LOGS.fieldNames():
        if c not in logs.columns:
            logs = logs.withColumn(c, F.lit(None).cast(schemas.RUN_LOGS[c].dataType))
    unique = logs.dropDuplicates(["log_file", "row_index"])
    return unique.select(
        "log_file",
        run_time(F.col("log_file")).alias("run_ts"),
        "row_index", "year", "table_number", "excel_url",
        F.regexp_replace("file_path", r"^downloads/", "").alias("file_path"),
        "table_title",
        F.lower(F.trim(F.col("processing_status"))).alias("processing_status"),
        "error_message", "download_timestamp", "download_duration", "checksum", "file_size",
        "number_of_sheets",
    )


def status_counts(combined: DataFrame) -> DataFrame:
    """Rows per (log, status), plus rows with a null log totalling each status."""
    return combined.groupingSets(
        [["log_file", "processing_status"], ["processing_status"]], "log_file", "processing_status"
    ).agg(F.count(F.lit(1)).alias("rows"))


def run_summary(combined: DataFrame) -> DataFrame:
    status = F.col("processing_status")
    success_bytes = F.sum(F.when(status == "success", F.col("file_size")))
    return combined.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(status == "success").alias("success_count"),
        F.count_if(status == "failed").alias("failed_count"),
        F.count_if(status == "skipped").alias("skipped_count"),
        F.bround(F.coalesce(success_bytes, F.lit(0)) / F.lit(1048576.0), 2).alias("total_mb"),
        F.avg("download_duration").alias("mean_duration"),
    )


def one_row_per_run(combined: DataFrame) -> DataFrame:
    """Per (year, file_path) and log the row with the greatest row_index."""
    return combined.groupBy("year", "file_path", "log_file").agg(
        F.max_by(F.struct("run_ts", "row_index", "processing_status", "error_message"),
                 F.col("row_index")).alias("r")
    ).select("year", "file_path", "log_file", "r.*")


def consecutive_failures(combined: DataFrame) -> DataFrame:
    """Longest streak of consecutive failed runs per table (gaps and islands)."""
    runs = one_row_per_run(combined)
    key = ["year", "file_path"]
    w = Window.partitionBy(*key).orderBy("run_ts", "log_file")
    failed = F.col("processing_status") == "failed"
    marked = runs.withColumn("_i", F.row_number().over(w)).withColumn(
        "_f", F.row_number().over(Window.partitionBy(*key, "processing_status").orderBy("run_ts", "log_file"))
    )
    streaks = marked.where(failed).groupBy(*key, (F.col("_i") - F.col("_f")).alias("_g")).agg(
        F.count(F.lit(1)).alias("len"), F.min("run_ts").alias("start"), F.max("run_ts").alias("end")
    )
    best = streaks.groupBy(*key).agg(
        F.max_by(F.struct("len", "start", "end"),
                 F.struct(F.col("len"), -F.unix_micros("start"))).alias("b")
    )
    latest = runs.groupBy(*key).agg(
        F.max_by(F.col("processing_status"), F.struct("run_ts", "log_file")).alias("_last")
    )
    return best.join(latest, key).select(
        *key,
        F.col("b.len").cast("int").alias("longest_streak"),
        F.col("b.start").alias("streak_start"),
        F.col("b.end").alias("streak_end"),
        (F.col("_last") == "failed").alias("currently_failing"),
    )


def stale_tables(combined: DataFrame) -> DataFrame:
    grouped = combined.groupBy("year", "file_path").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("processing_status") == "success").alias("_ok"),
        F.min("download_timestamp").alias("first_ts"),
        F.max("download_timestamp").alias("last_ts"),
        F.max_by("error_message", F.struct("run_ts", "row_index")).alias("last_error"),
    )
    return grouped.where(F.col("_ok") == 0).drop("_ok")


def error_message_counts(combined: DataFrame) -> DataFrame:
    msgs = combined.where(F.col("error_message").isNotNull()).withColumn(
        "error_message", text.trim_ws(F.col("error_message"))
    )
    grouped = msgs.groupBy("error_message").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("year", "file_path").alias("distinct_tables"),
        F.count_if(F.col("processing_status") == "failed").alias("failed_rows"),
    )
    return dense_rank_desc(grouped, "rows", "rank").select(
        "error_message", "rows", "distinct_tables", "failed_rows", "rank"
    )


def run_duration_stats(combined: DataFrame, k: int = 3) -> DataFrame:
    totals = combined.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("download_duration").alias("total_duration"),
        F.max("download_duration").alias("max_duration"),
    )
    order = [F.col("download_duration").desc_nulls_last(), F.col("file_path").asc(), F.col("row_index")]
    best = top_k(combined.select("log_file", "file_path", "download_duration", "row_index"),
                 ["log_file"], order, k, "_r", salt_by=["row_index"])
    slowest = best.groupBy("log_file").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_r", "file_path"))),
                    lambda x: x["file_path"]).alias("slowest")
    )
    return totals.join(slowest, "log_file", "left").select(
        "log_file", "rows", "total_duration", "max_duration",
        F.coalesce(F.col("slowest"), F.array().cast("array<string>")).alias("slowest"),
    )


def verify_stored_checksums(files: DataFrame, combined: DataFrame) -> DataFrame:
    logged = combined.where(
        (F.col("processing_status") == "success") & F.col("checksum").isNotNull()
    ).groupBy("file_path").agg(
        F.max_by(F.struct("checksum", "file_size"),
                 F.struct("download_timestamp", "log_file", "row_index")).alias("l")
    )
    hashed = files.select("file_path", "file_size", pl.md5_hex(F.col("content")).alias("actual_md5"))
    joined = hashed.join(logged, "file_path")
    return joined.select(
        "file_path",
        F.col("l.checksum").alias("logged_checksum"),
        "actual_md5",
        (F.lower(F.col("l.checksum")) == F.col("actual_md5")).alias("matches"),
        F.col("l.file_size").alias("logged_size"),
        (F.col("l.file_size") == F.col("file_size")).alias("size_matches"),
    )


STATUS_KEY = ["year", "file_path"]


def status_batch(combined: DataFrame) -> DataFrame:
    """One status row per key from a batch of log rows, in the form the status table keeps."""
    success = F.col("processing_status") == "success"
    return combined.groupBy(*STATUS_KEY).agg(
        F.max_by(F.struct("table_number", "processing_status", "error_message"),
                 F.struct("run_ts", "row_index")).alias("last"),
        F.max(F.struct("run_ts", "row_index")).alias("last_order"),
        F.max_by(F.struct("download_timestamp", "checksum"),
                 F.when(success, F.struct("download_timestamp", "run_ts", "row_index"))).alias("ok"),
        F.max(F.when(success, F.struct("download_timestamp", "run_ts", "row_index"))).alias("ok_order"),
        F.array_sort(F.collect_set("log_file")).alias("logs"),
    )


def merge_status(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch into the status table: newer rows win, log sets are unioned.

    The merge is idempotent (merging a log twice changes nothing) and does
    not depend on the order of batches.
    """
    s, b = state.alias("s"), batch.alias("b")
    joined = s.join(b, STATUS_KEY, "full_outer")

    def newer(value: str, order: str) -> F.Column:
        take_b = F.col(f"s.{order}").isNull() | (F.col(f"b.{order}") > F.col(f"s.{order}"))
        return F.when(F.col(f"b.{order}").isNotNull() & take_b, F.col(f"b.{value}")).otherwise(F.col(f"s.{value}"))

    return joined.select(
        *STATUS_KEY,
        newer("last", "last_order").alias("last"),
        newer("last_order", "last_order").alias("last_order"),
        newer("ok", "ok_order").alias("ok"),
        newer("ok_order", "ok_order").alias("ok_order"),
        F.array_sort(F.array_union(F.coalesce(F.col("s.logs"), F.array().cast("array<string>")),
                                   F.coalesce(F.col("b.logs"), F.array().cast("array<string>")))).alias("logs"),
    )


def status_view(state: DataFrame) -> DataFrame:
    return state.select(
        *STATUS_KEY,
        F.col("last.table_number").alias("table_number"),
        F.col("last.processing_status").alias("last_status"),
        F.col("last.error_message").alias("last_error"),
        F.col("ok.download_timestamp").alias("last_success_ts"),
        F.col("ok.checksum").alias("last_checksum"),
        F.size("logs").cast("bigint").alias("runs"),
    )
