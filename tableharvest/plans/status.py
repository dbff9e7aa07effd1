"""The persistent per-table status table, merged run by run from download logs.

Each merge is one commit of a versioned table, which later sessions continue, and
records the merged log names, so replaying a log is a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableharvest import schemas
from tableharvest.operators import logs as lg
from tableharvest.sources.versions import VersionedTable


def status_table(spark: SparkSession, root: str) -> VersionedTable:
    """The stored status table under ``root``, kept across sessions."""
    return VersionedTable(spark, root, lg.status_batch(lg.combine_logs(spark.createDataFrame([], schemas.RUN_LOGS))).schema)


def merge_log(spark: SparkSession, combined: DataFrame, root: str) -> DataFrame:
    """Merge one batch of combined log rows into the stored status table."""
    table = status_table(spark, root)
    version = table.version()
    return table.read(table.replace(lg.merge_status(table.read(version), lg.status_batch(combined)), version))


def merge_logs_in_order(spark: SparkSession, combined: DataFrame, root: str, per_log: bool = False) -> DataFrame:
    """Merge the logs in ``combined`` into the status table at ``root``.

    Each key keeps the row of its latest run and the union of the logs that
    touched it, so the merge is associative, commutative and idempotent:
    merging every log in one pass leaves exactly the table that merging them
    one by one in run order leaves, with one job instead of one per log.
    ``per_log=True`` merges them one at a time in run order, as a sequence of
    runs would; the loop then runs once per log, each merge distributed.
    """
    if not per_log:
        return lg.status_view(merge_log(spark, combined, root))
    runs = combined.groupBy("log_file").agg(F.min("run_ts").alias("t")).orderBy("t", "log_file").collect()
    state = None
    for run in runs:
        state = merge_log(spark, combined.where(F.col("log_file") == run["log_file"]), root)
    if state is None:
        state = status_table(spark, root).read()
    return lg.status_view(state)
