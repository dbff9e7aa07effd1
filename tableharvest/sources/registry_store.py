"""The stored registry: an append-only Parquet table of typed entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableharvest import schemas
from tableharvest.operators import registry as reg
from tableharvest.session import materialize


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.REGISTRY).parquet(path)


def append_entries(spark: SparkSession, entries: DataFrame, path: str) -> DataFrame:
    """Append the entries not already stored (same path, hash and time); return what was added.

    The new rows are computed and checkpointed before the append, so the job
    never reads the files it is writing.
    """
    current = read_stored(spark, path)
    fresh = materialize(reg.number_new_entries(current, reg.new_entries_only(entries, current)))
    fresh.write.mode("append").parquet(path)
    return fresh


REGISTRY_CSV_COLUMNS = ["file_path", "hash", "download_date", "entry_time"]


def write_registry_csv(registry: DataFrame, path: str) -> None:
    """Export the registry as the four-column text history, in append order.

    The rows are range-partitioned by ``entry_seq``, so the part files, taken
    in name order, hold the entries in append order; ``read_registry_csv``
    numbers them back in that order.  No single task holds the whole history.
    """
    text = registry.orderBy("entry_seq").select(
        "file_path", "hash",
        F.date_format("download_date", "yyyy-MM-dd").alias("download_date"),
        F.date_format("entry_ts", "yyyy-MM-dd HH:mm:ss").alias("entry_time"),
    )
    text.write.mode("error").option("header", True).option("nullValue", "NA").option("escape", '"').option(
        "ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
