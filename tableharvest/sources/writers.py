"""Writers of working and output tables.

Tables are replaced as a whole (``mode("overwrite")``) and read back with
their declared schema, so a result has all its columns even when empty and
later steps read the stored rows rather than recomputing them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def replace_table(spark: SparkSession, df: DataFrame, path: str, schema: T.StructType | None = None,
                  partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet, replacing earlier output, and read it back."""
    schema = schema or df.schema
    writer = df.select(*[f.name for f in schema.fields]).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def write_json_report(df: DataFrame, path: str) -> None:
    df.coalesce(1).write.mode("overwrite").json(path)
