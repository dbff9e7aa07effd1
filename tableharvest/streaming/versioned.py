"""A small table that each batch of a stream writes in full, as a version of its own.

A batch that is replayed after a failure rewrites the same version from the
same input; readers take the newest complete one.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tableharvest.sources import files as file_io

_VERSION = re.compile(r"^v(\d{12})$")


def versions(root: str) -> list[int]:
    """Complete versions (those with a success marker), oldest first."""
    out = []
    for name in file_io.list_names(root):
        m = _VERSION.match(name)
        if m and file_io.path_exists(f"{root}/{name}/_SUCCESS"):
            out.append(int(m.group(1)))
    return sorted(out)


def version_path(root: str, n: int) -> str:
    return f"{root}/v{n:012d}"


def read_latest(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    done = versions(root)
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(root, done[-1]))


def write_version(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(version_path(root, batch_id))
