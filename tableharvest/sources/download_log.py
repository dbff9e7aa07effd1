"""Download logs as delimited text: one CSV file per run, named by the run time."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tableharvest.sources.files import filesystem_of

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "NA",
    "quote": '"',
    "escape": '"',
    "timestampFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def log_file_name(run_ts: dt.datetime) -> str:
    return f"download_log_{run_ts.strftime('%Y%m%d_%H%M%S')}.csv"


def write_download_log(log: DataFrame, log_dir: str, run_ts: dt.datetime) -> str:
    """Write ``log`` ordered by ``row_index`` to ``{log_dir}/download_log_{T}.csv``.

    One task sorts and writes the rows, because the log is a single file by
    design (one row per table of the run).  Spark writes into a staging folder next to the target, and the
    one part file is then moved into place, on local or remote storage alike.
    An existing log of the same run is never appended to.
    """
    from pyarrow import fs as pafs

    name = log_file_name(run_ts)
    filesystem, target_dir = filesystem_of(log_dir)
    final = f"{target_dir.rstrip('/')}/{name}"
    if filesystem.get_file_info(final).type != pafs.FileType.NotFound:
        raise FileExistsError(final)
    staging_name = f"_staging-{uuid.uuid4().hex}"
    writer = log.orderBy("row_index").coalesce(1).write.mode("error")
    for key, value in CSV_OPTIONS.items():
        writer = writer.option(key, value)
    writer.csv(f"{log_dir.rstrip('/')}/{staging_name}")
    staging = f"{target_dir.rstrip('/')}/{staging_name}"
    parts = [
        info.path for info in filesystem.get_file_info(pafs.FileSelector(staging))
        if info.base_name.startswith("part-") and info.base_name.endswith(".csv")
    ]
    if len(parts) != 1:
        raise RuntimeError(f"expected one CSV part in {staging}, found {len(parts)}")
    filesystem.move(parts[0], final)
    # The staging folder was made by this call; only it is removed.
    filesystem.delete_dir(staging)
    return final


def read_download_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    reader = spark.read.schema(schema).option("multiLine", "true")
    for key, value in CSV_OPTIONS.items():
        reader = reader.option(key, value)
    return reader.csv(path)
