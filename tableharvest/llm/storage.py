"""Working tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tableharvest.session import fresh_path
from tableharvest.sources.writers import replace_table


#: Shuffle files go when they are read; Python gets rows in batches of a few megabytes, as both sides hold whole ones.
#: Files have row groups of a few megabytes, since a task holds a whole one when it writes and again when it reads,
#: and are compressed more than by default, as they stay until the end.
SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true", "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
            "parquet.block.size": str(8 << 20), "spark.sql.parquet.compression.codec": "zstd"}


def stored(rows: DataFrame) -> DataFrame:
    """The rows written once, as a table: rows by the million take a fraction of a checkpoint's space there.

    The shuffle files that they took go as soon as they are written, and not only
    when the driver next collects garbage.
    """
    spark = rows.sparkSession
    before = {name: spark.conf.get(name, None) for name in SETTINGS}
    for name, value in SETTINGS.items():
        spark.conf.set(name, value)
    try:
        return replace_table(spark, rows, fresh_path(spark, "corpus/rows"))
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
