"""Stream jobs equal their batch queries whatever the order in which the rows arrive."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from tableharvest.plans import reports
from tableharvest.session import fresh_path
from tableharvest.sources import tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def replay(spark, df, slices):
    """Write the rows as ``slices`` files that arrive one by one, each with rows of all times."""
    feed = fresh_path(spark, "feed")
    for i in range(slices):
        part = df.where(F.pmod(F.xxhash64(*df.columns[:3]), F.lit(slices)) == i)
        part.coalesce(1).write.mode("append").parquet(feed)
    return feed


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


HOURLY_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, fetched_at) AS window_start,
       CASE WHEN status_code IS NULL THEN 'transport_error'
            ELSE CAST(floor(status_code / 100) AS INTEGER) || 'xx' END AS status_class,
       count(*) AS attempts
FROM (SELECT DISTINCT response_id, fetched_at, status_code FROM workbook_responses)
GROUP BY ALL
"""


def test_more_files_make_no_more_than_the_most_batches(spark, tmp_path):
    path = tmp_path / "hash_registry.parquet"
    table = spark.range(100).selectExpr(
        "id AS entry_seq", "'a.xls' AS file_path", "'0' AS hash", "'' AS download_date", "'' AS entry_time")
    table.repartitionByRange(100, "entry_seq").write.parquet(str(path))
    files = len(list(path.glob("*.parquet")))
    assert files > reports.MOST_BATCHES * reports.FILES_PER_BATCH
    out = []

    def job(spark, source, out_root, max_files):
        out.append(max_files)

    reports._stream(job, spark, str(tmp_path), "hash_registry")
    assert -(-files // out[0]) <= reports.MOST_BATCHES
