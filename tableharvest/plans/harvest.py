"""End-to-end harvest and the replay of recorded runs.

``harvest``: crawl → parsed pages → catalog (stored) → links (stored) →
ingest (files, registry, log) in one run.

``replay_runs``: the recorded workbook fetches of each run, in run order,
ingested against one evolving state (file tree and registry), so a later run
skips what an earlier one stored.  The result is the run summary read back
from the download logs the replay wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableharvest.functions import urls
from tableharvest.operators import logs as lg
from tableharvest.operators import payloads as pay
from tableharvest.operators import registry as reg
from tableharvest.plans import discover as disc
from tableharvest.plans import ingest as ingest_job
from tableharvest.session import materialize
from tableharvest.sources import files as file_io
from tableharvest.sources import tables


def discover_and_resolve(spark: SparkSession, data_dir: str, root: str,
                         base_url: str = urls.DEFAULT_BASE_URL, **filters) -> DataFrame:
    parsed = disc.parsed_crawl(spark, data_dir)
    catalog = disc.discover_catalog_from_parsed(spark, parsed, f"{root}/catalog", base_url)
    return disc.resolve_workbook_links(spark, catalog, parsed, f"{root}/links", base_url, **filters)


def harvest(spark: SparkSession, data_dir: str, root: str, run_ts: dt.datetime,
            base_url: str = urls.DEFAULT_BASE_URL, **filters) -> DataFrame:
    links = discover_and_resolve(spark, data_dir, root, base_url, **filters)
    registry = reg.read_registry(tables.hash_registry(spark, data_dir))
    return ingest_job.ingest(
        spark, links, tables.workbook_responses(spark, data_dir), tables.stored_files(spark, data_dir),
        registry, f"{root}/state", run_ts,
    )


def replay_runs(spark: SparkSession, data_dir: str, root: str,
                base_url: str = urls.DEFAULT_BASE_URL) -> DataFrame:
    # Every run plans the same links: number them and compute their paths once.
    links = materialize(ingest_job.numbered_links(discover_and_resolve(spark, data_dir, root, base_url)))
    workbooks = tables.workbook_responses(spark, data_dir)
    registry = reg.read_registry(tables.hash_registry(spark, data_dir))
    stored = tables.stored_files(spark, data_dir)
    # The response log is read twice in all, not once per run: every attempt
    # is classified into a narrow table, and the bodies of successful
    # attempts (the only bytes a run may store) are kept apart.
    attempts = materialize(pay.classified_attempts(workbooks))
    successes = attempts.where(F.col("kind") == "success").select("response_id").distinct()
    payloads = materialize(workbooks.select("response_id", "content").join(successes, "response_id", "left_semi"))
    # One row per run: the list of runs is small and drives the loop.
    runs = (
        attempts.where(F.col("run_id").isNotNull()).groupBy("run_id")
        .agg(F.max("fetched_at").alias("run_ts")).orderBy("run_id").collect()
    )
    for run in runs:
        ingest_job.ingest(
            spark, links, None, stored, registry, f"{root}/state", run["run_ts"].replace(microsecond=0),
            attempts=attempts.where(F.col("run_id") == run["run_id"]), payloads=payloads, numbered=True,
        )
    log_dir = f"{root}/state/logs"
    if not runs or not file_io.path_exists(log_dir):
        return spark.createDataFrame(
            [], "log_file string, total bigint, success_count bigint, failed_count bigint, "
                "skipped_count bigint, total_mb double, mean_duration double"
        )
    logs = lg.read_download_logs(spark, [f"{log_dir}/*.csv"])
    return lg.run_summary(lg.combine_logs(logs))
