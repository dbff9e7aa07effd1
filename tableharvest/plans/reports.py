"""Named reports over a folder of harvest tables, each a function of ``(spark, data_dir)``.

``data_dir`` holds the Parquet tables ``crawl_responses``,
``workbook_responses``, ``run_logs``, ``stored_files``, ``hash_registry``
and ``repo_texts``.  Outputs that the jobs must store are written under the
session's shared checkpoint folder.  Defaults: base URL
``https://stats.example/yearbook/``, every year, filter mode ``all``, run
time ``RUN_TS``.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableharvest import schemas
from tableharvest.functions import urls
from tableharvest.operators import audit, figures, freshness
from tableharvest.operators import catalog as cat
from tableharvest.operators import corpus, crosswalk, history
from tableharvest.operators import fetch_stats as fs
from tableharvest.operators import graph
from tableharvest.operators import ingest as ing
from tableharvest.operators import links as lnk
from tableharvest.operators import logs as lg
from tableharvest.operators import pages as pg
from tableharvest.operators import payloads as pay
from tableharvest.operators import registry as reg
from tableharvest.operators.membership import rows_of
from tableharvest.plans import discover as disc
from tableharvest.plans import fetch as fetch_job
from tableharvest.plans import history as history_job
from tableharvest.plans import ingest as ingest_job
from tableharvest.plans import refresh as refresh_job
from tableharvest.session import fresh_path, materialize, work_path
from tableharvest.sources import download_log, tables, writers
from tableharvest.sources import files as file_io
from tableharvest.sources import registry_store as reg_io
from tableharvest.sources.versions import VersionedTable
from tableharvest.streaming import jobs

BASE_URL = urls.DEFAULT_BASE_URL
# Run time used by reports that take one: after the last recorded run.
RUN_TS = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return disc.parsed_crawl(spark, data_dir)


def _all_crawls(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.crawl_responses(spark, data_dir).unionByName(tables.read_table(spark, data_dir, "page_recrawls"))


def _catalog(spark: SparkSession, data_dir: str, parsed: DataFrame | None = None) -> DataFrame:
    parsed = parsed if parsed is not None else _parsed(spark, data_dir)
    return materialize(disc.catalog_from_pages(parsed, BASE_URL))


def _links(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    parsed = _parsed(spark, data_dir)
    catalog = _catalog(spark, data_dir, parsed)
    links = materialize(disc.resolve_workbook_links(spark, catalog, parsed, base_url=BASE_URL))
    return parsed, catalog, links


def _replace(spark: SparkSession, data_dir: str, name: str, rows: DataFrame, schema, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Store ``rows`` as the table ``name`` of this data folder in place of earlier output, and read them back."""
    folder = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]
    table = VersionedTable(spark, work_path(spark, f"tables/{folder}/{name}"), schema, partition_by)
    return table.read(table.replace(rows))


# Pages -------------------------------------------------------------------

def decode_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded pages, stored with their parse so later jobs read both."""
    return disc.stored_pages(spark, data_dir).select("url", "run_id", "response_id", "fetched_at", "html")


def page_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    return pg.page_anchors(_parsed(spark, data_dir))


def page_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return pg.page_titles(_parsed(spark, data_dir))


def table_captions(spark: SparkSession, data_dir: str) -> DataFrame:
    return pg.table_captions(_parsed(spark, data_dir))


def first_workbook_link(spark: SparkSession, data_dir: str) -> DataFrame:
    return pg.first_workbook_link(_parsed(spark, data_dir))


def extract_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell of the published tables, stored by year in place of earlier output."""
    cells = figures.extract_figures(disc.stored_pages(spark, data_dir))
    return _replace(spark, data_dir, "figures", cells, schemas.FIGURES, ("year",))


def figure_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures that changed between two successive crawls of their page, over all crawls."""
    return figures.figure_revisions(_all_crawls(spark, data_dir))


# Catalog -----------------------------------------------------------------

def table_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.table_catalog(_parsed(spark, data_dir), BASE_URL)


def enrich_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = _parsed(spark, data_dir)
    return cat.enrich_titles(cat.table_catalog(parsed, BASE_URL), pg.page_titles(parsed))


def discover_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The title-enriched catalog, stored by year in place of the one before."""
    catalog = disc.catalog_from_pages(_parsed(spark, data_dir), BASE_URL)
    return _replace(spark, data_dir, "catalog", catalog, schemas.CATALOG, ("year",))


def catalog_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.catalog_counts(_catalog(spark, data_dir))


def duplicate_catalog_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.duplicate_catalog_entries(_catalog(spark, data_dir))


def catalog_year_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.catalog_year_diff(_catalog(spark, data_dir))


def edition_crosswalk(spark: SparkSession, data_dir: str, least: float = 0.8) -> DataFrame:
    """Each table with its counterpart in the previous edition, found by title, also where it was renumbered."""
    return crosswalk.edition_crosswalk(table_catalog(spark, data_dir), least)


def squish_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.squish_titles(_catalog(spark, data_dir))


def filter_catalog(spark: SparkSession, data_dir: str, mode: str = "all", years=None,
                   tables_list=None, strict: bool = False) -> DataFrame:
    return cat.filter_catalog(_catalog(spark, data_dir), mode, years, tables_list, strict)


def url_from_table_number(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _catalog(spark, data_dir)
    return c.select(
        "menu_url", "link_pos", "year", "table_number",
        urls.url_from_table_number(F.col("year"), F.col("table_number"), BASE_URL).alias("direct_url"),
    )


def url_from_page_url(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _catalog(spark, data_dir)
    return c.select(
        "menu_url", "link_pos", "url",
        urls.url_from_page_url(F.col("year"), F.col("url"), BASE_URL).alias("page_url_guess"),
    )


# Links -------------------------------------------------------------------

def resolve_workbook_links(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = _parsed(spark, data_dir)
    catalog = _catalog(spark, data_dir, parsed)
    links = disc.resolve_workbook_links(spark, catalog, parsed, base_url=BASE_URL)
    return _replace(spark, data_dir, "links", links, schemas.LINKS)


def link_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return lnk.link_coverage(_links(spark, data_dir)[2])


def workbook_url_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return lnk.workbook_url_flags(_links(spark, data_dir)[2])


def artifact_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return lnk.artifact_paths(_links(spark, data_dir)[2])


def title_changes_across_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return lnk.title_changes_across_years(_links(spark, data_dir)[2])


def reachable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.reachable_pages(_parsed(spark, data_dir))


def crawl_coverage_by_year(spark: SparkSession, data_dir: str, min_size: int = 5000) -> DataFrame:
    parsed, catalog, links = _links(spark, data_dir)
    workbooks = tables.workbook_responses(spark, data_dir)
    years = catalog.select("year").distinct()
    menus = parsed.where(cat.is_menu_url(F.col("url"))).select(
        F.concat(F.lit("d"), F.regexp_extract("url", urls.MENU_URL_PATTERN, 1)).alias("year"), "url"
    ).groupBy("year").agg(F.count_distinct("url").alias("menus"))
    pages = parsed.select(F.col("url").alias("_p"), F.lit(True).alias("_has_page"))
    listed = catalog.join(pages, F.col("url") == F.col("_p"), "left").groupBy("year").agg(
        F.count(F.lit(1)).alias("listed"), F.count_if(F.col("_has_page").isNotNull()).alias("pages_retrieved")
    )
    requested = workbooks.groupBy("url").agg(
        F.max(F.when((F.col("status_code") == 200) & (F.octet_length("content") >= min_size), 1).otherwise(0))
        .alias("_ok")
    )
    resolved = links.where(F.col("excel_url").isNotNull()).join(
        requested, F.col("excel_url") == requested["url"], "left"
    ).groupBy("year").agg(
        F.count(F.lit(1)).alias("resolved"),
        F.count_if(F.col("_ok").isNotNull()).alias("requested"),
        F.count_if(F.col("_ok") == 1).alias("fetched_ok"),
    )
    out = years.join(menus, "year", "left").join(listed, "year", "left").join(resolved, "year", "left")
    return out.select(
        "year",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("menus", "listed", "pages_retrieved", "resolved", "requested", "fetched_ok")],
    )


def recrawl_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    _, catalog, links = _links(spark, data_dir)
    return fs.recrawl_candidates(
        catalog, links, tables.crawl_responses(spark, data_dir), tables.workbook_responses(spark, data_dir),
        RUN_TS,
    )


def fetch_urls(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Every attempt of fetching the queued URLs, answered by the recorded replies.

    With ``log_dir`` the response log is kept there, and a later call fetches only what it lacks.
    """
    network = fetch_job.recorded_network(tables.read_table(spark, data_dir, "transport_replies"), RUN_TS)
    log = fetch_job.fetch_log(spark, log_dir or fresh_path(spark, "fetch_log"))
    return fetch_job.fetch_queue(tables.read_table(spark, data_dir, "fetch_queue"), network, log)


# Workbook responses ------------------------------------------------------

def dedupe_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The de-duplicated response log, written as a table."""
    workbooks = tables.workbook_responses(spark, data_dir)
    full = pay.dedupe_full(workbooks)
    writers.replace_table(spark, full, fresh_path(spark, "workbook_responses_unique"))
    return pay.dedupe_responses(workbooks)


def payload_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay.payload_signatures(tables.workbook_responses(spark, data_dir))


def validate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay.validate_payloads(tables.workbook_responses(spark, data_dir))


def payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected bodies with their reason, stored in a quarantine table (never the tree)."""
    workbooks = tables.workbook_responses(spark, data_dir)
    # The bodies of rejected rows stay with them, so no other body leaves the scan.
    rejected = pay.dedupe_by_id(pay.rejected_bodies(workbooks, keep=("content",)))
    stored = writers.replace_table(spark, rejected, fresh_path(spark, "payload_quarantine"))
    return stored.drop("content")


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay.fetch_outcomes(tables.workbook_responses(spark, data_dir))


def content_type_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared content types of 200 responses against the container their bytes show."""
    return pay.content_type_mismatches(tables.workbook_responses(spark, data_dir))


def workbook_content_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each workbook URL served new content across its successful requests."""
    return pay.workbook_content_changes(pay.fetch_outcomes(tables.workbook_responses(spark, data_dir)))


def workbook_history(spark: SparkSession, data_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Every published version of each workbook, archived with its bytes.

    With ``archive_dir`` the archive is kept there, and a later call adds what is new.
    """
    workbooks = tables.workbook_responses(spark, data_dir)
    archive = history_job.history(spark, archive_dir or fresh_path(spark, "history"))
    return history_job.update(history.workbook_versions(pay.fetch_outcomes(workbooks)), workbooks, archive)


def retry_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    return fs.retry_effectiveness(pay.fetch_outcomes(tables.workbook_responses(spark, data_dir)))


def vanished_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbook URLs whose latest request was "not found" after an earlier success."""
    return fs.vanished_workbooks(pay.fetch_outcomes(tables.workbook_responses(spark, data_dir)))


def fetch_error_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return fs.fetch_error_profile(tables.crawl_responses(spark, data_dir), tables.workbook_responses(spark, data_dir))


def fetch_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return fs.fetch_latency_quantiles(tables.workbook_responses(spark, data_dir))


def payload_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return fs.payload_size_quantiles(tables.workbook_responses(spark, data_dir))


def distinct_urls_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return fs.distinct_urls_approx(tables.workbook_responses(spark, data_dir))


def slowest_fetches_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    return fs.slowest_fetches_topk(tables.workbook_responses(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return fs.late_arrivals(tables.crawl_responses(spark, data_dir), tables.workbook_responses(spark, data_dir))


def hot_url_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return fs.hot_url_share(tables.workbook_responses(spark, data_dir))


def request_spacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host and run, the gaps between successive workbook requests (politeness audit)."""
    return fs.request_spacing(tables.workbook_responses(spark, data_dir))


def validate_response_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule violations of both logs, with the violating rows stored in a quarantine table."""
    crawl = tables.crawl_responses(spark, data_dir)
    workbooks = tables.workbook_responses(spark, data_dir)
    found = materialize(fs.validate_response_logs(crawl, workbooks))
    ids = found.select("source", "response_id").distinct()
    bad_pages = rows_of(crawl, "response_id", ids.where(F.col("source") == "page").select("response_id"))
    bad_books = rows_of(workbooks, "response_id", ids.where(F.col("source") == "workbook").select("response_id"))
    bad_pages.write.mode("overwrite").parquet(fresh_path(spark, "quarantine/crawl_responses"))
    bad_books.write.mode("overwrite").parquet(fresh_path(spark, "quarantine/workbook_responses"))
    return found


def server_changed_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downloaded workbooks against the headers that the server has sent since."""
    return freshness.server_changed_workbooks(
        pay.successes(tables.workbook_responses(spark, data_dir)), tables.read_table(spark, data_dir, "workbook_headers"))


# Stored files and the registry -------------------------------------------

def _registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.read_registry(tables.hash_registry(spark, data_dir))


def content_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay.content_hashes(tables.stored_files(spark, data_dir))


def workbook_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay.workbook_properties(tables.stored_files(spark, data_dir))


def sheet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay.sheet_counts(tables.stored_files(spark, data_dir))


def scan_stored_files(spark: SparkSession, tree: str) -> DataFrame:
    """Every file of a stored tree (see ``files.write_tree``) with size, times, format, validity, digest and metadata."""
    return pay.tree_inventory(file_io.scan_files(spark, f"{tree}/files"), file_io.read_manifest(spark, tree))


def duplicate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay.duplicate_payloads(tables.stored_files(spark, data_dir))


def read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed registry; invalid entries are also stored in a quarantine table."""
    typed = materialize(_registry(spark, data_dir))
    typed.where(~F.col("valid")).write.mode("overwrite").parquet(fresh_path(spark, "quarantine/hash_registry"))
    return typed


def latest_registry(spark: SparkSession, data_dir: str, by: str = "seq") -> DataFrame:
    return reg.latest_registry(_registry(spark, data_dir), by).drop("download_date")


def check_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.check_registry(tables.stored_files(spark, data_dir), _registry(spark, data_dir))


def changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.changed_files(tables.stored_files(spark, data_dir), _registry(spark, data_dir))


def backfill_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.backfill_registry(tables.stored_files(spark, data_dir), _registry(spark, data_dir), RUN_TS)


def append_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the backfill entries to a stored copy of the registry, twice.

    The second append is a rerun with the same entries and adds nothing.
    """
    registry = _registry(spark, data_dir)
    target = fresh_path(spark, "registry")
    registry.select(*[f.name for f in schemas.REGISTRY.fields]).write.parquet(target)
    entries = materialize(reg.backfill_registry(tables.stored_files(spark, data_dir), registry, RUN_TS))
    for _ in range(2):
        reg_io.append_entries(spark, entries, target)
    return spark.read.schema(schemas.REGISTRY).parquet(target)


def orphan_registry_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.orphan_registry_entries(_registry(spark, data_dir), tables.stored_files(spark, data_dir))


def file_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.file_version_history(_registry(spark, data_dir))


def registry_ts_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.registry_ts_disagreement(_registry(spark, data_dir))


# Download logs -----------------------------------------------------------

def _combined(spark: SparkSession, data_dir: str) -> DataFrame:
    return lg.combine_logs(tables.run_logs(spark, data_dir))


def combine_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _combined(spark, data_dir)


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return lg.status_counts(_combined(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return lg.run_summary(_combined(spark, data_dir))


def consecutive_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return lg.consecutive_failures(_combined(spark, data_dir))


def stale_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return lg.stale_tables(_combined(spark, data_dir))


def error_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return lg.error_message_counts(_combined(spark, data_dir))


def run_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return lg.run_duration_stats(_combined(spark, data_dir))


def verify_stored_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    return lg.verify_stored_checksums(tables.stored_files(spark, data_dir), _combined(spark, data_dir))


# Ingest ------------------------------------------------------------------

def number_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    links = _links(spark, data_dir)[2]
    return ing.number_rows(links).select("menu_url", "link_pos", "menu_seq", "row_index")


def plan_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    links = _links(spark, data_dir)[2]
    plan = ingest_job.plan_links(links, tables.stored_files(spark, data_dir))
    return plan.select("row_index", "file_path", "excel_url", "action")


def path_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path ownership over the recorded fetches, before any file is stored."""
    links = _links(spark, data_dir)[2]
    workbooks = tables.workbook_responses(spark, data_dir)
    nothing_stored = spark.createDataFrame([], schemas.STORED_FILES)
    plan = ingest_job.plan_links(links, nothing_stored)
    owned = ing.path_owners(ing.link_outcomes(plan, pay.fetch_outcomes(workbooks)))
    return ing.path_owner_report(owned)


def _ingest(spark: SparkSession, data_dir: str, state_root: str | None = None, run_ts: dt.datetime = RUN_TS) -> tuple[DataFrame, str]:
    links = _links(spark, data_dir)[2]
    root = state_root or fresh_path(spark, "ingest")
    rows = ingest_job.ingest(
        spark, links, tables.workbook_responses(spark, data_dir), tables.stored_files(spark, data_dir),
        _registry(spark, data_dir), root, run_ts,
    )
    return rows, root


def ingest_workbooks(spark: SparkSession, data_dir: str, state_dir: str | None = None, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """One log row per link.

    With ``state_dir`` files, registry and logs are kept there, and a run at a later
    ``run_ts`` goes on from them.

    ``attempt_count`` counts the attempts made for a link's URL, also where another link
    owns the path and the payload is not stored again.
    """
    return _ingest(spark, data_dir, state_dir, run_ts)[0]


def write_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    _, root = _ingest(spark, data_dir)
    manifest = spark.read.schema(file_io.EXPORT_SCHEMA).parquet(f"{root}/manifest")
    return manifest.where("written").select("file_path", "size", "md5")


def write_download_log(spark: SparkSession, data_dir: str) -> DataFrame:
    _, root = _ingest(spark, data_dir)
    path = f"{root}/logs/{download_log.log_file_name(RUN_TS)}"
    log = download_log.read_download_log(spark, path, schemas.DOWNLOAD_LOG)
    return log.select("row_index", "processing_status", "file_path", "checksum")


def harvest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl to catalog, links, stored workbooks, log and registry in one run; returns the log rows."""
    from tableharvest.plans import harvest

    return harvest.harvest(spark, data_dir, fresh_path(spark, "harvest"), RUN_TS)


def replay_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    from tableharvest.plans import harvest

    return harvest.replay_runs(spark, data_dir, fresh_path(spark, "replay"))


def refresh_workbooks(spark: SparkSession, data_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Store workbooks whose published content is new or changed; one row per path with content.

    With ``archive_dir`` the archive is kept there, and a later call goes on from it.
    """
    links = _links(spark, data_dir)[2]
    workbooks = tables.workbook_responses(spark, data_dir)
    return refresh_job.refresh(
        spark, ingest_job.numbered_links(links), pay.successes(workbooks), workbooks, tables.stored_files(spark, data_dir),
        _registry(spark, data_dir), refresh_job.archive(spark, archive_dir or fresh_path(spark, "archive")), RUN_TS)


def archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every known workbook stands in catalog, logs, file tree and registry."""
    return audit.archive_audit(lnk.artifact_paths(_links(spark, data_dir)[2]), _combined(spark, data_dir),
                               tables.stored_files(spark, data_dir), _registry(spark, data_dir))


# Repository audits -------------------------------------------------------

def corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.corpus_lines(tables.repo_texts(spark, data_dir))


def rule_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.rule_findings(tables.repo_texts(spark, data_dir))


def findings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scan summary; summary and findings are also written as a JSON report."""
    docs = tables.repo_texts(spark, data_dir)
    findings = materialize(corpus.rule_findings(docs))
    summary = materialize(corpus.findings_summary(docs, findings))
    report = fresh_path(spark, "scan_report")
    writers.write_json_report(summary, f"{report}/summary")
    findings.orderBy("path", "line_no", "category").write.mode("overwrite").json(f"{report}/findings")
    return summary


def markdown_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.markdown_links(tables.repo_texts(spark, data_dir))


def heading_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.heading_anchors(tables.repo_texts(spark, data_dir))


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.broken_links(tables.repo_texts(spark, data_dir))


def function_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.function_docs(tables.repo_texts(spark, data_dir))


def table_status_upsert(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge every log into the status table, then replay the last log (a no-op by design).

    With ``state_dir`` the table is kept there, and a later run merges into it.
    """
    from tableharvest.plans import status

    combined = materialize(_combined(spark, data_dir))
    root = state_dir or fresh_path(spark, "table_status")
    status.merge_logs_in_order(spark, combined, root)
    last = combined.groupBy("log_file").agg(F.max("run_ts").alias("t")).orderBy(F.col("t").desc()).limit(1)
    replayed = status.merge_log(spark, combined.join(last.select("log_file"), "log_file"), root)
    return lg.status_view(replayed)


def page_link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl runs in which a table page's workbook link or caption changed, over all crawls."""
    return pg.page_link_changes(_all_crawls(spark, data_dir))


# Streams -----------------------------------------------------------------
# Each reads a log table as a stream, some files per batch, and returns what the
# stream has made of all rows that are there.

FILES_PER_BATCH = 8
MOST_BATCHES = 2


def _stream(job, spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    # Every batch opens all partitions of the state and reports on each to the driver,
    # so a table of more files is read in larger batches, not in more of them.
    files = len(tables.read_table(spark, data_dir, table).inputFiles())
    per_batch = max(FILES_PER_BATCH, -(-files // MOST_BATCHES))
    # A stream takes a folder or a pattern; the pattern also fits a table of one file.
    return job(spark, tables.table_path(data_dir, table) + "*", fresh_path(spark, f"stream/{job.__name__}"), max_files=per_batch)


def stream_fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream(jobs.fetch_outcomes, spark, data_dir, "workbook_responses")


def stream_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream(jobs.status_counts, spark, data_dir, "workbook_responses")


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream(jobs.page_ingest, spark, data_dir, "crawl_responses")


def stream_registry_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream(jobs.registry_latest, spark, data_dir, "hash_registry")


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream(jobs.quarantine, spark, data_dir, "workbook_responses")
