"""Workbook payloads: response de-duplication, signatures, validation, outcomes, metadata.

Bytes are reduced to narrow columns (size, signature flags, digests) in the
same stage that reads them, so shuffles move digests rather than payloads.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableharvest import schemas
from tableharvest.functions import payloads as pl
from tableharvest.functions import urls
from tableharvest.functions.workbook import workbook_metadata
from tableharvest.operators.membership import without_copies

DEFAULT_MAX_RETRIES = 5
REASON_NOT_FOUND = "File not found (404 Not Found)"


def dedupe_by_id(df: DataFrame, key: str = "response_id") -> DataFrame:
    """One row per ``key``; rows sharing it are copies, so any one is kept."""
    return df.dropDuplicates([key])


def dedupe_responses(responses: DataFrame) -> DataFrame:
    """The response log without repeats, with the number of dropped copies per id."""
    cols = ["request_id", "url", "attempt", "status_code", "fetched_at"]
    return responses.groupBy("response_id").agg(
        *[F.first(c).alias(c) for c in cols],
        (F.count(F.lit(1)) - 1).cast("int").alias("duplicates_removed"),
    ).select("response_id", *cols, "duplicates_removed")


def dedupe_full(responses: DataFrame) -> DataFrame:
    """The response log with one full row per response id; the bodies of other rows are not shuffled."""
    return without_copies(responses, "response_id")


def payload_signatures(responses: DataFrame) -> DataFrame:
    narrow = responses.select(
        "response_id",
        pl.detected_format(F.col("content")).alias("detected_format"),
        pl.signature_hex(F.col("content")).alias("signature_hex"),
        pl.payload_size(F.col("content")).alias("size"),
    )
    return dedupe_by_id(narrow)


def with_validation(responses: DataFrame, min_size: int = pl.DEFAULT_MIN_SIZE) -> DataFrame:
    """Add ``ext``, ``reason`` and ``is_valid`` (meaningful for status-200 rows)."""
    ext = urls.url_extension(F.col("url"))
    return (
        responses.withColumn("ext", ext)
        .withColumn("reason", pl.validation_reason(F.col("content"), F.col("ext"), min_size))
        .withColumn("is_valid", F.col("reason").isNull())
    )


def validate_payloads(responses: DataFrame, min_size: int = pl.DEFAULT_MIN_SIZE) -> DataFrame:
    ok200 = responses.where(F.col("status_code") == 200)
    narrow = with_validation(ok200, min_size).select("response_id", "url", "ext", "is_valid", "reason")
    return dedupe_by_id(narrow)


def payload_quarantine(responses: DataFrame, min_size: int = pl.DEFAULT_MIN_SIZE) -> DataFrame:
    """Rejected 200 bodies with their reason, each response id once; valid bodies are absent."""
    return dedupe_by_id(rejected_bodies(responses, min_size))


def rejected_bodies(responses: DataFrame, min_size: int = pl.DEFAULT_MIN_SIZE, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every rejected 200 row with its reason, size, format and digest (copies kept).

    ``keep`` names further columns of ``responses`` to carry along.
    """
    ok200 = responses.where(F.col("status_code") == 200)
    return with_validation(ok200, min_size).where(~F.col("is_valid")).select(
        "response_id", "request_id", "url", "attempt", "fetched_at",
        F.coalesce(pl.payload_size(F.col("content")), F.lit(0)).cast("bigint").alias("size"),
        pl.detected_format(F.col("content")).alias("detected_format"),
        "reason",
        pl.sha256_hex(F.col("content")).alias("sha256"),
        *keep,
    )


def classified_attempts(responses: DataFrame, min_size: int = pl.DEFAULT_MIN_SIZE) -> DataFrame:
    """Each attempt as ``not_found``, ``success`` or ``retry`` with its cause, bytes dropped."""
    v = with_validation(responses, min_size)
    status = F.col("status_code")
    success = F.coalesce((status == 200) & F.col("is_valid"), F.lit(False))
    kind = F.when(status == 404, F.lit("not_found")).when(success, F.lit("success")).otherwise(
        F.lit("retry")
    )
    cause = (
        F.when(status.isNull(), F.col("error"))
        .when(status == 404, F.lit(REASON_NOT_FOUND))
        .when(status == 200, F.col("reason"))
        .otherwise(F.concat(F.lit("HTTP "), status.cast("string")))
    )
    return v.select(
        "response_id", "request_id", "run_id", "url", "attempt", "fetched_at",
        kind.alias("kind"),
        F.when(~success, cause).alias("cause"),
        F.when(success, pl.payload_size(F.col("content"))).alias("size"),
        F.when(success, pl.md5_hex(F.col("content"))).alias("md5"),
    )


def fetch_outcomes(responses: DataFrame, max_retries: int = DEFAULT_MAX_RETRIES,
                   min_size: int = pl.DEFAULT_MIN_SIZE) -> DataFrame:
    """One outcome per request: the first 404 or valid 200 among counted attempts decides."""
    return outcomes_from_attempts(classified_attempts(responses, min_size), max_retries)


def outcome_aggregates(max_retries: int = DEFAULT_MAX_RETRIES) -> list:
    """The per-request aggregates an outcome is decided from (over attempts without copies).

    They are plain mergeable aggregates, so the same list serves a batch
    ``groupBy`` and a streaming aggregation kept in the state store.
    """
    counted = f"attempt BETWEEN 1 AND {int(max_retries)}"
    order = "named_struct('a', attempt, 'r', response_id)"
    decider = f"named_struct('attempt', attempt, 'kind', kind, 'response_id', response_id, 'size', size, 'md5', md5)"
    return [
        F.first("url").alias("url"),
        F.first("run_id").alias("run_id"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.expr(f"min_by({decider}, {order}) FILTER (WHERE {counted} AND kind <> 'retry')").alias("d"),
        F.expr(f"max_by(cause, {order}) FILTER (WHERE {counted})").alias("last_cause"),
        F.expr(f"count(*) FILTER (WHERE {counted})").alias("counted"),
    ]


def finish_outcomes(grouped: DataFrame, *keep: str) -> DataFrame:
    """Outcome columns from the ``outcome_aggregates`` of each request, and those of its columns named in ``keep``."""
    decided = F.col("d").isNotNull()
    outcome = F.when(F.col("d.kind") == "success", F.lit("success")).when(
        F.col("d.kind") == "not_found", F.lit("not_found")
    ).otherwise(F.lit("failed"))
    is_success = F.col("d.kind") == "success"
    return grouped.select(
        "request_id",
        "url",
        "run_id",
        outcome.alias("outcome"),
        F.when(decided, F.col("d.attempt")).otherwise(F.col("counted")).cast("int").alias("attempts_used"),
        F.when(is_success, F.lit(None).cast("string"))
        .when(decided, F.lit(REASON_NOT_FOUND))
        .otherwise(F.col("last_cause")).alias("reason"),
        F.when(is_success, F.col("d.response_id")).alias("response_id"),
        F.when(is_success, F.col("d.size")).alias("size"),
        F.when(is_success, F.col("d.md5")).alias("md5"),
        "first_fetched_at",
        *keep,
    )


def outcomes_from_attempts(a: DataFrame, max_retries: int = DEFAULT_MAX_RETRIES) -> DataFrame:
    """Outcomes from classified attempts (see ``classified_attempts``).

    Copies of a row share their request id, so one shuffle on ``request_id``
    serves both steps: dropping copies (grouping by request and response id
    needs no further exchange) and reducing each request's attempts.
    Requests hold a handful of attempts, so no group is large even when one
    URL is requested constantly.
    """
    return finish_outcomes(_unique_attempts(a).groupBy("request_id").agg(*outcome_aggregates(max_retries)))


def _unique_attempts(a: DataFrame) -> DataFrame:
    return a.repartition("request_id").dropDuplicates(["request_id", "response_id"])


def successes(responses: DataFrame, max_retries: int = DEFAULT_MAX_RETRIES, min_size: int = pl.DEFAULT_MIN_SIZE) -> DataFrame:
    """The successful rows of ``fetch_outcomes`` with ``fetched_at``, the time of the attempt that succeeded."""
    attempts = _unique_attempts(classified_attempts(responses, min_size))
    when = F.min(F.when((F.col("kind") == "success") & F.col("attempt").between(1, max_retries),
                        F.struct("attempt", "response_id", "fetched_at")))["fetched_at"]
    grouped = attempts.groupBy("request_id").agg(*outcome_aggregates(max_retries), when.alias("fetched_at"))
    return finish_outcomes(grouped, "fetched_at").where(F.col("outcome") == "success")


def content_hashes(files: DataFrame) -> DataFrame:
    return files.select(
        "file_path",
        pl.payload_size(F.col("content")).alias("size"),
        pl.md5_hex(F.col("content")).alias("md5"),
        pl.sha256_hex(F.col("content")).alias("sha256"),
    )


@F.pandas_udf(schemas.WORKBOOK_METADATA)
def _metadata_udf(path: pd.Series, content: pd.Series) -> pd.DataFrame:
    rows = [workbook_metadata(p, c) for p, c in zip(path, content)]
    return pd.DataFrame(rows, columns=[f.name for f in schemas.WORKBOOK_METADATA.fields])


def workbook_metadata_col(path, content):
    """Struct of core properties and sheet count; only ``.xlsx`` paths are opened."""
    return F.when(F.lower(path).endswith(".xlsx"), _metadata_udf(path, content))


def workbook_properties(files: DataFrame) -> DataFrame:
    m = workbook_metadata_col(F.col("file_path"), F.col("content"))
    return files.select("file_path", m.alias("m")).select(
        "file_path", "m.creator", "m.last_modified_by", "m.created", "m.modified", "m.title"
    )


def sheet_counts(files: DataFrame) -> DataFrame:
    m = workbook_metadata_col(F.col("file_path"), F.col("content"))
    return files.select("file_path", m["number_of_sheets"].alias("number_of_sheets"))


def inventory(files: DataFrame, min_size: int = pl.DEFAULT_MIN_SIZE) -> DataFrame:
    """Size, times, format, validity, digest and metadata of every stored file."""
    ext = urls.url_extension(F.col("file_path"))
    m = workbook_metadata_col(F.col("file_path"), F.col("content"))
    reason = pl.validation_reason(F.col("content"), ext, min_size)
    return files.select(
        "file_path",
        F.regexp_extract("file_path", r"^([^/]*)", 1).alias("year"),
        "file_size",
        F.col("modification_date").alias("creation_date"),
        "modification_date",
        pl.detected_format(F.col("content")).alias("detected_format"),
        reason.isNull().alias("is_valid"),
        reason.alias("reason"),
        pl.md5_hex(F.col("content")).alias("md5"),
        m["creator"].alias("author"),
        m["last_modified_by"].alias("last_modified_by"),
        m["created"].alias("doc_created"),
        m["modified"].alias("doc_modified"),
        m["number_of_sheets"].alias("number_of_sheets"),
    )


def tree_inventory(scanned: DataFrame, manifest: DataFrame) -> DataFrame:
    """The inventory of a scanned file tree, with exact times and empty files from its manifest.

    The files are described where they are read; only the descriptions meet the manifest.
    """
    empty = manifest.where("file_size = 0").select("file_path", F.lit(b"").alias("content"), "file_size", "modification_date")
    described = inventory(scanned.where("file_size > 0").unionByName(empty))
    times = manifest.select("file_path", F.col("modification_date").alias("exact"))
    found = described.join(times, "file_path", "left")
    exact = F.coalesce("exact", "modification_date")
    return found.withColumns({"modification_date": exact, "creation_date": exact}).select(described.columns)


def duplicate_payloads(files: DataFrame) -> DataFrame:
    """Digests shared by two or more stored paths."""
    hashed = files.select("file_path", pl.md5_hex(F.col("content")).alias("md5"),
                          pl.payload_size(F.col("content")).alias("size"))
    grouped = hashed.groupBy("md5").agg(
        F.count(F.lit(1)).alias("paths"),
        F.max("size").alias("file_size"),
        F.array_sort(F.collect_list("file_path")).alias("file_paths"),
    )
    return grouped.where(F.col("paths") >= 2)


# Declared content types of workbook responses and the container each implies.
DECLARED_FORMATS = {
    "application/vnd.ms-excel": "xls",
    "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet": "xlsx",
    "text/html": "unknown",
}


def content_type_mismatches(responses: DataFrame) -> DataFrame:
    """Status-200 bodies per host, declared type and detected container, with whether they agree.

    The declared type is lower-cased without parameters (``; charset=…``).
    ``consistent`` is null when the declared type names no container (such
    as ``application/octet-stream``), so a generic type is not called wrong.
    Each response id counts once.
    """
    declared = F.lower(F.trim(F.substring_index(F.col("content_type"), ";", 1)))
    implied = F.lit(None).cast("string")
    for mime, fmt in DECLARED_FORMATS.items():
        implied = F.when(declared == mime, F.lit(fmt)).otherwise(implied)
    narrow = responses.where(F.col("status_code") == 200).select(
        "response_id",
        urls.host(F.col("url")).alias("host"),
        declared.alias("content_type"),
        pl.detected_format(F.col("content")).alias("detected_format"),
        implied.alias("_implied"),
    )
    return dedupe_by_id(narrow).groupBy("host", "content_type", "detected_format").agg(
        F.count(F.lit(1)).alias("responses"),
        F.first("_implied", ignorenulls=True).alias("_implied"),
    ).select(
        "host", "content_type", "detected_format", "responses",
        F.when(F.col("_implied").isNotNull(), F.col("_implied") == F.col("detected_format")).alias("consistent"),
    )


def workbook_content_changes(outcomes: DataFrame) -> DataFrame:
    """Per workbook URL: successful requests, distinct contents and how often the content changed.

    Successes are taken in time order (first fetch time, then request id);
    ``changes`` counts successes whose MD5 differs from the previous
    success's.  One URL may be requested constantly, so the ordered pass runs
    in two levels: changes inside each (url, UTC day), then a window over each
    URL's days (at most one row per calendar day) adds a change wherever a
    day starts with other content than the previous active day ended with.
    """
    ok = outcomes.where(F.col("outcome") == "success").select(
        "url", "request_id", "first_fetched_at", "md5", F.to_date("first_fetched_at").alias("day")
    )
    order = F.struct("first_fetched_at", "request_id")
    within = Window.partitionBy("url", "day").orderBy("first_fetched_at", "request_id")
    marked = ok.withColumn("_prev", F.lag("md5").over(within))
    days = marked.groupBy("url", "day").agg(
        F.count(F.lit(1)).alias("successes"),
        F.count_if(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("md5"))).alias("changes"),
        F.min_by("md5", order).alias("first_md5"),
        F.max_by("md5", order).alias("last_md5"),
        F.min("first_fetched_at").alias("first_ok"),
        F.max_by("first_fetched_at", order).alias("last_ok"),
    )
    by_day = Window.partitionBy("url").orderBy("day")
    linked = days.withColumn(
        "_boundary", F.coalesce(F.lag("last_md5").over(by_day) != F.col("first_md5"), F.lit(False)).cast("int")
    )
    per_url = linked.groupBy("url").agg(
        F.sum("successes").cast("bigint").alias("successes"),
        (F.sum("changes") + F.sum("_boundary")).cast("bigint").alias("changes"),
        F.min("first_ok").alias("first_success"),
        F.max_by(F.struct("last_ok", "last_md5"), "day").alias("_last"),
    )
    versions = ok.groupBy("url").agg(F.count_distinct("md5").alias("versions"))
    return per_url.join(versions, "url").select(
        "url", "successes", "versions", "changes", "first_success",
        F.col("_last.last_ok").alias("last_success"), F.col("_last.last_md5").alias("last_md5"),
    )
