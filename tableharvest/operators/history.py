"""The published versions of each workbook over time, from the outcomes of its requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableharvest.functions.ordering import running_total, with_previous
from tableharvest.session import materialize

VERSION_COLUMNS = ["url", "version", "valid_from", "valid_to", "md5", "size", "response_id", "successes"]
ORDER = ["first_fetched_at", "request_id"]


def workbook_versions(outcomes: DataFrame) -> DataFrame:
    """One row per version of a workbook URL (``VERSION_COLUMNS``), from ``fetch_outcomes``.

    A version is a longest run of successive successes with the same content.  "Not found"
    ends it, so content that returns after that, or after other content, is a new version.
    Failed requests say nothing about the content and are passed over.  A version is valid
    until the URL's next request that showed something else, or still (null).

    Requests are ordered in blocks, so a URL with most of them is spread over many tasks.
    """
    seen = outcomes.where(F.col("outcome") != "failed").select("url", *ORDER, "md5", "size", "response_id")
    paired = with_previous(seen, ["url"], ORDER, F.to_date("first_fetched_at"), ["md5"], "prev")
    changed = F.col("prev").isNull() | ~F.col("prev.md5").eqNullSafe(F.col("md5"))
    placed = running_total(paired.withColumn("opens", changed.cast("int")), "url", ORDER, "opens", "before")
    runs = materialize(placed.groupBy("url", (F.col("before") + F.col("opens")).alias("run")).agg(
        F.min("first_fetched_at").alias("valid_from"), F.first("md5").alias("md5"), F.first("size").alias("size"),
        F.min_by("response_id", F.struct(*ORDER)).alias("response_id"), F.count(F.lit(1)).alias("successes")))
    after = runs.select(F.col("url").alias("_url"), (F.col("run") - 1).alias("_run"), F.col("valid_from").alias("valid_to"))
    dated = runs.join(after, F.col("url").eqNullSafe(F.col("_url")) & (F.col("run") == F.col("_run")), "left")
    versions = dated.where(F.col("md5").isNotNull()).withColumn("one", F.lit(1))
    return running_total(versions, "url", ["run"], "one", "earlier").withColumn(
        "version", (F.col("earlier") + 1).cast("int")).select(*VERSION_COLUMNS)
