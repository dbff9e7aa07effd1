"""The fetch job: a queue of URLs in, a response log of every attempt out.

The job asks a *network* for the attempts of the URLs that its log does not have yet.
A network is a function from targets (``kind, url, host``) to attempts (``FETCH_LOG``):
``live_network`` requests the URLs, ``recorded_network`` answers from stored replies on
a clock of its own, for tests, estimates of a crawl's length and replays.  Finished URLs
are in the log, so a later run of the same queue requests only the rest.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableharvest import schemas
from tableharvest.functions import payloads as pl
from tableharvest.functions import urls
from tableharvest.functions.ordering import running_total
from tableharvest.sources import fetch
from tableharvest.sources.versions import VersionedTable

Network = Callable[[DataFrame], DataFrame]

MAX_ATTEMPTS = 5
SPACING_S = 3
NO_REPLY = "No recorded reply"


def fetch_log(spark, root: str) -> VersionedTable:
    """The response log under ``root``, kept across sessions."""
    return VersionedTable(spark, root, schemas.FETCH_LOG)


def targets_of(queue: DataFrame) -> DataFrame:
    """Each distinct ``kind, url`` of the queue with its ``host``; null and empty URLs are left out.

    A kind other than ``workbook`` is fetched as a page.
    """
    kind = F.when(F.col("kind") == "workbook", F.lit("workbook")).otherwise(F.lit("page"))
    found = queue.where(~urls.is_missing_url(F.col("url"))).select(kind.alias("kind"), "url").distinct()
    return found.withColumn("host", urls.host(F.col("url")))


def last_attempts(replies: DataFrame, max_attempts: int) -> DataFrame:
    """Per URL, the attempt that ends a fetch of each kind, and the seconds of each attempt.

    Only flags and times leave the scan, never the bodies.
    """
    ok = F.col("status_code") == 200
    valid = pl.validation_reason(F.col("body"), urls.url_extension(F.col("url"))).isNull()
    narrow = replies.where(F.col("attempt").between(1, max_attempts)).select(
        "url", "attempt", "elapsed_s",
        (ok & (F.coalesce(F.octet_length("body"), F.lit(0)) > 0)).alias("page"),
        ((ok & valid) | (F.col("status_code") == 404)).alias("workbook"))
    seconds = [F.max(F.when(F.col("attempt") == n, F.col("elapsed_s"))) for n in range(1, max_attempts + 1)]
    return narrow.groupBy("url").agg(
        F.array(*seconds).alias("seconds"),
        *(F.min(F.when(F.col(kind), F.col("attempt"))).alias(kind) for kind in ("page", "workbook")))


def recorded_network(replies: DataFrame, start: dt.datetime, max_attempts: int = MAX_ATTEMPTS, spacing_s: float = SPACING_S) -> Network:
    """A network that answers attempt n of a URL with its recorded reply n (``url, attempt, status_code, body, error, elapsed_s``).

    The clock of each host starts at ``start``.  Each request begins ``spacing_s`` after the
    one before it, or when that one has ended, whichever is later.  An attempt without a
    reply fails at once.  Copies of a reply count once.
    """

    def attempts(targets: DataFrame) -> DataFrame:
        ends = last_attempts(replies, max_attempts)
        last = F.coalesce(F.when(F.col("kind") == "page", F.col("page")).otherwise(F.col("workbook")), F.lit(max_attempts))
        made = targets.join(ends, "url", "left").select(
            "kind", "url", "host", "seconds", F.explode(F.sequence(F.lit(1), last)).alias("attempt"))
        took = F.coalesce(F.get("seconds", F.col("attempt") - 1), F.lit(0.0))
        # In whole microseconds, rounded up, so that no request begins before the last one ended.
        lasting = F.ceil(F.greatest(took, F.lit(float(spacing_s))) * 1_000_000)
        timed = running_total(made.select("kind", "url", "host", "attempt", lasting.alias("lasting")), "host",
                              ["url", "kind", "attempt"], "lasting", "after")
        begun = F.timestamp_micros(F.unix_micros(F.lit(start).cast("timestamp")) + F.col("after"))
        asked = timed.select("kind", "url", "attempt", "host", begun.alias("fetched_at"))
        answers = replies.select("url", "attempt", "status_code", "body", "error", "elapsed_s", F.lit(True).alias("replied"))
        # Copies are dropped after the join, which already brings the rows of a reply together.
        answered = asked.join(answers, ["url", "attempt"], "left").dropDuplicates(["kind", "url", "attempt"])
        return answered.withColumn("error", F.when(F.col("replied"), F.col("error")).otherwise(F.lit(NO_REPLY))).withColumn(
            "elapsed_s", F.coalesce("elapsed_s", F.lit(0.0))).select(*schemas.FETCH_LOG.names)

    return attempts


def live_network(journal: str, transport: fetch.Transport = fetch.urllib_transport, sleep: Callable[[float], None] = time.sleep,
                 spacing_s: float = SPACING_S) -> Network:
    """A network that requests the URLs, one task to a host, and keeps finished ones in ``journal`` at once.

    A host is served one request at a time, so a busy host takes its task long; its rows
    are handed on as they come and never held together.
    """
    policies = {kind: dataclasses.replace(policy, spacing_s=spacing_s)
                for kind, policy in (("page", fetch.PAGE_POLICY), ("workbook", fetch.WORKBOOK_POLICY))}

    def attempts(targets: DataFrame) -> DataFrame:
        made = fetch.fetch_attempts(targets, policies, transport, sleep=sleep, journal=journal)
        return made.withColumn("host", urls.host(F.col("url"))).select(*schemas.FETCH_LOG.names)

    return attempts


def fetch_queue(queue: DataFrame, network: Network, log: VersionedTable) -> DataFrame:
    """Fetch every URL of ``queue`` (``kind, url``) that ``log`` does not have; returns the whole log.

    One row per attempt: ``kind, url, attempt, host, status_code, body, error, elapsed_s,
    fetched_at``.  A page's attempts end with a non-empty 200, a workbook's with a valid
    workbook or a 404.  An empty queue adds nothing.
    """
    finished = log.read().select("kind", "url").distinct()
    log.append(network(targets_of(queue).join(finished, ["kind", "url"], "left_anti")))
    return log.read()
