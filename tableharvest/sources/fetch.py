"""Fetching: menu seeds per year and a polite bulk fetch of a URL table.

``fetch_urls`` turns a table of URLs into response-log rows, one per HTTP
attempt, shaped like ``crawl_responses`` (pages) or ``workbook_responses``
(workbooks), so every other job reads a live crawl and a recorded one alike.

Politeness is per host: rows are repartitioned by host (optionally spread over
``per_host_tasks`` salted tasks), and inside a task requests to one host are
spaced and retried with capped exponential backoff.  A failing host slows its
own task only.

With a ``journal`` folder, every URL's attempts are stored as soon as they end.  A task
that is repeated, and a later run with the same journal, read them there instead of
requesting the URL again.  Without one the result must be written once
(``fetch_to_log``) before anything else reads it.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import hashlib
import io
import random
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableharvest import schemas
from tableharvest.functions import urls
from tableharvest.sources import files

# (url, timeout seconds, user agent) -> (status code, body, content type); raises on transport errors.
Transport = Callable[[str, float, str], tuple]

OLE_PREFIX = bytes.fromhex("D0CF11E0")
ZIP_PREFIX = b"PK"


@dataclasses.dataclass(frozen=True)
class FetchPolicy:
    """Retry, backoff and spacing options of one kind of fetch."""

    kind: str = "workbook"  # "workbook" (validated payload) or "page" (non-empty HTML)
    max_attempts: int = 5
    timeout_s: float = 60.0
    retry_not_found: bool = False  # a workbook 404 is final; a page 404 is retried
    backoff_initial_s: float = 1.0
    backoff_cap_s: float = 30.0
    jitter: tuple[float, float] = (-0.1, 0.1)  # relative jitter added to each backoff delay
    spacing_s: float = 3.0  # pause between requests to one host
    min_size: int = 5000
    user_agent: str = "tableharvest/0.1 (+statistics workbook harvester)"


PAGE_POLICY = FetchPolicy(kind="page", timeout_s=30.0, retry_not_found=True, jitter=(0.0, 0.5), spacing_s=0.0)
WORKBOOK_POLICY = FetchPolicy()

HAND_ON_BYTES = 16 << 20

_FETCHED = (
    "kind string, url string, attempt int, status_code int, body binary, content_type string, error string, "
    "fetched_at timestamp, recorded_at timestamp, elapsed_s double, request_start timestamp"
)


def menu_seeds(spark: SparkSession, years, base_url: str = urls.DEFAULT_BASE_URL) -> DataFrame:
    """One row per year: ``year`` (``dYY``) and ``menu_url`` (``{base}20YYmenu_tables.asp``).

    ``years`` are numbers or keys (``22``, ``"22"``, ``"d22"``); one-digit
    years are padded to two digits.
    """
    keys = sorted(set(urls.year_keys(years)))
    seeds = spark.createDataFrame([(k,) for k in keys], "year string")
    return seeds.select(
        "year", F.concat(F.lit(base_url), F.lit("20"), F.substring("year", 2, 2),
                         F.lit("menu_tables.asp")).alias("menu_url"),
    )


def urllib_transport(url: str, timeout: float, user_agent: str) -> tuple:
    """Fetch ``url`` with the standard library; HTTP errors return their status and body."""
    request = urllib.request.Request(url, headers={"User-Agent": user_agent})
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            status = response.getcode() or 200  # file: URLs carry no status
            return status, response.read(), response.headers.get("Content-Type")
    except urllib.error.HTTPError as err:
        return err.code, err.read(), (err.headers.get("Content-Type") if err.headers else None)


def _workbook_ok(body: bytes, url: str, min_size: int) -> bool:
    """Size first, then the container: an ``xlsx`` URL needs ZIP, others accept OLE or ZIP."""
    if len(body) < min_size:
        return False
    path = url.split("?", 1)[0].split("#", 1)[0]
    ext = path.rsplit(".", 1)[-1].lower() if "." in path.rsplit("/", 1)[-1] else ""
    if ext == "xlsx":
        return body.startswith(ZIP_PREFIX)
    return body.startswith(OLE_PREFIX) or body.startswith(ZIP_PREFIX)


def _accepted(policy: FetchPolicy, url: str, status, body) -> bool:
    """Whether an attempt is a success: a 200 whose body is acceptable for the kind of fetch."""
    if status != 200 or body is None:
        return False
    if policy.kind == "page":
        return len(body) > 0
    return _workbook_ok(body, url, policy.min_size)


def _request_url(url: str, host: str, policy: FetchPolicy, transport: Transport, sleep: Callable[[float], None],
                 last_request: dict[str, float]) -> list[tuple]:
    """Request one URL until an attempt is final; one tuple of ``_FETCHED`` values per attempt."""
    out: list[tuple] = []
    start = None
    for attempt in range(1, policy.max_attempts + 1):
        wait = policy.spacing_s - (time.monotonic() - last_request.get(host, -1e18))
        if wait > 0:
            sleep(wait)
        sent = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        start = start or sent
        t0 = time.monotonic()
        status = body = ctype = error = None
        try:
            status, body, ctype = transport(url, policy.timeout_s, policy.user_agent)
        except Exception as exc:  # transport failures become rows, never task failures
            error = f"{type(exc).__name__}: {exc}"
        elapsed = time.monotonic() - t0
        last_request[host] = time.monotonic()
        out.append((url, attempt, status, body, ctype, error, sent,
                    dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), elapsed, start))
        if _accepted(policy, url, status, body) or (status == 404 and not policy.retry_not_found):
            break
        if attempt < policy.max_attempts:
            delay = min(policy.backoff_cap_s, policy.backoff_initial_s * 2 ** (attempt - 1))
            sleep(max(0.0, delay * (1 + random.uniform(*policy.jitter))))
    return out


def _fetch_partition(policies: dict[str, FetchPolicy], transport: Transport, sleep: Callable[[float], None],
                     journal: str | None):
    """A task that fetches its URLs one after another and hands on their attempts in parts of bounded size."""
    columns = [c.split()[0] for c in _FETCHED.split(", ")]

    def attempts_of(kind: str, url: str, host: str, last_request: dict[str, float]) -> pd.DataFrame:
        entry = f"{hashlib.sha256(f'{kind} {url}'.encode()).hexdigest()}.parquet"
        if journal and files.path_exists(f"{journal}/{entry}"):
            return pd.read_parquet(io.BytesIO(files.read_bytes(f"{journal}/{entry}")))
        made = pd.DataFrame(_request_url(url, host, policies[kind], transport, sleep, last_request), columns=columns[1:])
        made.insert(0, "kind", kind)
        if journal:
            stored = io.BytesIO()
            made.astype({"status_code": "Int32"}).to_parquet(stored, index=False)
            files.write_file(journal, entry, stored.getvalue())
        return made

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_request: dict[str, float] = {}
        ready, size = [], 0
        for batch in batches:
            for kind, url, host in zip(batch["kind"], batch["url"], batch["host"]):
                ready.append(attempts_of(kind, url, host, last_request))
                size += sum(len(body) for body in ready[-1]["body"] if body is not None)
                if size >= HAND_ON_BYTES:
                    yield pd.concat(ready)
                    ready, size = [], 0
        if ready:
            yield pd.concat(ready)
    return run


def fetch_attempts(targets: DataFrame, policies: dict[str, FetchPolicy], transport: Transport = urllib_transport,
                   per_host_tasks: int = 1, sleep: Callable[[float], None] = time.sleep,
                   journal: str | None = None) -> DataFrame:
    """Every attempt made for the URLs of ``targets`` (``kind, url``), each kind by its own policy.

    All URLs of a host are fetched by one task, whatever their kind, so that the pause
    between its requests holds.  A null or unreadable host counts as a host of its own.
    """
    by_host = targets.select("kind", "url", F.coalesce(urls.host(F.col("url")), F.lit("")).alias("host"))
    n = max(1, int(per_host_tasks))
    spread = by_host.repartition(F.col("host"), F.pmod(F.xxhash64("url"), F.lit(n))) if n > 1 \
        else by_host.repartition(F.col("host"))
    return spread.sortWithinPartitions("host", "url").mapInPandas(
        _fetch_partition(policies, transport, sleep, journal), _FETCHED
    )


def fetch_urls(targets: DataFrame, policy: FetchPolicy = WORKBOOK_POLICY, transport: Transport = urllib_transport,
               run_id: int | None = None, per_host_tasks: int = 1,
               sleep: Callable[[float], None] = time.sleep, journal: str | None = None) -> DataFrame:
    """Fetch the distinct non-empty ``url`` values of ``targets``; one output row per attempt.

    The result has the columns of ``workbook_responses`` (``policy.kind ==
    "workbook"``) or ``crawl_responses`` (pages).  ``request_id`` and
    ``response_id`` are hashes of the URL and the request's and attempt's send
    times.  Nothing is cached: write the result once with ``fetch_to_log``,
    or name a ``journal`` folder.
    """
    wanted = targets.select("url").where(F.col("url").isNotNull() & (F.col("url") != "")).distinct()
    fetched = fetch_attempts(wanted.select(F.lit(policy.kind).alias("kind"), "url"), {policy.kind: policy}, transport,
                             per_host_tasks, sleep, journal)
    with_ids = fetched.select(
        F.xxhash64("url", "fetched_at", "attempt").alias("response_id"),
        F.xxhash64("url", "request_start").alias("request_id"),
        F.lit(run_id).cast("int").alias("run_id"),
        "url", "attempt", "status_code", "body", "content_type", "error", "fetched_at", "recorded_at", "elapsed_s",
    )
    if policy.kind == "page":
        return with_ids.select(*[f.name for f in schemas.CRAWL_RESPONSES.fields])
    return with_ids.withColumnRenamed("body", "content").select(
        *[f.name for f in schemas.WORKBOOK_RESPONSES.fields]
    )


def fetch_to_log(spark: SparkSession, fetched: DataFrame, log_path: str) -> DataFrame:
    """Append one fetch's rows to the response log at ``log_path`` and return just those rows.

    The rows are written before they are read back, so the requests run once
    per write even when later jobs read the result several times.
    """
    # One folder per fetch; reading ``log_path`` gives every fetch, with a ``fetch`` column.
    batch = f"{log_path.rstrip('/')}/fetch={dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"
    fetched.write.mode("error").parquet(batch)
    return spark.read.schema(fetched.schema).parquet(batch)
