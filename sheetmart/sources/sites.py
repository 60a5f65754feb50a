"""Site clients that fetch responses from live sites or replay recorded ones."""

import time
from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from contextlib import closing
from dataclasses import dataclass, field
from datetime import datetime, timezone
from http.client import HTTPException
from typing import NamedTuple, Protocol
from urllib.error import HTTPError
from urllib.parse import quote, urlsplit
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    floor,
    lit,
    max_by,
    min_by,
    pmod,
    regexp_extract,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sheetmart.operators.skew import with_group_totals
from sheetmart.sinks.stored import StoredTable, stash
from sheetmart.sources.retries import NO_RETRIES, RetryPolicy
from sheetmart.workspace import resolve_output_dir

RESPONSE_SCHEMA = (
    "url string, response_id bigint, site_root string, fetched_at timestamp_ntz, status int, "
    "content_type string, content_disposition string, content binary, error string, retry_after string"
)
RESPONSE_COLUMNS = [column.split()[0] for column in RESPONSE_SCHEMA.split(",")]

# Chronological sort key for a URL's responses; response_id breaks ties within the same second.
FETCH_ORDER = ("fetched_at", "response_id")

# Crawl stages and their request timeouts in seconds.
LISTING = "listing"
REPORT = "report"
LANDING_TARGET = "landing_target"
TIMEOUTS = {LISTING: 10.0, REPORT: 20.0, LANDING_TARGET: 30.0}

_HEADERS = ("Content-Type", "Content-Disposition", "Retry-After")
_CHUNK_BYTES = 1 << 20


class TransportResponse(NamedTuple):
    """Response returned by a transport. A plain tuple of the same fields is also accepted."""

    status: int
    content_type: str | None
    content_disposition: str | None
    content: bytes
    retry_after: str | None = None


class SiteClient(Protocol):
    """Interface for fetching URLs.

    ``pages_as_sent`` is true if landing pages keep their original charset, and false if they are transcoded to UTF-8.
    """

    retries: RetryPolicy
    pages_as_sent: bool

    def request(self, urls_df: DataFrame, stage: str = REPORT) -> DataFrame:
        """Return one ``RESPONSE_SCHEMA`` row per ``url``. Failures are returned as rows rather than raised.

        Input URLs must be distinct, each with an ``attempt`` number and a nullable ``not_before`` timestamp.
        Every action on the result may repeat the requests, so materialize it before use.
        """


def newest_answers(payloads: DataFrame) -> DataFrame:
    # Spark also applies the window group limit before the shuffle, so each task shuffles at most one row per URL.
    window = Window.partitionBy("url").orderBy(*map(desc, FETCH_ORDER))
    return (
        payloads.withColumn("place", row_number().over(window))
        .where("place = 1")
        .drop("place")
    )


def select_response_ids(
    payloads: DataFrame, urls_df: DataFrame, newest: bool = True
) -> DataFrame:
    """Return the latest or earliest recorded ``response_id`` for each distinct URL, or null if there is none."""
    agg_func = max_by if newest else min_by
    response_ids_df = payloads.groupBy("url").agg(
        agg_func("response_id", struct(*FETCH_ORDER)).alias("response_id")
    )
    return urls_df.select("url").distinct().join(response_ids_df, "url", "left")


def get_recorded_responses(
    payloads: DataFrame, urls_df: DataFrame, newest: bool = True
) -> DataFrame:
    """Return the full response rows for the IDs chosen by ``select_response_ids``."""
    return _join_response_payloads(
        payloads, select_response_ids(payloads, urls_df, newest)
    )


@dataclass(frozen=True)
class RecordedSiteClient:
    """Client that returns each URL's latest recorded response, even if it failed and an earlier one succeeded.

    Listing pages are served from ``listings``, if given. One whose ``wait_ms`` exceeds the timeout is returned as
    a timeout error.
    """

    payloads: DataFrame
    listings: DataFrame | None = None

    retries = NO_RETRIES
    pages_as_sent = False

    def request(self, urls_df: DataFrame, stage: str = REPORT) -> DataFrame:
        if stage != LISTING or self.listings is None:
            return get_recorded_responses(self.payloads, urls_df)
        timed_out = col("wait_ms") > 1000 * TIMEOUTS[stage]
        responses_df = self.listings.withColumns(
            {
                **{
                    name: when(timed_out, None).otherwise(col(name))
                    for name in ("status", "content_type", "content")
                },
                "error": when(timed_out, "TimeoutError").otherwise(col("error")),
                "site_root": _site_root(),
                "content_disposition": lit(None).cast("string"),
            }
        )
        return get_recorded_responses(responses_df, urls_df)


@dataclass(frozen=True)
class ReplaySiteClient:
    """Client that replays each URL's recorded responses in fetch order, one per attempt, then repeats the last."""

    payloads: DataFrame
    retries: RetryPolicy = RetryPolicy()

    pages_as_sent = False

    def request(self, urls_df: DataFrame, stage: str = REPORT) -> DataFrame:
        fetch_rank = (
            row_number()
            .over(Window.partitionBy("url").orderBy(*FETCH_ORDER))
            .alias("turn")
        )
        earliest_df = self.payloads.select("url", *FETCH_ORDER, fetch_rank).where(
            col("turn") <= self.retries.attempts
        )
        return _join_response_payloads(
            self.payloads,
            select_response_ids(
                earliest_df.join(urls_df, "url").where("turn <= attempt"), urls_df
            ),
        )


def http_get(url: str, timeout: float) -> TransportResponse:
    """Send an HTTP GET request. The timeout covers the whole body, so a slow server cannot stall a task."""
    if urlsplit(url).scheme not in ("http", "https"):
        raise ValueError("not an http or https address")
    deadline = time.monotonic() + timeout
    request = Request(
        quote(url, safe="%/:?#[]@!$&'()*+,;="), headers={"User-Agent": "sheetmart"}
    )
    try:
        response = urlopen(request, timeout=timeout)
    except HTTPError as http_error:
        response = http_error
    body = bytearray()
    with closing(response):
        while chunk := response.read1(_CHUNK_BYTES):
            body += chunk
            if time.monotonic() > deadline:
                raise TimeoutError(f"no complete answer within {timeout} seconds")
    content_type, disposition, retry_after = map(response.headers.get, _HEADERS)
    return TransportResponse(
        response.status, content_type, disposition, bytes(body), retry_after
    )


@dataclass(frozen=True)
class LiveSiteClient:
    """Client that sends HTTP requests from the executors.

    Each site's URLs are hashed into ``connections_per_site`` serial queues (``lane``), which limits concurrency
    per site. A task handles about ``urls_per_task`` URLs, keeping task retries cheap, and processes up to
    ``threads`` queues at once. Longer queues are split into batches (``wave``), each written before the next starts.
    With ``retries``, a queue delays its requests until the site's backoff has elapsed.
    """

    timeouts: Mapping[str, float] = field(default_factory=TIMEOUTS.copy)
    connections_per_site: int = 8
    threads: int = 8
    urls_per_task: int = 256
    transport: Callable[[str, float], TransportResponse] = http_get
    retries: RetryPolicy = NO_RETRIES

    pages_as_sent = True

    def request(self, urls_df: DataFrame, stage: str = REPORT) -> DataFrame:
        spark = urls_df.sparkSession
        requests_df = self._in_lanes(urls_df)
        *smaller_waves, largest_wave = requests_df.groupBy("wave").count().orderBy(
            "count"
        ).collect() or [(0, 0)]
        responses_table = StoredTable(
            spark, resolve_output_dir(spark, None, "waves"), RESPONSE_SCHEMA
        )
        for wave, num_urls in smaller_waves:
            responses_table.write(self._ask(requests_df, wave, num_urls, stage))
        # Leave the largest wave for the caller to materialize, so most response bodies are written only once.
        return self._ask(requests_df, *largest_wave, stage).unionByName(
            responses_table.read()
        )

    def _in_lanes(self, urls_df: DataFrame) -> DataFrame:
        """Assign each URL its ``site_root``, request queue (``lane``) and batch (``wave``)."""
        site_urls_df = stash(
            urls_df.select("url", "not_before", _site_root().alias("site_root"))
        )
        keyed_df = site_urls_df.withColumn("site", coalesce("site_root", lit("")))
        counted_df = with_group_totals(
            keyed_df, ["site"], "url", n_urls=(F.sum, lit(1))
        )
        num_lanes = lit(self.connections_per_site)
        bucket = pmod(
            xxhash64("url"),
            num_lanes * ceil(col("n_urls") / (num_lanes * self.urls_per_task)),
        )
        assigned_df = counted_df.select(
            *site_urls_df.columns,
            (bucket % num_lanes).alias("lane"),
            floor(bucket / num_lanes).alias("wave"),
        )
        # Sort by wave so that reading one wave can skip the files of the others.
        return stash(assigned_df.orderBy("wave", "url"))

    def _ask(
        self, requests_df: DataFrame, wave: int, num_urls: int, stage: str
    ) -> DataFrame:
        transport = self.transport
        timeout = self.timeouts[stage]
        threads = self.threads
        schema = to_arrow_schema(StructType.fromDDL(RESPONSE_SCHEMA))

        def fetch(request: dict) -> dict:
            time.sleep(max((_get_due_time(request) - _utc_now()).total_seconds(), 0))
            record = {**request, "fetched_at": _utc_now()}
            try:
                response = transport(request["url"], timeout)
            except (OSError, HTTPException, ValueError) as error:
                return {**record, "error": f"{type(error).__name__}: {error}"}
            return {**record, **dict(zip(TransportResponse._fields, response))}

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            requests = (request for batch in batches for request in batch.to_pylist())
            for responses in _fetch_concurrently(requests, fetch, threads):
                yield pa.RecordBatch.from_pylist(responses, schema)

        num_partitions = max(
            requests_df.sparkSession.sparkContext.defaultParallelism,
            num_urls // self.urls_per_task,
        )
        partitioned_df = requests_df.where(col("wave") == wave).repartition(
            num_partitions, "site_root", "lane"
        )
        return partitioned_df.mapInArrow(fetch_partition, RESPONSE_SCHEMA).withColumn(
            "response_id", xxhash64("url", "fetched_at")
        )


def _fetch_concurrently(
    requests: Iterable[dict], fetch: Callable[[dict], dict], max_workers: int
) -> Iterator[list[dict]]:
    """Yield responses as they complete.

    Queues are scheduled round-robin, so a slow one blocks only one thread and few bodies are held in memory.
    """
    queues = defaultdict(deque)
    for request in sorted(requests, key=_get_due_time):
        queues[request["site_root"], request["lane"]].append(request)
    ready_queues = deque(queues.values())
    in_flight = {}
    with ThreadPoolExecutor(max_workers) as pool:
        while ready_queues or in_flight:
            while ready_queues and len(in_flight) < max_workers:
                queue = ready_queues.popleft()
                in_flight[pool.submit(fetch, queue.popleft())] = queue
            completed = wait(in_flight, return_when=FIRST_COMPLETED).done
            ready_queues.extend(
                queue for queue in map(in_flight.pop, completed) if queue
            )
            yield [future.result() for future in completed]


def _get_due_time(request: dict) -> datetime:
    return request["not_before"] or datetime.min


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def _join_response_payloads(
    payloads: DataFrame, response_ids_df: DataFrame
) -> DataFrame:
    """Look up the payload for each response ID, returning null fields for URLs that have none.

    The IDs are materialized first so that Spark knows their size and can use them to filter the payload scan.
    """
    materialized_df = stash(response_ids_df)
    matched_df = payloads.join(
        materialized_df.select("response_id"), "response_id", "left_semi"
    )
    unmatched_df = materialized_df.where("response_id IS NULL").withColumn(
        "retry_after", lit(None).cast("string")
    )
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True).select(
        RESPONSE_COLUMNS
    )


def _site_root() -> Column:
    return regexp_extract("url", "^[^/]*//[^/?#]*", 0)
