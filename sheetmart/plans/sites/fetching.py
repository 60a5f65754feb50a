"""Jobs that download listing pages and reports, and track content versions across repeated downloads."""

from datetime import datetime, time
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnull,
    length,
    lit,
    min_by,
    sha2,
    struct,
    when,
)

from sheetmart.functions.literals import wall_clock
from sheetmart.functions.web import request_outcome, route, succeeded
from sheetmart.marts import AGRI, DEFAULT_LOAD_TIME, MARTS
from sheetmart.operators.ordered import (
    with_range_slices,
    with_previous_row,
    with_running_sum,
)
from sheetmart.plans.sites.discovery import read_listing_pages
from sheetmart.sources.charsets import decode_page_text
from sheetmart.sources.downloads import ResponseLog, DownloadCache, download
from sheetmart.sources.links import extract_landing_targets, extract_report_links
from sheetmart.sources.retries import RetryPolicy
from sheetmart.sources.sites import (
    FETCH_ORDER,
    LANDING_TARGET,
    LISTING,
    REPORT,
    LiveSiteClient,
    RecordedSiteClient,
    ReplaySiteClient,
    SiteClient,
)
from sheetmart.sources.tables import read_table
from sheetmart.workspace import checkpoint, resolve_output_dir


def fetch_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    client: SiteClient | None = None,
) -> DataFrame:
    """Request each linked report once and store the responses. A failed URL yields a row and does not fail the job.

    If no ``client`` is given, the recorded responses in the data directory are used.
    """
    links = extract_report_links(read_listing_pages(spark, data_dir), MARTS)
    urls = checkpoint(links.groupBy("url").agg(count("*").alias("link_count")))
    client = client or RecordedSiteClient(read_table(spark, data_dir, "payloads"))
    responses = download(
        urls, client, f"{resolve_output_dir(spark, out_dir, 'fetch')}/answers"
    )
    return urls.join(_summarize_responses(responses), "url")


def fetch_uncached(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
    client: SiteClient | None = None,
    expire_daily: bool = False,
) -> DataFrame:
    """Download only the agriculture reports missing from the cache, and cache the successful responses.

    Unless ``expire_daily`` is set, the cache is seeded with each URL's first successful download from before
    the load date.
    """
    folder = resolve_output_dir(spark, out_dir, "fetch")
    payloads = read_table(spark, data_dir, "payloads")
    if expire_daily:
        cache = DownloadCache(spark, f"{folder}/files", day=load_time.date())
    else:
        prior_payloads = payloads.filter(
            col("fetched_at") < wall_clock(datetime.combine(load_time, time.min))
        )
        cache = DownloadCache(spark, f"{folder}/files", earlier=prior_payloads)

    urls = checkpoint(
        extract_report_links(read_listing_pages(spark, data_dir), [AGRI])
        .select("url")
        .distinct()
    )
    responses = cache.fetch(urls, client or RecordedSiteClient(payloads))
    file_cols = {
        "response_id": col("response_id"),
        "fetched_at": col("fetched_at"),
        "size_bytes": _content_size(),
    }
    return responses.select(
        "url",
        when(col("cached"), "cached")
        .when(succeeded(), "fetched")
        .otherwise("failed")
        .alias("outcome"),
        *(when(succeeded(), value).alias(name) for name, value in file_cols.items()),
    )


def fetch_with_retries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    retries: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Simulate a retry policy on recorded responses, returning each attempt per URL and the site's backoff before it.

    Each URL's responses are replayed in recorded order, so the result shows which failures a retry would have
    recovered from, and how long that would have taken. The job does not actually sleep.
    """
    payloads = read_table(spark, data_dir, "payloads")
    response_log = ResponseLog(
        spark, f"{resolve_output_dir(spark, out_dir, 'fetch')}/replayed_answers"
    )
    responses = reduce(
        DataFrame.unionByName,
        response_log.request_waves(payloads, ReplaySiteClient(payloads, retries)),
    )
    backoffs = retries.next_requests(responses).selectExpr(
        "url", "attempt", "pause AS pause_seconds"
    )
    attempts = responses.select(
        "url", "attempt", request_outcome().alias("outcome"), "response_id", "status"
    )
    return attempts.join(backoffs, ["url", "attempt"], "left")


def live_site_crawl(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    client: SiteClient | None = None,
) -> DataFrame:
    """Crawl the live sites: listing pages first, then their reports, then the files linked from landing pages.

    Transient failures are retried and every attempt is stored. The result has the final outcome per ``stage``
    and URL. If a listing page does not respond, the crawl falls back to the links in its stored copy.
    """
    folder = f"{resolve_output_dir(spark, out_dir, 'crawl')}/answers"
    stored_pages = read_table(spark, data_dir, "listing_pages")
    client = client or LiveSiteClient(retries=RetryPolicy())
    listings = download(stored_pages, client, folder, LISTING)
    reports = download(
        extract_report_links(refresh_listing_pages(stored_pages, listings), MARTS),
        client,
        folder,
    )
    landing_pages = reports.filter(route() == "page")
    targets = extract_landing_targets(
        landing_pages, "url", client.pages_as_sent
    ).selectExpr("target_url AS url")
    files = download(
        targets.join(reports.select("url"), "url", "left_anti"),
        client,
        folder,
        LANDING_TARGET,
    )
    stages = {LISTING: listings, REPORT: reports, LANDING_TARGET: files}
    summaries = (
        _summarize_responses(responses).select(lit(stage).alias("stage"), "*")
        for stage, responses in stages.items()
    )
    return reduce(DataFrame.unionByName, summaries).drop("response_id")


def recorded_site_crawl(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full crawl offline, using the recorded responses for listing pages and reports."""
    client = RecordedSiteClient(
        read_table(spark, data_dir, "payloads"),
        read_table(spark, data_dir, "listing_responses"),
    )
    return live_site_crawl(spark, data_dir, out_dir, client)


def refresh_listing_pages(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Update each listing page's status and HTML from its new response, or mark it ``stale`` if there is none."""
    fresh = responses.filter("status IS NOT NULL").select(
        "url",
        col("status").alias("fresh_status"),
        decode_page_text("content", "content_type").alias("fresh_html"),
    )
    updated_cols = {
        name: expr(f"nvl2(fresh_status, fresh_{name}, {name})")
        for name in ("status", "html")
    }
    is_stale = isnull("fresh_status").alias("stale")
    return (
        pages.join(fresh, "url", "left")
        .withColumns(updated_cols)
        .select(*pages.drop("stale").columns, is_stale)
    )


def download_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each URL's content version history, which shows when a report was silently replaced."""
    return build_content_versions(read_table(spark, data_dir, "payloads"))


def build_content_versions(payloads: DataFrame) -> DataFrame:
    """Group each URL's consecutive downloads of identical content into numbered versions.

    Failed fetches do not end a version, and reverting to earlier content starts a new one.
    """
    fetches = with_range_slices(
        checkpoint(fingerprints(payloads)), ["url"], FETCH_ORDER
    )
    flagged = with_previous_row(fetches, ["url"], FETCH_ORDER, ["sha256"]).withColumn(
        "replaced", expr("int(NOT previous.sha256 <=> sha256)")
    )
    return (
        with_running_sum(flagged, ["url"], FETCH_ORDER, "replaced", "version")
        .groupBy(
            "url", col("version").cast("int").alias("version"), "size_bytes", "sha256"
        )
        .agg(
            min_by("response_id", struct(*FETCH_ORDER)).alias("first_response_id"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            count("*").alias("fetch_count"),
        )
        .select(
            "url",
            "version",
            "first_response_id",
            "first_seen",
            "last_seen",
            "fetch_count",
            "size_bytes",
            "sha256",
        )
    )


def fingerprints(payloads: DataFrame) -> DataFrame:
    """Return successful downloads with a size and SHA-256 hash in place of the content, to avoid shuffling it."""
    return payloads.filter(succeeded() & col("content").isNotNull()).select(
        "url",
        "fetched_at",
        "response_id",
        _content_size().alias("size_bytes"),
        sha2("content", 256).alias("sha256"),
    )


def _content_size() -> Column:
    return length("content").cast("bigint")


def _summarize_responses(responses: DataFrame) -> DataFrame:
    return responses.select(
        "url",
        request_outcome().alias("outcome"),
        "response_id",
        "status",
        when(succeeded(), _content_size()).alias("size_bytes"),
        when(succeeded(), sha2("content", 256)).alias("sha256"),
    )
