"""A catalog of every report ever listed, built by joining two streams: listing pages and downloads."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from sheetmart.concurrency import run_concurrently
from sheetmart.marts import MARTS
from sheetmart.operators.precedence import keep_last
from sheetmart.operators.skew import allow_skew_join_split
from sheetmart.plans.sites.fetching import fingerprints
from sheetmart.sinks.serving import ServingTable
from sheetmart.sinks.sliced import ROWS_PER_SLICE, Slicing
from sheetmart.sinks.stored import stash
from sheetmart.sources.sites import FETCH_ORDER, newest_answers
from sheetmart.sources.tables import read_table
from sheetmart.streaming.batches import batch_label, drain, replay_table
from sheetmart.streaming.listings import ANSWER_STAMP, answered_links, interleave
from sheetmart.workspace import resolve_output_dir

_REPORT_KEY = ["mart", "publisher_id", "url"]
_LISTING_EVENT_SCHEMA = f"mart string, publisher_id bigint, {ANSWER_STAMP}, page_url string, first_listed timestamp_ntz"
_CATALOG_ENTRY_SCHEMA = (
    "mart string, publisher_id bigint, url string, first_listed timestamp_ntz, last_listed timestamp_ntz, "
    "withdrawn boolean, response_id bigint, downloaded_at timestamp_ntz, sha256 string, batch_id bigint"
)


class ReportCatalog:
    """Tracks the listing times, withdrawal status and latest download for each mart, publisher and URL.

    Either side may arrive months after the other, so no watermark can bound the join, and Spark's stream-stream join
    would retain and pair every listing event with every download. Instead, each side is first reduced to tables: the
    latest response per page, the latest listing event per report and page, and the latest download per URL. Each
    micro-batch is upserted into these tables, which are then joined for the reports affected on either side.

    The tables are partitioned by URL, and a fourth, partitioned by page, maps each page to its reports. A micro-batch
    therefore reads only the partitions holding its own pages and reports, each of about ``rows_per_slice`` rows,
    regardless of the size of the catalog.
    """

    def __init__(
        self, pages: DataFrame, folder: str, rows_per_slice: int = ROWS_PER_SLICE
    ):
        def create_partitioned_table(
            name: str,
            schema: str,
            merge_fn: Callable[[DataFrame], DataFrame],
            partition_by: str = "url",
        ) -> ServingTable:
            return ServingTable(
                spark,
                f"{folder}/{name}",
                schema,
                merge_fn,
                slicing=Slicing(partition_by, rows_per_slice),
            )

        spark = self._spark = pages.sparkSession
        self._pages = pages
        self._folder = folder
        merge_listing_events = partial(
            keep_last,
            keys=[*_REPORT_KEY, "page_url"],
            order=FETCH_ORDER,
            first_listed=F.min("first_listed"),
        )
        self._answers = create_partitioned_table("pages", ANSWER_STAMP, newest_answers)
        self._sightings = create_partitioned_table(
            "sightings", _LISTING_EVENT_SCHEMA, merge_listing_events
        )
        self._downloads = create_partitioned_table(
            "downloads", f"{ANSWER_STAMP}, sha256 string", newest_answers
        )
        self._on_pages = create_partitioned_table(
            "on_pages",
            "page_url string, url string",
            lambda df: df.distinct(),
            partition_by="page_url",
        )
        merge_entries = partial(keep_last, keys=_REPORT_KEY, order=["batch_id"])
        self._entries = ServingTable(
            spark, f"{folder}/entries", _CATALOG_ENTRY_SCHEMA, merge_entries
        )

    def run(self, listings_df: DataFrame, downloads_df: DataFrame) -> None:
        """Process all available data from both streams, ignoring responses that failed or have no content."""
        drain(
            interleave(listings_df, fingerprints(downloads_df)),
            self._folder,
            self._handle,
        )

    def read(self) -> DataFrame:
        return self._entries.read().drop("batch_id")

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_id)
        materialized_df = stash(batch_df)
        listings_df = materialized_df.filter("is_listing")
        downloads_df = materialized_df.filter("NOT is_listing")
        links_df = answered_links(listings_df, self._pages, MARTS)
        listing_events_df = links_df.selectExpr(
            *_REPORT_KEY, *FETCH_ORDER, "page_url", "fetched_at AS first_listed"
        )
        updated_pages_df, updated_downloads_df, _ = run_concurrently(
            self._spark,
            lambda: self._answers.upsert(
                listings_df.select("url", *FETCH_ORDER), label
            ),
            lambda: self._downloads.upsert(
                downloads_df.select("url", *FETCH_ORDER, "sha256"), label
            ),
            lambda: self._on_pages.upsert(
                self._sightings.upsert(listing_events_df, label).select(
                    "page_url", "url"
                ),
                label,
            ),
        )
        entries_df = self._describe(
            self._touched_by(updated_pages_df, updated_downloads_df)
        )
        self._entries.upsert(
            entries_df.selectExpr("*", f"bigint({batch_id}) AS batch_id"),
            label,
            unique=True,
        )

    def _touched_by(
        self, updated_pages_df: DataFrame, updated_downloads_df: DataFrame
    ) -> DataFrame:
        """Return the URLs that were downloaded or were ever listed on one of the updated pages."""
        page_links_df = self._on_pages.read(
            updated_pages_df.selectExpr("url AS page_url")
        )
        return stash(
            page_links_df.select("url")
            .union(updated_downloads_df.select("url"))
            .distinct()
        )

    def _describe(self, urls_df: DataFrame) -> DataFrame:
        listing_events_df = stash(self._sightings.read(urls_df))
        responses_df = self._answers.read(
            listing_events_df.selectExpr("page_url AS url").distinct()
        )
        latest_response_ids_df = responses_df.selectExpr(
            "url AS page_url", "response_id AS newest_id"
        )
        downloads_df = self._downloads.read(urls_df).withColumnRenamed(
            "fetched_at", "downloaded_at"
        )
        return (
            listing_events_df.join(
                allow_skew_join_split(latest_response_ids_df), "page_url"
            )
            .groupBy(*_REPORT_KEY)
            .agg(
                F.min("first_listed").alias("first_listed"),
                F.max("fetched_at").alias("last_listed"),
                expr("every(response_id != newest_id) AS withdrawn"),
            )
            .join(allow_skew_join_split(downloads_df), "url", "left")
        )


def stream_report_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream listing responses and downloads into a catalog of every report ever listed, and return the catalog."""
    folder = f"{resolve_output_dir(spark, out_dir, 'stream')}/report_catalog"
    catalog = ReportCatalog(read_table(spark, data_dir, "listing_pages"), folder)
    catalog.run(
        *(
            replay_table(spark, data_dir, name, folder)
            for name in ("listing_responses", "payloads")
        )
    )
    return catalog.read()
