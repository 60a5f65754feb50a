"""Download logging and caching. Responses are persisted before use, so recomputation never repeats a request."""

import uuid
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from sheetmart.functions.web import cache_file_name, content_digest, succeeded
from sheetmart.sinks.stored import CountedTable, StoredTable, stash
from sheetmart.sources.retries import build_initial_requests, is_transient
from sheetmart.sources.sites import (
    RESPONSE_COLUMNS,
    RESPONSE_SCHEMA,
    REPORT,
    SiteClient,
    get_recorded_responses,
)

_CATALOG_SCHEMA = "url string, download string, file_name string"
_CACHED_RESPONSE_COLUMNS = [*RESPONSE_COLUMNS, "sha256"]


class ResponseLog(CountedTable):
    """Log of all responses and failures, with their content ``sha256``, ``attempt`` and ``download`` batch ID."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{RESPONSE_SCHEMA}, sha256 string, attempt int, download string"
        super().__init__(spark, folder, schema, transient=count_if(is_transient()))

    def request_waves(
        self, urls_df: DataFrame, client: SiteClient, stage: str = REPORT
    ) -> list[DataFrame]:
        """Request each distinct URL, retrying according to ``client.retries``. Return one stored batch per attempt."""
        requests_df = build_initial_requests(urls_df)
        batches = []
        for attempt in range(1, client.retries.attempts + 1):
            batch_id = uuid.uuid4().hex
            metadata_columns = {
                "sha256": content_digest(),
                "attempt": lit(attempt),
                "download": lit(batch_id),
            }
            batches.append(
                self.write(
                    client.request(requests_df, stage).withColumns(metadata_columns),
                    batch_id,
                )
            )
            if (
                attempt == client.retries.attempts
                or not self.counts(batch_id)["transient"]
            ):
                break
            requests_df = client.retries.next_requests(batches[-1])
        return batches

    def request(
        self, urls_df: DataFrame, client: SiteClient, stage: str = REPORT
    ) -> DataFrame:
        """Run ``request_waves`` and return the final response for each URL."""
        *previous_batches, last_batch = self.request_waves(urls_df, client, stage)
        return reduce(
            DataFrame.unionByName,
            (batch.filter(~is_transient()) for batch in previous_batches),
            last_batch,
        )


def download(
    urls_df: DataFrame, client: SiteClient, folder: str, stage: str = REPORT
) -> DataFrame:
    """Request each distinct URL, log all responses and failures in ``folder``, and return each URL's final response."""
    return ResponseLog(urls_df.sparkSession, folder).request(urls_df, client, stage)


class DownloadCache:
    """Caches successful downloads by URL. With a ``day``, only that day's entries are used; otherwise none expire.

    Each response is written once, to a log. A catalog indexes the successful responses along with their file names.
    The cache is seeded with each URL's first successful response in ``earlier``, which is read in place.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        day: date | None = None,
        earlier: DataFrame | None = None,
    ):
        folder = f"{folder}/{day or 'lasting'}"
        self.log = ResponseLog(spark, f"{folder}/answers")
        self.catalogue = StoredTable(spark, f"{folder}/catalogue", _CATALOG_SCHEMA)
        self._day = day
        self._earlier = earlier

    def fetch(
        self, urls_df: DataFrame, client: SiteClient, stage: str = REPORT
    ) -> DataFrame:
        """Return one response per distinct URL, requesting only cache misses. The ``cached`` column flags hits."""
        missing_df = urls_df.select("url").distinct()
        cached_df = self.log.read([]).select(_CACHED_RESPONSE_COLUMNS)
        if self.catalogue.parts():
            # Deduplicate, because concurrent runs may have cached the same URL.
            entries_df = (
                self.catalogue.read()
                .groupBy("url")
                .agg(F.min("download").alias("download"))
            )
            hits_df = stash(entries_df.join(missing_df, "url", "left_semi"))
            cached_df = (
                self.log.read()
                .join(hits_df, ["url", "download"], "left_semi")
                .select(_CACHED_RESPONSE_COLUMNS)
            )
            missing_df = missing_df.join(hits_df, "url", "left_anti")
        if self._earlier is not None:
            seed_df = self._earlier.filter(succeeded())
            seed_hits_df = get_recorded_responses(
                seed_df, missing_df, newest=False
            ).filter(succeeded())
            cached_df = cached_df.unionByName(
                seed_hits_df.withColumn("sha256", content_digest())
            )
            missing_df = missing_df.join(
                seed_df.select("url").distinct(), "url", "left_anti"
            )

        responses_df = self.log.request(missing_df, client, stage)
        file_name = cache_file_name(col("url"), self._day).alias("file_name")
        self.catalogue.write(
            responses_df.filter(succeeded()).select("url", "download", file_name)
        )
        downloaded_df = responses_df.select(
            *_CACHED_RESPONSE_COLUMNS, lit(False).alias("cached")
        )
        return cached_df.withColumn("cached", lit(True)).unionByName(downloaded_df)
