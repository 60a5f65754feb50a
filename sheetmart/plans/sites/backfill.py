"""Backfill the warehouse by replaying each past monthly load against the downloads available as of that month."""

from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import datetime, time
from functools import partial, reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, struct

from sheetmart.concurrency import run_concurrently
from sheetmart.functions.literals import wall_clock
from sheetmart.functions.web import content_digest, route
from sheetmart.layouts.base import Layout
from sheetmart.layouts.presets import get_layout
from sheetmart.marts import MARTS, Mart
from sheetmart.operators.precedence import keep_last
from sheetmart.plans.sites.harvest import (
    IngestionOutputs,
    IngestionResult,
    Sources,
    aggregate_visits,
    resolve_urls,
)
from sheetmart.plans.sites.loads import load_ingestion_outputs
from sheetmart.sinks.packages import (
    EmptyLoadError,
    FolderPackageTable,
    PackageTable,
    Run,
)
from sheetmart.sinks.stored import StoredTable, stash, stash_with_counts
from sheetmart.sources.decoded import DecodedWorkbookCache
from sheetmart.sources.links import extract_landing_targets, extract_report_links
from sheetmart.sources.sites import FETCH_ORDER
from sheetmart.sources.tables import read_table
from sheetmart.workspace import checkpoint, resolve_output_dir

# Scheduled time of the monthly load, which runs on the first day of the month.
RUN_TIME = time(1, 0)

_METADATA_COLUMNS = ("url", "response_id", "fetched_at", "status", "content_type")
_INDEX_SCHEMA = (
    "url string, response_id bigint, fetched_at timestamp_ntz, status int, content_type string, sha256 string, "
    "target_url string"
)


class DownloadArchive:
    """Recorded HTTP responses with a persistent index of all the metadata a load needs before decoding.

    When a response is first indexed, its body is hashed and, if it is a landing page, searched for a workbook link.
    """

    def __init__(self, payloads: DataFrame, folder: str):
        self.payloads = payloads
        self._index = StoredTable(payloads.sparkSession, folder, _INDEX_SCHEMA)

    def catch_up(self) -> None:
        responses = self.payloads
        if self._index.parts():
            new_ids, counts = stash_with_counts(
                responses.select("response_id").join(
                    self._index.read(), "response_id", "anti"
                )
            )
            if not counts["rows"]:
                return
            responses = responses.join(new_ids, "response_id", "left_semi")
        targets = extract_landing_targets(
            responses.filter(route() == "page"), "response_id"
        )
        metadata = responses.select(
            *_METADATA_COLUMNS, content_digest().alias("sha256")
        )
        self._index.write(metadata.join(targets, "response_id", "left"))

    def runs(self, job: str) -> list[Run]:
        """Return one run per month with downloads, dated the first of the month, in chronological order."""
        months = (
            self._index.read()
            .selectExpr("sort_array(collect_set(trunc(date(fetched_at), 'month')))")
            .first()[0]
        )
        return [Run.of(job, datetime.combine(month, RUN_TIME)) for month in months]

    def as_of(self, runs: Sequence[Run]) -> DataFrame:
        """Return the latest response per URL and ``load_date`` as of the end of that month, including failures."""
        available = _replicate_per_run(self._index.read(), runs).filter(
            "date(fetched_at) <= last_day(date(load_date))"
        )
        return keep_last(available, ["url", "load_date"], FETCH_ORDER)

    def replay(
        self,
        mart: Mart,
        pages: DataFrame,
        cache: DecodedWorkbookCache,
        runs: Sequence[Run],
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the ``IngestionResult`` inputs: visits and resolved URLs per run, and decoded rows for all runs."""
        visits = _replicate_per_run(
            checkpoint(aggregate_visits(extract_report_links(pages, [mart]), mart)),
            runs,
        )
        latest_responses = self.as_of(runs)
        responses = (
            visits.select("url", "load_date")
            .distinct()
            .join(latest_responses, ["url", "load_date"], "left")
        )
        resolved = stash(
            resolve_urls(
                mart,
                responses,
                latest_responses,
                "struct(sha256, response_id)",
                "load_date",
            )
        )
        decoded = cache.rows_of(
            resolved.filter("problem IS NULL").select("source_id.*"), self.payloads
        )
        return (
            visits,
            resolved.withColumn("source_id", col("source_id.sha256")),
            decoded,
        )


def backfill(
    sources: Sources,
    archive: DownloadArchive,
    tables: Sequence[PackageTable],
    folder: str,
    months_per_pass: int = 12,
) -> None:
    """Publish a package to each table for every archived month after the table's last backfilled month.

    Each batch of ``months_per_pass`` months is computed in one query plan, so a file shared by several months is read
    only once. Packages are then published in order. A month without figures does not consume a package ID.
    """
    spark = sources.pages.sparkSession
    archive.catch_up()
    runs = archive.runs("backfill")
    for table in tables:
        layout = get_layout(table.mart)
        mart_folder = f"{folder}/{table.mart.name}"
        cache = DecodedWorkbookCache(spark, f"{mart_folder}/decoded", layout.sheets)
        for batch in batched(_get_pending_runs(runs, table), months_per_pass):
            batch_results = _extract_batch_results(
                layout, sources, archive, cache, batch
            )
            for run in batch:
                with suppress(EmptyLoadError):
                    load_ingestion_outputs(
                        spark,
                        partial(_filter_results_by_run, batch_results, run),
                        table,
                        run,
                        mart_folder,
                    )


def warehouse_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild one package per mart and past month from the recorded downloads, and return all packages as stored.

    The tables start empty and are separate from the monthly load tables. Identical content is decoded once per mart,
    regardless of URL or month. Rerunning after an interruption or with a new month adds only the missing packages.
    """
    folder = f"{resolve_output_dir(spark, out_dir, 'backfill')}/backfill"
    archive = DownloadArchive(
        read_table(spark, data_dir, "payloads"), f"{folder}/index"
    )
    tables = [
        FolderPackageTable(spark, mart, f"{folder}/{mart.name}/packages")
        for mart in MARTS
    ]
    backfill(Sources.recorded(spark, data_dir), archive, tables, folder)
    figures = reduce(
        DataFrame.unionByName, (table.mart.as_figures(table.read()) for table in tables)
    )
    package_cols = ["mart", "package_id", "load_date"]
    return figures.select(*package_cols, *figures.drop(*package_cols).columns)


def _get_pending_runs(runs: Sequence[Run], table: PackageTable) -> Sequence[Run]:
    resume_idx = next(
        (
            i
            for i in range(len(runs), 0, -1)
            if table.package_of(runs[i - 1]) is not None
        ),
        0,
    )
    # If the table can reject rows, its last package may be partially written, so repeat that run to complete it.
    return runs[max(resume_idx - table.can_refuse, 0) :]


def _extract_batch_results(
    layout: Layout,
    sources: Sources,
    archive: DownloadArchive,
    cache: DecodedWorkbookCache,
    runs: Sequence[Run],
) -> list[DataFrame]:
    """Materialize the ingestion outputs for a batch of runs.

    Report precedence is resolved per publisher, so ``load_date`` is added to ``publisher_id`` to isolate each run.
    """

    def with_run_key(df: DataFrame) -> DataFrame:
        return df.withColumn("publisher_id", struct("load_date", "publisher_id"))

    def materialize(build_df: Callable[[], DataFrame]) -> DataFrame:
        return stash(build_df().sortWithinPartitions("publisher_id.load_date"))

    visits, resolved, decoded = archive.replay(layout.mart, sources.pages, cache, runs)
    pages = with_run_key(_replicate_per_run(sources.pages, runs))
    outputs = IngestionResult(
        layout, replace(sources, pages=pages), with_run_key(visits), resolved, decoded
    ).findings()
    return run_concurrently(
        visits.sparkSession, *(partial(materialize, build_df) for build_df in outputs)
    )


def _filter_results_by_run(found: Sequence[DataFrame], run: Run) -> IngestionOutputs:
    def filter_to_run(df: DataFrame) -> DataFrame:
        run_df = df.filter(col("publisher_id.load_date") == wall_clock(run.load_time))
        return run_df.withColumn("publisher_id", col("publisher_id.publisher_id"))

    return IngestionOutputs(*(partial(filter_to_run, df) for df in found))


def _replicate_per_run(df: DataFrame, runs: Sequence[Run]) -> DataFrame:
    return df.withColumn(
        "load_date", explode(array(*(wall_clock(run.load_time) for run in runs)))
    )
