"""Monthly loads that ingest the publishers' sites and publish one new numbered package per mart.

Unless given another ``table``, each load publishes to the data directory's package table, writing new packages to
the output directory. If a SQL table rejects the bulk write, the rows it accepts are still loaded.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmart.concurrency import run_concurrently
from sheetmart.functions.literals import wall_clock
from sheetmart.layouts.base import Layout
from sheetmart.layouts.presets import (
    AGRI_LAYOUT,
    INDUSTRY_LAYOUT,
    LAYOUTS,
    TOTAL_LAYOUT,
)
from sheetmart.marts import DEFAULT_LOAD_TIME
from sheetmart.plans.sites.harvest import IngestionOutputs, Sources, ingest_reports
from sheetmart.sinks.packages import (
    PackageWriter,
    PackageTable,
    Run,
    open_package_table,
)
from sheetmart.sinks.stored import CountedTable, append
from sheetmart.sources.downloads import DownloadCache
from sheetmart.sources.links import LINK_RULES
from sheetmart.workspace import resolve_output_dir

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Metrics for one load. ``workbooks`` counts those with the expected sheets, once per publisher and URL."""

    package_id: int | None
    links: int
    loaded: int
    refused: int
    workbooks: int
    amount_columns: int
    rejects: int


def agri_site_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
    table: PackageTable | None = None,
) -> DataFrame:
    """Run the monthly agriculture load, from the file cards on the listing pages to a new package."""
    folder = f"{resolve_output_dir(spark, out_dir, 'site-load')}/agri"
    return load_recorded_sites(AGRI_LAYOUT, spark, data_dir, folder, load_time, table)


def industry_site_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
    table: PackageTable | None = None,
) -> DataFrame:
    """Run the monthly load of lending to four industries, from the listing pages to a new package."""
    folder = f"{resolve_output_dir(spark, out_dir, 'site-load')}/industry"
    return load_recorded_sites(
        INDUSTRY_LAYOUT, spark, data_dir, folder, load_time, table
    )


def total_site_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
    table: PackageTable | None = None,
) -> DataFrame:
    """Run the monthly load of economy-wide indicators and rates, following listing and landing pages."""
    folder = f"{resolve_output_dir(spark, out_dir, 'site-load')}/total"
    return load_recorded_sites(TOTAL_LAYOUT, spark, data_dir, folder, load_time, table)


def site_load_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Dry-run the three loads and return their rejects: pages, links, files, missing rows and invalid values."""
    folder = resolve_output_dir(spark, out_dir, "dry-run")
    sources = Sources.recorded(spark, data_dir)

    def build_rejects(layout: Layout) -> DataFrame:
        result = ingest_reports(layout, sources, f"{folder}/{layout.mart.name}/dry_run")
        return (
            result.rejects()
            .selectExpr(f"'{layout.mart.name}' AS mart", "*")
            .withColumnRenamed("source_id", "url")
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, *(partial(build_rejects, layout) for layout in LAYOUTS)
        ),
    )


def report_yield_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Log metrics for each linked workbook in the three loads: amount columns, facts, months and published figures.

    Nothing is published. The rows for each load time are appended to the mart's log table and returned.
    """
    folder = resolve_output_dir(spark, out_dir, "dry-run")
    sources = Sources.recorded(spark, data_dir)

    def append_metrics(layout: Layout) -> DataFrame:
        result = ingest_reports(layout, sources, f"{folder}/{layout.mart.name}/dry_run")
        metrics = result.yields().withColumn("load_date", wall_clock(load_time))
        return append(
            metrics,
            f"{folder}/{layout.mart.name}/yield_log",
            Run.of("yield", load_time).label,
        )

    logs = run_concurrently(
        spark, *(partial(append_metrics, layout) for layout in LAYOUTS)
    )
    return reduce(DataFrame.unionByName, logs).drop("load_date")


def load_recorded_sites(
    layout: Layout,
    spark: SparkSession,
    data_dir: str,
    folder: str,
    load_time: datetime,
    table: PackageTable | None,
) -> DataFrame:
    """Run a load on a data directory's listing pages and recorded responses, and return the stored package."""
    table = table or open_package_table(spark, data_dir, layout.mart, folder)
    report = load_from_sites(
        layout,
        Sources.recorded(spark, data_dir),
        table,
        Run.of("sites", load_time),
        folder,
    )
    return table.read_package(report.package_id)


def load_from_sites(
    layout: Layout, sources: Sources, table: PackageTable, run: Run, folder: str
) -> LoadReport:
    """Ingest the sites' current reports and publish them as the table's next package.

    Responses and decoded sheets are written to ``folder``, alongside the tables from ``load_ingestion_outputs``.
    If the mart's reports are cached for the day, a retry repeats only the failed downloads.
    """
    spark = sources.pages.sparkSession
    use_cache = LINK_RULES[layout.mart.name].cached_for_the_day
    cache = (
        DownloadCache(spark, f"{folder}/files", run.load_time.date())
        if use_cache
        else None
    )
    return load_ingestion_outputs(
        spark,
        lambda: ingest_reports(layout, sources, folder, cache).findings(),
        table,
        run,
        folder,
    )


def load_ingestion_outputs(
    spark: SparkSession,
    ingest: Callable[[], IngestionOutputs],
    table: PackageTable,
    run: Run,
    folder: str,
) -> LoadReport:
    """Publish the figures from ``ingest``, and write links, workbooks, rejects and refused rows to ``folder``.

    Once any part of the package is stored, a retry skips ingestion and only completes that package. Counts are
    collected during the writes, so they match the stored data on both the first attempt and a retry.
    """
    writer = PackageWriter(spark, table, run, folder)
    links = CountedTable(spark, f"{folder}/links", links=F.sum("visits"))
    workbooks = CountedTable(
        spark, f"{folder}/workbooks", amount_columns=F.sum("amount_columns")
    )
    rejects = CountedTable(spark, f"{folder}/rejects")
    published = writer.resume()
    if published is None:
        outputs = ingest()
        published = writer.start(
            outputs.figures(),
            lambda: links.write(outputs.links(), run.label),
            lambda: workbooks.write(
                outputs.workbooks().withColumn("load_date", wall_clock(run.load_time)),
                run.label,
            ),
            lambda: rejects.write(outputs.rejects(), run.label),
        )
    workbook_counts = workbooks.counts(run.label)
    report = LoadReport(
        published.package_id,
        links=links.counts(run.label)["links"],
        loaded=published.loaded,
        refused=published.refused,
        workbooks=workbook_counts["rows"],
        amount_columns=workbook_counts["amount_columns"],
        rejects=rejects.counts(run.label)["rows"],
    )
    log.info("Loaded mart %s from the sites: %s", table.mart.name, report)
    return report
