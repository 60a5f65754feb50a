"""Draft jobs that use simpler parsing rules and write to CSV files or a sandbox instead of the warehouse."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sheetmart.concurrency import run_concurrently
from sheetmart.layouts.presets import AGRI_DRAFT, INDUSTRY_DRAFT, TOTAL_DRAFT
from sheetmart.marts import DEFAULT_LOAD_TIME
from sheetmart.plans.sites.harvest import IngestionResult, Sources, ingest_reports
from sheetmart.plans.sites.loads import load_recorded_sites
from sheetmart.sinks.exports import export_csv
from sheetmart.sinks.packages import PackageTable, Run, publish
from sheetmart.sinks.stored import append
from sheetmart.sources.downloads import DownloadCache
from sheetmart.sources.tables import read_table
from sheetmart.workspace import checkpoint, resolve_output_dir

log = logging.getLogger(__name__)

# Each CSV export is self-contained, so its rows always use package ID 1.
CSV_PACKAGE_ID = 1


def agri_draft_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
    sandbox: PackageTable | None = None,
) -> DataFrame:
    """Export the agriculture figures to CSV, including partial-year totals, and return the rows read back.

    The download cache never expires, so the first downloaded version of each report is used. If a ``sandbox``
    table is given, the figures are also appended to it.
    """
    folder = f"{resolve_output_dir(spark, out_dir, 'draft')}/agri_draft"
    cache = DownloadCache(
        spark, f"{folder}/files", earlier=read_table(spark, data_dir, "payloads")
    )
    ingestion = ingest_reports(
        AGRI_DRAFT, Sources.recorded(spark, data_dir), folder, cache
    )
    return _export_draft(ingestion, Run.of("draft", load_time), folder, sandbox)


def industry_draft_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
    sandbox: PackageTable | None = None,
) -> DataFrame:
    """Export the industry figures to CSV, using exact label matching and including partial-year totals.

    Returns the rows read back from the export. If a ``sandbox`` table is given, the figures are also appended to it.
    """
    folder = f"{resolve_output_dir(spark, out_dir, 'draft')}/industry_draft"
    ingestion = ingest_reports(
        INDUSTRY_DRAFT, Sources.recorded(spark, data_dir), folder
    )
    return _export_draft(ingestion, Run.of("draft", load_time), folder, sandbox)


def total_draft_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
    sandbox: PackageTable | None = None,
) -> DataFrame:
    """Load the economy-wide indicators into a sandbox, skipping footnoted months and using one rate pair per file."""
    folder = f"{resolve_output_dir(spark, out_dir, 'draft')}/total_sandbox"
    return load_recorded_sites(TOTAL_DRAFT, spark, data_dir, folder, load_time, sandbox)


def materialize_ingestion(
    ingestion: IngestionResult, run: Run, folder: str
) -> DataFrame:
    """Write the ingestion's rejects and return its figures, checkpointed to avoid recomputation."""
    figures, _ = run_concurrently(
        ingestion.visits.sparkSession,
        lambda: checkpoint(ingestion.figures()),
        lambda: append(ingestion.rejects(), f"{folder}/rejects", run.label),
    )
    return figures


def _export_draft(
    ingestion: IngestionResult, run: Run, folder: str, sandbox: PackageTable | None
) -> DataFrame:
    figures = materialize_ingestion(ingestion, run, folder)
    export_df = ingestion.layout.mart.conform(figures, CSV_PACKAGE_ID, run.load_time)
    if export_df.isEmpty():
        log.warning(
            "No figures for mart %s; the last export stands.",
            ingestion.layout.mart.name,
        )
        return export_df
    if sandbox:
        publish(figures, sandbox, run, folder)
    return export_csv(export_df, folder)
