"""Change detection for the economy-wide figures: find new or revised values since the previous snapshot."""

import logging
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from sheetmart.concurrency import run_concurrently
from sheetmart.functions.web import succeeded
from sheetmart.layouts.presets import TOTAL_CHANGE_CHECK
from sheetmart.marts import DEFAULT_LOAD_TIME, TOTAL
from sheetmart.operators.skew import allow_skew_join_split
from sheetmart.plans.sites.drafts import CSV_PACKAGE_ID, materialize_ingestion
from sheetmart.plans.sites.harvest import Sources, ingest_reports
from sheetmart.sinks.change_log import ChangeLog
from sheetmart.sinks.formats import CSV
from sheetmart.sinks.packages import Run
from sheetmart.sinks.stored import append
from sheetmart.sources.snapshots import (
    parse_snapshots,
    snapshot_rejects,
    get_valid_snapshot_rows,
)
from sheetmart.sources.tables import read_optional_table, repartition_small_scan
from sheetmart.workspace import checkpoint, resolve_output_dir

log = logging.getLogger(__name__)


def read_snapshots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read each publisher's previous CSV snapshot as typed rows.

    A missing snapshot is treated as empty. Malformed files and lines are written to a rejects table.
    """
    files = read_optional_table(spark, data_dir, "snapshot_files")
    lines = checkpoint(parse_snapshots(repartition_small_scan(files, "publisher_id")))
    append(
        snapshot_rejects(lines),
        f"{resolve_output_dir(spark, out_dir, 'snapshots')}/snapshot_rejects",
        "all",
    )
    return get_valid_snapshot_rows(lines)


def total_change_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Write a CSV of the figures that are new or revised since the snapshot, then replace the snapshot.

    The first run in an output folder uses the snapshot files in ``data_dir`` as its baseline. Publishers with
    a failed listing page are skipped; otherwise their missing figures would be reported as new on the next run.
    """
    folder = f"{resolve_output_dir(spark, out_dir, 'change-feed')}/total_changes"
    sources = Sources.recorded(spark, data_dir)
    failed_pages = sources.pages.filter(~coalesce(succeeded(), lit(False)))
    eligible_pages = sources.pages.join(
        allow_skew_join_split(failed_pages.select("publisher_id").distinct()),
        "publisher_id",
        "left_anti",
    )
    # Failed pages yield no links, but are retained so that each is recorded as a reject.
    sources = replace(sources, pages=eligible_pages.unionByName(failed_pages))
    figures, initial_snapshot = run_concurrently(
        spark,
        lambda: materialize_ingestion(
            ingest_reports(TOTAL_CHANGE_CHECK, sources, folder),
            Run.of("check", load_time),
            folder,
        ),
        lambda: read_snapshots(spark, data_dir, folder),
    )

    change_log = ChangeLog(spark, TOTAL, folder, CSV, initial=initial_snapshot)
    if figures.isEmpty():
        log.warning("No current figures; the snapshot stands.")
        return change_log.changes.read([])
    changes = change_log.check(TOTAL.conform(figures, CSV_PACKAGE_ID, load_time))
    log.info(
        "Change check: %(new)d new and %(changed)d changed figures.",
        change_log.last_counts(),
    )
    return changes
