"""Detect report layout drift by comparing each workbook's amount column count between runs.

A load does not fail when a publisher renames a header or a sheet; it silently publishes fewer figures.
"""

from collections import Counter
from collections.abc import Sequence
from functools import partial, reduce
from itertools import batched, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, create_map, expr, lit, try_element_at

from sheetmart.concurrency import run_concurrently
from sheetmart.functions.literals import wall_clock
from sheetmart.layouts.base import Layout
from sheetmart.layouts.presets import LAYOUTS
from sheetmart.operators.skew import allow_skew_join_split, with_group_totals
from sheetmart.plans.sites.backfill import DownloadArchive
from sheetmart.plans.sites.harvest import Sources, prepare_decoded_rows
from sheetmart.sinks.packages import Run
from sheetmart.sinks.stored import CountedTable, StoredTable
from sheetmart.sources.decoded import DecodedWorkbookCache
from sheetmart.sources.tables import read_table
from sheetmart.workspace import resolve_output_dir

ALERTS = ("lost", "empty", "narrowed")

_PUBLISHER_RUN_KEY = ["mart", "publisher_id", "load_date"]
_LOG_SCHEMA = "publisher_id bigint, url string, sha256 string, amount_columns bigint, load_date timestamp_ntz"
_ALERT_TYPE_SQL = """
    CASE WHEN amount_columns IS NULL THEN 'lost'
         WHEN amount_columns = 0 AND previous_columns IS DISTINCT FROM 0 THEN 'empty'
         WHEN amount_columns < previous_columns THEN 'narrowed' END
"""


def layout_alerts(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Return workbooks in ``actual`` that regressed from ``expected``, per mart, publisher, ``load_date`` and URL.

    A workbook is ``lost`` if its URL is no longer linked or returns no readable file with the required sheets. It is
    ``empty`` if it unexpectedly has no amount columns, and ``narrowed`` if it has fewer than expected. Added columns
    are normal with each new month and raise no alert. ``publisher_share`` is the fraction of the publisher's
    workbooks with an alert in that run: a value near 1 indicates a template or site change rather than one bad file.
    """
    join_keys = [*_PUBLISHER_RUN_KEY, "url"]
    baseline = expected.selectExpr(
        *join_keys, "sha256 AS previous_sha256", "amount_columns AS previous_columns"
    )
    classified = actual.join(baseline, join_keys, "full").withColumn(
        "alert", expr(_ALERT_TYPE_SQL)
    )
    has_alert = col("alert").isNotNull()
    aggregations = {
        "n_workbooks": (F.sum, lit(1)),
        "n_alerts": (F.sum, has_alert.cast("int")),
    }
    output_cols = (
        "alert",
        "previous_columns",
        "amount_columns",
        "previous_sha256",
        "sha256",
    )
    with_totals = with_group_totals(
        classified, _PUBLISHER_RUN_KEY, "url", **aggregations
    )
    return with_totals.filter(has_alert).selectExpr(
        *join_keys, *output_cols, "n_alerts / n_workbooks AS publisher_share"
    )


def record_alerts(spark: SparkSession, folder: str, mart: str, run: Run) -> Counter:
    """Compare a monthly run's workbook log with the previous run's and return alert counts by type.

    Alerts are written to ``<folder>/<mart>/layout_alerts``. A run that failed before writing its log has no alerts.
    """
    workbook_log = StoredTable(spark, f"{folder}/{mart}/workbooks", _LOG_SCHEMA)
    count_exprs = {
        alert_type: count_if(col("alert") == alert_type) for alert_type in ALERTS
    }
    alerts = CountedTable(spark, f"{folder}/{mart}/layout_alerts", **count_exprs)
    if workbook_log.find(run.label):
        previous_label = max(
            (part.label for part in workbook_log.parts() if part.label < run.label),
            default="",
        )
        run_cols = {"mart": lit(mart), "load_date": wall_clock(run.load_time)}
        actual, expected = (
            workbook_log.read_labels(label).withColumns(run_cols)
            for label in (run.label, previous_label)
        )
        alerts.write(layout_alerts(actual, expected), run.label)
    return Counter(
        {
            alert_type: n
            for alert_type, n in alerts.counts(run.label).items()
            if n and alert_type in ALERTS
        }
    )


def layout_change_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the recorded downloads month by month and return the ``lost``, ``empty`` and ``narrowed`` alerts.

    Each monthly run is compared with the previous one; see ``layout_alerts``. Nothing is published. Reruns with the
    same output folder are incremental: they log only new months and decode only uncached content.
    """
    folder = f"{resolve_output_dir(spark, out_dir, 'dry-run')}/layout_watch"
    archive = DownloadArchive(
        read_table(spark, data_dir, "payloads"), f"{folder}/index"
    )
    archive.catch_up()
    sources = Sources.recorded(spark, data_dir)
    runs = archive.runs("watch")
    log_tasks = (
        partial(_log_workbooks, layout, sources, archive, runs, folder)
        for layout in LAYOUTS
    )
    workbooks = reduce(DataFrame.unionByName, run_concurrently(spark, *log_tasks))

    next_run_map = create_map(
        *(wall_clock(run.load_time) for pair in pairwise(runs) for run in pair)
    )
    next_load_date = try_element_at(
        next_run_map.cast("map<timestamp_ntz, timestamp_ntz>"), "load_date"
    )
    return layout_alerts(
        workbooks,
        workbooks.withColumn("load_date", next_load_date).filter(
            "load_date IS NOT NULL"
        ),
    )


def _log_workbooks(
    layout: Layout,
    sources: Sources,
    archive: DownloadArchive,
    runs: Sequence[Run],
    folder: str,
    per_pass: int = 12,
) -> DataFrame:
    """Log the workbooks of pending runs and return the full log. Each batch is stored under its last run's label."""
    spark = sources.pages.sparkSession
    mart = layout.mart.name
    workbook_log = StoredTable(spark, f"{folder}/{mart}/workbooks", _LOG_SCHEMA)
    cache = DecodedWorkbookCache(spark, f"{folder}/{mart}/decoded", layout.sheets)
    last_logged_label = max((part.label for part in workbook_log.parts()), default="")
    for batch in batched(
        (run for run in runs if run.label > last_logged_label), per_pass
    ):
        visits, resolved, decoded = archive.replay(
            layout.mart, sources.pages, cache, batch
        )
        workbooks = layout.workbooks(
            prepare_decoded_rows(decoded.withColumnRenamed("sha256", "source_id")),
            sources.code_lists,
        )
        resolved_visits = visits.join(
            resolved.filter("problem IS NULL"), ["url", "load_date"]
        )
        log_entries = resolved_visits.join(
            allow_skew_join_split(workbooks), "source_id"
        ).withColumnRenamed("source_id", "sha256")
        workbook_log.write(
            log_entries.select(workbook_log.read([]).columns), batch[-1].label
        )
    return workbook_log.read().withColumn("mart", lit(mart))
