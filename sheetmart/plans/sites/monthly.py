"""Monthly entry point that runs all three loads independently and is safe to rerun."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, astuple, dataclass, replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from sheetmart.concurrency import run_concurrently
from sheetmart.functions.literals import wall_clock
from sheetmart.layouts.presets import get_layout
from sheetmart.marts import DEFAULT_LOAD_TIME, MARTS
from sheetmart.plans.sites.harvest import Sources
from sheetmart.plans.sites.loads import load_from_sites
from sheetmart.sinks.packages import (
    EmptyLoadError,
    PackageTable,
    Run,
    open_package_table,
)
from sheetmart.sinks.stored import StoredTable
from sheetmart.workspace import resolve_output_dir

log = logging.getLogger(__name__)

_OUTCOME_SCHEMA = (
    "mart string, status string, package_id bigint, links bigint, loaded bigint, refused bigint, workbooks bigint, "
    "amount_columns bigint, rejects bigint, error string"
)


@dataclass(frozen=True)
class LoadOutcome:
    """The result of one mart's load. ``status`` is ``published``, ``already_published``, ``empty`` or ``failed``."""

    mart: str
    status: str
    package_id: int | None = None
    links: int | None = None
    loaded: int | None = None
    refused: int | None = None
    workbooks: int | None = None
    amount_columns: int | None = None
    rejects: int | None = None
    error: str | None = None


def run_log(spark: SparkSession, folder: str, mart: str) -> StoredTable:
    """Return a mart's run log table, which has one row per load attempt."""
    return StoredTable(
        spark, f"{folder}/{mart}/run_log", f"{_OUTCOME_SCHEMA}, load_date timestamp_ntz"
    )


def run_monthly_loads(
    sources: Sources,
    tables: Sequence[PackageTable],
    load_time: datetime,
    folder: str,
    prepare: Callable[[PackageTable], None] | None = None,
) -> list[LoadOutcome]:
    """Load each table's mart from the sites. A failure, even in ``prepare``, is logged and does not stop other loads.

    ``load_time`` identifies the run: a rerun with the same value executes only the unfinished loads.
    """
    loads = (
        partial(_attempt, sources, table, Run.of("sites", load_time), folder, prepare)
        for table in tables
    )
    return run_concurrently(sources.pages.sparkSession, *loads)


def raise_on_failures(outcomes: Sequence[LoadOutcome]) -> None:
    if failures := [outcome for outcome in outcomes if outcome.status == "failed"]:
        raise RuntimeError(f"Loads failed: {failures}")


def monthly_run_all(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Run the monthly loads with a simulated restart, and return control totals of new rows per mart and publisher.

    The first pass stops after publishing one mart, and the second reruns all the loads. The result is the same
    as for a single call to ``run_monthly_loads``.
    """
    folder = resolve_output_dir(spark, out_dir, "monthly")
    sources = Sources.recorded(spark, data_dir)
    tables = [
        open_package_table(spark, data_dir, mart, f"{folder}/{mart.name}")
        for mart in MARTS
    ]
    run_monthly_loads(sources, tables[:1], load_time, folder)
    outcomes = run_monthly_loads(sources, tables, load_time, folder)
    raise_on_failures(outcomes)

    new_figures = (
        table.mart.as_figures(table.read_package(outcome.package_id))
        for table, outcome in zip(tables, outcomes)
    )
    return (
        reduce(DataFrame.unionByName, new_figures)
        .groupBy("mart", "publisher_id", "package_id", "load_date")
        .agg(
            count("*").alias("row_count"),
            count_if(col("period_type") == "year").alias("year_rows"),
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
            F.sum("amount").alias("amount_sum"),
        )
    )


def monthly_load_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Run the monthly loads and return the run log's counts for every package published in the output directory.

    Compared with earlier months, a drop in ``amount_columns`` or a rise in ``rejects`` indicates that a report
    layout or site has changed.
    """
    folder = resolve_output_dir(spark, out_dir, "monthly")
    tables = [
        open_package_table(spark, data_dir, mart, f"{folder}/{mart.name}")
        for mart in MARTS
    ]
    raise_on_failures(
        run_monthly_loads(Sources.recorded(spark, data_dir), tables, load_time, folder)
    )
    attempts = reduce(
        DataFrame.unionByName,
        (run_log(spark, folder, mart.name).read() for mart in MARTS),
    )
    return attempts.filter("status = 'published'").drop("status", "error")


def _attempt(
    sources: Sources,
    table: PackageTable,
    run: Run,
    folder: str,
    prepare: Callable[[PackageTable], None] | None,
) -> LoadOutcome:
    spark = sources.pages.sparkSession
    mart = table.mart.name
    log_table = run_log(spark, folder, mart)
    published_label = f"{run.label}.published"
    try:
        if log_table.find(published_label):
            logged_outcome = (
                log_table.read_labels(published_label).drop("load_date").first()
            )
            return replace(LoadOutcome(*logged_outcome), status="already_published")
        if prepare:
            prepare(table)
        report = load_from_sites(
            get_layout(table.mart), sources, table, run, f"{folder}/{mart}"
        )
        outcome = LoadOutcome(
            mart, "published" if report.loaded else "empty", **asdict(report)
        )
    except Exception as exc:
        log.exception("The load of mart %s failed.", mart)
        outcome = LoadOutcome(
            mart,
            "empty" if isinstance(exc, EmptyLoadError) else "failed",
            error=str(exc),
        )
    entry = spark.createDataFrame([astuple(outcome)], _OUTCOME_SCHEMA)
    label = published_label if outcome.status == "published" else None
    log_table.write(entry.withColumn("load_date", wall_clock(run.load_time)), label)
    return outcome
