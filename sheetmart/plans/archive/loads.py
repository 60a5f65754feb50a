"""Load the marts from the archive of decoded workbooks, where a lower ``source_id`` means an earlier visit."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmart.concurrency import run_concurrently
from sheetmart.layouts.base import Layout
from sheetmart.layouts.presets import (
    AGRI_LAYOUT,
    INDUSTRY_LAYOUT,
    LAYOUTS,
    TOTAL_LAYOUT,
)
from sheetmart.marts import DEFAULT_LOAD_TIME, INDUSTRY
from sheetmart.operators.grid import pack_rows, with_row_labels
from sheetmart.plans.archive.sheets import read_cells, read_rows
from sheetmart.sinks.packages import (
    PackageWriter,
    PackageTable,
    PublishResult,
    Run,
    open_package_table,
)
from sheetmart.sinks.stored import append, stash
from sheetmart.sources.codes import CodeLists, read_code_lists
from sheetmart.workspace import checkpoint, resolve_output_dir


def load_from_cells(
    layout: Layout,
    cells: DataFrame,
    code_lists: CodeLists,
    table: PackageTable,
    run: Run,
    mart_dir: str,
) -> PublishResult:
    """Publish the figures from one mart's workbooks as a package, and write the rejects under ``mart_dir``."""
    writer = PackageWriter(cells.sparkSession, table, run, mart_dir)
    if published := writer.resume():
        return published
    readings = checkpoint(layout.readings(pack_rows(cells), code_lists))

    def write_rejects() -> None:
        append(
            layout.rejects(with_row_labels(cells), readings, code_lists),
            f"{mart_dir}/archive_rejects",
            run.label,
        )

    return writer.start(
        layout.figures(with_archive_visit_order(layout.facts(readings, code_lists))),
        write_rejects,
    )


def with_archive_visit_order(df: DataFrame) -> DataFrame:
    """Add visit columns to readings or facts. Each archived workbook was visited once, in ``source_id`` order."""
    return df.selectExpr(
        "*", "source_id AS first_visit", "source_id AS last_visit", "1 AS visits"
    )


def agri_report_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each workbook's agricultural lending by month, business size and currency, with monthly totals."""
    return _facts(AGRI_LAYOUT, spark, data_dir)


def industry_report_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each workbook's monthly amounts for the four tracked industries; any invalid value rejects the file."""
    code_lists = read_code_lists(spark, data_dir)
    # The readings are used twice: to find the rejected workbooks, and to build facts from the valid ones.
    readings = stash(
        INDUSTRY_LAYOUT.readings(read_rows(spark, data_dir, INDUSTRY), code_lists).drop(
            "faults"
        )
    )
    return INDUSTRY_LAYOUT.facts(readings, code_lists)


def total_report_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each workbook's nine monthly economy-wide indicators with rates, stopping at its first invalid value."""
    return _facts(TOTAL_LAYOUT, spark, data_dir)


def agri_mart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Publish agricultural lending per month and complete year from the archive, and return the package."""
    return _load(AGRI_LAYOUT, spark, data_dir, out_dir, load_time)


def industry_mart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Publish lending to four industries per month and complete year from the archive, and return the package."""
    return _load(INDUSTRY_LAYOUT, spark, data_dir, out_dir, load_time)


def total_mart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Publish the nine economy-wide indicators per month from the archive, and return the package."""
    return _load(TOTAL_LAYOUT, spark, data_dir, out_dir, load_time)


def bad_value_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return every cell whose invalid value causes data to be dropped, with the scope of the rejection.

    The persisted rejects table also includes missing sheets and rows, and columns with four-digit years.
    """
    code_lists = read_code_lists(spark, data_dir)
    quarantine_dir = resolve_output_dir(spark, out_dir, "quarantine")

    def write_rejects(layout: Layout) -> DataFrame:
        cells = read_cells(spark, data_dir, layout.mart)
        readings = checkpoint(layout.readings(pack_rows(cells), code_lists))
        rejects = layout.rejects(with_row_labels(cells), readings, code_lists)
        stored_rejects = append(
            rejects, f"{quarantine_dir}/{layout.mart.name}/quarantine", "archive"
        )
        return stored_rejects.selectExpr("*", f"'{layout.mart.name}' AS mart")

    return (
        reduce(
            DataFrame.unionByName,
            run_concurrently(
                spark, *(partial(write_rejects, layout) for layout in LAYOUTS)
            ),
        )
        .filter("reason IN ('bad_amount', 'bad_month', 'bad_rate')")
        # Deduplicate: on a sheet used for both amounts and rates, the same cell can be rejected as both.
        .groupBy(
            "source_id",
            "sheet_idx",
            "row_idx",
            "col_idx",
            "publisher_id",
            "mart",
            "scope",
            "raw",
        )
        .agg(F.min("reason").alias("reason"))
        .select(
            "source_id",
            "sheet_idx",
            "row_idx",
            "col_idx",
            "publisher_id",
            "mart",
            "scope",
            "reason",
            "raw",
        )
    )


def _facts(layout: Layout, spark: SparkSession, data_dir: str) -> DataFrame:
    code_lists = read_code_lists(spark, data_dir)
    return layout.facts(
        layout.readings(read_rows(spark, data_dir, layout.mart), code_lists), code_lists
    )


def _load(
    layout: Layout,
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    load_time: datetime,
) -> DataFrame:
    mart_dir = (
        f"{resolve_output_dir(spark, out_dir, 'archive-load')}/{layout.mart.name}"
    )
    table = open_package_table(spark, data_dir, layout.mart, mart_dir)
    cells = read_cells(spark, data_dir, layout.mart)
    run = Run.of("archive", load_time)
    published = load_from_cells(
        layout, cells, read_code_lists(spark, data_dir), table, run, mart_dir
    )
    return table.read_package(published.package_id)
