"""Quarantine invalid values: drop the affected data and build the matching reject records.

A reject's ``scope`` identifies what was dropped: a ``cell``, ``row``, ``column``, the ``rest_of_file``, the
whole ``file``, a ``link`` that resolved to no file, or a listing ``page`` and everything it would have linked to.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import count_if, explode, expr, lit

from sheetmart.operators.grid import join_by_sheet


def fault(
    scope: str,
    reason: str,
    sheet: str = "sheet_idx",
    row: str = "NULL",
    col: str = "NULL",
    raw: str = "NULL",
) -> Column:
    """Build a struct describing an error. ``sheet``, ``row``, ``col`` and the ``raw`` value are SQL expressions."""
    return expr(
        f"struct(int({sheet}) AS sheet_idx, int({row}) AS row_idx, int({col}) AS col_idx, "
        f"'{scope}' AS scope, '{reason}' AS reason, string({raw}) AS raw)"
    )


def faults_to_rejects(readings: DataFrame) -> DataFrame:
    """Return one reject per distinct non-null entry in the readings' ``faults`` arrays."""
    faults = readings.select(
        "source_id", "publisher_id", explode("faults").alias("fault")
    )
    return (
        faults.filter("fault IS NOT NULL")
        .select("source_id", "publisher_id", "fault.*")
        .distinct()
    )


def build_source_rejects(
    sources: DataFrame, scope: str, reason: Column, raw: Column | None = None
) -> DataFrame:
    """Return one reject per file or link that failed entirely."""
    null_location_cols = (
        expr(f"int(NULL) AS {name}") for name in ("sheet_idx", "row_idx", "col_idx")
    )
    return sources.select(
        "source_id",
        "publisher_id",
        *null_location_cols,
        lit(scope).alias("scope"),
        reason.alias("reason"),
        lit(raw).cast("string").alias("raw"),
    )


def drop_invalid_sheets(readings: DataFrame, is_invalid: Column) -> DataFrame:
    """Drop all readings from any sheet that contains an invalid reading."""
    invalid_sheets = (
        readings.filter(is_invalid)
        .select("source_id", "sheet_idx", "n_rows")
        .distinct()
    )
    return join_by_sheet(readings, invalid_sheets, "left_anti")


def drop_from_first_error(
    readings: DataFrame, is_invalid: Column, order: Sequence[str]
) -> DataFrame:
    """Drop each workbook's first invalid reading and all later ones. Expects only a few readings per sheet column."""
    window = (
        Window.partitionBy("source_id")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        readings.withColumn("errors", count_if(is_invalid).over(window))
        .filter("errors = 0")
        .drop("errors")
    )
