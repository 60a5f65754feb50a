"""Layout for lending to four industries: labelled rows under month headers, each with an amount and a share."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, expr, inline, lit, when

from sheetmart.functions.literals import lookup, record
from sheetmart.functions.numbers import plain_number
from sheetmart.functions.periods import (
    MONTHS_IN_YEAR,
    count_months,
    has_four_digit_year,
    has_period_prefix,
    prefix_period,
    year_end,
)
from sheetmart.functions.text import normalize_label, squeeze, strip_ordinal
from sheetmart.layouts.base import Layout, cell_lineage
from sheetmart.marts import FIGURE_KEY, INDUSTRY
from sheetmart.operators import grid
from sheetmart.operators.derive import derive_columns
from sheetmart.operators.precedence import keep_first
from sheetmart.operators.quarantine import drop_invalid_sheets, fault, faults_to_rejects
from sheetmart.operators.rollups import expand_to_month_and_year
from sheetmart.sources.codes import CodeLists

# Sheet and row positions in the report, and its markers for amounts, cumulative totals and missing values.
SHEET = grid.SheetSelector("Выдано", exact=True)
HEADER_ROWS = {"month": 3, "measure": 4}
FIRST_BODY_ROW = 5
AMOUNT_SUFFIX = "Сумма"
CUMULATIVE_PREFIX = "за"
PLACEHOLDER = "-"


def headers(rows: DataFrame) -> DataFrame:
    """Return each column's two header levels and its ``name``, which is ``col_<n>`` if a level is missing."""
    levels = {level: grid.is_row_at(row_idx) for level, row_idx in HEADER_ROWS.items()}
    columns = grid.flatten_header_columns(
        grid.pick_rows(rows, SHEET, **levels), list(levels)
    )
    return columns.withColumn(
        "name", expr("coalesce(month || '_' || measure, 'col_' || col_idx)")
    )


def select_measure_columns(rows: DataFrame) -> DataFrame:
    """Return the amount columns with their ``header``. Duplicate headers get a suffix, which excludes them."""
    header = col("header")
    return (
        headers(rows.filter(col("row_idx") < FIRST_BODY_ROW))
        .withColumn("header", grid.unique_name("name"))
        .filter(
            (col("col_idx") > 0)
            & header.endswith(AMOUNT_SUFFIX)
            & ~header.startswith(CUMULATIVE_PREFIX)
        )
    )


def extract_amount_cells(rows: DataFrame) -> DataFrame:
    """Return the non-empty amount cells of all industries; ``amount`` is null for non-numeric values."""
    return _parse_amounts(
        grid.unpivot(
            _extract_industry_rows(rows), select_measure_columns(rows), "header"
        )
    ).selectExpr(
        "source_id",
        "publisher_id",
        "row_idx",
        "col_idx",
        "label",
        "header",
        "text AS value_text",
        "amount",
    )


def _extract_industry_rows(rows: DataFrame) -> DataFrame:
    return grid.get_body_rows(rows, SHEET, FIRST_BODY_ROW).withColumn(
        "label", squeeze("label")
    )


def _parse_amounts(cells: DataFrame) -> DataFrame:
    text = col("text")
    return derive_columns(cells.filter(text != PLACEHOLDER), amount=plain_number(text))


def _filter_valid_readings(readings: DataFrame) -> DataFrame:
    return drop_invalid_sheets(
        readings.filter("NOT long_year"), expr("period IS NULL OR amount IS NULL")
    )


def _origin() -> Column:
    """Build the lineage key: a single cell for a month, or one spelling of a label in one report for a year."""
    cell_expr = "if(period_type = 'month', struct(col_idx, row_idx), NULL)"
    return expr(f"struct(first_visit AS visit, label, {cell_expr} AS cell)")


@dataclass(frozen=True)
class IndustryLayout(Layout):
    """Rejects a workbook if a tracked industry has a non-numeric value or any value is under an invalid month.

    Yearly totals are aggregated per workbook and label spelling, and include duplicate months unless
    ``dedup_before_rollup`` is set. With ``exact_labels``, a label's case and ordinal prefix must also match.
    """

    exact_labels: bool = False
    complete_years_only: bool = True
    dedup_before_rollup: bool = False

    mart = INDUSTRY
    issued_sheet = SHEET
    period_row = HEADER_ROWS["month"]

    def period(self, label: Column) -> Column:
        return prefix_period(label)

    def row_keywords(self, code_lists: CodeLists) -> list[str]:
        return [
            code.match_text
            for code in code_lists.of(INDUSTRY.name, draft=self.exact_labels)
        ]

    def amount_columns(self, rows: DataFrame, code_lists: CodeLists) -> DataFrame:
        return select_measure_columns(rows).select("source_id", "col_idx")

    def traced_readings(self, rows: DataFrame, code_lists: CodeLists) -> DataFrame:
        header = col("header")
        months = derive_columns(
            select_measure_columns(rows),
            period=self.period(header),
            long_year=has_four_digit_year(header),
        )
        months = months.filter(has_period_prefix(header) | col("long_year"))
        value_cell = {"row": "row_idx", "col": "col_idx", "raw": "text"}
        header_cell = {"row": str(self.period_row), "col": "col_idx", "raw": "month"}
        validation_error = (
            when(col("long_year"), fault("column", "four_digit_year", **header_cell))
            .when(col("period").isNull(), fault("file", "bad_month", **value_cell))
            .when(col("amount").isNull(), fault("file", "bad_amount", **value_cell))
        )
        body_rows = derive_columns(
            _extract_industry_rows(rows), type=self._type_of_label(code_lists)
        )
        # Untracked industries are only needed to detect values under an invalid month.
        pair_filter = "type IS NOT NULL OR column.period IS NULL"
        return _parse_amounts(
            grid.unpivot(
                body_rows, months, "period", "long_year", "month", pairs=pair_filter
            )
        ).select(
            *grid.SHEET_COLUMNS,
            "row_idx",
            "col_idx",
            "period",
            "long_year",
            "type",
            "label",
            "amount",
            array(validation_error).alias("faults"),
            array(cell_lineage(col("amount"))).alias("cells"),
        )

    def facts(self, readings: DataFrame, code_lists: CodeLists) -> DataFrame:
        valid_readings = _filter_valid_readings(readings)
        return valid_readings.select(
            "source_id",
            "publisher_id",
            "row_idx",
            "col_idx",
            "period",
            "type",
            "label",
            "amount",
        )

    def traced_figures(self, facts: DataFrame) -> DataFrame:
        group_cols = ["publisher_id", "first_visit", "type", "label"]
        position_cols = ["col_idx", "row_idx"]
        monthly = facts.select(*group_cols, "period", "amount", *position_cols)
        rollup_input = (
            keep_first(monthly, [*group_cols, "period"], position_cols)
            if self.dedup_before_rollup
            else monthly
        )
        yearly = rollup_input.groupBy(
            *group_cols, year_end("period").alias("period")
        ).agg(
            F.sum("amount").alias("amount"), count_months("period").alias("month_count")
        )
        if self.complete_years_only:
            yearly = yearly.filter(col("month_count") == MONTHS_IN_YEAR)
        candidates = monthly.withColumn("period_type", lit("month")).unionByName(
            yearly.drop("month_count").withColumn("period_type", lit("year")),
            allowMissingColumns=True,
        )
        return keep_first(
            candidates, FIGURE_KEY, ["first_visit", *position_cols, "label"]
        ).withColumns(
            {
                "type_description": strip_ordinal("label"),
                "rate": expr("double(NULL)"),
                "origin": _origin(),
            }
        )

    def contributions(self, readings: DataFrame) -> DataFrame:
        valid_readings = _filter_valid_readings(readings)
        if self.dedup_before_rollup:
            valid_readings = keep_first(
                valid_readings,
                ["source_id", "type", "label", "period"],
                ["col_idx", "row_idx"],
            )
        return expand_to_month_and_year(valid_readings).select(
            *FIGURE_KEY, _origin().alias("origin"), "source_id", "cells"
        )

    def rejects(
        self, rows: DataFrame, readings: DataFrame, code_lists: CodeLists
    ) -> DataFrame:
        """Return the base rejects plus one for each tracked industry missing from a workbook's sheet."""
        codes = code_lists.of(INDUSTRY.name, draft=self.exact_labels)
        matched_type = when(
            col("row_idx") >= FIRST_BODY_ROW, self._type_of_label(code_lists)
        )
        missing_industries = (
            rows.filter(SHEET.matches())
            .withColumn("label", squeeze("label"))
            .groupBy("source_id", "publisher_id", "sheet_idx")
            .agg(collect_set(matched_type).alias("found"))
            .select(
                "*",
                inline(
                    array(
                        *(
                            record(type=code.type, label=code.match_text)
                            for code in codes
                        )
                    )
                ),
            )
            .filter("NOT array_contains(found, type)")
            .withColumn("faults", array(fault("row", "missing_row", raw="label")))
        )
        return (
            super()
            .rejects(rows, readings, code_lists)
            .unionByName(faults_to_rejects(missing_industries))
        )

    def _type_of_label(self, code_lists: CodeLists) -> Column:
        type_by_label = {
            code.match_text: code.type
            for code in code_lists.of(INDUSTRY.name, draft=self.exact_labels)
        }
        return lookup(
            col("label") if self.exact_labels else normalize_label("label"),
            type_by_label,
        )
