"""Agricultural lending layout: one data row under a three-level header of month, business size and currency."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, max_by, when

from sheetmart.functions.literals import lookup
from sheetmart.functions.numbers import (
    to_cents,
    local_number,
    round_exact,
    round_scaled,
)
from sheetmart.functions.periods import MONTHS_IN_YEAR, named_period
from sheetmart.functions.text import squeeze
from sheetmart.layouts.base import Layout, cell_lineage
from sheetmart.marts import AGRI, FIGURE_KEY, TOTAL_TYPE
from sheetmart.operators import grid
from sheetmart.operators.derive import derive_columns
from sheetmart.operators.precedence import keep_first, keep_last
from sheetmart.operators.quarantine import fault
from sheetmart.operators.rollups import (
    expand_to_month_and_year,
    with_total_rows,
    with_yearly_rollup,
)
from sheetmart.sources.codes import CodeLists

# Location of the sheet, headers and data row in the report.
SHEET = grid.SheetSelector("Выдано", exact=True)
HEADER_ROWS = {"month": 4, "size": 5, "currency": 6}
FIRST_BODY_ROW = 7
ROW_KEYWORD = "сельское"


def headers(rows: DataFrame, *extra: Column, **other_rows: Column) -> DataFrame:
    """Return each column's three header levels and its flattened ``name``, which is null if any level is missing."""
    levels = {level: grid.is_row_at(row_idx) for level, row_idx in HEADER_ROWS.items()}
    columns = grid.flatten_header_columns(
        grid.pick_rows(rows, SHEET, **levels, **other_rows), list(levels), *extra
    )
    return columns.withColumn("name", expr("month || ' | ' || size || ' ' || currency"))


def select_monthly_columns(columns: DataFrame, code_lists: CodeLists) -> DataFrame:
    """Keep the columns that represent a single month and a known category, adding ``period`` and ``type``."""
    type_by_label = {
        code.match_text: code.type
        for code in code_lists.of(AGRI.name)
        if code.type != TOTAL_TYPE
    }
    candidates = columns.filter(
        "col_idx > 0 AND NOT contains(month || size || currency, '|')"
    )
    parsed = derive_columns(
        candidates,
        period=named_period("month"),
        type=lookup(expr("size || ' ' || currency"), type_by_label),
    )
    return parsed.filter("type IS NOT NULL AND period IS NOT NULL")


def extract_sector_series(rows: DataFrame, code_lists: CodeLists) -> DataFrame:
    """Extract monthly amounts for all sectors, not only agriculture. Blank and non-numeric cells are skipped."""
    body = grid.get_body_rows(rows, SHEET, FIRST_BODY_ROW).withColumn(
        "sector", squeeze("label")
    )
    group_keys = ["source_id", "publisher_id", "row_idx", "period", "type", "sector"]
    columns = select_monthly_columns(
        headers(rows.filter(col("row_idx") < FIRST_BODY_ROW)), code_lists
    )
    non_blank_cells = grid.unpivot(body, columns, "period", "type").filter(
        "trim(text) != ''"
    )
    return (
        derive_columns(non_blank_cells, amount=local_number(col("text")))
        .filter("amount IS NOT NULL")
        .groupBy(*group_keys)
        .agg(
            F.max("col_idx").alias("col_idx"),
            max_by("amount", "col_idx").alias("amount"),
        )
    )


@dataclass(frozen=True)
class AgriLayout(Layout):
    """Layout of the agricultural lending report. Blanks count as zero; a non-numeric value rejects only its own cell.

    By default the yearly rollup sums the months of every report, so a month present in two reports is counted
    twice. This keeps new packages comparable with stored ones. Set ``dedup_before_rollup`` to sum the
    deduplicated months instead.
    """

    complete_years_only: bool = True
    dedup_before_rollup: bool = False
    group_separators: str = " "

    mart = AGRI
    issued_sheet = SHEET
    period_row = HEADER_ROWS["month"]

    def period(self, label: Column) -> Column:
        return named_period(label)

    def row_keywords(self, code_lists: CodeLists) -> list[str]:
        return [ROW_KEYWORD]

    def amount_columns(self, rows: DataFrame, code_lists: CodeLists) -> DataFrame:
        columns = headers(rows.filter(col("row_idx") < FIRST_BODY_ROW))
        return select_monthly_columns(columns, code_lists).select(
            "source_id", "col_idx"
        )

    def traced_readings(self, rows: DataFrame, code_lists: CodeLists) -> DataFrame:
        columns = headers(
            rows,
            col("sector.row_idx"),
            grid.get_cell_text("sector", col("col_idx")).alias("text"),
            sector=grid.label_matches(ROW_KEYWORD),
        )
        parsed_amount = local_number(expr("coalesce(text, '')"), self.group_separators)
        is_row_missing = col("row_idx").isNull()
        fault_expr = when(
            is_row_missing, fault("file", "missing_row", raw=f"'{ROW_KEYWORD}'")
        ).when(
            col("amount").isNull(),
            fault("cell", "bad_amount", row="row_idx", col="col_idx", raw="text"),
        )
        return (
            select_monthly_columns(columns, code_lists)
            .withColumn("amount", when(~is_row_missing, parsed_amount))
            .withColumn("faults", array(fault_expr))
            .withColumn("cells", array(cell_lineage(round_exact(col("amount")))))
            .select(
                "source_id",
                "publisher_id",
                "col_idx",
                "period",
                "type",
                "amount",
                "faults",
                "cells",
            )
        )

    def facts(self, readings: DataFrame, code_lists: CodeLists) -> DataFrame:
        month_keys = ["source_id", "publisher_id", "period"]
        descriptions = {
            code.type: code.description for code in code_lists.of(AGRI.name)
        }
        return with_total_rows(_keep_rightmost_readings(readings), month_keys).select(
            *month_keys,
            "type",
            lookup(col("type"), descriptions).alias("type_description"),
            "amount",
        )

    def traced_figures(self, facts: DataFrame) -> DataFrame:
        series_keys = ["publisher_id", "type", "type_description"]
        amount = col("amount")
        monthly = keep_first(
            facts.select(*series_keys, "period", "amount", "first_visit", "visits"),
            ["publisher_id", "period", "type"],
            ["first_visit"],
            all_reports=F.sum(to_cents(amount) * col("visits")) / 100,
        )
        rollup_column = "amount" if self.dedup_before_rollup else "all_reports"
        monthly_and_yearly = with_yearly_rollup(
            monthly, series_keys, rollup_column, first_visit=F.min("first_visit")
        )
        is_month = col("period_type") == "month"
        if self.complete_years_only:
            monthly_and_yearly = monthly_and_yearly.filter(
                is_month | (col("month_count") == MONTHS_IN_YEAR)
            )
        return monthly_and_yearly.withColumns(
            {
                "amount": when(is_month, amount).otherwise(round_scaled(amount)),
                "rate": expr("double(NULL)"),
                "origin": _origin(),
            }
        )

    def contributions(self, readings: DataFrame) -> DataFrame:
        contributing_readings = _keep_rightmost_readings(readings).withColumn(
            "type", explode(array("type", lit(TOTAL_TYPE)))
        )
        if self.dedup_before_rollup:
            first_visits = contributing_readings.groupBy(
                "publisher_id", "period", "type"
            ).agg(F.min("first_visit").alias("first_visit"))
            contributing_readings = contributing_readings.join(
                first_visits, first_visits.columns, "left_semi"
            )
        return expand_to_month_and_year(contributing_readings).select(
            *FIGURE_KEY, _origin().alias("origin"), "source_id", "cells"
        )


def _keep_rightmost_readings(readings: DataFrame) -> DataFrame:
    valid_readings = readings.filter("amount IS NOT NULL").drop("faults")
    return keep_last(
        valid_readings, ["source_id", "publisher_id", "period", "type"], ["col_idx"]
    )


def _origin() -> Column:
    """Build the ``origin`` struct: the source report's visit for a month, null for a year, which has no duplicates."""
    return expr("struct(if(period_type = 'month', first_visit, NULL) AS visit)")
