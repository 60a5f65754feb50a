"""Layout for economy-wide lending: a three-column block per month, with interest rates on a second sheet."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    lit,
    struct,
    transform,
    when,
)

from sheetmart.functions.literals import record
from sheetmart.functions.numbers import plain_number
from sheetmart.functions.periods import has_four_digit_year, noisy_period, strict_period
from sheetmart.functions.text import has_keyword, strip_footnotes
from sheetmart.layouts.base import Layout, cell_lineage
from sheetmart.marts import TOTAL
from sheetmart.operators import grid
from sheetmart.operators.derive import derive_columns
from sheetmart.operators.precedence import keep_first, keep_last
from sheetmart.operators.quarantine import drop_from_first_error, fault
from sheetmart.sources.codes import Code, CodeLists

# Sheet selectors, positions and keywords that locate data in the report.
ISSUED_SHEET = grid.SheetSelector("выдано", exact=False)
RATES_SHEET = grid.SheetSelector("ставк", exact=False)
PERIOD_ROW = 3
CURRENCY_ROW = 4
FIRST_BODY_ROW = 5
NATIONAL_KEYWORD = "нац"
ALL_LOANS_RATE_KEYWORD = "по всем кредитам"
FIXED_RATE_COLUMNS = {"national": 7, "foreign": 8}

# Offset of each currency's amount from the first column of a block, which holds the reported total.
CURRENCY_OFFSETS = {"national": 1, "foreign": 2}


def period_rates(rows: DataFrame) -> DataFrame:
    """Return each month's pair of rates, keyed by header ``label``. Duplicate labels keep the leftmost column."""
    labelled_rates = _extract_labelled_rates(rows).select(
        "source_id", inline("labelled_rates")
    )
    deduplicated = keep_first(labelled_rates, ["source_id", "label"], ["col_idx"])
    return deduplicated.select("source_id", "label", "col_idx", *_flatten_rates())


def workbook_rates(rows: DataFrame) -> DataFrame:
    """Return one pair of rates per workbook, read from fixed columns of the all-loans row regardless of headers."""
    return _extract_fixed_rates(rows).select(
        "source_id", "rates.national.row_idx", *_flatten_rates()
    )


@dataclass(frozen=True)
class TotalLayout(Layout):
    """Skips indicators that depend on a blank cell, and drops the rest of a workbook at a non-numeric value.

    ``strict_periods`` excludes footnoted months, ``rates_by_period=False`` applies one pair of rates to a
    whole workbook, and ``last_visit_wins`` lets later reports overwrite earlier ones.
    """

    strict_periods: bool = False
    rates_by_period: bool = True
    draft_wording: bool = False
    last_visit_wins: bool = False

    mart = TOTAL
    issued_sheet = ISSUED_SHEET
    rates_sheet = RATES_SHEET
    period_row = PERIOD_ROW

    def period(self, label: Column) -> Column:
        return strict_period(label) if self.strict_periods else noisy_period(label)

    def blocks(self, rows: DataFrame) -> DataFrame:
        """Return each month's column block, for workbooks that have both sheets."""
        sources_with_rates = (
            rows.filter(RATES_SHEET.matches()).select("source_id").distinct()
        )
        return self._header_cells(rows, sources_with_rates).filter("period IS NOT NULL")

    def row_keywords(self, code_lists: CodeLists) -> list[str]:
        return [
            ALL_LOANS_RATE_KEYWORD,
            *(
                code.match_text
                for code in code_lists.of(TOTAL.name, self.draft_wording)
            ),
        ]

    def amount_columns(self, rows: DataFrame, code_lists: CodeLists) -> DataFrame:
        return self.blocks(rows).selectExpr(
            "source_id", "explode(array(national_col, foreign_col)) AS col_idx"
        )

    def traced_readings(self, rows: DataFrame, code_lists: CodeLists) -> DataFrame:
        value_errors = [
            _invalid_value_error("national", "bad_amount"),
            _invalid_value_error("foreign", "bad_amount"),
            when(col("amount").isNotNull(), _invalid_value_error("rate", "bad_rate")),
        ]
        structure_error = when(
            col("period").isNull(),
            fault(
                "column",
                "four_digit_year",
                row=str(PERIOD_ROW),
                col="col_idx",
                raw="text",
            ),
        ).when(col("row_idx").isNull(), fault("row", "missing_row", raw="keyword"))
        return self._indicators(
            rows, code_lists.of(TOTAL.name, self.draft_wording)
        ).select(
            "source_id",
            "publisher_id",
            "col_idx",
            "period",
            "type",
            "type_description",
            "amount",
            col("rate.value").alias("rate"),
            coalesce(*value_errors).isNotNull().alias("fatal"),
            array(*value_errors, structure_error).alias("faults"),
            array(
                *(
                    cell_lineage(col(f"{currency}.value"), f"{currency}.")
                    for currency in CURRENCY_OFFSETS
                )
            ).alias("cells"),
        )

    def facts(self, readings: DataFrame, code_lists: CodeLists) -> DataFrame:
        return _filter_valid_readings(readings)

    def traced_figures(self, facts: DataFrame) -> DataFrame:
        deduplicate = keep_last if self.last_visit_wins else keep_first
        candidates = facts.select(
            *TOTAL.key, "type_description", "amount", "rate", self._origin()
        )
        return deduplicate(candidates, TOTAL.key, ["origin"]).withColumn(
            "period_type", lit("month")
        )

    def contributions(self, readings: DataFrame) -> DataFrame:
        period_type = lit("month").alias("period_type")
        return _filter_valid_readings(readings).select(
            *TOTAL.key, period_type, self._origin(), "source_id", "cells"
        )

    def _origin(self) -> Column:
        visit = col("last_visit" if self.last_visit_wins else "first_visit").alias(
            "visit"
        )
        return struct(visit, "col_idx").alias("origin")

    def _header_cells(
        self, rows: DataFrame, sources_with_rates: DataFrame, **row_conditions: Column
    ) -> DataFrame:
        """Return the header cells that start a block. Those rejected for a four-digit year have a null ``period``."""
        selected_rows = grid.pick_rows(
            rows, ISSUED_SHEET, months=grid.is_row_at(PERIOD_ROW), **row_conditions
        )
        text = col("text")
        candidates = (
            grid.explode_text_cells(
                selected_rows.join(sources_with_rates, "source_id"), "months"
            )
            .withColumns(
                {
                    f"{currency}_col": col("col_idx") + offset
                    for currency, offset in CURRENCY_OFFSETS.items()
                }
            )
            .filter("col_idx > 0 AND foreign_col < n_cols")
        )
        parsed = derive_columns(
            candidates, label=strip_footnotes(text), period=self.period(text)
        )
        return parsed.filter(col("period").isNotNull() | has_four_digit_year(text))

    def _indicators(self, rows: DataFrame, codes: list[Code]) -> DataFrame:
        """Return one row per block and code, with its ``amount`` and source cells. Unused cells are null."""
        column_by_keyword = {code.match_text: f"line_{code.type}" for code in codes}
        row_conditions = {
            name: grid.label_matches(keyword, from_row=1)
            for keyword, name in column_by_keyword.items()
        }
        cells = {
            name: _currency_cell_pair(name, col("national_col"), col("foreign_col"))
            for name in row_conditions
        }
        if self.rates_by_period:
            # Match months on label text, not on the parsed date.
            cells["rates"] = expr(
                "get(labelled_rates, int(array_position(rate_labels, label)) - 1).rates"
            )
        sources_with_rates = (
            _extract_labelled_rates(rows)
            if self.rates_by_period
            else _extract_fixed_rates(rows)
        )
        blocks = derive_columns(
            self._header_cells(rows, sources_with_rates, **row_conditions), **cells
        )

        indicators = (
            record(
                type=code.type,
                type_description=code.description,
                keyword=code.match_text,
                currency=code.currency,
                zero_without_row=code.business_size == "all",
                line=col(column_by_keyword[code.match_text]),
            )
            for code in codes
        )
        # Compute the all-loans amount as the sum of both currencies, because the reported total is often misprinted.
        return blocks.select("*", inline(array(*indicators))).selectExpr(
            "*",
            "line.national.row_idx",
            "if(period IS NULL OR currency = 'foreign', NULL, line.national) AS national",
            "if(period IS NULL OR currency = 'national', NULL, line.foreign) AS foreign",
            "CASE currency WHEN 'national' THEN rates.national WHEN 'foreign' THEN rates.foreign END AS rate",
            """CASE WHEN period IS NULL THEN NULL
                    WHEN line.national.row_idx IS NULL AND zero_without_row THEN 0
                    WHEN currency = 'national' THEN line.national.value
                    WHEN currency = 'foreign' THEN line.foreign.value
                    ELSE line.national.value + line.foreign.value END AS amount""",
        )


def _filter_valid_readings(readings: DataFrame) -> DataFrame:
    before_first_error = drop_from_first_error(
        readings.drop("faults"), col("fatal"), ["col_idx", "type"]
    )
    return before_first_error.filter("amount IS NOT NULL").drop("fatal")


def _extract_labelled_rates(rows: DataFrame) -> DataFrame:
    """Return ``labelled_rates`` and ``rate_labels``, in column order, for each workbook with a rates sheet.

    The left cell of a pair is treated as the national rate only if its currency header contains ``NATIONAL_KEYWORD``.
    """

    def build_rate_pair(col_idx: Column) -> Column:
        left_idx = when(col_idx + 1 < col("n_cols"), col_idx)
        swapped = when(
            has_keyword(grid.get_cell_text("currencies", col_idx), NATIONAL_KEYWORD), 0
        ).otherwise(1)
        label = strip_footnotes(grid.get_cell_text("months", col_idx))
        return record(
            label=label,
            col_idx=col_idx,
            rates=_currency_cell_pair(
                "percents", left_idx + swapped, left_idx + 1 - swapped
            ),
        )

    row_indices = {
        "months": PERIOD_ROW,
        "currencies": CURRENCY_ROW,
        "percents": FIRST_BODY_ROW,
    }
    selected_rows = grid.pick_rows(
        rows,
        RATES_SHEET,
        **{name: grid.is_row_at(row_idx) for name, row_idx in row_indices.items()},
    )
    rate_pairs = selected_rows.select(
        "source_id",
        transform(grid.get_text_column_indices("months"), build_rate_pair).alias(
            "labelled_rates"
        ),
    )
    return rate_pairs.withColumn("rate_labels", col("labelled_rates.label"))


def _extract_fixed_rates(rows: DataFrame) -> DataFrame:
    selected_rows = grid.pick_rows(
        rows,
        RATES_SHEET,
        percents=grid.label_matches(ALL_LOANS_RATE_KEYWORD, from_row=1),
    )
    return selected_rows.select(
        "source_id",
        _currency_cell_pair("percents", **FIXED_RATE_COLUMNS).alias("rates"),
    )


def _currency_cell_pair(
    row: str, national: Column | int, foreign: Column | int
) -> Column:
    """Build a struct of a selected row's two currency cells, each with its position, ``text`` and parsed ``value``."""

    def build_cell(col_idx: Column | int) -> Column:
        text = grid.get_cell_text(row, col_idx)
        position = (
            col("sheet_idx"),
            col(f"{row}.row_idx"),
            lit(col_idx).alias("col_idx"),
        )
        return struct(*position, text.alias("text"), plain_number(text).alias("value"))

    return record(national=build_cell(national), foreign=build_cell(foreign))


def _flatten_rates() -> list[Column]:
    field_by_suffix = {"text": "text", "rate": "value"}
    return [
        expr(f"rates.{currency}.{field_by_suffix[suffix]} AS {currency}_{suffix}")
        for suffix in field_by_suffix
        for currency in CURRENCY_OFFSETS
    ]


def _invalid_value_error(cell: str, reason: str) -> Column:
    cell_fields = (
        f"{cell}.{field}" for field in ("sheet_idx", "row_idx", "col_idx", "text")
    )
    return when(
        expr(f"{cell}.text IS NOT NULL AND {cell}.value IS NULL"),
        fault("rest_of_file", reason, *cell_fields),
    )
