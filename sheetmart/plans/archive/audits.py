"""Data quality checks that report archive data the loads would misparse or silently drop."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    min_by,
    size,
    when,
)

from sheetmart.functions import periods
from sheetmart.functions.literals import lookup
from sheetmart.functions.numbers import (
    local_number,
    plain_number,
    round_exact,
    round_scaled,
)
from sheetmart.layouts import total
from sheetmart.layouts.base import select_sheets
from sheetmart.layouts.presets import LAYOUTS, TOTAL_LAYOUT
from sheetmart.marts import TOTAL
from sheetmart.operators import grid
from sheetmart.operators.derive import derive_columns
from sheetmart.plans.archive.sheets import read_cells, read_rows

# No layout has values or row labels above this row.
FIRST_BODY_ROW = 5

# 2^14 HyperLogLog registers give a standard error below one percent, and near-exact counts for small sets.
_SKETCH_PRECISION = 14


def period_label_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct header label with all four period parsers to show where they disagree."""
    is_period_row = col("row_idx").isin([layout.period_row for layout in LAYOUTS])
    labels = (
        read_cells(spark, data_dir)
        .filter(is_period_row)
        .filter("kind = 'text' AND text IS NOT NULL")
    )
    parsers = (
        periods.named_period,
        periods.prefix_period,
        periods.strict_period,
        periods.noisy_period,
    )
    return (
        labels.selectExpr("text AS label")
        .distinct()
        .withColumns({parser.__name__: parser("label") for parser in parsers})
    )


def amount_text_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct body value as a plain and a localized number, and apply both rounding methods."""
    body_cells = read_cells(spark, data_dir).filter(
        f"row_idx >= {FIRST_BODY_ROW} AND col_idx > 0 AND text IS NOT NULL"
    )
    text = col("value_text")
    value = col("local_value")
    return (
        body_cells.selectExpr("text AS value_text")
        .distinct()
        .withColumns(
            {"plain_value": plain_number(text), "local_value": local_number(text)}
        )
        .withColumns(
            {"rounded_exact": round_exact(value), "rounded_scaled": round_scaled(value)}
        )
    )


def layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each workbook's period header is in the expected row, shifted or missing."""
    return find_layout_drift(read_cells(spark, data_dir))


def find_layout_drift(cells: DataFrame) -> DataFrame:
    """Compare the expected header row with the first row in which the mart's parser finds a period."""
    sheets = select_sheets(cells, LAYOUTS).filter("issued_sheet_idx IS NOT NULL")
    period = coalesce(
        *(
            when(
                (col("mart") == layout.mart.name) & layout.issued_sheet.matches(),
                layout.period(col("text")),
            )
            for layout in LAYOUTS
        )
    )
    detected_headers = (
        cells.filter("kind = 'text' AND col_idx > 0 AND text RLIKE '[0-9]{2}'")
        .groupBy("source_id", col("sheet_idx").alias("issued_sheet_idx"), "row_idx")
        .agg(size(collect_set(period)).alias("periods"))
        .filter("periods > 0")
        .groupBy("source_id", "issued_sheet_idx")
        .agg(
            F.min("row_idx").alias("period_row"),
            min_by("periods", "row_idx").alias("periods"),
        )
    )
    return (
        sheets.join(detected_headers, ["source_id", "issued_sheet_idx"], "left")
        .withColumn(
            "expected_row",
            lookup(
                col("mart"), {layout.mart.name: layout.period_row for layout in LAYOUTS}
            ),
        )
        .selectExpr(
            "source_id",
            "publisher_id",
            "mart",
            "expected_row",
            "period_row",
            "bigint(coalesce(periods, 0)) AS period_count",
            "CASE WHEN period_row IS NULL THEN 'no_periods' WHEN period_row = expected_row THEN 'ok' "
            "ELSE 'shifted' END AS outcome",
        )
    )


def stated_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stated totals in the economy-wide workbooks that differ from the sum of national and foreign amounts."""
    return find_total_mismatches(read_rows(spark, data_dir, TOTAL))


def find_total_mismatches(rows: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Return totals that are off by more than ``tolerance``. The total and both components must be numeric."""
    body_rows = grid.get_body_rows(rows, total.ISSUED_SHEET, total.FIRST_BODY_ROW)
    national, foreign = (
        plain_number(get("texts", f"{currency}_col"))
        for currency in total.CURRENCY_OFFSETS
    )
    totals = grid.unpivot(
        body_rows, TOTAL_LAYOUT.blocks(rows), "period", "national_col", "foreign_col"
    )
    return (
        derive_columns(
            totals, stated=plain_number(col("text")), computed=national + foreign
        )
        .filter(expr("abs(stated - computed)") > tolerance)
        .select(
            "source_id",
            "row_idx",
            "col_idx",
            "publisher_id",
            "period",
            "label",
            "stated",
            "computed",
        )
    )


def approx_cell_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct texts, workbooks and publishers per mart and cell kind in a single scan of the archive."""
    sketch_inputs = {
        "distinct_texts": expr("if(text IS NULL, NULL, xxhash64(text))"),
        "workbooks": col("source_id"),
        "publishers": col("publisher_id"),
    }
    estimates = (
        hll_sketch_estimate(hll_sketch_agg(input_col, _SKETCH_PRECISION)).alias(name)
        for name, input_col in sketch_inputs.items()
    )
    return read_cells(spark, data_dir).groupBy("mart", "kind").agg(*estimates)
