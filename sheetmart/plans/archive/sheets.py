"""Jobs that extract the structure of archived workbooks: sheets, headers, rows and period blocks."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, explode, get, lit, when

from sheetmart.layouts import agri, industry, total
from sheetmart.layouts.base import select_sheets
from sheetmart.layouts.presets import LAYOUTS, TOTAL_LAYOUT
from sheetmart.marts import AGRI, INDUSTRY, TOTAL, Mart
from sheetmart.operators import grid
from sheetmart.operators.precedence import keep_first
from sheetmart.sources.codes import read_code_lists
from sheetmart.sources.tables import read_table

# Keywords the loads use to locate rows, mapped to the row index where each search starts.
ROW_KEYWORDS = {
    "сельское": 0,
    "всего кредиты выданные": 1,
    "малого предпринимательства": 1,
    "среднего предпринимательства": 1,
    "крупного предпринимательства": 1,
    "по всем кредитам": 1,
}


def read_cells(
    spark: SparkSession, data_dir: str, mart: Mart | None = None
) -> DataFrame:
    cells = read_table(spark, data_dir, "sheet_cells")
    return cells.filter(col("mart") == mart.name) if mart else cells


def read_rows(
    spark: SparkSession, data_dir: str, mart: Mart, cell_filter: Column | None = None
) -> DataFrame:
    return grid.pack_rows(read_cells(spark, data_dir, mart), cell_filter)


def sheet_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the sheets required to load each workbook, flagging missing sheets in ``outcome``."""
    return select_sheets(read_cells(spark, data_dir), LAYOUTS).drop("publisher_id")


def flatten_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten merged two- and three-level headers into one name per column, plus a name unique within the sheet."""

    def build_column_names(
        mart: Mart, parse_headers: Callable[[DataFrame], DataFrame], header_rows: int
    ) -> DataFrame:
        # Include the row labels so that a sheet with blank header rows still yields its columns.
        cells = read_cells(spark, data_dir, mart).filter(
            f"n_rows >= {header_rows} AND (row_idx < {header_rows} OR col_idx = 0)"
        )
        return parse_headers(grid.pack_rows(cells)).select(
            "source_id",
            "col_idx",
            lit(mart.name).alias("mart"),
            "name",
            grid.unique_name("name").alias("unique_name"),
        )

    agri_headers = build_column_names(AGRI, agri.headers, agri.FIRST_BODY_ROW)
    return agri_headers.unionByName(
        build_column_names(INDUSTRY, industry.headers, industry.FIRST_BODY_ROW)
    )


def unpivot_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the amount columns of the industry cross-tabs for all industries, dropping placeholder values."""
    return industry.extract_amount_cells(read_rows(spark, data_dir, INDUSTRY))


def unpivot_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the size-and-currency cross-tabs into monthly series for every sector, not only agriculture."""
    return agri.extract_sector_series(
        read_rows(spark, data_dir, AGRI), read_code_lists(spark, data_dir)
    )


def period_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate each month's national and foreign currency amount columns in the economy-wide workbooks."""
    return TOTAL_LAYOUT.blocks(
        read_rows(spark, data_dir, TOTAL, grid.is_row_at(total.PERIOD_ROW))
    ).select(
        "source_id",
        "publisher_id",
        "sheet_idx",
        "col_idx",
        "label",
        "period",
        "national_col",
        "foreign_col",
    )


def period_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each month's national and foreign currency interest rates, regardless of their column order."""
    row_filter = col("row_idx").between(total.PERIOD_ROW, total.FIRST_BODY_ROW)
    return total.period_rates(read_rows(spark, data_dir, TOTAL, row_filter)).select(
        "source_id",
        "label",
        "col_idx",
        "national_text",
        "foreign_text",
        "national_rate",
        "foreign_rate",
    )


def workbook_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the single pair of rates per workbook used by the draft loads."""
    column_filter = col("col_idx").isin(0, *total.FIXED_RATE_COLUMNS.values())
    return total.workbook_rates(
        read_rows(spark, data_dir, TOTAL, column_filter)
    ).select(
        "source_id",
        "row_idx",
        "national_text",
        "foreign_text",
        "national_rate",
        "foreign_rate",
    )


def keyword_row_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each keyword's first row and value per sheet; ``match_count`` shows missing or ambiguous matches."""
    return find_keyword_rows(read_cells(spark, data_dir), ROW_KEYWORDS, value_col=2)


def find_keyword_rows(
    cells: DataFrame, keywords: Mapping[str, int], value_col: int
) -> DataFrame:
    """Return one row per sheet and keyword, searching the row labels from each keyword's start row."""
    keys = ["source_id", "sheet_idx", "keyword"]
    sheet_keywords = (
        cells.select("source_id", "sheet_idx")
        .distinct()
        .withColumn("keyword", explode(lit(list(keywords))))
    )

    matched_keywords = array(
        *(
            when(grid.label_matches(keyword, from_row), keyword)
            for keyword, from_row in keywords.items()
        )
    )
    matches = (
        grid.pack_rows(cells.filter(col("col_idx").isin(0, value_col)))
        .withColumn("keyword", explode(matched_keywords))
        .filter("keyword IS NOT NULL")
        .select(*keys, "row_idx", "label", get("texts", value_col).alias("value_text"))
    )
    first_matches = keep_first(matches, keys, ["row_idx"], match_count=count("*"))
    return sheet_keywords.join(first_matches, keys, "left").selectExpr(
        *keys,
        "coalesce(match_count, 0) AS match_count",
        "row_idx",
        "label",
        "value_text",
    )
