"""Recover monthly figures from workbooks that the fixed-position parsing rules cannot read.

Parsing fails when a workbook has no title, a sheet has been renamed, or a table has moved.
Rather than maintaining a second set of parsing rules, this module locates each table, realigns it to the position
its layout expects, and applies the standard rules.
"""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    collect_set,
    expr,
    inline,
    lit,
    min_by,
    rlike,
    when,
)

from sheetmart.functions.literals import record
from sheetmart.layouts.base import Layout
from sheetmart.layouts.presets import LAYOUTS
from sheetmart.models.layouts import UNKNOWN_MART, classify_workbooks
from sheetmart.operators.grid import pack_rows
from sheetmart.operators.precedence import keep_first
from sheetmart.operators.skew import allow_skew_join_split
from sheetmart.sinks.stored import stash
from sheetmart.sources.codes import CodeLists, read_code_lists
from sheetmart.sources.tables import read_optional_table, read_table

_SHEET_KEY = ["source_id", "sheet_idx"]

# Word stems in a sheet's name or title that distinguish issued loans from balances and repayments.
ISSUED_STEMS = ("выда",)
OTHER_STEMS = ("остат", "погаш")


def locate_tables(cells: DataFrame, code_lists: CodeLists) -> DataFrame:
    """Return the ``title``, ``period_row`` and ``label_col`` of each sheet with a table matching its ``layout``.

    The label column holds the first known row label with values to its right. The period header is the row above that
    label with the most periods. Ties go to the bottommost row, since text above a table may also mention a month.
    """
    text = when(col("kind") == "text", col("text"))
    col_idx = col("col_idx")
    is_label = is_period = lit(False)
    for layout in LAYOUTS:
        matches_layout = col("layout") == layout.mart.name
        is_label |= matches_layout & _contains_any(
            text, layout.row_keywords(code_lists)
        )
        is_period |= (
            matches_layout
            & (col_idx > 0)
            & text.rlike("[0-9]{2}")
            & layout.period(text).isNotNull()
        )

    sheet_cols = [*_SHEET_KEY, "sheet_name", "layout", "untitled"]
    row_stats_df = stash(
        cells.filter("text IS NOT NULL")
        .groupBy(*sheet_cols, "row_idx")
        .agg(
            min_by("text", col_idx).alias("opening"),
            F.max(col_idx).alias("last_col"),
            F.min(when(is_label, col_idx)).alias("label_col"),
            collect_set(when(is_period, col_idx)).alias("period_cols"),
            bool_and(col("kind") != "number").alias("only_text"),
        )
    )
    anchors_df = row_stats_df.groupBy(*_SHEET_KEY).agg(
        min_by("opening", "row_idx").alias("title"),
        expr(
            "min(if(label_col < last_col, struct(row_idx, label_col), NULL)) AS anchor"
        ),
    )
    return (
        row_stats_df.filter("size(period_cols) > 0")
        .join(allow_skew_join_split(anchors_df), _SHEET_KEY)
        .withColumn(
            "period_cols",
            expr("filter(period_cols, col -> col > coalesce(anchor.label_col, 0))"),
        )
        .filter(
            "size(period_cols) > 0 AND (anchor IS NULL OR row_idx < anchor.row_idx)"
        )
        .withColumn(
            "label_col", expr("coalesce(anchor.label_col, array_min(period_cols) - 1)")
        )
        .groupBy(*sheet_cols, "title")
        .agg(
            expr(
                "max(struct(size(period_cols), only_text, row_idx, label_col)) AS header"
            )
        )
        .selectExpr(
            *sheet_cols, "title", "header.row_idx AS period_row", "header.label_col"
        )
    )


def plan_repairs(tables: DataFrame, layout: Layout) -> DataFrame:
    """Return one row per sheet to read from a layout's unparseable workbooks, with its ``new_name`` and table offset.

    The issued-loans sheet is chosen in priority order: the first sheet with the expected name, a sheet whose name
    indicates issued loans, one whose title does, then one with no indication. Sheets of other amounts are never chosen,
    and a workbook with tied fallback candidates is skipped. A missing rates sheet has a null ``sheet_idx``.
    """
    is_rates = layout.rates_sheet.matches() if layout.rates_sheet else lit(False)
    match_rank = (
        when(layout.issued_sheet.matches(), 0)
        .when(is_rates | _contains_any("sheet_name", OTHER_STEMS), None)
        .when(_contains_any("sheet_name", ISSUED_STEMS), 1)
        .when(_contains_any("title", OTHER_STEMS), None)
        .when(_contains_any("title", ISSUED_STEMS), 2)
        .otherwise(3)
    )
    table_position = record(
        sheet_idx=col("sheet_idx"),
        row_shift=col("period_row") - layout.period_row,
        col_shift=col("label_col"),
    )
    is_moved_sql = " OR ".join(
        f"{role}.{shift} != 0"
        for role in ("issued", "rates")
        for shift in ("row_shift", "col_shift")
    )
    cause = (
        when(col("untitled"), "untitled")
        .when(col("first.doubt") > 0, "misnamed_sheet")
        .when(expr(is_moved_sql), "moved_table")
        .when(
            col("rates").isNull() & lit(layout.rates_sheet is not None),
            "no_rates_sheet",
        )
    )
    role_structs = (
        record(role=role, new_name=name.text, sheet=col(role))
        for role, name in zip(("issued", "rates"), layout.sheets)
    )
    return (
        tables.filter(col("layout") == layout.mart.name)
        .withColumns({"doubt": match_rank, "place": table_position})
        .groupBy("source_id", "layout", "untitled")
        .agg(
            expr("min(struct(doubt, place)) FILTER (WHERE doubt IS NOT NULL) AS first"),
            expr("max(struct(-doubt, place)) FILTER (WHERE doubt IS NOT NULL) AS last"),
            F.min(when(is_rates, col("place"))).alias("rates"),
        )
        .filter("first.doubt = 0 OR first.place = last.place")
        .withColumn("issued", col("first.place"))
        .withColumn("cause", cause)
        .filter("cause IS NOT NULL")
        .select("source_id", "layout", "cause", inline(array(*role_structs)))
        .select("source_id", "layout", "cause", "role", "new_name", "sheet.*")
    )


def realign_cells(cells: DataFrame, repairs: DataFrame) -> DataFrame:
    """Return the cells of the sheets to repair, with the sheet names and positions their layout expects."""
    shifted_df = cells.join(repairs, _SHEET_KEY).withColumns(
        {
            "mart": col("layout"),
            "sheet_name": col("new_name"),
            **{name: expr(f"{name} - row_shift") for name in ("row_idx", "n_rows")},
            **{name: expr(f"{name} - col_shift") for name in ("col_idx", "n_cols")},
        }
    )
    # Substitute an empty placeholder for a missing rates sheet so the amounts can still be parsed.
    placeholder_df = repairs.filter("sheet_idx IS NULL").selectExpr(
        "source_id",
        "layout AS mart",
        "-1 AS sheet_idx",
        "new_name AS sheet_name",
        "0 AS row_idx",
        "0 AS col_idx",
    )
    in_bounds_df = shifted_df.filter("row_idx >= 0 AND col_idx >= 0").select(
        cells.columns
    )
    return in_bounds_df.unionByName(placeholder_df, allowMissingColumns=True)


def recover_figures(cells: DataFrame, code_lists: CodeLists) -> DataFrame:
    """Return one row per recovered workbook, period and type, with the failure ``cause`` and the table offset."""
    layouts_df = classify_workbooks(cells).selectExpr(
        "source_id",
        f"mart = '{UNKNOWN_MART}' AS untitled",
        "if(untitled, predicted_mart, mart) AS layout",
    )
    tables = stash(
        locate_tables(cells.join(stash(layouts_df), "source_id"), code_lists)
    )
    repairs = stash(
        reduce(
            DataFrame.unionByName, (plan_repairs(tables, layout) for layout in LAYOUTS)
        )
    )
    realigned_df = stash(realign_cells(cells, repairs))

    def extract_facts(layout: Layout) -> DataFrame:
        rows_df = pack_rows(realigned_df.filter(col("mart") == layout.mart.name))
        facts_df = layout.facts(layout.readings(rows_df, code_lists), code_lists)
        return facts_df.withColumn("mart", lit(layout.mart.name))

    facts_df = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        map(extract_facts, LAYOUTS),
    )
    deduplicated_df = keep_first(
        facts_df, ["source_id", "period", "type"], ["col_idx", "row_idx"]
    )
    return deduplicated_df.join(repairs.filter("role = 'issued'"), "source_id").select(
        "source_id",
        "publisher_id",
        "mart",
        "cause",
        "sheet_idx",
        "row_shift",
        "col_shift",
        "period",
        "type",
        "amount",
        "rate",
    )


def recover_unknown_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover monthly figures from archived workbooks with a missing title or rates sheet, or with layout drift."""
    cells = read_table(spark, data_dir, "sheet_cells").union(
        read_optional_table(spark, data_dir, "drifted_cells")
    )
    return recover_figures(cells, read_code_lists(spark, data_dir))


def _contains_any(text: Column | str, phrases: Sequence[str]) -> Column:
    """Check whether the text contains any of the phrases, ignoring case and allowing any whitespace between words."""
    patterns = (
        r"\s+".join(map(re.escape, phrase.split())) for phrase in dict.fromkeys(phrases)
    )
    return rlike(text, lit("(?iuU)" + "|".join(patterns)))
