"""Cross-tab operators: select rows, forward-fill merged headers and unpivot columns.

These operators work on *sheet rows*: one record per row of a sheet, with its ``label`` (column 0) and the
arrays ``texts`` and ``kinds``, indexed by column and null for blank cells. The label is stored with the
values, so most rows can be filtered out without a join. No group or window is larger than a few rows of one
sheet. A sheet is at most 16,384 columns wide, but its row count is unbounded.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    expr,
    get,
    last,
    lit,
    row_number,
    struct,
    when,
)

from sheetmart.functions.text import has_keyword, strip

SHEET_COLUMNS = ("source_id", "publisher_id", "sheet_idx", "n_rows", "n_cols")

# Large sheets are joined in bands of this many rows, so that no workbook has to fit in a single task.
ROWS_PER_BAND = 2048

# Aligns a row's sorted cells with their column indices: inserting past the end of an array pads it with nulls.
_FILL_GAPS_SQL = """
    if(size(cells) = try_element_at(cells, -1).col_idx + 1,
       cells,
       flatten(transform(cells, (cell, i) ->
           array_insert(array(), cell.col_idx - coalesce(get(cells, i - 1).col_idx, -1), cell))))
"""


@dataclass(frozen=True)
class SheetSelector:
    """Selects sheets by name, using either an exact match or a case-insensitive substring match."""

    text: str
    exact: bool

    def matches(self) -> Column:
        return (
            col("sheet_name") == self.text
            if self.exact
            else has_keyword("sheet_name", self.text)
        )

    def accepts(self, name: str) -> bool:
        return name == self.text if self.exact else self.text.lower() in name.lower()


def pack_rows(cells: DataFrame, cell_filter: Column | None = None) -> DataFrame:
    """Aggregate one record per cell into sheet rows. Cells are deduplicated before the shuffle.

    Blank cells are dropped, except in column 0, so that a sheet with no text still appears in the output.
    Cells that fail ``cell_filter`` are treated as blank, and their texts are never read.
    """
    if cell_filter is not None:
        anchors = (
            cells.select(*SHEET_COLUMNS, "sheet_name")
            .distinct()
            .selectExpr("*", "0 AS row_idx", "0 AS col_idx")
        )
        cells = cells.filter(cell_filter).unionByName(anchors, allowMissingColumns=True)
    packed = (
        cells.filter("text IS NOT NULL OR col_idx = 0")
        .groupBy(
            "source_id",
            "row_idx",
            "sheet_idx",
            "publisher_id",
            "n_rows",
            "n_cols",
            "sheet_name",
        )
        .agg(
            expr("max(if(col_idx = 0, text, NULL)) AS label"),
            expr(
                "sort_array(collect_set(if(text IS NULL, NULL, struct(col_idx, kind, text)))) AS cells"
            ),
        )
    )
    return packed.withColumn("cells", expr(_FILL_GAPS_SQL)).selectExpr(
        *SHEET_COLUMNS,
        "sheet_name",
        "row_idx",
        "label",
        "cells.kind AS kinds",
        "cells.text AS texts",
    )


def with_row_labels(cells: DataFrame) -> DataFrame:
    """Add ``label`` so that cells can replace sheet rows where only sheet metadata and row labels are needed."""
    return cells.withColumn("label", expr("if(col_idx = 0, text, NULL)"))


def is_row_at(row_idx: int) -> Column:
    return col("row_idx") == row_idx


def label_matches(keyword: str, from_row: int = 0) -> Column:
    return (col("row_idx") >= from_row) & has_keyword("label", keyword)


def pick_rows(rows: DataFrame, sheet: SheetSelector, **conditions: Column) -> DataFrame:
    """Return one record per workbook with a matching sheet, holding selected rows of the first such sheet.

    Each keyword argument becomes a struct column of ``row_idx``, ``kinds`` and ``texts``: the first row that
    meets the condition, or null if none does.
    """
    # The struct sorts by sheet first, so a later sheet's row is only selected if the first sheet has no match.
    row_struct = struct("sheet_idx", "row_idx", "kinds", "texts")
    picked = (
        rows.filter(sheet.matches())
        .groupBy("source_id")
        .agg(
            expr("min(struct(sheet_idx, publisher_id, n_rows, n_cols)) AS sheet"),
            *(
                F.min(when(condition, row_struct)).alias(name)
                for name, condition in conditions.items()
            ),
        )
    )
    first_sheet_exprs = (
        f"if({name}.sheet_idx = sheet.sheet_idx, {name}, NULL) AS {name}"
        for name in conditions
    )
    return picked.selectExpr("source_id", "sheet.*", *first_sheet_exprs)


def get_cell_text(row_col: str, col_idx: Column | int) -> Column:
    """Return a picked row's text at ``col_idx``; null if the row is missing or the cell is blank or out of range."""
    return get(f"{row_col}.texts", col_idx)


def get_text_column_indices(row_col: str) -> Column:
    """Return the column indices of a picked row's text cells, excluding blanks, numbers and dates."""
    return expr(
        f"array_compact(transform({row_col}.kinds, (kind, col_idx) -> if(kind = 'text', col_idx, NULL)))"
    )


def explode_text_cells(picked: DataFrame, row_col: str) -> DataFrame:
    """Explode a picked row into one record per text cell, adding its ``col_idx`` and ``text``."""
    cells = picked.selectExpr("*", f"posexplode({row_col}.texts) AS (col_idx, text)")
    return cells.filter(f"get({row_col}.kinds, col_idx) = 'text'").drop(row_col)


def flatten_header_columns(
    picked: DataFrame, levels: Sequence[str], *extra_cols: Column
) -> DataFrame:
    """Return one record per sheet column, with the stripped header text of each picked row in ``levels``.

    A merged header stores its text in its first cell only, so each level is forward-filled from the left,
    independently of the boundaries of the level above. ``extra_cols`` may reference ``col_idx``.
    """
    header_texts = (
        strip(get_cell_text(level, col("col_idx"))).alias(level) for level in levels
    )
    positions = picked.selectExpr("*", "explode(sequence(0, n_cols - 1)) AS col_idx")
    columns = positions.select(*SHEET_COLUMNS, "col_idx", *header_texts, *extra_cols)
    fill_window = (
        Window.partitionBy("source_id")
        .orderBy("col_idx")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return columns.withColumns(
        {level: last(level, ignorenulls=True).over(fill_window) for level in levels}
    )


def unique_name(name_col: str) -> Column:
    """Suffix duplicate column names within a workbook as ``x_1``, ``x_2`` and so on, from left to right."""
    dup_idx = (
        row_number().over(Window.partitionBy("source_id", name_col).orderBy("col_idx"))
        - 1
    )
    return when(dup_idx == 0, col(name_col)).otherwise(
        concat(name_col, lit("_"), dup_idx.cast("string"))
    )


def join_by_sheet(rows: DataFrame, sheets: DataFrame, how: str = "inner") -> DataFrame:
    """Join records that have a ``row_idx`` to ``sheets``, which has one record per sheet with its ``n_rows``.

    Each sheet record is replicated per band of rows, which salts the join and spreads a large sheet across tasks.
    """
    bands = sheets.withColumn(
        "band", expr(f"explode(sequence(0, n_rows div {ROWS_PER_BAND}))")
    ).drop("n_rows")
    banded_rows = rows.withColumn("band", expr(f"row_idx div {ROWS_PER_BAND}"))
    return banded_rows.join(bands, ["source_id", "sheet_idx", "band"], how).drop("band")


def unpivot(
    body_rows: DataFrame, columns: DataFrame, *attributes: str, pairs: str = "true"
) -> DataFrame:
    """Return one record per body row and selected sheet column, with the column's attributes and cell ``text``.

    ``pairs`` is a SQL predicate on the row and a ``column`` struct; combinations that fail it are skipped.
    """
    columns_by_sheet = columns.groupBy("source_id", "sheet_idx", "n_rows").agg(
        collect_list(struct("col_idx", *attributes)).alias("chosen")
    )
    cells = join_by_sheet(body_rows, columns_by_sheet).selectExpr(
        "*", f"inline(filter(chosen, column -> {pairs}))"
    )
    return cells.withColumn("text", get("texts", "col_idx")).drop("chosen")


def get_body_rows(rows: DataFrame, sheet: SheetSelector, first_row: int) -> DataFrame:
    """Return the labelled rows below the header."""
    return rows.filter(
        sheet.matches() & expr(f"row_idx >= {first_row} AND label IS NOT NULL")
    )
