"""Decode a table of XLSX files into sheet rows or cells."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, get

from sheetmart.operators.grid import SheetSelector
from sheetmart.sources.parsing import parse_documents
from sheetmart.sources.xlsx import ROW_FIELDS, iter_workbook_rows

_CELLS_PER_BAND = 1 << 16


def decode_workbooks(
    files: DataFrame, sheets: Sequence[SheetSelector] | None = None
) -> DataFrame:
    """Replace each file's ``content`` with its sheet rows, from all sheets or only the selected ones.

    An empty or unselected sheet produces one record with a null ``row_idx``, so every sheet appears in the output.
    An unreadable file produces a single record with an ``error``; corruption in an unselected sheet is not
    detected. Whole rows are transferred from Python to the JVM, which is far cheaper than one record per cell.
    """

    def is_selected(sheet_name: str) -> bool:
        return sheets is None or any(
            selector.accepts(sheet_name) for selector in sheets
        )

    rows_df = parse_documents(
        files,
        "content",
        lambda content: iter_workbook_rows(content, is_selected),
        ROW_FIELDS,
    )
    return rows_df.withColumn("label", get("texts", 0))


def explode_to_cells(rows_df: DataFrame, *keys: str) -> DataFrame:
    """Explode stored rows into one record per cell, including blanks, from A1 to the last non-blank row and column.

    Each row also generates the blank rows above it. Long gaps are split into bands of rows and repartitioned to
    avoid skew.
    """
    band_height = f"int({_CELLS_PER_BAND} div greatest(n_cols, 1))"
    gap_start = "row_idx - blank_rows_above"
    row_bands_df = rows_df.selectExpr(
        "*",
        f"greatest({gap_start}, row_idx - {band_height}) AS first_row",
        "row_idx AS last_row",
    )
    blank_bands_df = (
        rows_df.filter(f"blank_rows_above > {band_height}")
        .drop("kinds", "texts")
        .withColumn(
            "last_row",
            expr(
                f"explode(sequence(row_idx - {band_height} - 1, {gap_start}, -{band_height}))"
            ),
        )
        .withColumn(
            "first_row", expr(f"greatest({gap_start}, last_row - {band_height} + 1)")
        )
        .repartition(int(rows_df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    )
    return (
        row_bands_df.unionByName(blank_bands_df, allowMissingColumns=True)
        .withColumn("position", expr("explode(sequence(first_row, last_row))"))
        .withColumn("col_idx", expr("explode(sequence(0, n_cols - 1))"))
        .selectExpr(
            *keys,
            "sheet_idx",
            "sheet_name",
            "position AS row_idx",
            "col_idx",
            "coalesce(if(position = row_idx, get(kinds, col_idx), NULL), 'blank') AS kind",
            "if(position = row_idx, get(texts, col_idx), NULL) AS text",
            "if(kind = 'number', try_cast(text AS double), NULL) AS num",
            "n_rows",
            "n_cols",
        )
    )
