"""Jobs that decode downloaded workbooks, from the response table or from a folder of files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from sheetmart.concurrency import run_concurrently
from sheetmart.functions.web import WORKBOOK_SUFFIX, succeeded
from sheetmart.operators.grid import SheetSelector
from sheetmart.operators.ordered import with_range_slices, with_previous_row
from sheetmart.operators.skew import with_group_totals
from sheetmart.plans.sites.fetching import fingerprints
from sheetmart.sinks.exports import save_files
from sheetmart.sinks.stored import append, stash
from sheetmart.sources.folders import read_files
from sheetmart.sources.sites import FETCH_ORDER
from sheetmart.sources.tables import read_table, repartition_small_scan
from sheetmart.sources.workbooks import decode_workbooks, explode_to_cells
from sheetmart.workspace import checkpoint, resolve_output_dir


def workbook_cells(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sheets: Sequence[SheetSelector] | None = None,
) -> DataFrame:
    """Decode every downloaded workbook, or only the selected ``sheets``, and write the cells to a single table.

    Unreadable files are recorded in a rejects table and do not affect other files.
    """
    folder = resolve_output_dir(spark, out_dir, "decode")
    files = _downloads(read_table(spark, data_dir, "payloads"))
    rows = append(decode_workbooks(files, sheets), f"{folder}/sheet_rows", "all")
    cells, _ = run_concurrently(
        spark,
        lambda: append(explode_to_cells(rows, "response_id"), f"{folder}/cells", "all"),
        lambda: append(
            rows.filter("error IS NOT NULL").select("response_id", "error"),
            f"{folder}/unreadable",
            "all",
        ),
    )
    return cells


def build_workbook_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per XLSX file in a folder, with its read outcome, sheet names and non-empty cell counts."""
    rows = decode_workbooks(read_files(spark, folder, WORKBOOK_SUFFIX))
    file_stats = rows.groupBy("path", "file_name", "size_bytes").agg(
        expr("count(error) = 0 AS readable"),
        expr(
            "sort_array(collect_set(struct(sheet_idx, sheet_name))).sheet_name AS sheet_names"
        ),
        expr("coalesce(sum(array_size(array_compact(kinds))), 0) AS filled_cells"),
        expr(
            "coalesce(sum(array_size(filter(kinds, kind -> kind = 'number'))), 0) AS number_cells"
        ),
    )
    return file_stats.selectExpr(
        "file_name",
        "size_bytes",
        "CASE WHEN size_bytes = 0 THEN 'empty' WHEN readable THEN 'ok' ELSE 'unreadable' END AS outcome",
        *(
            f"if(readable, {name}, NULL) AS {name}"
            for name in ("sheet_names", "filled_cells", "number_cells")
        ),
    )


def workbook_folder_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the downloads as files and return an inventory of that folder, including corrupt and empty files."""
    folder = f"{resolve_output_dir(spark, out_dir, 'folder-scan')}/downloads"
    files = _downloads(read_table(spark, data_dir, "payloads")).filter(
        "content IS NOT NULL"
    )
    save_files(
        files.selectExpr(f"response_id || '{WORKBOOK_SUFFIX}' AS file_name", "content"),
        folder,
    )
    return build_workbook_inventory(spark, folder)


def republished_cell_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells that changed each time a workbook was republished at the same URL."""
    return find_changed_cells(read_table(spark, data_dir, "payloads"))


def find_changed_cells(payloads: DataFrame) -> DataFrame:
    """Diff each readable download against the previous readable one for its URL, by sheet name and cell position.

    Content hashes are compared first, so only URLs with more than one distinct file are decoded, and each of
    those files only once.
    """
    fetches = checkpoint(fingerprints(payloads))
    distinct_files = fetches.groupBy("url", "sha256").agg(
        F.min("response_id").alias("file_id")
    )
    revised = stash(
        with_group_totals(
            distinct_files, ["url"], "sha256", contents=(F.sum, lit(1))
        ).filter("contents > 1")
    )

    downloads = _downloads(payloads).withColumnRenamed("response_id", "file_id")
    files = downloads.join(revised.select("file_id"), "file_id", "left_semi")
    rows = stash(
        decode_workbooks(files)
        .filter("error IS NULL")
        .select("file_id", "sheet_name", "row_idx", "texts")
    )
    readable = fetches.join(
        revised.join(rows.select("file_id").distinct(), "file_id"), ["url", "sha256"]
    )
    return (
        _find_file_replacements(readable)
        .join(rows, "file_id")
        .groupBy("response_id", "sheet_name", "row_idx", "url", "previous_response_id")
        .agg(
            expr("coalesce(max(texts) FILTER (WHERE NOT is_new), array()) AS old_text"),
            expr("coalesce(max(texts) FILTER (WHERE is_new), array()) AS new_text"),
        )
        .filter("old_text != new_text")
        .selectExpr(
            "*", "posexplode(arrays_zip(old_text, new_text)) AS (col_idx, cell)"
        )
        .filter("NOT cell.old_text <=> cell.new_text")
        .select(
            "response_id",
            "sheet_name",
            "row_idx",
            "col_idx",
            "url",
            "previous_response_id",
            "cell.*",
        )
    )


def _find_file_replacements(fetches: DataFrame) -> DataFrame:
    """Return two rows, with the old and new ``file_id``, for each fetch whose file differs from the previous one."""
    ordered = with_previous_row(
        with_range_slices(fetches, ["url"], FETCH_ORDER),
        ["url"],
        FETCH_ORDER,
        ["response_id", "file_id"],
    )
    return ordered.filter("file_id != previous.file_id").selectExpr(
        "response_id",
        "url",
        "previous.response_id AS previous_response_id",
        "stack(2, previous.file_id, false, file_id, true) AS (file_id, is_new)",
    )


def _downloads(payloads: DataFrame) -> DataFrame:
    return repartition_small_scan(
        payloads.filter(succeeded()).select("response_id", "content"), "response_id"
    )
