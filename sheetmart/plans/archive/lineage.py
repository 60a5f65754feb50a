"""Cell-level lineage: trace each published figure to its source workbooks and cells."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit

from sheetmart.concurrency import run_concurrently
from sheetmart.layouts.base import Layout
from sheetmart.layouts.presets import LAYOUTS
from sheetmart.marts import FIGURE_KEY
from sheetmart.operators.skew import force_shuffle_join, allow_skew_join_split
from sheetmart.plans.archive.loads import with_archive_visit_order
from sheetmart.plans.archive.sheets import read_rows
from sheetmart.sources.codes import CodeLists, read_code_lists
from sheetmart.workspace import checkpoint


def trace_figures(layout: Layout, rows: DataFrame, code_lists: CodeLists) -> DataFrame:
    """Return one row per figure and source cell. A figure's ``contribution`` values sum to its ``amount``.

    Rates, headers and labels are not traced. A figure that defaults to zero for a missing row has no source cell.
    """
    readings = checkpoint(layout.traced_readings(rows, code_lists))
    figures = layout.traced_figures(
        with_archive_visit_order(layout.facts(readings, code_lists))
    )
    figure_origins = allow_skew_join_split(
        figures.select(*FIGURE_KEY, "origin", "amount")
    )
    lineage = layout.contributions(with_archive_visit_order(readings)).join(
        force_shuffle_join(figure_origins), [*FIGURE_KEY, "origin"]
    )
    mart = lit(layout.mart.name).alias("mart")
    return lineage.select(
        mart, *FIGURE_KEY, "source_id", inline("cells"), "amount"
    ).filter("row_idx IS NOT NULL")


def figure_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every figure in the three marts back to its source cells in the archive."""
    code_lists = read_code_lists(spark, data_dir)
    tasks = (
        partial(
            trace_figures, layout, read_rows(spark, data_dir, layout.mart), code_lists
        )
        for layout in LAYOUTS
    )
    return reduce(DataFrame.unionByName, run_concurrently(spark, *tasks))
