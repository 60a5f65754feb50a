"""Helpers for reading the three package tables as a single DataFrame of figures."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmart.marts import FIGURE_KEY, MARTS, Mart
from sheetmart.sinks.packages import open_package_table
from sheetmart.sources.tables import read_table

MART_FIGURE_KEY = ("mart", *FIGURE_KEY)
SERIES_KEY = ("mart", "publisher_id", "type")
PUBLISHER_KEY = ("mart", "publisher_id")
PACKAGE_KEY = (*PUBLISHER_KEY, "package_id")


def read_packages(
    spark: SparkSession, data_dir: str, out_dir: str | None, mart: Mart
) -> DataFrame:
    """Read all stored rows of a mart, including exact duplicates from retried loads."""
    if out_dir is None:
        return read_table(spark, data_dir, mart.table)
    return open_package_table(spark, data_dir, mart, f"{out_dir}/{mart.name}").read()


def read_figures(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    marts: Sequence[Mart] = MARTS,
) -> DataFrame:
    mart_dfs = (
        mart.as_figures(read_packages(spark, data_dir, out_dir, mart)) for mart in marts
    )
    return reduce(DataFrame.unionByName, mart_dfs)


def get_latest_packages(figures: DataFrame) -> DataFrame:
    """Return the rows with the highest package ID per mart and publisher, since a package may omit a publisher."""
    latest_ids_df = figures.groupBy(*PUBLISHER_KEY).agg(
        F.max("package_id").alias("package_id")
    )
    return figures.join(latest_ids_df, list(PACKAGE_KEY), "left_semi")


def get_current_monthly_amounts(figures: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the current monthly ``amount`` of every series, deduplicated.

    A series has at most one row per calendar month, so window partitions by series are always small.
    """
    monthly_df = get_latest_packages(figures).filter("period_type = 'month'")
    return monthly_df.select(*SERIES_KEY, "period", "amount", *extra_columns).distinct()
