"""Jobs that list, diff, reconcile and export packages, and query them as of a point in time."""

import math
from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    col,
    count,
    count_distinct,
    desc,
    explode,
    row_number,
    when,
)

from sheetmart.concurrency import run_concurrently
from sheetmart.functions.literals import lookup, wall_clock
from sheetmart.functions.periods import MONTHS_IN_YEAR, year_end
from sheetmart.marts import MARTS, TOTAL_TYPE, Mart
from sheetmart.operators.changes import any_value_changed
from sheetmart.operators.skew import force_shuffle_join
from sheetmart.plans.warehouse.figures import (
    MART_FIGURE_KEY,
    PACKAGE_KEY,
    PUBLISHER_KEY,
    read_figures,
    read_packages,
)
from sheetmart.sinks.exports import export_csv
from sheetmart.workspace import resolve_output_dir

DEFAULT_AS_OF_TIMES = (
    datetime(2025, 1, 15),
    datetime(2025, 3, 15),
    datetime(2025, 5, 15),
)


def package_register(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List every package with its row counts, publisher count, period range and its mart's next package ID."""
    return list_packages(read_figures(spark, data_dir, out_dir))


def package_diff(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare each publisher's two latest packages and classify figures as new, changed, unchanged or gone."""
    return diff_latest_packages(read_figures(spark, data_dir, out_dir))


def marts_as_of(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    moments: Sequence[datetime] = DEFAULT_AS_OF_TIMES,
) -> DataFrame:
    """Return point-in-time snapshots of the marts, using each publisher's highest package ID loaded by each timestamp."""
    return get_figures_as_of(read_figures(spark, data_dir, out_dir), moments)


def mart_sum_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find stored totals and yearly sums that are missing a component or differ from the sum of their components."""
    return audit_sums(read_figures(spark, data_dir, out_dir))


def mart_csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each mart's latest package as spreadsheet-compatible CSV and return the rows read back."""
    output_dir = resolve_output_dir(spark, out_dir, "export")

    def export_mart(mart: Mart) -> DataFrame:
        packages_df = mart.without_nan(read_packages(spark, data_dir, out_dir, mart))
        latest_df = packages_df.filter(
            col("package_id") == packages_df.agg(F.max("package_id")).first()[0]
        )
        return mart.as_figures(
            export_csv(latest_df.distinct(), f"{output_dir}/{mart.name}")
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, *(partial(export_mart, mart) for mart in MARTS)),
    )


def list_packages(figures: DataFrame) -> DataFrame:
    return (
        figures.groupBy("package_id", *MART_FIGURE_KEY)
        .agg(count("*").alias("copies"), F.min("load_date").alias("load_date"))
        .groupBy("mart", "package_id")
        .agg(
            F.min("load_date").alias("load_date"),
            F.sum("copies").alias("stored_rows"),
            (F.sum("copies") - count("*")).alias("repeated_rows"),
            count_distinct("publisher_id").alias("publishers"),
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
        )
        .withColumn(
            "next_package_id", F.max("package_id").over(Window.partitionBy("mart")) + 1
        )
    )


def diff_latest_packages(figures: DataFrame) -> DataFrame:
    """Diff the two latest packages per mart and publisher.

    A single aggregation pivots the old and new values into columns and removes duplicates, avoiding an outer join.
    """
    latest_first_window = Window.partitionBy(*PUBLISHER_KEY).orderBy(desc("package_id"))
    ranked_packages_df = (
        figures.select(*PACKAGE_KEY)
        .distinct()
        .withColumn("age", row_number().over(latest_first_window))
    )
    pivot_exprs = {
        f"{prefix}_{name}": F.max(when(col("age") == rank, col(name)))
        for name in ("amount", "rate")
        for prefix, rank in (("old", 2), ("new", 1))
    }
    change_kind = (
        when(col("old_amount").isNull(), "new")
        .when(col("new_amount").isNull(), "gone")
        .when(any_value_changed(["amount", "rate"], new="new_"), "changed")
        .otherwise("unchanged")
    )
    return (
        figures.join(ranked_packages_df.filter("age <= 2"), list(PACKAGE_KEY))
        .groupBy(*MART_FIGURE_KEY)
        .agg(*(expr.alias(name) for name, expr in pivot_exprs.items()))
        .select(*MART_FIGURE_KEY, change_kind.alias("change_kind"), *pivot_exprs)
    )


def get_figures_as_of(figures: DataFrame, moments: Sequence[datetime]) -> DataFrame:
    """Return the figures in each publisher's latest package as of each timestamp.

    Keys missing from that package are not filled in from older packages.
    """
    as_of_packages_df = (
        figures.groupBy(*PACKAGE_KEY)
        .agg(F.min("load_date").alias("load_date"))
        .withColumn("as_of", explode(array(*map(wall_clock, moments))))
        .filter("load_date <= as_of")
        .groupBy(*PUBLISHER_KEY, "as_of")
        .agg(F.max("package_id").alias("package_id"))
    )
    # Group without package_id so deduplication doesn't reuse the join's partitioning and Spark can split a skewed join.
    agg_exprs = (F.max(name).alias(name) for name in ("package_id", "amount", "rate"))
    return (
        figures.join(as_of_packages_df, list(PACKAGE_KEY))
        .groupBy("as_of", *MART_FIGURE_KEY)
        .agg(*agg_exprs)
    )


def audit_sums(
    figures: DataFrame, tolerance: float = 0.0005, rows_per_task: int = 500_000
) -> DataFrame:
    """Reconcile yearly rows against their months, and monthly totals against their components, within each package.

    Packages compress so well that one file split can hold tens of millions of rows. The input is therefore counted and
    repartitioned to about ``rows_per_task`` rows per partition before aggregating, so task size stays stable as data grows.
    """
    figures = figures.select(*PACKAGE_KEY, "period", "type", "period_type", "amount")
    num_partitions = math.ceil(figures.count() / rows_per_task)
    default_parallelism = figures.sparkSession.sparkContext.defaultParallelism

    def repartition_if_large(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return (
            df.repartition(max(num_partitions, default_parallelism), *keys)
            if num_partitions > 1
            else df
        )

    component_types = lookup(
        col("mart"),
        {mart.name: list(mart.components) for mart in MARTS if mart.components},
    )
    join_keys = [*PACKAGE_KEY, "check_name", "span", "type"]
    computed_sums_df = (
        figures.filter("period_type = 'month'")
        .transform(repartition_if_large, PACKAGE_KEY)
        .distinct()
        .withColumns(
            {
                "year_end": year_end("period"),
                "is_component": array_contains(component_types, col("type")),
            }
        )
        .selectExpr(
            *PACKAGE_KEY,
            "amount",
            "is_component",
            f"stack(2, 'year', year_end, type, 'total', period, {TOTAL_TYPE}) AS (check_name, span, type)",
        )
        .filter("check_name = 'year' OR is_component")
        .groupBy(*join_keys)
        .agg(
            F.sum("amount").alias("computed"),
            count("*").cast("int").alias("components"),
        )
        .transform(repartition_if_large, join_keys)
    )
    is_year = col("period_type") == "year"
    stored_sums_df = (
        figures.filter(
            is_year | ((col("type") == TOTAL_TYPE) & component_types.isNotNull())
        )
        .withColumns(
            {
                "stored": col("amount"),
                "check_name": when(is_year, "year").otherwise("total"),
                "span": when(is_year, year_end("period")).otherwise(col("period")),
                "expected": when(is_year, MONTHS_IN_YEAR).otherwise(
                    array_size(component_types)
                ),
            }
        )
        .transform(repartition_if_large, join_keys)
        .distinct()
    )
    is_incomplete = F.expr("components < expected")
    is_mismatch = F.expr("abs(stored - computed)") > tolerance
    return (
        stored_sums_df.join(force_shuffle_join(computed_sums_df), join_keys, "left")
        .fillna(0, ["computed", "components"])
        .withColumn(
            "problem", when(is_incomplete, "incomplete").when(is_mismatch, "mismatch")
        )
        .filter("problem IS NOT NULL")
        .select(
            *PACKAGE_KEY,
            "check_name",
            "period",
            "type",
            "stored",
            "computed",
            "components",
            "problem",
        )
    )
