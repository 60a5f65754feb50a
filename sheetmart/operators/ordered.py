"""Ordered window functions for skewed keys that may be too large for a single task.

Each key's rows are range-partitioned into consecutive *slices*. Windows run within a slice, and one summary
row per slice carries state over to the next.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    lag,
    least,
    lit,
    log1p,
    max_by,
    signum,
    spark_partition_id,
    struct,
)

from sheetmart.workspace import checkpoint

# Ranking buckets values into log-scale slices about 0.4 percent wide, down to the minimum magnitude below.
_BUCKETS_PER_LOG_UNIT = 256
_MIN_BUCKETED_VALUE = 1e-6


def with_range_slices(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a ``slice`` ID that is non-decreasing in sort order. Each slice fits in a task regardless of key skew.

    Range boundaries are sampled, so the result is checkpointed to give every consumer the same boundaries.
    """
    return checkpoint(
        rows.repartitionByRange(*keys, *order).withColumn("slice", spark_partition_id())
    )


def with_previous_row(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], lag_cols: Sequence[str]
) -> DataFrame:
    """Add ``previous`` to the output of ``with_range_slices``: the ``lag_cols`` of the key's preceding row, if any."""
    key_struct = struct(*keys)
    lag_struct = struct(*lag_cols)
    # Only the last key of a slice can continue into a later slice.
    boundary_lags = (
        rows.groupBy("slice")
        .agg(
            F.min(key_struct).alias("opening"),
            F.max(key_struct).alias("closing"),
            max_by(lag_struct, struct(*keys, *order)).alias("carry"),
        )
        .selectExpr(
            "slice", "stack(2, false, opening, true, closing) AS (closes, key)", "carry"
        )
        .withColumn(
            "handover",
            lag("carry").over(Window.partitionBy("key").orderBy("slice", "closes")),
        )
        .filter("NOT closes AND handover IS NOT NULL")
        .select("key.*", "slice", "handover")
    )
    lag_within_slice = lag(lag_struct).over(
        Window.partitionBy(*keys, "slice").orderBy(*order)
    )
    joined = rows.withColumn("previous", lag_within_slice).join(
        boundary_lags, [*keys, "slice"], "left"
    )
    return joined.withColumn("previous", coalesce("previous", "handover")).drop(
        "handover"
    )


def with_running_sum(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    out_col: str,
) -> DataFrame:
    """Add the running sum of ``value_col`` per key, including the current row. ``rows`` must have a ``slice``."""
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        rows.groupBy(*keys, "slice")
        .agg(F.sum(value_col).alias("brought_forward"))
        .withColumn("brought_forward", F.sum("brought_forward").over(preceding_slices))
        .filter("brought_forward IS NOT NULL")
    )
    running_window = (
        Window.partitionBy(*keys, "slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = rows.withColumn(out_col, F.sum(value_col).over(running_window)).join(
        offsets, [*keys, "slice"], "left"
    )
    return joined.withColumn(
        out_col, expr(f"{out_col} + coalesce(brought_forward, 0)")
    ).drop("brought_forward")


def with_rank(
    rows: DataFrame, keys: Sequence[str], value_col: str, out_col: str
) -> DataFrame:
    """Add the descending rank of ``value_col`` per key, with gaps after ties. Null values get a null rank.

    Ties are aggregated first, so that only distinct values are sorted. ``rows`` is scanned more than once.
    """
    negated = -col(value_col)
    magnitude = log1p(least(F.abs(negated) / _MIN_BUCKETED_VALUE, lit(1e300)))
    value_counts = (
        rows.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("ties"))
        .withColumns(
            {
                "falling": negated,
                "slice": floor(signum(negated) * magnitude * _BUCKETS_PER_LOG_UNIT),
            }
        )
    )
    ranks = with_running_sum(
        value_counts, keys, ["falling"], "ties", "at_least"
    ).selectExpr(*keys, value_col, f"int(at_least - ties + 1) AS {out_col}")
    return rows.join(ranks, [*keys, value_col], "left").select(*rows.columns, out_col)
