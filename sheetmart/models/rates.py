"""Impute the interest rates that could not be matched during loading.

A rate is modelled as the mean for its type plus a publisher effect and a month effect, fitted by ridge regression.
Given the month effects, each publisher effect is a simple average, and vice versa. Each pass over the data computes
both aggregates in turn, and the conjugate gradient method converges to the exact solution in about a dozen passes.
Only one value per type and month is collected to the driver, so its size is bounded by the number of months.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
)

from sheetmart.functions.numbers import finite_or_null
from sheetmart.marts import TOTAL
from sheetmart.plans.warehouse.figures import get_current_monthly_amounts, read_figures
from sheetmart.workspace import checkpoint

# Total loans in national and in foreign currency; the other types duplicate these two rates.
RATED_TYPES = (2, 3)

# Convergence threshold, relative to the initial residual.
_TOLERANCE = 1e-12


def estimate_rates(rates: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Add ``estimated_rate``. Expects one row per ``publisher_id``, ``period`` and ``type``; ``rate`` may be null."""
    rates = checkpoint(rates)
    observed_df = rates.where("rate IS NOT NULL")
    month_stats = observed_df.groupBy("type", "period").agg(
        count("*").alias("rates"), F.sum("rate").alias("total")
    )
    month_stats = month_stats.toArrow().to_pandas()
    if month_stats.empty:
        return rates.withColumn("estimated_rate", expr("double(NULL)"))

    by_type = month_stats.groupby("type")
    month_stats["mean"] = by_type["total"].transform("sum") / by_type[
        "rates"
    ].transform("sum")
    month_stats["month"] = month_stats.index
    publishers_df = checkpoint(
        observed_df.join(_create_monthly_lookup(rates, month_stats), ["type", "period"])
        .groupBy("publisher_id", "type")
        .agg(collect_list("month").alias("months"), expr("sum(rate - mean) AS excess"))
    )
    weights = month_stats["rates"].to_numpy() + penalty
    residual_sums = (
        month_stats["total"] - month_stats["rates"] * month_stats["mean"]
    ).to_numpy()
    month_stats["month_effect"] = _solve_conjugate_gradient(
        lambda effects: weights * effects
        - _sum_publisher_effects_by_month(publishers_df, effects, penalty),
        residual_sums
        - _sum_publisher_effects_by_month(
            publishers_df, np.zeros(len(month_stats)), penalty, with_excess=True
        ),
        weights,
    )

    fitted_df = rates.join(
        _create_monthly_lookup(rates, month_stats[["type", "mean"]].drop_duplicates()),
        "type",
        "left",
    ).join(
        _create_monthly_lookup(rates, month_stats[["type", "period", "month_effect"]]),
        ["type", "period"],
        "left",
    )
    market_rate = expr("mean + coalesce(month_effect, 0)")
    return fitted_df.select(
        *rates.columns,
        (market_rate + _publisher_effect(market_rate, penalty)).alias("estimated_rate")
    )


def missing_rate_estimates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return every current national and foreign currency rate with an estimate from publisher and month effects."""
    current_df = get_current_monthly_amounts(
        read_figures(spark, data_dir, out_dir, [TOTAL]), "rate"
    )
    rates = current_df.select(
        "publisher_id", "period", "type", finite_or_null(col("rate")).alias("rate")
    )
    return estimate_rates(rates.where(col("type").isin(*RATED_TYPES)))


def _publisher_effect(market_rate: Column, penalty: float) -> Column:
    window = Window.partitionBy("publisher_id", "type")
    return coalesce(F.sum(col("rate") - market_rate).over(window), lit(0.0)) / (
        count("rate").over(window) + penalty
    )


def _sum_publisher_effects_by_month(
    publishers_df: DataFrame,
    month_effects: np.ndarray,
    penalty: float,
    with_excess: bool = False,
) -> np.ndarray:
    """For each month, sum the regularized means of the month effects over the publishers observed in that month.

    With ``with_excess``, each publisher's mean also includes its residuals from the type mean (``excess``).
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(month_effects))
        for batch in batches:
            month_idx = batch["months"].flatten().to_numpy()
            counts = batch["months"].value_lengths().to_numpy()
            publisher_idx = np.repeat(np.arange(len(batch)), counts)
            totals = (
                np.bincount(publisher_idx, month_effects[month_idx])
                + with_excess * batch["excess"].to_numpy()
            )
            sums += np.bincount(
                month_idx,
                (totals / (counts + penalty))[publisher_idx],
                len(month_effects),
            )
        yield pa.record_batch({"month": np.flatnonzero(sums), "part": sums[sums != 0]})

    summed = (
        publishers_df.mapInArrow(compute_partial_sums, "month bigint, part double")
        .groupBy("month")
        .sum("part")
        .toArrow()
    )
    return np.bincount(
        *(column.to_numpy() for column in summed.columns), len(month_effects)
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` for a symmetric positive definite operator, preconditioned by ``diagonal``."""
    solution, residual = np.zeros(len(rhs)), rhs
    direction = residual / diagonal
    rho = residual @ direction
    while np.abs(residual).max() > _TOLERANCE * np.abs(rhs).max():
        product = matvec(direction)
        step = rho / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        rho, prev_rho = residual @ (residual / diagonal), rho
        direction = residual / diagonal + rho / prev_rho * direction
    return solution


def _create_monthly_lookup(df: DataFrame, lookup_pdf: pd.DataFrame) -> DataFrame:
    """Create a broadcast lookup table in ``df``'s session. At most one row per type and month, so it stays small."""
    return broadcast(
        df.sparkSession.createDataFrame(
            pa.Table.from_pandas(lookup_pdf, preserve_index=False)
        )
    )
