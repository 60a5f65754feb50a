"""Totals and yearly rollups returned in the same table as their detail rows.

Each row is exploded into its detail group and its rollup group, so the input is scanned only once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, inline, lit, when

from sheetmart.functions.literals import record
from sheetmart.functions.numbers import round_exact
from sheetmart.functions.periods import year_end
from sheetmart.marts import TOTAL_TYPE


def with_total_rows(detail_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Round each ``amount`` to two decimals and add a ``TOTAL_TYPE`` row per key that sums the available amounts.

    ``detail_rows`` has one row per key and ``type``. ``components`` counts the detail rows in each output row.
    """
    rounded_amount = round_exact(col("amount"))
    return (
        detail_rows.withColumn("amount", rounded_amount)
        .withColumn("type", explode(array("type", lit(TOTAL_TYPE))))
        .groupBy(*keys, "type")
        .agg(
            F.sum("amount").alias("amount"), count("*").cast("int").alias("components")
        )
        .withColumn("amount", rounded_amount)
    )


def expand_to_month_and_year(monthly: DataFrame) -> DataFrame:
    """Emit each monthly row once per ``period_type``: unchanged for month, with a year-end ``period`` for year."""
    expanded = monthly.withColumn("period_type", explode(lit(["month", "year"])))
    period = when(col("period_type") == "year", year_end("period")).otherwise(
        col("period")
    )
    return expanded.withColumn("period", period)


def with_yearly_rollup(
    monthly: DataFrame,
    keys: Sequence[str],
    towards_year: str = "amount",
    **totals: Column
) -> DataFrame:
    """Return monthly rows together with yearly sums dated 31 December, distinguished by ``period_type``.

    ``monthly`` has one row per key and month. ``towards_year`` is the column summed into the yearly amount; it
    exceeds the month's ``amount`` when overlapping reports are all counted. ``month_count`` lets the caller drop
    incomplete years. ``totals`` are additional aggregates, each named after the input column it aggregates.
    """
    grains = array(
        record(period=col("period"), period_type="month", amount=col("amount")),
        record(period=year_end("period"), period_type="year", amount=col(towards_year)),
    )
    extra_aggs = (agg_expr.alias(name) for name, agg_expr in totals.items())
    return (
        monthly.select(*keys, *totals, inline(grains))
        .groupBy(*keys, "period", "period_type")
        .agg(
            F.sum("amount").alias("amount"),
            count("*").cast("int").alias("month_count"),
            *extra_aggs
        )
    )
