"""Plausibility limits for the amounts in new reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, percentile_approx

from sheetmart.plans.staging.records import is_usable, read_records

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# The rank error of an approximate quantile is at most the group size divided by this value.
_PERCENTILE_ACCURACY = 1000


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate amount quantiles per indicator and year across all publishers, using mergeable sketches."""
    group_cols = ["mart", "type", "year"]
    return (
        read_records(spark, data_dir)
        .filter(is_usable())
        .selectExpr("record_id", "mart", "type", "year(period) AS year", "amount")
        .distinct()
        .groupBy(*group_cols)
        .agg(
            count("*").alias("record_count"),
            percentile_approx(
                "amount", list(QUANTILES.values()), _PERCENTILE_ACCURACY
            ).alias("quantiles"),
        )
        .selectExpr(
            *group_cols,
            "record_count",
            *(f"quantiles[{i}] AS {name}" for i, name in enumerate(QUANTILES)),
        )
    )
