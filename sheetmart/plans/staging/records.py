"""Keys, sort orders and helpers shared by all staging jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not, col, expr

from sheetmart.functions.numbers import is_finite
from sheetmart.sources.tables import read_table

# Business keys of a figure and of a series, and the read order that sets precedence among duplicate keys.
FIGURE_KEY_COLUMNS = ("publisher_id", "mart", "period", "type")
SERIES_KEY = ("publisher_id", "mart", "type")
VISIT_ORDER = ("source_id", "col_idx", "record_id")


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_records")


def is_usable() -> Column:
    """Return whether a record has a non-null type and period and a finite amount. Never evaluates to null."""
    return expr(
        "type IS NOT NULL AND period IS NOT NULL AND amount IS NOT NULL"
    ) & is_finite("amount")


def deduplicate_usable_records(
    records: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Return usable records without redeliveries, selecting the figure key, visit order, amount and extra columns."""
    return (
        records.filter(is_usable())
        .select(*FIGURE_KEY_COLUMNS, *VISIT_ORDER, "amount", *extra_columns)
        .distinct()
    )


def publication_order() -> list[Column]:
    """Return sort keys that order by ``published_at``, nulls first. On ties, the first-visited record sorts last."""
    return [
        col("published_at"),
        *(bitwise_not(name).alias(f"not_{name}") for name in VISIT_ORDER),
    ]
