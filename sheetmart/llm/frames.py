"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    translate,
)

from sheetmart.operators.skew import force_shuffle_join

# Amounts to tens of megabytes for a table with a few fixed-width columns.
MAX_BROADCAST_ROWS = 500_000


def named(name: str) -> Column:
    """Return the column with exactly this name, quoted so that dots and backticks are treated literally."""
    return col("`" + name.replace("`", "``") + "`")


def exclude_columns(names: Iterable[str], excluded: Iterable[str]) -> list[str]:
    """Return the names that are not in ``excluded``. Matching is case-insensitive, as in Spark."""
    excluded = {name.lower() for name in excluded}
    return [name for name in names if name.lower() not in excluded]


def text_or_empty(name: str) -> Column:
    """Cast a column to a string named ``text``, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(named(name).cast("string")), lit("")).alias("text")


def ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def broadcast_if_small(
    materialized_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Count a narrow, materialized DataFrame and hint a broadcast join up to ``max_rows``, otherwise a shuffle join."""
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= max_rows
        else force_shuffle_join(materialized_df)
    )
