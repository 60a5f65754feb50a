"""Deduplicate to one row per key using an explicit ordering.

DataFrames are unordered and ``dropDuplicates`` keeps an arbitrary row, so ``keep_first`` and ``keep_last``
take the ordering columns. Both are aggregations: each task partially aggregates its rows before the shuffle,
so a heavily skewed key costs no more than any other.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct


def keep_first(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **totals: Column
) -> DataFrame:
    """Return the first row per key by ``order`` (nulls first), plus any named aggregates over the key's rows."""
    return _deduplicate_by_order(min_by, rows, keys, order, totals)


def keep_last(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **totals: Column
) -> DataFrame:
    """Return the last row per key by ``order``, plus any named aggregates over the key's rows."""
    return _deduplicate_by_order(max_by, rows, keys, order, totals)


def _deduplicate_by_order(
    agg_fn: Callable[[Column, Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    totals: dict[str, Column],
) -> DataFrame:
    value_cols = [
        column for column in rows.columns if column not in keys and column not in totals
    ]
    selected_row = agg_fn(struct(*value_cols), struct(*order)).alias("winner")
    grouped = rows.groupBy(*keys).agg(
        selected_row, *(agg_expr.alias(name) for name, agg_expr in totals.items())
    )
    return grouped.select(*keys, "winner.*", *totals)
