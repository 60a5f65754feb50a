"""Change detection between two versions of a table, each with one row per key."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from sheetmart.functions.numbers import differs
from sheetmart.operators.skew import force_shuffle_join


def any_value_changed(
    value_cols: Iterable[str],
    old: str = "old_",
    new: str = "",
    nulls_differ: bool = False,
) -> Column:
    """Check whether any value changed at two decimal places. ``old`` and ``new`` are the column name prefixes.

    Two nulls compare as equal unless ``nulls_differ`` is set, in which case a null always counts as a change.
    """
    pairs = [(col(old + name), col(new + name)) for name in value_cols]
    change_conditions = [differs(old_col, new_col) for old_col, new_col in pairs]
    return reduce(
        or_,
        change_conditions + [new_col.isNull() for _, new_col in pairs if nulls_differ],
    )


def classify_changes(
    current_df: DataFrame,
    previous_df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    nulls_differ: bool = False,
) -> DataFrame:
    """Return every current row with its ``change_kind``: ``new``, ``changed`` or ``unchanged``.

    A single left join covers both the new keys and the keys present in both versions.
    """
    old_df = previous_df.selectExpr(
        *keys, "true AS known", *(f"{name} AS old_{name}" for name in value_cols)
    )
    change_kind = (
        when(col("known").isNull(), "new")
        .when(any_value_changed(value_cols, nulls_differ=nulls_differ), "changed")
        .otherwise("unchanged")
    )
    return current_df.join(force_shuffle_join(old_df), list(keys), "left").select(
        *current_df.columns, change_kind.alias("change_kind")
    )


def get_changed_rows(
    current_df: DataFrame,
    previous_df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    nulls_differ: bool = False,
) -> DataFrame:
    """Return the new and changed rows with their current values. Deleted keys are not reported."""
    return classify_changes(
        current_df, previous_df, keys, value_cols, nulls_differ
    ).filter("change_kind != 'unchanged'")
