"""Join rows to their group's aggregates when the grouping key is skewed.

A window would sort the whole group in one task. So would a plain join to the aggregate: adaptive query
execution only splits a skewed join if both sides come directly from a shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import lit, pmod, xxhash64

# An aggregate function that can merge its own partial results, such as min, max or sum, and its input column.
AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]

_SALTS_PER_PARTITION = 8


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], salt_by: str, **totals: AggregateSpec
) -> DataFrame:
    """Add the named aggregates of each row's group. Keys must not be null, and ``rows`` is scanned twice.

    The key is salted: a hash of ``salt_by`` splits each group into several buckets per shuffle
    partition, and only the buckets' partial aggregates are merged in a single task.
    """
    num_salts = _SALTS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted = rows.withColumn("salt", pmod(xxhash64(salt_by), lit(num_salts)))
    group_window = Window.partitionBy(*keys)
    salted_totals = (
        salted.groupBy(*keys, "salt")
        .agg(
            *(
                agg_fn(input_col).alias(name)
                for name, (agg_fn, input_col) in totals.items()
            )
        )
        .withColumns(
            {
                name: agg_fn(name).over(group_window)
                for name, (agg_fn, _) in totals.items()
            }
        )
    )
    return salted.join(force_shuffle_join(salted_totals), [*keys, "salt"]).drop("salt")


def allow_skew_join_split(aggregated: DataFrame) -> DataFrame:
    """Rebalance an aggregate to discard its partitioning, so that adaptive execution can split a skewed join to it."""
    return aggregated.hint("rebalance")


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent a broadcast when both sides grow with the data.

    Spark's size estimates ignore fan-out and largely ignore compression, so they can be fifty times too low.
    """
    return df.hint("merge")
