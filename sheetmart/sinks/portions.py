"""Bulk loading into SQLite, which allows only one writer at a time.

Passing rows from Python costs several times more than storing them, and unsorted inserts repeatedly rewrite index
pages. Spark therefore range-partitions and sorts the rows, tasks write their partitions to scratch files in
parallel, and the write lock is held only for the statement that copies a scratch file into the target table.
"""

import sqlite3
import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from functools import cache
from itertools import batched, chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

_SAMPLES_PER_PARTITION = 64

# Bind parameter limit per statement that is safe on every SQLite build.
_MAX_PARAMETERS = 999


def repartition_by_deterministic_range(
    rows: DataFrame, order: Sequence[str], num_partitions: int
) -> DataFrame:
    """Range-partition by the ``order`` columns into sorted partitions of roughly equal size.

    ``repartitionByRange`` samples new bounds on every run. This function samples by a hash of the key instead, so the
    same rows always land in the same partitions, regardless of the input file layout.
    """
    sort_key = struct(*order)
    keys_df = rows.select(*order)
    partition_id = col("_share")
    sample_modulus = max(rows.count() // (_SAMPLES_PER_PARTITION * num_partitions), 1)
    sample_df = keys_df.filter(xxhash64(*order) % sample_modulus == 0).distinct()
    sample = [
        key_json
        for key_json, in sample_df.orderBy(*order).select(to_json(sort_key)).collect()
    ]
    split_points = (
        [sample[len(sample) * i // num_partitions] for i in range(1, num_partitions)]
        if sample
        else []
    )
    bounds = from_json(lit(f"[{', '.join(split_points)}]"), ArrayType(keys_df.schema))
    # Binary search for the partition ID: the number of bounds less than or equal to the row's key.
    rows = rows.withColumn("_share", lit(0))
    for step in (
        1 << power for power in reversed(range(len(split_points).bit_length()))
    ):
        rows = rows.withColumn(
            "_share",
            when(
                get(bounds, partition_id + step - 1) <= sort_key, partition_id + step
            ).otherwise(partition_id),
        )
    return (
        rows.repartitionById(num_partitions, partition_id)
        .drop("_share")
        .sortWithinPartitions(*order)
    )


@contextmanager
def scratch_file(columns: Sequence[str], rows: Iterable[tuple]) -> Iterator[str]:
    """Yield the path of a temporary SQLite file whose ``offered`` table holds the rows in order, with rowids from 1."""

    @cache
    def build_insert_sql(num_values: int) -> str:
        row_placeholders = f"({', '.join('?' * len(columns))})"
        return f"INSERT INTO offered VALUES {', '.join([row_placeholders] * (num_values // len(columns)))}"

    with tempfile.TemporaryDirectory(prefix="sheetmart-") as temp_dir:
        path = f"{temp_dir}/portion.db"
        with closing(sqlite3.connect(path)) as connection:
            connection.execute("PRAGMA journal_mode = OFF")
            connection.execute("PRAGMA synchronous = OFF")
            connection.execute("PRAGMA page_size = 65536")
            connection.execute(f"CREATE TABLE offered ({', '.join(columns)})")
            for values in batched(
                chain.from_iterable(rows),
                max(_MAX_PARAMETERS // len(columns), 1) * len(columns),
            ):
                connection.execute(build_insert_sql(len(values)), values)
            connection.commit()
        yield path
