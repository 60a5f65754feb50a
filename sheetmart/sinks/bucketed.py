"""Bucketed tables that can be joined on their key without a shuffle."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from sheetmart.sinks.stored import CountedTable, TablePart
from sheetmart.workspace import Place


class BucketedTable(CountedTable):
    """A table whose parts are bucketed and sorted by ``keys``.

    Spark only gets bucketing metadata from its catalog, so a part is temporarily registered as an external table
    while it is written or opened. The table lives entirely in its folder, and is plain Parquet to other readers.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, folder, schema)
        self._keys = keys

    def in_buckets(self, df: DataFrame, num_buckets: int) -> DataFrame:
        """Repartition to one partition per bucket, for joining to a part or writing one file per bucket."""
        return df.repartition(num_buckets, *self._keys)

    def write(
        self, df: DataFrame, label: str | None = None, num_buckets: int = 1
    ) -> DataFrame:
        """Write a bucketed part without shuffling. ``df`` must come from ``in_buckets`` or an existing part."""
        path = self._new_path(label)
        with self._catalogue_entry() as table_name, self._writer(df, path) as writer:
            bucketed_writer = writer.bucketBy(num_buckets, *self._keys).sortBy(
                *self._keys
            )
            bucketed_writer.saveAsTable(
                table_name, path=Place(self.spark, path).address()
            )
        self._note(path, "buckets", num_buckets)
        return self._load([path])

    def buckets_of(self, part: TablePart) -> int | None:
        """Return the part's bucket count, or None if the write was interrupted before the count was recorded.

        A part without a bucket count is still complete, but joining it requires a shuffle.
        """
        return self._recall(part.path, "buckets")

    def _load(self, paths: list[str]) -> DataFrame:
        num_buckets = len(paths) == 1 and self._recall(paths[0], "buckets")
        if not num_buckets:
            return super()._load(paths)
        key_cols = ", ".join(self._keys)
        with self._catalogue_entry() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({self.schema}) USING parquet "
                f"CLUSTERED BY ({key_cols}) SORTED BY ({key_cols}) INTO {num_buckets:d} BUCKETS LOCATION :folder",
                {"folder": Place(self.spark, paths[0]).address()},
            )
            return self.spark.table(table_name)

    @contextmanager
    def _catalogue_entry(self) -> Iterator[str]:
        table_name = f"sheetmart_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
