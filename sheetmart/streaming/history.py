"""Keyed state that gives each micro-batch the earlier rows for its keys without reading those of other keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    current_timestamp,
    expr,
    inline,
    struct,
)

from sheetmart.sinks.stored import StoredTable, stash_with_counts
from sheetmart.streaming.batches import (
    DEFAULT_MAX_BYTES_PER_BATCH,
    batch_label,
    write_input_batch,
    drain,
    off_heap_state,
)
from sheetmart.workspace import Place


class KeyedHistory:
    """Stores all ``rows`` of a stream in Spark's state store, grouped by ``keys``, which must not be null.

    Each state value must fit in a single task, but a hot key may hold a large share of the rows. The stream is
    therefore staged in an inbox directory first: if a key has more than ``rows_per_key`` rows in a micro-batch, they
    spill to an overflow table and only a pointer to that batch is staged. A second stream maintains the state. The
    cost of updating a key thus depends only on its own history and, for a hot key, on the overflow batches it is in.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], folder: str, rows_per_key: int = 256
    ):
        self._spark = rows.sparkSession
        self._keys = list(keys)
        self._folder = folder
        self._rows_per_key = rows_per_key
        row_struct = struct(*rows.drop(*keys).columns).alias("row")
        self._entries = rows.select(*keys, row_struct, expr("bigint(NULL) AS overflow"))
        self._inbox = Place(self._spark, f"{folder}/history/inbox")
        self._overflow = StoredTable(
            self._spark, f"{folder}/history/overflow", self._entries.schema
        )

    def drain(self, process_batch: Callable[[DataFrame, int], None]) -> None:
        """Process all available data, calling ``process_batch`` with the full history of each micro-batch's keys.

        Rows from the current batch are flagged ``fresh``. As with ``batches.drain``, a batch may be redelivered.
        """
        self._inbox.create()
        drain(self._entries, self._folder, self._sort_in)

        reader = self._spark.readStream.schema(self._entries.schema).option(
            "maxBytesPerTrigger", DEFAULT_MAX_BYTES_PER_BATCH
        )
        # In a streaming query this is the micro-batch timestamp, which stays the same when the batch is replayed.
        batch_timestamp = current_timestamp()
        updates_df = (
            reader.parquet(f"{self._inbox.path}/*")
            .withColumn("batch", batch_timestamp)
            .groupBy(*self._keys)
            .agg(collect_list(struct("row", "overflow", "batch")).alias("entries"))
            .select(*self._keys, inline("entries"))
            .select(
                *self._keys,
                "row",
                "overflow",
                (col("batch") == batch_timestamp).alias("fresh"),
            )
        )
        with off_heap_state(self._spark):
            drain(
                updates_df,
                f"{self._folder}/history",
                lambda state_df, batch_id: process_batch(
                    self._rows(state_df), batch_id
                ),
                "update",
            )

    def _sort_in(self, batch_df: DataFrame, batch_id: int) -> None:
        def spill_hot_keys() -> DataFrame:
            key_counts_df = batch_df.groupBy(*self._keys).agg(
                count("*").alias("n_rows")
            )
            hot_keys_df = key_counts_df.filter(col("n_rows") > self._rows_per_key)
            pointers_df, counts = stash_with_counts(
                hot_keys_df.selectExpr(*self._keys, f"bigint({batch_id}) AS overflow")
            )
            if not counts["rows"]:
                return batch_df
            self._overflow.write(
                batch_df.drop("overflow").join(pointers_df, self._keys),
                batch_label(batch_id),
            )
            return batch_df.join(pointers_df, self._keys, "left_anti").unionByName(
                pointers_df, allowMissingColumns=True
            )

        write_input_batch(spill_hot_keys, self._inbox, batch_id)

    def _rows(self, state_df: DataFrame) -> DataFrame:
        """Resolve overflow pointers to their rows. Evaluating the batch updates the state, and happens once, here."""
        entries_df, counts = stash_with_counts(state_df, pointers=count("overflow"))
        rows_df = entries_df.filter("overflow IS NULL")
        if counts["pointers"]:
            pointers_df = entries_df.filter("overflow IS NOT NULL").drop("row")
            batch_ids = pointers_df.agg(collect_set("overflow")).first()[0]
            overflow_df = self._overflow.read_labels(*map(batch_label, batch_ids))
            rows_df = rows_df.unionByName(
                overflow_df.join(pointers_df, [*self._keys, "overflow"])
            )
        return rows_df.select(*self._keys, "row.*", "fresh")
