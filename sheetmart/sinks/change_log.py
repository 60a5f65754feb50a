"""Snapshot-based change detection: report new and changed rows since the last snapshot, then replace it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from sheetmart.concurrency import run_concurrently
from sheetmart.marts import Mart
from sheetmart.operators.changes import get_changed_rows
from sheetmart.sinks.bucketed import BucketedTable
from sheetmart.sinks.formats import PARQUET, FileFormat
from sheetmart.sinks.stored import CountedTable, stash_with_counts


class ChangeLog:
    """Change sets and snapshots for one mart. ``initial`` is the baseline until the first snapshot is saved.

    Change sets are written in ``file_format`` with counts of their ``new`` and ``changed`` rows. Snapshots are
    bucketed by the mart's key, so a check shuffles only the current rows. The bucket count doubles whenever buckets
    would exceed ``rows_per_bucket``. With ``nulls_differ``, every check reports rows with a null rate as changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        mart: Mart,
        folder: str,
        file_format: FileFormat = PARQUET,
        initial: DataFrame | None = None,
        nulls_differ: bool = False,
        rows_per_bucket: int = 1_000_000,
    ):
        self._mart = mart
        self._initial = initial
        self._nulls_differ = nulls_differ
        self._rows_per_bucket = rows_per_bucket
        count_exprs = {
            kind: count_if(col("change_kind") == kind) for kind in ("new", "changed")
        }
        schema = f"{mart.schema}, change_kind string"
        self.changes = CountedTable(
            spark, f"{folder}/changes", schema, file_format, **count_exprs
        )
        self.snapshots = BucketedTable(
            spark, f"{folder}/snapshots", mart.schema, mart.key
        )

    def snapshot(self) -> DataFrame:
        """Return the latest fully written snapshot."""
        parts = self.snapshots.parts()
        return (
            self.snapshots.read(parts[-1:])
            if parts or self._initial is None
            else self._initial
        )

    def check(self, current_df: DataFrame, run_label: str | None = None) -> DataFrame:
        """Write the run's change set, then its snapshot, and return the persisted changes.

        A run is complete once its snapshot is saved. If interrupted earlier, it restarts from the previous
        snapshot and overwrites its own change set, so no change is lost or reported twice. Publishers
        with no current rows are carried forward from the previous snapshot.
        """
        completed_runs = self._finished_runs()
        run_label = run_label or f"check-{len(completed_runs) + 1}"
        if run_label in completed_runs:
            return self.changes.read_labels(run_label)
        previous_df, (num_rows, num_buckets) = self.snapshot(), self._snapshot_size()
        bucketed_df = (
            self.snapshots.in_buckets(current_df, num_buckets)
            if num_buckets
            else current_df
        )
        diff_df = get_changed_rows(
            bucketed_df,
            previous_df,
            self._mart.key,
            self._mart.values,
            self._nulls_differ,
        )
        changes_df, carryover_df = run_concurrently(
            current_df.sparkSession,
            lambda: self.changes.write(diff_df, run_label),
            lambda: _get_absent_publisher_rows(previous_df, current_df),
        )

        num_full_buckets = (
            num_rows + self.changes.counts(run_label)["new"]
        ) // self._rows_per_bucket
        num_buckets = max(num_buckets, 1 << num_full_buckets.bit_length())
        self.snapshots.write(
            self.snapshots.in_buckets(current_df, num_buckets).unionByName(
                carryover_df
            ),
            run_label,
            num_buckets,
        )
        return changes_df

    def last_counts(self) -> dict[str, int]:
        """Return the latest change set's total (``rows``), ``new`` and ``changed`` row counts."""
        return self.changes.counts_of(self.changes.parts()[-1])

    def _snapshot_size(self) -> tuple[int, int]:
        """Return the row count and bucket count of ``snapshot``. The bucket count is 0 if it is not bucketed."""
        if parts := self.snapshots.parts():
            return (
                self.snapshots.counts_of(parts[-1])["rows"],
                self.snapshots.buckets_of(parts[-1]) or 0,
            )
        return 0 if self._initial is None else self._initial.count(), 0

    def _finished_runs(self) -> list[str]:
        """Return run labels up to and including the latest snapshot's. Older snapshots are unused and may expire."""
        snapshot_parts = self.snapshots.parts()
        run_labels = [part.label for part in self.changes.parts()]
        return (
            run_labels[: run_labels.index(snapshot_parts[-1].label) + 1]
            if snapshot_parts
            else []
        )


def _get_absent_publisher_rows(
    previous_df: DataFrame, current_df: DataFrame
) -> DataFrame:
    """Return the previous rows of publishers that have no current rows.

    The small set of absent IDs is materialized so that Spark knows its size and can broadcast it, avoiding a shuffle.
    """
    previous_ids_df, current_ids_df = (
        df.select("publisher_id").distinct() for df in (previous_df, current_df)
    )
    absent_ids_df, counts = stash_with_counts(previous_ids_df.subtract(current_ids_df))
    return (
        previous_df.join(absent_ids_df, "publisher_id", "left_semi")
        if counts["rows"]
        else previous_df.limit(0)
    )
