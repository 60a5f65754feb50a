"""Serving tables built from staged records that may be late, duplicated or out of order.

None of these jobs uses a watermark: a record may arrive months after its period and must still be included.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, expr, when

from sheetmart.concurrency import run_concurrently
from sheetmart.functions.numbers import finite_or_null, nan_to_null
from sheetmart.functions.periods import MONTHS_IN_YEAR, year_end
from sheetmart.operators.changes import any_value_changed
from sheetmart.operators.ordered import with_range_slices, with_previous_row
from sheetmart.operators.precedence import keep_last
from sheetmart.plans.staging.overlaps import (
    CANDIDATE_COLUMNS,
    last_two,
    with_displaced_amount,
)
from sheetmart.plans.staging.records import (
    FIGURE_KEY_COLUMNS,
    SERIES_KEY,
    VISIT_ORDER,
    is_usable,
    publication_order,
)
from sheetmart.sinks.serving import ServingTable
from sheetmart.sinks.stored import append
from sheetmart.streaming.batches import batch_label, drain, off_heap_state, replay_table
from sheetmart.streaming.history import KeyedHistory
from sheetmart.workspace import resolve_output_dir

_YEAR_SCHEMA = (
    "publisher_id bigint, mart string, type int, period date, amount double, completed_at timestamp_ntz, "
    "batch_id bigint"
)
_FEED_SCHEMA = (
    "record_id bigint, publisher_id bigint, mart string, period date, type int, received_at timestamp_ntz, "
    "change_kind string, amount double, rate double, old_amount double, old_rate double, batch_id bigint"
)


def keep_latest_published(records: DataFrame, folder: str) -> DataFrame:
    """Upsert a stream of records into the table of latest published values in ``folder``, and return the table.

    The table itself is the state: the later publication takes precedence regardless of arrival order.
    """
    spark = records.sparkSession
    columns = [
        *FIGURE_KEY_COLUMNS,
        "record_id",
        "source_id",
        "type_description",
        "amount",
        "rate",
        "published_at",
        "col_idx",
    ]
    keep_latest = partial(keep_last, keys=FIGURE_KEY_COLUMNS, order=publication_order())
    table = ServingTable(
        spark, f"{folder}/figures", records.select(columns).schema, keep_latest
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        usable_df = (
            batch_df.filter(is_usable())
            .withColumn("rate", nan_to_null("rate"))
            .select(columns)
        )
        run_concurrently(
            spark,
            lambda: table.upsert(usable_df, batch_label(batch_id)),
            lambda: append(
                batch_df.filter(~is_usable()),
                f"{folder}/unusable",
                batch_label(batch_id),
            ),
        )

    drain(records, folder, process_batch)
    return table.read().drop("col_idx")


def upsert_last_visited(records: DataFrame, folder: str) -> DataFrame:
    """Upsert a stream of records into the table in ``folder``, and return the last-visited record for each figure.

    The table retains two records per figure so that the displaced amount is correct regardless of arrival order.
    """
    candidates_df = records.filter(is_usable()).select(CANDIDATE_COLUMNS)
    table = ServingTable(
        records.sparkSession, f"{folder}/figures", candidates_df.schema, last_two
    )
    drain(
        candidates_df,
        folder,
        lambda batch_df, batch_id: table.upsert(batch_df, batch_label(batch_id)),
    )
    return with_displaced_amount(table.read())


def keep_complete_years(records: DataFrame, folder: str) -> DataFrame:
    """Upsert each yearly total once all twelve months have arrived, apply later corrections, and return the totals.

    The state is stored on disk and is bounded at twelve slots per series and year, regardless of the record count.
    Each slot holds a minimum, so redelivery is idempotent.
    """
    months = range(1, MONTHS_IN_YEAR + 1)
    monthly_aggs = (
        expr(f"min(if(month = {month}, {value}, NULL)) AS {name}_{month}")
        for month in months
        for name, value in (
            ("first", f"struct({', '.join(VISIT_ORDER)}, amount)"),
            ("arrived", "received_at"),
        )
    )
    yearly_totals_df = (
        records.filter(is_usable())
        .withColumns({"month": F.month("period"), "period": year_end("period")})
        .groupBy(*SERIES_KEY, "period")
        .agg(*monthly_aggs)
        .selectExpr(
            *SERIES_KEY,
            "period",
            " + ".join(f"first_{month}.amount" for month in months) + " AS amount",
            f"greatest({', '.join(f'arrived_{month}' for month in months)}) AS completed_at",
        )
    )
    keep_latest = partial(keep_last, keys=FIGURE_KEY_COLUMNS, order=["batch_id"])
    table = ServingTable(
        records.sparkSession, f"{folder}/years", _YEAR_SCHEMA, keep_latest
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        complete_years_df = batch_df.filter("amount IS NOT NULL").selectExpr(
            "*", f"bigint({batch_id}) AS batch_id"
        )
        if batch_label(batch_id) in table.labels():
            # Force evaluation of a replayed batch: the streaming state is only updated when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        table.upsert(complete_years_df, batch_label(batch_id), unique=True)

    with off_heap_state(records.sparkSession):
        drain(yearly_totals_df, folder, process_batch, mode="update")
    return table.read().drop("batch_id")


def keep_revision_feed(records: DataFrame, folder: str) -> DataFrame:
    """Maintain a change feed of new and revised figures in ``folder`` from a stream of records, and return it.

    An out-of-order record can change the entry of the record received after it, so each figure's records are kept as
    state, and a micro-batch looks up only the figures it contains. It rewrites the entries for its records and their
    successors; an obsolete entry is overwritten by a tombstone with a null ``change_kind``.
    """
    keep_latest = partial(keep_last, keys=["record_id"], order=["batch_id"])
    feed_table = ServingTable(
        records.sparkSession, f"{folder}/feed", _FEED_SCHEMA, keep_latest
    )
    usable_df = records.filter(is_usable()).withColumn(
        "rate", finite_or_null(col("rate"))
    )

    def process_batch(history_df: DataFrame, batch_id: int) -> None:
        feed_table.upsert(
            _build_feed_entries(history_df, batch_id),
            batch_label(batch_id),
            unique=True,
        )

    KeyedHistory(
        usable_df.select(
            "record_id", *FIGURE_KEY_COLUMNS, "received_at", "amount", "rate"
        ),
        FIGURE_KEY_COLUMNS,
        folder,
    ).drain(process_batch)
    return feed_table.read().filter("change_kind IS NOT NULL").drop("batch_id")


def stream_latest_published(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the staged records into a serving table of each figure's most recently published value."""
    folder = f"{resolve_output_dir(spark, out_dir, 'stream')}/latest_published"
    return keep_latest_published(
        replay_table(spark, data_dir, "staged_records", folder), folder
    )


def stream_last_visited(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the staged records into a serving table of each figure's value from the last-visited report."""
    folder = f"{resolve_output_dir(spark, out_dir, 'stream')}/last_visited"
    return upsert_last_visited(
        replay_table(spark, data_dir, "staged_records", folder), folder
    )


def stream_complete_years(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the staged records into yearly totals, each published as soon as all twelve months have arrived."""
    folder = f"{resolve_output_dir(spark, out_dir, 'stream')}/complete_years"
    return keep_complete_years(
        replay_table(spark, data_dir, "staged_records", folder), folder
    )


def stream_revision_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the staged records into a change feed of new and revised figures, in the order they were received."""
    folder = f"{resolve_output_dir(spark, out_dir, 'stream')}/revision_feed"
    return keep_revision_feed(
        replay_table(spark, data_dir, "staged_records", folder), folder
    )


def _build_feed_entries(history_df: DataFrame, batch_id: int) -> DataFrame:
    order_columns = ["received_at", "record_id"]
    deduplicated_df = history_df.groupBy(
        "record_id", *FIGURE_KEY_COLUMNS, "received_at", "amount", "rate"
    ).agg(every("fresh").alias("fresh"))
    change_kind = when(col("previous").isNull(), "new").when(
        any_value_changed(["amount", "rate"], old="previous."), "changed"
    )
    return (
        with_previous_row(
            with_range_slices(deduplicated_df, FIGURE_KEY_COLUMNS, order_columns),
            FIGURE_KEY_COLUMNS,
            order_columns,
            ["amount", "rate", "fresh"],
        )
        .withColumn("change_kind", change_kind)
        .filter("if(fresh, change_kind IS NOT NULL, previous.fresh)")
        .selectExpr(
            "record_id",
            *FIGURE_KEY_COLUMNS,
            "received_at",
            "change_kind",
            "amount",
            "rate",
            "previous.amount AS old_amount",
            "previous.rate AS old_rate",
            f"bigint({batch_id}) AS batch_id",
        )
    )
