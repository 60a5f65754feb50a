"""Streaming health metrics for downloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, length, lit, when

from sheetmart.functions.web import succeeded
from sheetmart.sinks.serving import ServingTable
from sheetmart.streaming.batches import batch_label, drain, replay_table
from sheetmart.workspace import resolve_output_dir

_HOURLY_WINDOW_KEY = ("publisher_id", "window_start")


def keep_fetch_health(payloads: DataFrame, folder: str) -> DataFrame:
    """Aggregate a stream of responses into the hourly per-publisher counts in ``folder``, and return the counts.

    Each micro-batch adds its counts exactly once. No window has to stay open for late responses, so none are
    dropped and no streaming state accumulates.
    """
    metrics = {
        "requests": lit(1),
        "succeeded": succeeded(),
        "http_errors": ~succeeded(),
        "no_answer": col("status").isNull(),
        "bytes_received": when(succeeded(), length("content")),
    }
    increments_df = payloads.select(
        "publisher_id",
        expr(
            "timestampadd(HOUR, hour(fetched_at), CAST(date(fetched_at) AS timestamp_ntz)) AS window_start"
        ),
        *(
            coalesce(value.cast("bigint"), lit(0)).alias(name)
            for name, value in metrics.items()
        ),
    )

    def sum_metrics(df: DataFrame) -> DataFrame:
        return df.groupBy(*_HOURLY_WINDOW_KEY).agg(
            *(F.sum(name).alias(name) for name in metrics)
        )

    table = ServingTable(
        payloads.sparkSession, f"{folder}/counts", increments_df.schema, sum_metrics
    )
    drain(
        increments_df,
        folder,
        lambda batch_df, batch_id: table.upsert(batch_df, batch_label(batch_id)),
    )
    return table.read()


def stream_fetch_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the recorded responses into a table of requests, failures and bytes per publisher and hour."""
    folder = f"{resolve_output_dir(spark, out_dir, 'stream')}/fetch_health"
    return keep_fetch_health(replay_table(spark, data_dir, "payloads", folder), folder)
