"""Jobs that deduplicate records from overlapping reports and audit the results."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
)

from sheetmart.functions.numbers import differs, nan_to_null
from sheetmart.operators.components import link_by_shared_keys, with_components
from sheetmart.operators.precedence import keep_first
from sheetmart.operators.skew import with_group_totals
from sheetmart.plans.staging.records import (
    FIGURE_KEY_COLUMNS,
    VISIT_ORDER,
    is_usable,
    publication_order,
    read_records,
    deduplicate_usable_records,
)
from sheetmart.workspace import checkpoint

CANDIDATE_COLUMNS = [
    *FIGURE_KEY_COLUMNS,
    *VISIT_ORDER,
    "type_description",
    "amount",
    "rate",
]

_WINNER_COLUMNS = ("record_id", "source_id", "type_description", "amount", "rate")


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record per figure key in visit order, with the number of candidate records."""
    return first_visited(read_records(spark, data_dir))


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last record per figure key in visit order, as change detection does, with the amount it replaced."""
    return last_visited(read_records(spark, data_dir))


def stale_winner_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find figures where keep-first deduplication retains an amount that a later publication revised."""
    return find_stale_winners(read_records(spark, data_dir))


def overlapping_report_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group reports that share figure keys, directly or transitively. Reports in a group are reloaded together."""
    return group_overlapping_reports(read_records(spark, data_dir))


def first_visited(records: DataFrame) -> DataFrame:
    deduplicated_df = keep_first(
        _get_dedup_candidates(records),
        FIGURE_KEY_COLUMNS,
        VISIT_ORDER,
        candidates=count("*"),
    )
    return deduplicated_df.select(*FIGURE_KEY_COLUMNS, *_WINNER_COLUMNS, "candidates")


def last_visited(records: DataFrame) -> DataFrame:
    return with_displaced_amount(
        last_two(records.filter(is_usable()).select(CANDIDATE_COLUMNS))
    )


def last_two(contenders: DataFrame) -> DataFrame:
    """Return the last two distinct records per figure key in visit order.

    Spark also applies the window limit before the shuffle, so each task emits at most two records per key.
    """
    ranked_df = contenders.distinct().withColumn(
        "place", row_number().over(_latest_first_window())
    )
    return ranked_df.filter("place <= 2").drop("place")


def with_displaced_amount(last_two_df: DataFrame) -> DataFrame:
    """Given the output of ``last_two``, return the last record per figure key with the previous record's amount."""
    return (
        last_two_df.withColumn("place", row_number().over(_latest_first_window()))
        .withColumns(
            {
                "displaced_amount": lead("amount").over(_latest_first_window()),
                "rate": nan_to_null("rate"),
            }
        )
        .filter("place = 1")
        .select(*FIGURE_KEY_COLUMNS, *_WINNER_COLUMNS, "displaced_amount")
    )


def find_stale_winners(records: DataFrame) -> DataFrame:
    """Return figures whose first-visited record is older than the latest publication and differs in amount.

    Amounts are compared to two decimal places. A record with a null ``published_at`` is never flagged as stale.
    """
    record_struct = struct("source_id", "amount", "published_at")
    return (
        records.filter(is_usable())
        .groupBy(*FIGURE_KEY_COLUMNS)
        .agg(
            min_by(record_struct, struct(*VISIT_ORDER)).alias("loaded"),
            max_by(record_struct, struct(*publication_order())).alias("newest"),
        )
        .filter("newest.published_at > loaded.published_at")
        .filter(differs(col("loaded.amount"), col("newest.amount")))
        .selectExpr(
            *FIGURE_KEY_COLUMNS,
            "loaded.source_id AS loaded_source_id",
            "loaded.amount AS loaded_amount",
            "newest.source_id AS newest_source_id",
            "newest.amount AS newest_amount",
            "datediff(date(newest.published_at), date(loaded.published_at)) AS days_newer",
        )
    )


def group_overlapping_reports(records: DataFrame) -> DataFrame:
    """Group reports into connected components, linked by shared figure keys.

    ``group_id`` is the lowest ``source_id`` in the group. A report with no overlaps forms its own group.
    """
    reports_df = records.groupBy("source_id", "publisher_id", "mart").agg(
        F.min("period").alias("own_first"), F.max("period").alias("own_last")
    )
    report_keys_df = (
        records.filter("period IS NOT NULL AND type IS NOT NULL")
        .select(*FIGURE_KEY_COLUMNS, "source_id")
        .distinct()
    )
    groups_df = with_group_totals(
        checkpoint(
            with_components(
                reports_df,
                link_by_shared_keys(report_keys_df, "source_id", FIGURE_KEY_COLUMNS),
                "source_id",
            )
        ),
        ["component"],
        "source_id",
        group_size=(F.sum, lit(1)),
        first_period=(F.min, "own_first"),
        last_period=(F.max, "own_last"),
    )
    return groups_df.selectExpr(
        "source_id",
        "publisher_id",
        "mart",
        "component AS group_id",
        "group_size",
        "first_period",
        "last_period",
    )


def _get_dedup_candidates(records: DataFrame) -> DataFrame:
    return deduplicate_usable_records(
        records, "type_description", nan_to_null("rate").alias("rate")
    )


def _latest_first_window() -> WindowSpec:
    return Window.partitionBy(*FIGURE_KEY_COLUMNS).orderBy(*map(desc, VISIT_ORDER))
