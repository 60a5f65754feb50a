"""Monthly totals and yearly rollups of staged records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, last_day

from sheetmart.functions.periods import MONTHS_IN_YEAR, count_months, year_end
from sheetmart.marts import AGRI
from sheetmart.operators.precedence import keep_first, keep_last
from sheetmart.operators.rollups import with_total_rows, with_yearly_rollup
from sheetmart.plans.staging.records import (
    SERIES_KEY,
    VISIT_ORDER,
    is_usable,
    read_records,
    deduplicate_usable_records,
)


def period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rightmost usable figure per type and month in each agriculture report, plus monthly totals."""
    return compute_report_totals(read_records(spark, data_dir))


def complete_year_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum years that have all twelve months, before and after deduplication, to show double counting from overlaps."""
    return sum_complete_years(read_records(spark, data_dir))


def partial_year_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly figures and yearly sums in one table, including incomplete years to match the draft jobs."""
    return with_yearly_rollup(
        by_month(read_records(spark, data_dir)), SERIES_KEY, towards_year="all_records"
    )


def by_month(records: DataFrame) -> DataFrame:
    """Return the first record per series and calendar month, with the sum and count of that month's usable records."""
    month_end_df = deduplicate_usable_records(records).withColumn(
        "period", last_day("period")
    )
    return keep_first(
        month_end_df,
        [*SERIES_KEY, "period"],
        VISIT_ORDER,
        all_records=F.sum("amount"),
        records=count("*"),
    )


def compute_report_totals(records: DataFrame) -> DataFrame:
    """Deduplicate agriculture components and add a total row per report and month.

    Totals never span reports, and any month with at least one component gets a total.
    """
    group_keys = ["source_id", "period", "publisher_id"]
    order_columns = ["col_idx", "record_id"]
    components_df = records.filter(
        (col("mart") == AGRI.name) & col("type").isin(*AGRI.components) & is_usable()
    )
    deduplicated_df = keep_last(
        components_df.select(*group_keys, "type", "amount", *order_columns),
        [*group_keys, "type"],
        order_columns,
    )
    return with_total_rows(deduplicated_df, group_keys).select(
        "source_id", "period", "type", "publisher_id", "amount", "components"
    )


def sum_complete_years(records: DataFrame) -> DataFrame:
    """Sum each series by complete year. ``single_report`` is true if one report covers all twelve months."""
    year_end_col = year_end("period").alias("period")
    complete_years_df = (
        by_month(records)
        .groupBy(*SERIES_KEY, year_end_col)
        .agg(
            F.sum("all_records").alias("amount"),
            F.sum("amount").alias("deduplicated_amount"),
            (F.sum("records") - MONTHS_IN_YEAR).alias("extra_records"),
            count("*").alias("months"),
        )
        .filter(col("months") == MONTHS_IN_YEAR)
    )
    report_coverage_df = (
        records.filter(is_usable())
        .groupBy(*SERIES_KEY, year_end_col, "source_id")
        .agg(count_months("period").alias("months"))
        .groupBy(*SERIES_KEY, "period")
        .agg((F.max("months") == MONTHS_IN_YEAR).alias("single_report"))
    )
    return complete_years_df.drop("months").join(
        report_coverage_df, [*SERIES_KEY, "period"]
    )
