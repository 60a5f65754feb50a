"""Time series analysis of the current monthly data: gaps, growth, outliers and a crosstab report."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lead, max_by, when, year

from sheetmart.functions.numbers import safe_ratio
from sheetmart.functions.periods import MONTHS_IN_YEAR, month_index, year_end
from sheetmart.plans.warehouse.figures import (
    PUBLISHER_KEY,
    SERIES_KEY,
    get_current_monthly_amounts,
    get_latest_packages,
    read_figures,
)


def series_gaps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the ranges of missing months in each current series. These gaps also block its yearly totals."""
    return find_gaps(
        get_current_monthly_amounts(read_figures(spark, data_dir, out_dir))
    )


def lending_growth(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return current monthly amounts with month-over-month and year-over-year ratios and running totals."""
    return with_growth(
        get_current_monthly_amounts(read_figures(spark, data_dir, out_dir))
    )


def amount_outliers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return current amounts far from their series median, such as unit errors and blanks loaded as zero."""
    return find_outliers(
        get_current_monthly_amounts(read_figures(spark, data_dir, out_dir))
    )


def mart_crosstab(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Pivot the current marts into a report with one row per series and year, and one column per month."""
    return pivot_months(get_latest_packages(read_figures(spark, data_dir, out_dir)))


def find_gaps(monthly_df: DataFrame) -> DataFrame:
    """Find missing months between each series' first period and its publisher's latest period in that mart."""
    next_period = lead("period").over(Window.partitionBy(*SERIES_KEY).orderBy("period"))
    return (
        monthly_df.withColumns(
            {
                "following": next_period,
                "gap_start": expr("last_day(add_months(period, 1))"),
            }
        )
        # Filter early: the publisher window only needs rows that precede a gap and the last row of each series.
        .filter("following IS NULL OR following > gap_start")
        .withColumn("horizon", F.max("period").over(Window.partitionBy(*PUBLISHER_KEY)))
        .withColumn(
            "gap_end", expr("coalesce(last_day(add_months(following, -1)), horizon)")
        )
        .filter("gap_start <= gap_end")
        .select(
            *SERIES_KEY,
            "gap_start",
            "gap_end",
            (month_index("gap_end") - month_index("gap_start") + 1).alias("months"),
            col("following").isNull().alias("open_ended"),
        )
    )


def with_growth(monthly_df: DataFrame) -> DataFrame:
    """Add growth ratios, year-to-date totals and trailing 12-month totals.

    Window frames range over calendar months, not rows, so an earlier row is never used in place of a missing month.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("month")
    ytd_window = Window.partitionBy(*SERIES_KEY, year("period")).orderBy("month")
    trailing_window = series_window.rangeBetween(1 - MONTHS_IN_YEAR, 0)
    has_full_year = count("*").over(trailing_window) == MONTHS_IN_YEAR

    def growth_ratio(lag: int) -> Column:
        return safe_ratio(
            col("amount"), F.max("amount").over(series_window.rangeBetween(-lag, -lag))
        )

    return monthly_df.withColumn("month", month_index("period")).select(
        *monthly_df.columns,
        growth_ratio(1).alias("month_ratio"),
        growth_ratio(MONTHS_IN_YEAR).alias("year_ratio"),
        F.sum("amount").over(ytd_window).alias("year_to_date"),
        when(has_full_year, F.sum("amount").over(trailing_window)).alias(
            "trailing_year"
        ),
    )


def find_outliers(
    monthly_df: DataFrame, factor: float = 10.0, min_months: int = 6
) -> DataFrame:
    """Return amounts that are non-positive or more than ``factor`` times above or below their series median.

    The median uses positive amounts only. Series with fewer than ``min_months`` positive amounts are skipped.
    """
    series_window = Window.partitionBy(*SERIES_KEY)
    amount = col("amount")
    median = col("series_median")
    positive_amount = when(amount > 0, amount)
    flag = (
        when(amount <= 0, "not_positive")
        .when(amount > factor * median, "high")
        .when(factor * amount < median, "low")
    )
    return (
        monthly_df.withColumns(
            {
                "series_median": F.median(positive_amount).over(series_window),
                "known": count(positive_amount).over(series_window),
            }
        )
        .withColumn("flag", flag)
        .filter((col("known") >= min_months) & col("flag").isNotNull())
        .drop("known")
    )


def pivot_months(figures_df: DataFrame) -> DataFrame:
    """Pivot one package's figures to one row per series and year. Missing months are null, never zero."""
    month_cols = {f"m{month:02d}": month for month in range(1, MONTHS_IN_YEAR + 1)}
    is_year_row = (col("period_type") == "year") & (col("period") == year_end("period"))
    sum_expr = " + ".join(f"coalesce({name}, 0)" for name in month_cols)
    return (
        figures_df.withColumn(
            "month", expr("if(period_type = 'month', month(period), NULL)")
        )
        .groupBy("publisher_id", "type", year("period").alias("year"), "mart")
        .agg(
            max_by("type_description", "month").alias("type_description"),
            *(
                expr(f"max(if(month = {month}, amount, NULL)) AS {name}")
                for name, month in month_cols.items()
            ),
            F.max(when(is_year_row, col("amount"))).alias("stored_year"),
        )
        .filter(coalesce(*month_cols).isNotNull())
        .selectExpr(
            *SERIES_KEY,
            "year",
            "type_description",
            *month_cols,
            f"{sum_expr} AS months_sum",
            "stored_year",
        )
    )
