"""Monthly lending forecasts, used as expected values when validating new reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    expr,
    last_day,
    lit,
    percentile_approx,
    regr_avgx,
    regr_avgy,
    regr_sxx,
    regr_sxy,
    try_element_at,
)

from sheetmart.functions.periods import MONTHS_IN_YEAR, month_index
from sheetmart.plans.warehouse.figures import (
    SERIES_KEY,
    get_current_monthly_amounts,
    read_figures,
)

DEFAULT_CUTOFF = date(2024, 12, 31)

# Amounts that differ from the series median by more than this factor are unit errors and are excluded from the fit.
_UNIT_ERROR_FACTOR = 30

# Clamp the log forecast so that its exponential stays finite and positive for extreme trends.
_MAX_LOG_AMOUNT = 700


def lending_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Forecast each current series six months past the cutoff from its trend and seasonality, alongside actuals."""
    return forecast_series(
        get_current_monthly_amounts(read_figures(spark, data_dir, out_dir)), cutoff
    )


def forecast_series(
    monthly_df: DataFrame, cutoff: date, horizon: int = 6, min_months: int = 24
) -> DataFrame:
    """Forecast the months after the cutoff for every series with at least ``min_months`` positive amounts up to it.

    Each series gets a least-squares fit of log amount ``y`` on time ``x``, with a shared slope and one intercept
    per calendar month. The fit has a closed form: the slope is estimated from the variation within each calendar
    month across years. A calendar month with no training data falls back to the mean intercept.
    """
    if not 1 <= horizon <= MONTHS_IN_YEAR:
        raise ValueError("The horizon must be between one month and a year.")
    series_window = Window.partitionBy(*SERIES_KEY)
    seasonal_stats_df = (
        monthly_df.withColumn("x", month_index("period") - month_index(lit(cutoff)))
        .filter(f"amount > 0 AND x <= {horizon}")
        .withColumn("y", expr("if(x <= 0, ln(amount), NULL)"))
        .withColumns(
            {
                "known": count("y").over(series_window),
                "usual": percentile_approx("y", 0.5).over(series_window),
            }
        )
        .filter(col("known") >= min_months)
        .withColumn(
            "y", expr(f"if(abs(y - usual) <= ln({_UNIT_ERROR_FACTOR}), y, NULL)")
        )
        .groupBy(
            *SERIES_KEY, expr(f"pmod(x - 1, {MONTHS_IN_YEAR}) + 1 AS months_ahead")
        )
        .agg(
            regr_avgx("y", "x").alias("mean_x"),
            regr_avgy("y", "x").alias("mean_y"),
            regr_sxx("y", "x").alias("sxx"),
            regr_sxy("y", "x").alias("sxy"),
            expr("max(if(x > 0, amount, NULL)) AS actual"),
        )
    )
    coefficients_df = seasonal_stats_df.groupBy(*SERIES_KEY).agg(
        expr("coalesce(try_divide(sum(sxy), sum(sxx)), 0) AS slope"),
        expr("struct(avg(mean_x) AS mean_x, avg(mean_y) AS mean_y) AS overall"),
        expr(
            "map_from_entries(collect_list(struct(months_ahead, struct(mean_x, mean_y, actual)))) AS seasons"
        ),
    )
    prediction_sql = "{0}.mean_y + slope * (x - {0}.mean_x)"
    return (
        coefficients_df.withColumn("x", expr(f"explode(sequence(1, {horizon}))"))
        .withColumn("season", try_element_at("seasons", "x"))
        .withColumn(
            "y",
            expr(
                f"coalesce({prediction_sql.format('season')}, {prediction_sql.format('overall')})"
            ),
        )
        .select(
            *SERIES_KEY,
            last_day(add_months(lit(cutoff), "x")).alias("period"),
            expr(
                f"exp(greatest(-{_MAX_LOG_AMOUNT}, least({_MAX_LOG_AMOUNT}, y))) AS forecast"
            ),
            "season.actual",
        )
    )
