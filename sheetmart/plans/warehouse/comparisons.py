"""Jobs that compare current figures across marts and publishers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    grouping_id,
    lit,
    try_divide,
    when,
    year,
)

from sheetmart.functions.literals import lookup
from sheetmart.functions.numbers import finite_or_null, safe_ratio
from sheetmart.marts import AGRI, INDUSTRY, TOTAL, TOTAL_TYPE
from sheetmart.operators.ordered import with_rank
from sheetmart.plans.warehouse.figures import (
    get_current_monthly_amounts,
    get_latest_packages,
    read_figures,
)
from sheetmart.sources.codes import CodeLists, read_code_lists
from sheetmart.workspace import checkpoint

# Maps each sector to the (mart, type) that stores its lending amounts.
SECTORS = {
    "agriculture": (AGRI.name, TOTAL_TYPE),
    "manufacturing": (INDUSTRY.name, 1),
    "other_industry": (INDUSTRY.name, 2),
    "transport": (INDUSTRY.name, 3),
    "communication": (INDUSTRY.name, 4),
}

# Aggregation levels of the rates report, ordered by grouping ID.
_GROUPING_SETS = {
    "publisher_size": ["year", "publisher_id", "business_size"],
    "publisher": ["year", "publisher_id"],
    "size": ["year", "business_size"],
    "all": ["year"],
}


def sector_shares(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each sector's share of a publisher's total monthly lending and rank publishers by that share."""
    return rank_sector_shares(
        get_latest_packages(read_figures(spark, data_dir, out_dir))
    )


def weighted_rates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the yearly weighted interest rate and foreign-currency share of lending by publisher and business size."""
    monthly_df = get_current_monthly_amounts(
        read_figures(spark, data_dir, out_dir, [TOTAL]), "rate"
    )
    return compute_weighted_rates(monthly_df, read_code_lists(spark, data_dir))


def rank_sector_shares(figures: DataFrame) -> DataFrame:
    """Rank publishers by sector share within each period and sector.

    A single conditional aggregation pivots the three marts by publisher and month, avoiding joins between them.
    """
    series_filters = {
        name: f"mart = '{mart}' AND type = {type_id}"
        for name, (mart, type_id) in {
            **SECTORS,
            "all_lending": (TOTAL.name, TOTAL_TYPE),
        }.items()
    }
    shares_df = (
        figures.filter(
            f"period_type = 'month' AND ({' OR '.join(series_filters.values())})"
        )
        .groupBy("publisher_id", "period")
        .agg(
            *(
                expr(f"max(if({condition}, amount, NULL)) AS {name}")
                for name, condition in series_filters.items()
            )
        )
        .unpivot(
            ["publisher_id", "period", "all_lending"], list(SECTORS), "sector", "amount"
        )
        .filter("amount IS NOT NULL")
        .select("publisher_id", "period", "sector", "amount", "all_lending")
        .withColumn("share", safe_ratio(col("amount"), col("all_lending")))
    )
    return with_rank(checkpoint(shares_df), ["period", "sector"], "share", "share_rank")


def compute_weighted_rates(monthly_df: DataFrame, code_lists: CodeLists) -> DataFrame:
    """Compute the amount-weighted average rate for each grouping set, using only positive amounts.

    ``rated_share`` is the fraction of the total amount that has a rate and so contributes to the average.
    """
    codes = [code for code in code_lists.of(TOTAL.name) if code.business_size != "all"]
    size_by_type = {code.type: code.business_size for code in codes}
    is_foreign = col("type").isin(
        [code.type for code in codes if code.currency == "foreign"]
    )
    amount, rate = col("amount"), col("rate")
    rated_amount = F.sum(when(rate.isNotNull(), amount).otherwise(0))
    return (
        monthly_df.withColumns(
            {
                "year": year("period"),
                "business_size": lookup(col("type"), size_by_type),
                "rate": finite_or_null(rate),
            }
        )
        .filter(col("type").isin(list(size_by_type)) & (amount > 0))
        .groupingSets(
            list(_GROUPING_SETS.values()), "year", "publisher_id", "business_size"
        )
        .agg(
            get(lit(list(_GROUPING_SETS)), grouping_id().cast("int")).alias("level"),
            F.sum(amount).alias("amount"),
            (F.sum(when(is_foreign, amount).otherwise(0)) / F.sum(amount)).alias(
                "foreign_share"
            ),
            (rated_amount / F.sum(amount)).alias("rated_share"),
            try_divide(F.sum(amount * rate), rated_amount).alias("weighted_rate"),
        )
        .select(
            "level",
            *_GROUPING_SETS["publisher_size"],
            "amount",
            "foreign_share",
            "rated_share",
            "weighted_rate",
        )
    )
