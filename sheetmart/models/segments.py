"""Cluster publishers into peer groups by their lending mix across business size and currency."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    expr,
    get,
    lit,
    median,
)

from sheetmart.concurrency import run_concurrently
from sheetmart.functions.literals import lookup
from sheetmart.marts import TOTAL
from sheetmart.plans.warehouse.figures import get_current_monthly_amounts, read_figures
from sheetmart.workspace import checkpoint

# Small, medium and large business in national currency, then in foreign currency.
BUSINESS_TYPES = (4, 5, 6, 7, 8, 9)

_NUM_RESTARTS = 3
_MAX_ATTEMPTS = 5


def compute_lending_mixes(monthly_df: DataFrame) -> DataFrame:
    """Return each publisher's median amount per business type, normalized to sum to 1. Medians resist unit errors."""
    medians_sql = ", ".join(
        f"coalesce(max(if(type = {type_id}, median, NULL)), 0)"
        for type_id in BUSINESS_TYPES
    )
    return (
        monthly_df.filter(col("type").isin(*BUSINESS_TYPES) & (col("amount") > 0))
        .groupBy("publisher_id", "type")
        .agg(median("amount").alias("median"))
        .groupBy("publisher_id")
        .agg(expr(f"array({medians_sql}) AS medians"))
        .selectExpr(
            "publisher_id",
            "transform(medians, m -> m / aggregate(medians, 0D, (sum, x) -> sum + x)) AS mix",
        )
    )


def segment_mixes(mixes: DataFrame, segments: int) -> DataFrame:
    """Add each publisher's ``segment``, numbered by lowest publisher id, and its ``distance`` to the centroid."""
    clustered_df = _fit_kmeans(checkpoint(mixes), segments)
    centroid = array(*(avg(get("mix", i)) for i in range(len(BUSINESS_TYPES))))
    clusters = (
        clustered_df.groupBy("cluster")
        .agg(F.min("publisher_id").alias("lowest"), centroid.alias("mean"))
        .take(segments)
    )
    if not clusters:
        return mixes.selectExpr("*", "int(NULL) AS segment", "double(NULL) AS distance")
    clusters.sort(key=lambda cluster: cluster.lowest)
    return clustered_df.withColumns(
        {
            "segment": lookup(
                col("cluster"),
                {row.cluster: number for number, row in enumerate(clusters, start=1)},
            ),
            "mean": lookup(col("cluster"), {row.cluster: row.mean for row in clusters}),
        }
    ).selectExpr(
        "publisher_id",
        "mix",
        "segment",
        "sqrt(aggregate(zip_with(mix, mean, (a, b) -> (a - b) * (a - b)), 0D, (sum, x) -> sum + x)) AS distance",
    )


def publisher_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, segments: int = 4
) -> DataFrame:
    """Cluster publishers into peer groups by their business lending mix."""
    return segment_mixes(
        compute_lending_mixes(
            get_current_monthly_amounts(read_figures(spark, data_dir, out_dir, [TOTAL]))
        ),
        segments,
    )


def _fit_kmeans(mixes: DataFrame, segments: int) -> DataFrame:
    distinct_mixes = [
        row.mix for row in mixes.select("mix").distinct().take(segments + 1)
    ]
    if len(distinct_mixes) <= segments:
        return mixes.withColumn(
            "cluster",
            array_position(
                lit(distinct_mixes).cast("array<array<double>>"), col("mix")
            ),
        )

    # Restart with several seeds: a single k-means run can converge to a poor local optimum or leave a cluster empty.
    features_df = mixes.withColumn("features", array_to_vector("mix"))
    for attempt in range(_MAX_ATTEMPTS):
        seeds = range(attempt * _NUM_RESTARTS, (attempt + 1) * _NUM_RESTARTS)
        estimators = (
            KMeans(k=segments, seed=seed, maxIter=200, predictionCol="cluster")
            for seed in seeds
        )
        models = run_concurrently(
            mixes.sparkSession,
            *(partial(estimator.fit, features_df) for estimator in estimators),
        )
        for model in sorted(models, key=lambda model: model.summary.trainingCost):
            if sum(size > 0 for size in model.summary.clusterSizes) == segments:
                return model.transform(features_df)
    raise RuntimeError(f"No start of k-means gave {segments} non-empty segments.")
