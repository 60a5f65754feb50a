"""Reports on spelling variants of row labels, used to maintain the code lists."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count_distinct,
    expr,
    levenshtein,
    lit,
    monotonically_increasing_id,
    when,
)

from sheetmart.functions.literals import lookup, record
from sheetmart.functions.text import normalize_label, squeeze
from sheetmart.marts import INDUSTRY
from sheetmart.operators.components import with_components
from sheetmart.operators.skew import with_group_totals
from sheetmart.operators.spelling import link_similar_texts
from sheetmart.plans.archive.audits import FIRST_BODY_ROW
from sheetmart.plans.archive.sheets import read_cells
from sheetmart.sources.codes import read_code_lists
from sheetmart.workspace import checkpoint


def count_labels(cells: DataFrame, clean_fn: Callable[[str], Column]) -> DataFrame:
    """Count the workbooks that contain each distinct cleaned row ``label``."""
    labels = cells.filter(
        f"col_idx = 0 AND row_idx >= {FIRST_BODY_ROW} AND text IS NOT NULL"
    )
    return labels.groupBy(clean_fn("text").alias("label")).agg(
        count_distinct("source_id").alias("workbook_count")
    )


def label_mapping(spark: SparkSession, data_dir: str, max_edits: int = 3) -> DataFrame:
    """Map industry labels to codes by exact and normalized match, suggesting the nearest code for near misses."""
    code_lists = read_code_lists(spark, data_dir)
    exact_codes, normalized_codes = (
        {code.match_text: code.type for code in code_lists.of(INDUSTRY.name, draft)}
        for draft in (True, False)
    )
    # Levenshtein returns -1 beyond the threshold, which also keeps long footnotes cheap to compare.
    distances = (
        record(
            edits=levenshtein("normalized", lit(text), max_edits),
            type=normalized_codes[text],
        )
        for text in normalized_codes
    )
    nearest_type = array_min(
        F.filter(array(*distances), lambda candidate: candidate["edits"] >= 0)
    )["type"]
    return (
        count_labels(read_cells(spark, data_dir, INDUSTRY), squeeze)
        .withColumn("normalized", normalize_label("label"))
        .withColumns(
            {
                "exact_type": lookup(col("label"), exact_codes),
                "type": lookup(col("normalized"), normalized_codes),
            }
        )
        .withColumn("suggested_type", when(col("type").isNull(), nearest_type))
    )


def cluster_spellings(label_counts: DataFrame) -> DataFrame:
    """Cluster similar labels, adding each cluster's most frequent spelling (``canonical_label``) and its size."""
    labels_with_ids = checkpoint(
        label_counts.withColumn("label_id", monotonically_increasing_id())
    )
    clustered = with_group_totals(
        with_components(
            labels_with_ids,
            link_similar_texts(labels_with_ids, "label_id", "label"),
            "label_id",
        ),
        ["component"],
        "label_id",
        favourite=(F.min, expr("struct(-workbook_count AS rarity, label)")),
        cluster_size=(F.sum, lit(1)),
    )
    return clustered.selectExpr(
        "label", "workbook_count", "favourite.label AS canonical_label", "cluster_size"
    )


def label_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster row labels into connected components, linking labels within edit distance two."""
    return cluster_spellings(
        count_labels(read_cells(spark, data_dir), normalize_label).filter("label != ''")
    )
