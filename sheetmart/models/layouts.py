"""Classify report layouts from cell contents, to route workbooks that have no usable title."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, expr, get, lit, when

from sheetmart.sources.tables import read_table
from sheetmart.workspace import checkpoint

UNKNOWN_MART = "unknown"

# Every fifth workbook is held out for model evaluation.
HOLDOUT_INTERVAL = 5

# No layout has headers below this row, so all later rows are treated alike.
_HEADER_DEPTH = 7
_NUM_FEATURES = 1 << 14


def extract_workbook_features(cells: DataFrame) -> DataFrame:
    """Return one row per workbook with a binary feature vector.

    A feature is a token from a sheet name, a text token paired with its zone in the sheet, or a cell kind paired
    with its zone. Digits are normalized to zero, so ``03.24`` and ``11.22`` give the same token. Features are hashed
    before aggregation, which bounds the size of the collected set even for the largest workbook.
    """
    tokenize_sql = r"regexp_extract_all(translate(lower({}), '123456789', '000000000'), '[\\p{{L}}0.]+', 0)"
    hashed_tokens_df = (
        cells.selectExpr(
            "source_id",
            "mart",
            "sheet_name",
            f"if(text IS NULL, 0, 2 * least(row_idx, {_HEADER_DEPTH}) + least(col_idx, 1)) AS zone",
            "CASE WHEN text IS NULL THEN '' WHEN kind = 'text' THEN text ELSE kind END AS text",
        )
        .distinct()
        .selectExpr(
            "source_id", "mart", "stack(2, zone, text, -1, sheet_name) AS (zone, text)"
        )
        .selectExpr(
            "source_id",
            "mart",
            "zone",
            f"explode_outer({tokenize_sql.format('text')}) AS word",
        )
        .groupBy("source_id", "mart")
        .agg(expr(f"collect_set(pmod(hash(zone, word), {_NUM_FEATURES})) AS traits"))
    )
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    return hashing_tf.transform(hashed_tokens_df).drop("traits")


def classify_workbooks(cells: DataFrame) -> DataFrame:
    """Return each workbook's ``predicted_mart`` from a naive Bayes model trained only on the ``train`` split."""
    split = (
        when(col("mart") == UNKNOWN_MART, "unlabelled")
        .when(col("source_id") % HOLDOUT_INTERVAL == 0, "test")
        .otherwise("train")
    )
    features_df = checkpoint(
        extract_workbook_features(cells).withColumn("split", split)
    )
    train_df = features_df.filter("split = 'train'")
    output_cols = ["source_id", "mart", "split"]
    if train_df.isEmpty():
        return features_df.selectExpr(
            *output_cols, "string(NULL) AS predicted_mart", "double(NULL) AS confidence"
        )

    label_indexer = StringIndexer(
        inputCol="mart", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train_df)
    return (
        NaiveBayes(smoothing=0.01)
        .fit(label_indexer.transform(train_df))
        .transform(features_df)
        .select(
            *output_cols,
            get(lit(label_indexer.labels), col("prediction").cast("int")).alias(
                "predicted_mart"
            ),
            array_max(vector_to_array("probability")).alias("confidence"),
        )
    )


def report_layout_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the layout of every archived workbook from its cells alone, with a confidence score."""
    return classify_workbooks(read_table(spark, data_dir, "sheet_cells"))
