"""Schemas and readers for the input tables. Each is a ``<name>.parquet`` file or directory in the data directory."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from sheetmart.marts import MARTS

_CELLS_SCHEMA = (
    "source_id bigint, publisher_id bigint, mart string, sheet_idx int, sheet_name string, row_idx int, "
    "col_idx int, kind string, text string, num double, n_rows int, n_cols int"
)

SCHEMAS = {
    "listing_pages": (
        "listing_id bigint, publisher_id bigint, site_root string, rubric int, url string, status int, "
        "html string"
    ),
    "payloads": (
        "response_id bigint, publisher_id bigint, site_root string, url string, fetched_at timestamp_ntz, "
        "status int, content_type string, content_disposition string, content binary, error string"
    ),
    "listing_responses": (
        "response_id bigint, publisher_id bigint, url string, fetched_at timestamp_ntz, wait_ms int, status int, "
        "content_type string, content binary, error string"
    ),
    "sheet_cells": _CELLS_SCHEMA,
    "drifted_cells": _CELLS_SCHEMA,
    "staged_records": (
        "record_id bigint, publisher_id bigint, mart string, source_id bigint, col_idx int, type int, "
        "type_description string, period date, amount double, rate double, published_at timestamp_ntz, "
        "received_at timestamp_ntz"
    ),
    "snapshot_files": "publisher_id bigint, saved_at timestamp_ntz, content binary",
    "code_lists": (
        "code_key string, mart string, type int, type_description string, match_text string, "
        "draft_description string, draft_match_text string, business_size string, currency string"
    ),
    **{mart.table: mart.schema for mart in MARTS},
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, which also avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_optional_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist."""
    try:
        return read_table(spark, data_dir, table_name)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SCHEMAS[table_name])


def repartition_small_scan(df: DataFrame, key_col: str) -> DataFrame:
    """Repartition a scan with few splits so that expensive parsing uses every core. Larger scans are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, key_col)
    )
