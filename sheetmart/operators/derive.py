"""Derive columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline

from sheetmart.functions.literals import record


def derive_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns, evaluating each once regardless of downstream filters or joins on it.

    Catalyst pushes a predicate through ``withColumns`` by inlining the column's expression, so a regular
    expression would run several times per row. A generator blocks that pushdown.
    """
    passthrough_cols = [name for name in rows.columns if name not in columns]
    return rows.select(*passthrough_cols, inline(array(record(**columns))))
