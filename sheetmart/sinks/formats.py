"""Reader and writer settings for the file formats of stored tables."""

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import col

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


class Parquet:
    def writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("parquet")

    def reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.format("parquet")


class NestedParquet(Parquet):
    """Parquet read recursively from subfolders, without partition discovery."""

    def reader(self, spark: SparkSession) -> DataFrameReader:
        return super().reader(spark).option("recursiveFileLookup", True)


class SpreadsheetCsv:
    """Spreadsheet-compatible CSV: each file has a byte-order mark and a header, and fits a sheet's row limit."""

    MAX_ROWS_PER_FILE = 1_000_000
    _DIALECT = {"header": True, "escape": '"', "lineSep": "\n"}

    # Spark reads a quoted empty string as null unless nullValue is set to something else, so use a sentinel.
    _UNUSED_SPELLING = "\N{NULL}null"

    def writer(self, df: DataFrame) -> DataFrameWriter:
        # Casting to string prints fractional seconds only when present, which a format pattern cannot do.
        timestamp_casts = {
            name: col(name).cast("string")
            for name, dtype in df.dtypes
            if dtype == "timestamp_ntz"
        }
        # No Spark encoding writes a BOM, so prepend it to the first column name, which starts every file.
        first_column, *other_columns = df.columns
        return (
            df.withColumns(timestamp_casts)
            .toDF(BYTE_ORDER_MARK + first_column, *other_columns)
            .write.format("csv")
            .options(
                **self._DIALECT,
                ignoreLeadingWhiteSpace=False,
                ignoreTrailingWhiteSpace=False,
            )
            .option("maxRecordsPerFile", self.MAX_ROWS_PER_FILE)
        )

    def reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.format("csv").options(
            **self._DIALECT, multiLine=True, nullValue=self._UNUSED_SPELLING
        )


FileFormat = Parquet | SpreadsheetCsv
PARQUET = Parquet()
NESTED_PARQUET = NestedParquet()
CSV = SpreadsheetCsv()
