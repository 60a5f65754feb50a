"""Parse the CSV snapshots written by earlier change checks. There is one file per publisher, and some are corrupt."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    from_csv,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    when,
)

from sheetmart.functions.numbers import plain_number
from sheetmart.marts import TOTAL
from sheetmart.operators.precedence import keep_last
from sheetmart.sinks.formats import BYTE_ORDER_MARK

# The columns of a snapshot file, in order.
HEADER = (
    "LOAD_DATE",
    "PACKAGE_ID",
    "TYPE",
    "TYPE_DESCRIPTION",
    "ISSUED_MONTH_KZT",
    "RATE_PERCENTAGE",
    "PERIOD",
)

# A well-formed record may span lines inside quotes. A malformed record ends at the line break, so that an
# unbalanced quote cannot consume the rest of the file.
_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",\r\n]*+)'
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(HEADER) - 1}}}(?![^\r\n])|[^\r\n]++"
_LINE_SCHEMA = ", ".join(f"{name} string" for name in (*HEADER, "_corrupt_record"))


def parse_snapshots(files_df: DataFrame) -> DataFrame:
    """Parse each file into one typed row per data line, with any rejection reason in ``problem``.

    A file that is empty or has an unexpected header produces a single row, for its first line.
    """
    text = regexp_replace(
        expr("make_valid_utf8(string(content))"), f"^{BYTE_ORDER_MARK}", ""
    )
    header_pattern = ",".join(f'(?:{name}|"{name}")' for name in HEADER)
    first_line = get("lines", 0)
    file_error = when(first_line.isNull(), "empty_file").when(
        ~first_line.rlike(f"^{header_pattern}$"), "bad_header"
    )
    lines_df = (
        files_df.select(
            "publisher_id",
            regexp_extract_all(text, lit(_RECORD_PATTERN), 0).alias("lines"),
        )
        .withColumn("problem", file_error)
        .selectExpr(
            "publisher_id",
            "problem",
            "posexplode_outer(if(problem IS NULL, lines, slice(lines, 1, 1))) AS (line_idx, line)",
        )
        .filter("line_idx > 0 OR problem IS NOT NULL")
    )
    typed_df = lines_df.withColumn(
        "field", from_csv("line", _LINE_SCHEMA, {"escape": '"'})
    ).select(
        *lines_df.columns,
        expr("field._corrupt_record IS NULL AS whole"),
        expr("try_cast(field.LOAD_DATE AS timestamp_ntz) AS load_date"),
        expr("try_cast(field.PACKAGE_ID AS bigint) AS package_id"),
        expr("try_cast(field.TYPE AS int) AS type"),
        expr("field.TYPE_DESCRIPTION AS type_description"),
        plain_number(col("field.ISSUED_MONTH_KZT")).alias("issued_month_kzt"),
        plain_number(col("field.RATE_PERCENTAGE")).alias("rate_percentage"),
        regexp_extract("field.PERIOD", r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z", 0)
        .try_cast("date")
        .alias("period"),
    )
    line_error = "CASE WHEN NOT whole THEN 'wrong_field_count' WHEN type IS NULL OR period IS NULL THEN 'bad_key' END"
    return typed_df.withColumn(
        "problem", expr(f"coalesce(problem, {line_error})")
    ).drop("whole")


def get_valid_snapshot_rows(lines_df: DataFrame) -> DataFrame:
    """Return the valid lines as rows of the economy-wide mart, deduplicated by key, keeping the file's last line."""
    valid_df = lines_df.filter("problem IS NULL").select(*TOTAL.columns, "line_idx")
    return keep_last(valid_df, TOTAL.key, ["line_idx"]).drop("line_idx")


def snapshot_rejects(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter("problem IS NOT NULL").select(
        "publisher_id", "line_idx", "problem", "line"
    )
