"""Jobs that validate staged records, load them into the marts and report load metrics."""

import logging
import uuid
from collections.abc import Callable
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, coalesce, col, count, lit

from sheetmart.concurrency import run_concurrently
from sheetmart.functions.literals import lookup
from sheetmart.functions.numbers import finite_or_null, nan_to_null
from sheetmart.marts import DEFAULT_LOAD_TIME, INDUSTRY, MARTS, TOTAL, Mart
from sheetmart.operators.precedence import keep_first, keep_last
from sheetmart.operators.skew import force_shuffle_join
from sheetmart.plans.staging.records import (
    FIGURE_KEY_COLUMNS,
    VISIT_ORDER,
    is_usable,
    read_records,
)
from sheetmart.sinks.database import Database, SqlPackageTable, SqlTable
from sheetmart.sinks.packages import (
    MAX_DESCRIPTION_LENGTH,
    Run,
    open_package_table,
    publish,
    rejection_reason,
)
from sheetmart.sinks.stored import append
from sheetmart.sources.codes import CodeLists, read_code_lists
from sheetmart.sources.tables import read_table
from sheetmart.workspace import checkpoint, resolve_output_dir

log = logging.getLogger(__name__)

TOTAL_TYPES = (1, 2, 3, 4, 5, 6, 7, 8, 9)

_RECORD_SCHEMA = "record_id bigint, publisher_id bigint, type int, type_description string, period date, amount double"
_RECORD_TABLE = f"""
    record_id bigint PRIMARY KEY,
    publisher_id bigint NOT NULL,
    type int NOT NULL,
    type_description text CHECK (length(type_description) <= {MAX_DESCRIPTION_LENGTH}),
    period date NOT NULL,
    amount double precision NOT NULL
"""


def validate_records(records: DataFrame, code_lists: CodeLists) -> DataFrame:
    """Return each distinct record as a monthly figure with a rejection ``reason``, which is null if it is valid."""
    types_by_mart = {
        mart.name: [code.type for code in code_lists.of(mart.name)] for mart in MARTS
    }
    is_known_type = coalesce(
        array_contains(lookup(col("mart"), types_by_mart), col("type")), lit(False)
    )
    validated_df = records.withColumn("reason", rejection_reason(is_known_type))
    deduplicated_df = keep_first(
        validated_df.filter("reason IS NULL").select(*FIGURE_KEY_COLUMNS, *VISIT_ORDER),
        FIGURE_KEY_COLUMNS,
        VISIT_ORDER,
    )
    return (
        validated_df.select(
            "record_id",
            *FIGURE_KEY_COLUMNS,
            "type_description",
            "amount",
            nan_to_null("rate").alias("rate"),
            "reason",
        )
        .distinct()
        .join(
            force_shuffle_join(deduplicated_df.selectExpr("record_id", "true AS wins")),
            "record_id",
            "left",
        )
        .withColumn(
            "reason", F.expr("if(wins, NULL, coalesce(reason, 'duplicate_key'))")
        )
        .withColumn("period_type", lit("month"))
        .drop("wins")
    )


def append_with_rejects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Append valid records as each mart's next package and write invalid records to a rejects table.

    Returns the load status of every record, read back from those tables. Loaded rows keep their ``record_id``
    as a lineage column alongside the mart's own columns.
    """
    output_dir = resolve_output_dir(spark, out_dir, "append")
    run = Run.of("staging", load_time)
    validated_df = checkpoint(
        validate_records(
            read_records(spark, data_dir), read_code_lists(spark, data_dir)
        )
    )

    def load_mart(mart: Mart) -> DataFrame:
        valid_df = validated_df.filter(
            (col("mart") == mart.name) & col("reason").isNull()
        )
        table = open_package_table(
            spark,
            data_dir,
            mart,
            f"{output_dir}/{mart.name}",
            lineage="record_id bigint",
        )
        package_id = table.package_of(run)
        if package_id is None and not valid_df.isEmpty():
            package_id = table.claim(run)
            table.append(
                mart.conform(valid_df, package_id, load_time, "record_id"),
                package_id,
                run,
            )
        return table.read_package(package_id).withColumn("mart", lit(mart.name))

    def write_rejects() -> DataFrame:
        return append(
            validated_df.filter("reason IS NOT NULL"),
            f"{output_dir}/refused_records",
            run.label,
        )

    written_dfs = run_concurrently(
        spark, write_rejects, *(partial(load_mart, mart) for mart in MARTS)
    )
    status_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), written_dfs
    )
    return status_df.selectExpr(
        "record_id",
        "mart",
        "reason IS NULL AS loaded",
        "reason",
        "package_id",
        "load_date",
    )


def overlapping_loads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Concurrently publish the staged economy-wide records to a sandbox table, one package per precedence rule.

    The two loads run independently, so either may get the lower package ID. Returns both packages as stored,
    labeled by ``precedence``, with the table's ``next_package_id`` after both loads.
    """
    sandbox_dir = f"{resolve_output_dir(spark, out_dir, 'append')}/precedence_sandbox"
    candidates_df = _get_total_mart_candidates(read_records(spark, data_dir))

    def load_package(
        precedence: str, deduplicate: Callable[..., DataFrame]
    ) -> DataFrame:
        table = open_package_table(spark, data_dir, TOTAL, sandbox_dir)
        published = publish(
            deduplicate(candidates_df, TOTAL.key, VISIT_ORDER),
            table,
            Run.of(precedence, load_time),
            sandbox_dir,
        )
        return table.read_package(published.package_id).withColumn(
            "precedence", lit(precedence)
        )

    package_dfs = run_concurrently(
        spark,
        partial(load_package, "first_visited", keep_first),
        partial(load_package, "last_visited", keep_last),
    )
    next_package_id = lit(
        open_package_table(spark, data_dir, TOTAL, sandbox_dir).next_package_id()
    ).cast("bigint")
    combined_df = reduce(DataFrame.unionByName, package_dfs)
    return combined_df.select(
        "precedence",
        *TOTAL.key,
        *TOTAL.values,
        next_package_id.alias("next_package_id"),
    )


def database_append_package(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
    database: Database | None = None,
    table_name: str = TOTAL.table,
) -> DataFrame:
    """Publish the staged economy-wide records to a SQL table as its next package and return the stored rows.

    Not idempotent: every call adds a package. A missing or empty table is first seeded with the packages in
    ``data_dir``. ``database`` defaults to a SQLite file in the output directory.
    """
    database = database or Database.sqlite(
        resolve_output_dir(spark, out_dir, "database")
    )
    table = SqlPackageTable(spark, TOTAL, database, table_name)
    table.create()

    def seed_table() -> None:
        table.rows.take_over(
            TOTAL.without_nan(read_table(spark, data_dir, TOTAL.table))
        )

    candidates_df = _get_total_mart_candidates(read_records(spark, data_dir))
    figures_df, _ = run_concurrently(
        spark,
        lambda: checkpoint(keep_first(candidates_df, TOTAL.key, VISIT_ORDER)),
        seed_table,
    )
    if figures_df.isEmpty():
        return table.read_package(None)
    package_id = table.claim(Run(load_time, uuid.uuid4().hex))
    table.rows.append_all(TOTAL.conform(figures_df, package_id, load_time))
    return table.read_package(package_id)


def database_append_with_fallback(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: Database | None = None,
    table_name: str = "industry_records",
) -> DataFrame:
    """Bulk-load the staged industry records into a SQL table, rejecting rows that violate its constraints.

    Valid records are inserted exactly once and the rest go to a rejects table. Returns both sets, with the database
    error message for each rejected row. ``database`` defaults to a SQLite file in the output directory.
    """
    output_dir = resolve_output_dir(spark, out_dir, "database")
    table = SqlTable(
        spark, database or Database.sqlite(output_dir), table_name, _RECORD_SCHEMA
    )
    table.database.execute(f"CREATE TABLE IF NOT EXISTS {table.name} ({_RECORD_TABLE})")

    output_columns = ["record_id", "publisher_id", "type", "period", "amount"]
    records = read_records(spark, data_dir).filter(col("mart") == INDUSTRY.name)
    insert_df = (
        records.withColumn("amount", finite_or_null(col("amount")))
        .select(*output_columns, "type_description")
        .distinct()
    )
    rejected_df = append(
        table.append_acceptable(insert_df, ["record_id"]),
        f"{output_dir}/refused_by_database",
        table.name,
    )
    log.info(
        "Table %s holds %d rows and refused %d.",
        table.name,
        table.count(),
        rejected_df.count(),
    )
    loaded_df = table.read(split_by="record_id").selectExpr(
        *output_columns, "'loaded' AS outcome", "string(NULL) AS message"
    )
    return loaded_df.unionByName(
        rejected_df.selectExpr(
            *output_columns, "'refused' AS outcome", "reason AS message"
        )
    )


def load_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute record counts per publisher and mart and append them to an audit table."""
    metrics_df = compute_load_metrics(read_records(spark, data_dir))
    return append(
        metrics_df, f"{resolve_output_dir(spark, out_dir, 'metrics')}/load_audit"
    )


def compute_load_metrics(records: DataFrame, late_after_hours: int = 168) -> DataFrame:
    """Count delivered records by category for each publisher and mart.

    ``delivered`` always equals ``redelivered + unusable + overlapping + loadable``.
    """
    is_late = F.expr(
        f"received_at > published_at + INTERVAL {late_after_hours:d} HOURS"
    )
    deduplicated_df = (
        records.withColumns({"usable": is_usable(), "late": is_late})
        .groupBy("record_id", "source_id", *FIGURE_KEY_COLUMNS, "usable", "late")
        .agg(count("*").alias("deliveries"))
    )
    loadable_expr = "count(DISTINCT if(usable, period, NULL), type)"
    metric_exprs = {
        "delivered": "sum(deliveries)",
        "redelivered": "sum(deliveries) - count(*)",
        "reports": "count(DISTINCT source_id)",
        "unusable": "count_if(NOT usable)",
        "overlapping": f"count_if(usable) - {loadable_expr}",
        "loadable": loadable_expr,
        "late": "count_if(late)",
    }
    return deduplicated_df.groupBy("publisher_id", "mart").agg(
        *(F.expr(expr).alias(name) for name, expr in metric_exprs.items())
    )


def _get_total_mart_candidates(records: DataFrame) -> DataFrame:
    return (
        records.filter(
            (col("mart") == TOTAL.name) & col("type").isin(*TOTAL_TYPES) & is_usable()
        )
        .filter("type_description IS NOT NULL")
        .select(
            *TOTAL.key,
            *VISIT_ORDER,
            "type_description",
            "amount",
            finite_or_null(col("rate")).alias("rate"),
        )
    )
