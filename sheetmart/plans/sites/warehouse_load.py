"""Monthly load into a SQL warehouse whose table constraints reject some rows."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmart.concurrency import run_concurrently
from sheetmart.marts import DEFAULT_LOAD_TIME, MARTS, Mart
from sheetmart.plans.sites.harvest import Sources
from sheetmart.plans.sites.monthly import raise_on_failures, run_monthly_loads
from sheetmart.sinks.database import Database, SqlPackageTable
from sheetmart.sinks.packages import PackageWriter, Run
from sheetmart.sources.tables import read_table
from sheetmart.workspace import resolve_output_dir


def monthly_warehouse_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
    database: Database | None = None,
    table_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load all three marts from the sites into SQL tables, and return each submitted row as loaded or refused.

    ``table_names`` maps marts to tables. A missing table is created with a CHECK constraint that rejects new amounts
    of zero or less, and an empty table is first backfilled with the data directory's packages. ``database`` defaults
    to a SQLite file in the output directory. The job is idempotent for the same output directory and load time.
    If a mart fails, even during table setup, the error is logged and raised after the other two have loaded.
    """
    folder = resolve_output_dir(spark, out_dir, "warehouse")
    database = database or Database.sqlite(folder)

    def open_table(mart: Mart) -> SqlPackageTable:
        max_package_id = (
            read_table(spark, data_dir, mart.table).agg(F.max("package_id")).first()[0]
            or 0
        )
        return SqlPackageTable(
            spark,
            mart,
            database,
            (table_names or {}).get(mart.name, mart.table),
            max_package_id,
        )

    def create_and_backfill(table: SqlPackageTable) -> None:
        table.create(
            f"CHECK ({table.mart.amount_column} > 0 OR package_id <= {table.taken_over:d})"
        )
        table.rows.take_over(
            table.mart.without_nan(read_table(spark, data_dir, table.mart.table))
        )

    def read_row_outcomes(table: SqlPackageTable, package_id: int | None) -> DataFrame:
        refused = PackageWriter(
            spark, table, Run.of("sites", load_time), f"{folder}/{table.mart.name}"
        ).refused_by_table()
        rows = table.read_package(package_id).unionByName(
            refused, allowMissingColumns=True
        )
        return table.mart.as_figures(
            rows,
            "if(reason IS NULL, 'loaded', 'refused') AS outcome",
            "reason AS message",
        )

    tables = run_concurrently(spark, *(partial(open_table, mart) for mart in MARTS))
    outcomes = run_monthly_loads(
        Sources.recorded(spark, data_dir),
        tables,
        load_time,
        folder,
        prepare=create_and_backfill,
    )
    raise_on_failures(outcomes)
    return reduce(
        DataFrame.unionByName,
        map(read_row_outcomes, tables, (outcome.package_id for outcome in outcomes)),
    )
