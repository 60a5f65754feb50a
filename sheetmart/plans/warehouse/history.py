"""Jobs that track changes to figures across packages.

After deduplication a figure has at most one row per package, so window partitions by figure key are always small.
"""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lag,
    lead,
    row_number,
    sort_array,
    xxhash64,
)

from sheetmart.marts import FIGURE_KEY, TOTAL
from sheetmart.operators.changes import any_value_changed
from sheetmart.operators.precedence import keep_last
from sheetmart.plans.warehouse.figures import (
    MART_FIGURE_KEY,
    read_figures,
    read_packages,
)
from sheetmart.sinks.change_log import ChangeLog
from sheetmart.sinks.serving import ServingTable
from sheetmart.sinks.stored import StoredTable, append, stash
from sheetmart.workspace import resolve_output_dir


def current_mart_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the append-only packages into the serving table of current figures and return that table."""
    table = CurrentMart(
        spark, f"{resolve_output_dir(spark, out_dir, 'upsert')}/current_mart"
    )
    table.catch_up(read_figures(spark, data_dir, out_dir))
    return table.read()


def revision_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the full-snapshot packages into a stored SCD Type 2 table with one row per version of each figure."""
    history_df = build_revision_history(read_figures(spark, data_dir, out_dir))
    return append(
        history_df,
        f"{resolve_output_dir(spark, out_dir, 'history')}/revision_history",
        "all",
    )


def largest_revisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, top: int = 20
) -> DataFrame:
    """Return the largest amount revisions in each package for manual review."""
    return find_largest_revisions(read_figures(spark, data_dir, out_dir), top)


def snapshot_rotation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run change detection on each economy-wide package in order and return all the change sets written.

    Each package is compared with the snapshot saved for the previous one. A rerun with the same output
    directory resumes from the first package that has no snapshot.
    """
    packages_df = TOTAL.without_nan(read_packages(spark, data_dir, out_dir, TOTAL))
    change_log = ChangeLog(
        spark, TOTAL, f"{resolve_output_dir(spark, out_dir, 'rotation')}/total_rotation"
    )
    # Safe to collect to the driver: there is one package ID per monthly run, regardless of package size.
    for package_id in packages_df.agg(sort_array(collect_set("package_id"))).first()[0]:
        change_log.check(
            packages_df.filter(col("package_id") == package_id).distinct(),
            f"package-{package_id}",
        )
    return change_log.changes.read().select(
        "package_id", *TOTAL.key, "change_kind", *TOTAL.values
    )


class CurrentMart:
    """A serving table with the latest value of every figure across all merged packages."""

    SCHEMA = (
        "mart string, publisher_id bigint, period date, type int, period_type string, type_description string, "
        "amount double, rate double, package_id bigint, load_date timestamp_ntz, first_package_id bigint"
    )

    def __init__(self, spark: SparkSession, folder: str):
        self._table = ServingTable(spark, folder, self.SCHEMA, self._newest)
        self._merged = StoredTable(
            spark,
            f"{folder}/merged",
            "mart string, package_id bigint, checksum decimal(30)",
        )

    def merge(self, packages_df: DataFrame) -> None:
        """Upsert figures, keeping the highest package ID per key, so merges are idempotent and order-independent."""
        self._table.upsert(
            packages_df.withColumn("first_package_id", col("package_id"))
        )

    def catch_up(self, figures: DataFrame) -> None:
        """Incrementally merge packages that are new or whose checksum has changed, regardless of package ID."""
        checksum = F.sum(xxhash64(*figures.columns).cast("decimal(20)")).alias(
            "checksum"
        )
        pending_df = stash(
            figures.groupBy("mart", "package_id")
            .agg(checksum)
            .subtract(self._merged.read())
        )
        if not pending_df.isEmpty():
            self.merge(figures.join(pending_df, ["mart", "package_id"], "left_semi"))
            self._merged.write(pending_df)

    def read(self) -> DataFrame:
        return self._table.read()

    @staticmethod
    def _newest(df: DataFrame) -> DataFrame:
        return keep_last(
            df,
            [*FIGURE_KEY, "mart"],
            ["package_id"],
            first_package_id=F.min("first_package_id"),
        )


def build_revision_history(figures: DataFrame) -> DataFrame:
    """Return one row per figure version. A version starts at the first row and whenever the amount or rate changes."""
    package_window = _package_order_window()
    return (
        figures.drop("type_description")
        .distinct()
        .withColumns(
            {
                f"old_{name}": lag(name).over(package_window)
                for name in ("amount", "rate")
            }
        )
        .filter(any_value_changed(["amount", "rate"]))
        .select(
            *MART_FIGURE_KEY,
            row_number().over(package_window).alias("version"),
            "amount",
            "rate",
            col("package_id").alias("from_package_id"),
            lead("package_id").over(package_window).alias("to_package_id"),
            col("load_date").alias("valid_from"),
            lead("load_date").over(package_window).alias("valid_to"),
        )
    )


def find_largest_revisions(figures: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` revisions per mart and package, ranked by absolute change in amount.

    Spark also applies the window limit before the shuffle, so no single task has to rank all of a package's revisions.
    """
    rank_window = Window.partitionBy("mart", "package_id").orderBy(
        F.abs("difference").desc(), *FIGURE_KEY
    )
    return (
        figures.select(*MART_FIGURE_KEY, "package_id", "amount")
        .distinct()
        .withColumns(
            {
                f"old_{name}": lag(name).over(_package_order_window())
                for name in ("package_id", "amount")
            }
        )
        .filter(col("old_amount").isNotNull() & any_value_changed(["amount"]))
        .withColumn("difference", col("amount") - col("old_amount"))
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top)
        .select(
            "mart",
            "package_id",
            "position",
            *FIGURE_KEY,
            "amount",
            "old_package_id",
            "old_amount",
            "difference",
        )
    )


def _package_order_window() -> WindowSpec:
    return Window.partitionBy(*FIGURE_KEY, "mart").orderBy("package_id")
