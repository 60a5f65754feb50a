"""Package publishing: each load appends the full history it extracted to its mart as one numbered package."""

import logging
import re
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, length, lit, when

from sheetmart.concurrency import run_concurrently
from sheetmart.functions.numbers import finite_or_null
from sheetmart.marts import Mart
from sheetmart.sinks.claims import FolderClaimStore
from sheetmart.sinks.stored import (
    CountedTable,
    TablePart,
    StoredTable,
    stash_with_counts,
)
from sheetmart.sources.tables import read_table

log = logging.getLogger(__name__)

MAX_DESCRIPTION_LENGTH = 200


class EmptyLoadError(RuntimeError):
    """Raised when a load has no rows to publish, usually because the source sites or reports have changed."""


@dataclass(frozen=True)
class Run:
    """A single run of a load. Restarting the same run resumes it and never publishes a second package."""

    load_time: datetime
    label: str

    @classmethod
    def of(cls, job_name: str, load_time: datetime) -> "Run":
        """Create a batch job run, identified by its load time."""
        return cls(load_time, f"{job_name}-{load_time:%Y%m%dT%H%M%S}")


@dataclass(frozen=True)
class PublishResult:
    package_id: int | None
    loaded: int
    refused: int


class PackageTable(Protocol):
    """Storage for a mart's packages. If ``can_refuse`` is set, it may reject rows and writes may not be atomic."""

    mart: Mart
    can_refuse: bool

    def next_package_id(self) -> int:
        """Return the maximum package ID plus one, or 1 if the table is empty."""

    def claim(self, run: Run) -> int:
        """Reserve the next package ID for the run, skipping IDs reserved by concurrent runs."""

    def package_of(self, run: Run) -> int | None:
        """Return the ID of the package the run has already written rows to, if any."""

    def append(self, df: DataFrame, package_id: int, run: Run) -> DataFrame | None:
        """Write a package. A table with its own constraints returns the rejected rows with a ``reason`` column."""

    def read_package(self, package_id: int | None) -> DataFrame:
        """Read a stored package, or return an empty DataFrame if ``package_id`` is None."""

    def count_package(self, package_id: int) -> int:
        """Return the number of rows a run has written to the package, without reading them."""


class FolderPackageTable:
    """Package storage in a Parquet folder, with each package committed atomically.

    ``earlier`` holds legacy packages that predate this folder. They are part of the table and are read in place,
    so migrating an existing warehouse copies no data. ``lineage`` is the DDL for extra columns that new
    packages carry in addition to the mart schema.
    """

    can_refuse = False

    _LABEL = re.compile(r"package-(-?[0-9]+)-(.+)")

    def __init__(
        self,
        spark: SparkSession,
        mart: Mart,
        folder: str,
        earlier: DataFrame | None = None,
        lineage: str = "",
    ):
        self.mart = mart
        self._stored = CountedTable(
            spark, folder, f"{mart.schema}, {lineage}" if lineage else mart.schema
        )
        self._claims = FolderClaimStore(spark, f"{folder}/_claims")
        self._earlier = earlier

    def read(self) -> DataFrame:
        df = self._stored.read()
        return (
            df
            if self._earlier is None
            else df.unionByName(self._earlier, allowMissingColumns=True)
        )

    def next_package_id(self) -> int:
        package_ids = [
            self._highest_earlier,
            *(package_id for package_id, _, _ in self._packages()),
        ]
        return (
            max(
                (package_id for package_id in package_ids if package_id is not None),
                default=0,
            )
            + 1
        )

    def claim(self, run: Run) -> int:
        return self._claims.claim(run.label, self.next_package_id())

    def package_of(self, run: Run) -> int | None:
        return next(
            (
                package_id
                for package_id, label, _ in self._packages()
                if label == run.label
            ),
            None,
        )

    def append(self, df: DataFrame, package_id: int, run: Run) -> None:
        if self.package_of(run) is None:
            self._stored.write(df, f"package-{package_id}-{run.label}")

    def read_package(self, package_id: int | None) -> DataFrame:
        parts = [part for pkg_id, _, part in self._packages() if pkg_id == package_id]
        return (
            self._stored.read(parts)
            if parts
            else self.read().filter(col("package_id") == package_id)
        )

    def count_package(self, package_id: int) -> int:
        return sum(
            self._stored.counts_of(part)["rows"]
            for pkg_id, _, part in self._packages()
            if pkg_id == package_id
        )

    @cached_property
    def _highest_earlier(self) -> int | None:
        return (
            None
            if self._earlier is None
            else self._earlier.agg(F.max("package_id")).first()[0]
        )

    def _packages(self) -> list[tuple[int, str, TablePart]]:
        label_matches = (
            (self._LABEL.fullmatch(part.label), part) for part in self._stored.parts()
        )
        return [
            (int(match[1]), match[2], part) for match, part in label_matches if match
        ]


def open_package_table(
    spark: SparkSession, data_dir: str, mart: Mart, folder: str, lineage: str = ""
) -> FolderPackageTable:
    """Open a table that includes the mart's existing packages in ``data_dir`` and writes new ones under ``folder``."""
    return FolderPackageTable(
        spark,
        mart,
        f"{folder}/packages",
        read_table(spark, data_dir, mart.table),
        lineage,
    )


def rejection_reason(is_known_type: Column | None = None) -> Column:
    """Return the first mart validation rule that a row fails, or null if the row is valid."""
    return (
        when(expr("type IS NULL OR period IS NULL"), "missing_key")
        .when(lit(False) if is_known_type is None else ~is_known_type, "unknown_type")
        .when(expr("period != last_day(period)"), "not_month_end")
        .when(finite_or_null(col("amount")).isNull(), "bad_amount")
        .when(length("type_description") > MAX_DESCRIPTION_LENGTH, "long_description")
    )


class PackageWriter:
    """Writes one run's package to a table, loading valid rows and quarantining rejected ones in ``<folder>/refused``.

    For tables that can reject rows, the package is first staged in ``<folder>/outbox``, so that a restart
    resumes with the same data even if the sources have since changed.
    """

    def __init__(self, spark: SparkSession, table: PackageTable, run: Run, folder: str):
        self._spark = spark
        self._table = table
        self._run = run
        self._outbox = StoredTable(spark, f"{folder}/outbox", table.mart.schema)
        self._refused = CountedTable(
            spark, f"{folder}/refused", f"{table.mart.schema}, reason string"
        )
        self._by_rules = f"{run.label}.by-rules"
        self._by_table = f"{run.label}.by-table"

    def start(
        self, figures_df: DataFrame, *pre_write_actions: Callable[[], object]
    ) -> PublishResult:
        """Append the figures as the table's next package. All ``pre_write_actions`` finish before any row is sent.

        An empty package is never written and does not consume an ID. If there are no rows to load, this raises
        ``EmptyLoadError`` or returns normally, depending on the mart's ``fails_when_empty``.
        """
        mart = self._table.mart
        (validated_df, counts), package_id, *_ = run_concurrently(
            self._spark,
            lambda: stash_with_counts(
                figures_df.withColumn("reason", rejection_reason()),
                refused=count("reason"),
            ),
            self._table.next_package_id,
            *pre_write_actions,
        )
        num_rows = counts["rows"]
        num_rejected = counts["refused"]
        if num_rows > num_rejected:
            package_id = self._table.claim(self._run)
        conformed_df = mart.conform(
            validated_df, package_id, self._run.load_time, "reason"
        )
        if num_rejected or self._refused.find(self._by_rules):
            self._refused.write(
                conformed_df.filter("reason IS NOT NULL"), self._by_rules
            )
        if num_rows > num_rejected:
            valid_df = conformed_df.filter("reason IS NULL").drop("reason")
            if self._table.can_refuse:
                valid_df = self._outbox.write(valid_df, self._run.label)
            num_rejected += self._send(valid_df, package_id)
        if num_rows == num_rejected and mart.fails_when_empty:
            raise EmptyLoadError(
                f"No rows to load into mart {mart.name}; {num_rejected} were refused."
            )
        return self._logged(
            PublishResult(
                package_id if num_rows > num_rejected else None,
                num_rows - num_rejected,
                num_rejected,
            )
        )

    def resume(self) -> PublishResult | None:
        """Complete the run's package and return its stored row counts, or None if the run has written no rows."""
        package_id = self._table.package_of(self._run)
        if package_id is None:
            return None
        if self._outbox.find(self._run.label):
            self._send(self._outbox.read_labels(self._run.label), package_id)
        num_rejected = self._refused.counts(self._by_rules, self._by_table)["rows"]
        return self._logged(
            PublishResult(
                package_id, self._table.count_package(package_id), num_rejected
            )
        )

    def refused_by_table(self) -> DataFrame:
        return self._refused.read_labels(self._by_table)

    def _send(self, df: DataFrame, package_id: int) -> int:
        rejected_df = self._table.append(df, package_id, self._run)
        if rejected_df is None and not self._refused.find(self._by_table):
            return 0
        self._refused.write(
            self._refused.read([]) if rejected_df is None else rejected_df,
            self._by_table,
        )
        return self._refused.counts(self._by_table)["rows"]

    def _logged(self, result: PublishResult) -> PublishResult:
        log.info("Mart %s: %s", self._table.mart.name, result)
        return result


def publish(
    figures_df: DataFrame, table: PackageTable, run: Run, folder: str
) -> PublishResult:
    """Append the figures as the table's next package, or resume the run's existing one; see ``PackageWriter``."""
    writer = PackageWriter(figures_df.sparkSession, table, run, folder)
    return writer.resume() or writer.start(figures_df)
