"""JDBC sink for a mart's packages, for clusters without a Python database client."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id

from sheetmart.marts import Mart
from sheetmart.sinks.claims import SqlClaimStore
from sheetmart.sinks.database import validate_table_name
from sheetmart.sinks.packages import MAX_DESCRIPTION_LENGTH, Run
from sheetmart.workspace import checkpoint

# Some databases measure VARCHAR length in bytes, and a character can take up to four bytes.
_STAGING_TEXT_TYPE = f"VARCHAR({4 * MAX_DESCRIPTION_LENGTH})"

# SQLSTATE classes caused by invalid rows: data exceptions and integrity constraint violations.
_REJECTION_SQLSTATE_CLASSES = ("22", "23")


class JdbcPackageTable:
    """Package storage in an existing SQL table. A package is inserted atomically unless the table rejects rows.

    Executors write the package to a staging table, and the database copies it to the target. A failed row range
    is bisected until the rejected rows are isolated, so retries run entirely inside the database.
    Package IDs are reserved in the table ``<name>_claims``, whose primary key the database must enforce.
    """

    can_refuse = True

    def __init__(
        self,
        spark: SparkSession,
        mart: Mart,
        url: str,
        name: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        self.mart = mart
        self._spark = spark
        self._url = url
        self._name = validate_table_name(name)
        self._properties = dict(properties or {})
        self._connections = connections

    def next_package_id(self) -> int:
        return (self._highest_package("1 = 1") or 0) + 1

    def claim(self, run: Run) -> int:
        claims_table = f"{self._name}_claims"
        # Not every database supports IF NOT EXISTS. If creation really fails, the claim reports the missing table.
        with suppress(Py4JJavaError):
            self._attempt(f"CREATE TABLE {claims_table} ({SqlClaimStore.COLUMNS})")
        return SqlClaimStore(claims_table, self._attempt).claim(
            run.label, self.next_package_id()
        )

    def package_of(self, run: Run) -> int | None:
        return self._highest_package(f"load_date = '{run.load_time.isoformat(' ')}'")

    def append(self, df: DataFrame, package_id: int, run: Run) -> DataFrame:
        staging_table = f"{self._name}_{uuid.uuid4().hex[:12]}"
        indexed_df = checkpoint(
            df.withColumns(
                {
                    "reason": lit(None).cast("string"),
                    "serial": monotonically_increasing_id(),
                }
            )
        )
        text_ddl = ", ".join(
            f"{name} {_STAGING_TEXT_TYPE}"
            for name, dtype in indexed_df.dtypes
            if dtype == "string"
        )
        options = {
            "numPartitions": self._connections,
            "batchsize": 10_000,
            "createTableColumnTypes": text_ddl,
        }
        indexed_df.limit(0).write.options(**options).jdbc(
            self._url, staging_table, properties=self._properties
        )
        try:
            indexed_df.drop("reason").write.options(**options).jdbc(
                self._url, staging_table, "append", self._properties
            )
            with self._connect() as connection:
                self._move(
                    connection,
                    staging_table,
                    indexed_df.agg(F.max("serial")).first()[0] or 0,
                )
            staged_df = self._reader().jdbc(
                self._url, staging_table, properties=self._properties
            )
            return checkpoint(
                staged_df.filter("reason IS NOT NULL").drop("serial").distinct()
            )
        finally:
            with self._connect() as connection:
                _execute(connection, f"DROP TABLE {staging_table}")

    def read_package(self, package_id: int | None) -> DataFrame:
        package_filter = (
            "1 = 0" if package_id is None else f"package_id = {package_id:d}"
        )
        partition_expr = f"ABS(MOD(publisher_id, {self._connections}))"
        predicates = [
            f"{package_filter} AND {partition_expr} = {index}"
            for index in range(self._connections)
        ]
        package_df = self._reader().jdbc(
            self._url, self._name, predicates=predicates, properties=self._properties
        )
        return package_df.select(self.mart.columns)

    def count_package(self, package_id: int) -> int:
        return int(
            self._attempt(
                f"SELECT COUNT(*) FROM {self._name} WHERE package_id = ?", package_id
            )[0][0]
        )

    def _highest_package(self, condition: str) -> int | None:
        max_id = self._attempt(
            f"SELECT MAX(package_id) FROM {self._name} WHERE {condition}"
        )[0][0]
        return None if max_id is None else int(max_id)

    def _attempt(self, statement: str, *parameters: object) -> list[tuple]:
        """Execute a statement and return any result rows, ignoring data errors and constraint violations."""
        with self._connect() as connection:
            try:
                return _execute(connection, statement, *parameters)
            except Py4JJavaError as error:
                if not _is_rejection_error(error):
                    raise
                return []

    def _move(self, connection: Any, staging_table: str, max_serial: int) -> None:
        """Insert the staged rows missing from the target table, and record the error on each rejected row."""
        # Spark quotes column names when it creates a table.
        quote = connection.getMetaData().getIdentifierQuoteString()
        quoted = {
            name: f"{quote}{name}{quote}"
            for name in (*self.mart.columns, "reason", "serial")
        }
        key_condition = " AND ".join(
            f"held.{name} = staged.{quoted[name]}"
            for name in ("package_id", *self.mart.key)
        )
        # Deduplicate, because a retried task stages its rows twice.
        insert_sql = f"""
            INSERT INTO {self._name} ({", ".join(self.mart.columns)})
            SELECT DISTINCT {", ".join(quoted[name] for name in self.mart.columns)} FROM {staging_table} staged
            WHERE {quoted["serial"]} BETWEEN ? AND ? AND NOT EXISTS (SELECT 1 FROM {self._name} held WHERE {key_condition})
        """
        reject_sql = f"UPDATE {staging_table} SET {quoted['reason']} = ? WHERE {quoted['serial']} = ?"
        # Best effort: columnar databases do not support indexes and do not need one here.
        with suppress(Py4JJavaError):
            _execute(
                connection,
                f"CREATE INDEX {staging_table.rpartition('.')[2]}_key ON {staging_table} ({quoted['serial']})",
            )

        pending_ranges = [(0, max_serial)]
        while pending_ranges:
            low, high = pending_ranges.pop()
            try:
                _execute(connection, insert_sql, low, high)
            except Py4JJavaError as error:
                if not _is_rejection_error(error):
                    raise
                if low == high:
                    _execute(
                        connection,
                        reject_sql,
                        error.java_exception.getMessage()[:MAX_DESCRIPTION_LENGTH],
                        low,
                    )
                else:
                    mid = (low + high) // 2
                    pending_ranges += [(low, mid), (mid + 1, high)]

    def _reader(self) -> DataFrameReader:
        return self._spark.read.option("preferTimestampNTZ", True)

    @contextmanager
    def _connect(self) -> Iterator[Any]:
        java = self._spark._jvm.java
        properties = java.util.Properties()
        for key, value in self._properties.items():
            properties.setProperty(key, value)
        with closing(
            java.sql.DriverManager.getConnection(self._url, properties)
        ) as connection:
            yield connection


def _execute(connection: Any, statement: str, *parameters: object) -> list[tuple]:
    rows = []
    with closing(connection.prepareStatement(statement)) as prepared_statement:
        for position, value in enumerate(parameters, start=1):
            prepared_statement.setObject(position, value)
        if prepared_statement.execute():
            result_set = prepared_statement.getResultSet()
            while result_set.next():
                rows.append(
                    tuple(
                        map(
                            result_set.getObject,
                            range(1, result_set.getMetaData().getColumnCount() + 1),
                        )
                    )
                )
    return rows


def _is_rejection_error(error: Py4JJavaError) -> bool:
    return (error.java_exception.getSQLState() or "").startswith(
        _REJECTION_SQLSTATE_CLASSES
    )
