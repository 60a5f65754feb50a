"""Read and write SQL tables from the executors using any DB-API 2.0 client.

Spark may run a task more than once, so all writes are idempotent: a retry never inserts duplicate rows.
"""

import dataclasses
import importlib
import math
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from itertools import batched, repeat
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DateType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from sheetmart.marts import Mart
from sheetmart.sinks.claims import SqlClaimStore
from sheetmart.sinks.packages import Run
from sheetmart.sinks.portions import repartition_by_deterministic_range, scratch_file
from sheetmart.sources.folders import resolve_filesystem
from sheetmart.workspace import Place, checkpoint

# Positional placeholder for each DB-API paramstyle.
_PARAM_PLACEHOLDERS = {
    "qmark": "?",
    "numeric": ":{}",
    "named": ":{}",
    "format": "%s",
    "pyformat": "%s",
}
_SQL_TYPES = {
    "string": "text",
    "double": "double precision",
    "timestamp_ntz": "timestamp",
}
_TABLE_NAME_PATTERN = re.compile(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)*")

# Sentinel partition IDs that record the partitioning strategy chosen by the first run of an initial load.
_BY_HASH, _BY_RANGE = -1, -2

# The staging table a task attaches to its SQLite connection, and how many batches it buffers to report rejected rows.
_STAGING_TABLE = "portion.offered"
_MAX_BUFFERED_BATCHES = 25


def validate_table_name(name: str) -> str:
    """Return the name if it is safe to interpolate into SQL, otherwise raise ``ValueError``."""
    if not _TABLE_NAME_PATTERN.fullmatch(name):
        raise ValueError(f"Not a plain table name: {name!r}")
    return name


@dataclasses.dataclass(frozen=True)
class Database:
    """Connection settings: the client module, its ``connect`` arguments, and concurrency and batch size limits.

    SQLite serializes writers itself, so SQLite writes use more tasks than ``connections`` when each task would
    otherwise get more than ``rows_per_share`` rows.
    """

    client: str
    options: Mapping[str, Any] = dataclasses.field(repr=False)
    connections: int = 8
    batch_size: int = 5000
    rows_per_share: int = 500_000

    @classmethod
    def sqlite(cls, folder: str) -> "Database":
        """Return settings for a SQLite database in ``folder``, which must be mounted on every executor."""
        if not Place(SparkSession.active(), folder).address().startswith("file:"):
            raise ValueError(
                f"SQLite needs a mounted folder, not {folder}. Pass a database's settings instead."
            )
        file_system, path = resolve_filesystem(folder)
        file_system.create_dir(path)
        return cls(
            "sqlite3",
            {"database": f"{path}/warehouse.db", "timeout": 3600},
            connections=4,
        )

    @property
    def is_sqlite(self) -> bool:
        return self.client == "sqlite3"

    @property
    def refusals(self) -> tuple[type[Exception], ...]:
        """Exception types caused by invalid rows. Any other error, such as a lost connection, fails the task."""
        client = importlib.import_module(self.client)
        return client.IntegrityError, client.DataError

    def bind(self, statement: str) -> str:
        """Convert a statement's ``?`` placeholders to the client's paramstyle."""
        placeholder = _PARAM_PLACEHOLDERS[
            importlib.import_module(self.client).paramstyle
        ]
        head, *rest = statement.split("?")
        return head + "".join(
            placeholder.format(index) + fragment
            for index, fragment in enumerate(rest, start=1)
        )

    def connect(self) -> closing:
        return closing(importlib.import_module(self.client).connect(**self.options))

    def count_shares(self, df: DataFrame) -> int:
        """Return the number of partitions to use when writing ``df``."""
        return max(
            self.connections,
            math.ceil(df.count() / self.rows_per_share) if self.is_sqlite else 0,
        )

    def execute(self, *statements: str) -> None:
        """Run the statements in a single transaction."""
        with self.connect() as connection, _transaction(connection) as cursor:
            for statement in statements:
                cursor.execute(statement)

    def fetch_one(self, query: str, *parameters: object) -> tuple:
        with self.connect() as connection, _transaction(connection) as cursor:
            cursor.execute(self.bind(query), parameters)
            return cursor.fetchone()

    def attempt(self, statement: str, *parameters: object) -> list[tuple]:
        """Run a statement and return its rows, if any. A statement that violates a constraint is a no-op."""
        with suppress(*self.refusals), self.connect() as connection, _transaction(
            connection
        ) as cursor:
            cursor.execute(self.bind(statement), parameters)
            return cursor.fetchall() if cursor.description else []
        return []


class SqlTable:
    """An existing SQL table. Dates and timestamps are transferred as ISO strings, which every database can convert.

    ``order`` lists the table's index columns; rows are written to SQLite in that order.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        name: str,
        schema: str,
        order: Sequence[str] = (),
    ):
        self.spark = spark
        self.database = database
        self.name = validate_table_name(name)
        self._schema = StructType.fromDDL(schema)
        self._wire_schema = StructType(
            [
                (
                    StructField(field.name, StringType())
                    if isinstance(field.dataType, (DateType, TimestampNTZType))
                    else field
                )
                for field in self._schema
            ]
        )
        self._order = list(order) or self._schema.names
        self._columns = ", ".join(self._schema.names)
        self._markers = ", ".join("?" for _ in self._schema.names)

    def count(self) -> int:
        return self.database.fetch_one(f"SELECT COUNT(*) FROM {self.name}")[0]

    def take_over(self, df: DataFrame) -> None:
        """Run the initial load of an empty table, or resume an interrupted load of the same rows. Otherwise a no-op.

        Each task commits its partition directly to the table, along with a commit marker that blocks duplicate
        attempts. Rows are partitioned deterministically by value, and the first run records the partition count, so
        concurrent runs together load the data exactly once.
        """
        database = self.database
        col_names = self._schema.names
        commit_log = f"{self.name}_landed_shares"
        is_empty = f"NOT EXISTS (SELECT 1 FROM {self.name})"
        database.attempt(
            f"CREATE TABLE IF NOT EXISTS {commit_log} (share_id int PRIMARY KEY, n_shares int)"
        )
        database.attempt(f"DELETE FROM {commit_log} WHERE share_id >= 0 AND {is_empty}")
        partition_plan = f"{_BY_RANGE if database.is_sqlite else _BY_HASH}, {database.count_shares(df):d}"
        database.attempt(
            f"INSERT INTO {commit_log} SELECT {partition_plan} WHERE {is_empty} AND NOT EXISTS (SELECT 1 FROM {commit_log})"
        )
        strategy, num_partitions, num_committed = database.fetch_one(
            f"SELECT MIN(share_id), MAX(n_shares), COUNT(*) - 1 FROM {commit_log}"
        )
        marker_sql = database.bind(
            f"INSERT INTO {commit_log} (share_id, n_shares) VALUES (?, ?)"
        )
        insert_sql = database.bind(
            f"INSERT INTO {self.name} ({self._columns}) VALUES ({self._markers})"
        )
        copy_sql = (
            f"INSERT INTO {self.name} ({self._columns}) SELECT * FROM {_STAGING_TABLE}"
        )

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            connection_ctx = (
                _connect_with_staged_rows(database, col_names, batches)
                if database.is_sqlite
                else database.connect()
            )
            with connection_ctx as connection, _transaction(connection) as cursor:
                try:
                    cursor.execute(
                        marker_sql, (TaskContext.get().partitionId(), num_partitions)
                    )
                except database.refusals:
                    connection.rollback()
                else:
                    if database.is_sqlite:
                        cursor.execute(copy_sql)
                    else:
                        for batch in _split_batches(batches, database.batch_size):
                            cursor.executemany(
                                insert_sql, list(zip(*_to_python_columns(batch)))
                            )
            yield from (batch.slice(0, 0) for batch in batches)

        if num_partitions and num_committed < num_partitions:
            typed_df = df.select(*_cast_to_schema(self._schema))
            if strategy == _BY_RANGE:
                partitioned_df = repartition_by_deterministic_range(
                    typed_df, self._order, num_partitions
                )
            else:
                partitioned_df = typed_df.repartitionById(
                    num_partitions,
                    pmod(
                        F.hash(*_cast_to_schema(self._wire_schema)), lit(num_partitions)
                    ),
                )
            partitioned_df.mapInArrow(write_partition, self._schema).collect()

    def append_all(self, df: DataFrame, unless: str = "1 = 0") -> None:
        """Append all rows atomically, or none if any is rejected or an existing row matches ``unless`` at insert time.

        Tasks bulk load a staging table. A single statement then copies the rows from the task attempts that Spark
        accepted, which excludes anything written by failed or duplicate attempts.
        """
        database = self.database
        staging_table = f"{self.name}_{uuid.uuid4().hex[:12]}"
        col_names = self._schema.names
        insert_sql = database.bind(
            f"INSERT INTO {staging_table} ({self._columns}, attempt) VALUES ({self._markers}, ?)"
        )

        def stage_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            attempt_id = TaskContext.get().taskAttemptId()
            if database.is_sqlite:
                with _connect_with_staged_rows(
                    database, col_names, batches
                ) as connection, _transaction(connection) as cursor:
                    cursor.execute(
                        f"INSERT INTO {staging_table} SELECT *, ? FROM {_STAGING_TABLE}",
                        (attempt_id,),
                    )
            else:
                with database.connect() as connection:
                    for batch in _split_batches(batches, database.batch_size):
                        values = list(
                            zip(*_to_python_columns(batch), repeat(attempt_id))
                        )
                        with _transaction(connection) as cursor:
                            cursor.executemany(insert_sql, values)
            yield pa.record_batch({"attempt": [attempt_id]})

        database.execute(
            f"CREATE TABLE {staging_table} AS SELECT {self._columns}, 0 AS attempt FROM {self.name} WHERE 1 = 0"
        )
        try:
            partitioned_df = df.repartitionByRange(
                database.count_shares(df), *self._order
            )
            sorted_df = partitioned_df.sortWithinPartitions(*self._order).select(
                *_cast_to_schema(self._wire_schema)
            )
            attempts_df = sorted_df.mapInArrow(stage_partition, "attempt bigint")
            attempt_ids = (
                ", ".join(str(row.attempt) for row in attempts_df.collect()) or "NULL"
            )
            select_sql = f"SELECT {self._columns} FROM {staging_table} WHERE attempt IN ({attempt_ids})"
            guard_condition = f"NOT EXISTS (SELECT 1 FROM {self.name} WHERE {unless})"
            database.execute(
                f"INSERT INTO {self.name} ({self._columns}) {select_sql} AND {guard_condition}"
            )
        finally:
            database.execute(f"DROP TABLE {staging_table}")

    def append_acceptable(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Append the valid rows, and return the rejected rows with the database error in a ``reason`` column.

        A rejected batch is rolled back and retried row by row; on SQLite, as many rows as possible are bulk inserted
        first. Rows whose key already exists are skipped, so the table should have an index on ``key_cols``.
        """
        table_name = self.name
        database = self.database
        key_indices = [self._schema.names.index(name) for name in key_cols]
        key_lookup_sql = f"SELECT 1 FROM {self.name} WHERE " + " AND ".join(
            f"{name} = ?" for name in key_cols
        )
        insert_sql = database.bind(
            f"INSERT INTO {self.name} ({self._columns}) SELECT {self._markers} WHERE NOT EXISTS ({key_lookup_sql})"
        )

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if database.is_sqlite:
                batches = _bulk_insert_valid_rows(
                    database, table_name, key_cols, batches
                )
            with database.connect() as connection:
                for batch in _split_batches(batches, database.batch_size):
                    columns = _to_python_columns(batch)
                    values = list(
                        zip(*columns, *(columns[index] for index in key_indices))
                    )
                    if errors := _insert_with_fallback(
                        connection, insert_sql, values, database.refusals
                    ):
                        yield batch.take(list(errors)).append_column(
                            "reason", pa.array(errors.values())
                        )

        rejected_schema = StructType(list(self._wire_schema)).add("reason", "string")
        # Send all rows with the same key to one task, and sort them so that inserts touch fewer index pages.
        partitioned_df = df.repartitionByRange(
            database.count_shares(df), *key_cols
        ).sortWithinPartitions(*key_cols)
        rejected_df = checkpoint(
            partitioned_df.select(*_cast_to_schema(self._wire_schema)).mapInArrow(
                write_partition, rejected_schema
            )
        )
        return rejected_df.select(*_cast_to_schema(self._schema), "reason")

    def read(self, split_by: str, condition: str = "1 = 1") -> DataFrame:
        """Read rows matching ``condition``, partitioned across connections by the integer expression ``split_by``."""
        database = self.database
        num_partitions = self.database.connections
        query = f"SELECT {self._columns} FROM {self.name} WHERE ({condition})"
        schema = to_arrow_schema(self._wire_schema)
        # Compute the modulo arithmetically, because the % operator conflicts with some clients' paramstyle.
        partition_expr = (
            f"ABS(({split_by}) - ({split_by}) / {num_partitions} * {num_partitions})"
        )

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for partition_id in (
                partition_id
                for batch in batches
                for partition_id in batch["id"].to_pylist()
            ):
                with database.connect() as connection, _transaction(
                    connection
                ) as cursor:
                    cursor.execute(
                        f"{query} AND COALESCE(ROUND({partition_expr}), 0) = {partition_id}"
                    )
                    while rows := cursor.fetchmany(database.batch_size):
                        yield pa.record_batch(
                            list(map(pa.array, zip(*rows))), names=schema.names
                        ).cast(schema)

        raw_df = self.spark.range(
            num_partitions, numPartitions=num_partitions
        ).mapInArrow(read_partition, self._wire_schema)
        return raw_df.select(*_cast_to_schema(self._schema))


class SqlPackageTable:
    """Stores a mart's packages in a SQL table. A package is written atomically unless some rows are rejected.

    Runs are identified by load time, ignoring package IDs up to ``taken_over``, which were migrated from elsewhere.
    Package IDs are claimed in the ``<name>_claims`` table, whose primary key the database must enforce.
    """

    can_refuse = True

    def __init__(
        self,
        spark: SparkSession,
        mart: Mart,
        database: Database,
        name: str,
        taken_over: int | None = None,
    ):
        self.mart = mart
        self.rows = SqlTable(
            spark, database, name, mart.schema, order=["package_id", *mart.key]
        )
        self.taken_over = taken_over
        self._database = database
        self._name = name
        self._own_packages = (
            "1 = 1" if taken_over is None else f"package_id > {taken_over:d}"
        )

    def create(self, *constraints: str) -> None:
        """Create the table and its index if they do not exist."""
        fields = (field.split() for field in self.mart.schema.split(","))
        columns = ", ".join(
            [
                *(f"{name} {_SQL_TYPES.get(dtype, dtype)}" for name, dtype in fields),
                *constraints,
            ]
        )
        index_name = f"{self._name.rpartition('.')[2]}_key"
        self._database.execute(
            f"CREATE TABLE IF NOT EXISTS {self._name} ({columns})",
            f"CREATE INDEX IF NOT EXISTS {index_name} ON {self._name} (package_id, {', '.join(self.mart.key)})",
        )

    def next_package_id(self) -> int:
        return self._database.fetch_one(
            f"SELECT COALESCE(MAX(package_id), 0) + 1 FROM {self._name}"
        )[0]

    def claim(self, run: Run) -> int:
        claims_table = f"{self._name}_claims"
        self._database.attempt(
            f"CREATE TABLE IF NOT EXISTS {claims_table} ({SqlClaimStore.COLUMNS})"
        )
        return SqlClaimStore(claims_table, self._database.attempt).claim(
            run.label, self.next_package_id()
        )

    def package_of(self, run: Run) -> int | None:
        query = f"SELECT MAX(package_id) FROM {self._name} WHERE load_date = ? AND {self._own_packages}"
        return self._database.fetch_one(query, run.load_time.isoformat(" "))[0]

    def append(self, df: DataFrame, package_id: int, run: Run) -> DataFrame | None:
        if not self.count_package(package_id):
            with suppress(*self._database.refusals):
                self.rows.append_all(df, unless=f"package_id = {package_id:d}")
                return None
        # Either the atomic insert was rejected, or an earlier attempt already wrote part of the package.
        return self.rows.append_acceptable(df, ["package_id", *self.mart.key])

    def read_package(self, package_id: int | None) -> DataFrame:
        return self.rows.read(
            "publisher_id + type",
            "1 = 0" if package_id is None else f"package_id = {package_id:d}",
        )

    def count_package(self, package_id: int) -> int:
        return self._database.fetch_one(
            f"SELECT COUNT(*) FROM {self._name} WHERE package_id = ?", package_id
        )[0]


@contextmanager
def _connect_with_staged_rows(
    database: Database, columns: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[Any]:
    """Yield a SQLite connection with the rows attached as ``_STAGING_TABLE``. Connects only after all are staged."""
    rows = (row for batch in batches for row in zip(*_to_python_columns(batch)))
    with scratch_file(columns, rows) as path, database.connect() as connection:
        connection.execute("ATTACH DATABASE ? AS portion", (path,))
        yield connection


def _bulk_insert_valid_rows(
    database: Database,
    table_name: str,
    key_cols: Sequence[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Bulk insert the valid rows into a SQLite table, and yield the rows whose key is still missing from it."""
    key_condition = " AND ".join(f"other.{name} = sent.{name}" for name in key_cols)
    anti_join = f"FROM {_STAGING_TABLE} sent WHERE NOT EXISTS (SELECT 1 FROM {table_name} other WHERE {key_condition})"
    bulk_filter = " AND ".join(
        [
            *(f"sent.{name} IS NOT NULL" for name in key_cols),
            f"NOT EXISTS (SELECT 1 FROM {_STAGING_TABLE} other WHERE other._rowid_ = sent._rowid_ - 1 AND {key_condition})",
        ]
    )
    # Skip the bulk insert if the table has triggers: OR IGNORE would also suppress their constraint violations.
    trigger_count_sql = "SELECT COUNT(*) FROM sqlite_master WHERE type = 'trigger' AND tbl_name = ? COLLATE NOCASE"
    if database.fetch_one(trigger_count_sql, table_name.rpartition(".")[2])[0]:
        yield from batches
        return
    for buffered_batches in batched(
        _split_batches(batches, database.batch_size), _MAX_BUFFERED_BATCHES
    ):
        col_names = buffered_batches[0].schema.names
        with _connect_with_staged_rows(
            database, col_names, buffered_batches
        ) as connection:
            # OR IGNORE does not cover foreign key violations. If one occurs, the caller retries all of these rows.
            with suppress(*database.refusals), _transaction(connection) as cursor:
                cursor.execute(
                    f"INSERT OR IGNORE INTO {table_name} ({', '.join(col_names)}) SELECT * {anti_join} AND {bulk_filter}"
                )
            remaining_indices = [
                index
                for index, in connection.execute(
                    f"SELECT sent._rowid_ - 1 {anti_join} ORDER BY 1"
                )
            ]
        if remaining_indices:
            yield from pa.Table.from_batches(buffered_batches).take(
                remaining_indices
            ).to_batches()


def _insert_with_fallback(
    connection: Any,
    insert_sql: str,
    rows: list[tuple],
    data_errors: tuple[type[Exception], ...],
) -> dict[int, str]:
    """Insert a batch, retrying row by row if it is rejected. Return the error messages keyed by row index."""
    try:
        with _transaction(connection) as cursor:
            cursor.executemany(insert_sql, rows)
        return {}
    except data_errors:
        error_messages = {}
    # Savepoints let the retries share one commit, even on databases where an error aborts the whole transaction.
    with _transaction(connection) as cursor:
        cursor.execute("SAVEPOINT whole_batch")
        for index, row in enumerate(rows):
            cursor.execute("SAVEPOINT one_row")
            try:
                cursor.execute(insert_sql, row)
            except data_errors as exc:
                error_messages[index] = str(exc)
                cursor.execute("ROLLBACK TO SAVEPOINT one_row")
            cursor.execute("RELEASE SAVEPOINT one_row")
    return error_messages


@contextmanager
def _transaction(connection: Any) -> Iterator[Any]:
    with closing(connection.cursor()) as cursor:
        try:
            yield cursor
        except BaseException:
            connection.rollback()
            raise
        connection.commit()


def _cast_to_schema(schema: StructType) -> list[Column]:
    return [col(field.name).cast(field.dataType) for field in schema]


def _split_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, size)
        for batch in batches
        for start in range(0, batch.num_rows, size)
    )


def _to_python_columns(batch: pa.RecordBatch) -> list[list]:
    return list(map(_to_python_values, batch.columns))


def _to_python_values(column: pa.Array) -> list:
    # Dictionary-encode so that each distinct value is formatted, decoded and re-encoded by the client only once.
    if column.type in (pa.string(), pa.date32(), pa.timestamp("us")):
        encoded = column.dictionary_encode(null_encoding="encode")
        distinct_strings = encoded.dictionary.cast(pa.string())
        if pa.types.is_timestamp(column.type):
            distinct_strings = pc.ascii_rtrim(
                pc.ascii_rtrim(distinct_strings, "0"), "."
            )
        return distinct_strings.to_numpy(zero_copy_only=False)[
            encoded.indices.to_numpy()
        ].tolist()
    # Converting via NumPy is much faster, but would turn numeric nulls into NaN, so handle nulls separately.
    non_null_values = column.drop_null().to_numpy(zero_copy_only=False)
    if not column.null_count:
        return non_null_values.tolist()
    values = np.full(len(column), None, object)
    values[column.is_valid().to_numpy(zero_copy_only=False)] = non_null_values
    return values.tolist()
