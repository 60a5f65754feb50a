import csv
import sqlite3
import time
from contextlib import closing
from datetime import date, datetime
from functools import partial
from pathlib import Path
from threading import Barrier

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import assert_true, col

from sheetmart import jobs
from sheetmart.concurrency import run_concurrently
from sheetmart.marts import INDUSTRY, TOTAL
from sheetmart.plans.warehouse.history import CurrentMart
from sheetmart.sinks.change_log import ChangeLog
from sheetmart.sinks.database import Database, SqlPackageTable, SqlTable
from sheetmart.sinks.exports import export_csv
from sheetmart.sinks.jdbc import JdbcPackageTable
from sheetmart.sinks.packages import (
    EmptyLoadError,
    FolderPackageTable,
    PublishResult,
    Run,
    publish,
)
from sheetmart.sinks.stored import StoredTable
from tests.support import plain
from tests.support.builders import create_table_df, staged, make_total_row
from tests.support.compare import assert_same_rows, to_sorted_tuples

JULY = Run.of("load", datetime(2025, 7, 1, 1))
AUGUST = Run.of("load", datetime(2025, 8, 1, 1))


def create_total_df(spark, *rows):
    return create_table_df(spark, TOTAL.table, list(rows))


def figures(spark, *rows):
    return TOTAL.as_figures(create_total_df(spark, *rows))


def test_failed_write_is_not_visible_and_same_label_overwrites(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "a folder"), "id bigint")
    assert table.read().isEmpty()
    table.write(spark.range(2), "first")
    table.write(spark.range(5, 6), "second")
    with pytest.raises(Exception, match="stopped"):
        table.write(
            spark.range(9).filter(assert_true(col("id") < 8, "stopped").isNull()),
            "first",
        )
    assert to_sorted_tuples(table.read()) == [(0,), (1,), (5,)]
    table.write(spark.range(3, 4), "first")
    assert to_sorted_tuples(table.read()) == [(3,), (5,)]


def test_older_package_does_not_overwrite_newer_package(spark, out_dir):
    table = CurrentMart(spark, out_dir)
    newer_df = figures(spark, make_total_row(8, 1, 2.0))
    older_df = figures(spark, make_total_row(3, 1, 1.0, 9.0), make_total_row(3, 2, 5.0))
    for package_df in (newer_df, older_df, older_df):
        table.merge(package_df)
    merged_rows = to_sorted_tuples(
        table.read(), "package_id", "first_package_id", "amount", "rate"
    )
    assert merged_rows == [(3, 3, 5, None), (8, 3, 2, None)]


def test_csv_export_round_trips_and_each_file_is_readable_standalone(spark, out_dir):
    descriptions = [
        "Всего, в т.ч.",
        ' "кавычки" ',
        "две\nстроки",
        "две\r\nстроки",
        "возврат\rкаретки",
    ]
    descriptions += ["", None, "a\\", "\t"]
    dst_gap_timestamp = datetime(2025, 3, 9, 2, 30, 0, 120)
    df = create_total_df(
        spark,
        *(
            make_total_row(
                1,
                index + 1,
                10.0**index / 3,
                type_description=text,
                load_date=dst_gap_timestamp,
            )
            for index, text in enumerate(descriptions)
        ),
    )
    export_csv(df.limit(1), out_dir)
    exported_df = export_csv(df.repartition(3), out_dir)
    assert to_sorted_tuples(exported_df) == to_sorted_tuples(df)
    assert len(list(Path(out_dir).glob("csv_earlier/*/_SUCCESS"))) == 1

    csv_rows = []
    for file_uri in exported_df.inputFiles():
        path = Path(file_uri.removeprefix("file:"))
        assert path.read_bytes().startswith(
            ",".join(TOTAL.columns).encode("utf-8-sig") + b"\n"
        )
        with path.open(encoding="utf-8-sig", newline="") as csv_file:
            csv_rows += [
                (row["type_description"], row["rate_percentage"])
                for row in csv.DictReader(csv_file)
            ]
    assert sorted(csv_rows) == sorted((text or "", "") for text in descriptions)


def test_late_arriving_packages_and_rows_are_merged_on_next_run(
    spark, make_data, out_dir
):
    rows = [make_total_row(8, 1, 2.0)]
    jobs.current_mart_upsert(spark, make_data(total_packages=rows), out_dir)
    updated_data_dir = make_data(
        total_packages=[
            *rows,
            make_total_row(7, 1, 9.0),
            make_total_row(7, 2, 3.0),
            make_total_row(8, 3, 4.0),
        ]
    )
    for _ in range(2):
        merged_df = jobs.current_mart_upsert(spark, updated_data_dir, out_dir)
        assert to_sorted_tuples(
            merged_df, "first_package_id", "package_id", "amount"
        ) == [(7, 7, 3), (7, 8, 2), (8, 8, 4)]


def sqlite_table(spark, folder, constraint=""):
    database = Database.sqlite(folder)
    database.execute(
        f"CREATE TABLE packages ({TOTAL.schema.replace('string', 'text')}{constraint})"
    )
    return SqlPackageTable(spark, TOTAL, database, "packages")


def derby_table(spark, folder, constraint=""):
    spark._jvm.System.setProperty("derby.stream.error.field", "java.lang.System.err")
    url = f"jdbc:derby:memory:{Path(folder).parent.name};create=true"
    columns = TOTAL.schema.replace("string", "varchar(200)").replace("_ntz", "")
    with closing(spark._jvm.java.sql.DriverManager.getConnection(url)) as connection:
        connection.createStatement().executeUpdate(
            f"CREATE TABLE packages ({columns}{constraint})"
        )
    return JdbcPackageTable(spark, TOTAL, url, "packages", connections=2)


def folder_table(spark, folder):
    return FolderPackageTable(spark, TOTAL, f"{folder}/packages")


@pytest.mark.parametrize("make_table", [folder_table, sqlite_table, derby_table])
def test_each_run_publishes_one_package_with_sequential_id(spark, out_dir, make_table):
    table = make_table(spark, out_dir)
    rejects_path = f"{out_dir}/refused"
    valid_rows = [
        make_total_row(0, 1, 0.1 + 0.2, 18.5, publisher_id=-3),
        make_total_row(0, 2, -5.0, publisher_id=2**40),
    ]
    input_df = figures(
        spark,
        *valid_rows,
        make_total_row(0, 3, float("inf")),
        make_total_row(0, 4, 1.0, type_description="я" * 201),
    )

    assert publish(input_df, table, JULY, out_dir) == PublishResult(
        1, loaded=2, refused=2
    )
    assert publish(input_df, table, AUGUST, out_dir).package_id == 2
    assert publish(input_df, table, JULY, out_dir).package_id == 1
    with pytest.raises(EmptyLoadError):
        publish(input_df.limit(0), table, Run.of("load", datetime(2025, 9, 1)), out_dir)

    assert table.next_package_id() == 3
    expected_rows = [
        {**row, "package_id": 1, "load_date": JULY.load_time} for row in valid_rows
    ]
    assert to_sorted_tuples(table.read_package(1)) == to_sorted_tuples(
        create_total_df(spark, *expected_rows)
    )
    assert (
        to_sorted_tuples(StoredTable(spark, rejects_path).read(), "reason")
        == [("bad_amount",)] * 2 + [("long_description",)] * 2
    )


def test_package_ids_continue_from_history_and_empty_packages_can_be_skipped(
    spark, out_dir
):
    table = FolderPackageTable(
        spark,
        TOTAL,
        f"{out_dir}/total",
        earlier=create_total_df(spark, make_total_row(7, 1, 1.0)),
    )
    publish(figures(spark, make_total_row(0, 1, 2.0)), table, JULY, out_dir)
    assert to_sorted_tuples(table.read(), "package_id", "issued_month_kzt") == [
        (7, 1),
        (8, 2),
    ]

    skip_empty_table = FolderPackageTable(spark, INDUSTRY, f"{out_dir}/industry")
    assert publish(figures(spark), skip_empty_table, JULY, out_dir) == PublishResult(
        None, 0, 0
    )
    assert [path.name for path in Path(out_dir).iterdir()] == ["total"]


def publish_concurrently(spark, table, out_dir, *runs):
    """Publish the runs concurrently, using each run's month as its amounts. No run writes until all have a package ID."""
    append_barrier = Barrier(len(runs), timeout=120)
    original_append = table.append

    def append_after_barrier(*args):
        append_barrier.wait()
        return original_append(*args)

    def publish_run(run):
        monthly_rows = (
            make_total_row(0, month, float(run.load_time.month))
            for month in range(1, 13)
        )
        return publish(figures(spark, *monthly_rows), table, run, out_dir)

    table.append = append_after_barrier
    return run_concurrently(spark, *(partial(publish_run, run) for run in runs))


@pytest.mark.parametrize("make_table", [folder_table, sqlite_table])
def test_concurrent_duplicate_runs_publish_once(spark, out_dir, make_table):
    table = make_table(spark, out_dir)
    assert (
        publish_concurrently(spark, table, out_dir, JULY, JULY)
        == [PublishResult(1, loaded=12, refused=0)] * 2
    )
    assert table.read_package(1).count() == 12 and table.next_package_id() == 2


@pytest.mark.parametrize("make_table", [folder_table, sqlite_table, derby_table])
def test_concurrent_loads_publish_separate_complete_packages(
    spark, out_dir, make_table
):
    table = make_table(spark, out_dir)
    july_result, august_result = publish_concurrently(
        spark, table, out_dir, JULY, AUGUST
    )
    assert {july_result.package_id, august_result.package_id} == {1, 2}
    for result, run, amount in ((july_result, JULY, 7), (august_result, AUGUST, 8)):
        stored_rows = to_sorted_tuples(
            table.read_package(result.package_id), "load_date", "issued_month_kzt"
        )
        assert (
            stored_rows == [(run.load_time, amount)] * 12
            and table.package_of(run) == result.package_id
        )


@pytest.mark.parametrize("make_table", [folder_table, sqlite_table, derby_table])
def test_concurrent_runs_claim_unique_and_stable_package_ids(
    spark, out_dir, make_table
):
    table = make_table(spark, out_dir)
    start_barrier = Barrier(12, timeout=120)
    runs = [
        Run.of(f"load{index}", JULY.load_time) for index in range(start_barrier.parties)
    ]

    def claim_after_barrier(run):
        start_barrier.wait()
        return table.claim(run)

    assert table.claim(JULY) == 1
    package_ids = run_concurrently(
        spark, *(partial(claim_after_barrier, run) for run in runs)
    )
    assert (
        sorted(package_ids) == list(range(2, 14))
        and list(map(table.claim, runs)) == package_ids
    )


def test_interrupted_run_gets_new_package_id_after_later_run_publishes(spark, out_dir):
    table = folder_table(spark, out_dir)
    input_df = figures(spark, make_total_row(0, 1, 1.0))
    assert table.claim(JULY) == 1
    assert [
        publish(input_df, table, run, out_dir).package_id for run in (AUGUST, JULY)
    ] == [2, 3]


@pytest.mark.parametrize("make_table", [sqlite_table, derby_table])
def test_failed_bulk_insert_falls_back_to_row_by_row(spark, out_dir, make_table):
    table = make_table(spark, out_dir, ", CHECK (issued_month_kzt >= 0)")
    input_df = figures(
        spark, *(make_total_row(0, month, month - 2.0) for month in range(1, 13))
    )
    for _ in range(2):
        assert publish(input_df, table, JULY, out_dir) == PublishResult(
            1, loaded=11, refused=1
        )
    assert table.read_package(1).count() == 11
    ((period, reason),) = to_sorted_tuples(
        StoredTable(spark, f"{out_dir}/refused").read(), "period", "reason"
    )
    assert period == date(2024, 1, 31) and "CHECK" in reason.upper()
    if make_table is sqlite_table:
        remaining_tables = table.rows.database.attempt(
            "SELECT name FROM sqlite_master WHERE type = 'table' ORDER BY name"
        )
        assert remaining_tables == [("packages",), ("packages_claims",)]


@pytest.mark.parametrize("row_by_row", [False, True])
def test_task_retry_after_commit_writes_no_duplicates(spark, out_dir, row_by_row):
    class FailAfterCommitConnection(sqlite3.Connection):
        def commit(self):
            super().commit()
            if (
                task_context := TaskContext.get()
            ) and task_context.attemptNumber() == 0:
                raise ConnectionError("executor lost")

    options = {**Database.sqlite(out_dir).options, "factory": FailAfterCommitConnection}
    table = SqlTable(
        spark,
        Database("sqlite3", options, connections=3, batch_size=4),
        "numbers",
        "id bigint",
    )
    table.database.execute("CREATE TABLE numbers (id bigint)")
    if row_by_row:
        assert table.append_acceptable(spark.range(40), ["id"]).isEmpty()
    else:
        table.append_all(spark.range(40))
    assert to_sorted_tuples(table.read(split_by="id")) == [
        (number,) for number in range(40)
    ]


def test_history_migration_keeps_committed_partitions_and_resumes_without_duplicates(
    spark, make_data, out_dir
):
    class FlakyConnection(sqlite3.Connection):
        """Fail each task's first attempt after it commits, and never commit the last partition."""

        def commit(self):
            task_context = TaskContext.get()
            if task_context and task_context.partitionId() == 2:
                self.rollback()
                time.sleep(1.5)
                raise ConnectionError("database lost")
            super().commit()
            if task_context and task_context.attemptNumber() == 0:
                raise ConnectionError("executor lost")

    history_rows = [
        make_total_row(package_id, month, 1.0)
        for package_id in (1, 2)
        for month in range(1, 13)
    ] * 2
    data_dir = make_data(total_packages=history_rows, staged_records=[staged(1)])
    database = Database.sqlite(out_dir)
    flaky_database = Database(
        "sqlite3", {**database.options, "factory": FlakyConnection}, connections=3
    )
    table = SqlTable(spark, database, TOTAL.table, TOTAL.schema)
    with pytest.raises(Exception, match="database lost"):
        jobs.database_append_package(spark, data_dir, database=flaky_database)
    assert 0 < table.count() < len(history_rows)

    for package_id in (3, 4):
        assert to_sorted_tuples(
            jobs.database_append_package(spark, data_dir, database=database),
            "package_id",
        ) == [(package_id,)]
    assert to_sorted_tuples(table.read("type", "package_id < 3")) == to_sorted_tuples(
        create_total_df(spark, *history_rows)
    )
    remaining_tables = database.attempt(
        "SELECT name FROM sqlite_master WHERE type = 'table' ORDER BY name"
    )
    assert remaining_tables == [
        (TOTAL.table,),
        (f"{TOTAL.table}_claims",),
        (f"{TOTAL.table}_landed_shares",),
    ]


def test_concurrent_jobs_migrate_history_once_and_append_one_package_each(
    spark, make_data, out_dir
):
    data_dir = make_data(
        total_packages=[make_total_row(4, month, 1.0) for month in range(1, 13)],
        staged_records=[staged(1)],
    )
    databases = [
        Database("sqlite3", Database.sqlite(out_dir).options, connections)
        for connections in (2, 3)
    ]
    run_concurrently(
        spark,
        *(
            partial(jobs.database_append_package, spark, data_dir, database=database)
            for database in databases
        ),
    )
    row_counts = databases[0].attempt(
        f"SELECT package_id, COUNT(*) FROM {TOTAL.table} GROUP BY 1 ORDER BY 1"
    )
    assert row_counts == [(4, 12), (5, 1), (6, 1)]


def test_rejects_sql_injection_in_table_name(spark, out_dir):
    with pytest.raises(ValueError, match="plain table name"):
        SqlTable(spark, Database.sqlite(out_dir), "t; DROP TABLE u", "id int")


def test_database_append_preserves_history_rows(spark, make_data, out_dir):
    history_rows = [make_total_row(4, 1, 1.0, float("nan"))] * 2
    data_dir = make_data(
        total_packages=history_rows,
        staged_records=[staged(1, type_description="я" * 40_000)],
    )
    database = Database.sqlite(out_dir)
    package_df = jobs.database_append_package(
        spark, data_dir, database=database, table_name="lending"
    )
    assert to_sorted_tuples(package_df, "package_id", "type_description") == [
        (5, "я" * 40_000)
    ]
    assert database.fetch_one(
        "SELECT COUNT(*), COUNT(rate_percentage) FROM lending WHERE package_id = 4"
    ) == (2, 0)


@pytest.mark.parametrize("batch_size", [7, 5000])
def test_valid_records_are_inserted_exactly_once_for_any_batch_size(
    spark, data_dir, out_dir, batch_size
):
    expected = {}
    for record in (
        record
        for record in plain.table(data_dir, "staged_records")
        if record["mart"] == "industry"
    ):
        row = {
            name: record[name]
            for name in ("record_id", "publisher_id", "type", "period")
        }
        row["amount"] = plain.number(str(record["amount"]))
        is_rejected = (
            None in row.values() or len(record["type_description"] or "") > 200
        )
        expected[record["record_id"]] = {
            **row,
            "outcome": "refused" if is_rejected else "loaded",
            "message": is_rejected,
        }

    database = Database(
        "sqlite3",
        Database.sqlite(out_dir).options,
        connections=3,
        batch_size=batch_size,
    )
    for _ in range(2):
        result_df = jobs.database_append_with_fallback(
            spark, data_dir, out_dir, database
        )
        assert_same_rows(
            result_df.withColumn("message", col("message").isNotNull()),
            list(expected.values()),
        )


def test_change_check_interrupted_before_snapshot_does_not_lose_or_duplicate_changes(
    spark, out_dir, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    other_publisher_row = make_total_row(1, 1, 9.0, publisher_id=2)
    second_package_df = create_total_df(spark, make_total_row(2, 1, 1.5))
    change_log = ChangeLog(spark, TOTAL, out_dir)
    change_log.check(
        create_total_df(
            spark,
            make_total_row(1, 1, 1.0),
            make_total_row(1, 2, 2.0),
            other_publisher_row,
        ),
        "first",
    )
    monkeypatch.setattr(change_log.snapshots, "write", interrupt)
    with pytest.raises(InterruptedError):
        change_log.check(second_package_df, "second")

    change_log = ChangeLog(spark, TOTAL, out_dir)
    assert change_log.snapshot().count() == 3
    assert (
        change_log.check(second_package_df, "second").count()
        == change_log.check(second_package_df, "second").count()
        == 1
    )
    # Only the latest snapshot needs to be retained.
    Path(change_log.snapshots.find("first").path, "_SUCCESS").unlink()
    assert change_log.check(second_package_df, "first").count() == 3
    change_log.check(
        create_total_df(
            spark, make_total_row(3, 2, 2.0), {**other_publisher_row, "package_id": 3}
        ),
        "third",
    )
    assert to_sorted_tuples(change_log.changes.read(), "package_id", "change_kind") == [
        *[(1, "new")] * 3,
        (2, "changed"),
        (3, "new"),
    ]
