"""SQLite allows a single writer, so loads must insert sorted rows using few statements."""

import sqlite3

import pytest
from pyspark.sql.functions import lit, nullif

from sheetmart.sinks.database import Database, SqlTable
from sheetmart.sinks.portions import repartition_by_deterministic_range
from tests.support.compare import to_sorted_tuples

SCHEMA = "id bigint, amount double"


def create_statement_limited_table(spark, db_dir, constraint=""):
    """Create a table whose connections fail on commit after running more than 100 statements."""

    class StatementLimitedConnection(sqlite3.Connection):
        def __init__(self, *args, **kwargs):
            super().__init__(*args, **kwargs)
            self.statements = []
            self.execute("PRAGMA foreign_keys = ON")
            self.set_trace_callback(self.statements.append)

        def commit(self):
            if len(self.statements) > 100:
                raise ConnectionError("too many statements")
            super().commit()

    database = Database(
        "sqlite3",
        {**Database.sqlite(db_dir).options, "factory": StatementLimitedConnection},
        2,
        rows_per_share=500,
    )
    database.execute(
        f"CREATE TABLE amounts (id bigint, amount double precision {constraint})"
    )
    return SqlTable(spark, database, "amounts", SCHEMA, order=["id"])


def create_unsorted_df(spark, num_rows=2000):
    return (
        spark.range(num_rows)
        .selectExpr(f"id * 7919 % {num_rows} AS id")
        .selectExpr("id", "double(id % 100) AS amount")
    )


def count_sorted_runs(table):
    stored_ids = table.database.attempt("SELECT id FROM amounts ORDER BY rowid")
    return 1 + sum(
        current < previous for previous, current in zip(stored_ids, stored_ids[1:])
    )


def test_backfill_writes_sorted_partitions_scaled_to_row_count(spark, out_dir):
    table = create_statement_limited_table(spark, out_dir)
    df = create_unsorted_df(spark)
    table.take_over(df)
    assert to_sorted_tuples(table.read("id")) == to_sorted_tuples(df)
    assert table.database.fetch_one(
        "SELECT MAX(n_shares) FROM amounts_landed_shares"
    ) == (4,)
    assert count_sorted_runs(table) <= 4


def test_range_partitions_are_balanced_and_independent_of_input_partitioning(spark):
    df = create_unsorted_df(spark).withColumn("id", nullif("id", lit(7)))
    first, second = (
        repartition_by_deterministic_range(
            df.repartition(num_partitions), ["id", "amount"], 5
        )
        .rdd.glom()
        .collect()
        for num_partitions in (2, 7)
    )
    assert first == second and sum(map(len, first)) == 2000
    assert all(250 < len(partition) < 550 for partition in first)


def test_hash_partitioned_backfill_resumes_with_hash_partitioning(spark, out_dir):
    table = create_statement_limited_table(spark, out_dir)
    df = create_unsorted_df(spark, 40)
    table.database.execute(
        "CREATE TABLE amounts_landed_shares (share_id int PRIMARY KEY, n_shares int)",
        "INSERT INTO amounts_landed_shares VALUES (-1, 2), (0, 2)",
        *(
            f"INSERT INTO amounts VALUES {row}"
            for row in to_sorted_tuples(df.filter("pmod(hash(id, amount), 2) = 0"))
        ),
    )
    table.take_over(df)
    assert to_sorted_tuples(table.read("id")) == to_sorted_tuples(df)


def test_only_rejected_rows_are_retried_individually(spark, out_dir):
    table = create_statement_limited_table(spark, out_dir, "CHECK (amount > 0)")
    df = create_unsorted_df(spark)
    for _ in range(2):
        rejected_df = table.append_acceptable(df.union(df.filter("amount = 1")), ["id"])
        assert to_sorted_tuples(
            rejected_df.filter("reason LIKE 'CHECK%'").drop("reason")
        ) == to_sorted_tuples(df.filter("amount = 0"))
        assert to_sorted_tuples(table.read("id")) == to_sorted_tuples(
            df.filter("amount > 0")
        )


@pytest.mark.parametrize("by_trigger", [False, True])
def test_foreign_keys_and_triggers_reject_only_violating_rows(
    spark, out_dir, by_trigger
):
    table = create_statement_limited_table(
        spark, out_dir, "" if by_trigger else "REFERENCES known (amount)"
    )
    table.database.execute(
        "CREATE TABLE known (amount double precision PRIMARY KEY CHECK (amount > 0))",
        (
            "CREATE TRIGGER noted AFTER INSERT ON amounts BEGIN INSERT INTO known VALUES (new.amount); END"
            if by_trigger
            else "INSERT INTO known VALUES (1), (2)"
        ),
    )
    assert to_sorted_tuples(
        table.append_acceptable(create_unsorted_df(spark, 3), ["id"]), "id"
    ) == [(0,)]
    assert to_sorted_tuples(table.read("id")) == [(1, 1), (2, 2)]


def test_append_all_inserts_sorted_rows_in_few_statements(spark, out_dir):
    table = create_statement_limited_table(spark, out_dir)
    df = create_unsorted_df(spark).withColumn("amount", nullif("amount", lit(3.0)))
    table.append_all(df)
    assert to_sorted_tuples(table.read("id")) == to_sorted_tuples(df)
    assert count_sorted_runs(table) <= 4


def test_backfill_and_append_use_same_date_and_timestamp_format(spark, out_dir):
    timestamps = [
        ("2025-07-10 00:00:00",),
        ("2025-03-09 02:30:00.00012",),
        ("0987-01-01 10:20:30.5",),
        (None,),
    ]
    database = Database.sqlite(out_dir)
    database.execute("CREATE TABLE moments (moment timestamp, day date)")
    table = SqlTable(spark, database, "moments", "moment timestamp_ntz, day date")
    text_df = spark.createDataFrame(timestamps, "text string")
    df = text_df.selectExpr(
        "CAST(text AS timestamp_ntz) AS moment", "date(text) AS day"
    )
    table.take_over(df)
    table.append_all(df)
    stored_rows = database.attempt(
        "SELECT moment, day, COUNT(*) FROM moments GROUP BY 1, 2"
    )
    assert set(stored_rows) == {(text, text and text[:10], 2) for text, in timestamps}
