"""Streaming tests that restart the job for each new input file and replay micro-batches in between."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sheetmart import jobs
from sheetmart.sinks.stored import StoredTable
from sheetmart.sources.tables import table_path
from sheetmart.streaming.batches import (
    ReplacedFileError,
    drain,
    replay_table,
    read_parquet_stream,
)
from sheetmart.streaming.health import keep_fetch_health
from sheetmart.streaming.records import (
    keep_complete_years,
    keep_latest_published,
    keep_revision_feed,
)
from tests.support.builders import (
    create_arrow_table,
    create_table_df,
    make_payload,
    staged,
)
from tests.support.compare import to_sorted_tuples
from tests.support.plain import month_end


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that adds an input file and runs a job twice, simulating a crash before the first run commits."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_with_replay(job, table_name, *rows):
        batch_id = len(list(input_dir.iterdir()))
        pq.write_table(
            create_arrow_table(table_name, list(rows)),
            input_dir / f"{batch_id}.parquet",
        )
        job(
            read_parquet_stream(spark, str(input_dir), table_name),
            str(tmp_path / "out"),
        )
        for commit_file in (tmp_path / "out" / "progress" / "commits").glob(
            f"*{batch_id}*"
        ):
            commit_file.unlink()
        return job(
            read_parquet_stream(spark, str(input_dir), table_name),
            str(tmp_path / "out"),
        )

    return run_with_replay


def day_timestamp(day):
    return datetime(2025, 1, day)


def test_replays_full_table_in_multiple_batches(spark, make_data, out_dir):
    batch_sizes = []
    data = make_data(staged_records=[staged(record_id) for record_id in range(50)])
    for _ in range(2):
        stream = replay_table(spark, data, "staged_records", out_dir)
        drain(stream, out_dir, lambda batch_df, _: batch_sizes.append(batch_df.count()))
    assert len(batch_sizes) == 2 and sum(batch_sizes) == 50 and min(batch_sizes) > 0


def test_batches_respect_byte_limit(spark, make_data, out_dir):
    batch_sizes = []
    data = make_data(staged_records=[staged(record_id) for record_id in range(50)])
    stream = replay_table(spark, data, "staged_records", out_dir, batch_bytes=1)
    drain(stream, out_dir, lambda batch_df, _: batch_sizes.append(batch_df.count()))
    assert len(batch_sizes) >= 4 and sum(batch_sizes) == 50


def test_raises_when_source_file_is_replaced(spark, make_data, out_dir):
    data = make_data(payloads=[make_payload(1, "/a", b"")])
    jobs.stream_fetch_health(spark, data, out_dir)
    pq.write_table(
        create_arrow_table("payloads", [make_payload(n, "/a", b"") for n in (1, 2)]),
        table_path(data, "payloads"),
    )
    with pytest.raises(ReplacedFileError, match="payloads.parquet"):
        jobs.stream_fetch_health(spark, data, out_dir)


def test_raises_when_table_is_overwritten_with_new_file_names(
    spark, make_data, out_dir
):
    data = make_data()
    payloads_df = create_table_df(
        spark,
        "payloads",
        [make_payload(response_id, "/a", b"") for response_id in range(9)],
    )
    payloads_df.repartition(2).write.parquet(
        table_path(data, "payloads"), mode="overwrite"
    )
    assert to_sorted_tuples(
        jobs.stream_fetch_health(spark, data, out_dir), "requests"
    ) == [(9,)]
    payloads_df.repartition(2).write.parquet(
        table_path(data, "payloads"), mode="overwrite"
    )
    with pytest.raises(ReplacedFileError, match="is gone"):
        jobs.stream_fetch_health(spark, data, out_dir)


def test_late_older_publication_does_not_overwrite_latest(spark, feed, out_dir):
    def run_batch(*rows):
        return to_sorted_tuples(
            feed(keep_latest_published, "staged_records", *rows), "record_id"
        )

    assert run_batch(
        staged(1, published_at=day_timestamp(5), source_id=5),
        staged(2, amount=float("nan")),
    ) == [(1,)]
    assert run_batch(staged(3, published_at=day_timestamp(4)), staged(4)) == [(1,)]
    assert run_batch(staged(5, published_at=day_timestamp(5), source_id=4)) == [(5,)]
    assert to_sorted_tuples(
        StoredTable(spark, f"{out_dir}/unusable").read(), "record_id"
    ) == [(2,)]


def test_year_is_emitted_once_complete_and_updated_by_corrections(feed, out_dir):
    def run_batch(*rows):
        return to_sorted_tuples(
            feed(keep_complete_years, "staged_records", *rows), "amount", "completed_at"
        )

    monthly_rows = [
        staged(n, period=month_end(2024, n), source_id=5, received_at=day_timestamp(n))
        for n in range(1, 13)
    ]
    assert run_batch(*monthly_rows[1:], monthly_rows[3]) == []
    assert run_batch(monthly_rows[0], monthly_rows[3]) == [(12, day_timestamp(12))]
    preferred_row = {
        **monthly_rows[11],
        "record_id": 20,
        "source_id": 1,
        "amount": 9.0,
        "received_at": day_timestamp(2),
    }
    assert run_batch(
        preferred_row,
        {**monthly_rows[0], "record_id": 21, "source_id": 9, "amount": 100.0},
    ) == [(20, day_timestamp(11))]
    assert "RocksDB" in Path(out_dir, "progress", "offsets", "0").read_text()


def test_late_record_updates_next_revision_feed_entry(feed):
    def run_batch(*amounts_by_day):
        rows = (
            staged(day, received_at=day_timestamp(day), amount=amount)
            for day, amount in amounts_by_day
        )
        revisions_df = feed(keep_revision_feed, "staged_records", *rows)
        return sorted(
            to_sorted_tuples(revisions_df, "record_id", "change_kind", "old_amount")
        )

    assert run_batch((2, 1.0), (4, 2.0), (6, 2.001), (4, 2.0)) == [
        (2, "new", None),
        (4, "changed", 1),
    ]
    assert run_batch((3, 2.0), (5, 7.0), (2, 1.0)) == [
        (2, "new", None),
        (3, "changed", 1),
        (5, "changed", 2),
        (6, "changed", 7),
    ]
    assert run_batch((1, 1.0))[:2] == [(1, "new", None), (3, "changed", 1)]


def test_late_responses_are_counted_exactly_once(feed):
    dst_gap_timestamp = datetime(2025, 3, 9, 2, 59, 59)
    feed(
        keep_fetch_health,
        "payloads",
        make_payload(1, "/a", b"123", fetched_at=dst_gap_timestamp),
        make_payload(2, "/a", None),
    )
    late_responses = [
        make_payload(n, "/a", b"1", fetched_at=dst_gap_timestamp, status=status)
        for n, status in ((3, 500), (4, None))
    ]
    assert to_sorted_tuples(feed(keep_fetch_health, "payloads", *late_responses)) == [
        (1, datetime(2025, 3, 9, 2), 3, 1, 1, 1, 3),
        (1, datetime(2025, 7, 1, 1), 1, 1, 0, 0, 0),
    ]
