"""Stateful streaming tests: per-key history, and matching links to downloads in any arrival order."""

import hashlib
import os
import random
import time
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from sheetmart.streaming import sql
from sheetmart.streaming.batches import read_parquet_stream
from sheetmart.streaming.catalog import ReportCatalog
from sheetmart.streaming.history import KeyedHistory
from sheetmart.streaming.records import keep_revision_feed
from tests.support.builders import (
    SITE_URL,
    create_arrow_table,
    create_table_df,
    link,
    listing,
    make_payload,
    staged,
)
from tests.support.compare import assert_same_rows, run_sql, to_sorted_tuples


class FileStreamSource:
    """A Parquet table directory that is appended to file by file and streamed one file per micro-batch."""

    def __init__(self, spark, folder, name):
        self._spark = spark
        self._folder = folder / name
        self._name = name
        self._folder.mkdir()

    def add(self, *rows):
        file_index = len(list(self._folder.iterdir()))
        path = self._folder / f"{file_index}.parquet"
        pq.write_table(create_arrow_table(self._name, list(rows)), path)
        # The file source orders files by modification time, so these must be distinct.
        os.utime(path, (time.time() + file_index,) * 2)

    def stream(self):
        return read_parquet_stream(
            self._spark, str(self._folder), self._name, batch_bytes=1
        )


@pytest.fixture
def records(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "staged_records")


@pytest.fixture
def listings(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "listing_responses")


@pytest.fixture
def downloads(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "payloads")


def day_timestamp(day_offset):
    return datetime(2025, 1, 1) + timedelta(day_offset)


def make_listing_payload(response_id, *hrefs, page=1, **overrides):
    content = "".join(link("total", href) for href in hrefs).encode("koi8-r")
    content_type = "text/html; charset=koi8-r"
    return make_payload(
        response_id,
        f"/list/{page}",
        content,
        content_type=content_type,
        fetched_at=day_timestamp(response_id),
        **overrides,
    )


def delete_last_commit(folder):
    commits_dir = Path(folder, "progress", "commits")
    for commit_file in commits_dir.glob(
        f"*{max(int(path.name) for path in commits_dir.glob('[0-9]*'))}*"
    ):
        commit_file.unlink()


def collect_emitted_batches(source, out_dir, **options):
    batches = []
    history = KeyedHistory(
        source.stream().select("publisher_id", "record_id"),
        ["publisher_id"],
        out_dir,
        **options,
    )
    history.drain(
        lambda batch_df, _: batches.append(
            to_sorted_tuples(batch_df, "record_id", "fresh")
        )
    )
    return batches


def test_batch_includes_history_of_its_keys_without_rereading_files(
    records, tmp_path, out_dir
):
    records.add(
        *(staged(record_id, publisher_id=record_id // 2) for record_id in range(2000))
    )
    assert list(map(len, collect_emitted_batches(records, out_dir))) == [2000]
    # Corrupt the existing files so that any attempt to reread them fails.
    for path in tmp_path.rglob("*.parquet"):
        path.write_bytes(b"spoiled")
    records.add(staged(5000, publisher_id=7))
    for _ in range(2):
        assert collect_emitted_batches(records, out_dir) == [
            [(14, False), (15, False), (5000, True)]
        ]
        delete_last_commit(f"{out_dir}/history")


def test_hot_key_emits_full_history_but_stores_only_a_pointer_in_state(
    spark, records, out_dir
):
    records.add(*map(staged, range(50)), staged(99, publisher_id=2))
    collect_emitted_batches(records, out_dir, rows_per_key=3)
    records.add(staged(50))
    assert collect_emitted_batches(records, out_dir, rows_per_key=3) == [
        [(record_id, record_id == 50) for record_id in range(51)]
    ]
    state_df = (
        spark.read.format("statestore")
        .load(f"{out_dir}/history/progress")
        .select("value.*")
    )
    assert max(len(value) for value, in state_df.collect()) < 400


def test_revision_feed_matches_sql_on_skewed_keys(
    records, make_data, out_dir, like_a_cluster
):
    rng = random.Random(1)
    rows = [
        staged(
            n,
            publisher_id=max(rng.randrange(-60, 60), 1),
            received_at=day_timestamp(rng.randrange(90)),
            amount=n % 3 / 2,
        )
        for n in range(2400)
    ]
    for batch in (rows[:1000], rows[900:2390], rows[2380:]):
        records.add(*batch)
        feed_df = keep_revision_feed(records.stream(), out_dir)
    assert_same_rows(
        feed_df, run_sql(sql.REVISION_FEED, make_data(staged_records=rows))
    )


def test_catalog_matches_links_to_downloads_in_any_order_and_tracks_withdrawals(
    spark, listings, downloads, out_dir
):
    pages_df = create_table_df(
        spark, "listing_pages", [listing(1, link("total", "/stored")), listing(2, None)]
    )

    def run_catalog():
        ReportCatalog(pages_df, out_dir).run(listings.stream(), downloads.stream())
        delete_last_commit(out_dir)
        catalog_df = ReportCatalog(pages_df, out_dir).read()
        return {
            url.removeprefix(SITE_URL): rest
            for url, *rest in to_sorted_tuples(catalog_df.drop("mart", "publisher_id"))
        }

    old_hash, new_hash = (
        hashlib.sha256(content).hexdigest() for content in (b"old", b"new")
    )
    listings.add(make_listing_payload(5, "/a"))
    downloads.add(make_payload(1, "/b", b"old", fetched_at=day_timestamp(1)))
    listings.add(make_listing_payload(6, "/a", "/b"))
    downloads.add(make_payload(2, "/a", b"new", fetched_at=day_timestamp(9)))
    assert run_catalog() == {
        "/a": [
            day_timestamp(5),
            day_timestamp(6),
            False,
            2,
            day_timestamp(9),
            new_hash,
        ],
        "/b": [
            day_timestamp(6),
            day_timestamp(6),
            False,
            1,
            day_timestamp(1),
            old_hash,
        ],
    }

    listings.add(
        make_listing_payload(7),
        make_listing_payload(2, "/a", "/c"),
        make_listing_payload(3, "/b", page=2),
        make_listing_payload(8, "/a", status=500),
    )
    failed_downloads = make_payload(4, "/b", None), make_payload(
        5, "/c", b"", status=404
    )
    downloads.add(
        make_payload(3, "/a", b"old", fetched_at=day_timestamp(2)), *failed_downloads
    )
    assert run_catalog() == {
        "/a": [day_timestamp(2), day_timestamp(6), True, 2, day_timestamp(9), new_hash],
        "/b": [
            day_timestamp(3),
            day_timestamp(6),
            False,
            1,
            day_timestamp(1),
            old_hash,
        ],
        "/c": [day_timestamp(2), day_timestamp(2), True, None, None, None],
    }
