"""Compare the page and workbook parsing jobs with a pure-Python reference implementation on the sample tables."""

import hashlib
import math
from collections import Counter
from datetime import datetime
from itertools import count

import pytest

from sheetmart import jobs
from sheetmart.marts import DEFAULT_LOAD_TIME, MARTS, TOTAL
from sheetmart.sources.charsets import decode_page
from tests.support import plain
from tests.support.compare import assert_same_rows
from tests.support.documents import sample_workbook


def get_next_package_id(data_dir, mart):
    return max(row["package_id"] for row in plain.table(data_dir, mart.table)) + 1


def to_package_rows(mart, figures, package_id):
    assert figures
    load_metadata = {"package_id": package_id, "load_date": DEFAULT_LOAD_TIME}
    rows = (
        {
            **f,
            **load_metadata,
            mart.amount_column: f["amount"],
            mart.rate_column: f["rate"],
        }
        for f in figures
    )
    return [{name: row[name] for name in mart.columns} for row in rows]


def drop_column(rows, column):
    return [
        {name: value for name, value in row.items() if name != column} for row in rows
    ]


def get_readable_downloads(data_dir):
    downloads = filter(
        plain.is_ok, plain.sort_by_fetch_time(plain.table(data_dir, "payloads"))
    )
    return [
        (row, sample_workbook(row["content"]))
        for row in downloads
        if sample_workbook(row["content"])
    ]


def get_successful_rows_with_content(data_dir, table_name):
    return [
        row
        for row in plain.table(data_dir, table_name)
        if plain.is_ok(row) and row["content"] is not None
    ]


def apply_response_to_page(page, response):
    return {
        **page,
        "status": response["status"],
        "html": decode_page(response["content"], response["content_type"]),
    }


def compute_workbook_yields(data_dir, mart):
    responses = plain.get_latest_responses(plain.table(data_dir, "payloads"))
    type_codes = plain.load_type_codes(data_dir, mart)
    seen_keys, workbook_stats = set(), []
    for link, sheets in plain.resolve_links(plain.links(data_dir, mart), responses):
        if (column_count := plain.amount_columns(mart, sheets, type_codes)) is not None:
            facts = plain.facts(mart, link["publisher_id"], sheets, type_codes)
            new_keys = {
                (f["publisher_id"], f["period"], f["type"]) for f in facts
            } - seen_keys
            seen_keys |= new_keys
            workbook_stats.append(
                {
                    **{
                        name: link[name]
                        for name in (
                            "mart",
                            "listing_id",
                            "link_pos",
                            "publisher_id",
                            "url",
                        )
                    },
                    "amount_columns": column_count,
                    "facts": len(facts),
                    "months": len({f["period"] for f in facts}),
                    "published": len(new_keys),
                }
            )
    return workbook_stats


def test_change_feed_reports_revisions_once(spark, data_dir, tmp_path):
    def get_rounded_values(row):
        return [
            None if row[name] is None else round(row[name] * 100)
            for name in TOTAL.values
        ]

    failed_publisher_ids = {
        page["publisher_id"]
        for page in plain.table(data_dir, "listing_pages")
        if not plain.is_ok(page)
    }
    snapshot = plain.build_snapshot_rows(data_dir)
    expected = []
    for row in to_package_rows(
        TOTAL, plain.extract_site_figures(data_dir, "total", change_check=True), 1
    ):
        previous_row = snapshot.get((row["publisher_id"], row["period"], row["type"]))
        if row["publisher_id"] not in failed_publisher_ids and (
            previous_row is None
            or get_rounded_values(previous_row) != get_rounded_values(row)
        ):
            expected.append(
                {**row, "change_kind": "changed" if previous_row else "new"}
            )
    assert {row["change_kind"] for row in expected} == {"new", "changed"}

    assert_same_rows(jobs.total_change_feed(spark, data_dir, str(tmp_path)), expected)
    assert jobs.total_change_feed(spark, data_dir, str(tmp_path)).count() == 0


def test_layout_change_alerts_match_month_over_month_comparison(spark, data_dir):
    def get_column_counts_as_of(mart, month):
        payloads_to_date = [
            row
            for row in payloads
            if (row["fetched_at"].year, row["fetched_at"].month) <= month
        ]
        workbooks = plain.resolve_links(
            plain.links(data_dir, mart), plain.get_latest_responses(payloads_to_date)
        )
        counts = (
            (
                link,
                plain.amount_columns(
                    mart, sheets, plain.load_type_codes(data_dir, mart)
                ),
            )
            for link, sheets in workbooks
        )
        return {
            (link["publisher_id"], link["url"]): column_count
            for link, column_count in counts
            if column_count is not None
        }

    payloads = plain.table(data_dir, "payloads")
    expected = []
    months = sorted(
        {(row["fetched_at"].year, row["fetched_at"].month) for row in payloads}
    )
    for mart in MARTS:
        monthly_counts = [get_column_counts_as_of(mart.name, month) for month in months]
        for month, previous, current in zip(
            months, [{}, *monthly_counts], monthly_counts
        ):
            alerts = {
                key: "narrowed"
                for key in current
                if current[key] < previous.get(key, 0)
            }
            alerts |= {
                key: "empty"
                for key in current
                if current[key] == 0 != previous.get(key)
            }
            alerts |= {key: "lost" for key in previous if key not in current}
            alert_counts, workbook_counts = (
                Counter(publisher_id for publisher_id, _ in keys)
                for keys in (alerts, previous | current)
            )
            expected += [
                {
                    "mart": mart.name,
                    "publisher_id": publisher_id,
                    "load_date": datetime(*month, 1, 1),
                    "url": url,
                    "alert": alert,
                    "previous_columns": previous.get((publisher_id, url)),
                    "amount_columns": current.get((publisher_id, url)),
                    "publisher_share": alert_counts[publisher_id]
                    / workbook_counts[publisher_id],
                }
                for (publisher_id, url), alert in alerts.items()
            ]
    assert expected
    assert_same_rows(
        jobs.layout_change_alerts(spark, data_dir).drop("sha256", "previous_sha256"),
        expected,
    )
