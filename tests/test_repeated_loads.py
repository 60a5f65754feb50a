"""Tests for consecutive and concurrent loads on synthetic sites: request retries, decode caching and idempotency."""

import time
from collections import Counter
from dataclasses import replace
from datetime import datetime
from functools import partial
from pathlib import Path
from threading import Barrier

import pytest

from sheetmart import jobs
from sheetmart.cli import main
from sheetmart.concurrency import run_concurrently
from sheetmart.functions.web import WORKBOOK_CONTENT_TYPE
from sheetmart.layouts.presets import AGRI_LAYOUT, INDUSTRY_LAYOUT, TOTAL_LAYOUT
from sheetmart.plans.sites.harvest import Sources
from sheetmart.plans.sites.loads import LoadReport, load_from_sites
from sheetmart.sinks.packages import FolderPackageTable, Run
from sheetmart.sinks.stored import StoredTable
from sheetmart.sources import decoded
from sheetmart.sources.downloads import ResponseLog, download
from sheetmart.sources.retries import RetryPolicy
from sheetmart.sources.sites import LiveSiteClient
from tests.support.builders import (
    SITE_URL,
    make_agri_sheet,
    make_industry_sheet,
    link,
    listing,
    make_payload,
    make_total_sheets,
    xlsx,
)
from tests.support.compare import to_sorted_tuples
from tests.support.watch import jobs_of

WORKBOOKS_BY_AMOUNT = {
    amount: xlsx({"Выдано": make_industry_sheet({amount // 10: amount})})
    for amount in (10, 20, 21, 30)
}
THREE_MONTH_WORKBOOK = xlsx({"Выдано": make_industry_sheet({1: 5, 2: 5, 3: 5})})
RENAMED_HEADER_WORKBOOK = xlsx(
    {"Выдано": {**make_industry_sheet({1: 5}), 4: [None, "Объём"]}}
)


@pytest.fixture
def decodings(monkeypatch):
    """Record the content of every file passed to the workbook decoder."""
    decoded_contents = []
    original_decode = decoded.decode_workbooks

    def spy_decode(files_df, sheets):
        decoded_contents.extend(
            content for content, in to_sorted_tuples(files_df, "content")
        )
        return original_decode(files_df, sheets)

    monkeypatch.setattr(decoded, "decode_workbooks", spy_decode)
    return decoded_contents


def load(layout, sources, out_dir, month=7):
    table = FolderPackageTable(
        sources.pages.sparkSession, layout.mart, f"{out_dir}/packages"
    )
    return load_from_sites(
        layout, sources, table, Run.of("sites", datetime(2025, month, 1)), out_dir
    )


def make_industry_site(make_data, *payloads):
    page = listing(1, "".join(link("industry", f"/{name}") for name in "abcd"))
    return make_data(listing_pages=[page], payloads=list(payloads))


def make_payload_in_month(month, response_id, href, content, **overrides):
    return make_payload(
        response_id,
        href,
        content,
        fetched_at=datetime(2025, month, 30, 23, 59, 59),
        **overrides,
    )


def make_stub_transport(log_dir, statuses_by_url):
    """Build a stub transport that returns each URL's statuses in order, then repeats the last one."""
    workbook = xlsx(make_total_sheets())

    def transport(url, timeout):
        call_log = log_dir / url.replace("/", "_")
        with call_log.open("a") as file:
            file.write(f"{time.time()}\n")
        statuses = statuses_by_url[url]
        if (
            status := statuses[
                min(len(call_log.read_text().split()), len(statuses)) - 1
            ]
        ) is None:
            raise ConnectionResetError("reset")
        return status, WORKBOOK_CONTENT_TYPE, None, workbook

    return transport


def test_incremental_load_decodes_only_changed_content_and_matches_full_load(
    spark, make_data, out_dir, decodings
):
    july_payloads = [
        make_payload(1, "/a", WORKBOOKS_BY_AMOUNT[10]),
        make_payload(2, "/b", WORKBOOKS_BY_AMOUNT[20]),
        make_payload(3, "/c", b"no workbook"),
    ]
    jobs.industry_site_load(
        spark,
        make_industry_site(
            make_data, *july_payloads, make_payload(4, "/d", WORKBOOKS_BY_AMOUNT[10])
        ),
        out_dir,
    )
    assert Counter(decodings) == Counter(
        [WORKBOOKS_BY_AMOUNT[10], WORKBOOKS_BY_AMOUNT[20], b"no workbook"]
    )

    decodings.clear()
    new_payloads = [
        make_payload(5, "/a", None, status=404),
        make_payload(6, "/b", WORKBOOKS_BY_AMOUNT[21]),
        make_payload(7, "/d", WORKBOOKS_BY_AMOUNT[10]),
    ]
    data_dir = make_industry_site(make_data, *july_payloads, *new_payloads)
    august_rows = to_sorted_tuples(
        jobs.industry_site_load(spark, data_dir, out_dir, datetime(2025, 8, 1)).drop(
            "package_id"
        )
    )
    assert decodings == [WORKBOOKS_BY_AMOUNT[21]]
    assert august_rows == to_sorted_tuples(
        jobs.industry_site_load(spark, data_dir, None, datetime(2025, 8, 1)).drop(
            "package_id"
        )
    )
    rejects = StoredTable(spark, f"{out_dir}/industry/rejects")
    assert to_sorted_tuples(
        rejects.read(rejects.parts()[-1:]).filter("scope != 'row'"),
        "source_id",
        "reason",
    ) == [
        (f"{SITE_URL}/a", "http_error"),
        (f"{SITE_URL}/c", "unreadable"),
    ]


def test_interrupted_decode_is_not_cached(spark, make_data, out_dir, monkeypatch):
    def interrupt(*_):
        raise InterruptedError

    jobs.industry_site_load(
        spark,
        make_industry_site(make_data, make_payload(1, "/a", WORKBOOKS_BY_AMOUNT[10])),
        out_dir,
        datetime(2025, 6, 1),
    )
    data_dir = make_industry_site(
        make_data,
        make_payload(1, "/a", WORKBOOKS_BY_AMOUNT[10]),
        make_payload(2, "/b", WORKBOOKS_BY_AMOUNT[20]),
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(decoded, "decode_workbooks", interrupt)
        jobs.industry_site_load(spark, data_dir, out_dir)
    assert to_sorted_tuples(
        jobs.industry_site_load(spark, data_dir, out_dir), "issued_loan_sum"
    ) == [(10,), (20,)]


def test_concurrent_loads_do_not_cause_double_counting_in_next_load(
    spark, make_data, out_dir, monkeypatch
):
    decode_barrier = Barrier(2, timeout=120)
    original_decode = decoded.decode_workbooks
    full_year_workbook = xlsx(
        {"Выдано": make_agri_sheet(dict.fromkeys(range(1, 13), 10))}
    )
    data_dir = make_data(
        listing_pages=[listing(1, link("agri", "/a"))],
        payloads=[make_payload(1, "/a", full_year_workbook)],
    )

    def load_at(hour):
        package_df = jobs.agri_site_load(
            spark, data_dir, out_dir, datetime(2025, 7, 1, hour)
        )
        return to_sorted_tuples(
            package_df.filter("period_type = 'year' AND type = 1"),
            "package_id",
            "agricultural_industry",
        )

    def decode_after_barrier(*args):
        decode_barrier.wait()
        return original_decode(*args)

    with monkeypatch.context() as patch:
        patch.setattr(decoded, "decode_workbooks", decode_after_barrier)
        assert sorted(
            run_concurrently(spark, partial(load_at, 1), partial(load_at, 2))
        ) == [[(1, 120)], [(2, 120)]]
    assert (
        decoded.DecodedWorkbookCache(
            spark, f"{out_dir}/agri/decoded", AGRI_LAYOUT.sheets
        )
        .catalogue()
        .count()
        == 2
    )
    assert load_at(3) == [(3, 120)]


def test_backfill_adds_missing_packages_and_decodes_each_workbook_once(
    spark, make_data, out_dir, decodings, monkeypatch
):
    def backfill(*payloads):
        packages_df = jobs.warehouse_backfill(
            spark, make_industry_site(make_data, *payloads), out_dir
        )
        return to_sorted_tuples(
            packages_df.selectExpr("package_id", "month(load_date)", "amount")
        )

    def fail_on_second_package(table, df, package_id, run):
        if package_id == 2:
            raise InterruptedError
        original_append(table, df, package_id, run)

    original_append = FolderPackageTable.append
    initial_payloads = [
        make_payload_in_month(1, 1, "/a", None, status=500),
        make_payload_in_month(3, 2, "/a", WORKBOOKS_BY_AMOUNT[10]),
        make_payload_in_month(4, 3, "/b", WORKBOOKS_BY_AMOUNT[20]),
        make_payload_in_month(4, 4, "/c", WORKBOOKS_BY_AMOUNT[10]),
        make_payload_in_month(4, 5, "/unlinked", WORKBOOKS_BY_AMOUNT[30]),
    ]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FolderPackageTable, "append", fail_on_second_package)
        backfill(*initial_payloads)
    assert backfill(*initial_payloads) == [(1, 3, 10), (2, 4, 10), (2, 4, 20)]
    no_response_payloads = [
        make_payload_in_month(5, response_id, href, None, status=None)
        for response_id, href in ((7, "/a"), (8, "/c"))
    ]
    may_payloads = [
        make_payload_in_month(5, 6, "/b", WORKBOOKS_BY_AMOUNT[21]),
        *no_response_payloads,
    ]
    assert backfill(*initial_payloads, *may_payloads) == [
        (1, 3, 10),
        (2, 4, 10),
        (2, 4, 20),
        (3, 5, 21),
    ]
    assert decodings == [
        WORKBOOKS_BY_AMOUNT[10],
        WORKBOOKS_BY_AMOUNT[20],
        WORKBOOKS_BY_AMOUNT[21],
    ]
    rejects = StoredTable(spark, f"{out_dir}/backfill/industry/rejects")
    assert [
        rejects.read([part]).filter("scope = 'link'").count()
        for part in rejects.parts()
    ] == [4, 3, 1, 3]


def test_load_reports_amount_columns_and_rerun_returns_same_report_without_spark_jobs(
    spark, make_data, out_dir
):
    narrowed_workbook = xlsx(
        {
            "Выдано": {
                **make_industry_sheet({1: 5, 2: 5, 3: 5}),
                4: [None, "Сумма", "Доля", "Объём"],
            }
        }
    )
    standard_workbook = xlsx({"Выдано": make_industry_sheet({1: 1, 13: None, 3: 3})})
    data_dir = make_industry_site(
        make_data,
        make_payload(1, "/a", standard_workbook),
        make_payload(2, "/b", narrowed_workbook),
    )
    sources = Sources.recorded(spark, data_dir)
    report = load(INDUSTRY_LAYOUT, sources, out_dir)
    assert report == LoadReport(
        1, links=4, loaded=2, refused=0, workbooks=2, amount_columns=4, rejects=8
    )
    workbook_log_df = StoredTable(spark, f"{out_dir}/workbooks").read()
    assert to_sorted_tuples(workbook_log_df, "url", "amount_columns") == [
        (f"{SITE_URL}/a", 3),
        (f"{SITE_URL}/b", 1),
    ]

    with jobs_of(spark) as spark_jobs:
        assert load(INDUSTRY_LAYOUT, sources, out_dir) == report
    assert spark_jobs == []
    for counts_file in Path(out_dir).rglob("_counts.json"):
        counts_file.unlink()
    assert load(INDUSTRY_LAYOUT, sources, out_dir) == report


def test_alerts_are_raised_once_in_month_of_layout_change(
    spark, make_data, out_dir, decodings
):
    def get_alerts(*payloads):
        alerts_df = jobs.layout_change_alerts(
            spark, make_industry_site(make_data, *payloads), out_dir
        )
        select_exprs = (
            "month(load_date)",
            "right(url, 1)",
            "alert",
            "previous_columns",
            "amount_columns",
            "publisher_share",
        )
        return to_sorted_tuples(alerts_df.selectExpr(*select_exprs))

    march_payloads = [
        make_payload_in_month(3, response_id, f"/{name}", THREE_MONTH_WORKBOOK)
        for response_id, name in enumerate("abc")
    ]
    april_payloads = [
        make_payload_in_month(4, 4, "/a", WORKBOOKS_BY_AMOUNT[10]),
        make_payload_in_month(4, 5, "/b", None, status=404),
        make_payload_in_month(4, 6, "/d", RENAMED_HEADER_WORKBOOK),
    ]
    april_alerts = [
        (4, "a", "narrowed", 3, 1, 0.75),
        (4, "b", "lost", 3, None, 0.75),
        (4, "d", "empty", None, 0, 0.75),
    ]
    assert get_alerts(*march_payloads, *april_payloads) == april_alerts
    july_payloads = [
        make_payload_in_month(7, 7, "/a", THREE_MONTH_WORKBOOK),
        make_payload_in_month(7, 8, "/c", RENAMED_HEADER_WORKBOOK),
    ]
    assert get_alerts(*march_payloads, *april_payloads, *july_payloads) == [
        *april_alerts,
        (7, "c", "empty", 3, 0, 1 / 3),
    ]
    assert Counter(decodings) == Counter(
        [THREE_MONTH_WORKBOOK, WORKBOOKS_BY_AMOUNT[10], RENAMED_HEADER_WORKBOOK]
    )


def test_monthly_command_stores_and_reports_alerts(spark, make_data, out_dir, capsys):
    def run_monthly_command(month, *payloads):
        data_dir = make_industry_site(make_data, *payloads)
        main(
            [
                "monthly",
                "--data",
                data_dir,
                "--out",
                out_dir,
                "--marts",
                "industry",
                "--load-time",
                f"2025-0{month}-01",
            ]
        )
        return capsys.readouterr().out.splitlines()[1:]

    assert (
        run_monthly_command(
            7,
            make_payload(1, "/a", THREE_MONTH_WORKBOOK),
            make_payload(2, "/b", THREE_MONTH_WORKBOOK),
        )
        == []
    )
    assert run_monthly_command(8, make_payload(3, "/a", RENAMED_HEADER_WORKBOOK)) == [
        "Layout alerts of mart industry: {'lost': 1, 'empty': 1}"
    ]
    alerts_df = StoredTable(spark, f"{out_dir}/industry/layout_alerts").read()
    assert to_sorted_tuples(alerts_df, "url", "alert", "publisher_share") == [
        (f"{SITE_URL}/a", "empty", 1),
        (f"{SITE_URL}/b", "lost", 1),
    ]


def test_report_loads_after_retry_and_all_attempts_are_logged(
    spark, make_data, tmp_path, out_dir
):
    statuses_by_url = {
        f"{SITE_URL}/a": [503, 200],
        f"{SITE_URL}/gone": [404, 200],
        f"{SITE_URL}/down": [None, 502],
    }
    data_dir = make_data(
        listing_pages=[
            listing(
                1,
                "".join(
                    link("total", url.removeprefix(SITE_URL)) for url in statuses_by_url
                ),
            )
        ]
    )
    client = LiveSiteClient(
        transport=make_stub_transport(tmp_path, statuses_by_url),
        retries=RetryPolicy(first_pause=0.01),
    )
    assert (
        load(
            TOTAL_LAYOUT,
            replace(Sources.recorded(spark, data_dir), sites=client),
            out_dir,
        ).loaded
        == 3
    )
    attempts = to_sorted_tuples(
        ResponseLog(spark, f"{out_dir}/answers").read(), "url", "attempt", "status"
    )
    assert [(url.removeprefix(SITE_URL), *response) for url, *response in attempts] == [
        ("/a", 1, 503),
        ("/a", 2, 200),
        ("/down", 1, None),
        ("/down", 2, 502),
        ("/down", 3, 502),
        ("/gone", 1, 404),
    ]
    link_rejects_df = (
        StoredTable(spark, f"{out_dir}/rejects").read().filter("scope = 'link'")
    )
    assert to_sorted_tuples(link_rejects_df, "raw", "reason") == [
        (f"{SITE_URL}/down", "http_error"),
        (f"{SITE_URL}/gone", "http_error"),
    ]


def test_backoff_grows_with_site_failure_rate(spark, tmp_path, out_dir):
    statuses_by_url = {f"https://down.example/{n}": [503, 200] for n in range(4)}
    statuses_by_url |= {
        f"https://shaky.example/{n}": [200] if n else [429, 200] for n in range(10)
    }
    retry_policy = RetryPolicy(attempts=2, first_pause=3)
    urls_df = spark.createDataFrame(zip(statuses_by_url), "url string")
    responses_df = download(
        urls_df,
        LiveSiteClient(
            transport=make_stub_transport(tmp_path, statuses_by_url),
            retries=retry_policy,
        ),
        out_dir,
    )
    assert to_sorted_tuples(responses_df, "url", "status") == [
        (url, 200) for url in sorted(statuses_by_url)
    ]

    delays = dict(
        to_sorted_tuples(
            retry_policy.next_requests(ResponseLog(spark, out_dir).read()),
            "url",
            "pause",
        )
    )
    assert delays == pytest.approx(
        {**dict.fromkeys(list(statuses_by_url)[:4], 6), "https://shaky.example/0": 3.3}
    )
    for url, delay in delays.items():
        first_call_time, second_call_time = map(
            float, (tmp_path / url.replace("/", "_")).read_text().split()
        )
        assert second_call_time - first_call_time > delay - 0.5


def test_backoff_doubles_or_honors_retry_after_up_to_max_delay(spark):
    failures_df = spark.sql("""
        SELECT 'a' AS url, NULL AS site_root, int(id) AS attempt, 1 AS response_id, 500 AS status, '' AS error,
               localtimestamp() AS fetched_at FROM range(1, 6)""")

    def get_delays(retry_after):
        responses_df = failures_df.selectExpr(
            "*", f"string({retry_after}) AS retry_after"
        )
        return to_sorted_tuples(
            RetryPolicy(attempts=5, first_pause=1, longest_pause=10).next_requests(
                responses_df
            ),
            "attempt",
            "pause",
        )

    assert (
        get_delays("NULL") == get_delays("'soon'") == [(2, 2), (3, 4), (4, 8), (5, 10)]
    )
    assert get_delays("5") == [(2, 5), (3, 5), (4, 8), (5, 10)] and get_delays("3600")[
        0
    ] == (2, 10)


def test_retry_after_accepts_http_date(spark):
    expected_delays = {
        "Tue, 01 Jul 2025 01:00:42 GMT": 42,
        "Wed, 02 Jul 2025 01:00:00 GMT": 60,
        "Mon, 30 Jun 2025 01:00:42 GMT": 2,
        "Tue, 31 Sep 2025 01:00:42 GMT": 2,
        "Tue, 01 Abc 2025 25:00:42 GMT": 2,
    }
    failures_df = spark.createDataFrame(
        zip(expected_delays, expected_delays), "url string, site_root string"
    ).selectExpr(
        "*",
        "url AS retry_after",
        "1 AS attempt",
        "1 AS response_id",
        "503 AS status",
        "'' AS error",
    )
    responses_df = failures_df.selectExpr(
        "*", "TIMESTAMP_NTZ '2025-07-01 01:00:00' AS fetched_at"
    )
    assert (
        dict(
            to_sorted_tuples(
                RetryPolicy(first_pause=1).next_requests(responses_df), "url", "pause"
            )
        )
        == expected_delays
    )


def test_malformed_urls_are_not_retried(spark, out_dir):
    malformed_urls_df = spark.sql(
        "SELECT explode(array('ftp://site.example', NULL)) AS url"
    )
    assert to_sorted_tuples(
        download(malformed_urls_df, LiveSiteClient(retries=RetryPolicy()), out_dir),
        "attempt",
    ) == [(1,), (1,)]


def test_live_landing_page_is_decoded_with_declared_charset(spark, make_data, out_dir):
    responses = {
        f"{SITE_URL}/landing": (
            "text/html; charset=windows-1251",
            None,
            '<a href="/отчёт.xlsx">'.encode("windows-1251"),
        ),
        f"{SITE_URL}/отчёт.xlsx": (
            WORKBOOK_CONTENT_TYPE,
            None,
            xlsx(make_total_sheets()),
        ),
    }
    client = LiveSiteClient(
        transport=lambda url, _: (
            (200, *responses[url]) if url in responses else (404, None, None, b"")
        )
    )
    sources = Sources.recorded(
        spark, make_data(listing_pages=[listing(1, link("total", "/landing"))])
    )
    assert load(TOTAL_LAYOUT, replace(sources, sites=client), out_dir).loaded == 3
