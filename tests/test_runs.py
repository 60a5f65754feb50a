"""End-to-end load tests on a small synthetic site: precedence, rejects, failures and restarts."""

import json
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sheetmart import jobs
from sheetmart.cli import main
from sheetmart.marts import AGRI, DEFAULT_LOAD_TIME, MARTS, TOTAL
from sheetmart.plans.sites.harvest import Sources
from sheetmart.plans.sites.monthly import LoadOutcome, run_log, run_monthly_loads
from sheetmart.sinks.database import Database, SqlPackageTable
from sheetmart.sinks.packages import EmptyLoadError, FolderPackageTable
from sheetmart.sinks.stored import StoredTable
from sheetmart.sources.tables import table_path
from tests.support import plain
from tests.support.builders import (
    SITE_URL,
    make_agri_sheet,
    create_arrow_table,
    make_industry_sheet,
    link,
    listing,
    make_payload,
    make_total_row,
    make_total_sheets,
    xlsx,
)
from tests.support.compare import to_sorted_tuples

HTML_CONTENT_TYPE = "text/html"


@pytest.fixture
def site(make_data):
    return make_data(
        listing_pages=[
            listing(1, "".join(link(mart.name, f"/{mart.name}") for mart in MARTS))
        ],
        payloads=[
            make_payload(1, "/agri", xlsx({"Выдано": make_agri_sheet({1: 10})})),
            make_payload(
                2, "/industry", xlsx({"Выдано": make_industry_sheet({1: 10})})
            ),
            make_payload(3, "/total", xlsx(make_total_sheets())),
        ],
    )


def test_duplicate_link_counts_twice_in_yearly_total_of_linking_publisher_only(
    spark, make_data
):
    data_dir = make_data(
        listing_pages=[
            listing(1, link("agri", "/a") * 2),
            listing(2, link("agri", "/a"), publisher_id=2),
        ],
        payloads=[
            make_payload(
                1,
                "/a",
                xlsx({"Выдано": make_agri_sheet(dict.fromkeys(range(1, 13), 10))}),
                publisher_id=9,
            )
        ],
    )
    yearly_df = jobs.agri_site_load(spark, data_dir).filter(
        "period_type = 'year' AND type = 1"
    )
    assert to_sorted_tuples(
        yearly_df, "publisher_id", "package_id", "agricultural_industry"
    ) == [(1, 1, 240), (2, 1, 120)]


def test_each_report_failure_mode_is_rejected_without_affecting_other_reports(
    spark, make_data
):
    workbook = xlsx(make_total_sheets())
    payloads = [
        make_payload(
            1, "/landing", b'<a href="/hidden.xlsx">', content_type=HTML_CONTENT_TYPE
        ),
        make_payload(
            2, "/hidden.xlsx", workbook, content_type="application/octet-stream"
        ),
        make_payload(3, "/refused", workbook, fetched_at=datetime(2025, 6, 1)),
        make_payload(4, "/refused", b"", status=503),
        make_payload(5, "/silent", None, status=None),
        make_payload(6, "/no-link", None, content_type=HTML_CONTENT_TYPE),
        make_payload(
            7, "/dead-end", b'<a href="/gone.xlsx">', content_type=HTML_CONTENT_TYPE
        ),
        make_payload(8, "/cut", workbook[:-30]),
        make_payload(
            9, "/one-sheet", xlsx({"Выдано": {0: ["x"]}, "Объёмы": {0: ["x"]}})
        ),
        make_payload(10, "/dash", xlsx(make_total_sheets("-", label="02.24"))),
        make_payload(
            11, "/blank-rates", xlsx({**make_total_sheets(label="03.24"), "Ставки": {}})
        ),
    ]
    hrefs = ["/unknown", *{row["url"].removeprefix(SITE_URL) for row in payloads}]
    data_dir = make_data(
        listing_pages=[listing(1, "".join(link("total", href) for href in hrefs))],
        payloads=payloads,
    )

    loaded_rows = to_sorted_tuples(
        jobs.total_site_load(spark, data_dir).filter("type = 2"),
        "period",
        "rate_percentage",
    )
    assert {period.month: rate for period, rate in loaded_rows} == {1: 18.5}
    rejects = to_sorted_tuples(
        jobs.site_load_rejects(spark, data_dir).filter("scope != 'row'"),
        "url",
        "reason",
    )
    assert [(url.removeprefix(SITE_URL), reason) for url, reason in rejects] == [
        ("/blank-rates", "no_rates_sheet"),
        ("/cut", "unreadable"),
        ("/dash", "bad_amount"),
        ("/gone.xlsx", "target_failed"),
        ("/hidden.xlsx", "not_a_workbook"),
        ("/no-link", "no_workbook_link"),
        ("/one-sheet", "no_rates_sheet"),
        ("/refused", "http_error"),
        ("/silent", "no_answer"),
        ("/unknown", "unknown_url"),
    ]


def test_failed_load_is_isolated_and_restart_reruns_only_that_load(
    spark, site, out_dir, monkeypatch
):
    def fail(*_):
        raise OSError("disk full")

    sources = Sources.recorded(spark, site)
    tables = [
        FolderPackageTable(spark, mart, f"{out_dir}/{mart.table}") for mart in MARTS
    ]
    with monkeypatch.context() as patch:
        patch.setattr(tables[0], "append", fail)
        first_outcomes = run_monthly_loads(sources, tables, DEFAULT_LOAD_TIME, out_dir)
    second_outcomes = run_monthly_loads(sources, tables, DEFAULT_LOAD_TIME, out_dir)

    assert [outcome.status for outcome in first_outcomes] == [
        "failed",
        "published",
        "published",
    ]
    assert [outcome.status for outcome in second_outcomes] == [
        "published",
        "already_published",
        "already_published",
    ]
    assert [
        replace(outcome, status="published") for outcome in second_outcomes[1:]
    ] == first_outcomes[1:]
    assert [to_sorted_tuples(table.read(), "package_id") for table in tables] == [
        [(1,)] * 2,
        [(1,)],
        [(1,)] * 3,
    ]
    assert to_sorted_tuples(
        run_log(spark, out_dir, "agri").read(),
        "status",
        "links",
        "loaded",
        "refused",
        "error",
    ) == [
        ("failed", None, None, None, "disk full"),
        ("published", 1, 2, 0, None),
    ]


def test_corrupt_unused_sheet_does_not_affect_load(spark, make_data):
    content = xlsx(
        {
            "Выдано": make_industry_sheet({1: 10}),
            "Пояснения": {2**30: ["below the last row of any sheet"]},
        }
    )
    data_dir = make_data(
        listing_pages=[listing(1, link("industry", "/a"))],
        payloads=[make_payload(1, "/a", content)],
    )
    assert jobs.workbook_cells(spark, data_dir).isEmpty()
    assert to_sorted_tuples(
        jobs.industry_site_load(spark, data_dir), "issued_loan_sum"
    ) == [(10,)]


def test_failed_listing_pages_are_rejected_in_every_mart(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    failed_pages = [
        page for page in plain.table(data_dir, "listing_pages") if not plain.is_ok(page)
    ]
    rejects_df = jobs.site_load_rejects(spark, data_dir).filter("scope = 'page'")
    assert failed_pages and to_sorted_tuples(
        rejects_df, "mart", "url", "reason"
    ) == sorted(
        (mart.name, page["url"], "http_error" if page["status"] else "no_answer")
        for mart in MARTS
        for page in failed_pages
    )


@pytest.mark.parametrize("in_database", [False, True])
def test_restart_logs_stored_package_even_if_site_changed(
    spark, site, make_data, out_dir, in_database
):
    def open_table():
        if not in_database:
            return FolderPackageTable(spark, TOTAL, f"{out_dir}/packages")
        table = SqlPackageTable(spark, TOTAL, Database.sqlite(out_dir), "lending")
        table.create("CHECK (type != 3)")
        return table

    def append_then_interrupt(df, package_id, run):
        open_table().append(
            df.filter("type = 1") if in_database else df, package_id, run
        )
        raise InterruptedError

    failing_table = open_table()
    failing_table.append = append_then_interrupt
    run_monthly_loads(
        Sources.recorded(spark, site), [failing_table], DEFAULT_LOAD_TIME, out_dir
    )
    changed_site = make_data(listing_pages=[listing(1, link("total", "/gone") * 5)])
    (outcome,) = run_monthly_loads(
        Sources.recorded(spark, changed_site),
        [open_table()],
        DEFAULT_LOAD_TIME,
        out_dir,
    )

    stored_rows = to_sorted_tuples(
        open_table().read_package(1), "type", "issued_month_kzt"
    )
    assert stored_rows == [(1, 140), (2, 100), (3, 40)][: 3 - in_database]
    counts = {"links": 1, "workbooks": 1, "amount_columns": 2, "rejects": 3}
    assert outcome == LoadOutcome(
        "total",
        "published",
        1,
        loaded=len(stored_rows),
        refused=3 - len(stored_rows),
        **counts,
    )
    assert (
        StoredTable(spark, f"{out_dir}/total/rejects")
        .read()
        .filter("scope = 'link'")
        .isEmpty()
    )


def test_warehouse_load_rejects_only_constraint_violations_and_is_idempotent(
    spark, make_data, out_dir
):
    data_dir = make_data(
        listing_pages=[
            listing(1, link("total", "/total") + link("industry", "/industry"))
        ],
        payloads=[
            make_payload(1, "/total", xlsx(make_total_sheets(100, -40))),
            make_payload(2, "/industry", xlsx({"Выдано": make_industry_sheet({1: 0})})),
        ],
        total_packages=[
            make_total_row(4, 1, -1.0, float("nan"), load_date=DEFAULT_LOAD_TIME)
        ]
        * 2,
    )
    for _ in range(2):
        result_df = jobs.monthly_warehouse_load(
            spark, data_dir, out_dir, table_names={"total": "lending"}
        )
        assert to_sorted_tuples(
            result_df.selectExpr(
                "mart",
                "package_id",
                "type",
                "outcome",
                "message LIKE '%CHECK%'",
                "amount",
            )
        ) == [
            ("industry", 1, 1, "refused", True, 0),
            ("total", 5, 1, "loaded", None, 60),
            ("total", 5, 2, "loaded", None, 100),
            ("total", 5, 3, "refused", True, -40),
        ]
    assert Database.sqlite(out_dir).fetch_one("SELECT COUNT(*) FROM lending") == (4,)


def test_sql_schema_mismatch_is_logged_and_does_not_block_other_marts(
    spark, site, out_dir
):
    database = Database.sqlite(out_dir)
    database.execute(f"CREATE TABLE {AGRI.table} (other int)")
    with pytest.raises(RuntimeError, match="agri"):
        jobs.monthly_warehouse_load(spark, site, out_dir)
    assert [
        database.fetch_one(f"SELECT COUNT(*) FROM {mart.table}") for mart in MARTS
    ] == [(0,), (1,), (3,)]
    statuses = [
        to_sorted_tuples(run_log(spark, out_dir, mart.name).read(), "status")
        for mart in MARTS
    ]
    assert statuses == [[("failed",)], [("published",)], [("published",)]]


@pytest.mark.parametrize(
    "job", [jobs.mart_csv_export, jobs.agri_draft_export, jobs.industry_draft_export]
)
def test_second_export_replaces_first(spark, site, out_dir, job):
    pq.write_table(
        create_arrow_table(TOTAL.table, [make_total_row(1, 1, 1.0)]),
        table_path(site, TOTAL.table),
    )
    export_counts = [job(spark, site, out_dir).count() for _ in range(2)]
    csv_row_count = spark.read.csv(
        f"{out_dir}/*/csv", header=True, recursiveFileLookup=True
    ).count()
    assert export_counts == [csv_row_count] * 2 and csv_row_count > 0


def test_warehouse_jobs_read_newly_published_packages(spark, site, out_dir):
    main(
        [
            "monthly",
            "--data",
            site,
            "--out",
            out_dir,
            "--marts",
            "industry",
            "--load-time",
            "2025-07-01",
        ]
    )
    for _ in range(2):
        jobs.current_mart_upsert(spark, site, out_dir)
        jobs.industry_site_load(spark, site, out_dir, datetime(2025, 8, 1))
    assert to_sorted_tuples(
        jobs.package_register(spark, site, out_dir), "package_id", "next_package_id"
    ) == [(1, 3), (2, 3)]
    assert to_sorted_tuples(jobs.package_diff(spark, site, out_dir), "change_kind") == [
        ("unchanged",)
    ]
    assert to_sorted_tuples(
        jobs.current_mart_upsert(spark, site, out_dir), "first_package_id", "package_id"
    ) == [(1, 2)]


def test_change_feed_marks_all_rows_new_without_snapshot(spark, site):
    Path(table_path(site, "snapshot_files")).unlink()
    assert (
        to_sorted_tuples(jobs.total_change_feed(spark, site), "change_kind")
        == [("new",)] * 3
    )


def test_draft_export_also_writes_to_sandbox_table(spark, site, out_dir):
    sandbox = FolderPackageTable(spark, AGRI, f"{out_dir}/sandbox")
    assert to_sorted_tuples(
        jobs.agri_draft_export(spark, site, out_dir, sandbox=sandbox)
    ) == to_sorted_tuples(sandbox.read())


def test_cli_loads_sql_warehouse(spark, site, tmp_path, out_dir, capsys):
    table = SqlPackageTable(spark, TOTAL, Database.sqlite(out_dir), "lending")
    table.create()
    config = {
        "client": "sqlite3",
        "options": table.rows.database.options,
        "tables": {"total": "lending"},
    }
    (tmp_path / "warehouse.json").write_text(json.dumps(config))
    command = [
        "monthly",
        "--data",
        site,
        "--out",
        out_dir,
        "--marts",
        "total",
        "--load-time",
        "2025-08-01T01:00",
    ]
    for status in ("'published'", "'already_published'"):
        assert main([*command, "--warehouse", str(tmp_path / "warehouse.json")]) == 0
        assert status in capsys.readouterr().out
    assert (
        to_sorted_tuples(table.read_package(1), "load_date")
        == [(datetime(2025, 8, 1, 1),)] * 3
    )


def test_cli_lists_and_runs_jobs(spark, site, capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(jobs.__all__)
    assert main(["job", "route_responses", "--data", site]) == 0
    assert "file_total.xlsx" in capsys.readouterr().out


@pytest.mark.parametrize("job", [jobs.agri_site_load, jobs.total_mart])
def test_empty_load_raises_and_writes_no_package(spark, make_data, out_dir, job):
    with pytest.raises(EmptyLoadError):
        job(spark, make_data(), out_dir)
    assert not list(Path(out_dir).rglob("packages"))
