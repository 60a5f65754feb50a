"""Job tests on small synthetic inputs with hand-computed expected results."""

import hashlib
from datetime import date, datetime, timedelta

import pytest

from sheetmart import jobs
from sheetmart.marts import DEFAULT_LOAD_TIME
from tests.support.builders import (
    make_agri_sheet,
    make_cell_rows,
    make_industry_sheet,
    make_payload,
    staged,
    make_total_row,
    make_total_sheets,
)
from tests.support.compare import records
from tests.support.plain import month_end

NAN = float("nan")
JANUARY, FEBRUARY, MARCH, APRIL, MAY, JUNE, *_, DECEMBER = (
    month_end(2024, n) for n in range(1, 13)
)


@pytest.fixture
def run(spark, make_data):
    """Return a function that runs a job on the given tables and returns the selected columns as sorted tuples, nulls last."""

    def run_job(job, columns, **tables):
        rows = (
            tuple(row[name] for name in columns.split())
            for row in records(job(spark, make_data(**tables)))
        )
        return sorted(rows, key=lambda row: [(value is None, value) for value in row])

    return run_job


def make_agri_row(package_id, month, amount, **overrides):
    return {
        **make_total_row(package_id, month, amount),
        "agricultural_industry": amount,
        "period_type": "month",
        **overrides,
    }


def test_gaps_extend_to_publishers_last_month_and_zero_is_not_a_gap(run):
    rows = [make_total_row(2, month, 0.0) for month in (1, 4, 6)] + [
        make_total_row(2, 3, 1.0, type=3),
        make_total_row(1, 2, 1.0),
    ]
    assert run(
        jobs.series_gaps,
        "type gap_start gap_end months open_ended",
        total_packages=rows * 2,
    ) == [
        (2, FEBRUARY, MARCH, 2, False),
        (2, MAY, MAY, 1, False),
        (3, APRIL, JUNE, 3, True),
    ]


def test_snapshot_falls_back_to_older_package_for_missing_publisher(run):
    at_cutoff = datetime(2025, 3, 15)
    after_cutoff = datetime(2025, 5, 15, 0, 0, 1)
    rows = [
        make_total_row(1, 1, 1.0, NAN),
        make_total_row(1, 2, 2.0),
        make_total_row(1, 1, 7.0, publisher_id=2),
    ]
    rows += [
        make_total_row(2, 1, 3.0, 9.0, load_date=at_cutoff),
        make_total_row(3, 1, 4.0, load_date=after_cutoff),
    ]
    actual = run(
        jobs.marts_as_of, "as_of publisher_id amount rate", total_packages=rows
    )
    assert [(as_of.month, *rest) for as_of, *rest in actual] == [
        (1, 1, 1, None),
        (1, 1, 2, None),
        (1, 2, 7, None),
        (3, 1, 3, 9),
        (3, 2, 7, None),
        (5, 1, 3, 9),
        (5, 2, 7, None),
    ]


def test_sum_audit_flags_missing_components_and_differences_above_tolerance(run):
    def make_month_rows(month, *amounts):
        return [
            make_total_row(1, month, amount, type=type_id)
            for type_id, amount in enumerate(amounts, start=1)
        ]

    total_rows = (
        make_month_rows(1, 3.0004, 1.0, 2.0) * 2
        + make_month_rows(2, 3.001, 1.0, 2.0)
        + make_month_rows(3, 1.0, 1.0)
    )
    agri_rows = [make_agri_row(1, month, 1.0) for month in range(1, 13)] + [
        make_agri_row(1, 12, 13.0, period_type="year")
    ]
    columns = "check_name period stored computed components problem"
    assert run(
        jobs.mart_sum_audit, columns, total_packages=total_rows, agri_packages=agri_rows
    ) == [
        ("total", FEBRUARY, 3.001, 3, 2, "mismatch"),
        ("total", MARCH, 1, 1, 1, "incomplete"),
        ("year", DECEMBER, 13, 12, 12, "mismatch"),
    ]


REVISED_ROWS = [
    make_total_row(1, 1, 10.001),
    make_total_row(2, 1, 10.004, NAN),
    make_total_row(5, 1, 10.006),
    make_total_row(6, 1, 10.006, 9.0),
]


def test_new_version_starts_when_rounded_amount_or_rate_changes(run):
    assert run(
        jobs.revision_history,
        "version amount rate from_package_id to_package_id",
        total_packages=REVISED_ROWS,
    ) == [
        (1, 10.001, None, 1, 5),
        (2, 10.006, None, 5, 6),
        (3, 10.006, 9, 6, None),
    ]


def test_revisions_rank_by_absolute_difference_then_period(run):
    rows = [
        *REVISED_ROWS,
        make_total_row(1, 2, 5.0),
        make_total_row(5, 2, 1.0),
        make_total_row(2, 3, 1.0),
        make_total_row(5, 3, 5.0),
    ]
    assert run(
        jobs.largest_revisions,
        "package_id position period old_package_id difference",
        total_packages=rows,
    ) == [
        (5, 1, FEBRUARY, 1, -4),
        (5, 2, MARCH, 2, 4),
        (5, 3, JANUARY, 2, pytest.approx(0.002)),
    ]


def test_diff_compares_two_latest_packages_per_publisher(run):
    rows = [
        make_total_row(1, 1, 10.004),
        make_total_row(3, 1, 10.006),
        make_total_row(1, 2, 100.001),
        make_total_row(3, 2, 100.004, NAN),
    ]
    rows += [
        make_total_row(1, 3, 1.0),
        make_total_row(3, 4, 1.0),
        make_total_row(2, 1, 1.0, publisher_id=2),
    ]
    assert run(
        jobs.package_diff, "publisher_id period change_kind", total_packages=rows
    ) == [
        (1, JANUARY, "changed"),
        (1, FEBRUARY, "unchanged"),
        (1, MARCH, "gone"),
        (1, APRIL, "new"),
        (2, JANUARY, "new"),
    ]


def test_register_counts_duplicates_and_does_not_reuse_package_ids(run):
    rows = [make_total_row(1, 1, 1.0, NAN)] * 3 + [
        make_total_row(1, 3, 1.0, publisher_id=2),
        make_total_row(4, 2, 1.0),
    ]
    columns = (
        "package_id stored_rows repeated_rows publishers last_period next_package_id"
    )
    assert run(jobs.package_register, columns, total_packages=rows) == [
        (1, 4, 2, 2, MARCH, 5),
        (4, 1, 0, 1, FEBRUARY, 5),
    ]


def test_weighted_rate_uses_only_positive_amounts_with_a_rate(run):
    rows = [
        make_total_row(1, 1, 30.0, 10.0, type=4),
        make_total_row(1, 1, 10.0, 2.0, type=7),
        make_total_row(1, 1, 40.0, NAN, type=5),
    ]
    rows += [
        make_total_row(1, 2, -5.0, 99.0, type=4),
        make_total_row(1, 1, 500.0, 99.0, type=2),
    ]
    small = ("small", 40, 0.25, 1, 8)
    medium = ("medium", 40, 0, 0, None)
    all_sizes = (None, 80, 0.125, 0.5, 8)
    columns = "level publisher_id business_size amount foreign_share rated_share weighted_rate"
    assert run(jobs.weighted_rates, columns, total_packages=rows * 2) == [
        ("all", None, *all_sizes),
        ("publisher", 1, *all_sizes),
        ("publisher_size", 1, *medium),
        ("publisher_size", 1, *small),
        ("size", None, *medium),
        ("size", None, *small),
    ]


def test_crosstab_excludes_yearly_total_from_december(run):
    rows = [
        make_agri_row(1, 1, 2.0),
        make_agri_row(1, 3, 0.0, type_description="later"),
    ]
    rows.append(make_agri_row(1, 12, 9.0, period_type="year"))
    assert run(
        jobs.mart_crosstab,
        "type_description m01 m02 m03 m12 months_sum stored_year",
        agri_packages=rows,
    ) == [
        ("later", 2, None, 0, None, 2, 9),
    ]


def test_outliers_exclude_exactly_ten_times_median_and_short_series(run):
    amounts = [0.0, 0.5, 1.0, 8.0, 12.0, 100.0, 101.0]
    rows = [
        make_total_row(1, month, amount)
        for month, amount in enumerate(amounts, start=1)
    ]
    rows += [{**row, "type": 3} for row in rows[:-1]]
    assert run(
        jobs.amount_outliers, "type amount series_median flag", total_packages=rows
    ) == [
        (2, 0, 10, "not_positive"),
        (2, 0.5, 10, "low"),
        (2, 101, 10, "high"),
    ]


def test_growth_does_not_forward_fill_missing_months(run):
    rows = [
        make_total_row(1, 1, 0.0),
        make_total_row(1, 2, 4.0),
        make_total_row(1, 3, 6.0),
        make_total_row(1, 5, 3.0),
    ]
    rows.append(make_total_row(1, 1, 8.0, period=date(2023, 2, 28)))
    assert run(
        jobs.lending_growth,
        "period month_ratio year_ratio year_to_date",
        total_packages=rows,
    )[1:] == [
        (JANUARY, None, None, 0),
        (FEBRUARY, None, 0.5, 4),
        (MARCH, 1.5, None, 10),
        (MAY, None, None, 13),
    ]


def test_tied_sector_shares_get_same_rank(run):
    agri_rows = [
        make_agri_row(1, 1, 1.0, type=1, publisher_id=publisher_id)
        for publisher_id in range(5)
    ]
    total_rows = [
        make_total_row(1, 1, amount, type=1, publisher_id=n)
        for n, amount in enumerate([2.0, 2.0, 4.0, 0.0])
    ]
    assert run(
        jobs.sector_shares,
        "publisher_id share share_rank",
        agri_packages=agri_rows,
        total_packages=total_rows,
    ) == [
        (0, 0.5, 1),
        (1, 0.5, 1),
        (2, 0.25, 3),
        (3, None, None),
        (4, None, None),
    ]


def test_loaded_record_is_stale_only_if_newer_record_has_different_amount(run):
    late_evening = datetime(2024, 3, 1, 23)
    next_morning = datetime(2024, 3, 2, 1)
    cases = [
        (late_evening, 10.006),
        (late_evening, 10.001),
        (None, 99.0),
        (next_morning, 99.0),
    ]
    rows = []
    for i, (published_at, amount) in enumerate(cases):
        rows.append(staged(2 * i, type=i, amount=10.004, published_at=published_at))
        rows.append(
            staged(
                2 * i + 1, type=i, amount=amount, published_at=next_morning, source_id=2
            )
        )
    columns = "type loaded_amount newest_source_id newest_amount days_newer"
    assert run(jobs.stale_winner_audit, columns, staged_records=rows) == [
        (0, 10.004, 2, 10.006, 1)
    ]


def test_dedup_keeps_first_or_last_valid_record(run):
    rows = [
        staged(5, amount=NAN),
        staged(4, col_idx=2, amount=4.0, rate=NAN),
        staged(1, source_id=2, amount=1.0),
    ]
    rows += [staged(2, source_id=2, amount=2.0)] * 2
    assert run(
        jobs.dedup_keep_first, "record_id rate candidates", staged_records=rows
    ) == [(4, None, 3)]
    assert run(
        jobs.dedup_keep_last, "record_id displaced_amount", staged_records=rows
    ) == [(2, 1)]


def test_totals_sum_rounded_amounts_from_rightmost_valid_column(run):
    cells = [(2, 1, 9.0), (2, 2, 2.675), (2, 3, NAN), (3, 4, 0.125), (1, 5, 99.0)]
    rows = [
        staged(col_idx, mart="agri", type=type_id, col_idx=col_idx, amount=amount)
        for type_id, col_idx, amount in cells
    ]
    assert run(jobs.period_totals, "type amount components", staged_records=rows) == [
        (1, 2.79, 2),
        (2, 2.67, 1),
        (3, 0.12, 1),
    ]


def test_year_rollups_sum_both_records_of_a_duplicated_month(run):
    rows = [
        staged(month, period=month_end(2024, month), source_id=1 + month // 7)
        for month in range(1, 13)
    ]
    rows += [
        staged(20, period=date(2024, 1, 15), source_id=3, amount=5.0),
        staged(21, period=date(2025, 1, 31)),
    ]
    columns = "amount deduplicated_amount extra_records single_report"
    assert run(jobs.complete_year_rollup, columns, staged_records=rows) == [
        (17, 12, 1, False)
    ]
    assert run(
        jobs.partial_year_rollup,
        "period_type period amount month_count",
        staged_records=rows,
    )[-3:] == [
        ("month", date(2025, 1, 31), 1, 1),
        ("year", DECEMBER, 17, 12),
        ("year", date(2025, 12, 31), 1, 1),
    ]


def test_overlapping_reports_are_grouped_transitively_ignoring_null_keys(run):
    source_type_pairs = [(3, 1), (2, 1), (2, 2), (1, 2), (1, None), (4, None)]
    rows = [
        staged(record_id, source_id=source_id, type=type_id)
        for record_id, (source_id, type_id) in enumerate(source_type_pairs)
    ]
    assert run(
        jobs.overlapping_report_groups,
        "source_id group_id group_size",
        staged_records=rows,
    ) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
    ]


def test_exactly_168_hours_is_not_late(run):
    one_week_earlier = staged(0)["received_at"] - timedelta(hours=168)
    rows = [staged(1, published_at=one_week_earlier)] * 2 + [
        staged(2, source_id=2),
        staged(3, type=3),
    ]
    rows.append(
        staged(4, amount=None, published_at=one_week_earlier - timedelta(seconds=1))
    )
    columns = "delivered redelivered reports unusable overlapping loadable late"
    assert run(jobs.load_metrics, columns, staged_records=rows) == [
        (5, 1, 2, 1, 1, 2, 1)
    ]


def test_reject_reason_is_first_failed_validation_rule(run):
    rows = [
        staged(1, type=None, amount=NAN),
        staged(2, type=10, period=date(2024, 1, 15)),
        staged(3, period=date(2024, 2, 28), amount=NAN),
        staged(4, amount=float("inf"), type_description="я" * 201),
        staged(5, type_description="я" * 201),
        staged(6, amount=-1.0, type_description="😀" * 200),
        staged(7, type_description=None),
    ]
    tables = {"staged_records": rows * 2, "total_packages": [make_total_row(4, 1, 1.0)]}
    assert run(
        jobs.append_with_rejects, "record_id reason package_id load_date", **tables
    ) == [
        (1, "missing_key", None, None),
        (2, "unknown_type", None, None),
        (3, "not_month_end", None, None),
        (4, "bad_amount", None, None),
        (5, "long_description", None, None),
        (6, None, 5, DEFAULT_LOAD_TIME),
        (7, "duplicate_key", None, None),
    ]


def test_failed_fetch_is_ignored_and_reverted_content_starts_new_version(run):
    fetches = [
        (b"a", 200),
        (b"x", 503),
        (b"a", 200),
        (b"", 200),
        (None, 200),
        (b"a", 304),
    ]
    rows = [
        make_payload(response_id, "/report", content, status=status)
        for response_id, (content, status) in enumerate(fetches)
    ]
    a_hash, empty_hash = (
        hashlib.sha256(content).hexdigest() for content in (b"a", b"")
    )
    assert run(
        jobs.download_versions,
        "version first_response_id fetch_count sha256",
        payloads=rows,
    ) == [
        (1, 0, 2, a_hash),
        (2, 3, 1, empty_hash),
        (3, 5, 1, a_hash),
    ]


def test_layout_drift_classifies_period_header_as_ok_shifted_or_missing(run):
    shifted_sheet = {
        row_idx + 2: values for row_idx, values in make_agri_sheet({1: 5}).items()
    }
    cells = make_cell_rows(
        1, "industry", {"Выдано": {3: ["05.24", "01.24", "01.24*", "02.24", "13.24"]}}
    )
    cells += make_cell_rows(2, "agri", {"Выдано": shifted_sheet}) + make_cell_rows(
        3, "total", {"Выдано": {3: [None, 1.24]}}
    )
    cells += make_cell_rows(4, "agri", {"Лист1": shifted_sheet})
    assert run(
        jobs.layout_drift,
        "source_id expected_row period_row period_count outcome",
        sheet_cells=cells,
    ) == [
        (1, 3, 3, 2, "ok"),
        (2, 4, 6, 1, "shifted"),
        (3, 3, None, 0, "no_periods"),
    ]


def test_stated_total_is_checked_only_when_both_components_are_numeric(run):
    sheets = make_total_sheets()
    extra_rows = [
        ["close", 3.04, 1, 2],
        [" off ", " 3.06 ", 1, 2],
        ["dash", 9, "-", 2],
        [None, 9, 1, 2],
    ]
    sheets["Выдано"] |= enumerate(extra_rows, start=6)
    assert run(
        jobs.stated_total_check,
        "row_idx label stated computed",
        sheet_cells=make_cell_rows(1, "total", sheets),
    ) == [
        (5, "Всего кредиты выданные", 1, 140),
        (7, " off ", 3.06, 3),
    ]


def test_labels_map_by_exact_normalized_or_fuzzy_match(run):
    labels = [
        "2.\xa0Обрабатывающая\nпромышленность",
        "7. ИНФОРМАЦИЯ И СВЯЗЬ",
        "Информация и св",
        "Информация и с",
    ]
    sheet = {
        4: ["above the body"],
        **{row_idx: [label] for row_idx, label in enumerate(labels * 2, start=5)},
    }
    columns = "label workbook_count exact_type type suggested_type"
    assert run(
        jobs.label_mapping,
        columns,
        sheet_cells=make_cell_rows(1, "industry", {"Любой": sheet}),
    ) == [
        ("2. Обрабатывающая промышленность", 1, 1, 1, None),
        ("7. ИНФОРМАЦИЯ И СВЯЗЬ", 1, None, 4, None),
        ("Информация и с", 1, None, None, None),
        ("Информация и св", 1, None, None, 4),
    ]


def test_lineage_traces_month_to_selected_record_and_year_to_all_summed_facts(run):
    monthly_amounts = dict.fromkeys(range(1, 13), 1)
    sheets_without_total_row = make_total_sheets(label="02.24")
    sheets_without_total_row["Выдано"][5][0] = "Прочее"
    workbooks = [
        ("agri", {"Выдано": make_agri_sheet({1: "2,675", 2: None})}),
        ("agri", {"Выдано": make_agri_sheet(monthly_amounts)}),
        ("industry", {"Выдано": make_industry_sheet({1: 7})}),
        ("industry", {"Выдано": make_industry_sheet(monthly_amounts)}),
        ("total", make_total_sheets()),
        ("total", sheets_without_total_row),
    ]
    cells = [
        cell
        for source_id, workbook in enumerate(workbooks, start=1)
        for cell in make_cell_rows(source_id, *workbook)
    ]
    columns = "mart period_type type period source_id row_idx col_idx cell_text contribution amount"
    lineage_rows = run(jobs.figure_lineage, columns, sheet_cells=cells * 2)

    def get_source_cells(*figure_key):
        return [row[4:] for row in lineage_rows if row[:4] == figure_key]

    assert get_source_cells("agri", "month", 1, JANUARY) == [
        (1, 7, 1, "2,675", 2.67, 2.67)
    ]
    assert get_source_cells("agri", "month", 2, FEBRUARY) == [(1, 7, 2, None, 0, 0)]
    assert [
        (row[0], row[-1]) for row in get_source_cells("agri", "year", 2, DECEMBER)
    ] == [(1, 14.67)] * 2 + [(2, 14.67)] * 12
    assert get_source_cells("industry", "month", 1, JANUARY) == [(3, 5, 1, "7", 7, 7)]
    assert get_source_cells("industry", "year", 1, DECEMBER) == [
        (4, 5, col_idx, "1", 1, 12) for col_idx in monthly_amounts
    ]
    assert get_source_cells("total", "month", 1, JANUARY) == [
        (5, 5, 2, "100", 100, 140),
        (5, 5, 3, "40", 40, 140),
    ]
    assert get_source_cells("total", "month", 1, FEBRUARY) == []
