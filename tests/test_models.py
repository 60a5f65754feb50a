"""Test estimates and models against exact results, brute-force references, held-out data and round trips."""

import itertools
import re
import statistics
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from sheetmart import jobs
from sheetmart.models.forecast import DEFAULT_CUTOFF, forecast_series
from sheetmart.models.layouts import classify_workbooks
from sheetmart.models.limits import QUANTILES
from sheetmart.models.rates import estimate_rates
from sheetmart.models.recovery import recover_figures
from sheetmart.models.segments import BUSINESS_TYPES, segment_mixes
from sheetmart.sources.tables import read_table
from tests.support import plain
from tests.support.builders import (
    make_agri_sheet,
    make_cell_rows,
    create_table_df,
    make_industry_sheet,
    make_total_sheets,
)
from tests.support.compare import assert_same_rows, records, run_sql, to_sorted_tuples
from tests.support.graphs import components, within_two_edits

WORKBOOKS = {
    "agri": {"Выдано": make_agri_sheet({1: 10, 2: 20})},
    "industry": {"Выдано": make_industry_sheet({1: 10, 2: 20})},
    "total": make_total_sheets(),
}


def test_cell_profile_is_within_five_percent(spark, data_dir):
    exact_profile = run_sql(
        "SELECT mart, kind, count(DISTINCT text), count(DISTINCT source_id), count(DISTINCT publisher_id) "
        "FROM sheet_cells GROUP BY ALL ORDER BY ALL",
        data_dir,
    )
    for approx_row, exact_row in zip(
        to_sorted_tuples(jobs.approx_cell_profile(spark, data_dir)),
        exact_profile.to_pylist(),
        strict=True,
    ):
        mart, kind, *counts = exact_row.values()
        assert approx_row[:2] == (mart, kind)
        assert approx_row[2:] == pytest.approx(counts, rel=0.05)


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(dict)
    for row in plain.table(data_dir, "staged_records"):
        if None not in (row["type"], row["period"], plain.number(str(row["amount"]))):
            groups[row["mart"], row["type"], row["period"].year][row["record_id"]] = (
                row["amount"]
            )
    for row in records(jobs.approx_amount_quantiles(spark, data_dir)):
        amounts = np.array(
            list(groups.pop((row["mart"], row["type"], row["year"])).values())
        )
        assert row["record_count"] == len(amounts)
        for name, quantile in QUANTILES.items():
            assert row[name] in amounts
            assert (amounts < row[name]).sum() <= (quantile + 0.01) * len(amounts) + 1
            assert (amounts <= row[name]).sum() >= (quantile - 0.01) * len(amounts) - 1
    assert not groups


def test_spelling_clusters_match_brute_force(spark, data_dir):
    sources_by_label = defaultdict(set)
    for cell in plain.table(data_dir, "sheet_cells"):
        if cell["col_idx"] == 0 and cell["row_idx"] >= 5 and cell["text"]:
            sources_by_label[
                re.sub(r"^\d+\. *", "", " ".join(cell["text"].split())).lower()
            ].add(cell["source_id"])
    sources_by_label.pop("", None)
    edges = (
        pair
        for pair in itertools.combinations(sources_by_label, 2)
        if within_two_edits(*pair)
    )
    expected = [
        dict(
            label=label,
            workbook_count=len(sources_by_label[label]),
            canonical_label=canonical_label,
            cluster_size=len(cluster),
        )
        for cluster in components(sources_by_label, edges)
        for canonical_label in [
            min(cluster, key=lambda label: (-len(sources_by_label[label]), label))
        ]
        for label in cluster
    ]
    assert_same_rows(jobs.label_spelling_clusters(spark, data_dir), expected)


def test_forecasts_outperform_seasonal_naive_baseline(spark, data_dir):
    amounts = {
        row[:4]: row[4]
        for row in to_sorted_tuples(jobs.lending_growth(spark, data_dir))
        if row[4] > 0
    }
    history_lengths = defaultdict(int)
    for *series, period in amounts:
        history_lengths[tuple(series)] += period <= DEFAULT_CUTOFF
    rows = to_sorted_tuples(jobs.lending_forecast(spark, data_dir))
    eligible_series = [
        series for series, months in history_lengths.items() if months >= 24
    ]
    expected_keys = [
        (*series, plain.month_end(2025, month))
        for series in eligible_series
        for month in range(1, 7)
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected_keys)

    errors = []
    for *series, period, forecast, actual in rows:
        assert forecast > 0 and actual == amounts.get((*series, period))
        if actual and (
            prior_year_amount := amounts.get(
                (*series, plain.month_end(2024, period.month))
            )
        ):
            errors.append(
                (
                    abs(forecast - actual) / actual,
                    abs(prior_year_amount - actual) / actual,
                )
            )
    model_error, baseline_error = np.median(errors, axis=0)
    assert len(errors) >= 100 and model_error <= 0.6 * baseline_error


def test_forecast_ignores_outliers_gaps_and_data_after_cutoff(spark):
    def true_amount(year, month):
        return 100 * 1.01 ** (12 * (year - 2022) + month) * (1 + month % 3 / 10)

    amounts = {
        (year, month): true_amount(year, month)
        for year in (2022, 2023, 2024)
        for month in range(1, 13)
        if month != 4
    }
    amounts |= {
        (2023, 2): true_amount(2023, 2) * 1000,
        (2024, 3): 0.0,
        (2025, 1): 1e9,
        (2025, 2): -1.0,
        (2026, 1): 5.0,
    }
    rows = [
        ("total", 1, 1, plain.month_end(*month), amount)
        for month, amount in amounts.items()
    ]
    rows += [("total", 2, 1, date(2024, 12, 31), 1.0)]
    monthly_df = spark.createDataFrame(
        rows, "mart string, publisher_id long, type int, period date, amount double"
    )

    result = {
        row["period"].month: row
        for row in records(forecast_series(monthly_df, DEFAULT_CUTOFF))
    }
    assert [result[month]["actual"] for month in range(1, 7)] == [1e9, *[None] * 5]
    for month, row in result.items():
        assert row["publisher_id"] == 1
        assert row["forecast"] == pytest.approx(
            true_amount(2025, month), rel=0.05 if month == 4 else 1e-9
        )


def assert_ridge_solution(rows):
    for type_id in {row["type"] for row in rows}:
        type_rows = [row for row in rows if row["type"] == type_id]
        has_rate = np.array([row["rate"] is not None for row in type_rows])
        if not has_rate.any():
            assert all(row["estimated_rate"] is None for row in type_rows)
            continue
        effects = list(
            {
                (name, row[name])
                for row in type_rows
                for name in ("publisher_id", "period")
            }
        )
        design = np.array(
            [[row[name] == value for name, value in effects] for row in type_rows],
            dtype=float,
        )
        rates = np.array([row["rate"] for row in type_rows if row["rate"] is not None])
        normal_matrix = design[has_rate].T @ design[has_rate] + np.eye(len(effects))
        expected = rates.mean() + design @ np.linalg.solve(
            normal_matrix, design[has_rate].T @ (rates - rates.mean())
        )
        assert [row["estimated_rate"] for row in type_rows] == pytest.approx(
            expected, abs=1e-9
        )


def test_rate_estimates_match_full_ridge_regression(spark, data_dir):
    rows = records(jobs.missing_rate_estimates(spark, data_dir))
    assert {(row["type"], row["rate"] is None) for row in rows} == set(
        itertools.product((2, 3), (True, False))
    )
    assert_ridge_solution(rows)


def test_rate_estimates_for_publishers_months_and_types_without_rates(
    spark, like_a_cluster
):
    cases = [
        (1, 1, 2, 10.0),
        (1, 2, 2, 14.0),
        (2, 1, 2, 20.0),
        (2, 3, 2, None),
        (3, 2, 2, None),
        (1, 1, 3, None),
    ]
    rows = [
        (publisher, plain.month_end(2024, month), type_id, rate)
        for publisher, month, type_id, rate in cases
    ]
    rates_df = spark.createDataFrame(
        rows, "publisher_id long, period date, type int, rate double"
    )
    result = records(estimate_rates(rates_df))
    assert len(result) == len(rows)
    assert_ridge_solution(result)


def test_segments_are_compact_converged_and_numbered_by_min_publisher_id(
    spark, data_dir
):
    amounts = defaultdict(list)
    for mart, publisher, type_id, _, amount, *_ in to_sorted_tuples(
        jobs.lending_growth(spark, data_dir)
    ):
        amounts[mart, publisher, type_id] += [amount] if amount > 0 else []
    publishers, mixes, segments, distances = map(
        np.array, zip(*to_sorted_tuples(jobs.publisher_segments(spark, data_dir)))
    )
    medians = np.array(
        [
            [statistics.median(amounts["total", p, t] or [0]) for t in BUSINESS_TYPES]
            for p in publishers
        ]
    )
    assert mixes == pytest.approx(medians / medians.sum(axis=1, keepdims=True))

    assert list(dict.fromkeys(segments)) == [1, 2, 3, 4]
    centroids = np.array(
        [mixes[segments == segment].mean(axis=0) for segment in (1, 2, 3, 4)]
    )
    centroid_distances = np.linalg.norm(mixes[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(mixes)), segments - 1]
    )
    assert distances == pytest.approx(centroid_distances.min(axis=1))
    assert (distances**2).sum() < 0.15 * ((mixes - mixes.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_equal_mixes_share_a_segment(spark, distinct):
    rows = [
        (publisher, np.eye(6)[min(publisher, distinct - 1)].tolist())
        for publisher in range(40)
    ]
    result_df = segment_mixes(
        spark.createDataFrame(rows, "publisher_id long, mix array<double>"), 4
    )
    segments = [
        segment for _, segment in to_sorted_tuples(result_df, "publisher_id", "segment")
    ]
    assert set(segments) == set(range(1, min(distinct, 4) + 1))
    assert len(set(segments[distinct - 1 :])) == 1


def test_classifier_is_accurate_on_held_out_workbooks(spark, data_dir):
    rows = records(jobs.report_layout_classifier(spark, data_dir))
    source_ids = {cell["source_id"] for cell in plain.table(data_dir, "sheet_cells")}
    assert sorted(row["source_id"] for row in rows) == sorted(source_ids)
    assert all(
        row["predicted_mart"] in WORKBOOKS and 0 <= row["confidence"] <= 1
        for row in rows
    )
    is_correct = [
        row["predicted_mart"] == row["mart"] for row in rows if row["split"] == "test"
    ]
    assert len(is_correct) >= 30 and statistics.mean(is_correct) >= 0.95


def test_held_out_labels_do_not_leak_into_training(spark):
    indexed_marts = enumerate(WORKBOOKS, start=1)
    training_cells = [
        cell
        for source_id, mart in indexed_marts
        for cell in make_cell_rows(source_id, mart, WORKBOOKS[mart])
    ]
    mislabeled_cells = make_cell_rows(5, "total", WORKBOOKS["agri"])
    blank_cells = [
        {
            **mislabeled_cells[0],
            "source_id": 6,
            "mart": "unknown",
            "sheet_name": "",
            "text": None,
        }
    ]
    cells_df = create_table_df(
        spark, "sheet_cells", training_cells + mislabeled_cells + blank_cells
    )
    predictions = dict(
        to_sorted_tuples(classify_workbooks(cells_df), "source_id", "predicted_mart")
    )
    assert predictions[5] == "agri" and predictions[6] in WORKBOOKS
    assert to_sorted_tuples(
        classify_workbooks(create_table_df(spark, "sheet_cells", mislabeled_cells))
    ) == [(5, "total", "test", None, None)]


def test_recovers_original_figures_from_malformed_workbooks(spark, code_lists):
    def shift_tables(sheets, row_offset, col_offset):
        padding = [None] * col_offset
        return {
            name: {row + row_offset: padding + values for row, values in grid.items()}
            for name, grid in sheets.items()
        }

    original_figures = {
        "agri": [
            (1, 1, 10, None),
            (1, 2, 10, None),
            (2, 1, 20, None),
            (2, 2, 20, None),
        ],
        "industry": [(1, 1, 10, None), (2, 1, 20, None)],
        "total": [(1, 1, 140, None), (1, 2, 100, 18.5), (1, 3, 40, 6)],
    }
    source_ids = itertools.count(1, step=5)
    cells = []
    expected = set()
    for mart, sheets in WORKBOOKS.items():
        cells += make_cell_rows(next(source_ids), mart, sheets)
        for cause, declared_mart, malformed_sheets in [
            ("untitled", "unknown", sheets),
            (
                "misnamed_sheet",
                mart,
                {
                    name.replace("Выдано", "Лист1"): grid
                    for name, grid in sheets.items()
                },
            ),
            ("moved_table", mart, shift_tables(sheets, row_offset=2, col_offset=0)),
            ("moved_table", mart, shift_tables(sheets, row_offset=-1, col_offset=3)),
        ]:
            cells += make_cell_rows(
                source_id := next(source_ids), declared_mart, malformed_sheets
            )
            expected |= {
                (source_id, mart, cause, *figure) for figure in original_figures[mart]
            }
    cells += make_cell_rows(
        source_id := next(source_ids), "total", {"Выдано": WORKBOOKS["total"]["Выдано"]}
    )
    expected |= {
        (source_id, "total", "no_rates_sheet", *figure[:3], None)
        for figure in original_figures["total"]
    }

    recovered_df = recover_figures(
        create_table_df(spark, "sheet_cells", cells), code_lists
    )
    actual_df = recovered_df.selectExpr(
        "source_id", "mart", "cause", "month(period)", "type", "amount", "rate"
    )
    assert set(to_sorted_tuples(actual_df)) == expected


def test_recovers_only_issued_loan_sheets_at_any_table_offset(spark, code_lists):
    def make_sheet(amount, title=None, padding=()):
        table = {
            row: [*padding, *values]
            for row, values in make_agri_sheet({1: amount}).items()
        }
        return {
            0: [title],
            1: [None, *padding, "С поправками за март 2023 года"],
            **table,
        }

    workbooks = [
        {"Выдано": make_sheet(1)},
        {"Остатки": make_sheet(9), "Выдано ": make_sheet(2)},
        {
            "Выдано": make_sheet(
                3, "Выдача, включая сельское хозяйство", padding=(None, 1)
            )
        },
        {
            "Таблица 1": make_sheet(9, "Погашение займов"),
            "Лист1": make_sheet(9),
            "Таблица 2": make_sheet(4, "Выдача за месяц"),
        },
        {"Таблица 1": make_sheet(9, "Остатки выданных займов")},
        {"Лист1": make_sheet(9), "Лист2": make_sheet(9)},
        {"Выдано за год": make_sheet(7)},
    ]
    cells = [
        cell
        for source_id, sheets in enumerate(workbooks, start=1)
        for cell in make_cell_rows(source_id, "agri", sheets)
    ]
    recovered_df = recover_figures(
        create_table_df(spark, "sheet_cells", cells), code_lists
    ).filter("type = 2")
    assert to_sorted_tuples(
        recovered_df.selectExpr("source_id", "cause", "month(period)", "amount")
    ) == [
        (2, "misnamed_sheet", 1, 2),
        (3, "moved_table", 1, 3),
        (4, "misnamed_sheet", 1, 4),
        (7, "misnamed_sheet", 1, 7),
    ]


def test_recovers_figures_from_shifted_renamed_and_untitled_sample_workbooks(
    spark, data_root, code_lists
):
    sample_dir = str(data_root / "sf0.01")
    ground_truth = {}
    for job in (
        jobs.agri_report_facts,
        jobs.industry_report_facts,
        jobs.total_report_facts,
    ):
        for fact in sorted(
            records(job(spark, sample_dir)),
            key=lambda row: (row.get("col_idx", 0), row.get("row_idx", 0)),
        ):
            ground_truth.setdefault(
                (fact["source_id"], fact["period"], fact["type"]),
                (fact["amount"], fact.get("rate")),
            )

    row_offset, col_offset = (
        expr(f"pmod(hash(source_id, sheet_idx, {modulus}), {modulus})")
        for modulus in (5, 3)
    )
    malformed_df = read_table(spark, sample_dir, "sheet_cells").withColumns(
        {
            **{name: col(name) + row_offset + 1 for name in ("row_idx", "n_rows")},
            **{name: col(name) + col_offset for name in ("col_idx", "n_cols")},
            "sheet_name": expr(
                "if(sheet_name = 'Выдано' AND source_id % 2 = 0, 'Лист1', sheet_name)"
            ),
            "mart": expr("if(source_id % 3 = 0, 'unknown', mart)"),
        }
    )
    parsed_source_ids = {source_id for source_id, *_ in ground_truth}
    recovered_rows = to_sorted_tuples(
        recover_figures(malformed_df, code_lists),
        "source_id",
        "period",
        "type",
        "amount",
        "rate",
    )
    is_correct = [
        ground_truth.get(row[:3]) == row[3:]
        for row in recovered_rows
        if row[0] in parsed_source_ids
    ]
    assert statistics.mean(is_correct) >= 0.99 and sum(is_correct) >= 0.98 * len(
        ground_truth
    )
