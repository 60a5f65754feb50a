"""Test each layout on handcrafted sheets, as archived cells and as XLSX. All data quality issues are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from sheetmart.layouts.agri import AgriLayout
from sheetmart.layouts.industry import IndustryLayout
from sheetmart.layouts.presets import (
    AGRI_DRAFT,
    AGRI_LAYOUT,
    INDUSTRY_DRAFT,
    INDUSTRY_LAYOUT,
    TOTAL_CHANGE_CHECK,
    TOTAL_DRAFT,
    TOTAL_LAYOUT,
)
from sheetmart.operators.grid import ROWS_PER_BAND, pack_rows
from sheetmart.sources.workbooks import decode_workbooks
from tests.support.builders import (
    FOREIGN_CURRENCY_LABEL,
    MEDIUM_BUSINESS_LABEL,
    NATIONAL_CURRENCY_LABEL,
    SMALL_BUSINESS_LABEL,
    make_agri_sheet,
    make_cell_rows,
    create_table_df,
    make_industry_sheet,
    make_total_sheets,
    xlsx,
)
from tests.support.compare import to_sorted_tuples

JANUARY = date(2024, 1, 31)
FEBRUARY = date(2024, 2, 29)
FULL_YEAR_AMOUNTS = dict.fromkeys(range(1, 13), 10)

AGRI_GRID = {
    4: [
        None,
        "за январь 2024 года",
        None,
        None,
        None,
        "за Февраль 2024",
        None,
        "за январь-февраль 2024",
    ],
    5: [
        None,
        SMALL_BUSINESS_LABEL,
        None,
        MEDIUM_BUSINESS_LABEL,
        None,
        SMALL_BUSINESS_LABEL,
        None,
        SMALL_BUSINESS_LABEL,
    ],
    6: [
        None,
        NATIONAL_CURRENCY_LABEL,
        FOREIGN_CURRENCY_LABEL,
        NATIONAL_CURRENCY_LABEL,
        FOREIGN_CURRENCY_LABEL,
        NATIONAL_CURRENCY_LABEL,
        None,
        NATIONAL_CURRENCY_LABEL,
    ],
    7: ["Промышленность", *[9] * 7],
    8: ["Сельское хозяйство", "1 200,50", None, 2.675, "-", 10, 20, 999],
    9: ["прочее сельское", *[7] * 7],
}
INDUSTRY_GRID = {
    3: ["Отрасли", "01.24", None, "02.24*", None, "за 2024", "03.2024"],
    4: [None, "Сумма", "Доля", "Сумма", None, "Сумма"],
    5: ["2. Обрабатывающая\nпромышленность", 100.125, 5, 110, 888, 210.125, 1],
    6: ["3. Прочие отрасли\xa0промышленности", "-", None, 20, 888, 20],
    7: ["ТРАНСПОРТ И СКЛАДИРОВАНИЕ", 30, 1, None, 888, 30],
    8: ["Строительство", "x", 1, 50, 888, 50],
    9: [None, 1, 1, 1, 1, 1],
}
ISSUED_GRID = {
    3: [None, "01.24", None, None, "02.24*"],
    5: ["Всего кредиты выданные", 999, 100, 40, 999, "200", None],
    6: [SMALL_BUSINESS_LABEL, 999, 10, 4, 999, 20, 8],
    7: [MEDIUM_BUSINESS_LABEL, 999, 30, None, 999],
}
RATES_GRID = {
    3: [None, "01.24", None, "02.24", None, "03.24", None, "04.24"],
    4: [None, "в НАЦ. валюте", "в ин. валюте", "в ин. валюте", "в нац. валюте"],
    5: ["По всем кредитам", 18.5, 6.0, 6.5, 19.0, 19.5, 7.0, 20.0, 7.5],
}
EXPECTED_TOTAL_JANUARY = [
    (1, 140, None),
    (2, 100, 18.5),
    (3, 40, 6),
    (4, 10, 18.5),
    (5, 30, 18.5),
    (7, 4, 6),
]
EXPECTED_TOTAL_FEBRUARY = [(2, 200, 19), (4, 20, 19), (7, 8, 6.5)]


class LayoutReader:
    """Parse test workbooks with a layout, assigning source IDs from 1 in visit order."""

    def __init__(self, spark, code_lists, layout, workbooks, from_files=False):
        indexed_workbooks = list(enumerate(workbooks, start=1))
        if from_files:
            files = [
                (source_id, 1, xlsx(sheets)) for source_id, sheets in indexed_workbooks
            ]
            rows_df = decode_workbooks(
                spark.createDataFrame(
                    files, "source_id long, publisher_id long, content binary"
                )
            )
        else:
            cells = [
                cell
                for source_id, sheets in indexed_workbooks
                for cell in make_cell_rows(source_id, layout.mart.name, sheets)
            ]
            rows_df = pack_rows(
                create_table_df(spark, "sheet_cells", cells + cells[::3])
            )
        readings_df = layout.readings(rows_df, code_lists)
        self.facts = layout.facts(readings_df, code_lists)
        self.rejects = layout.rejects(rows_df, readings_df, code_lists)
        visit_columns = {
            "first_visit": col("source_id"),
            "last_visit": col("source_id"),
            "visits": lit(1),
        }
        self.figures = layout.figures(self.facts.withColumns(visit_columns))


@pytest.fixture
def read(spark, code_lists):
    return lambda layout, *workbooks, **options: LayoutReader(
        spark, code_lists, layout, workbooks, **options
    )


def group_by_workbook(df, *columns):
    grouped = {}
    for source_id, *values in to_sorted_tuples(df, "source_id", *columns):
        grouped.setdefault(source_id, set()).add(tuple(values))
    return grouped


@pytest.mark.parametrize("from_files", [False, True])
def test_agri_sheet(read, from_files):
    missing_row_grid = {row: values for row, values in AGRI_GRID.items() if row < 8}
    shifted_grid = {row + 1: values for row, values in AGRI_GRID.items()}
    workbooks = (
        {"Выдано": AGRI_GRID},
        {"выдано": AGRI_GRID},
        {"Выдано": missing_row_grid},
        {"Выдано": shifted_grid},
    )
    result = read(AGRI_LAYOUT, *workbooks, from_files=from_files)
    assert to_sorted_tuples(result.facts, "period", "type", "amount") == [
        (JANUARY, 1, 1203.17),
        (JANUARY, 2, 1200.5),
        (JANUARY, 3, 0.0),
        (JANUARY, 4, 2.67),
        (FEBRUARY, 1, 20.0),
        (FEBRUARY, 2, 20.0),
    ]
    assert to_sorted_tuples(
        result.rejects, "source_id", "scope", "reason", "row_idx", "col_idx", "raw"
    ) == [
        (1, "cell", "bad_amount", 8, 4, "-"),
        (2, "file", "no_issued_sheet", None, None, None),
        (3, "file", "missing_row", None, None, "сельское"),
        (4, "file", "no_figures", None, None, None),
    ]


@pytest.mark.parametrize("from_files", [False, True])
def test_industry_sheet(read, code_lists, from_files):
    bad_amount_grid = {**INDUSTRY_GRID, 7: ["Транспорт и складирование", "x"]}
    bad_month_grid = {
        3: [None, "01.24", "13.24"],
        4: [None, "Сумма"],
        5: ["Информация и связь", 1],
        6: ["Прочее", 1, 2],
    }
    workbooks = (
        {"Выдано": grid} for grid in (INDUSTRY_GRID, bad_amount_grid, bad_month_grid)
    )
    result = read(INDUSTRY_LAYOUT, *workbooks, from_files=from_files)
    assert to_sorted_tuples(
        result.figures, "period", "type", "type_description", "amount"
    ) == [
        (JANUARY, 1, "Обрабатывающая промышленность", 100.125),
        (JANUARY, 3, "ТРАНСПОРТ И СКЛАДИРОВАНИЕ", 30),
        (FEBRUARY, 1, "Обрабатывающая промышленность", 110),
        (FEBRUARY, 2, "Прочие отрасли промышленности", 20),
    ]
    four_digit_year_reject = ("column", "four_digit_year", 3, 6, "03.2024")
    *other_rejects, communication_reject = (
        ("row", "missing_row", None, None, code.match_text)
        for code in code_lists.of(INDUSTRY_LAYOUT.mart.name)
    )
    assert group_by_workbook(
        result.rejects, "scope", "reason", "row_idx", "col_idx", "raw"
    ) == {
        1: {four_digit_year_reject, communication_reject},
        2: {
            four_digit_year_reject,
            communication_reject,
            ("file", "bad_amount", 7, 1, "x"),
        },
        3: {("file", "bad_month", 6, 2, "2"), *other_rejects},
    }


def test_missing_row_is_reported_for_misspelled_industry_but_not_blank_amounts(read):
    misspelled_grid, blank_amounts_grid = (
        {**INDUSTRY_GRID, 10: row}
        for row in (["Информацыя и связь", 4], ["Информация и связь"])
    )
    rejects_df = read(
        INDUSTRY_LAYOUT, {"Выдано": misspelled_grid}, {"Выдано": blank_amounts_grid}
    ).rejects
    assert to_sorted_tuples(
        rejects_df.filter("reason = 'missing_row'"), "source_id", "raw"
    ) == [(1, "информация и связь")]


def test_draft_industry_labels_must_match_exactly(read):
    uppercase_bad_amount_grid = {**INDUSTRY_GRID, 7: ["ТРАНСПОРТ И СКЛАДИРОВАНИЕ", "x"]}
    assert {
        row[0]
        for row in to_sorted_tuples(
            read(INDUSTRY_DRAFT, {"Выдано": uppercase_bad_amount_grid}).facts, "type"
        )
    } == {1, 2}


def test_parsing_and_file_rejection_span_row_bands(read, like_a_cluster):
    last_row_idx = 3 * ROWS_PER_BAND
    multi_band_grid = {
        **make_industry_sheet({1: 5}),
        last_row_idx: ["Информация и связь", 7],
    }
    result = read(
        INDUSTRY_LAYOUT,
        {"Выдано": multi_band_grid},
        {"Выдано": {**multi_band_grid, last_row_idx: ["Информация и связь", "x"]}},
    )
    assert to_sorted_tuples(result.facts, "source_id", "row_idx", "amount") == [
        (1, 5, 5),
        (1, last_row_idx, 7),
    ]


@pytest.mark.parametrize("from_files", [False, True])
def test_total_sheets(read, from_files):
    variants = [
        (ISSUED_GRID, RATES_GRID),
        ({**ISSUED_GRID, 7: [MEDIUM_BUSINESS_LABEL, 999, "-"]}, RATES_GRID),
        (ISSUED_GRID, {**RATES_GRID, 3: [None, "1.24", None, "02.24 *"]}),
        (ISSUED_GRID, {**RATES_GRID, 5: ["По всем кредитам", 18.5, "6,0", 6.5, 19.0]}),
        (
            {3: [None, "01.24", None, None, "02.24"], 6: ["Прочее", 1, 1, 1, 1, 1]},
            RATES_GRID,
        ),
    ]
    workbooks = [
        {"Выдано кредитов": issued, "2. СТАВКИ": rates} for issued, rates in variants
    ]
    result = read(
        TOTAL_LAYOUT, *workbooks, {"Выдано": ISSUED_GRID}, from_files=from_files
    )
    all_facts = {(JANUARY, *row) for row in EXPECTED_TOTAL_JANUARY} | {
        (FEBRUARY, *row) for row in EXPECTED_TOTAL_FEBRUARY
    }
    assert group_by_workbook(result.facts, "period", "type", "amount", "rate") == {
        1: all_facts,
        2: {(JANUARY, *row) for row in EXPECTED_TOTAL_JANUARY[:4]},
        3: {(*row[:3], None) for row in all_facts},
        4: {(JANUARY, *row) for row in EXPECTED_TOTAL_JANUARY[:2]},
        5: {(JANUARY, 1, 0, None), (JANUARY, 2, 0, 18.5), (JANUARY, 3, 0, 6)},
    }
    assert to_sorted_tuples(
        result.rejects.filter("scope != 'row'"),
        "source_id",
        "reason",
        "sheet_idx",
        "row_idx",
        "col_idx",
    ) == [
        (2, "bad_amount", 0, 7, 2),
        (4, "bad_rate", 1, 5, 2),
        (6, "no_rates_sheet", None, None, None),
    ]


def test_missing_rows_do_not_fall_back_to_later_sheets(read):
    incomplete_grid = {row: values for row, values in ISSUED_GRID.items() if row != 6}
    result = read(
        TOTAL_LAYOUT,
        {
            "Выдано": incomplete_grid,
            "Выдано (прежняя форма)": ISSUED_GRID,
            "Ставки": RATES_GRID,
        },
    )
    assert {row[0] for row in to_sorted_tuples(result.facts, "type")} == {1, 2, 3, 5}


def test_draft_total_skips_footnoted_months_and_uses_fixed_rate_columns(read):
    facts_df = read(TOTAL_DRAFT, {"Выдано": ISSUED_GRID, "Ставки": RATES_GRID}).facts
    assert set(to_sorted_tuples(facts_df, "period", "rate")) == {
        (JANUARY, None),
        (JANUARY, 20),
        (JANUARY, 7.5),
    }


@pytest.mark.parametrize(
    ("layout", "amounts"), [(TOTAL_LAYOUT, [7, 1, 4]), (TOTAL_CHANGE_CHECK, [7, 5, 4])]
)
def test_source_workbook_is_selected_per_type(read, layout, amounts):
    figures_df = read(
        layout,
        make_total_sheets(1, None),
        make_total_sheets(3, 4),
        make_total_sheets(5, None),
    ).figures
    assert [
        amount for _, amount in to_sorted_tuples(figures_df, "type", "amount")
    ] == amounts


@pytest.mark.parametrize(
    ("layout", "expected"),
    [
        (AGRI_LAYOUT, [120, None, 110, 120, 135]),
        (AGRI_DRAFT, [120, 110, 110, 120, 135]),
        (AgriLayout(dedup_before_rollup=True), [120, None, 110, 120, 120]),
    ],
)
def test_agri_yearly_rollup(read, layout, expected):
    half_year_amounts = dict.fromkeys(range(1, 7), 10)
    reports_by_year = {
        2020: [FULL_YEAR_AMOUNTS],
        2021: [dict.fromkeys(range(1, 12), 10)],
        2022: [{**FULL_YEAR_AMOUNTS, 5: None}],
        2023: [half_year_amounts, {month + 6: 10 for month in half_year_amounts}],
        2024: [FULL_YEAR_AMOUNTS, {12: 15}],
    }
    workbooks = [
        {"Выдано": make_agri_sheet(amounts, year)}
        for year, reports in reports_by_year.items()
        for amounts in reports
    ]
    figures_df = read(layout, *workbooks).figures.filter(
        "type = 2 AND month(period) = 12"
    )
    rows = to_sorted_tuples(figures_df, "period", "period_type", "amount")
    actual = {(period.year, grain): amount for period, grain, amount in rows}
    assert [actual.get((year, "year")) for year in reports_by_year] == expected
    assert actual[2024, "month"] == 10


@pytest.mark.parametrize(
    ("layout", "expected"),
    [
        (INDUSTRY_LAYOUT, 125),
        (IndustryLayout(dedup_before_rollup=True), 120),
        (INDUSTRY_DRAFT, 3),
    ],
)
def test_industry_yearly_rollup_uses_single_workbook(read, layout, expected):
    duplicate_month_grid = make_industry_sheet(FULL_YEAR_AMOUNTS)
    duplicate_month_grid[3].append("12.24*")
    duplicate_month_grid[5].append(5)
    figures_df = read(
        layout,
        {"Выдано": make_industry_sheet({1: 1, 2: 2})},
        {"Выдано": duplicate_month_grid},
    ).figures
    assert to_sorted_tuples(figures_df.filter("period_type = 'year'"), "amount") == [
        (expected,)
    ]
