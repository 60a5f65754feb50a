"""Test each layout against its pure-Python reference implementation on randomly corrupted synthetic workbooks."""

import random

import pytest
from pyspark.sql.functions import col, lit

from sheetmart.layouts import presets
from sheetmart.operators.grid import pack_rows
from tests.support import plain
from tests.support.builders import (
    FOREIGN_CURRENCY_LABEL,
    MEDIUM_BUSINESS_LABEL,
    NATIONAL_CURRENCY_LABEL,
    SMALL_BUSINESS_LABEL,
    make_agri_sheet,
    make_cell_rows,
    create_table_df,
    make_industry_sheet,
)
from tests.support.compare import assert_same_rows
from tests.support.documents import Sheet

EDGE_CASE_VALUES = [None, "-", " ", "x", "1 234,5", " 7.5\n", "1e3", -2.675, 0]
EDGE_CASE_HEADERS = [
    None,
    3.24,
    "03.24*",
    "03.24 *",
    "3.24",
    "13.24",
    "03.2024",
    "03.24 г.",
    "за МАЙ 2024",
    "за май 2024 | итог",
    "за 2024",
    "Доля",
    " Сумма ",
    "в нац. валюте",
    MEDIUM_BUSINESS_LABEL,
    NATIONAL_CURRENCY_LABEL,
    FOREIGN_CURRENCY_LABEL,
]
EDGE_CASE_LABELS = [
    None,
    "СЕЛЬСКОЕ",
    "1.ОБРАБАТЫВАЮЩАЯ  промышленность",
    "Информация и связь",
    "малого предпринимательства",
]

LAYOUT_CASES = {
    "agri": (presets.AGRI_LAYOUT, {}),
    "agri-draft": (presets.AGRI_DRAFT, {"draft": True}),
    "industry": (presets.INDUSTRY_LAYOUT, {}),
    "industry-draft": (presets.INDUSTRY_DRAFT, {"draft": True}),
    "total": (presets.TOTAL_LAYOUT, {}),
    "total-draft": (presets.TOTAL_DRAFT, {"draft": True}),
    "change-check": (presets.TOTAL_CHANGE_CHECK, {"change_check": True}),
}


def generate_random_workbook(rng, mart):
    def generate_amounts(count):
        return [rng.randrange(10**6) / 1000 for _ in range(count)]

    monthly_amounts = dict(enumerate(generate_amounts(12), start=1))
    if mart == "agri":
        sheets = {
            "Выдано": {
                **make_agri_sheet(monthly_amounts),
                8: ["Прочее", *generate_amounts(12)],
            }
        }
    elif mart == "industry":
        sheets = {
            "Выдано": {
                **make_industry_sheet(monthly_amounts),
                6: ["Прочее", *generate_amounts(12)],
            }
        }
    else:
        months = [f"{rng.randint(1, 6):02d}.24" for _ in range(4)]
        issued_rows = {
            5: ["Всего кредиты выданные", *generate_amounts(12)],
            6: [SMALL_BUSINESS_LABEL, *generate_amounts(12)],
            7: [MEDIUM_BUSINESS_LABEL, *generate_amounts(12)],
        }
        currencies = rng.choices(["в нац. валюте", "в ин. валюте"], k=8)
        rate_rows = {
            4: [None, *currencies],
            5: ["По всем кредитам", *generate_amounts(8)],
        }
        sheets = {
            "Выдано": {
                3: [None, *(cell for month in months for cell in (month, None, None))],
                **issued_rows,
            },
            "Ставки": {
                3: [None, *(cell for month in months for cell in (month, None))],
                **rate_rows,
            },
        }

    first_body_row = 7 if mart == "agri" else 5
    for grid in sheets.values():
        width = rng.choice([13, 13, 13, 12, 8])
        for row_idx, row in grid.items():
            row[:] = (row + [None] * width)[:width]
            for col_idx in range(width):
                edge_cases = (
                    EDGE_CASE_HEADERS
                    if row_idx < first_body_row
                    else EDGE_CASE_VALUES if col_idx else EDGE_CASE_LABELS
                )
                if rng.random() < (0.03 if col_idx else 0.15):
                    row[col_idx] = rng.choice(edge_cases)
    return sheets


def grid_to_sheet(name, grid):
    cells = make_cell_rows(0, "", {name: grid})
    return Sheet(
        name,
        {
            (cell["row_idx"], cell["col_idx"]): (cell["kind"], cell["text"])
            for cell in cells
        },
    )


@pytest.mark.parametrize("case", LAYOUT_CASES)
def test_figures_match_reference_with_unordered_and_duplicate_cells(
    spark, data_root, code_lists, like_a_cluster, case
):
    (layout, options), rng = LAYOUT_CASES[case], random.Random(case)
    mart, workbooks, cells = layout.mart.name, [], []
    for source_id in range(300):
        publisher_id, grids = rng.choice(
            [0, rng.randrange(100)]
        ), generate_random_workbook(rng, mart)
        sheets = [grid_to_sheet(name, grid) for name, grid in grids.items()]
        workbooks.append((publisher_id, sheets))
        for cell in make_cell_rows(source_id, mart, grids, publisher_id):
            cells.append({**cell, "n_cols": sheets[cell["sheet_idx"]].n_cols})
    cells += rng.choices(cells, k=2000)
    rng.shuffle(cells)

    rows_df = pack_rows(create_table_df(spark, "sheet_cells", cells).repartition(5))
    visit_columns = {
        "first_visit": col("source_id"),
        "last_visit": col("source_id"),
        "visits": lit(1),
    }
    figures_df = layout.figures(
        layout.facts(layout.readings(rows_df, code_lists), code_lists).withColumns(
            visit_columns
        )
    )
    assert_same_rows(
        figures_df,
        plain.FIGURE_EXTRACTORS[mart](
            workbooks,
            plain.load_type_codes(str(data_root / "sf0.001"), mart),
            **options,
        ),
    )
