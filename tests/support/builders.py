"""Builders for small synthetic test inputs: sheets, workbooks, pages and complete data directories."""

import io
import zipfile
from datetime import date, datetime
from html import escape
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sheetmart.functions.periods import MONTH_NAMES
from sheetmart.functions.web import WORKBOOK_CONTENT_TYPE
from sheetmart.sources.links import LINK_RULES
from sheetmart.sources.tables import SCHEMAS, table_path
from tests.support.plain import month_end

# A sheet is represented as {row index: [value of column 0, value of column 1, ...]}, with None for a blank cell.
Grid = dict[int, list]

SMALL_BUSINESS_LABEL = "субъектам малого предпринимательства"
MEDIUM_BUSINESS_LABEL = "субъектам среднего предпринимательства"
NATIONAL_CURRENCY_LABEL = "в национальной валюте"
FOREIGN_CURRENCY_LABEL = "в иностранной валюте"
SITE_URL = "https://site.example"

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_agri_sheet(amounts: dict[int, object], year: int = 2024) -> Grid:
    """Build an agri sheet of small-business amounts in national currency, with one column per given month."""
    return {
        4: [None, *(f"за {MONTH_NAMES[month - 1]} {year} года" for month in amounts)],
        5: [None, SMALL_BUSINESS_LABEL],
        6: [None, NATIONAL_CURRENCY_LABEL],
        7: ["Сельское хозяйство", *amounts.values()],
    }


def make_industry_sheet(
    amounts: dict[int, object], label: str = "2. Обрабатывающая промышленность"
) -> Grid:
    return {
        3: [None, *(f"{month:02d}.24" for month in amounts)],
        4: [None, "Сумма"],
        5: [label, *amounts.values()],
    }


def make_total_sheets(
    national: object = 100, foreign: object = 40, label: str = "01.24"
) -> dict[str, Grid]:
    return {
        "Выдано": {
            3: [None, label],
            5: ["Всего кредиты выданные", 1, national, foreign],
        },
        "Ставки": {
            3: [None, label],
            4: [None, "в нац. валюте", "в ин. валюте"],
            5: ["По всем кредитам", 18.5, 6],
        },
    }


def make_cell_rows(
    source_id: int, mart: str, sheets: dict[str, Grid], publisher_id: int = 1
) -> list[dict]:
    """Convert a workbook to cell archive rows. Blank cells are omitted, which must not affect results."""
    return [
        {
            "source_id": source_id,
            "publisher_id": publisher_id,
            "mart": mart,
            "sheet_idx": sheet_idx,
            "sheet_name": name,
            "row_idx": row_idx,
            "col_idx": col_idx,
            "text": str(value),
            "kind": "text" if isinstance(value, str) else "number",
            "n_rows": max(grid) + 1,
            "n_cols": width,
        }
        for sheet_idx, (name, grid) in enumerate(sheets.items())
        for width in [max(map(len, grid.values()))]
        for row_idx, row in grid.items()
        for col_idx, value in enumerate(row)
        if value is not None
    ]


def xlsx_from_xml(
    sheets: dict[str, str], shared: str = "", styles: str = "", properties: str = ""
) -> bytes:
    """Build an XLSX file from XML fragments for each sheet's data, the shared strings and the style sheet."""

    def render_relationships(*targets: tuple[str, str]) -> str:
        entries = (
            f'<Relationship Id="{path}" Type="{_RELATIONSHIPS_NS}/{kind}" Target="{path}"/>'
            for kind, path in targets
        )
        return f"<Relationships>{''.join(entries)}</Relationships>"

    parts = {
        name: f"worksheets/part{len(sheets) - index}.xml"
        for index, name in enumerate(sheets)
    }
    entries = "".join(
        f'<sheet name="{escape(name)}" r:id="{part}"/>' for name, part in parts.items()
    )
    worksheets = (("worksheet", part) for part in parts.values())
    namespaces = f'xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"'
    members = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f"<workbook {namespaces}>{properties}<sheets>{entries}</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("sharedStrings", "/xl/strings.xml"), ("styles", "styles.xml"), *worksheets
        ),
        "xl/strings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared}</sst>',
        "xl/styles.xml": f'<styleSheet xmlns="{_SPREADSHEET_NS}">{styles}</styleSheet>',
    }
    for name, rows in sheets.items():
        members[f"xl/{parts[name]}"] = (
            f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows}</sheetData></worksheet>'
        )
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        for member, text in members.items():
            archive.writestr(member, text)
    return content.getvalue()


def xlsx(sheets: dict[str, Grid]) -> bytes:
    def render_cell(value: object) -> str:
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "<c/>" if value is None else f"<c><v>{value}</v></c>"

    def render_rows(grid: Grid) -> str:
        return "".join(
            f'<row r="{index + 1}">{"".join(map(render_cell, row))}</row>'
            for index, row in sorted(grid.items())
        )

    return xlsx_from_xml({name: render_rows(grid) for name, grid in sheets.items()})


def link(mart: str, href: str) -> str:
    anchor = f'<a href="{href}">{LINK_RULES[mart].phrase}</a>'
    return f'<div class="posts-files__item"><div class="posts-files__title">{anchor}</div></div>'


def listing(listing_id: int, html: str | None, **changes) -> dict:
    defaults = {
        "publisher_id": 1,
        "site_root": SITE_URL,
        "rubric": 1,
        "url": f"{SITE_URL}/list/{listing_id}",
        "status": 200,
    }
    return {"listing_id": listing_id, "html": html, **defaults, **changes}


def make_payload(response_id: int, href: str, content: bytes | None, **changes) -> dict:
    defaults = {
        "publisher_id": 1,
        "site_root": SITE_URL,
        "status": 200,
        "content_type": WORKBOOK_CONTENT_TYPE,
    }
    request = {"url": SITE_URL + href, "fetched_at": datetime(2025, 7, 1, 1)}
    return {
        "response_id": response_id,
        "content": content,
        **request,
        **defaults,
        **changes,
    }


def staged(record_id: int, **changes) -> dict:
    defaults = {
        "publisher_id": 1,
        "mart": "total",
        "source_id": 1,
        "col_idx": 1,
        "type": 2,
        "type_description": "Всего",
    }
    time_fields = {"period": date(2024, 1, 31), "received_at": datetime(2024, 3, 1)}
    return {"record_id": record_id, "amount": 1.0, **defaults, **time_fields, **changes}


def make_total_row(
    package_id: int, month: int, amount: float, rate: float | None = None, **changes
) -> dict:
    defaults = {
        "publisher_id": 1,
        "load_date": datetime(2025, 1, 1),
        "type": 2,
        "type_description": "Всего",
    }
    values = {
        "period": month_end(2024, month),
        "issued_month_kzt": amount,
        "rate_percentage": rate,
    }
    return {"package_id": package_id, **defaults, **values, **changes}


def create_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def create_table_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(name, rows), SCHEMAS[name])


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write the given tables to a data directory and return its path. All other tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])),
            table_path(str(folder), name),
        )
    return str(folder)
