"""Pure-Python reference implementation of the site loads, processing one link at a time without Spark."""

import calendar
import csv
import math
import re
from collections import defaultdict
from datetime import date, datetime
from functools import cache

import pyarrow.parquet as pq

from sheetmart.functions.periods import MONTH_NAMES
from sheetmart.functions.web import WORKBOOK_CONTENT_TYPE
from sheetmart.sources.links import LINK_RULES
from sheetmart.sources.snapshots import HEADER
from sheetmart.sources.tables import table_path
from tests.support.documents import Sheet, parse_html_tree, sample_workbook

RUBRIC_ORDER = {"agri": [1, 2, 3, 4], "industry": [3, 2, 1, 4], "total": [4, 3, 2, 1]}

_ORDINAL_PREFIX_PATTERN = re.compile(r"^\d+\. *")


@cache
def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def is_ok(row: dict | None) -> bool:
    return row is not None and row["status"] is not None and row["status"] < 400


def sort_by_fetch_time(payloads: list[dict]) -> list[dict]:
    return sorted(payloads, key=lambda row: (row["fetched_at"], row["response_id"]))


def get_latest_responses(payloads: list[dict]) -> dict[str, dict]:
    return {row["url"]: row for row in sort_by_fetch_time(payloads)}


def get_first_successful_responses(payloads: list[dict]) -> dict[str, dict]:
    return {
        row["url"]: row for row in reversed(sort_by_fetch_time(payloads)) if is_ok(row)
    }


def to_absolute_url(site_root: str, href: str) -> str:
    return href if href.startswith(("http://", "https://")) else site_root + href


def links(data_dir: str, mart: str) -> list[dict]:
    return extract_mart_links(table(data_dir, "listing_pages"), mart)


def extract_mart_links(pages: list[dict], mart: str) -> list[dict]:
    """Extract a mart's links from the listing pages, in visit order."""
    rule, mart_links = LINK_RULES[mart], []
    for page in pages:
        tree = parse_html_tree(
            page["html"] if mart == "industry" or is_ok(page) else None
        )
        if mart == "agri":
            titles = (
                card.find("div", "posts-files__title")
                for card in tree.find("div", "posts-files__item")
            )
            anchors = [
                next((a for title in card for a in title.find("a")), None)
                for card in titles
            ]
        else:
            anchors = [
                (
                    a
                    if a.has_one_text() and a.attributes.get("href", "").startswith("/")
                    else None
                )
                for a in tree.find("a")
            ]
        for link_pos, anchor in enumerate(anchors):
            if (
                anchor
                and rule.phrase in anchor.text()
                and not any(text in anchor.text() for text in rule.forbidden)
            ):
                href = anchor.attributes.get("href", "")
                mart_links.append(
                    {
                        **{
                            name: page[name]
                            for name in ("listing_id", "publisher_id", "rubric")
                        },
                        "link_pos": link_pos,
                        "mart": mart,
                        "title": anchor.text().strip(),
                        "url": to_absolute_url(page["site_root"], href),
                        "file_name": href.rpartition("/")[2] + ".xlsx",
                    }
                )
    rubric_rank = RUBRIC_ORDER[mart].index
    return sorted(
        mart_links,
        key=lambda link: (
            rubric_rank(link["rubric"]),
            link["listing_id"],
            link["link_pos"],
        ),
    )


def route(response: dict | None) -> str:
    if not is_ok(response):
        return "failed"
    content_type = (response["content_type"] or "").lower()
    return (
        "workbook"
        if WORKBOOK_CONTENT_TYPE in content_type
        else "page" if "text/html" in content_type else "skip"
    )


def landing_target(response: dict) -> str | None:
    page = parse_html_tree((response["content"] or b"").decode(errors="replace"))
    hrefs = (a.attributes.get("href", "") for a in page.find("a"))
    return next(
        (
            to_absolute_url(response["site_root"], href)
            for href in hrefs
            if ".xlsx" in href.lower()
        ),
        None,
    )


def resolve_links(
    all_links: list[dict], responses: dict[str, dict]
) -> list[tuple[dict, list[Sheet]]]:
    """Return (link, sheets) for each link that resolves to a readable workbook."""
    resolved = []
    for link in all_links:
        response = responses.get(link["url"])
        if link["mart"] == "total" and route(response) != "workbook":
            response = (
                responses.get(landing_target(response))
                if route(response) == "page"
                else None
            )
        if is_ok(response) and (sheets := sample_workbook(response["content"])):
            resolved.append((link, sheets))
    return resolved


def workbooks(
    data_dir: str, mart: str, responses: dict[str, dict]
) -> list[tuple[int, list[Sheet]]]:
    """Return (publisher ID, sheets) for each link that resolves to a readable workbook, in visit order."""
    return [
        (link["publisher_id"], sheets)
        for link, sheets in resolve_links(links(data_dir, mart), responses)
    ]


def number(text: str | None) -> float | None:
    well_formed = text is not None and re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", text.strip(), re.I | re.A
    )
    return float(text) if well_formed and math.isfinite(float(text)) else None


def month_end(year: int, month: int) -> date | None:
    return (
        date(year, month, calendar.monthrange(year, month)[1])
        if 1 <= month <= 12
        else None
    )


def header(sheet: Sheet, row: int, col: int) -> str | None:
    texts = (sheet.text(row, col_idx) for col_idx in range(col, -1, -1))
    return next((text.strip() for text in texts if text is not None), None)


def find_keyword_row(sheet: Sheet, keyword: str, start: int) -> int | None:
    return next(
        (
            row
            for row in range(start, sheet.n_rows)
            if keyword in (sheet.text(row, 0) or "").lower()
        ),
        None,
    )


def load_type_codes(data_dir: str, mart: str) -> list[dict]:
    mart_codes = (
        code for code in table(data_dir, "code_lists") if code["mart"] == mart
    )
    return sorted(mart_codes, key=lambda code: code["type"])


def make_figure(
    publisher, period, type_id, period_type, description, amount, rate=None
) -> dict:
    return {
        "publisher_id": publisher,
        "period": period,
        "type": type_id,
        "period_type": period_type,
        "type_description": description,
        "amount": amount,
        "rate": rate,
    }


def deduplicate_figures(figures: list[dict]) -> list[dict]:
    return list(
        {
            (f["publisher_id"], f["period"], f["type"], f["period_type"]): f
            for f in reversed(figures)
        }.values()
    )


def aggregate_yearly(monthly_figures: list[dict], complete_only: bool) -> list[dict]:
    yearly_groups = defaultdict(list)
    for f in monthly_figures:
        yearly_groups[
            f["type_description"], f["publisher_id"], f["type"], f["period"].year
        ].append(f)
    return [
        make_figure(
            publisher,
            date(year, 12, 31),
            type_id,
            "year",
            description,
            math.fsum(f["amount"] for f in group),
        )
        for (description, publisher, type_id, year), group in sorted(
            yearly_groups.items()
        )
        if not complete_only or len({f["period"] for f in group}) == 12
    ]


def agri_figures(books, code_list, draft=False) -> list[dict]:
    codes_by_text = {code["match_text"]: code for code in code_list}
    monthly_figures = []
    for publisher, sheets in books:
        for sheet in (sheet for sheet in sheets if sheet.name == "Выдано"):
            row = find_keyword_row(sheet, "сельское", 0)
            amounts = defaultdict(dict)
            for col in range(1, sheet.n_cols if row is not None else 0):
                levels = [header(sheet, level, col) for level in (4, 5, 6)]
                if None in levels or "|" in "".join(levels):
                    continue
                period_match, code = re.search(
                    r"за\s(\w+)\s(\d{4})", levels[0]
                ), codes_by_text.get(" ".join(levels[1:]))
                value = number(
                    (sheet.text(row, col) or "").replace(" ", "").replace(",", ".")
                    or "0"
                )
                if (
                    period_match
                    and period_match[1].lower() in MONTH_NAMES
                    and code
                    and value is not None
                ):
                    period = month_end(
                        int(period_match[2]),
                        MONTH_NAMES.index(period_match[1].lower()) + 1,
                    )
                    amounts[period][code["type"], code["type_description"]] = round(
                        value, 2
                    )
            for period, amounts_by_type in amounts.items():
                amounts_by_type[1, "Всего"] = round(sum(amounts_by_type.values()), 2)
                monthly_figures += [
                    make_figure(publisher, period, key[0], "month", key[1], value)
                    for key, value in amounts_by_type.items()
                ]
    return deduplicate_figures(
        monthly_figures + aggregate_yearly(monthly_figures, complete_only=not draft)
    )


def industry_months(publisher, sheets, code_list, draft=False) -> list[dict]:
    types_by_text = {
        code["draft_match_text" if draft else "match_text"]: code["type"]
        for code in code_list
    }
    monthly_figures, is_invalid = [], False
    for sheet in (sheet for sheet in sheets if sheet.name == "Выдано"):
        headers = [
            (header(sheet, 3, col), header(sheet, 4, col))
            for col in range(sheet.n_cols)
        ]
        for col, (month, measure) in enumerate(headers):
            period_match = re.match(r"(\d\d)\.(\d\d)(?!\d)", month or "")
            if not (
                col
                and period_match
                and (measure or "").endswith("Сумма")
                and headers.index(headers[col]) == col
            ):
                continue
            period = month_end(2000 + int(period_match[2]), int(period_match[1]))
            for row in range(5, sheet.n_rows):
                if sheet.text(row, 0) is None or sheet.text(row, col) in (None, "-"):
                    continue
                label = " ".join(sheet.text(row, 0).split())
                amount = number(sheet.text(row, col))
                type_id = types_by_text.get(
                    label if draft else _ORDINAL_PREFIX_PATTERN.sub("", label).lower()
                )
                is_invalid |= period is None or (type_id is not None and amount is None)
                monthly_figures += (
                    [make_figure(publisher, period, type_id, "month", label, amount)]
                    if type_id
                    else []
                )
    return [] if is_invalid else monthly_figures


def industry_figures(books, code_list, draft=False) -> list[dict]:
    per_workbook = (
        industry_months(publisher, sheets, code_list, draft)
        for publisher, sheets in books
    )
    figures = [
        f
        for monthly_figures in per_workbook
        for f in monthly_figures
        + aggregate_yearly(monthly_figures, complete_only=not draft)
    ]
    return [
        {
            **f,
            "type_description": _ORDINAL_PREFIX_PATTERN.sub("", f["type_description"]),
        }
        for f in deduplicate_figures(figures)
    ]


def _extract_rate_texts(rates: Sheet, label: str, draft: bool) -> dict[str, str | None]:
    if draft:
        row = find_keyword_row(rates, "по всем кредитам", 1)
        return {"national": rates.text(row, 7), "foreign": rates.text(row, 8)}
    for col in (col for col in range(rates.n_cols) if rates.kind(3, col) == "text"):
        if rates.text(3, col).strip().replace("*", "") == label.strip().replace(
            "*", ""
        ):
            national_first = "нац" in (rates.text(4, col) or "").lower()
            currencies = (
                ("national", "foreign") if national_first else ("foreign", "national")
            )
            return (
                dict(zip(currencies, (rates.text(5, col), rates.text(5, col + 1))))
                if col + 1 < rates.n_cols
                else {}
            )
    return {}


def _extract_total_monthly_figures(
    publisher, issued: Sheet, rates: Sheet, code_list, draft, code_columns
):
    for col in range(1, issued.n_cols - 2):
        label = issued.text(3, col) if issued.kind(3, col) == "text" else ""
        period_match = re.fullmatch(
            r"(\d+)\.(\d\d)", label.strip() if draft else re.sub(r"[^0-9.]", "", label)
        )
        period = period_match and month_end(
            2000 + int(period_match[2]), int(period_match[1])
        )
        for code in code_list if period else ():
            row = find_keyword_row(issued, code[code_columns[0]], 1)
            offsets = {"national": [1], "foreign": [2], "all": [1, 2]}[code["currency"]]
            defaults_to_zero = row is None and code["type"] <= 3
            texts = (
                ["0"]
                if defaults_to_zero
                else [issued.text(row, col + offset) for offset in offsets]
            )
            rate = (
                _extract_rate_texts(rates, label, draft).get(code["currency"])
                if None not in texts
                else None
            )
            if any(
                text is not None and number(text) is None for text in [*texts, rate]
            ):
                return
            if None not in texts:
                amount = sum(map(number, texts))
                yield make_figure(
                    publisher,
                    period,
                    code["type"],
                    "month",
                    code[code_columns[1]],
                    amount,
                    number(rate),
                )


def total_months(
    publisher, sheets, code_list, draft=False, change_check=False
) -> list[dict]:
    code_columns = (
        ("draft_match_text", "draft_description")
        if change_check
        else ("match_text", "type_description")
    )
    issued, rates = (
        next((s for s in sheets if stem in s.name.lower()), None)
        for stem in ("выдано", "ставк")
    )
    if not (issued and rates):
        return []
    return list(
        _extract_total_monthly_figures(
            publisher, issued, rates, code_list, draft or change_check, code_columns
        )
    )


def total_figures(books, code_list, draft=False, change_check=False) -> list[dict]:
    monthly_figures = [
        f for book in books for f in total_months(*book, code_list, draft, change_check)
    ]
    return deduplicate_figures(
        monthly_figures[::-1] if change_check else monthly_figures
    )


def facts(
    mart: str, publisher: int, sheets: list[Sheet], code_list: list[dict]
) -> list[dict]:
    """Extract the monthly figures from a single workbook."""
    if mart == "agri":
        return [
            f
            for f in agri_figures([(publisher, sheets)], code_list)
            if f["period_type"] == "month"
        ]
    return (industry_months if mart == "industry" else total_months)(
        publisher, sheets, code_list
    )


FIGURE_EXTRACTORS = {
    "agri": agri_figures,
    "industry": industry_figures,
    "total": total_figures,
}


def extract_site_figures(
    data_dir: str, mart: str, responses: dict[str, dict] | None = None, **options
) -> list[dict]:
    responses = (
        get_latest_responses(table(data_dir, "payloads"))
        if responses is None
        else responses
    )
    return FIGURE_EXTRACTORS[mart](
        workbooks(data_dir, mart, responses), load_type_codes(data_dir, mart), **options
    )


def amount_columns(mart: str, sheets: list[Sheet], code_list: list[dict]) -> int | None:
    """Count a workbook's amount columns, or return None if a sheet required by the mart is missing or empty."""
    non_empty_sheets = [sheet for sheet in sheets if sheet.cells]
    if mart == "total":
        issued, rates = (
            next((s for s in non_empty_sheets if stem in s.name.lower()), None)
            for stem in ("выдано", "ставк")
        )
        if not (issued and rates):
            return None
        labels = (
            issued.text(3, col)
            for col in range(1, issued.n_cols - 2)
            if issued.kind(3, col) == "text"
        )
        periods = (
            re.fullmatch(r"(\d+)\.\d\d", re.sub(r"[^0-9.]", "", label))
            for label in labels
        )
        return 2 * sum(1 <= int(period[1]) <= 12 for period in periods if period)
    if not (
        sheet := next(
            (sheet for sheet in non_empty_sheets if sheet.name == "Выдано"), None
        )
    ):
        return None
    header_rows = (3, 4) if mart == "industry" else (4, 5, 6)
    first_header, *headers = (
        tuple(header(sheet, row, col) for row in header_rows)
        for col in range(sheet.n_cols)
    )
    headers = [levels for levels in headers if None not in levels]
    if mart == "industry":
        return sum(
            measure.endswith("Сумма") and not month.startswith("за")
            for month, measure in set(headers) - {first_header}
        )
    known_labels = {code["match_text"] for code in code_list if code["type"] != 1}
    months = (
        re.search(r"за\s(\w+)\s\d{4}", month)
        for month, *label_parts in headers
        if " ".join(label_parts) in known_labels
    )
    return sum(
        month[1].lower() in MONTH_NAMES and "|" not in month.string
        for month in months
        if month
    )


def build_snapshot_rows(data_dir: str) -> dict[tuple, dict]:
    rows = {}
    for file in table(data_dir, "snapshot_files"):
        lines = list(
            csv.reader(
                file["content"].decode("utf-8-sig", errors="replace").splitlines()
            )
        )
        for fields in lines[1:] if lines and tuple(lines[0]) == HEADER else ():
            if (
                len(fields) == 7
                and fields[2].isdigit()
                and re.fullmatch(r"\d{4}-\d\d-\d\d", fields[6])
            ):
                key = (
                    file["publisher_id"],
                    date.fromisoformat(fields[6]),
                    int(fields[2]),
                )
                rows[key] = {
                    **dict(zip(("publisher_id", "period", "type"), key)),
                    "load_date": datetime.fromisoformat(fields[0]),
                    "package_id": int(fields[1]),
                    "type_description": fields[3] or None,
                    "issued_month_kzt": number(fields[4]),
                    "rate_percentage": number(fields[5]),
                }
    return rows
