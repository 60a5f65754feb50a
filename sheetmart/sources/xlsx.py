"""Read the stored cell values of an XLSX file (ECMA-376) row by row. Spark has no built-in reader for the format."""

import io
import posixpath
import re
import zipfile
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timedelta
from functools import cache
from itertools import chain
from xml.etree.ElementTree import Element, fromstring, iterparse

# Strings that represent a missing value; these cells are treated as blank.
NA_VALUES = frozenset(
    {
        "",
        "N/A",
        "n/a",
        "#N/A",
        "NA",
        "<NA>",
        "NULL",
        "null",
        "NaN",
        "nan",
        "-NaN",
        "-nan",
        "None",
        "#NA",
        "#N/A N/A",
        "1.#IND",
        "-1.#IND",
        "1.#QNAN",
        "-1.#QNAN",
    }
)

# Built-in XLSX number format IDs for dates and times, and the maximum sheet dimensions.
BUILT_IN_DATE_FORMATS = frozenset(
    (*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59))
)
MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384

ROW_FIELDS = (
    "sheet_idx int, sheet_name string, n_rows int, n_cols int, row_idx int, blank_rows_above int, "
    "kinds array<string>, texts array<string>, error string"
)

_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[(?![hms]+\])[^\]]*\]|[\\_*].', re.IGNORECASE)
_BLANK_CELL = (None, None)

# Workbooks up to this uncompressed size are parsed once, in memory. Larger ones are streamed in two passes.
_MAX_IN_MEMORY_PARSE_BYTES = 8 << 20

Cells = dict[int, tuple[str, str]]


def iter_workbook_rows(
    content: bytes | None, sheet_filter: Callable[[str], bool]
) -> Iterator[tuple]:
    """Yield one ``ROW_FIELDS`` record per non-blank row of each sheet that passes ``sheet_filter``.

    An empty or excluded sheet yields one record with null row fields. Validation completes before the first row is
    yielded, so a file that is unreadable, or runs out of memory despite streaming, yields only one ``error`` record.
    """
    try:
        sheets = _Workbook(zipfile.ZipFile(io.BytesIO(content or b""))).checked_sheets(
            sheet_filter
        )
    except Exception as error:
        # A corrupt file can raise almost any exception from the ZIP reader, the decompressor or the XML parser.
        return iter([(None,) * 8 + (f"{type(error).__name__}: {error}",)])
    return chain.from_iterable(
        _iter_sheet_records(sheet_idx, *sheet) for sheet_idx, sheet in enumerate(sheets)
    )


def _iter_sheet_records(
    sheet_idx: int,
    sheet_name: str,
    row_metadata: dict[int, tuple[int, int]],
    rows: Iterable[tuple[int, Cells]],
) -> Iterator[tuple]:
    shape = max(row_metadata, default=-1) + 1, max(
        (width for _, width in row_metadata.values()), default=0
    )
    row_indices = [-1, *sorted(row_metadata)]
    for position, (row_idx, cells) in enumerate(rows):
        last_position, width = row_metadata[row_idx]
        if position == last_position:
            kinds, texts = zip(
                *(cells.get(col_idx, _BLANK_CELL) for col_idx in range(width))
            )
            blank_rows_above = (
                row_idx - row_indices[bisect_left(row_indices, row_idx) - 1] - 1
            )
            yield sheet_idx, sheet_name, *shape, row_idx, blank_rows_above, kinds, texts, None
    if not row_metadata:
        yield sheet_idx, sheet_name, *shape, None, None, None, None, None


class _Workbook:
    def __init__(self, archive: zipfile.ZipFile):
        self._archive = archive
        self._is_small = (
            sum(member.file_size for member in archive.infolist())
            <= _MAX_IN_MEMORY_PARSE_BYTES
        )
        self._column_index = cache(_column_index)
        workbook_part = self._related("")["officeDocument"]
        self._parts = self._related(workbook_part)
        self._root = fromstring(archive.read(workbook_part))
        self._ns = self._root.tag.removesuffix("workbook")
        self._from_1904 = any(
            props.get("date1904") in ("1", "true")
            for props in self._root.findall("{*}workbookPr")
        )
        strings_part = self._parts.get("sharedStrings")
        self._strings = (
            list(map(self._joined_text, self._elements(strings_part, "si")))
            if strings_part
            else []
        )
        self._date_styles = _date_styles(self._optional_part("styles"))

    def checked_sheets(self, sheet_filter: Callable[[str], bool]) -> list[tuple]:
        """Validate the selected sheets and return ``(name, row_metadata, rows)`` for every sheet.

        ``row_metadata`` maps the index of each non-blank row to its position in the file and its width.
        """
        sheets = []
        for sheet in self._root.findall("{*}sheets/{*}sheet"):
            name = sheet.attrib["name"]
            (part,) = (
                self._parts[value]
                for key, value in sheet.items()
                if key.endswith("}id")
            )
            if not sheet_filter(name):
                first_pass = second_pass = ()
            elif self._is_small:
                first_pass = second_pass = list(self._filled_rows(part))
            else:
                first_pass, second_pass = self._filled_rows(part), self._filled_rows(
                    part
                )
            row_metadata = {
                row_idx: (position, max(cells) + 1)
                for position, (row_idx, cells) in enumerate(first_pass)
            }
            sheets.append((name, row_metadata, second_pass))
        if not sheets:
            raise ValueError("the archive holds no sheets")
        return sheets

    def _related(self, part: str) -> dict[str, str]:
        """Return the archive members that a part references, keyed by both relationship ID and type."""
        directory, name = posixpath.split(part)
        members = {}
        for relationship in fromstring(
            self._archive.read(posixpath.join(directory, "_rels", f"{name}.rels"))
        ):
            member = posixpath.normpath(
                posixpath.join(directory, relationship.attrib["Target"])
            ).lstrip("/")
            members[relationship.attrib["Id"]] = members[
                posixpath.basename(relationship.attrib["Type"])
            ] = member
        return members

    def _optional_part(self, rel_type: str) -> Element:
        return (
            fromstring(self._archive.read(self._parts[rel_type]))
            if rel_type in self._parts
            else Element(rel_type)
        )

    def _elements(self, part: str, local_name: str) -> Iterator[Element]:
        tag = self._ns + local_name
        if self._is_small:
            yield from fromstring(self._archive.read(part)).iter(tag)
            return
        for _, element in iterparse(self._archive.open(part)):
            if element.tag == tag:
                yield element
                element.clear()

    def _filled_rows(self, part: str) -> Iterator[tuple[int, Cells]]:
        row_idx = -1
        for row in self._elements(part, "row"):
            row_idx = int(row.get("r", row_idx + 2)) - 1
            col_idx = -1
            cells = {}
            for cell in row:
                cell_ref = cell.get("r")
                col_idx = (
                    self._column_index(cell_ref.rstrip("0123456789"))
                    if cell_ref
                    else col_idx + 1
                )
                if value := self._value(cell):
                    cells[col_idx] = value
            if cells:
                if not (
                    0 <= row_idx < MAX_ROWS
                    and 0 <= min(cells)
                    and max(cells) < MAX_COLUMNS
                ):
                    raise ValueError(
                        f"a cell of row {row_idx + 1} lies outside any sheet"
                    )
                yield row_idx, cells

    def _value(self, cell: Element) -> tuple[str, str] | None:
        """Return a cell's ``(kind, text)``, or None if it is blank."""
        cell_type = cell.get("t", "n")
        raw = cell.findtext(self._ns + "v")
        if cell_type == "inlineStr":
            raw = "".join(map(self._joined_text, cell.findall(self._ns + "is")))
        if not raw or cell_type == "e":
            return None
        if cell_type == "n":
            return (
                self._date(float(raw))
                if cell.get("s", "0") in self._date_styles
                else ("number", raw)
            )
        if cell_type == "d":
            return "date", datetime.fromisoformat(raw).replace(tzinfo=None).isoformat(
                " ", "seconds"
            )
        if cell_type == "b":
            return "bool", str(raw in ("1", "true"))
        text = self._strings[int(raw)] if cell_type == "s" else raw
        return None if text in NA_VALUES else ("text", text)

    def _joined_text(self, element: Element) -> str:
        runs = element.findall(self._ns + "r")
        return element.findtext(self._ns + "t", "") + "".join(
            map(self._joined_text, runs)
        )

    def _date(self, serial: float) -> tuple[str, str] | None:
        # Excel's 1900 date system treats serial 60 as the nonexistent 1900-02-29, so earlier dates are off by one.
        epoch = (
            datetime(1904, 1, 1)
            if self._from_1904
            else datetime(1899, 12, 31 if 1 <= serial < 60 else 30)
        )
        try:
            return "date", (
                epoch + timedelta(milliseconds=round(serial * 86_400_000))
            ).isoformat(" ", "seconds")
        except OverflowError:
            return None


def _date_styles(styles: Element) -> set[str]:
    is_date_format = dict.fromkeys(BUILT_IN_DATE_FORMATS, True)
    for custom_format in styles.findall("{*}numFmts/{*}numFmt"):
        format_code = _FORMAT_LITERALS.sub(
            "", custom_format.attrib["formatCode"]
        ).lower()
        is_date_format[int(custom_format.attrib["numFmtId"])] = any(
            token in format_code for token in "dmyhs"
        )
    cell_styles = enumerate(styles.findall("{*}cellXfs/{*}xf"))
    return {
        str(index)
        for index, style in cell_styles
        if is_date_format.get(int(style.get("numFmtId", 0)))
    }


def _column_index(letters: str) -> int:
    column_number = 0
    for letter in letters:
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    return column_number - 1
