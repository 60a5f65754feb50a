"""Slow but simple tree-based HTML and XLSX parsers, used as references for the streaming parsers."""

import io
import re
import zipfile
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from functools import cache
from html.parser import HTMLParser
from xml.dom.minidom import parseString

from sheetmart.sources.xlsx import NA_VALUES


@dataclass
class Node:
    tag: str
    attributes: dict = field(default_factory=dict)
    children: list = field(default_factory=list)

    def find(self, tag: str, css_class: str | None = None) -> list["Node"]:
        matches = []
        for child in self.children:
            if isinstance(child, Node):
                classes = (child.attributes.get("class") or "").split()
                matches += (
                    [child]
                    if child.tag == tag and (css_class is None or css_class in classes)
                    else []
                )
                matches += child.find(tag, css_class)
        return matches

    def text(self) -> str:
        return "".join(
            child if isinstance(child, str) else child.text() for child in self.children
        )

    def has_one_text(self) -> bool:
        return len(self.children) == 1 and (
            isinstance(self.children[0], str) or self.children[0].has_one_text()
        )


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Node("document")]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, dict(attrs))
        self.path[-1].children.append(node)
        if tag not in ("br", "img", "meta"):
            self.path.append(node)

    def handle_endtag(self, tag):
        depths = [depth for depth, node in enumerate(self.path) if node.tag == tag]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        self.path[-1].children.append(data)


def parse_html_tree(html: str | None) -> Node:
    builder = _TreeBuilder()
    builder.feed(html or "")
    return builder.path[0]


@dataclass
class Sheet:
    name: str
    cells: dict[tuple[int, int], tuple[str, str]]

    @property
    def n_rows(self) -> int:
        return max((row + 1 for row, _ in self.cells), default=0)

    @property
    def n_cols(self) -> int:
        return max((col + 1 for _, col in self.cells), default=0)

    def kind(self, row, col) -> str:
        return self.cells.get((row, col), ("blank", None))[0]

    def text(self, row, col) -> str | None:
        return self.cells.get((row, col), ("blank", None))[1]


@cache
def sample_workbook(content: bytes | None) -> list[Sheet] | None:
    """Parse a workbook from the sample data, where styles 1 and 2 are dates. Return None if it is unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        workbook = parseString(archive.read("xl/workbook.xml"))
    except (zipfile.BadZipFile, KeyError):
        return None

    def read_elements(member, tag):
        return (
            parseString(archive.read(member)).getElementsByTagName(tag)
            if member in archive.namelist()
            else []
        )

    def get_inner_text(node, tag):
        return "".join(
            text.data
            for element in node.getElementsByTagName(tag)
            for text in element.childNodes
        )

    shared_strings = [
        get_inner_text(item, "t")
        for item in read_elements("xl/sharedStrings.xml", "si")
    ]
    members = {
        relationship.getAttribute("Id"): "xl/"
        + relationship.getAttribute("Target").removeprefix("/xl/")
        for relationship in read_elements("xl/_rels/workbook.xml.rels", "Relationship")
    }
    sheets = []
    for entry in workbook.getElementsByTagName("sheet"):
        cells = {}
        for cell in read_elements(members[entry.getAttribute("r:id")], "c"):
            col_letters, row_number = re.fullmatch(
                r"([A-Z]+)(\d+)", cell.getAttribute("r")
            ).groups()
            col = (
                sum(
                    (ord(letter) - 64) * 26**power
                    for power, letter in enumerate(reversed(col_letters))
                )
                - 1
            )
            cell_type = cell.getAttribute("t")
            value = get_inner_text(cell, "v")
            if cell_type in ("s", "inlineStr", "str"):
                kind, text = "text", (
                    shared_strings[int(value)]
                    if cell_type == "s"
                    else get_inner_text(cell, "t") or value
                )
            elif cell_type == "b":
                kind, text = "bool", str(value == "1")
            elif value and cell.getAttribute("s") in ("1", "2"):
                kind, text = (
                    "date",
                    f"{datetime(1899, 12, 30) + timedelta(days=float(value)):%Y-%m-%d %H:%M:%S}",
                )
            else:
                kind, text = "number", value
            if cell_type != "e" and text not in NA_VALUES:
                cells[int(row_number) - 1, col] = kind, text
        sheets.append(Sheet(entry.getAttribute("name"), cells))
    return sheets
