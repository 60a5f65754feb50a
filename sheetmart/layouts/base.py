"""Base class and shared helpers for report layouts."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from sheetmart.functions.literals import record
from sheetmart.marts import FIGURE_COLUMNS, Mart
from sheetmart.operators.grid import SheetSelector
from sheetmart.operators.quarantine import faults_to_rejects, build_source_rejects
from sheetmart.sources.codes import CodeLists


class Layout(ABC):
    """Parser for one report type, in three steps: sheet rows to readings, readings to facts, and facts to figures.

    The first two steps process each workbook independently and treat ``source_id`` as opaque, so a file is
    parsed once regardless of how many links point to it. Only the last step resolves conflicts between workbooks.
    """

    mart: ClassVar[Mart]
    issued_sheet: ClassVar[SheetSelector]
    rates_sheet: ClassVar[SheetSelector | None] = None
    period_row: ClassVar[int]

    @property
    def sheets(self) -> list[SheetSelector]:
        return [sheet for sheet in (self.issued_sheet, self.rates_sheet) if sheet]

    @abstractmethod
    def period(self, label: Column) -> Column:
        """Parse a header label into its period, or null if it does not match."""

    @abstractmethod
    def row_keywords(self, code_lists: CodeLists) -> list[str]:
        """Return the label keywords that identify the rows this layout reads."""

    @abstractmethod
    def amount_columns(self, rows: DataFrame, code_lists: CodeLists) -> DataFrame:
        """Return the ``source_id`` and ``col_idx`` of every amount column, based on the headers only."""

    def workbooks(self, rows: DataFrame, code_lists: CodeLists) -> DataFrame:
        """Count the ``amount_columns`` of each workbook that has the required sheets.

        A drop in this count is the first sign that a publisher has changed the report layout.
        """
        valid_workbooks = (
            self._selected_sheets(rows).filter("outcome = 'ok'").select("source_id")
        )
        workbook_columns = valid_workbooks.join(
            self.amount_columns(rows, code_lists), "source_id", "left"
        )
        return workbook_columns.groupBy("source_id").agg(
            count("col_idx").alias("amount_columns")
        )

    def readings(self, rows: DataFrame, code_lists: CodeLists) -> DataFrame:
        """Return every value the layout extracts, valid or not, with its validation errors in the ``faults`` array."""
        return self.traced_readings(rows, code_lists).drop("cells")

    @abstractmethod
    def traced_readings(self, rows: DataFrame, code_lists: CodeLists) -> DataFrame:
        """Return the readings with the source ``cells`` of each amount, as built by ``cell_lineage``."""

    @abstractmethod
    def facts(self, readings: DataFrame, code_lists: CodeLists) -> DataFrame:
        """Return each workbook's monthly facts, excluding data rejected because of invalid values."""

    def figures(self, facts: DataFrame) -> DataFrame:
        """Return one figure per publisher, period, type and period type.

        Each input fact must include its workbook's position in the publisher's visit order (``first_visit`` and
        ``last_visit``) and the number of ``visits``.
        """
        return self.traced_figures(facts).select(*FIGURE_COLUMNS)

    @abstractmethod
    def traced_figures(self, facts: DataFrame) -> DataFrame:
        """Return the figures with an ``origin`` that identifies the selected candidate, primarily by ``visit``."""

    @abstractmethod
    def contributions(self, readings: DataFrame) -> DataFrame:
        """Return the ``source_id`` and ``cells`` per figure and ``origin``, from traced readings with visit columns."""

    def rejects(
        self, rows: DataFrame, readings: DataFrame, code_lists: CodeLists
    ) -> DataFrame:
        """Return reject records for the readings' faults and for workbooks that produced no readings."""
        unparsed_workbooks = self._selected_sheets(rows).join(
            readings.select("source_id").distinct(), "source_id", "left_anti"
        )
        file_rejects = build_source_rejects(
            unparsed_workbooks,
            "file",
            expr("if(outcome = 'ok', 'no_figures', outcome)"),
        )
        return faults_to_rejects(readings).unionByName(file_rejects)

    def _selected_sheets(self, rows: DataFrame) -> DataFrame:
        return select_sheets(rows.withColumn("mart", lit(self.mart.name)), [self])


def cell_lineage(contribution: Column, prefix: str = "") -> Column:
    """Build a struct of a cell's position and text (from columns with ``prefix``) and its contribution to an amount."""
    position = {
        name: col(prefix + name) for name in ("sheet_idx", "row_idx", "col_idx")
    }
    return record(**position, cell_text=col(f"{prefix}text"), contribution=contribution)


def select_sheets(sheets: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Select each workbook's first matching issued and rates sheets, based on its mart's layout.

    The ``outcome`` column flags an unknown mart or a missing sheet. ``sheets`` can be any DataFrame at sheet
    grain or finer, such as cells or sheet rows.
    """

    def first_matching_sheet(selectors: dict[str, SheetSelector]) -> Column:
        is_match = lit(False)
        for mart, selector in selectors.items():
            is_match |= (col("mart") == mart) & selector.matches()
        return F.min(when(is_match, col("sheet_idx")))

    issued_selectors = {layout.mart.name: layout.issued_sheet for layout in layouts}
    rates_selectors = {
        layout.mart.name: layout.rates_sheet for layout in layouts if layout.rates_sheet
    }
    outcome = (
        when(~col("mart").isin(list(issued_selectors)), "unknown_mart")
        .when(col("issued_sheet_idx").isNull(), "no_issued_sheet")
        .when(
            col("mart").isin(list(rates_selectors)) & col("rates_sheet_idx").isNull(),
            "no_rates_sheet",
        )
        .otherwise("ok")
    )
    return (
        sheets.select("source_id", "publisher_id", "mart", "sheet_idx", "sheet_name")
        .distinct()
        .groupBy("source_id", "publisher_id", "mart")
        .agg(
            first_matching_sheet(issued_selectors).alias("issued_sheet_idx"),
            first_matching_sheet(rates_selectors).alias("rates_sheet_idx"),
        )
        .withColumn("outcome", outcome)
    )
