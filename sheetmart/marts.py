"""Definitions of the three data marts and the common figure schema shared by all jobs.

A *figure* is a single observation of a series: ``FIGURE_KEY`` plus ``type_description``, ``amount`` and ``rate``.
Each mart's table has its own column names and order, and omits the columns it does not need.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from sheetmart.functions.literals import wall_clock
from sheetmart.functions.numbers import nan_to_null

FIGURE_KEY = ("publisher_id", "period", "type", "period_type")
FIGURE_COLUMNS = (*FIGURE_KEY, "type_description", "amount", "rate")

# Type id of the rows that hold the sum of a mart's components.
TOTAL_TYPE = 1

# Load time for jobs started without one. It is a constant so that such runs are comparable.
DEFAULT_LOAD_TIME = datetime(2025, 7, 1, 1, 0, 0)


@dataclass(frozen=True)
class Mart:
    name: str
    amount_column: str
    schema: str
    rate_column: str | None = None
    components: tuple[int, ...] = ()
    fails_when_empty: bool = True

    @property
    def table(self) -> str:
        return f"{self.name}_packages"

    @property
    def columns(self) -> list[str]:
        return [field.split()[0] for field in self.schema.split(",")]

    @property
    def key(self) -> list[str]:
        """The columns that uniquely identify a row within a package."""
        return [column for column in FIGURE_KEY if column in self.columns]

    @property
    def values(self) -> list[str]:
        return [column for column in (self.amount_column, self.rate_column) if column]

    def without_nan(self, df: DataFrame) -> DataFrame:
        """Replace NaN rates with null in this mart's rows. Older packages use both for a missing rate."""
        return (
            df.withColumn(self.rate_column, nan_to_null(self.rate_column))
            if self.rate_column
            else df
        )

    def conform(
        self, figures: DataFrame, package_id: int, load_time: datetime, *extra_cols: str
    ) -> DataFrame:
        """Convert figures to this mart's table schema, setting the same package id and load time on every row."""
        column_exprs = {
            "package_id": lit(package_id).cast("bigint"),
            "load_date": wall_clock(load_time),
            self.amount_column: col("amount"),
            self.rate_column: col("rate"),
        }
        columns = (
            column_exprs[name].alias(name) if name in column_exprs else name
            for name in self.columns
        )
        return figures.select(*columns, *extra_cols)

    def as_figures(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Convert this mart's rows to the figure schema, plus the mart name, package id and load time."""
        return self.without_nan(df).selectExpr(
            f"'{self.name}' AS mart",
            "publisher_id",
            "period",
            "type",
            (
                "period_type"
                if "period_type" in self.columns
                else "'month' AS period_type"
            ),
            "type_description",
            f"{self.amount_column} AS amount",
            f"{self.rate_column or 'double(NULL)'} AS rate",
            "package_id",
            "load_date",
            *extra_cols,
        )


AGRI = Mart(
    "agri",
    "agricultural_industry",
    "publisher_id bigint, load_date timestamp_ntz, package_id bigint, type int, type_description string, "
    "agricultural_industry double, period date, period_type string",
    components=(2, 3, 4, 5, 6, 7),
)
INDUSTRY = Mart(
    "industry",
    "issued_loan_sum",
    "publisher_id bigint, load_date timestamp_ntz, type int, type_description string, period date, "
    "period_type string, issued_loan_sum double, package_id bigint",
    fails_when_empty=False,
)
TOTAL = Mart(
    "total",
    "issued_month_kzt",
    "publisher_id bigint, load_date timestamp_ntz, package_id bigint, type int, type_description string, "
    "issued_month_kzt double, rate_percentage double, period date",
    rate_column="rate_percentage",
    components=(2, 3),
)
MARTS = (AGRI, INDUSTRY, TOTAL)
