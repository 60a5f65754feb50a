"""Code lists: the type codes of each mart and the text that identifies each type in a sheet."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from sheetmart.sources.tables import read_table

# Code lists are configuration and are embedded in query plans as literals. A larger table is probably the wrong input.
DEFAULT_MAX_CODES = 1000


@dataclass(frozen=True)
class Code:
    type: int
    description: str
    match_text: str
    business_size: str
    currency: str


class CodeLists:
    def __init__(self, codes_df: DataFrame, max_codes: int = DEFAULT_MAX_CODES):
        self._rows: list[Row] = codes_df.take(max_codes + 1)
        if len(self._rows) > max_codes:
            raise ValueError(
                f"The code lists have more than {max_codes} entries; raise max_codes if that is meant."
            )

    def of(self, mart_name: str, draft: bool = False) -> list[Code]:
        """Return a mart's codes sorted by type, using the scheduled jobs' text columns or their ``draft`` variants."""
        text_columns = (
            ("draft_description", "draft_match_text")
            if draft
            else ("type_description", "match_text")
        )
        codes = [
            Code(
                row.type,
                row[text_columns[0]],
                row[text_columns[1]],
                row.business_size,
                row.currency,
            )
            for row in self._rows
            if row.mart == mart_name
        ]
        if not codes:
            raise ValueError(f"The code lists have no entry for mart {mart_name!r}.")
        return sorted(codes, key=lambda code: code.type)


def read_code_lists(
    spark: SparkSession, data_dir: str, max_codes: int = DEFAULT_MAX_CODES
) -> CodeLists:
    return CodeLists(read_table(spark, data_dir, "code_lists"), max_codes)
