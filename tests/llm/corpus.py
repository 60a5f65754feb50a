"""Small synthetic corpora for the tests."""

import random
import re
from collections.abc import Iterable, Sequence
from functools import cache
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from sheetmart.llm.tokenizing import tokenizer_path
from sheetmart.sources.tables import table_path

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    score Kept component_id n_shingles node group values row digest n_tokens rare spans n_hit piece length offset
    sequence_id size ids start shard host path rule verdict rank vector id tag bucket part chosen license matches
    lang_pred language kept_0 count a.b
""".split()

_ASCII_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def generate_text(seed: int, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "One  TWO",
    "one\ntwo",
    "123 ... !!!",
    "Ünïcode\u00a0stays WHOLE \u2003 中文 😀 İ e\u0301",
    "nul\x00byte and\x1fcontrols",
    "x" * 5000,
    "again " * 3000,
    generate_text(0, 200_000),
]


def create_df_with_conflicts(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from the rows, adding columns whose names conflict with those the operators use."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    extra_columns = (
        lit("extra").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in spark_schema.names
    )
    return spark.createDataFrame(table, spark_schema).select("*", *extra_columns)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_df_with_conflicts(spark, rows, "doc_id long, text string")


def make_edge_case_rows(first_id: int = 1000) -> list[tuple[int | None, str | None]]:
    """Return a row for each edge-case text, followed by a duplicate row and a row with a null ID."""
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        (first_id + 3, EDGE_CASE_TEXTS[3]),
        (None, "no id at all"),
    ]


def split_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_ASCII_LOWER))


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def ids_of(name: str, text: str | None) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def run_corpus_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')"
            )
        return pa.table(connection.sql(query))
