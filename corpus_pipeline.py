"""Pipeline from raw documents to packed training sequences: language ID, near-deduplication, decontamination, packing.

Each stage takes a session, the output of the previous stage, and the data directory. All stages except the last
return the columns of the documents table unchanged and drop any extra columns. Texts are never truncated, and
empty input produces empty output.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sheetmart.llm.decontamination import find_contamination
from sheetmart.llm.language_id import (
    MAX_LANGUAGES,
    identify_languages,
    fit_language_profiles,
    known_language_share,
)
from sheetmart.llm.near_duplicates import drop_near_duplicates
from sheetmart.llm.queries import build_packed_pieces, read_corpus_table
from sheetmart.sinks.stored import stash
from sheetmart.sources.tables import repartition_small_scan

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

MIN_KNOWN_LANGUAGE_SHARE = 0.5


def keep_identified(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    languages: Sequence[str] | None = None,
    max_languages: int = MAX_LANGUAGES,
) -> DataFrame:
    """Keep documents where at least half of the text is in any combination of ``languages``.

    Defaults to all languages learned from the documents' own labels. Null texts, empty texts and texts without
    letters are dropped. A null label only excludes the document from profile fitting. If no document is labeled and
    no language is requested, every text that contains a letter is kept. Duplicate rows are kept or dropped together.
    """
    documents = _prepare_documents(docs)
    profiles = fit_language_profiles(documents, max_languages=max_languages)
    if not profiles.languages and languages is None:
        return documents.filter(col("text").rlike(r"\p{L}"))
    identified = identify_languages(documents, profiles, keep=DOCUMENT_COLUMNS)
    return identified.filter(
        known_language_share("languages", languages) >= MIN_KNOWN_LANGUAGE_SHARE
    ).select(DOCUMENT_COLUMNS)


def keep_originals(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the lowest id in each cluster linked by 80% five-word shingle overlap.

    Documents with no words or no id are not clustered and are always kept. Rows that share a retained id are
    deduplicated to one row.
    """
    return drop_near_duplicates(_prepare_documents(docs))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or the whole item if it is shorter.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    contamination = find_contamination(
        _prepare_documents(docs),
        read_corpus_table(spark, sf_dir, "benchmark"),
        keep=DOCUMENT_COLUMNS,
    )
    return contamination.filter("n_hit = 0").select(DOCUMENT_COLUMNS)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each input row, with its token ``ids`` and their position in a training sequence.

    The ids are little-endian unsigned 32-bit integers. A null or empty text produces a single token.
    """
    return build_packed_pieces(_prepare_documents(docs))


STAGES = [
    ("language_id", keep_identified),
    ("near_dedup", keep_originals),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stash(stage(spark, docs, sf_dir))
    return docs


def _prepare_documents(docs: DataFrame) -> DataFrame:
    return repartition_small_scan(docs.select(DOCUMENT_COLUMNS), "doc_id")
