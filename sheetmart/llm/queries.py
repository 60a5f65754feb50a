"""Jobs for the corpus operators. Each takes a session and a data directory and processes a full table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, crc32, get, inline, lit, struct, to_json

from sheetmart.llm.decontamination import find_contamination
from sheetmart.llm.language_id import (
    MAX_LANGUAGES,
    identify_languages,
    fit_language_profiles,
)
from sheetmart.llm.language_model import score_documents, train_language_model
from sheetmart.llm.licenses import scan_licenses
from sheetmart.llm.near_duplicates import find_near_duplicates
from sheetmart.llm.neighbours import find_nearest_neighbours
from sheetmart.llm.packing import tokenize_and_split, pack_pieces, pack_with_ids
from sheetmart.llm.token_store import ids_crc32, read_token_store, write_token_store
from sheetmart.llm.tokenizing import tokenizer_path
from sheetmart.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from sheetmart.llm.whitening import fit_whitening, whiten
from sheetmart.sources.tables import repartition_small_scan, table_path
from sheetmart.workspace import resolve_output_dir

SEQUENCE_TOKENS = 4096

# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )


def held_out(n_folds: int) -> Column:
    """Return whether a document is in the holdout fold when ``doc_id`` is hashed into ``n_folds`` folds."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(1)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a maximum-entropy language model trained on four fifths of the corpus."""
    documents = read_documents(spark, data_dir)
    model = train_language_model(documents.filter(~held_out(5)))
    return score_documents(documents, model).select(
        "doc_id",
        held_out(5).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected license, if any, and all passages that match a license."""
    return scan_licenses(read_documents(spark, data_dir)).withColumn(
        "matches", to_json("matches")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark: matched word count, spans and benchmark items."""
    overlap = find_contamination(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return overlap.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "to_json(spans) AS spans",
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token ids in ORC, and read back each document's offset, length and checksum."""
    store_dir = resolve_output_dir(spark, out_dir, "token_ids")
    documents = read_corpus_table(spark, data_dir, "documents")
    write_token_store(
        documents, store_dir, tokenizer_path("byte_bpe_50k.json"), end_id=2
    )
    return (
        read_token_store(spark, store_dir)
        .withColumn("ids_crc32", ids_crc32("ids"))
        .drop("ids")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest rule that matches its URL. Unmatched pages are allowed."""
    rules = spark.range(1).select(
        inline(array(*(struct(*map(lit, rule)) for rule in URL_RULES)))
    )
    return apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"),
        rules.toDF("host", "path", "verdict"),
    )


def document_languages(
    spark: SparkSession, data_dir: str, max_languages: int = MAX_LANGUAGES
) -> DataFrame:
    """Predict each document's primary language and language mix, with profiles fit on two thirds of the corpus."""
    documents = read_documents(spark, data_dir).withColumn("held_out", held_out(3))
    profiles = fit_language_profiles(
        documents.filter("NOT held_out"), max_languages=max_languages
    )
    predictions = identify_languages(documents, profiles, ["doc_id", "held_out"])
    return predictions.withColumn("languages", to_json("languages"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity of at least 0.85 on three-word shingles."""
    return find_near_duplicates(
        read_documents(spark, data_dir), shingle_words=3, threshold=0.85
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours in the full table for each embedding whose id is divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter("vec_id % 50 = 0"), embeddings, k=5
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten each embedding using the top four principal components of the distinct embeddings.

    Returns one row per embedding and component. ``deviation`` is null if it overflows a long.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    model = fit_whitening(embeddings, n_components=4)
    exploded = whiten(embeddings, model).selectExpr(
        "vec_id", "deviation", "posexplode(whitened) AS (place, whitened)"
    )
    return exploded.select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.n).cast("long").alias("n"),
        col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        get(lit(model.explained).cast("array<double>"), "place").alias("explained"),
        lit(model.identity_error).alias("identity_error"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token training sequences and return the position of each document piece."""
    return build_packing_plan(read_documents(spark, data_dir))


def build_packing_plan(documents: DataFrame) -> DataFrame:
    """Return document pieces with their packed positions and a checksum instead of their token ids."""
    return pack_pieces(
        _build_pieces_with_checksum(documents).drop("ids"), SEQUENCE_TOKENS
    )


def build_packed_pieces(documents: DataFrame) -> DataFrame:
    """Return document pieces with their packed positions, token ids and a checksum of the ids."""
    return pack_with_ids(_build_pieces_with_checksum(documents), SEQUENCE_TOKENS)


def _build_pieces_with_checksum(documents: DataFrame) -> DataFrame:
    pieces = tokenize_and_split(
        documents,
        tokenizer_path("word_bpe_49k.json"),
        end_id=1,
        capacity=SEQUENCE_TOKENS,
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))
