"""Read and write a tokenized corpus as ORC files sorted by document id.

``<folder>/documents`` contains one file per document id range, with one row per document. Token ids use ORC's
integer run-length encoding, in stripes that can be read in parallel. Each stripe has a row index with min/max
statistics and a Bloom filter on ``doc_id``, so predicate pushdown can skip files, stripes and row groups.
``<folder>/shards`` holds each file's starting token offset. It is written last and serves as the completion marker.
"""

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit, xxhash64

from sheetmart.llm.arrays import from_list_array, to_list_array
from sheetmart.llm.frames import broadcast_if_small, named, text_or_empty
from sheetmart.llm.tasks import chunks, map_batches
from sheetmart.llm.tokenizing import ENCODING_CHUNK_BYTES, ID_TYPE, broadcast_encoder

_DOCUMENTS_SCHEMA = (
    "doc_id long, shard int, start_in_shard long, n_tokens long, ids array<int>"
)
_SHARDS_SCHEMA = "shard int, shard_start long"


def write_token_store(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    doc_id: str = "doc_id",
    text: str = "text",
    stripe_bytes: int = 16 << 20,
    rows_per_index_entry: int = 1000,
    bloom_false_positives: float = 0.01,
) -> None:
    """Tokenize each document without truncation, append ``end_id``, and write the token ids to ``folder``.

    ``folder`` must not already contain a store. Null or empty text is stored as just ``end_id``. No rows are dropped:
    null document ids sort first, and rows with duplicate ids are ordered by text hash. Empty input produces an
    empty store. Document ids are cast to long, and extra columns are ignored.
    """
    spark = documents.sparkSession
    get_encoder = broadcast_encoder(spark, tokenizer_file)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        for chunk in chunks(batches, ENCODING_CHUNK_BYTES):
            ids, offsets = get_encoder().encode(chunk["text"], end_id)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "shard": np.full(len(chunk), shard, np.int32),
                    "start_in_shard": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_list_array(ids.view("<i4"), offsets),
                }
            )
            tokens_written += len(ids)

    orc_options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        # Rows are large, so the writer must check the stripe size more often than it does by default.
        "orc.rows.between.memory.checks": 100,
        "orc.row.index.stride": rows_per_index_entry,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": bloom_false_positives,
    }
    # Sort before tokenizing, because sampling for range partitioning evaluates the upstream plan a second time.
    sort_keys = "doc_id", xxhash64("text")
    texts = documents.select(
        named(doc_id).cast("long").alias("doc_id"), text_or_empty(text)
    )
    encoded = map_batches(
        texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        encode_batches,
        _DOCUMENTS_SCHEMA,
    )
    encoded.write.options(**orc_options).orc(f"{folder}/documents")

    window = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shard_sizes = (
        _read_stored_documents(spark, folder)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    shard_starts = shard_sizes.select(
        "shard", coalesce(F.sum("n_tokens").over(window), lit(0)).alias("shard_start")
    )
    shard_starts.write.orc(f"{folder}/shards")


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids`` for every document."""
    shards = broadcast_if_small(
        spark.read.schema(_SHARDS_SCHEMA).orc(f"{folder}/shards")
    )
    joined = _read_stored_documents(spark, folder).join(shards, "shard")
    return joined.selectExpr(
        "doc_id", "shard_start + start_in_shard AS start", "n_tokens", "ids"
    )


def ids_crc32(ids: Column | str) -> Column:
    """Compute the unsigned CRC-32 of an array of token ids, encoded as little-endian unsigned 32-bit integers."""

    @arrow_udf("long")
    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        values, offsets = from_list_array(id_lists)
        checksums = [
            zlib.crc32(values[start:end].astype(ID_TYPE))
            for start, end in pairwise(offsets)
        ]
        return pa.array(checksums, pa.int64())

    return compute_checksums(ids)


def _read_stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_DOCUMENTS_SCHEMA).orc(f"{folder}/documents")
