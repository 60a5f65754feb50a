import struct
import zlib
from itertools import accumulate
from pathlib import Path

import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException

from sheetmart.llm.queries import stored_token_ids
from sheetmart.llm.token_store import read_token_store, write_token_store
from sheetmart.llm.tokenizing import tokenizer_path
from tests.llm.corpus import (
    documents,
    ids_of,
    make_edge_case_rows,
    generate_text,
    tokenizer,
)
from tests.support import plain
from tests.support.compare import records, to_sorted_tuples

TOKENIZER_FILE = "byte_bpe_50k.json"


def test_offsets_and_checksums_of_sample_documents(spark, data_dir):
    expected, offset = [], 0
    for row in sorted(
        plain.table(data_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        token_ids = [*ids_of(TOKENIZER_FILE, row["text"]), 2]
        expected.append(
            (
                row["doc_id"],
                offset,
                len(token_ids),
                zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)),
            )
        )
        offset += len(token_ids)
    assert to_sorted_tuples(stored_token_ids(spark, data_dir)) == expected


def test_edge_case_rows_round_trip_in_doc_id_order(spark, out_dir, like_a_cluster):
    rows = [(2**40, "last"), *make_edge_case_rows(), (-5, "first with an id")]
    write_token_store(
        documents(spark, rows), out_dir, tokenizer_path(TOKENIZER_FILE), end_id=2
    )
    stored_rows = records(read_token_store(spark, out_dir).sort("start"))
    sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    assert [
        (
            row["doc_id"],
            tokenizer(TOKENIZER_FILE).decode(row["ids"][:-1]),
            row["ids"][-1],
        )
        for row in stored_rows
    ] == [(doc_id, text or "", 2) for doc_id, text in sorted_rows]
    assert [row["start"] + row["n_tokens"] for row in stored_rows] == list(
        accumulate(len(row["ids"]) for row in stored_rows)
    )


def test_orc_stripes_support_parallel_reads_and_predicate_pushdown(spark, out_dir):
    def count_scanned_rows(condition):
        filtered_df = spark.read.orc(f"{out_dir}/documents").filter(condition)
        filtered_df.collect()
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    rows = [(2 * i, generate_text(i, 60)) for i in range(4000)]
    orc_options = {
        "stripe_bytes": 16 << 10,
        "rows_per_index_entry": 1000,
        "bloom_false_positives": 1e-4,
    }
    write_token_store(
        documents(spark, rows),
        out_dir,
        tokenizer_path(TOKENIZER_FILE),
        end_id=2,
        **orc_options,
    )
    files = [orc.ORCFile(path) for path in Path(out_dir, "documents").glob("*.orc")]
    assert sum(file.nstripes for file in files) > 2 * len(files)

    assert 0 < count_scanned_rows("doc_id = 4100") <= 200
    assert (
        count_scanned_rows("doc_id = 4101") == 0
    ), "only the Bloom filter knows that an id within the range is absent"
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        stored_df = read_token_store(spark, out_dir)
        assert stored_df.selectExpr("spark_partition_id()").distinct().count() > len(
            files
        )
        assert to_sorted_tuples(stored_df.filter("doc_id = 4100"), "ids") == [
            ([*ids_of(TOKENIZER_FILE, rows[2050][1]), 2],)
        ]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_empty_input_writes_empty_store_and_overwrite_is_rejected(spark, out_dir):
    write_token_store(
        documents(spark, []), out_dir, tokenizer_path(TOKENIZER_FILE), end_id=2
    )
    assert read_token_store(spark, out_dir).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(
            documents(spark, [(1, "late")]),
            out_dir,
            tokenizer_path(TOKENIZER_FILE),
            end_id=2,
        )
