"""Test Python worker memory usage during parsing. All documents are synthetic."""

import re
from sheetmart.sources.parsing import parse_documents


def test_parser_limits_arrow_batch_size(spark, monkeypatch):
    documents_df = (
        spark.newSession()
        .range(200, numPartitions=1)
        .selectExpr("id", "rpad(string(id), 100000, 'x') AS text")
    )
    original_map_in_arrow = type(documents_df).mapInArrow

    def check_batch_size(batch):
        if batch.nbytes > 5 << 20:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    def map_in_arrow_with_size_check(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(documents_df), "mapInArrow", map_in_arrow_with_size_check)
    parsed_df = parse_documents(
        documents_df, "text", lambda text: [(len(text),)], "length int"
    )
    assert parsed_df.collect() == [(document_id, 100_000) for document_id in range(200)]
