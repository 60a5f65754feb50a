"""Tests for how rows are passed to Python workers as Arrow batches."""

import pyarrow as pa
import pytest

from sheetmart.llm.tasks import BATCH_BYTES, BATCH_BYTES_SETTING, map_batches

TEXT_BYTES = 100_000


@pytest.mark.parametrize("chosen", [None, 500_000, 3 * BATCH_BYTES])
def test_batches_contain_all_rows_and_use_configured_or_default_size(spark, chosen):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [len(batch)], "bytes": [batch.nbytes]})

    session = spark.newSession()
    if chosen:
        session.conf.set(BATCH_BYTES_SETTING, chosen)
    texts_df = session.range(200, numPartitions=1).selectExpr(
        f"rpad(string(id), {TEXT_BYTES}, 'x') AS text"
    )
    row_counts, batch_sizes = zip(
        *map_batches(texts_df, measure_batches, "rows long, bytes long").collect()
    )
    assert sum(row_counts) == 200
    assert max(batch_sizes) == pytest.approx(chosen or BATCH_BYTES, abs=2 * TEXT_BYTES)


def test_text_larger_than_batch_size_is_not_truncated(spark):
    texts_df = (
        spark.newSession()
        .range(2, numPartitions=1)
        .selectExpr(f"rpad(string(id), {2 * BATCH_BYTES}, 'x') AS text")
    )
    result_df = map_batches(texts_df, lambda batches: batches, "text string")
    assert [length for length, in result_df.selectExpr("length(text)").collect()] == [
        2 * BATCH_BYTES
    ] * 2
