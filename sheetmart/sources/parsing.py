"""Apply a Python parser to a column of documents using ``mapInArrow``."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from sheetmart.session import limit_arrow_batch_size


def parse_documents(
    df: DataFrame,
    input_col: str,
    parser: Callable[..., Iterable[tuple]],
    record_ddl: str,
    batch_size: int = 4096,
    along_with: Sequence[str] = (),
) -> DataFrame:
    """Replace ``input_col`` with the records that ``parser`` yields, one row each, keeping the other columns.

    Input batches are limited by bytes and output batches by row count, so worker memory grows with neither the
    number of documents nor the number of records per document. Columns in ``along_with`` are passed to ``parser``
    as additional arguments and are also dropped.
    """
    limit_arrow_batch_size(df.sparkSession)
    input_cols = [input_col, *along_with]
    passthrough_schema = df.drop(*input_cols).schema
    output_cols = [*passthrough_schema.names, "record"]
    record_schema = StructType.fromDDL(record_ddl)
    arrow_record_type = to_arrow_type(record_schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough_arrays = batch.drop_columns(input_cols).columns
            parser_args = (
                [value.as_py() for value in row]
                for row in zip(*batch.select(input_cols).columns)
            )
            indexed_records = (
                (row_idx, record)
                for row_idx, args in enumerate(parser_args)
                for record in parser(*args)
            )
            while chunk := list(islice(indexed_records, batch_size)):
                row_indices, records = zip(*chunk)
                repeated_arrays = [
                    array.take(row_indices) for array in passthrough_arrays
                ]
                yield pa.record_batch(
                    [*repeated_arrays, pa.array(records, arrow_record_type)],
                    names=output_cols,
                )

    parsed_df = df.mapInArrow(
        parse_batches, StructType(list(passthrough_schema)).add("record", record_schema)
    )
    return parsed_df.select(*passthrough_schema.names, "record.*")
