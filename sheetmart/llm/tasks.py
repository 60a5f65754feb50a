"""Helpers for running NumPy code on bounded-size Arrow batches inside Spark tasks."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from sheetmart.llm.arrays import lengths_to_offsets
from sheetmart.llm.frames import named, text_or_empty, exclude_columns
from sheetmart.session import BATCH_BYTES, BATCH_BYTES_SETTING

# Text is processed in chunks of roughly this size so that intermediate arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 20

_MAX_TASKS = 1 << 17

type BatchWork = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def map_batches(
    rows: DataFrame, work: BatchWork, schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` while limiting off-heap memory usage.

    Each batch is copied several times between the JVM and Python, so the session's batch size limit is set to
    ``BATCH_BYTES`` unless already configured. Python workers are reused across tasks, so freed memory is released
    after each task; otherwise they would retain the peak usage of earlier jobs.
    """
    conf = rows.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)

    def process_and_release(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        _release_freed_memory()

    return rows.mapInArrow(process_and_release, schema)


def chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of ``text``. Rows stay whole, so a chunk can exceed the limit by one row."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        chunk_starts = np.flatnonzero(np.diff(offsets // chunk_bytes, prepend=-1))
        for start, end in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, end - start)


def annotate_documents(
    documents: DataFrame,
    text_col: str,
    keep_cols: Sequence[str],
    fields_ddl: str,
    annotate: Callable[[pa.Array], Sequence],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return ``keep_cols`` and the fields computed by ``annotate`` for each document, without a shuffle.

    ``annotate`` receives a chunk of texts, with nulls replaced by empty strings, and returns one sequence of values
    per field in ``fields_ddl``. A computed field replaces a passthrough column of the same name.
    """
    new_fields = StructType.fromDDL(fields_ddl)
    arrow_types = [to_arrow_type(field.dataType) for field in new_fields]
    passthrough_cols = exclude_columns(keep_cols, new_fields.names)
    aliased_cols = [
        named(name).alias(f"kept_{position}")
        for position, name in enumerate(passthrough_cols)
    ]
    input_df = documents.select(*aliased_cols, text_or_empty(text_col))
    schema = StructType([*input_df.schema[:-1], *new_fields])
    names = schema.names

    def annotate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, chunk_bytes):
            arrays = [
                pa.array(values, dtype)
                for values, dtype in zip(
                    annotate(chunk["text"]), arrow_types, strict=True
                )
            ]
            yield pa.record_batch([*chunk.columns[:-1], *arrays], names=names)

    return map_batches(input_df, annotate_batches, schema).toDF(
        *passthrough_cols, *new_fields.names
    )


def map_groups(
    rows: DataFrame, keys: Sequence[str], work: BatchWork, schema: StructType | str
) -> DataFrame:
    """Apply ``work`` to each partition, passing one batch per group.

    Keys must be non-null integers, and the caller must bound the group size. Unlike ``applyInArrow``, this avoids a
    round trip per group, which matters when most groups are tiny.
    """
    sorted_df = rows.repartition(*keys).sortWithinPartitions(*keys)
    return map_batches(
        sorted_df, lambda batches: work(_iter_groups(batches, keys)), schema
    )


def map_numbered_groups(
    rows: DataFrame,
    group_col: str,
    n_tasks: int,
    work: BatchWork,
    schema: StructType | str,
) -> DataFrame:
    """Like ``map_groups``, for groups that are numbered from 0 and compute-heavy relative to their size.

    Groups are assigned to partitions round-robin, avoiding hash collisions and Spark's coalescing of small partitions.
    """
    n_tasks = min(n_tasks, _MAX_TASKS)
    sorted_df = rows.repartitionById(
        n_tasks, (col(group_col) % n_tasks).cast("int")
    ).sortWithinPartitions(group_col)
    return map_batches(
        sorted_df, lambda batches: work(_iter_groups(batches, [group_col])), schema
    )


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Broadcast ``factory`` and return a getter that calls it once per Python worker rather than once per task."""
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = pickle.loads(cache["recipe"])()
            del cache["recipe"]
            _release_freed_memory()
        return cache["built"]

    return get_or_create


def release_shuffles(spark: SparkSession) -> None:
    """Trigger a JVM garbage collection. Spark deletes shuffle files only once GC finds them unreferenced."""
    spark._jvm.System.gc()


def _iter_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group. The input must be sorted by ``keys``."""

    def iter_key_runs() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            key_values = np.column_stack([batch[key].to_numpy() for key in keys])
            boundaries = (
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            )
            for start, end in pairwise([0, *boundaries, len(batch)]):
                yield key_values[start].tolist(), batch.slice(start, end - start)

    for _, runs in groupby(iter_key_runs(), lambda run: run[0]):
        yield pa.concat_batches([batch for _, batch in runs])


def _release_freed_memory() -> None:
    """Return freed pages to the OS. Arrow's allocator and the system allocator used by NumPy otherwise retain them."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
