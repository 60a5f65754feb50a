"""Read a table's files as a stream and process the available data in micro-batches."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sheetmart.sinks.stored import TablePart, StoredTable
from sheetmart.sources.tables import SCHEMAS, read_table, table_path
from sheetmart.workspace import Place

DEFAULT_MAX_BYTES_PER_BATCH = 64 << 30

_FILE_METADATA_SCHEMA = (
    "file_path string, file_size bigint, file_modification_time timestamp"
)
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class ReplacedFileError(RuntimeError):
    """Raised when an ingested file was modified or replaced, so old rows cannot be distinguished from new ones."""


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    table_name: str,
    batch_bytes: int = DEFAULT_MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that arrive in a directory, using the named table's declared schema."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    work_dir: str,
    batch_bytes: int = DEFAULT_MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Replay a stored table as a stream of at least two micro-batches, as when backfilling a streaming job.

    Calling again with the same ``work_dir`` resumes with newly added files, and raises ``ReplacedFileError`` if a
    file was replaced. Files are streamed in place unless the table starts as a single file, which Spark would not
    split across batches. Such a table is repartitioned into a staging directory, and so are its later files,
    because a stream cannot change its source path.
    """
    table_df = read_table(spark, data_dir, table_name)
    staging_dir = Place(spark, f"{work_dir}/{table_name}/inbox")
    manifest = StoredTable(
        spark, f"{work_dir}/{table_name}/intakes", _FILE_METADATA_SCHEMA
    )
    _register_new_files(table_df, manifest)

    source = Place(spark, table_path(data_dir, table_name))
    glob_suffix = ""
    if staging_dir.exists() or (
        len(table_df.inputFiles()) < 2
        and not Place(spark, f"{work_dir}/progress").exists()
    ):
        _stage_input_batches(table_df, manifest, staging_dir)
        source, glob_suffix = staging_dir, "/*"
    return read_parquet_stream(
        spark,
        source.path + glob_suffix,
        table_name,
        max(min(batch_bytes, source.size() * 2 // 3), 1),
    )


def drain(
    stream_df: DataFrame,
    work_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Process all available data in micro-batches, then stop. The next call resumes from the checkpoint.

    An interrupted batch is retried with the same batch ID, so ``process_batch`` must be idempotent.
    """
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{work_dir}/progress"
    )
    writer.foreachBatch(process_batch).trigger(
        availableNow=True
    ).start().awaitTermination()


@contextmanager
def off_heap_state(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for streams first started in this context, unless a provider is already set."""
    configured_provider = spark.conf.get(_STATE_STORE_PROVIDER_KEY, None)
    spark.conf.set(
        _STATE_STORE_PROVIDER_KEY, configured_provider or _ROCKSDB_STATE_STORE_PROVIDER
    )
    try:
        yield
    finally:
        if not configured_provider:
            spark.conf.unset(_STATE_STORE_PROVIDER_KEY)


def batch_label(batch_id: int) -> str:
    return f"batch-{batch_id}"


def write_input_batch(
    build_df: Callable[[], DataFrame], input_dir: Place, batch_number: int
) -> None:
    """Atomically write a numbered subdirectory to a stream's input directory, unless it already exists."""
    target_dir = Place(input_dir.spark, f"{input_dir.path}/{batch_number}")
    if not target_dir.exists():
        temp_dir = input_dir.beside("unfinished")
        build_df().write.parquet(temp_dir.path)
        temp_dir.move_to(target_dir)


def _register_new_files(table_df: DataFrame, manifest: StoredTable) -> None:
    """Append the table's unregistered files to the manifest as a new part.

    Overwriting or compacting a table rewrites old rows under new file names, so all registered files must still exist.
    """
    new_files_df = current_files_df = (
        table_df.select("_metadata.*").select(manifest.read([]).columns).distinct()
    )
    if manifest.parts():
        new_files_df = current_files_df.subtract(manifest.read())
        if new_files_df.isEmpty():
            return
        if missing_file := manifest.read().subtract(current_files_df).first():
            raise ReplacedFileError(
                f"{missing_file.file_path} has changed or is gone. Only add files, or use a new folder."
            )
    manifest.write(new_files_df)


def _stage_input_batches(
    table_df: DataFrame, manifest: StoredTable, staging_dir: Place
) -> None:
    """Stage the rows of each manifest part in a separate subdirectory, split across several files."""

    def read_part_rows(part: TablePart) -> DataFrame:
        rows_df = table_df.select("*", "_metadata.file_path").join(
            manifest.read([part]), "file_path", "left_semi"
        )
        num_partitions = max(
            4, int(table_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        return rows_df.drop("file_path").repartition(num_partitions)

    staging_dir.create()
    for part in manifest.parts():
        write_input_batch(partial(read_part_rows, part), staging_dir, part.number)
