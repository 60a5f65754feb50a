"""User-facing file outputs: CSV exports and downloaded files."""

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, translate

from sheetmart.sinks.formats import CSV
from sheetmart.sources.folders import resolve_filesystem
from sheetmart.workspace import Place


def export_csv(df: DataFrame, folder: str) -> DataFrame:
    """Replace the CSV export in ``<folder>/csv`` with ``df`` and return the data read back from it.

    The previous export stays in place until the new one is complete, and is then moved to ``<folder>/csv_earlier``.
    """
    target_dir = Place(df.sparkSession, f"{folder}/csv")
    staging_dir = target_dir.beside("unfinished")
    CSV.writer(df).save(staging_dir.path)
    if target_dir.exists():
        target_dir.move_to(target_dir.beside("earlier"))
    staging_dir.move_to(target_dir)
    return CSV.reader(df.sparkSession).schema(df.schema).load(target_dir.path)


def save_files(files_df: DataFrame, folder: str, num_buckets: int = 256) -> int:
    """Write each row's ``content`` to a file named ``file_name`` and return the number of files written.

    Files are hash-bucketed into subfolders by name to keep directory listings small. Each file is written to a
    hidden temporary path and then renamed, so a failed or retried task never leaves a partially written output file.
    """
    file_system, root = resolve_filesystem(folder)
    for bucket in range(num_buckets):
        file_system.create_dir(f"{root}/{bucket}")

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        temp_path = f"{root}/.{uuid.uuid4().hex}"
        for batch in batches:
            for bucket, name, content in zip(*batch.columns):
                with file_system.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(content.as_buffer())
                file_system.move(temp_path, f"{root}/{bucket}/{name}")
            yield pa.record_batch({"saved": [batch.num_rows]})

    name = translate("file_name", "/\\", "__")
    bucketed_df = files_df.select(
        pmod(F.hash(name), lit(num_buckets)).alias("subfolder"),
        name.alias("name"),
        "content",
    )
    return (
        bucketed_df.mapInArrow(write_batches, "saved bigint")
        .agg(F.sum("saved"))
        .first()[0]
        or 0
    )
