"""Read a directory of downloaded files into a DataFrame."""

import os
from collections.abc import Iterator
from functools import reduce

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from sheetmart.sinks.stored import stash
from sheetmart.sources.parsing import parse_documents
from sheetmart.workspace import Place

_ENTRY_FIELDS = "path string, file_name string, size_bytes bigint, is_folder boolean"

# Target input size per task. Each file counts as its size plus a fixed open cost.
_BYTES_PER_TASK = 32 << 20
_FILE_OPEN_COST_BYTES = 16 << 10


def resolve_filesystem(directory: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path as Spark would, returning a serializable file system and the path within it."""
    uri = Place(SparkSession.active(), directory).address()
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri)


def read_files(spark: SparkSession, directory: str, suffix: str) -> DataFrame:
    """Recursively read the ``path``, ``file_name``, ``size_bytes`` and ``content`` of every file with the suffix.

    Executors list the directories breadth-first into a table, and the total file size sets the partition count.
    Spark's ``binaryFile`` source would hold the whole listing in memory and silently skip zero-byte files.
    """
    file_system, root = resolve_filesystem(directory)
    parallelism = spark.sparkContext.defaultParallelism

    def read_file(path: str) -> Iterator[tuple[str, bytes]]:
        with file_system.open_input_file(path) as file:
            yield path, file.read()

    level_dfs = []
    dirs_df = spark.range(1, numPartitions=1).select(lit(root).alias("path"))
    while not dirs_df.isEmpty():
        level_dfs.append(
            stash(
                parse_documents(
                    dirs_df,
                    "path",
                    lambda path: _entries(file_system, path),
                    _ENTRY_FIELDS,
                )
            )
        )
        dirs_df = (
            level_dfs[-1]
            .filter("is_folder")
            .select("path")
            .repartition(parallelism, "path")
        )

    files_df = reduce(DataFrame.union, level_dfs).filter(
        ~col("is_folder") & col("file_name").endswith(suffix)
    )
    total_bytes = (
        files_df.agg(F.sum(col("size_bytes") + _FILE_OPEN_COST_BYTES)).first()[0] or 0
    )
    partitioned_df = files_df.drop("is_folder").repartition(
        max(parallelism, total_bytes // _BYTES_PER_TASK), "path"
    )
    return parse_documents(
        partitioned_df, "path", read_file, "path string, content binary", batch_size=32
    )


def _entries(
    file_system: fs.FileSystem, directory: str
) -> Iterator[tuple[str, str, int | None, bool]]:
    """Yield a directory's direct children. Local ones are listed lazily; Arrow lists remote ones in one call."""
    if isinstance(file_system, fs.LocalFileSystem):
        file_infos = (
            file_system.get_file_info(entry.path) for entry in os.scandir(directory)
        )
    else:
        file_infos = file_system.get_file_info(fs.FileSelector(directory))
    for entry in file_infos:
        if entry.type in (fs.FileType.File, fs.FileType.Directory):
            yield entry.path, entry.base_name, entry.size, not entry.is_file
