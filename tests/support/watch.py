"""Helpers for inspecting Spark jobs, input files and physical plans."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote, urlsplit

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession


@contextmanager
def jobs_of(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs started inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def count_input_rows(df: DataFrame) -> int:
    """Return the total row count of the DataFrame's input Parquet files."""
    return sum(
        pq.read_metadata(unquote(urlsplit(file).path)).num_rows
        for file in df.inputFiles()
    )


def get_scan_shuffle_flags(df: DataFrame, pattern: str) -> list[bool]:
    """For each file scan whose plan line matches the pattern, return whether it has an Exchange ancestor."""
    ancestors, flags = [], []
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        node = line.lstrip(" :+-")
        depth = len(line) - len(node)
        ancestors = [
            *((level, name) for level, name in ancestors if level < depth),
            (depth, node),
        ]
        if node.startswith("FileScan") and re.search(pattern, node):
            flags.append(any(name.startswith("Exchange") for _, name in ancestors))
    return flags
