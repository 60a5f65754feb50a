"""Run a test module's jobs concurrently in the background. On small tables, serial runs leave most cores idle."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import SparkSession

_MAX_CONCURRENT_JOBS = 4


def run_jobs_in_background(
    spark: SparkSession, data_dir: str, jobs: Iterable[Callable]
) -> Iterator[Callable[[Callable], pa.Table]]:
    """Submit the jobs and yield a function that waits for a job's result or re-raises its error. For use in fixtures."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = {
            job: pool.submit(lambda job=job: job(spark, data_dir).toArrow())
            for job in jobs
        }
        yield lambda job: futures[job].result()
        pool.shutdown(cancel_futures=True)
