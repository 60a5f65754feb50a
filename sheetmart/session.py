"""Local SparkSession setup, and the Arrow batch size limit that jobs apply to any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Retry failed tasks as a cluster would, so a single task failure does not fail the job.
_MAX_TASK_ATTEMPTS = 2

BATCH_BYTES = 4 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def local_session(
    cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session sized for a laptop. On a cluster, use ``spark-submit`` configuration instead."""
    defaults = {
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.driver.memory": "8g",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.master(
        f"local[{cores},{_MAX_TASK_ATTEMPTS}]"
    ).appName("sheetmart")
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at ``BATCH_BYTES``, unless the session already sets a limit."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
