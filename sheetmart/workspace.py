"""The shared directory for checkpoints and for job output that has no explicit destination."""

import re
import tempfile
import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"


class Place:
    """A file or directory on any Hadoop-compatible file system, resolved with Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/") or path
        self.spark = spark
        self._handle = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._file_system = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def address(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._handle).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._handle)

    def size(self) -> int:
        return self._file_system.getContentSummary(self._handle).getLength()

    def create(self) -> None:
        self._file_system.mkdirs(self._handle)

    def beside(self, suffix: str) -> "Place":
        """Return a unique path in the sibling directory ``<path>_<suffix>``."""
        return Place(self.spark, f"{self.path}_{suffix}/{uuid.uuid4().hex}")

    def glob(self, pattern: str) -> list[list[str]]:
        """Return the paths matching ``pattern`` under this directory, each as a list of relative path segments."""
        statuses = (
            self._file_system.globStatus(self._handle.suffix(f"/{pattern}")) or ()
        )
        return [
            status.getPath().toString().split("/")[-1 - pattern.count("/") :]
            for status in statuses
        ]

    def rename(self, target: "Place") -> bool:
        """Rename this path with a single call to the file system's native rename."""
        return self._file_system.rename(self._handle, target._handle)

    def move_to(self, target: "Place") -> None:
        """Move this path to ``target``. An existing target is never overwritten."""
        self._file_system.mkdirs(target._handle.getParent())
        if target.exists() or not self.rename(target):
            raise OSError(f"Could not move {self.path} to {target.path}.")

    def write_text(self, text: str) -> None:
        """Atomically create a small text file at this path."""
        temp_file = Place(self.spark, f"{self.path}.{uuid.uuid4().hex}")
        with closing(self._file_system.create(temp_file._handle, False)) as stream:
            stream.write(text.encode())
        temp_file.move_to(self)

    def read_text(self) -> str:
        with closing(self._file_system.open(self._handle)) as stream:
            return stream.readAllBytes().decode()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory accessible to all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {SHARED_DIR_CONFIG_KEY} to a folder that the whole cluster can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sheetmart-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, out_dir: str | None, job_name: str) -> str:
    """Return ``out_dir`` if provided, otherwise a unique path for this run under the shared directory."""
    return (
        out_dir
        or f"{get_shared_dir(spark).rstrip('/')}/sheetmart/{job_name}-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory so that it survives executor loss."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return df.checkpoint()
