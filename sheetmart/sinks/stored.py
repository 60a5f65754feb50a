"""Folder-backed tables that support repeated writes and are safe against job interruptions and restarts.

Each write goes to a new subfolder, ``<number>_<label>~<random>``, and is committed only once Spark has written its
``_SUCCESS`` marker. Nothing is modified in place or deleted, so readers never see a partial write and retention is
left to storage lifecycle policies. Concurrent writers are supported: only one part per label is visible.
"""

import json
import re
import uuid
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import InheritableThread
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import coalesce, count, lit
from pyspark.sql.types import StructType

from sheetmart.sinks.formats import PARQUET, FileFormat
from sheetmart.workspace import Place, resolve_output_dir

_PART_NAME_PATTERN = re.compile(r"([0-9]+)_([\w.-]+)(~\w+)?")
_COUNTS_TIMEOUT_SECONDS = 60


@dataclass(frozen=True, order=True)
class TablePart:
    number: int
    label: str
    path: str


class StoredTable:
    """A table read as the union of its parts. Rewriting a label supersedes that part, so replays are idempotent.

    If ``schema`` is omitted, it is taken from the first DataFrame written, or else inferred from the files.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str | None = None,
        file_format: FileFormat = PARQUET,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.file_format = file_format

    def parts(self) -> list[TablePart]:
        """Return the latest committed part for each label, oldest first."""
        committed_parts = self._list("*/_SUCCESS")
        return sorted({part.label: part for part in committed_parts}.values())

    def find(self, label: str) -> TablePart | None:
        return next((part for part in self.parts() if part.label == label), None)

    def write(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Write ``df`` as a new part and return the data read back from it."""
        path = self._new_path(label)
        with self._writer(df, path) as writer:
            writer.save(path)
        return self._load([path])

    def read(self, parts: Sequence[TablePart] | None = None) -> DataFrame:
        """Read the given parts, or all parts by default. A table with a schema but no parts reads as empty."""
        return self._load(
            [part.path for part in (self.parts() if parts is None else parts)]
        )

    def read_labels(self, *labels: str) -> DataFrame:
        """Read the parts with the given labels."""
        return self.read([part for part in self.parts() if part.label in labels])

    def _new_path(self, label: str | None) -> str:
        part_number = max((part.number for part in self._list("*")), default=0) + 1
        part_name = (
            f"{part_number:06d}_{label or uuid.uuid4().hex}~{uuid.uuid4().hex[:8]}"
        )
        if not _PART_NAME_PATTERN.fullmatch(part_name):
            raise ValueError(
                f"A label may hold only letters, digits, dots, dashes and underscores: {label!r}"
            )
        return f"{self.folder}/{part_name}"

    @contextmanager
    def _writer(self, df: DataFrame, path: str) -> Iterator[DataFrameWriter]:
        self.schema = self.schema or df.schema
        yield self.file_format.writer(df).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )

    def _load(self, paths: list[str]) -> DataFrame:
        reader = self.file_format.reader(self.spark)
        df = (reader.schema(self.schema) if self.schema else reader).load(paths)
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins against it.
        return df if paths else df.limit(0)

    def _list(self, pattern: str) -> list[TablePart]:
        matches = (
            _PART_NAME_PATTERN.fullmatch(segments[0])
            for segments in Place(self.spark, self.folder).glob(pattern)
        )
        return sorted(
            TablePart(int(match[1]), match[2], f"{self.folder}/{match[0]}")
            for match in matches
            if match
        )


class CountedTable(StoredTable):
    """A table that records a ``rows`` count on each write, plus any extra ``metrics`` that are additive across parts.

    The write tasks collect the metrics, so no extra Spark job is needed and retried tasks are counted once. The
    counts are saved in a sidecar file in the part for restarted jobs to read, and are recomputed if it is missing.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str | None = None,
        file_format: FileFormat = PARQUET,
        **metrics: Column,
    ):
        super().__init__(spark, folder, schema, file_format)
        all_metrics = {"rows": count("*"), **metrics}
        self._tallies = [
            coalesce(metric, lit(0)).alias(name) for name, metric in all_metrics.items()
        ]

    def counts(self, *labels: str) -> Counter:
        """Sum the counts of the parts with the given labels, or of all parts. Missing labels count as zero."""
        totals = Counter()
        for part in self.parts():
            if part.label in labels or not labels:
                totals.update(self.counts_of(part))
        return totals

    def counts_of(self, part: TablePart) -> dict[str, int]:
        return (
            self._recall(part.path, "counts")
            or self.read([part]).agg(*self._tallies).first().asDict()
        )

    @contextmanager
    def _writer(self, df: DataFrame, path: str) -> Iterator[DataFrameWriter]:
        observation = Observation()
        with super()._writer(df.observe(observation, *self._tallies), path) as writer:
            yield writer
        # Observed metrics arrive as a listener event, which Spark may drop under heavy load, so wait with a timeout.
        thread = InheritableThread(
            lambda: self._note(path, "counts", observation.get),
            session=self.spark,
            daemon=True,
        )
        thread.start()
        thread.join(_COUNTS_TIMEOUT_SECONDS)

    def _note(self, path: str, metadata_key: str, value: object) -> None:
        Place(self.spark, f"{path}/_{metadata_key}.json").write_text(json.dumps(value))

    def _recall(self, path: str, metadata_key: str) -> object:
        metadata_file = Place(self.spark, f"{path}/_{metadata_key}.json")
        return json.loads(metadata_file.read_text()) if metadata_file.exists() else None


def append(df: DataFrame, folder: str, label: str | None = None) -> DataFrame:
    """Append ``df`` to the Parquet table in ``folder`` and return the written rows, read back from storage."""
    return StoredTable(df.sparkSession, folder).write(df, label)


def stash(df: DataFrame) -> DataFrame:
    """Truncate the lineage by materializing ``df`` as a table in the shared folder.

    Unlike a checkpoint, the table is compressed and gives Spark accurate size statistics, so a small one
    can be broadcast in a join to avoid shuffling the other side.
    """
    return append(df, resolve_output_dir(df.sparkSession, None, "stash"))


def stash_with_counts(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Counter]:
    """Materialize ``df`` like ``stash``, and also return its ``CountedTable`` counts."""
    table = CountedTable(
        df.sparkSession, resolve_output_dir(df.sparkSession, None, "stash"), **metrics
    )
    return table.write(df), table.counts()
