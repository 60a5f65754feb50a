"""Content-addressed cache of decoded workbooks.

Most files in a monthly load are unchanged from the previous month, and decoding them is its most expensive step.
"""

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit

from sheetmart.operators.grid import SheetSelector
from sheetmart.sinks.stored import CountedTable, StoredTable, stash
from sheetmart.sources.tables import repartition_small_scan
from sheetmart.sources.workbooks import decode_workbooks
from sheetmart.sources.xlsx import ROW_FIELDS

_KEY_SCHEMA = "sha256 string, decoding string"


class DecodedWorkbookCache:
    """Caches sheet rows by ``sha256``, so each file, even an unreadable one, is decoded once across URLs and months.

    Each ``decoding`` batch registers its files in the catalog and then writes their rows, and is committed only when
    both writes finish. Each selection of ``sheets`` has a separate cache within the folder.
    """

    def __init__(
        self, spark: SparkSession, folder: str, sheets: Sequence[SheetSelector]
    ):
        selection_key = "\n".join(
            sorted(f"{sheet.exact} {sheet.text}" for sheet in sheets)
        )
        folder = f"{folder}/{hashlib.sha256(selection_key.encode()).hexdigest()[:12]}"
        self._sheets = sheets
        self._catalogue = CountedTable(
            spark, f"{folder}/catalogue", f"{_KEY_SCHEMA}, response_id bigint"
        )
        self._rows = StoredTable(
            spark, f"{folder}/rows", f"{_KEY_SCHEMA}, {ROW_FIELDS}, label string"
        )

    def catalogue(self) -> DataFrame:
        """Return the ``sha256``, ``decoding`` batch ID and source ``response_id`` of every file decoded so far."""
        return self._catalogue.read_labels(*(part.label for part in self._rows.parts()))

    def rows_of(self, requested_df: DataFrame, responses_df: DataFrame) -> DataFrame:
        """Return the sheet rows of the requested files (``sha256``, ``response_id``), deduplicating files by hash.

        Only cache misses are decoded, using the ``content`` of the matching responses in ``responses_df``.
        """
        files_df = requested_df.groupBy("sha256").agg(
            F.min("response_id").alias("response_id")
        )
        if not self._rows.parts():
            return self._decode(files_df, responses_df)
        known = self.catalogue()
        return self._recall(files_df, known).unionByName(
            self._decode(files_df.join(known, "sha256", "left_anti"), responses_df)
        )

    def _decode(self, files_df: DataFrame, responses_df: DataFrame) -> DataFrame:
        batch_id = uuid.uuid4().hex
        entries_df = self._catalogue.write(
            files_df.withColumn("decoding", lit(batch_id)), batch_id
        )
        if not self._catalogue.counts(batch_id)["rows"]:
            return self._rows.read([]).drop("decoding")
        content_df = repartition_small_scan(
            responses_df.select("response_id", "content"), "response_id"
        ).join(entries_df, "response_id")
        return self._rows.write(
            decode_workbooks(content_df.drop("response_id"), self._sheets), batch_id
        ).drop("decoding")

    def _recall(self, files_df: DataFrame, known: DataFrame) -> DataFrame:
        """Read cached rows in one scan of only the batches holding a requested file. A run adds at most one batch."""
        # Deduplicate, because concurrent runs may have decoded the same file.
        deduplicated_df = known.groupBy("sha256").agg(
            F.min("decoding").alias("decoding")
        )
        hits_df = stash(deduplicated_df.join(files_df, "sha256", "left_semi"))
        cached_df = self._rows.read_labels(
            *hits_df.agg(collect_set("decoding")).first()[0]
        )
        return stash(
            cached_df.join(hits_df, ["sha256", "decoding"], "left_semi").drop(
                "decoding"
            )
        )
