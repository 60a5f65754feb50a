"""Package ID allocation for concurrent runs.

Using ``max(package_id) + 1`` gives two runs the same ID unless one finishes before the other starts. Instead, each run
first claims its ID atomically, and retries with the next ID on conflict. Claims are never released, so a run that
never completes leaves a gap in the sequence.
"""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import SparkSession

from sheetmart.workspace import Place

# Each conflict means another run succeeded, so this limit is only reached if claims cannot be written at all.
_MAX_ATTEMPTS = 100


class ClaimStore(ABC):
    def claim(self, owner: str, min_id: int) -> int:
        """Claim a unique package ID >= ``min_id``. If the owner already holds one, return that ID."""
        for _ in range(_MAX_ATTEMPTS):
            owners_by_id = self._owners(min_id)
            if owned_ids := [
                package_id
                for package_id, holder in owners_by_id.items()
                if holder == owner
            ]:
                return min(owned_ids)
            self._try_to_take(max(owners_by_id, default=min_id - 1) + 1, owner)
        raise RuntimeError(
            f"{owner} could not claim a package number in {_MAX_ATTEMPTS} attempts."
        )

    @abstractmethod
    def _owners(self, min_id: int) -> dict[int, str]:
        """Return the owner of each claimed package ID >= ``min_id``."""

    @abstractmethod
    def _try_to_take(self, package_id: int, owner: str) -> None:
        """Atomically assign the package ID to the owner if it is unclaimed."""


class FolderClaimStore(ClaimStore):
    """Stores each claim as a ``<package_id>/by/<owner>`` directory, committed with a single rename.

    Renames are atomic on HDFS and POSIX file systems. On object stores that implement rename as a copy, store the
    packages in a SQL table or avoid concurrent runs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def _owners(self, min_id: int) -> dict[int, str]:
        matches = Place(self._spark, self._folder).glob("[-0-9]*/by/*")
        return {
            int(package_id): owner
            for package_id, _, owner in matches
            if int(package_id) >= min_id
        }

    def _try_to_take(self, package_id: int, owner: str) -> None:
        staging_dir = Place(self._spark, f"{self._folder}/draft-{uuid.uuid4().hex}")
        Place(self._spark, f"{staging_dir.path}/by/{owner}").create()
        # If the target exists, Hadoop fails the rename or moves the source inside it. Neither changes the ID's owner.
        staging_dir.rename(Place(self._spark, f"{self._folder}/{package_id}"))


class SqlClaimStore(ClaimStore):
    """Stores each claim as a row in a small table whose primary key is the package ID.

    ``execute`` runs a parameterized statement and returns its rows, or no rows on a constraint violation.
    """

    COLUMNS = "package_id bigint NOT NULL PRIMARY KEY, run_label varchar(200) NOT NULL"

    def __init__(self, name: str, execute: Callable[..., list[tuple]]):
        self._name = name
        self._execute = execute

    def _owners(self, min_id: int) -> dict[int, str]:
        return dict(
            self._execute(
                f"SELECT package_id, run_label FROM {self._name} WHERE package_id >= ?",
                min_id,
            )
        )

    def _try_to_take(self, package_id: int, owner: str) -> None:
        self._execute(
            f"INSERT INTO {self._name} (package_id, run_label) VALUES (?, ?)",
            package_id,
            owner,
        )
