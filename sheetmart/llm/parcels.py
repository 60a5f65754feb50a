"""Serialization of many small records into a few binary rows for shuffling.

A payload holds the records for one destination in a columnar layout, so that sorted columns compress well.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class PayloadFormat:
    def __init__(self, *dtypes: str | tuple[str, int]):
        """Take one NumPy dtype per column. A ``(dtype, length)`` tuple defines a fixed-size array column."""
        self._types = [np.dtype(dtype) for dtype in dtypes]

    def wrap(self, *columns: np.ndarray) -> bytes:
        return b"".join(column.tobytes() for column in self._typed(columns))

    def deal(
        self,
        destinations: np.ndarray,
        *columns: np.ndarray,
        then_by: np.ndarray | None = None
    ) -> tuple[np.ndarray, pa.Array]:
        """Return the distinct destinations and a payload for each, sorted by ``then_by`` or else in input order."""
        destinations = destinations.astype(
            np.min_scalar_type(destinations.max(initial=0))
        )
        order = np.lexsort(
            [destinations] if then_by is None else [then_by, destinations]
        )
        destinations, *columns = (
            column.take(order, axis=0)
            for column in (destinations, *self._typed(columns))
        )
        starts = np.flatnonzero(np.diff(destinations, prepend=-1))
        ranges = pairwise([*starts.tolist(), len(order)])
        payloads = [
            b"".join(column[start:end].tobytes() for column in columns)
            for start, end in ranges
        ]
        return destinations[starts].astype(np.int64), pa.array(payloads, pa.binary())

    def unwrap(self, payloads: pa.Array) -> list[np.ndarray]:
        """Deserialize the payloads and return one concatenated array per column."""
        offsets = np.cumsum([0, *(dtype.itemsize for dtype in self._types)]).tolist()
        payloads_with_counts = list(
            zip(payloads.to_pylist(), self.sizes(payloads).tolist())
        )
        return [
            np.frombuffer(
                b"".join(
                    data[start * count : end * count]
                    for data, count in payloads_with_counts
                ),
                dtype,
            )
            for dtype, (start, end) in zip(self._types, pairwise(offsets))
        ]

    def sizes(self, payloads: pa.Array) -> np.ndarray:
        """Return the number of records in each payload."""
        return pc.binary_length(payloads).to_numpy() // sum(
            dtype.itemsize for dtype in self._types
        )

    def _typed(self, columns: Sequence[np.ndarray]) -> list[np.ndarray]:
        return [
            np.ascontiguousarray(column, dtype.base)
            for column, dtype in zip(columns, self._types, strict=True)
        ]
