"""Quantize embeddings to integer vectors so that sums and products are exact and order-independent."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, forall, transform

from sheetmart.llm.arrays import from_list_array
from sheetmart.llm.frames import named


def quantize_embeddings(
    embeddings: DataFrame, vector_col: str, scale: int, *extra_cols: Column
) -> DataFrame:
    """Select ``extra_cols`` and ``x``, which holds ``floor(scale * c)`` for each element, clamped to the long range.

    Rows are dropped if the vector is null or contains a null or non-finite element.
    """
    vector = named(vector_col).cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    quantized = transform(vector, lambda value: floor(value * scale))
    return embeddings.filter(is_finite).select(*extra_cols, quantized.alias("x"))


def to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert a list array to a matrix with one row per vector, zero-padded to ``width``."""
    return pad_segments(*from_list_array(vectors), width)


def pad_segments(values: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Return a matrix with one row per segment of ``values``, zero-padded to ``width``."""
    lengths = np.diff(offsets)
    if lengths.max(initial=0) > width:
        raise ValueError(
            f"A vector has {lengths.max()} entries, where at most {width} are expected."
        )
    matrix = np.zeros((len(lengths), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def to_bit_planes(matrix: np.ndarray) -> np.ndarray:
    """Split an unsigned matrix into packed bit planes indexed ``[plane, row, byte]``, least significant bit first."""
    n_planes = max(int(matrix.max(initial=0)).bit_length(), 1)
    planes = (
        (matrix >> np.uint64(bit)).astype(np.uint8) & 1 for bit in range(n_planes)
    )
    return np.stack([np.packbits(plane, axis=1, bitorder="little") for plane in planes])
