"""PCA whitening of embeddings, with a covariance matrix that is computed exactly before eigendecomposition.

Vectors are quantized to integers. Within each batch, every dimension is shifted to a minimum of zero and split into
bit planes, which are packed across rows into 64-bit words. The cross-product of two dimensions is then the sum of
``popcount(plane_a & plane_b) << (a + b)``. Aggregation and mean centering both use integer arithmetic, so neither
partitioning nor a large common offset loses precision. Only a single width-by-width matrix is collected to the driver.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from decimal import Decimal
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sheetmart.llm.arrays import to_list_array
from sheetmart.llm.frames import named, exclude_columns
from sheetmart.llm.quantizing import to_bit_planes, quantize_embeddings, to_matrix
from sheetmart.llm.tasks import map_batches, cache_per_worker
from sheetmart.sinks.stored import stash

_WORD_BITS = 64
_WORD_BATCH_SIZE = 1 << 16
# Big integers are split into digits of this many bits, so summing them over two billion tasks cannot overflow a long.
_DIGIT_BITS = 32
_DEVIATION_DIGITS = 38
_RESULT_SCHEMA = f"whitened array<double>, deviation decimal({_DEVIATION_DIGITS})"


@dataclass(frozen=True)
class Whitening:
    """A whitening model fitted on ``n`` distinct integer vectors with per-dimension ``sums``.

    Each row of ``components`` is a unit eigenvector of the covariance, in descending order of ``eigenvalues``.
    ``identity_error`` is the maximum absolute difference between the covariance of the whitened training vectors and
    the identity matrix.
    """

    scale: int
    n: int
    sums: tuple[int, ...]
    components: np.ndarray
    eigenvalues: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [value / self.total_variance for value in self.eigenvalues.tolist()]

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        offsets, remainders = self._centred(vectors)
        centred = offsets.astype(float) - remainders.astype(float) / max(self.n, 1)
        return np.einsum("rd,cd->rc", centred, self.components) / np.sqrt(
            self.eigenvalues
        )

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """Return the sum of ``(n * x - sums) ** 2`` over all dimensions of each vector, as Python integers."""
        offsets, remainders = self._centred(vectors)
        squares = (offsets * offsets).sum(axis=1).astype(object)
        cross_terms = (offsets @ remainders).astype(object)
        return self.n * (self.n * squares - 2 * cross_terms) + sum(
            remainder**2 for remainder in remainders.tolist()
        )

    def _centred(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the vectors minus the floor of the mean, and ``n`` times the mean's fractional part.

        Both use a dtype wide enough that their products cannot overflow.
        """
        n = max(self.n, 1)
        mean_floor = [total // n for total in self.sums]
        remainders = [total % n for total in self.sums]
        bound = 2 * max(
            int(vectors.max(initial=0)),
            -int(vectors.min(initial=0)),
            *map(abs, mean_floor),
        )
        dtype = np.int64 if len(mean_floor) * bound * max(bound, n) < 2**63 else object
        return vectors.astype(dtype) - np.array(mean_floor, dtype), np.array(
            remainders, dtype
        )


def fit_whitening(
    embeddings: DataFrame,
    n_components: int | None = None,
    vector_col: str = "embedding",
    scale: int = 256,
    max_dimensions: int = 2048,
) -> Whitening:
    """Fit the top ``n_components`` components (all by default) on vectors quantized as ``floor(scale * c)``.

    Quantized vectors are deduplicated, so frequent duplicates do not bias the fit. Vectors that are null or contain a
    null or non-finite element are ignored, as are other columns. Shorter vectors are zero-padded to the longest, and
    exceeding ``max_dimensions`` raises an error. Zero-variance directions cannot be whitened and are dropped, so fewer
    than two distinct vectors yield no components. Each component's largest-magnitude element is positive; components
    with tied eigenvalues form an arbitrary but deterministic basis of their eigenspace.
    """
    distinct_df = stash(quantize_embeddings(embeddings, vector_col, scale).distinct())
    width = distinct_df.agg(F.max(F.size("x"))).first()[0] or 0
    if width > max_dimensions:
        raise ValueError(
            f"Vectors have {width} dimensions. Raise max_dimensions if their square fits in memory."
        )
    products = cross_products(distinct_df, width)
    n, sums = products[-1, -1], products[-1, :-1]
    covariance = (
        (n * products[:-1, :-1] - np.outer(sums, sums)) / max(n, 1) ** 2
    ).astype(float)

    eigvals, eigvecs = np.linalg.eigh(covariance)
    selected = np.flatnonzero(
        eigvals > eigvals.max(initial=0) * width * np.finfo(float).eps
    )[::-1][:n_components]
    components = eigvecs.T[selected]
    for component in components:
        component *= np.sign(component[np.abs(component).argmax()])
    model = Whitening(
        scale,
        n,
        tuple(sums),
        components,
        eigvals[selected],
        float(np.trace(covariance)),
    )
    return (
        replace(model, identity_error=_identity_error(distinct_df, model))
        if len(selected)
        else model
    )


def whiten(
    embeddings: DataFrame,
    model: Whitening,
    keep: Sequence[str] = ("vec_id",),
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the ``keep`` columns, the ``whitened`` vector (one element per component) and the exact ``deviation``.

    ``deviation`` is the squared distance from the mean times ``n ** 2``, or null if it exceeds 38 digits. Rows whose
    vector is null or contains a null or non-finite element are dropped. All other rows are returned, including those
    with a null or duplicate id, and empty input gives empty output. A vector longer than the training vectors raises
    an error. A ``keep`` column with the same name as an output column is replaced.
    """
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    keep_names = exclude_columns(keep, result_schema.names)
    passthrough_cols = (
        named(name).alias(f"kept_{position}")
        for position, name in enumerate(keep_names)
    )
    quantized_df = quantize_embeddings(
        embeddings, vector_col, model.scale, *passthrough_cols
    )
    schema = StructType([*quantized_df.schema[:-1], *result_schema])
    names = schema.names
    get_model = cache_per_worker(embeddings.sparkSession, lambda: model)

    def whiten_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limit = 10**_DEVIATION_DIGITS
        for batch in batches:
            vectors = to_matrix(batch["x"], len(get_model().sums))
            whitened = get_model().apply(vectors)
            deviations = [
                Decimal(value) if value < limit else None
                for value in get_model().deviations(vectors)
            ]
            results = (
                to_list_array(
                    whitened.ravel(), np.arange(len(batch) + 1) * whitened.shape[1]
                ),
                pa.array(deviations, pa.decimal128(_DEVIATION_DIGITS)),
            )
            yield pa.record_batch([*batch.columns[:-1], *results], names=names)

    return map_batches(quantized_df, whiten_batches, schema).toDF(
        *keep_names, *result_schema.names
    )


def cross_products(vectors: DataFrame, width: int) -> np.ndarray:
    """Return the sum of the outer products of the integer vectors in column ``x``, as Python integers.

    Each vector is augmented with a trailing 1, so the last row holds the per-dimension sums and the count.
    """

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1), object)
        for batch in filter(len, batches):
            total += _block_products(to_matrix(batch["x"], width))
        remaining, shift = np.triu(total).ravel(), 0
        signs = np.sign(remaining).astype(np.int64)
        remaining = np.abs(remaining)
        while len(cells := np.flatnonzero(remaining)):
            digits = (remaining[cells] % (1 << _DIGIT_BITS)).astype(np.int64) * signs[
                cells
            ]
            yield pa.record_batch(
                {"cell": cells, "place": np.full(len(cells), shift), "digit": digits}
            )
            remaining = remaining >> _DIGIT_BITS
            shift = shift + _DIGIT_BITS

    partial_df = map_batches(
        vectors.select("x"), sum_outer_products, "cell long, place long, digit long"
    )
    cells, shifts, digits = (
        column.to_numpy()
        for column in partial_df.groupBy("cell", "place").sum("digit").toArrow()
    )
    upper = np.zeros((width + 1, width + 1), object)
    np.add.at(upper.ravel(), cells, digits.astype(object) << shifts.astype(object))
    return upper + np.triu(upper, 1).T


def _block_products(vectors: np.ndarray) -> np.ndarray:
    """Compute ``cross_products`` for a single batch of rows."""
    n_rows, width = vectors.shape
    mins = vectors.min(axis=0)
    shifted = np.zeros((width + 1, n_rows + -n_rows % _WORD_BITS), np.uint64)
    shifted[:-1, :n_rows], shifted[-1, :n_rows] = (vectors - mins).view(np.uint64).T, 1
    planes = to_bit_planes(shifted).view(np.uint64).transpose(0, 2, 1).copy()

    bound = max(map(abs, mins.tolist()), default=0) + (1 << len(planes))
    dtype = np.int64 if n_rows * bound**2 < 2**63 else object
    products = np.zeros((width + 1, width + 1), dtype)
    for bit_a, bit_b in combinations_with_replacement(range(len(planes)), 2):
        weighted = _count_common_bits(planes[bit_a], planes[bit_b]).astype(dtype) << (
            bit_a + bit_b
        )
        products += weighted if bit_a == bit_b else weighted + weighted.T

    mins = np.append(mins, 0).astype(dtype)
    cross_terms = np.outer(mins, products[-1])
    return (
        products + cross_terms + cross_terms.T + n_rows * np.outer(mins, mins)
    ).astype(object)


def _count_common_bits(plane_a: np.ndarray, plane_b: np.ndarray) -> np.ndarray:
    """Count the rows whose bit is set in both planes, for every pair of dimensions.

    Planes are indexed ``[word, dimension]`` because a batch of wide vectors has too few words to make NumPy's
    innermost loop efficient.
    """
    step = max(_WORD_BATCH_SIZE // plane_b.size, 1)
    count_dtype = np.min_scalar_type(_WORD_BITS * len(plane_a))
    chunks = (
        plane_a[:, start : start + step, None] & plane_b[:, None]
        for start in range(0, plane_a.shape[1], step)
    )
    return np.concatenate(
        [np.bitwise_count(chunk).sum(axis=0, dtype=count_dtype) for chunk in chunks]
    )


def _identity_error(distinct_df: DataFrame, model: Whitening) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity matrix.

    It is measured on the whitened vectors themselves, so it validates the fit end to end, including the bit planes.
    """
    size = len(model.eigenvalues) + 1
    get_model = cache_per_worker(distinct_df.sparkSession, lambda: model)

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            whitened = np.column_stack(
                [
                    get_model().apply(to_matrix(batch["x"], len(get_model().sums))),
                    np.ones(len(batch)),
                ]
            )
            total += whitened.T @ whitened
        yield pa.record_batch({"cell": np.arange(total.size), "product": total.ravel()})

    summed = (
        map_batches(distinct_df, sum_outer_products, "cell long, product double")
        .groupBy("cell")
        .sum("product")
        .toArrow()
    )
    moments = summed.sort_by("cell")[1].to_numpy().reshape(size, size) / model.n
    covariance = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    return float(np.abs(covariance - np.eye(size - 1)).max())
