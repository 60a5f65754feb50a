import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from sheetmart.llm.queries import whitened_embeddings
from sheetmart.llm.whitening import cross_products, fit_whitening, whiten
from tests.llm.corpus import create_df_with_conflicts
from tests.support import plain
from tests.support.compare import records, to_sorted_tuples

INVALID_VECTORS = [None, [1.0, None], [math.nan, 1.0], [1.0, math.inf], [-math.inf]]


def embeddings(spark, vectors):
    return create_df_with_conflicts(
        spark, enumerate(vectors), "vec_id long, embedding array<double>"
    )


def fit_reference_whitening(vectors):
    """Return the count, sums and covariance eigenvalues and eigenvectors of the distinct vectors.

    The vectors are mean-centred before any multiplication to preserve precision.
    """
    distinct = list(set(vectors))
    n = len(distinct)
    sums = [sum(entries) for entries in zip(*distinct)]
    centred = np.array(
        [
            [float(x - Fraction(total, n)) for x, total in zip(row, sums)]
            for row in distinct
        ]
    )
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / n)
    return n, sums, eigenvalues[::-1], eigenvectors.T[::-1]


@pytest.mark.parametrize(
    "reach, n_rows", [(1, 3), (200, 129), (2**40, 64), (2**63, 70)]
)
def test_cross_products_are_exact_for_any_integers(spark, reach, n_rows):
    vectors = (
        np.random.default_rng(n_rows).integers(-reach, reach, (n_rows, 5)).tolist()
    )
    df = spark.createDataFrame(
        [(vector,) for vector in vectors], "x array<long>"
    ).repartition(2)
    augmented = np.array([[*vector, 1] for vector in vectors], object)
    assert cross_products(df, 5).tolist() == (augmented.T @ augmented).tolist()


@pytest.mark.parametrize(
    "width, n_rows, offset", [(400, 200, 0), (2, 256, 2**27), (2, 700, -(2**27))]
)
def test_cross_products_are_exact_for_wide_vectors_and_near_long_overflow(
    spark, width, n_rows, offset
):
    vectors = np.random.default_rng(width).integers(0, 8, (n_rows, width)) + offset
    vectors[0, 0], vectors[1:, 0] = offset, offset + 7
    df = spark.createDataFrame(pa.table({"x": vectors.tolist()})).coalesce(1)
    augmented = np.column_stack([vectors, np.ones(n_rows, np.int64)]).astype(
        object if offset else np.int64
    )
    assert cross_products(df, width).tolist() == (augmented.T @ augmented).tolist()


def test_job_matches_reference_eigendecomposition(spark, data_dir):
    quantized = {
        row["vec_id"]: tuple(math.floor(256 * entry) for entry in row["embedding"])
        for row in plain.table(data_dir, "embeddings")
        if row["embedding"] is not None
    }
    n, sums, eigenvalues, eigenvectors = fit_reference_whitening(quantized.values())
    actual = records(whitened_embeddings(spark, data_dir))
    signs = {}
    assert sorted((row["vec_id"], row["component"]) for row in actual) == [
        (vec_id, component)
        for vec_id in sorted(quantized)
        for component in (1, 2, 3, 4)
    ]
    for row in actual:
        index, scaled = row["component"] - 1, [
            n * x - total for x, total in zip(quantized[row["vec_id"]], sums)
        ]
        expected = (
            np.dot(scaled, eigenvectors[index]) / n / math.sqrt(eigenvalues[index])
        )
        sign = signs.setdefault(index, np.sign(expected * row["whitened"]))
        assert (row["n"], row["deviation"]) == (n, sum(entry**2 for entry in scaled))
        assert row["whitened"] == pytest.approx(sign * expected, abs=1e-9)
        assert (
            row["explained"] == pytest.approx(eigenvalues[index] / eigenvalues.sum())
            and row["identity_error"] < 1e-12
        )


def test_whitening_is_invariant_to_large_offset_duplicates_and_partitioning(spark):
    vectors = (np.random.default_rng(1).integers(-50, 50, (300, 6)) / 256).tolist()
    shifted = [[entry + 2**40 for entry in vector] for vector in vectors]
    base_model = fit_whitening(embeddings(spark, vectors))
    shifted_model = fit_whitening(
        embeddings(
            spark, [*shifted, *[shifted[0]] * 200, *INVALID_VECTORS]
        ).repartition(7)
    )
    assert (
        shifted_model.n == 300
        and np.array_equal(base_model.components, shifted_model.components)
        and shifted_model.identity_error < 1e-12
    )
    assert to_sorted_tuples(
        whiten(embeddings(spark, shifted), shifted_model)
    ) == to_sorted_tuples(whiten(embeddings(spark, vectors), base_model))
    whitened = np.array(
        [
            row["whitened"]
            for row in records(whiten(embeddings(spark, shifted), shifted_model))
        ]
    )
    assert np.cov(whitened.T, bias=True) == pytest.approx(np.eye(6))


def test_handles_zero_variance_directions_tied_eigenvalues_and_short_vectors(spark):
    df = embeddings(
        spark, [[1.0], [-1.0, 0.0], [0.0, 1.0, 0.0], [0.0, -1.0, 0.0], *INVALID_VECTORS]
    )
    model = fit_whitening(df, n_components=4)
    assert model.explained == [0.5, 0.5] and model.identity_error < 1e-12
    assert [
        np.linalg.norm(row["whitened"]) for row in records(whiten(df, model))
    ] == pytest.approx([2**0.5] * 4)


@pytest.mark.parametrize(
    "vectors",
    [[], INVALID_VECTORS, [[]], [[0.5, 2.0]] * 3],
    ids=["none", "unusable", "empty", "copies"],
)
def test_fewer_than_two_distinct_vectors_yield_no_components(spark, vectors):
    df = embeddings(spark, vectors)
    n_valid = 0 if vectors is INVALID_VECTORS else len(vectors)
    assert (
        to_sorted_tuples(whiten(df, fit_whitening(df)), "whitened", "deviation")
        == [([], 0)] * n_valid
    )


def test_handles_null_and_duplicate_ids_column_name_collisions_and_extreme_values(
    spark,
):
    df = create_df_with_conflicts(
        spark,
        [(None, [1e300]), (1, [-1e300]), (1, [0.0])],
        "vec_id long, embedding array<double>",
    )
    df = df.withColumns({"x": lit("kept"), "Whitened": lit("replaced")})
    result_df = whiten(df, fit_whitening(df), keep=["vec_id", "x", "a.b", "Whitened"])
    assert result_df.columns == ["vec_id", "x", "a.b", "whitened", "deviation"]
    assert to_sorted_tuples(result_df, "vec_id", "x", "deviation") == [
        (1, "kept", 1),
        (1, "kept", None),
        (None, "kept", None),
    ]


def test_rejects_vectors_exceeding_max_dimensions(spark):
    with pytest.raises(ValueError, match="max_dimensions"):
        fit_whitening(embeddings(spark, [[1.0] * 9]), max_dimensions=8)
