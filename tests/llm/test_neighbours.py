import math
from itertools import product

import numpy as np
import pytest

from sheetmart.llm import neighbours
from sheetmart.llm.neighbours import find_nearest_neighbours
from sheetmart.llm.queries import embedding_neighbours
from sheetmart.llm.stable_hashing import StableHash, perturbation_sets
from tests.llm.corpus import create_df_with_conflicts
from tests.support import plain
from tests.support.compare import to_sorted_tuples


def vectors(spark, rows):
    return create_df_with_conflicts(spark, rows, "vec_id long, embedding array<double>")


def recall_against_brute_force(results, rows, query_ids, k):
    """Return recall@k, asserting that every query has ``k`` ranked results with exact cosine similarities."""
    ids = [vec_id for vec_id, _ in rows]
    unit_vectors = np.array([vector / np.linalg.norm(vector) for _, vector in rows])
    hits = 0
    for query_id in query_ids:
        similarities = dict(zip(ids, unit_vectors @ unit_vectors[ids.index(query_id)]))
        del similarities[query_id]
        ranks, neighbour_ids, scores = zip(
            *(row[1:] for row in results if row[0] == query_id)
        )
        assert ranks == tuple(range(1, k + 1)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert scores == pytest.approx(
            [similarities[vec_id] for vec_id in neighbour_ids], abs=1e-14
        )
        hits += len(
            set(neighbour_ids) & set(sorted(similarities, key=similarities.get)[-k:])
        )
    assert len(results) == k * len(query_ids)
    return hits / len(results)


def test_recall_on_sample_embeddings(spark, data_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in plain.table(data_dir, "embeddings")
        if row["embedding"]
    ]
    query_ids = [vec_id for vec_id, _ in rows if vec_id % 50 == 0]
    assert (
        recall_against_brute_force(
            to_sorted_tuples(embedding_neighbours(spark, data_dir)), rows, query_ids, 5
        )
        >= 0.9
    )


def test_recall_with_skewed_bucket(spark, like_a_cluster):
    points = np.random.default_rng(0).normal(size=(3000, 16))
    points[::3] = 1 + points[::3] / 100
    rows = list(enumerate(points.tolist()))
    result_df = find_nearest_neighbours(
        vectors(spark, rows[::10]), vectors(spark, rows), k=5, cell_rows=64
    )
    assert (
        recall_against_brute_force(
            to_sorted_tuples(result_df), rows, range(0, 3000, 10), 5
        )
        >= 0.95
    )


def test_outlier_query_falls_back_to_exhaustive_search(spark):
    rows = list(
        enumerate((1 + np.random.default_rng(0).normal(size=(2000, 16)) / 100).tolist())
    )
    outlier = (-1, [-1.0] * 16)
    result_df = find_nearest_neighbours(
        vectors(spark, [outlier]), vectors(spark, rows), k=3
    )
    assert (
        recall_against_brute_force(
            to_sorted_tuples(result_df), [*rows, outlier], [-1], 3
        )
        == 1
    )


@pytest.mark.parametrize("n_common", [20, 1000])
def test_finds_neighbours_for_vectors_with_rare_dimension(spark, n_common):
    rng = np.random.default_rng(0)
    common_rows = list(enumerate(rng.normal(size=(n_common, 8)).tolist()))
    rare_rows = list(enumerate(rng.normal(size=(10, 3)).tolist(), 5000))
    result_df = find_nearest_neighbours(
        vectors(spark, [*common_rows[:20], *rare_rows]),
        vectors(spark, [*common_rows, *rare_rows]),
        k=3,
    )
    assert (
        recall_against_brute_force(
            to_sorted_tuples(result_df.filter("query_id < 5000")),
            common_rows,
            range(20),
            3,
        )
        >= 0.9
    )
    assert (
        recall_against_brute_force(
            to_sorted_tuples(result_df.filter("query_id >= 5000")),
            rare_rows,
            range(5000, 5010),
            3,
        )
        == 1
    )


def test_fits_lsh_index_for_each_frequent_dimension(spark, monkeypatch):
    indexes = {}
    original_fit_indexes = neighbours.fit_indexes
    rng = np.random.default_rng(0)
    monkeypatch.setattr(
        neighbours,
        "fit_indexes",
        lambda *args: indexes.update(original_fit_indexes(*args)) or indexes,
    )
    rows_8d, rows_12d = (
        list(enumerate(rng.normal(size=(2000, dim)).tolist(), 1000 * dim))
        for dim in (8, 12)
    )
    results = to_sorted_tuples(
        find_nearest_neighbours(
            vectors(spark, [*rows_8d, *rows_12d][::20]),
            vectors(spark, [*rows_8d, *rows_12d]),
            k=5,
        )
    )
    assert set(indexes) == {8, 12} and all(
        index.projections > 1 for index in indexes.values()
    )
    for rows in (rows_8d, rows_12d):
        query_ids = [vec_id for vec_id, _ in rows[::20]]
        assert (
            recall_against_brute_force(
                [row for row in results if row[0] in query_ids], rows, query_ids, 5
            )
            >= 0.9
        )


def test_handles_edge_case_vectors_ties_and_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, -math.inf],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [3e200, 4e200]),
        (3, [3e200, 4e200]),
        (2, [2e-200, 0.0]),
    ]
    rows += [
        (1, [5.0, 0.0]),
        (4, [-1.0, 0.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    df = vectors(spark, rows)
    result_df = find_nearest_neighbours(
        df.filter("vec_id = 0 OR vec_id >= 10"), df, k=5
    )
    assert to_sorted_tuples(result_df) == [
        (0, 1, 1, 1),
        (0, 2, 2, 1),
        (0, 3, 3, pytest.approx(0.6)),
        (0, 4, 4, -1),
    ]
    assert find_nearest_neighbours(df, vectors(spark, []), k=5).isEmpty()
    assert find_nearest_neighbours(vectors(spark, []), df, k=5).isEmpty()


def test_perturbation_sets_list_each_adjacent_bucket_once_lowest_cost_first():
    perturbations = perturbation_sets(3, 1000)
    assert perturbations[:2].tolist() == [[0] * 6, [1, 0, 0, 0, 0, 0]]
    assert sorted(
        map(tuple, (perturbations[:, :3] - perturbations[:, :2:-1]).tolist())
    ) == list(product((-1, 0, 1), repeat=3))


def test_earlier_probes_have_higher_hit_rate_and_false_positives_are_rare():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(4000, 16))
    noisy_points = points + rng.normal(0, 0.3, points.shape)
    queries, true_neighbours = (
        rows / np.linalg.norm(rows, axis=1, keepdims=True)
        for rows in (points, noisy_points)
    )
    index = StableHash(16, tables=2, projections=20, probes=64)
    probed_buckets = index.probe_sequences(queries)[:, :, None]
    hits = (probed_buckets == index.buckets(true_neighbours)[:, None]).any(axis=2)
    assert (
        np.diff(hits.mean(axis=0).reshape(4, 16).sum(axis=1)) < 0
    ).all() and hits.any(axis=1).mean() > 0.85
    assert (probed_buckets == index.buckets(true_neighbours[::-1])[:, None]).any(
        axis=(1, 2)
    ).mean() < 0.02
