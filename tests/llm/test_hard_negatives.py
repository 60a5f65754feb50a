import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from sheetmart.llm.hard_negatives import (
    PackedVectors,
    inner_products,
    mine_hard_negatives,
)
from tests.llm.corpus import create_df_with_conflicts
from tests.support.compare import to_sorted_tuples

SCHEMA = "vec_id long, embedding array<double>, label string"


def brute_force_hard_negatives(
    rows, is_anchor, n_positives=5, n_negatives=5, band_percent=(80, 100)
):
    quantized = {
        vec_id: ([math.floor(256 * component) for component in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(
            component is not None and math.isfinite(component) for component in vector
        )
    }
    triplets, (min_percent, max_percent) = [], band_percent
    for anchor_id in filter(is_anchor, quantized):
        anchor_vector, anchor_label = quantized[anchor_id]
        scores = {
            vec_id: sum(a * b for a, b in zip(anchor_vector, vector))
            for vec_id, (vector, _) in quantized.items()
        }
        ranked_ids = sorted(
            set(quantized) - {anchor_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        for positive_id in [
            vec_id for vec_id in ranked_ids if quantized[vec_id][1] == anchor_label
        ][:n_positives]:
            positive_score = scores[positive_id]
            negative_ids = [
                vec_id
                for vec_id in ranked_ids
                if quantized[vec_id][1] != anchor_label
                and min_percent * positive_score
                <= 100 * scores[vec_id]
                <= max_percent * positive_score
            ]
            triplets += [
                (
                    anchor_id,
                    positive_id,
                    rank,
                    negative_id,
                    positive_score,
                    scores[negative_id],
                )
                for rank, negative_id in enumerate(negative_ids[:n_negatives], 1)
            ]
    return sorted(triplets)


def generate_labelled_vectors(n_rows, n_dims, labels, levels=512):
    rng = random.Random(n_rows)
    vectors = (
        [rng.randrange(-levels, levels) / 512 for _ in range(n_dims)]
        for _ in range(n_rows)
    )
    return [
        (vec_id, vector, rng.choice(labels))
        for vec_id, vector in enumerate(vectors, -20)
    ]


@pytest.mark.parametrize(
    "reach, kind", [(1, np.int32), (9000, np.int32), (2**29, np.int64)]
)
def test_lookup_table_inner_products_are_exact(reach, kind):
    anchors, candidates = (
        np.random.default_rng(n).integers(-reach, reach + 1, (n, 24)) for n in (7, 1500)
    )
    actual = inner_products(
        PackedVectors.of(anchors), PackedVectors.of(candidates), kind
    )
    assert np.array_equal(actual, candidates @ anchors.T)


@pytest.mark.parametrize(
    "tile", [(16_384, 32_768), (40, 90)], ids=["one block", "many tiles"]
)
def test_mining_matches_brute_force_regardless_of_tile_size(spark, tile):
    rows = generate_labelled_vectors(400, 13, "aaaabcdefg")
    result_df = mine_hard_negatives(
        create_df_with_conflicts(spark, rows, SCHEMA), col("vec_id") % 4 == 0, tile=tile
    )
    assert (
        to_sorted_tuples(result_df)
        == brute_force_hard_negatives(rows, lambda vec_id: vec_id % 4 == 0)
        != []
    )


def test_handles_ties_duplicates_and_edge_cases(spark):
    rows = generate_labelled_vectors(90, 3, "abc", levels=5)
    rows += [
        (vec_id, [0.01, 0.0, 0.005], "ab"[vec_id % 2]) for vec_id in range(100, 160)
    ]
    edge_case_vectors = [
        None,
        [1.0, None],
        [math.nan],
        [math.inf],
        [],
        [0.0] * 3,
        [0.01],
        [0.01] * 9,
        [9000.0, -9000.0, 1.0],
    ]
    rows += [
        (vec_id, vector, "a") for vec_id, vector in enumerate(edge_case_vectors, 200)
    ]
    rows += [
        rows[0],
        rows[0],
        (None, [1.0] * 3, "a"),
        (300, [1.0] * 3, None),
        (301, [1.0] * 3, "alone"),
    ]
    options = {"n_positives": 3, "n_negatives": 7, "band_percent": (33, 120)}
    result_df = mine_hard_negatives(
        create_df_with_conflicts(spark, rows, SCHEMA), lit(True), **options
    )
    assert to_sorted_tuples(result_df) == brute_force_hard_negatives(
        rows, lambda _: True, **options
    )


def test_matches_brute_force_with_many_duplicates_in_one_tile(spark):
    # The two vectors have identical bit planes and differ only in their minimum component.
    duplicate_rows = [
        (vec_id, [0.5 + vec_id % 2 / 16, 1 + vec_id % 2 / 16], "aab"[vec_id % 3])
        for vec_id in range(1000, 1300)
    ]
    rows = generate_labelled_vectors(200, 2, "abc") + duplicate_rows[::-1]
    result_df = mine_hard_negatives(
        create_df_with_conflicts(spark, rows, SCHEMA), lit(True), 2, 4, tile=(30, 1000)
    )
    assert to_sorted_tuples(result_df) == brute_force_hard_negatives(
        rows, lambda _: True, 2, 4
    )


def test_score_band_is_inclusive_and_empty_for_negative_scores(spark):
    scores = {
        0: (1, "a"),
        1: (100, "a"),
        2: (-100, "a"),
        3: (101, "b"),
        4: (100, "b"),
        5: (80, "b"),
        6: (79, "b"),
    }
    rows = [
        (vec_id, [score / 256], label)
        for vec_id, (score, label) in {**scores, 7: (-90, "b")}.items()
    ]
    result_df = mine_hard_negatives(
        create_df_with_conflicts(spark, rows, SCHEMA), col("vec_id") == 0
    )
    assert to_sorted_tuples(result_df) == [
        (0, 1, 1, 4, 100, 100),
        (0, 1, 2, 5, 100, 80),
    ]


def test_returns_empty_result_without_rows_or_anchors(spark):
    assert (
        mine_hard_negatives(
            create_df_with_conflicts(spark, [], SCHEMA), lit(True)
        ).collect()
        == []
    )
    assert (
        mine_hard_negatives(
            create_df_with_conflicts(
                spark, generate_labelled_vectors(9, 2, "ab"), SCHEMA
            ),
            expr("boolean(NULL)"),
        ).collect()
        == []
    )


def test_raises_when_scores_could_overflow(spark):
    with pytest.raises(ValueError, match="smaller scale"):
        mine_hard_negatives(
            create_df_with_conflicts(spark, [(1, [1e30], "a")], SCHEMA), lit(True)
        )
