"""Test the generic operators against brute-force references, using skewed data with one hot key."""

import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from sheetmart.operators.changes import get_changed_rows, classify_changes
from sheetmart.operators.components import link_by_shared_keys, with_components
from sheetmart.operators.ordered import (
    with_range_slices,
    with_previous_row,
    with_rank,
    with_running_sum,
)
from sheetmart.operators.precedence import keep_first, keep_last
from sheetmart.operators.skew import with_group_totals
from sheetmart.operators.spelling import TWO_EDITS, generate_edit_variants
from tests.support.compare import to_sorted_tuples
from tests.support.graphs import components, within_two_edits

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def generate_skewed_rows(count=600):
    rng = random.Random(1)
    return [
        (rng.choice([7, rng.randrange(40)]), position, rng.randrange(-3, 9))
        for position in range(count)
    ]


def test_deduplication_preserves_nulls_in_selected_rows(spark):
    rows = [(1, 2, "b"), (1, 1, None), (1, 3, None), (1, 1, None), (None, 1, "c")]
    df = spark.createDataFrame(rows, "k int, o int, v string")
    assert to_sorted_tuples(keep_first(df, ["k"], ["o"], seen=F.count("*"))) == [
        (1, 1, None, 4),
        (None, 1, "c", 1),
    ]
    assert to_sorted_tuples(keep_last(df, ["k"], ["o"])) == [
        (1, 3, None),
        (None, 1, "c"),
    ]


def test_previous_rows_and_running_sums_span_slice_boundaries(spark):
    rows = generate_skewed_rows()
    expected = []
    previous_by_key = {}
    running_sums = defaultdict(int)
    for key, position, value in rows:
        running_sums[key] += value
        expected.append((position, previous_by_key.get(key), running_sums[key]))
        previous_by_key[key] = {"place": position}

    sliced_df = with_range_slices(
        spark.createDataFrame(rows, "key int, place int, value int"), ["key"], ["place"]
    )
    assert sliced_df.filter("key = 7").select("slice").distinct().count() > 2
    result_df = with_running_sum(
        with_previous_row(sliced_df, ["key"], ["place"], ["place"]),
        ["key"],
        ["place"],
        "value",
        "total",
    )
    assert to_sorted_tuples(result_df, "place", "previous", "total") == expected


def test_rank_handles_ties_nulls_and_extreme_values(spark):
    edge_cases = [None, 0.0, -0.0, 1e-300, -1e-300, 1.7e308, -1.7e308, float("inf")]
    rows = [
        (key % 3, position, value / 7 + position % 5 * 1e-9)
        for key, position, value in generate_skewed_rows()
    ]
    rows += [(1, 1000 + position, value) for position, value in enumerate(edge_cases)]
    expected = [
        (
            position,
            (
                None
                if value is None
                else 1
                + sum(k == key and v is not None and v > value for k, _, v in rows)
            ),
        )
        for key, position, value in rows
    ]
    ranked_df = with_rank(
        spark.createDataFrame(rows, "key int, place int, value double"),
        ["key"],
        "value",
        "rank",
    )
    assert to_sorted_tuples(ranked_df, "place", "rank") == expected


def test_group_totals_distribute_hot_key_across_partitions(spark):
    rows = generate_skewed_rows()
    df = spark.createDataFrame(rows, "key int, place int, value int")
    result_df = with_group_totals(df, ["key"], "place", total=(F.sum, "value"))
    expected = [
        (position, sum(v for k, _, v in rows if k == key)) for key, position, _ in rows
    ]
    assert to_sorted_tuples(result_df, "place", "total") == expected
    assert (
        len(
            {
                partition_id
                for key, partition_id in to_sorted_tuples(
                    result_df.select("key", spark_partition_id())
                )
                if key == 7
            }
        )
        > 2
    )


def test_connected_components_with_long_chain_hot_key_and_isolated_nodes(spark):
    rng = random.Random(2)
    nodes = rng.sample(range(-500, 500), 400)
    chain_nodes = nodes[:120]
    hot_key_nodes = nodes[120:260]
    random_key_nodes = nodes[260:380]
    memberships = [
        (node, position + offset)
        for position, node in enumerate(chain_nodes)
        for offset in (0, 1)
    ]
    memberships += [(node, 1000) for node in hot_key_nodes * 2] + [
        (node, rng.randrange(2000, 2200)) for node in random_key_nodes * 2
    ]
    edges = [
        (a, b)
        for (a, key_a), (b, key_b) in itertools.combinations(memberships, 2)
        if key_a == key_b
    ]

    nodes_df = spark.createDataFrame([(node,) for node in nodes], "node int")
    edges_df = link_by_shared_keys(
        spark.createDataFrame(memberships, "node int, key int"), "node", ["key"]
    )
    result_df = with_components(nodes_df, edges_df, "node")
    assert dict(to_sorted_tuples(result_df)) == {
        node: min(component)
        for component in components(nodes, edges)
        for node in component
    }


def test_edit_variants_match_exactly_the_pairs_within_two_edits(spark):
    rng = random.Random(3)

    def apply_random_edit(text):
        position = rng.randrange(len(text) + 1)
        return (
            text[:position]
            + rng.choice(["", "a", "я", "😀"])
            + text[position + rng.randrange(2) :]
        )

    texts = {
        "".join(letters)
        for size in range(6)
        for letters in itertools.product("aя", repeat=size)
    }
    for length in (3, 8, 63, 64, 65, 128, 300):
        for base in ("".join(rng.choices("aя😀:1", k=length)), "z" * length):
            texts |= {
                base,
                *(apply_random_edit(base) for _ in range(3)),
                *(apply_random_edit(apply_random_edit(base)) for _ in range(6)),
            }

    texts_by_variant = defaultdict(set)
    df = spark.createDataFrame(
        [(text, text) for text in texts], "name string, text string"
    )
    for text, variant, cost in to_sorted_tuples(
        generate_edit_variants(df, "name", "text")
    ):
        texts_by_variant[variant].add((text, cost))
    candidate_pairs = (
        pair
        for group in texts_by_variant.values()
        for pair in itertools.combinations(sorted(group), 2)
    )
    matched_pairs = {
        (a, b)
        for (a, cost_a), (b, cost_b) in candidate_pairs
        if a != b and cost_a + cost_b <= TWO_EDITS
    }
    assert matched_pairs == {
        pair
        for pair in itertools.combinations(sorted(texts), 2)
        if within_two_edits(*pair)
    }


def test_edit_variant_count_is_bounded_for_near_duplicates(spark):
    near_duplicates = [
        (position, "x" * position + "y" + "x" * (199 - position))
        for position in range(200)
    ]
    variants_df = generate_edit_variants(
        spark.createDataFrame(near_duplicates, "id int, text string"), "id", "text"
    )
    assert variants_df.groupBy("id").count().agg(F.max("count")).first()[0] < 250


def test_change_detection_uses_rounding_instead_of_tolerance(spark):
    schema = "key int, amount double, rate double"
    value_columns = ["amount", "rate"]
    before = [
        (1, 140.0, None),
        (2, 100.001, 18.5),
        (3, 40.0, 6.0),
        (4, 10.004, 18.5),
        (5, 30.0, 18.5),
        (7, 1.0, 2.0),
    ]
    after = [
        (1, 140.0, None),
        (2, 100.004, 18.5),
        (3, 40.0, 6.1),
        (4, 10.006, 18.5),
        (6, 200.0, 19.0),
        (7, 1.0, None),
    ]
    previous_df = spark.createDataFrame(before, schema)
    current_df = spark.createDataFrame(after, schema)
    assert dict(
        to_sorted_tuples(
            classify_changes(current_df, previous_df, ["key"], value_columns),
            "key",
            "change_kind",
        )
    ) == {
        1: "unchanged",
        2: "unchanged",
        3: "changed",
        4: "changed",
        6: "new",
        7: "changed",
    }
    assert get_changed_rows(current_df, current_df, ["key"], value_columns).isEmpty()
    assert to_sorted_tuples(
        get_changed_rows(
            current_df, current_df, ["key"], value_columns, nulls_differ=True
        ),
        "key",
    ) == [(1,), (7,)]
