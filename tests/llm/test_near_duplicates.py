import random
from itertools import combinations, count

import pytest
from pyspark.sql.functions import create_map, lit

from sheetmart.llm import linking, sql
from sheetmart.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from sheetmart.llm.queries import near_duplicate_groups
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    run_corpus_sql,
    split_words,
)
from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.graphs import components


def brute_force_near_duplicates(rows, shingle_size, threshold_percent):
    def build_shingles(words):
        return {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, 1))
        } - {()}

    shingle_sets = [
        (doc_id, build_shingles(split_words(text))) for doc_id, text in rows
    ]
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    edges = (
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(candidates, 2)
        if 100 * len(a & b) >= threshold_percent * (len(a) + len(b) - len(a & b))
    )
    component_ids = {
        doc_id: min(component)
        for component in components({doc_id for doc_id, _ in shingle_sets}, edges)
        for doc_id in component
    }
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles),
            "component_id": component_ids[doc_id],
            "kept": component_ids[doc_id] == doc_id,
        }
        for doc_id, shingles in shingle_sets
    ]


def make_hard_cases():
    """Build rows covering both sides of the threshold, a transitive chain, two dense clusters and a shared passage."""
    rng = random.Random(0)

    def apply_random_edits(text, n_edits):
        words = text.split()
        for position in rng.sample(range(len(words)), n_edits):
            words[position] = f"edit{rng.randrange(3)}"
        return " ".join(words)

    boundary_words = generate_text(1, 202).split()
    chain_words = generate_text(2, 400).split()
    shared_passage = generate_text(3, 60)
    texts = [
        " ".join(boundary_words),
        " ".join(boundary_words[:172]),
        " ".join(boundary_words[31:]),
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [
        apply_random_edits(generate_text(4, 150), rng.randint(0, 6)) for _ in range(120)
    ]
    texts += [
        apply_random_edits(generate_text(5, 30), rng.randint(0, 2)) for _ in range(40)
    ]
    texts += [
        f"{shared_passage} {generate_text(seed, rng.randint(1, 60))}"
        for seed in range(10, 90)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_sample_documents_match_reference_sql(spark, data_dir):
    assert_same_rows(
        near_duplicate_groups(spark, data_dir),
        run_corpus_sql(sql.NEAR_DUPLICATE_GROUPS, data_dir),
    )


def test_hard_cases_and_edge_case_rows_match_brute_force(spark):
    duplicate_id_rows = [
        (900, generate_text(100, 20)),
        (901, generate_text(101, 20)),
        (902, generate_text(100, 20)),
        (902, generate_text(101, 21)),
    ]
    rows = [*make_hard_cases(), *make_edge_case_rows(), *duplicate_id_rows]
    assert_same_rows(
        find_near_duplicates(documents(spark, rows)),
        brute_force_near_duplicates(rows, 5, 80),
    )


def test_splitting_groups_into_blocks_preserves_matches(spark, like_a_cluster):
    rows = make_hard_cases()
    expected = brute_force_near_duplicates(rows, 3, 85)
    assert 60 < sum(row["kept"] for row in expected) < 200
    assert_same_rows(
        find_near_duplicates(documents(spark, rows), 3, 0.85, block_rows=8), expected
    )


def make_page_variants(n_variants):
    """Build variants of one page with three words replaced, so only variants sharing an edit are near-duplicates."""
    rng = random.Random(n_variants)
    page_words = generate_text(1, 110).split()
    variant_edits = (
        {
            position: f"field{rng.randrange(60)}"
            for position in rng.sample(range(5, 105, 5), 3)
        }
        for _ in count()
    )
    texts = (
        " ".join(edits.get(position, word) for position, word in enumerate(page_words))
        for edits in variant_edits
    )
    return list(zip(range(n_variants), texts))


def test_tile_rows_scale_near_linearly_with_page_variants(spark, monkeypatch):
    def map_groups_spy(tiles_df, *args):
        tile_row_counts[-1] += tiles_df.count()
        return original_map_groups(tiles_df, *args)

    tile_row_counts = []
    original_map_groups = linking.map_groups
    monkeypatch.setattr(linking, "map_groups", map_groups_spy)
    for n_variants in (1500, 4500):
        tile_row_counts.append(0)
        result_df = find_near_duplicates(
            documents(spark, make_page_variants(n_variants)), block_rows=128
        )
        if n_variants == 1500:
            assert_same_rows(
                result_df,
                brute_force_near_duplicates(make_page_variants(n_variants), 5, 80),
            )
    assert tile_row_counts[1] <= 4 * tile_row_counts[0]


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    df = documents(
        spark,
        [
            (1, generate_text(1, 50)),
            (1, generate_text(1, 50)),
            (2, generate_text(1, 51)),
            (3, None),
            (None, ""),
        ],
    )
    df = df.withColumn("tags", create_map(lit("id"), "doc_id"))
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert to_sorted_tuples(deduplicated_df.select("doc_id", "tags.id", "row")) == [
        (1, 1, "extra"),
        (3, 3, "extra"),
        (None, None, "extra"),
    ]


def test_handles_empty_input_and_rejects_threshold_too_low_for_sketches(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="too small"):
        find_near_duplicates(documents(spark, []), threshold=0.1)
