"""Test decontamination against a brute-force reference implementation. The benchmark items are synthetic."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sheetmart.llm.arrays import lengths_to_offsets
from sheetmart.llm.automaton import UNKNOWN_WORD, WordAutomaton
from sheetmart.llm.decontamination import find_contamination
from sheetmart.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    documents,
    create_df_with_conflicts,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import plain
from tests.support.compare import assert_same_rows, records, to_sorted_tuples

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_force_contamination(rows, items, ngram_size):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_words(text, WORD_PATTERN)
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + ngram_size])].add(item_id)
    for doc_id, text in rows:
        words = split_words(text, WORD_PATTERN)
        matched_positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if (ngram := tuple(words[start : start + size])) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        yield {
            "doc_id": doc_id,
            "n_words": len(words),
            "n_hit": len(matched_positions),
            "item_ids": sorted(map(str, matched_ids - {None})),
        }


def benchmark(spark, items):
    return create_df_with_conflicts(spark, items, "item_id long, text string")


def test_matches_brute_force_on_sample_documents(spark, data_dir):
    rows = [(row["doc_id"], row["text"]) for row in plain.table(data_dir, "documents")]
    items = [
        (row["item_id"], row["text"]) for row in plain.table(data_dir, "benchmark")
    ]
    expected = list(brute_force_contamination(rows, items, 10))
    for row in expected:
        item_ids = row.pop("item_ids")
        row.update(
            n_items=len(item_ids),
            items_sha256=hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
        )
        row["contaminated"] = row["n_hit"] > 0
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(benchmark_contamination(spark, data_dir).drop("spans"), expected)


def test_single_and_multiple_automata_match_brute_force_on_edge_cases(spark):
    rng = random.Random(0)

    def generate_random_text(n_words):
        words = rng.choices(["a", "AB", "b", "é", "É", "a1"], k=n_words)
        return "".join(word + rng.choice([" ", ", ", "\n", "_"]) for word in words)

    items = [
        *((item_id, generate_random_text(rng.randint(2, 7))) for item_id in range(12)),
        (3, "ONE"),
        (3, "ONE"),
        (20, None),
    ]
    items += [(21, "?!"), (None, "at all"), (22, "again again again again")]
    rows = [
        *((doc_id, generate_random_text(rng.randint(0, 30))) for doc_id in range(200)),
        *make_edge_case_rows(),
    ]
    single_automaton_result, multi_automaton_result = (
        find_contamination(
            documents(spark, rows),
            benchmark(spark, items),
            3,
            automaton_bytes=max_bytes,
        ).toArrow()
        for max_bytes in (10_000, 250)
    )
    assert_same_rows(
        single_automaton_result.drop_columns("spans"),
        list(brute_force_contamination(rows, items, 3)),
    )
    assert sorted(map(str, records(single_automaton_result))) == sorted(
        map(str, records(multi_automaton_result))
    )


def test_spans_index_original_text_and_ngrams_do_not_cross_item_fields(spark):
    item = 7, "What is two plus two?", "Four, of course"
    items_df = create_df_with_conflicts(
        spark, [item], "item_id long, question string, answer string"
    )
    texts = [
        "Größe 😀: WHAT is -- two\nplus two? Hm. four of course.",
        "plus two four of",
        "what is",
        "two",
    ]
    result_df = find_contamination(
        documents(spark, enumerate(texts)),
        items_df,
        3,
        item_texts=["question", "answer"],
    )
    span_texts = [
        [texts[i][span["start"] : span["end"]] for span in row["spans"]]
        for i, row in enumerate(records(result_df))
    ]
    assert span_texts == [["WHAT is -- two\nplus two", "four of course"], [], [], []]


@pytest.mark.parametrize(
    ("rows", "items"), [([(1, "some words")], []), ([], [(1, "some words")])]
)
def test_handles_empty_tables(spark, rows, items):
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), keep=["a.b", "n_hit"]
    )
    assert to_sorted_tuples(result_df) == [("extra", 2, 0, [], [])] * len(rows)


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=6), max_size=9),
    st.lists(st.integers(-1, 2)),
)
def test_automaton_finds_all_nested_and_overlapping_matches(patterns, text):
    vocabulary = {word for pattern in patterns for word in pattern}
    offsets = lengths_to_offsets(list(map(len, patterns)))
    text = [word if word in vocabulary else UNKNOWN_WORD for word in text] * 20
    automaton = WordAutomaton(
        np.array(sum(patterns, []), int), offsets[:-1], np.diff(offsets)
    )
    end_positions, states = automaton.occurrences(np.array(text, int))
    assert sorted(
        zip(end_positions + 1 - automaton.lengths(states), end_positions + 1)
    ) == sorted(
        {
            (start, start + len(pattern))
            for pattern in patterns
            for start in range(len(text))
            if text[start : start + len(pattern)] == pattern
        }
    )


def test_five_megabyte_benchmark_uses_single_scan_without_join_or_shuffle(spark):
    items = [(item_id, generate_text(item_id, 55)) for item_id in range(12_500)]
    rows = [
        (
            n,
            f"{generate_text(-n - 20_000, 30)} {' '.join(items[97 * n][1].split()[n % 40:][:n % 20])}",
        )
        for n in range(120)
    ]
    assert sum(len(text) for _, text in items) > 5e6
    result_df = find_contamination(documents(spark, rows), benchmark(spark, items))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("MapInArrow") == 1 and "Join" not in plan and "Exchange" not in plan
    )
    assert_same_rows(
        result_df.drop("spans"), list(brute_force_contamination(rows, items, 10))
    )
