import math
import random
import subprocess
import sys
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

import sheetmart
from sheetmart.llm.language_model import (
    load_branch,
    score_documents,
    train_language_model,
)
from sheetmart.llm.maxent import NO_SLOT, MaxentModel, build_class_tree
from sheetmart.llm.model_parts import TokenizedBatch
from sheetmart.llm.queries import language_model_scores
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, split_words
from tests.support import plain
from tests.support.compare import assert_same_rows, records


def compute_unigram_scores(training_texts, rows_to_score):
    counts = Counter(
        token for text in training_texts for token in (*split_words(text), " ")
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    return counts.total(), [
        {
            "doc_id": doc_id,
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "base_score": math.fsum(
                math.log10((counts[token] + 0.5) / total) for token in tokens
            ),
        }
        for doc_id, text in rows_to_score
        for tokens in [[*split_words(text), " "]]
    ]


def load_branches(model):
    [batch] = model.branches.toArrow().combine_chunks().to_batches()
    shards = (
        batch.filter(pc.equal(batch["shard"], shard))
        for shard in range(model.trunk.n_shards)
    )
    return [load_branch(rows, model.trunk.width) for rows in shards]


def reference_probability(maxent, slot, context):
    """Return the product of the softmax probabilities along the path from ``slot`` to the root."""
    probability = 1
    while slot != NO_SLOT:
        node, outcome = divmod(slot, maxent.shares.shape[1])
        rows = maxent.hashed_rows(context[:, None], np.array([node]))[:, 0]
        odds = list(
            map(
                math.prod,
                zip(maxent.shares[node].tolist(), *maxent.factors[rows].tolist()),
            )
        )
        probability = probability * odds[outcome] / sum(odds)
        slot = maxent.parents[node]
    return probability


def reference_score(trunk, branches, text):
    batch = TokenizedBatch(pa.array([text]), trunk)
    score = 0
    for position, (slot, context) in enumerate(zip(batch.slots, batch.contexts.T)):
        score += math.log10(reference_probability(trunk.maxent, slot, context))
        if position in batch.rare:
            branch = branches[batch.shards([position])[0]]
            [leaf], contexts = branch.choices(
                batch.tokens[[position]], batch.branch_contexts([position])
            )
            leaf_probability = reference_probability(
                branch.maxent, leaf, contexts[:, 0]
            )
            score += math.log10(leaf_probability * branch.mass / trunk.masses[slot])
    return score


def compute_held_out_gain(df, **options):
    model = train_language_model(df.filter("doc_id % 5 > 0"), **options)
    scored_df = score_documents(df.filter("doc_id % 5 = 0"), model)
    return scored_df.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0]


def test_counts_are_exact_and_model_beats_unigram_baseline_on_held_out_documents(
    spark, data_dir
):
    rows = [(row["doc_id"], row["text"]) for row in plain.table(data_dir, "documents")]
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    n_tokens, expected = compute_unigram_scores(
        [text for doc_id, text in rows if doc_id not in held_out_ids], rows
    )
    result = language_model_scores(spark, data_dir).toArrow()
    assert_same_rows(
        result.drop_columns(["score", "perplexity"]),
        [
            {**row, "held_out": row["doc_id"] in held_out_ids, "train_tokens": n_tokens}
            for row in expected
        ],
    )
    assert (
        np.mean(
            [
                row["base_score"] < row["score"] < 0
                for row in records(result)
                if row["held_out"]
            ]
        )
        > 0.9
    )


def test_rare_token_counts_are_exact_and_edge_case_rows_are_scored(
    spark, like_a_cluster
):
    training_rows = [*make_edge_case_rows(), (1, generate_text(1, 300, "abc"))]
    rows_to_score = [*training_rows, (2, generate_text(2, 300, "abcd"))]
    model = train_language_model(
        documents(spark, training_rows),
        width=4,
        hash_bits=6,
        steps=1,
        words_per_shard=9000,
    )
    assert len(model.trunk.common) == 12 and model.trunk.shards_per_shape > 1
    result = score_documents(
        documents(spark, rows_to_score), model, uses_per_task=5000
    ).toArrow()
    _, expected = compute_unigram_scores(
        [text for _, text in training_rows], rows_to_score
    )
    assert_same_rows(result.drop_columns(["score", "perplexity"]), expected)
    assert all(-math.inf < score < 0 for score in result["score"].to_pylist())


def test_learns_word_order_and_skip_grams(spark):
    rng = random.Random(0)

    def generate_sentences(matching: bool) -> str:
        pairs = (
            (n, n if matching else rng.randrange(8))
            for n in rng.choices(range(8), k=200)
        )
        return " ".join(
            f"open{first} filler{rng.randrange(30)} close{last}"
            for first, last in pairs
        )

    model = train_language_model(
        documents(
            spark, enumerate(generate_sentences(True) for _ in range(300))
        ).repartition(3)
    )
    matched_text = generate_sentences(True)
    test_texts = [
        matched_text,
        generate_sentences(False),
        " ".join(rng.sample(matched_text.split(), 600)),
    ]
    matched, mismatched, shuffled = records(
        score_documents(documents(spark, enumerate(test_texts)), model).sort("doc_id")
    )
    assert matched["score"] > mismatched["score"] + 100 > shuffled["score"] + 200
    assert matched["base_score"] == pytest.approx(shuffled["base_score"])
    assert (
        (8 * 30) ** (1 / 3) * 0.95 < matched["perplexity"] < (8 * 30) ** (1 / 3) * 1.25
    )


def test_distinguishes_similar_rare_words_as_context_and_outcome(spark):
    # Synthetic vocabulary: 1,000 more frequent words, plus two pairs that differ only in their middle characters.
    common_text = " ".join(f"common{i}" for i in range(1000))
    pairs = ["aa1zz bb1yy", "aa2zz bb2yy"]
    # Identical texts are assigned to the same training step, so append an index to spread both pairs over all steps.
    training_texts = [
        f"{text} {i}" for i, text in enumerate([*[common_text] * 300, *pairs * 200])
    ]
    model = train_language_model(
        documents(spark, enumerate(training_texts)).coalesce(1)
    )
    test_texts = [*pairs, "aa1zz bb2yy", "aa2zz bb1yy"]
    scored = records(
        score_documents(documents(spark, enumerate(test_texts)), model).sort("doc_id")
    )
    assert len({row["base_score"] for row in scored}) == 1
    assert (
        min(row["score"] for row in scored[:2])
        > max(row["score"] for row in scored[2:]) + 0.3
    )


def test_sharded_scores_match_reference_implementation(spark, like_a_cluster):
    texts = [generate_text(seed, 200, "ab") for seed in range(24)]
    options = {
        "width": 4,
        "hash_bits": 7,
        "tokens_per_learner": 500,
        "words_per_shard": 90,
        "uses_per_task": 100,
    }
    model = train_language_model(
        documents(spark, enumerate(texts[:20])).repartition(8), **options
    )
    trunk = model.trunk
    branches = load_branches(model)
    assert trunk.weights.any() and all(
        (branch.maxent.factors != 1).any() for branch in branches
    )
    df = (
        documents(spark, enumerate(texts))
        .selectExpr("string(doc_id) AS doc_id", "text")
        .repartition(5)
    )
    scores = {
        row["doc_id"]: row["score"]
        for row in records(score_documents(df, model, uses_per_task=100))
    }
    expected = {
        str(doc_id): reference_score(trunk, branches, text)
        for doc_id, text in enumerate(texts)
    }
    assert scores == pytest.approx(expected, rel=1e-6)


def test_every_word_is_an_outcome_and_only_branch_weights_grow_with_vocabulary(spark):
    text = generate_text(1, 20_000)
    small_model, large_model = (
        train_language_model(documents(spark, [(1, training_text)]), width=4)
        for training_text in (text[:500], text)
    )
    sizes = [
        sum(branch.maxent.factors.size for branch in load_branches(model))
        for model in (small_model, large_model)
    ]
    assert sizes[1] - sizes[0] > large_model.n_distinct
    assert (
        large_model.trunk.weights.size == small_model.trunk.weights.size
        and len(large_model.trunk.common) == 12
    )

    batch = TokenizedBatch(pa.array([text]), large_model.trunk)
    n_outcomes = len(large_model.trunk.common)
    for shard, branch in enumerate(load_branches(large_model)):
        tokens = np.unique(batch.tokens[batch.rare[batch.shards(batch.rare) == shard]])
        slots, contexts = branch.choices(
            np.append(tokens, 12345), np.full((len(tokens) + 1, 2), 7)
        )
        assert branch.counts(tokens).all()
        assert np.exp(
            branch.maxent.log_probabilities(slots, contexts)
        ).sum() == pytest.approx(1, abs=1e-5)
        n_outcomes += len(set(slots[:-1]))
    assert n_outcomes == len(set(split_words(text))) + 1


def test_probabilities_sum_to_one_in_any_context():
    rng = np.random.default_rng(0)
    model = MaxentModel(
        *build_class_tree(rng.uniform(0.5, 9, 16), 4), weights=np.zeros((96, 4))
    )
    contexts = rng.integers(9, size=(3, 9000), dtype=np.uint32)
    model.learn(rng.integers(3, size=9000), contexts, np.zeros(96), rate=1.0)
    for context in contexts.T[:5]:
        log_probs = model.log_probabilities(
            np.arange(16), np.tile(context[:, None], 16)
        )
        assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_contexts_do_not_cross_document_boundaries(spark):
    trunk = train_language_model(
        documents(spark, [(1, "a b c")]), width=4, steps=1
    ).trunk
    texts = ["a b c d e", "", "a", "b a c x y"]
    per_document_contexts = np.hstack(
        [TokenizedBatch(pa.array([text]), trunk).contexts for text in texts]
    )
    assert np.array_equal(
        TokenizedBatch(pa.array(texts), trunk).contexts, per_document_contexts
    )


def test_sampled_gradient_is_unbiased():
    expected = np.array([0.5, 0.3, 0.15, 0.05])
    observed = np.array([0.2, 0.2, 0.2, 0.4])
    updates = []
    for n_tokens in range(500, 1000, 5):
        model = MaxentModel(
            expected[None], np.array([NO_SLOT]), weights=np.zeros((1, 4))
        )
        slots = np.repeat(np.arange(4), np.rint(observed * n_tokens).astype(int))
        model.learn(
            slots, np.zeros((1, n_tokens), np.uint32), np.zeros(1), rate=math.inf
        )
        updates.append(np.log(model.factors[0]))
    assert np.mean(updates, axis=0) == pytest.approx(observed - expected, abs=0.003)


def test_model_quality_is_similar_with_4_and_64_partitions(spark, data_root):
    df = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet"))
    gain_4, gain_64 = (
        compute_held_out_gain(df.repartition(n_partitions, "doc_id"))
        for n_partitions in (4, 64)
    )
    assert gain_4 > 0.1 and gain_64 == pytest.approx(gain_4, rel=0.1)


def test_runs_without_package_installed_on_executors(tmp_path):
    script = f"""
import sys
sys.path.append({str(Path(sheetmart.__file__).parents[1])!r})
from sheetmart.llm.language_model import score_documents, train_language_model
from sheetmart.session import local_session
rows = local_session(2).sql("SELECT 1 AS doc_id, 'a b c d e f' AS text")
print(score_documents(rows, train_language_model(rows, width=2)).first().n_known)
"""
    result = subprocess.run(
        [sys.executable, "-c", script],
        cwd=tmp_path,
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.stdout.split()[-1:] == ["7"], result.stderr


def test_empty_training_set_gives_uniform_distribution(spark):
    model = train_language_model(documents(spark, []), width=4, steps=1)
    (scored,) = records(score_documents(documents(spark, [(1, "two words")]), model))
    assert (
        scored["n_known"],
        scored["base_score"],
        scored["perplexity"],
    ) == pytest.approx((0, 0, 16))
    assert score_documents(documents(spark, []), model).isEmpty()
