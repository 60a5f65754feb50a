"""Tests for language identification, using synthetic languages that each have their own alphabet."""

import math
import statistics
import zlib
from itertools import combinations

import numpy as np
import pytest

from sheetmart.llm.language_id import (
    identify_languages,
    fit_language_profiles,
    select_mixtures,
)
from sheetmart.llm.queries import document_languages
from tests.llm.corpus import (
    documents,
    create_df_with_conflicts,
    make_edge_case_rows,
    generate_text,
)
from tests.support import plain
from tests.support.compare import records, to_sorted_tuples

ALPHABETS_BY_LANGUAGE = {"aa": "abcdef", "bb": "defghi", "cc": "жзийкл"}


def create_labelled_df(spark, rows):
    return create_df_with_conflicts(spark, rows, "lang string, text string")


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (language, generate_text(seed, 2000, alphabet))
        for language, alphabet in ALPHABETS_BY_LANGUAGE.items()
        for seed in range(3)
    ]
    return fit_language_profiles(
        create_labelled_df(
            spark,
            [*rows, (None, "unlabelled"), ("no letters", "1 2 —"), ("no text", None)],
        )
    )


def test_accuracy_on_held_out_sample_documents(spark, data_dir):
    predictions = {
        row["doc_id"]: row for row in records(document_languages(spark, data_dir))
    }
    hits = []
    for document in plain.table(data_dir, "documents"):
        row = predictions.pop(document["doc_id"])
        assert row["held_out"] == (
            zlib.crc32(str(document["doc_id"]).encode()) % 3 == 1
        )
        assert (row["lang_pred"] != "und") == any(
            map(str.isalpha, document["text"] or "")
        ) and 0 <= row["score"] <= 1
        if row["held_out"] and document["lang"] and document["text"]:
            hits.append(row["lang_pred"] == document["lang"])
    assert not predictions and len(hits) > 200 and statistics.mean(hits) > 0.98


def test_detects_languages_and_proportions_in_mixed_text(spark, profiles):
    mixtures = [
        {"bb": 1.0},
        {"cc": 0.7, "aa": 0.3},
        {"aa": 0.5, "bb": 0.4, "cc": 0.1},
        {"aa": 0.97, "bb": 0.03},
    ]
    segments_per_text = (
        [
            generate_text(9, int(800 * proportion), ALPHABETS_BY_LANGUAGE[language])
            for language, proportion in mixture.items()
        ]
        for mixture in mixtures
    )
    texts = [" ".join(segments).upper() for segments in segments_per_text]
    assert profiles.languages == tuple(ALPHABETS_BY_LANGUAGE)
    for mixture, row in zip(
        mixtures,
        records(identify_languages(documents(spark, enumerate(texts)), profiles)),
        strict=True,
    ):
        assert {
            entry["language"]: entry["proportion"] for entry in row["languages"]
        } == pytest.approx(mixture, abs=0.02)
        assert [entry["language"] for entry in row["languages"]] == list(mixture)
        assert row["score"] == pytest.approx(mixture[row["lang_pred"]], abs=0.02)


def test_unknown_language_text_lowers_score_proportionally(spark, profiles):
    unknown_texts = [
        generate_text(1, 300, alphabet)
        for alphabet in ("αβγδεζ", "가나다라마바", "uvwxyz")
    ]
    texts = [
        f"{unknown_texts[0]} {generate_text(9, 100, ALPHABETS_BY_LANGUAGE['bb'])}",
        *unknown_texts,
        "ωμέγα",
    ]
    mixed_row, *unknown_rows = records(
        identify_languages(documents(spark, enumerate(texts)), profiles)
    )
    assert [entry["language"] for entry in mixed_row["languages"]] == ["und", "bb"]
    assert (mixed_row["lang_pred"], mixed_row["score"]) == (
        "bb",
        pytest.approx(0.25, abs=0.02),
    )
    for row in unknown_rows:
        assert row["languages"] == [{"language": "und", "proportion": 1}]
        assert row["lang_pred"] in ALPHABETS_BY_LANGUAGE and row["score"] <= 0.25


def test_likelihood_gain_must_exceed_penalty_and_ties_select_first_language():
    log_likelihoods = np.array([*[[0, -20]] * 9, [-10, 0], [-3, -3]], np.float32)
    mixtures, _ = select_mixtures(log_likelihoods, np.array([10, 1]), penalty=2)
    assert mixtures == pytest.approx(np.array([[0.9, 0.1], [1, 0]]), abs=1e-3)
    mixtures, scores = select_mixtures(log_likelihoods, np.array([10, 1]), penalty=12)
    assert mixtures.tolist() == [[1, 0], [1, 0]] and scores == pytest.approx([1, 0.5])


def test_mixtures_match_exhaustive_search_over_language_subsets():
    def fit_mixture(spans, subset):
        weights = {language: 1 / len(subset) for language in subset}
        for _ in range(200):
            likelihoods = [
                sum(weights[language] * span[language] for language in subset)
                for span in spans
            ]
            weights = {
                k: statistics.fmean(
                    weights[k] * s[k] / total for s, total in zip(spans, likelihoods)
                )
                for k in subset
            }
        penalised_log_likelihood = sum(map(math.log, likelihoods)) - len(subset) * (
            6 + math.log(len(spans)) / 2
        )
        return penalised_log_likelihood, [
            weights.get(language, 0) for language in range(4)
        ]

    rng = np.random.default_rng(0)
    span_languages = [
        rng.choice(4, rng.integers(1, 30), p=rng.dirichlet([0.4] * 4))
        for _ in range(25)
    ]
    log_likelihoods = [
        rng.normal(size=(len(languages), 4)) + 9 * np.eye(4)[languages]
        for languages in span_languages
    ]
    subsets = [
        subset for size in range(1, 5) for subset in combinations(range(4), size)
    ]
    expected = np.array(
        [
            max(fit_mixture(np.exp(spans).tolist(), subset) for subset in subsets)[1]
            for spans in log_likelihoods
        ]
    )
    assert set(np.count_nonzero(expected, axis=1)) >= {1, 2, 3}
    mixtures, _ = select_mixtures(
        np.vstack(log_likelihoods), np.array(list(map(len, log_likelihoods))), penalty=6
    )
    assert mixtures == pytest.approx(expected, abs=0.005)


def test_mixture_converges_for_similar_languages():
    log_likelihoods = np.log([*[[0.6, 0.4]] * 56_000, *[[0.4, 0.6]] * 44_000])
    assert select_mixtures(
        log_likelihoods, np.array([len(log_likelihoods)]), penalty=2
    )[0][0] == pytest.approx([0.8, 0.2], abs=0.005)


def test_job_handles_300_languages(spark, tmp_path):
    alphabets = {
        f"l{i}": "".join(chr(0x4E00 + 3 * i + n) for n in range(3)) for i in range(300)
    }
    labelled_texts = [
        (language, generate_text(seed, 40, alphabet))
        for language, alphabet in alphabets.items()
        for seed in range(9)
    ]
    df = create_df_with_conflicts(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(labelled_texts)],
        "doc_id long, lang string, text string",
    )
    df.write.parquet(str(tmp_path / "documents.parquet"))
    predictions = to_sorted_tuples(
        document_languages(spark, str(tmp_path)), "doc_id", "held_out", "lang_pred"
    )
    trained_languages = {
        labelled_texts[doc_id][0] for doc_id, held_out, _ in predictions if not held_out
    }
    assert len(trained_languages) > 290
    assert all(
        language == labelled_texts[doc_id][0]
        for doc_id, _, language in predictions
        if labelled_texts[doc_id][0] in trained_languages
    )


def test_handles_edge_case_rows(spark, profiles):
    rows = [*make_edge_case_rows(), (1, "— … 😀 ½")]
    predictions = to_sorted_tuples(
        identify_languages(documents(spark, rows), profiles, keep=["text"]),
        "text",
        "lang_pred",
        "score",
    )
    assert len(predictions) == len(rows)
    for text, language, score in predictions:
        assert (
            (language in ALPHABETS_BY_LANGUAGE and 0 < score <= 1)
            if any(map(str.isalpha, text or ""))
            else language == "und"
        )


def test_handles_empty_inputs_and_rejects_too_many_languages(spark, profiles):
    empty_profiles = fit_language_profiles(create_labelled_df(spark, []))
    assert to_sorted_tuples(
        identify_languages(documents(spark, [(1, "words")]), empty_profiles)
    ) == [(1, "und", 0, [])]
    assert to_sorted_tuples(
        identify_languages(documents(spark, [(1, None)]), profiles)
    ) == [(1, "und", 0, [])]
    assert identify_languages(documents(spark, []), profiles).isEmpty()
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_profiles(
            create_labelled_df(spark, [("aa", "a"), ("bb", "b")]), max_languages=1
        )
