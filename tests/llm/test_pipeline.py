"""Tests for the corpus pipeline, using synthetic documents and a synthetic benchmark."""

import numpy as np
import pytest

import corpus_pipeline
from sheetmart.sinks.stored import stash
from sheetmart.sources.tables import table_path
from tests.llm.corpus import create_df_with_conflicts, ids_of, generate_text
from tests.support.compare import to_sorted_tuples

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = generate_text(0, 12)
TEXTS = {
    1: generate_text(1, 300),
    2: generate_text(1, 300).upper(),
    3: generate_text(1, 290),
    4: f"{generate_text(4, 50)} {QUESTION}",
    5: generate_text(5, 60, "qrstuvw"),
    6: None,
    7: "",
    8: "1 2 3",
    9: generate_text(9, 20_000),
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (doc_id, text, "bb" if doc_id == 5 else "aa", "web", 1)
        for doc_id, text in TEXTS.items()
    ]
    rows += [
        rows[4],
        (10, generate_text(10, 40), None, None, None),
        (None, generate_text(11, 40), "aa", "web", 1),
    ]
    return create_df_with_conflicts(spark, rows, SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, docs, tmp_path_factory):
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(table_path(corpus_dir, "documents"))
    create_df_with_conflicts(
        spark, [(1, QUESTION)], "item_id long, text string"
    ).write.parquet(table_path(corpus_dir, "benchmark"))
    return corpus_dir


def test_each_filter_drops_expected_rows_and_leaves_others_unchanged(
    spark, docs, folder
):
    input_rows = set(to_sorted_tuples(docs, *corpus_pipeline.DOCUMENT_COLUMNS))
    ids_per_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stash(stage(spark, docs, folder))
        assert (
            docs.columns == corpus_pipeline.DOCUMENT_COLUMNS
            and set(to_sorted_tuples(docs)) <= input_rows
        )
        ids_per_stage.append([doc_id for doc_id, in to_sorted_tuples(docs, "doc_id")])
    assert ids_per_stage == [
        [1, 2, 3, 4, 5, 5, 9, 10, None],
        [1, 4, 5, 9, 10, None],
        [1, 5, 9, 10, None],
    ]


def test_run_packs_documents_that_pass_all_filters(spark, folder):
    packed_df = corpus_pipeline.run(spark, folder)
    assert to_sorted_tuples(packed_df.filter("piece = 0"), "doc_id") == [
        (1,),
        (5,),
        (9,),
        (10,),
        (None,),
    ]
    assert packed_df.filter("sequence_id IS NULL OR offset + length > 4096").isEmpty()


def test_packed_sequences_preserve_all_tokens(spark, docs, folder):
    packed_df = corpus_pipeline.pack_documents(
        spark, docs.filter("doc_id IN (1, 6, 9)"), folder
    )
    chunks = packed_df.select(
        "doc_id", "piece", "sequence_id", "offset", "length", "ids"
    ).collect()
    sequences, token_ids_by_doc = {}, {}
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        sequences.setdefault(chunk.sequence_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )
    for doc_id, _, sequence_id, offset, length, _ in sorted(chunks):
        token_ids_by_doc.setdefault(doc_id, []).extend(
            sequences[sequence_id][offset : offset + length]
        )
    assert token_ids_by_doc == {
        doc_id: [*ids_of("word_bpe_49k.json", TEXTS[doc_id]), 1] for doc_id in (1, 6, 9)
    }


def test_language_filter_drops_mostly_unknown_text_and_keeps_known_mixtures(
    spark, folder
):
    alphabets = ["abcdef", "ghijkl", "mnopqr"]
    unknown_alphabet = "αβγδεζ"
    mixtures = {
        1: alphabets,
        2: [*alphabets[:2], unknown_alphabet],
        3: [alphabets[0], unknown_alphabet, unknown_alphabet],
        4: [unknown_alphabet],
    }
    rows = [
        (0, generate_text(0, 2000, alphabet), alphabet, "web", 1)
        for alphabet in alphabets
    ]
    rows += [
        (
            doc_id,
            " ".join(generate_text(doc_id, 80, alphabet) for alphabet in mixture),
            None,
            "web",
            1,
        )
        for doc_id, mixture in mixtures.items()
    ]
    identified_df = corpus_pipeline.keep_identified(
        spark, create_df_with_conflicts(spark, rows, SCHEMA), folder
    )
    assert to_sorted_tuples(identified_df.filter("lang IS NULL"), "doc_id") == [
        (1,),
        (2,),
    ]
    selected_languages_df = corpus_pipeline.keep_identified(
        spark,
        create_df_with_conflicts(spark, rows, SCHEMA),
        folder,
        languages=alphabets[1:],
    )
    assert to_sorted_tuples(selected_languages_df, "doc_id", "lang") == [
        (0, "ghijkl"),
        (0, "mnopqr"),
        (1, None),
    ]


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.keep_originals, corpus_pipeline.keep_uncontaminated]
)
def test_deduplication_and_decontamination_keep_null_and_empty_texts(
    spark, docs, folder, stage
):
    assert to_sorted_tuples(
        stage(spark, docs.filter("doc_id IN (6, 7, 8)"), folder), "doc_id"
    ) == [(6,), (7,), (8,)]


def test_language_filter_without_labels_drops_only_non_alphabetic_texts(spark, folder):
    docs = create_df_with_conflicts(
        spark, [(1, "words", None, None, None), (2, "123", None, None, None)], SCHEMA
    )
    assert to_sorted_tuples(
        corpus_pipeline.keep_identified(spark, docs, folder), "doc_id"
    ) == [(1,)]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_returns_empty_output(spark, folder, name, stage):
    assert stage(
        spark, create_df_with_conflicts(spark, [], SCHEMA), folder
    ).isEmpty(), name
