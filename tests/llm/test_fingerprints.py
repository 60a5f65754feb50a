import pytest
import xxhash
from pyspark.sql.functions import col, lit

from sheetmart.llm.fingerprints import (
    Sketcher,
    sketch_to_hex,
    compare_texts,
    compute_containment,
    fingerprint_documents,
    merge,
    merge_sketches,
)
from tests.llm.corpus import (
    documents,
    create_df_with_conflicts,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support.compare import records, to_sorted_tuples

SPARK_SEED = 42


def reference_sketch(text, sketcher=Sketcher()):
    word_hashes = [
        xxhash.xxh64_intdigest(word.lower().encode(), SPARK_SEED)
        for word in split_words(text)
    ]
    shingle_hashes = set()
    for start in range(
        max(len(word_hashes) - sketcher.shingle_words + 1, bool(word_hashes))
    ):
        shingle_hash = SPARK_SEED
        for word_hash in word_hashes[start : start + sketcher.shingle_words]:
            shingle_hash = xxhash.xxh64_intdigest(
                word_hash.to_bytes(8, "little"), shingle_hash
            )
        shingle_hashes.add(shingle_hash >> 1)
    return sorted(
        value for value in shingle_hashes if value < sketcher.fraction * 2**63
    )


def compare_text_pairs(spark, *pairs, sketcher=Sketcher()):
    df = create_df_with_conflicts(
        spark,
        [(doc_id, *pair) for doc_id, pair in enumerate(pairs)],
        "doc_id long, text string, b string",
    )
    return records(compare_texts(df, {"other": "b"}, sketcher).orderBy("doc_id"))


@pytest.mark.parametrize("sketcher", [Sketcher(), Sketcher(2, 1.0)])
def test_sketch_keeps_all_hashes_below_threshold_including_edge_cases(spark, sketcher):
    rows = [
        *make_edge_case_rows(),
        *((doc_id, generate_text(doc_id, doc_id * 7)) for doc_id in range(20)),
    ]
    result_df = fingerprint_documents(
        documents(spark, rows), sketcher, keep=["doc_id", "text"]
    )
    assert sorted(map(str, to_sorted_tuples(result_df, "doc_id"))) == sorted(
        str((doc_id,)) for doc_id, _ in rows
    )
    assert all(
        row["sketch"] == reference_sketch(row["text"], sketcher)
        for row in records(result_df)
    )


def test_containment_detects_passage_in_100x_larger_text(spark):
    passage = generate_text(1, 600)
    partial_passage = generate_text(1, 300) + " " + generate_text(4, 300)
    long_text = " ".join([generate_text(2, 30_000), passage, generate_text(3, 30_000)])
    full_match, half_match, no_match = compare_text_pairs(
        spark,
        (passage, long_text),
        (partial_passage, long_text),
        (generate_text(5, 600), long_text),
    )
    assert full_match["other_containment"] == 1 and full_match[
        "other_resemblance"
    ] == pytest.approx(0.01, abs=0.005)
    assert half_match["other_containment"] == pytest.approx(0.5, abs=0.15)
    assert no_match["other_containment"] == no_match["other_resemblance"] == 0


def test_metrics_are_exact_without_sampling(spark):
    [row] = compare_text_pairs(
        spark, ("a b c d", "B c d e f g"), sketcher=Sketcher(2, 1.0)
    )
    assert (row["other_resemblance"], row["other_containment"]) == (2 / 6, 2 / 3)


def test_empty_sketches_resemble_each_other_and_have_null_containment(spark):
    results = compare_text_pairs(
        spark, (None, " "), ("", generate_text(1, 500)), (generate_text(1, 500), None)
    )
    assert [
        (row["other_resemblance"], row["other_containment"]) for row in results
    ] == [(1, None), (0, None), (0, 0)]


def test_sketches_can_be_merged_downsampled_and_hex_encoded(spark):
    first_text = generate_text(1, 4000)
    second_text = generate_text(2, 4000)
    coarse_sketcher = Sketcher(fraction=1 / 64)
    sketches_df = compare_texts(
        create_df_with_conflicts(
            spark, [(1, first_text, second_text)], "doc_id long, text string, b string"
        ),
        {"b": "b"},
    )
    merged_col = merge(col("sketch"), col("b_sketch"))
    merged, downsampled, hex_encoded, estimated_count = sketches_df.select(
        merged_col,
        coarse_sketcher.thin(merged_col),
        sketch_to_hex(merged_col),
        Sketcher().estimated_shingles(merged_col),
    ).first()
    assert merged == sorted(
        reference_sketch(first_text) + reference_sketch(second_text)
    )
    assert downsampled == sorted(
        reference_sketch(first_text, coarse_sketcher)
        + reference_sketch(second_text, coarse_sketcher)
    )
    assert hex_encoded == "".join(f"{value:016X}" for value in merged)
    assert estimated_count == pytest.approx(8000, rel=0.1)


def test_containment_in_merged_collection(spark, like_a_cluster):
    collection_texts = [generate_text(seed, 300) for seed in range(5)]
    query_rows = [
        (1, collection_texts[0]),
        (1, collection_texts[0]),
        (2, f"{collection_texts[1]} {generate_text(9, 300)}"),
        (3, None),
        (None, generate_text(8, 300)),
    ]
    collection_df = merge_sketches(
        fingerprint_documents(documents(spark, enumerate(collection_texts * 2)))
    )
    collection_hashes = {
        value for text in collection_texts for value in reference_sketch(text)
    }
    fingerprints_df = fingerprint_documents(documents(spark, query_rows))
    expected_sketches = {
        doc_id: set(reference_sketch(text)) for doc_id, text in query_rows
    }
    assert {
        row.pop("doc_id"): tuple(row.values())
        for row in records(compute_containment(fingerprints_df, collection_df))
    } == {
        doc_id: (
            len(sketch),
            len(sketch & collection_hashes),
            len(sketch & collection_hashes) / len(sketch) if sketch else None,
        )
        for doc_id, sketch in expected_sketches.items()
    }
    assert set(
        to_sorted_tuples(
            compute_containment(fingerprints_df, collection_df.limit(0)), "n_shared"
        )
    ) == {(0,)}


def test_empty_input_column_name_conflicts_and_invalid_fraction(spark):
    assert fingerprint_documents(documents(spark, [])).collect() == []
    df = documents(spark, [(1, "text")]).withColumns(
        {"Sketch": lit(1), "b_containment": lit(1)}
    )
    result_df = compare_texts(df, {"b": "a.b"}, keep=["a.b", "Sketch", "b_containment"])
    assert (
        result_df.columns
        == ["a.b", "sketch", "b_sketch", "b_resemblance", "b_containment"]
        and result_df.count() == 1
    )
    with pytest.raises(ValueError):
        Sketcher(fraction=0)


def test_plan_splits_each_text_once_without_python_udf_or_shuffle(spark):
    df = spark.range(3).selectExpr(
        "id AS doc_id", "string(id) AS text", "string(-id) AS b"
    )
    plan = compare_texts(df, {"b": "b"})._jdf.queryExecution().executedPlan().toString()
    assert plan.count("split(") == 2
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
