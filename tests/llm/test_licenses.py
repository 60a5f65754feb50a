"""Licence scans. The documents and the copyright holder in them are made up for the tests."""

import random
from importlib.resources import files

import pytest

from sheetmart.llm.license_texts import TEMPLATES, LicenseTemplate
from sheetmart.llm.licenses import scan_licenses
from sheetmart.llm.queries import document_licenses
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import plain
from tests.support.compare import records, to_sorted_tuples

LICENSE_TEXTS = {template.license: template.text for template in reversed(TEMPLATES)}


def run_license_scan(spark, texts, **options):
    return records(
        scan_licenses(documents(spark, enumerate(texts)), **options).sort("doc_id")
    )


def test_detects_every_template_at_correct_character_offsets(spark):
    texts = [
        f"Übung 😀 {generate_text(1, 40)}\n# {template.text.upper()}\n{generate_text(2, 9)}"
        for template in TEMPLATES
    ]
    for template, text, row in zip(
        TEMPLATES, texts, run_license_scan(spark, texts), strict=True
    ):
        (match,) = row["matches"]
        assert (row["license"], row["category"], row["score"]) == (
            template.license,
            template.category,
            1,
        )
        assert text[match["start"] : match["end"]].startswith(
            template.text.upper()[:15]
        )


def test_matches_edited_licenses_but_not_unknown_or_truncated_ones(spark):
    edited_text = (
        LICENSE_TEXTS["BSD-3-Clause"]
        .replace("the copyright holder", "Nobody Example Ltd")
        .replace('"', "”")
    )
    texts = [
        f"Copyright Nobody Example Ltd. All rights reserved.\n{edited_text}\n{generate_text(1, 50)} Licensed under CC BY-NC 4.0",
        "Released under the Imaginary License.",
        LICENSE_TEXTS["MIT"][:400],
    ]
    multi_license, unknown, truncated = run_license_scan(spark, texts)
    assert [match["license"] for match in multi_license["matches"]] == [
        "BSD-3-Clause",
        "CC-BY-NC-4.0",
        "All-Rights-Reserved",
    ]
    assert 0.9 < multi_license["score"] < 1
    assert unknown["matches"] == truncated["matches"] == []


def test_detects_long_licenses_in_full_without_appendix_and_with_missing_words(spark):
    rng, expected, texts = random.Random(0), [], []
    for file in files("sheetmart.llm").joinpath("license_terms").iterdir():
        full_text = file.read_text()
        terms = full_text.split("END OF TERMS")[0]
        partial_terms = " ".join(
            word for word in terms.split()[20:] if rng.random() > 0.02
        )
        texts += [
            full_text,
            terms,
            f"{generate_text(1, 500)}\n// {partial_terms}\n{generate_text(2, 500)}",
        ]
        expected += [file.name.removesuffix(".txt")] * 3
    assert {
        "Apache-2.0",
        "CC0-1.0",
        "GPL-1.0",
        "GPL-3.0",
        "LGPL-2.0",
        "LGPL-3.0",
    } < set(expected)
    assert [row["license"] for row in run_license_scan(spark, texts)] == expected


def test_distinguishes_notices_that_differ_by_one_word(spark):
    cc_notice = "This work is licensed under a Creative Commons Attribution-NonCommercial{} 4.0 International License."
    gnu_notice = """This library is free software; you can redistribute it and/or modify it under the terms of the GNU {}
        Public License as published by the Free Software Foundation; either version {}, or (at your option) any later
        version."""
    notices = {
        "CC-BY-NC-4.0": cc_notice.format(""),
        "CC-BY-NC-SA-4.0": cc_notice.format("-ShareAlike"),
        "CC-BY-NC-ND-4.0": cc_notice.format("-NoDerivatives"),
        "GPL-1.0": gnu_notice.format("General", "1"),
        "GPL-2.0": gnu_notice.format("General", "2 of the License"),
        "LGPL-2.0": gnu_notice.format("Library General", "2 of the License"),
        "LGPL-2.1": gnu_notice.format("Lesser General", "2.1 of the License"),
    }
    assert [
        row["license"] for row in run_license_scan(spark, notices.values())
    ] == list(notices)
    assert [
        row["license"]
        for row in run_license_scan(
            spark, (gnu_notice.format("General", version) for version in "23")
        )
    ] == ["GPL-2.0", "GPL-3.0"]


def test_detects_every_repeated_notice_in_large_document(spark):
    notice = f"Copyright (c) Nobody Example Ltd\n{LICENSE_TEXTS['MIT']}\n"
    [row] = run_license_scan(spark, [notice * 1000])
    assert [(match["license"], match["score"]) for match in row["matches"]] == [
        ("MIT", 1)
    ] * 1000


def test_size_bounds_do_not_prune_brute_force_matches(spark):
    rng, threshold = random.Random(0), 0.7
    pattern = [f"w{i}" for i in range(12)]

    def perturb_pattern():
        return [
            token
            for word in pattern
            for token in rng.choice(
                [[word]] * 9 + [[], [word, f"x{word}"], [f"y{word}"]]
            )
        ]

    def max_dice_coefficient(words):
        pattern_bigrams = set(zip(pattern, pattern[1:]))
        spans = (
            words[start:end] for end in range(len(words) + 1) for start in range(end)
        )
        span_bigrams = (set(zip(span, span[1:])) for span in spans)
        return max(
            2 * len(bigrams & pattern_bigrams) / (len(bigrams) + len(pattern_bigrams))
            for bigrams in span_bigrams
        )

    texts = [["before", *perturb_pattern(), "after"] for _ in range(200)]
    actual = run_license_scan(
        spark,
        map(" ".join, texts),
        templates=[LicenseTemplate("W", "any", " ".join(pattern))],
        threshold=threshold,
    )
    expected = [
        score if score >= threshold else None
        for score in map(max_dice_coefficient, texts)
    ]
    assert 40 < expected.count(None) < 160
    assert [row["score"] for row in actual] == pytest.approx(expected)


def test_handles_edge_case_rows_ties_and_empty_input(spark):
    assert to_sorted_tuples(
        scan_licenses(documents(spark, make_edge_case_rows())), "license", "matches"
    ) == [(None, [])] * len(make_edge_case_rows())
    tied_templates = [
        LicenseTemplate(name, "any", "same words here") for name in ("first", "second")
    ]
    result_df = scan_licenses(
        documents(spark, [(1, "same words here")]),
        tied_templates,
        keep=["a.b", "score"],
    )
    assert result_df.columns == ["a.b", "license", "category", "score", "matches"]
    assert to_sorted_tuples(result_df, "a.b", "license") == [("extra", "first")]
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_detects_declared_license_in_sample_documents(spark, data_dir):
    licenses_by_phrase = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "General Public License": "GPL-3.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "All rights reserved": "All-Rights-Reserved",
    }
    actual = dict(
        to_sorted_tuples(document_licenses(spark, data_dir), "doc_id", "license")
    )
    for row in plain.table(data_dir, "documents"):
        assert actual.pop(row["doc_id"]) in (
            {
                licenses_by_phrase[phrase]
                for phrase in licenses_by_phrase
                if phrase in (row["text"] or "")
            }
            or {None}
        )
    assert not actual
