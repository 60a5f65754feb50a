import sys
from datetime import date

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from sheetmart.functions import numbers, periods, text, web


def apply(spark, function, values, data_type="string"):
    df = spark.createDataFrame(list(enumerate(values)), f"place int, value {data_type}")
    return [
        row[1] for row in sorted(df.select("place", function(col("value"))).collect())
    ]


def check(spark, function, cases, data_type="string"):
    assert dict(zip(cases, apply(spark, function, list(cases), data_type))) == cases


def test_whitespace_chars_match_unicode_definition():
    separators = "\x1c\x1d\x1e\x1f"
    assert set(text.WHITESPACE_CHARS) == {
        c
        for c in map(chr, range(sys.maxunicode))
        if c.isspace() and c not in separators
    }


def test_label_cleaning(spark):
    check(
        spark,
        text.strip,
        {
            f"{text.WHITESPACE_CHARS}a\xa0b{text.WHITESPACE_CHARS}": "a\xa0b",
            " \n": "",
            None: None,
        },
    )
    check(spark, text.squeeze, {f"\na{text.WHITESPACE_CHARS}b\xa0": "a b"})
    check(
        spark,
        text.strip_ordinal,
        {"2. X": "X", "12.X": "X", "2.1. X": "1. X", "X 2. Y": "X 2. Y"},
    )
    check(spark, text.strip_footnotes, {" 01.24** ": "01.24", "01.24 *": "01.24 "})
    check(spark, text.normalize_label, {" 3.\xa0ПРОЧИЕ\nОтрасли ": "прочие отрасли"})


FEBRUARY_END = date(2024, 2, 29)


@pytest.mark.parametrize(
    ("rule", "accepted"),
    [
        (periods.prefix_period, {"02.24", "\xa002.24\n", "02.24*", "02.24 г."}),
        (periods.strict_period, {"02.24", "\xa002.24\n", "2.24", "0002.24"}),
        (
            periods.noisy_period,
            {"02.24", "\xa002.24\n", "2.24", "0002.24", "02.24*", "на 02.24"},
        ),
    ],
)
def test_numeric_period_rules(spark, rule, accepted):
    labels = [
        "02.24",
        "\xa002.24\n",
        "2.24",
        "0002.24",
        "02.24*",
        "02.24 г.",
        "на 02.24",
    ]
    labels += ["02.2024", "13.24", "00.24", "٠٢.٢٤", "9" * 30 + ".24", "", None]
    check(
        spark,
        rule,
        {label: FEBRUARY_END if label in accepted else None for label in labels},
    )


def test_named_period(spark):
    accepted = [
        "за февраль 2024 года",
        "Выдано за\xa0ФЕВРАЛЬ\n2024",
        "за год и за Февраль 20245",
    ]
    rejected = [
        "За февраль 2024",
        "за февраля 2024",
        "за январь-февраль 2024",
        "за  февраль 2024",
        "за февраль 0000",
    ]
    rejected += ["за год 2024, за февраль 2024", None]
    check(
        spark,
        periods.named_period,
        {**dict.fromkeys(accepted, FEBRUARY_END), **dict.fromkeys(rejected)},
    )


def test_plain_number(spark):
    rejected = [
        "",
        "-",
        ".",
        "1,5",
        "1 000",
        "1_000",
        "inf",
        "NaN",
        "12d",
        "0x1p3",
        "1e999",
        "١٢",
        "1\n2",
        None,
    ]
    accepted = {"\xa0-1.5\n": -1.5, "+.5": 0.5, "5.": 5.0, "1E-2": 0.01}
    check(spark, numbers.plain_number, {**accepted, **dict.fromkeys(rejected)})


def test_local_number(spark):
    rejected = ["-", "1,234.5", "1\xa0234", "\xa0", None]
    accepted = {"1 234,5": 1234.5, "1,234": 1.234, "": 0.0, "  ": 0.0}
    check(spark, numbers.local_number, {**accepted, **dict.fromkeys(rejected)})
    check(
        spark,
        lambda value: numbers.local_number(value, " \xa0"),
        {"1\xa0234,5": 1234.5},
    )


def test_exact_and_scaled_rounding_differ_on_apparent_ties(spark):
    ties = [
        (base + step) / 1000
        for base in (0, 10**9, 10**15)
        for step in range(5, 9000, 10)
    ]
    ties += [-value for value in ties]
    assert apply(spark, numbers.round_exact, ties, "double") == [
        round(value, 2) for value in ties
    ]
    assert (
        apply(spark, numbers.round_scaled, ties, "double") == np.round(ties, 2).tolist()
    )
    check(
        spark,
        numbers.round_exact,
        {2.675: 2.67, 0.125: 0.12, 0.375: 0.38, None: None},
        "double",
    )
    check(spark, numbers.round_scaled, {2.675: 2.68}, "double")


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.floats(allow_nan=False, allow_infinity=False) | st.floats(-1e15, 1e15),
        min_size=50,
    )
)
def test_exact_rounding_matches_python_round_at_any_magnitude(spark, values):
    assert apply(spark, numbers.round_exact, values, "double") == [
        round(value, 2) for value in values
    ]


def test_urls_and_file_names(spark):
    root = lit("https://a.example")
    url = lit("https://a.example/file/7?v=2")
    hrefs = {
        "/x": "https://a.example/x",
        "x": "https://a.examplex",
        "http://b.example/x": "http://b.example/x",
    }
    check(spark, lambda href: web.absolute_url(root, href), hrefs)
    check(
        spark,
        lambda href: web.cache_file_name(href, date(2025, 7, 1)),
        {"/file/11": "11_20250701.xlsx"},
    )
    fallback_cases = dict.fromkeys(
        [None, 'filename=""', "filename=a.xlsx", 'FILENAME="a.xlsx"'], "file_7?v=2.xlsx"
    )
    filename_cases = {
        'attachment; filename="a.xlsx"; note="b"': "a.xlsx",
        'filename=""; filename="b.xlsx"': "b.xlsx",
    }
    check(
        spark,
        lambda header: web.disposition_file_name(header, url),
        {**filename_cases, **fallback_cases},
    )
