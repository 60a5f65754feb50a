"""Column expressions for cleaning and matching labels."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    lower,
    regexp_replace,
    replace,
    rlike,
    trim,
)

# Every code point with Unicode's White_Space property. Spark's built-in trim only removes the ASCII space.
WHITESPACE_CHARS = "".join(
    map(
        chr,
        (
            *range(0x09, 0x0E),
            0x20,
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace, including line breaks and non-breaking spaces."""
    return btrim(text, lit(WHITESPACE_CHARS))


def squeeze(text: Column | str) -> Column:
    """Trim the text and collapse each run of whitespace to a single space."""
    return trim(regexp_replace(text, r"(?U)\s+", " "))


def strip_ordinal(label: Column | str) -> Column:
    """Remove one leading ordinal: ``2. X`` becomes ``X`` and ``2.1. X`` becomes ``1. X``."""
    return regexp_replace(label, r"(?U)^[0-9]+\.\s*", "")


def normalize_label(text: Column | str) -> Column:
    """Normalize a row label for comparison: collapse whitespace, remove the leading ordinal, and lowercase."""
    return lower(strip_ordinal(squeeze(text)))


def strip_footnotes(text: Column | str) -> Column:
    """Trim the text and remove asterisks. Trimming happens first, so ``01.24 *`` keeps its space."""
    return replace(strip(text), lit("*"))


def has_keyword(text: Column | str, keyword: str) -> Column:
    """Check whether the text contains the keyword as a case-insensitive substring."""
    return rlike(text, lit(f"(?iu){re.escape(keyword)}"))


def has_phrase(
    text: Column, phrase: str, excluded_phrases: Sequence[str] = ()
) -> Column:
    """Check whether the text contains the phrase and none of the excluded phrases. Case and spacing must match."""
    condition = text.contains(phrase)
    for excluded in excluded_phrases:
        condition &= ~text.contains(excluded)
    return condition
