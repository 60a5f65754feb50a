"""Charset detection and decoding for downloaded pages."""

import re
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Single-byte charsets commonly used by Russian pages.
CYRILLIC_CHARSETS = ("windows-1251", "koi8-r")

_CHARSET_PATTERN = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)


def decode_page_text(content: Column | str, content_type: Column | str) -> Column:
    """Decode ``content`` using the Content-Type charset. Invalid bytes become U+FFFD, and null input returns null."""

    @arrow_udf("string")
    def decode_batch(contents: pa.Array, content_types: pa.Array) -> pa.Array:
        return pa.array(
            map(decode_page, contents.to_pylist(), content_types.to_pylist()),
            pa.string(),
        )

    return decode_batch(content, content_type)


def decode_page(content: bytes | None, content_type: str | None) -> str | None:
    """Decode a page, detecting the charset from its bytes if the header does not declare a usable one.

    ``meta`` tags are ignored because they are often stale after a page has been re-encoded.
    """
    if content is None:
        return None
    if charset_match := _CHARSET_PATTERN.search(content_type or ""):
        with suppress(LookupError, UnicodeError):
            return content.decode(charset_match[1], "replace")
    utf8_text = content.decode("utf-8", "replace")
    if 2 * utf8_text.count("\N{REPLACEMENT CHARACTER}") <= len(
        re.findall(r"[^\x00-\x7F]", utf8_text)
    ):
        return utf8_text
    # The two charsets have opposite uppercase and lowercase byte ranges, so pick the one yielding more lowercase.
    candidates = (content.decode(charset, "replace") for charset in CYRILLIC_CHARSETS)
    return max(candidates, key=lambda text: len(re.findall("[а-я]", text)))
