"""Column expressions for the URLs, status codes and headers of HTTP responses."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    sha2,
    substring_index,
    when,
)

from sheetmart.functions.text import has_keyword

WORKBOOK_CONTENT_TYPE = (
    "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet"
)
PAGE_CONTENT_TYPE = "text/html"
WORKBOOK_SUFFIX = ".xlsx"


def succeeded() -> Column:
    """Check whether ``status`` is below 400. Return null if there was no response."""
    return col("status") < 400


def request_outcome() -> Column:
    """Classify a request as ``ok``, ``http_error``, ``no_answer``, or ``unknown_url`` (URL not found in the source)."""
    return (
        when(succeeded(), "ok")
        .when(col("status").isNotNull(), "http_error")
        .when(col("response_id").isNotNull(), "no_answer")
        .otherwise("unknown_url")
    )


def route() -> Column:
    """Classify a response by ``status`` and ``content_type`` as ``workbook``, ``page``, ``skip`` or ``failed``."""
    content_type_route = (
        when(has_keyword("content_type", WORKBOOK_CONTENT_TYPE), "workbook")
        .when(has_keyword("content_type", PAGE_CONTENT_TYPE), "page")
        .otherwise("skip")
    )
    return when(succeeded(), content_type_route).otherwise("failed")


def content_digest() -> Column:
    """Return the SHA-256 of ``content`` for a successful response, else null. Null content is hashed as empty."""
    return when(succeeded(), sha2(coalesce("content", lit(b"")), 256))


def absolute_url(site_root: Column, href: Column) -> Column:
    """Prefix a relative href with the site root. Absolute hrefs are returned unchanged."""
    return when(href.rlike("^https?://"), href).otherwise(concat(site_root, href))


def cache_file_name(href: Column, cache_date: date | None = None) -> Column:
    """Return ``<last segment>.xlsx``, or ``<last segment>_<yyyyMMdd>.xlsx`` for a cache entry valid for one day."""
    date_suffix = f"_{cache_date:%Y%m%d}" if cache_date else ""
    return concat(substring_index(href, "/", -1), lit(date_suffix + WORKBOOK_SUFFIX))


def disposition_file_name(content_disposition: Column, url: Column) -> Column:
    """Extract the first quoted, non-empty filename from the header, falling back to ``file_<last segment>.xlsx``."""
    file_name = regexp_extract(content_disposition, 'filename="([^"]+)"', 1)
    return when(file_name != "", file_name).otherwise(
        concat(lit("file_"), cache_file_name(url))
    )
