"""Retry policy for failed requests, with per-site exponential backoff."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    regexp_extract,
    try_to_timestamp,
    unix_seconds,
    when,
)

from sheetmart.operators.skew import with_group_totals

# Retryable HTTP statuses: timeouts, rate limiting, and server errors or overload.
TRANSIENT_STATUSES = (408, 425, 429, 500, 502, 503, 504)

# Matches an HTTP date such as "Sun, 06 Nov 1994 08:49:37 GMT". The format parses the part after the weekday.
_HTTP_DATE_PATTERN = r"^\w{3}, (\d\d \w{3} \d{4} \d\d:\d\d:\d\d GMT)$"
_HTTP_DATE_FORMAT = "dd MMM yyyy HH:mm:ss z"


@dataclass(frozen=True)
class RetryPolicy:
    """Allow up to ``attempts`` requests per URL, in rounds, with a backoff shared by all URLs of a site.

    The backoff runs from the site's last failure. It starts at ``first_pause`` seconds, is scaled by one plus the
    site's failure rate, and doubles with each further round. A longer ``Retry-After`` header, given in seconds or
    as a date, takes precedence. The delay is always capped at ``longest_pause``.
    """

    attempts: int = 3
    first_pause: float = 0.5
    longest_pause: float = 60.0

    def __post_init__(self) -> None:
        if self.attempts < 1:
            raise ValueError("A url needs at least one attempt.")

    def next_requests(self, responses_df: DataFrame) -> DataFrame:
        """Return the ``url``, ``attempt``, ``pause`` and ``not_before`` of each retry, given stored responses."""
        flagged_df = responses_df.withColumns(
            {"failed": is_transient(), "site": coalesce("site_root", lit(""))}
        )
        site_stats_df = with_group_totals(
            flagged_df,
            ["site", "attempt"],
            "url",
            n_asked=(F.sum, lit(1)),
            n_failed=(F.sum, col("failed").cast("int")),
            last_failure=(F.max, when(col("failed"), col("fetched_at"))),
            demanded=(F.max, when(col("failed"), _retry_after_seconds())),
        )
        backoff = self.first_pause * expr(
            "power(2, attempt - 1) * (1 + n_failed / n_asked)"
        )
        return (
            site_stats_df.filter(col("failed") & (col("attempt") < self.attempts))
            .withColumn(
                "pause", least(greatest(backoff, "demanded"), lit(self.longest_pause))
            )
            .withColumn("not_before", expr("last_failure + pause * INTERVAL 1 SECOND"))
            .selectExpr("url", "attempt + 1 AS attempt", "pause", "not_before")
        )


NO_RETRIES = RetryPolicy(attempts=1)


def build_initial_requests(urls_df: DataFrame) -> DataFrame:
    return (
        urls_df.select("url")
        .distinct()
        .selectExpr("url", "1 AS attempt", "CAST(NULL AS timestamp_ntz) AS not_before")
    )


def is_transient() -> Column:
    """Return whether the request is retryable. False for malformed or unknown URLs, and never null."""
    is_network_error = expr(
        "status IS NULL AND response_id IS NOT NULL AND NOT startswith(nvl(error, ''), 'ValueError')"
    )
    return is_network_error | coalesce(
        col("status").isin(*TRANSIENT_STATUSES), lit(False)
    )


def _retry_after_seconds() -> Column:
    """Return the ``Retry-After`` delay in seconds, or null if missing or malformed. ``fetched_at`` is in UTC."""
    retry_at = try_to_timestamp(
        regexp_extract("retry_after", _HTTP_DATE_PATTERN, 1), lit(_HTTP_DATE_FORMAT)
    )
    fetched_at_seconds = expr(
        "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', fetched_at)"
    )
    return coalesce(
        col("retry_after").try_cast("bigint"),
        unix_seconds(retry_at) - fetched_at_seconds,
    )
