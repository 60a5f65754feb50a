"""DuckDB reference queries for the streaming jobs' tables after all input is processed. Tests compare against these."""

from sheetmart.functions import sql
from sheetmart.plans.staging.sql import USABLE_RECORDS

LATEST_PUBLISHED = f"""WITH {USABLE_RECORDS}
SELECT publisher_id, mart, period, type, record_id, source_id, type_description, amount, {sql.nan_to_null("rate")} AS rate,
       published_at
FROM usable
QUALIFY row_number() OVER (
    PARTITION BY publisher_id, mart, period, type
    ORDER BY published_at DESC NULLS LAST, source_id, col_idx, record_id) = 1"""

COMPLETE_YEARS = f"""WITH {USABLE_RECORDS},
months AS (
    SELECT publisher_id, mart, type, year_end, month_end, arg_min(amount, place) AS amount, min(received_at) AS arrived
    FROM by_month GROUP BY ALL)
SELECT publisher_id, mart, type, year_end AS period, sum(amount) AS amount, max(arrived) AS completed_at
FROM months GROUP BY ALL HAVING count(*) = 12"""

REVISION_FEED = f"""WITH {USABLE_RECORDS},
steps AS (
    SELECT *, lag(amount) OVER w AS old_amount, lag(rate) OVER w AS old_rate
    FROM (SELECT * REPLACE ({sql.finite_or_null("rate")} AS rate) FROM usable)
    WINDOW w AS (PARTITION BY publisher_id, mart, period, type ORDER BY received_at, record_id))
SELECT record_id, publisher_id, mart, period, type, received_at,
       CASE WHEN old_amount IS NULL THEN 'new' ELSE 'changed' END AS change_kind, amount, rate, old_amount, old_rate
FROM steps WHERE {sql.differs("amount", "old_amount")} OR {sql.differs("rate", "old_rate")}"""

FETCH_HEALTH = """
SELECT publisher_id, date_trunc('hour', fetched_at) AS window_start, count(*) AS requests,
       count(*) FILTER (status < 400) AS succeeded, count(*) FILTER (status >= 400) AS http_errors,
       count(*) FILTER (status IS NULL) AS no_answer,
       coalesce(sum(octet_length(content)) FILTER (status < 400), 0)::bigint AS bytes_received
FROM payloads GROUP BY ALL"""
