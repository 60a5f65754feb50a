"""DuckDB reference queries for the staging jobs. Tests compare each job's output against them."""

from sheetmart.functions import sql

_LOAD_TIME = "TIMESTAMP '2025-07-01 01:00:00'"
_FIGURE_KEY = "publisher_id, mart, period, type"
_VISIT_ORDER = "source_id, col_idx, record_id"

USABLE_RECORDS = f"""
usable AS (SELECT DISTINCT * FROM staged_records WHERE type IS NOT NULL AND period IS NOT NULL AND isfinite(amount)),
by_month AS (
    SELECT *, last_day(period) AS month_end, {sql.year_end("period")} AS year_end,
           row_number() OVER (PARTITION BY publisher_id, mart, type, last_day(period) ORDER BY {_VISIT_ORDER}) AS place
    FROM usable)"""

_WINNER_COLUMNS = f"{_FIGURE_KEY}, record_id, source_id, type_description, amount, {sql.nan_to_null('rate')} AS rate"

DEDUP_KEEP_FIRST = f"""WITH {USABLE_RECORDS}
SELECT {_WINNER_COLUMNS}, count(*) OVER (PARTITION BY {_FIGURE_KEY}) AS candidates FROM usable
QUALIFY row_number() OVER (PARTITION BY {_FIGURE_KEY} ORDER BY {_VISIT_ORDER}) = 1"""

DEDUP_KEEP_LAST = f"""WITH {USABLE_RECORDS}
SELECT {_WINNER_COLUMNS}, lag(amount) OVER visits AS displaced_amount FROM usable
WINDOW visits AS (PARTITION BY {_FIGURE_KEY} ORDER BY {_VISIT_ORDER})
QUALIFY lead(record_id) OVER visits IS NULL"""

STALE_WINNER_AUDIT = f"""WITH {USABLE_RECORDS},
loaded AS (FROM usable QUALIFY row_number() OVER (PARTITION BY {_FIGURE_KEY} ORDER BY {_VISIT_ORDER}) = 1),
newest AS (
    FROM usable WHERE published_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {_FIGURE_KEY} ORDER BY published_at DESC, {_VISIT_ORDER}) = 1)
SELECT {_FIGURE_KEY}, l.source_id AS loaded_source_id, l.amount AS loaded_amount, n.source_id AS newest_source_id,
       n.amount AS newest_amount, (n.published_at::date - l.published_at::date)::int AS days_newer
FROM loaded l JOIN newest n USING ({_FIGURE_KEY})
WHERE n.published_at > l.published_at AND {sql.differs("l.amount", "n.amount")}"""

OVERLAPPING_REPORT_GROUPS = f"""
WITH RECURSIVE claims AS (SELECT DISTINCT {_FIGURE_KEY}, source_id FROM staged_records),
overlap AS (SELECT DISTINCT a.source_id, b.source_id AS other FROM claims a JOIN claims b USING ({_FIGURE_KEY})),
reach(source_id, other) AS (
    SELECT source_id, source_id FROM claims
    UNION
    SELECT r.source_id, o.other FROM reach r JOIN overlap o ON o.source_id = r.other),
members AS (SELECT source_id, min(other) AS group_id FROM reach GROUP BY ALL)
SELECT DISTINCT source_id, publisher_id, mart, group_id, count(DISTINCT source_id) OVER whole AS group_size,
       min(period) OVER whole AS first_period, max(period) OVER whole AS last_period
FROM claims JOIN members USING (source_id) WINDOW whole AS (PARTITION BY group_id)"""

PERIOD_TOTALS = f"""WITH {USABLE_RECORDS},
winners AS (
    SELECT source_id, period, type, publisher_id, {sql.round_exact("amount")} AS amount, 1 AS components
    FROM usable WHERE mart = 'agri' AND type BETWEEN 2 AND 7
    QUALIFY row_number() OVER (PARTITION BY source_id, period, type ORDER BY col_idx DESC, record_id DESC) = 1)
SELECT * FROM winners
UNION ALL
SELECT source_id, period, 1, publisher_id, {sql.round_exact("sum(amount)")}, count(*)::int
FROM winners GROUP BY source_id, period, publisher_id"""

COMPLETE_YEAR_ROLLUP = f"""WITH {USABLE_RECORDS},
spans AS (SELECT *, count(DISTINCT month_end) OVER (PARTITION BY source_id, type, year_end) AS own_months FROM by_month)
SELECT publisher_id, mart, type, year_end AS period, sum(amount) AS amount,
       sum(amount) FILTER (place = 1) AS deduplicated_amount, count(*) - 12 AS extra_records,
       bool_or(own_months = 12) AS single_report
FROM spans GROUP BY publisher_id, mart, type, year_end HAVING count(DISTINCT month_end) = 12"""

PARTIAL_YEAR_ROLLUP = f"""WITH {USABLE_RECORDS}
SELECT publisher_id, mart, type, month_end AS period, 'month' AS period_type, amount, 1 AS month_count
FROM by_month WHERE place = 1
UNION ALL
SELECT publisher_id, mart, type, year_end, 'year', sum(amount), count(DISTINCT month_end)::int
FROM by_month GROUP BY publisher_id, mart, type, year_end"""

APPEND_WITH_REJECTS = f"""
WITH checked AS (
    SELECT r.*, CASE WHEN r.type IS NULL OR period IS NULL THEN 'missing_key' WHEN code_key IS NULL THEN 'unknown_type'
                     WHEN period <> last_day(period) THEN 'not_month_end'
                     WHEN amount IS NULL OR NOT isfinite(amount) THEN 'bad_amount'
                     WHEN length(r.type_description) > 200 THEN 'long_description' END AS broken
    FROM (SELECT DISTINCT * FROM staged_records) r LEFT JOIN code_lists k ON k.mart = r.mart AND k.type = r.type),
judged AS (
    SELECT record_id, mart, coalesce(broken, CASE
        WHEN row_number() OVER (PARTITION BY {_FIGURE_KEY}, broken ORDER BY {_VISIT_ORDER}) > 1
        THEN 'duplicate_key' END) AS reason
    FROM checked)
SELECT record_id, mart, reason IS NULL AS loaded, reason,
       CASE WHEN loaded THEN 1 + coalesce(CASE mart WHEN 'agri' THEN (SELECT max(package_id) FROM agri_packages)
                                                    WHEN 'industry' THEN (SELECT max(package_id) FROM industry_packages)
                                                    ELSE (SELECT max(package_id) FROM total_packages)
                                              END, 0) END AS package_id,
       CASE WHEN loaded THEN {_LOAD_TIME} END AS load_date
FROM judged"""

DATABASE_APPEND_PACKAGE = f"""WITH {USABLE_RECORDS}
SELECT publisher_id, {_LOAD_TIME} AS load_date,
       (SELECT coalesce(max(package_id), 0) + 1 FROM total_packages) AS package_id,
       type, type_description, amount AS issued_month_kzt, {sql.finite_or_null("rate")} AS rate_percentage, period
FROM usable WHERE mart = 'total' AND type BETWEEN 1 AND 9 AND type_description IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {_FIGURE_KEY} ORDER BY {_VISIT_ORDER}) = 1"""

OVERLAPPING_LOADS = f"""WITH {USABLE_RECORDS},
candidates AS (FROM usable WHERE mart = 'total' AND type BETWEEN 1 AND 9 AND type_description IS NOT NULL),
winners AS (
    FROM candidates, (VALUES ('first_visited'), ('last_visited')) rules(precedence)
    WINDOW visits AS (PARTITION BY precedence, {_FIGURE_KEY} ORDER BY {_VISIT_ORDER})
    QUALIFY if(precedence = 'first_visited', lag(record_id) OVER visits, lead(record_id) OVER visits) IS NULL)
SELECT precedence, publisher_id, period, type, amount AS issued_month_kzt, {sql.finite_or_null("rate")} AS rate_percentage,
       (SELECT coalesce(max(package_id), 0) + 3 FROM total_packages) AS next_package_id
FROM winners WHERE period = last_day(period) AND length(type_description) <= 200"""

LOAD_METRICS = """
WITH marked AS (
    SELECT *, coalesce(type IS NOT NULL AND period IS NOT NULL AND isfinite(amount), false) AS usable
    FROM staged_records)
SELECT publisher_id, mart, count(*) AS delivered, count(*) - count(DISTINCT record_id) AS redelivered,
       count(DISTINCT source_id) AS reports, count(DISTINCT record_id) FILTER (NOT usable) AS unusable,
       count(DISTINCT record_id) FILTER (usable) - count(DISTINCT (period, type)) FILTER (usable) AS overlapping,
       count(DISTINCT (period, type)) FILTER (usable) AS loadable,
       count(DISTINCT record_id) FILTER (received_at > published_at + INTERVAL 168 HOUR) AS late
FROM marked GROUP BY ALL"""
