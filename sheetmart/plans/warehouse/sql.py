"""DuckDB reference queries for the jobs that read stored packages. Tests compare job output against them."""

from sheetmart.functions import sql

_FIGURE_KEY = "mart, publisher_id, period, type, period_type"

_FIGURES = f"""
stored AS (
    SELECT 'agri' AS mart, publisher_id, period, type, period_type, type_description, agricultural_industry AS amount,
           NULL::double AS rate, package_id, load_date
    FROM agri_packages
    UNION ALL
    SELECT 'industry', publisher_id, period, type, period_type, type_description, issued_loan_sum,
           NULL, package_id, load_date
    FROM industry_packages
    UNION ALL
    SELECT 'total', publisher_id, period, type, 'month', type_description, issued_month_kzt,
           {sql.nan_to_null("rate_percentage")}, package_id, load_date
    FROM total_packages),
figures AS (SELECT DISTINCT * FROM stored),
aged AS (SELECT *, dense_rank() OVER (PARTITION BY mart, publisher_id ORDER BY package_id DESC) AS age FROM figures),
months AS (SELECT * FROM aged WHERE age = 1 AND period_type = 'month'),
steps AS (
    SELECT *, lag(package_id) OVER w AS old_package_id, lag(amount) OVER w AS old_amount, lag(rate) OVER w AS old_rate
    FROM figures WINDOW w AS (PARTITION BY {_FIGURE_KEY} ORDER BY package_id))"""

PACKAGE_REGISTER = f"""WITH {_FIGURES}
SELECT mart, package_id, min(load_date) AS load_date, count(*) AS stored_rows,
       count(*) - (SELECT count(*) FROM figures f WHERE f.mart = s.mart AND f.package_id = s.package_id)
           AS repeated_rows,
       count(DISTINCT publisher_id) AS publishers, min(period) AS first_period, max(period) AS last_period,
       max(package_id) OVER (PARTITION BY mart) + 1 AS next_package_id
FROM stored s GROUP BY mart, package_id"""

PACKAGE_DIFF = f"""WITH {_FIGURES}
SELECT {_FIGURE_KEY},
       CASE WHEN o.age IS NULL THEN 'new' WHEN n.age IS NULL THEN 'gone'
            WHEN {sql.differs("o.amount", "n.amount")} OR {sql.differs("o.rate", "n.rate")} THEN 'changed'
            ELSE 'unchanged' END AS change_kind,
       o.amount AS old_amount, n.amount AS new_amount, o.rate AS old_rate, n.rate AS new_rate
FROM (FROM aged WHERE age = 1) n FULL JOIN (FROM aged WHERE age = 2) o USING ({_FIGURE_KEY})"""

MARTS_AS_OF = f"""WITH {_FIGURES},
moments(as_of) AS (VALUES (TIMESTAMP '2025-01-15'), (TIMESTAMP '2025-03-15'), (TIMESTAMP '2025-05-15')),
visible AS (
    SELECT as_of, mart, publisher_id, max(package_id) AS package_id
    FROM figures JOIN moments ON load_date <= as_of GROUP BY ALL)
SELECT as_of, {_FIGURE_KEY}, package_id, amount, rate FROM visible JOIN figures USING (mart, publisher_id, package_id)"""

MART_CSV_EXPORT = f"WITH {_FIGURES} SELECT * FROM figures QUALIFY package_id = max(package_id) OVER (PARTITION BY mart)"

MART_SUM_AUDIT = f"""WITH {_FIGURES},
parts AS (SELECT * FROM figures WHERE period_type = 'month'),
checks AS (
    SELECT s.mart, s.publisher_id, s.package_id, 'year' AS check_name, s.period, s.type, s.amount AS "stored",
           coalesce(sum(p.amount), 0) AS computed, count(p.amount)::int AS components, 12 AS expected
    FROM figures s LEFT JOIN parts p ON p.mart = s.mart AND p.publisher_id = s.publisher_id
        AND p.package_id = s.package_id AND p.type = s.type AND year(p.period) = year(s.period)
    WHERE s.period_type = 'year' GROUP BY ALL
    UNION ALL
    SELECT s.mart, s.publisher_id, s.package_id, 'total', s.period, s.type, s.amount,
           coalesce(sum(p.amount), 0), count(p.amount)::int, CASE s.mart WHEN 'agri' THEN 6 ELSE 2 END
    FROM parts s LEFT JOIN parts p ON p.mart = s.mart AND p.publisher_id = s.publisher_id
        AND p.package_id = s.package_id AND p.period = s.period
        AND p.type BETWEEN 2 AND CASE p.mart WHEN 'agri' THEN 7 ELSE 3 END
    WHERE s.type = 1 AND s.mart <> 'industry' GROUP BY ALL)
SELECT * EXCLUDE (expected), CASE WHEN components < expected THEN 'incomplete' ELSE 'mismatch' END AS problem
FROM checks WHERE components < expected OR abs("stored" - computed) > 0.0005"""

CURRENT_MART_UPSERT = f"""WITH {_FIGURES}
SELECT *, min(package_id) OVER figure AS first_package_id FROM figures
WINDOW figure AS (PARTITION BY {_FIGURE_KEY}) QUALIFY package_id = max(package_id) OVER figure"""

REVISION_HISTORY = f"""WITH {_FIGURES}
SELECT {_FIGURE_KEY}, (row_number() OVER versions)::int AS version, amount, rate, package_id AS from_package_id,
       lead(package_id) OVER versions AS to_package_id, load_date AS valid_from,
       lead(load_date) OVER versions AS valid_to
FROM steps WHERE old_package_id IS NULL OR {sql.differs("amount", "old_amount")} OR {sql.differs("rate", "old_rate")}
WINDOW versions AS (PARTITION BY {_FIGURE_KEY} ORDER BY package_id)"""

LARGEST_REVISIONS = f"""WITH {_FIGURES},
revisions AS (
    SELECT *, amount - old_amount AS difference FROM steps
    WHERE old_package_id IS NOT NULL AND {sql.differs("amount", "old_amount")})
SELECT mart, package_id, (row_number() OVER by_size)::int AS position, publisher_id, period, type, period_type, amount,
       old_package_id, old_amount, difference
FROM revisions
WINDOW by_size AS (PARTITION BY mart, package_id ORDER BY abs(difference) DESC, publisher_id, period, type, period_type)
QUALIFY row_number() OVER by_size <= 20"""

SNAPSHOT_ROTATION = f"""WITH {_FIGURES}
SELECT n.package_id, n.publisher_id, n.period, n.type,
       CASE WHEN o.age IS NULL THEN 'new' ELSE 'changed' END AS change_kind,
       n.amount AS issued_month_kzt, n.rate AS rate_percentage
FROM aged n LEFT JOIN aged o
    ON o.mart = n.mart AND o.publisher_id = n.publisher_id AND o.period = n.period AND o.type = n.type
    AND o.age = n.age + 1
WHERE n.mart = 'total' AND (o.age IS NULL OR {sql.differs("o.amount", "n.amount")}
                            OR {sql.differs("o.rate", "n.rate")})"""

SERIES_GAPS = f"""WITH {_FIGURES},
spans AS (
    SELECT mart, publisher_id, type, min(period) AS own_first, max(period) AS own_last,
           max(max(period)) OVER (PARTITION BY mart, publisher_id) AS horizon
    FROM months GROUP BY mart, publisher_id, type),
expected AS (SELECT *, unnest(range(date_diff('month', own_first, horizon) + 1)) AS step FROM spans),
missing AS (
    SELECT *, step - row_number() OVER (PARTITION BY mart, publisher_id, type ORDER BY step) AS island
    FROM (SELECT *, last_day(own_first + to_months(step::int)) AS period FROM expected)
    ANTI JOIN months USING (mart, publisher_id, type, period))
SELECT mart, publisher_id, type, min(period) AS gap_start, max(period) AS gap_end, count(*)::int AS months,
       max(period) > max(own_last) AS open_ended
FROM missing GROUP BY mart, publisher_id, type, island"""

LENDING_GROWTH = f"""WITH {_FIGURES},
paired AS (
    SELECT m.*, e.amount AS earlier, date_diff('month', e.period, m.period) AS back
    FROM months m JOIN months e USING (mart, publisher_id, type) WHERE back BETWEEN 0 AND 12)
SELECT mart, publisher_id, type, period, amount,
       amount / max(earlier) FILTER (back = 1 AND earlier > 0) AS month_ratio,
       amount / max(earlier) FILTER (back = 12 AND earlier > 0) AS year_ratio,
       sum(earlier) FILTER (back < month(period)) AS year_to_date,
       CASE WHEN count(*) FILTER (back < 12) = 12 THEN sum(earlier) FILTER (back < 12) END AS trailing_year
FROM paired GROUP BY mart, publisher_id, type, period, amount"""

AMOUNT_OUTLIERS = f"""WITH {_FIGURES},
usual AS (
    SELECT mart, publisher_id, type, median(amount) AS series_median FROM months
    WHERE amount > 0 GROUP BY ALL HAVING count(*) >= 6)
SELECT mart, publisher_id, type, period, amount, series_median,
       CASE WHEN amount <= 0 THEN 'not_positive' WHEN amount > 10 * series_median THEN 'high'
            WHEN 10 * amount < series_median THEN 'low' END AS flag
FROM months JOIN usual USING (mart, publisher_id, type) WHERE flag IS NOT NULL"""

_MONTH_COLUMNS = ", ".join(
    f"max(amount) FILTER (month(period) = {month}) AS m{month:02d}"
    for month in range(1, 13)
)

MART_CROSSTAB = f"""WITH {_FIGURES},
lines AS (
    SELECT mart, publisher_id, type, year(period)::int AS year, arg_max(type_description, period) AS type_description,
           {_MONTH_COLUMNS}, sum(amount) AS months_sum
    FROM months GROUP BY ALL)
SELECT l.*, y.amount AS stored_year
FROM lines l LEFT JOIN aged y ON y.age = 1 AND y.period_type = 'year' AND y.mart = l.mart
    AND y.publisher_id = l.publisher_id AND y.type = l.type AND y.period = make_date(l.year, 12, 31)"""

SECTOR_SHARES = f"""WITH {_FIGURES},
sectors(mart, type, sector) AS (
    VALUES ('agri', 1, 'agriculture'), ('industry', 1, 'manufacturing'), ('industry', 2, 'other_industry'),
           ('industry', 3, 'transport'), ('industry', 4, 'communication')),
shares AS (
    SELECT publisher_id, period, sector, amount, all_lending,
           CASE WHEN all_lending > 0 THEN amount / all_lending END AS share
    FROM months JOIN sectors USING (mart, type)
    LEFT JOIN (SELECT publisher_id, period, amount AS all_lending FROM months WHERE mart = 'total' AND type = 1)
        USING (publisher_id, period))
SELECT *, CASE WHEN share IS NOT NULL
               THEN rank() OVER (PARTITION BY period, sector ORDER BY share DESC NULLS LAST) END::int AS share_rank
FROM shares"""

WEIGHTED_RATES = f"""WITH {_FIGURES},
loans AS (
    SELECT year(period)::int AS year, publisher_id, business_size, currency, amount, {sql.finite_or_null("rate")} AS rate
    FROM months JOIN code_lists USING (mart, type) WHERE mart = 'total' AND type BETWEEN 4 AND 9 AND amount > 0)
SELECT CASE WHEN publisher_id IS NOT NULL AND business_size IS NOT NULL THEN 'publisher_size'
            WHEN publisher_id IS NOT NULL THEN 'publisher'
            WHEN business_size IS NOT NULL THEN 'size' ELSE 'all' END AS level,
       year, publisher_id, business_size, sum(amount) AS amount,
       coalesce(sum(amount) FILTER (currency = 'foreign'), 0) / sum(amount) AS foreign_share,
       coalesce(sum(amount) FILTER (rate IS NOT NULL), 0) / sum(amount) AS rated_share,
       sum(amount * rate) / sum(amount) FILTER (rate IS NOT NULL) AS weighted_rate
FROM loans GROUP BY year, CUBE (publisher_id, business_size)"""
