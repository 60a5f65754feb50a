"""Cell-level DuckDB reference queries for the archive jobs. The tests compare job output against them."""

from sheetmart.functions import sql

_LOAD_TIME = "TIMESTAMP '2025-07-01 01:00:00'"

_CELLS = "cells AS (SELECT DISTINCT * EXCLUDE (num) FROM sheet_cells)"

_SHEETS = f"""{_CELLS},
sheets AS (SELECT DISTINCT source_id, publisher_id, mart, sheet_idx, sheet_name, n_rows, n_cols FROM cells),
chosen AS (
    SELECT source_id, publisher_id, mart,
           min(sheet_idx) FILTER (mart IN ('agri', 'industry') AND sheet_name = 'Выдано'
                                  OR mart = 'total' AND contains(lower(sheet_name), 'выдано')) AS issued_sheet_idx,
           min(sheet_idx) FILTER (mart = 'total' AND contains(lower(sheet_name), 'ставк')) AS rates_sheet_idx
    FROM sheets GROUP BY ALL),
issued AS (SELECT c.* FROM cells c JOIN chosen s ON c.source_id = s.source_id AND c.sheet_idx = s.issued_sheet_idx),
rated AS (SELECT c.* FROM cells c JOIN chosen s ON c.source_id = s.source_id AND c.sheet_idx = s.rates_sheet_idx)"""


def _header_level_sql(row_idx: int) -> str:
    return sql.strip(
        f"""(SELECT arg_max(text, col_idx) FROM issued h
        WHERE h.source_id = p.source_id AND h.row_idx = {row_idx} AND h.col_idx <= p.col_idx AND text IS NOT NULL)"""
    )


def _cell_text_sql(
    sheet_cte: str, outer_alias: str, row_idx: str | int, col_idx: str | int
) -> str:
    return f"""(SELECT x.text FROM {sheet_cte} x
        WHERE x.source_id = {outer_alias}.source_id AND x.row_idx = {row_idx} AND x.col_idx = {col_idx})"""


def _next_package_id_sql(mart: str) -> str:
    return f"(SELECT coalesce(max(package_id), 0) + 1 FROM {mart}_packages)"


_HEADERS = f"""{_SHEETS},
positions AS (
    SELECT source_id, publisher_id, mart, sheet_idx, unnest(range(n_cols))::int AS col_idx FROM sheets
    WHERE sheet_name = 'Выдано' AND (mart = 'agri' AND n_rows > 6 OR mart = 'industry' AND n_rows > 4)),
levels AS (SELECT *, {_header_level_sql(3)} AS h3, {_header_level_sql(4)} AS h4, {_header_level_sql(5)} AS h5, {_header_level_sql(6)} AS h6 FROM positions p),
names AS (
    SELECT *, CASE mart WHEN 'agri' THEN h4 || ' | ' || h5 || ' ' || h6
                        ELSE coalesce(h3 || '_' || h4, 'col_' || col_idx) END AS name
    FROM levels),
headers AS (SELECT *, row_number() OVER (PARTITION BY source_id, name ORDER BY col_idx) - 1 AS repeats FROM names)"""

_AGRI = f"""
counting AS (
    SELECT h.source_id, h.publisher_id, h.sheet_idx, h.col_idx, {sql.named_period("h4")} AS period,
           type, type_description
    FROM headers h JOIN code_lists k ON k.mart = 'agri' AND h.mart = 'agri' AND k.match_text = h5 || ' ' || h6
    WHERE col_idx > 0 AND period IS NOT NULL AND NOT contains(h4 || h5 || h6, '|')),
agri_rows AS (
    SELECT source_id, min(row_idx) AS row_idx FROM issued
    WHERE col_idx = 0 AND contains(lower(text), 'сельское') GROUP BY ALL),
agri_cells AS (
    SELECT c.*, r.row_idx, {_cell_text_sql("issued", "c", "r.row_idx", "c.col_idx")} AS raw
    FROM counting c JOIN agri_rows r USING (source_id)),
agri_values AS (SELECT *, {sql.parse_localized_number("coalesce(raw, '')")} AS number FROM agri_cells),
agri_parts AS (
    SELECT source_id, publisher_id, period, type, type_description,
           {sql.round_exact("arg_max(number, col_idx)")} AS amount
    FROM agri_values WHERE number IS NOT NULL GROUP BY ALL),
agri_facts AS (
    FROM agri_parts
    UNION ALL
    SELECT source_id, publisher_id, period, 1, 'Всего', {sql.round_exact("sum(amount)")}
    FROM agri_parts GROUP BY source_id, publisher_id, period)"""

_INDUSTRY = rf"""
industry_cells AS (
    SELECT v.source_id, v.publisher_id, v.sheet_idx, v.row_idx, v.col_idx, {sql.normalize_whitespace("l.text")} AS label,
           h.name AS header, v.text AS value_text, {sql.parse_plain_number("v.text")} AS amount
    FROM headers h
    JOIN issued v ON v.source_id = h.source_id AND v.col_idx = h.col_idx
    JOIN issued l ON l.source_id = v.source_id AND l.row_idx = v.row_idx AND l.col_idx = 0
    WHERE h.mart = 'industry' AND h.col_idx > 0 AND h.repeats = 0 AND h.name LIKE '%Сумма' AND h.name NOT LIKE 'за%'
      AND v.row_idx >= 5 AND v.text <> '-' AND l.text IS NOT NULL),
industry_values AS (
    SELECT c.*, {sql.prefix_period("header")} AS period, k.type,
           CASE WHEN period IS NULL THEN 'bad_month'
                WHEN type IS NOT NULL AND amount IS NULL THEN 'bad_amount' END AS reason
    FROM industry_cells c
    LEFT JOIN code_lists k ON k.mart = 'industry' AND k.match_text = lower({sql.strip_ordinal("label")})
    WHERE regexp_matches(header, '^\d\d\.\d\d\D')),
industry_facts AS (
    SELECT source_id, publisher_id, row_idx, col_idx, period, type, label, amount FROM industry_values
    WHERE type IS NOT NULL AND source_id NOT IN (SELECT source_id FROM industry_values WHERE reason IS NOT NULL))"""

_BLOCKS = f"""
blocks AS (
    SELECT source_id, publisher_id, sheet_idx, col_idx, replace({sql.strip("text")}, '*', '') AS label,
           {sql.noisy_period("text")} AS period, col_idx + 1 AS national_col, col_idx + 2 AS foreign_col
    FROM issued
    WHERE source_id IN (SELECT source_id FROM rated) AND row_idx = 3 AND kind = 'text' AND col_idx > 0
      AND col_idx + 2 < n_cols AND period IS NOT NULL)"""

_RATES = f"""
rate_labels AS (
    SELECT source_id, sheet_idx, n_cols, replace({sql.strip("text")}, '*', '') AS label, min(col_idx) AS col_idx
    FROM rated WHERE row_idx = 3 AND kind = 'text' AND text IS NOT NULL GROUP BY ALL),
rate_columns AS (
    SELECT *, CASE WHEN col_idx + 1 >= n_cols THEN NULL
                   WHEN contains(lower({_cell_text_sql("rated", "l", 4, "l.col_idx")}), 'нац') THEN 0 ELSE 1 END AS swapped
    FROM rate_labels l),
rates AS (
    SELECT *, {_cell_text_sql("rated", "c", 5, "c.col_idx + c.swapped")} AS national_text,
              {_cell_text_sql("rated", "c", 5, "c.col_idx + 1 - c.swapped")} AS foreign_text
    FROM rate_columns c)"""

_TOTAL = f"""{_BLOCKS}, {_RATES},
lookups AS (
    SELECT b.*, k.type, k.type_description, k.currency, r.sheet_idx AS rate_sheet,
           (SELECT min(row_idx) FROM issued x WHERE x.source_id = b.source_id AND x.row_idx > 0 AND x.col_idx = 0
                AND contains(lower(x.text), k.match_text)) AS row_idx,
           CASE k.currency WHEN 'national' THEN r.national_text WHEN 'foreign' THEN r.foreign_text END AS rate_text,
           r.col_idx + CASE k.currency WHEN 'national' THEN r.swapped ELSE 1 - r.swapped END AS rate_col
    FROM blocks b
    JOIN code_lists k ON k.mart = 'total'
    LEFT JOIN rates r ON r.source_id = b.source_id AND r.label = b.label),
looked_up AS (
    SELECT *, CASE WHEN currency <> 'foreign'
                   THEN {_cell_text_sql("issued", "l", "l.row_idx", "l.national_col")} END AS national_text,
              CASE WHEN currency <> 'national'
                   THEN {_cell_text_sql("issued", "l", "l.row_idx", "l.foreign_col")} END AS foreign_text
    FROM lookups l),
parsed AS (
    SELECT *, {sql.parse_plain_number("national_text")} AS national_amount,
           {sql.parse_plain_number("foreign_text")} AS foreign_amount,
           {sql.parse_plain_number("rate_text")} AS rate
    FROM looked_up),
indicators AS (
    SELECT *, CASE WHEN row_idx IS NULL AND type <= 3 THEN 0 WHEN type = 1 THEN national_amount + foreign_amount
                   WHEN currency = 'national' THEN national_amount ELSE foreign_amount END AS amount,
           national_text IS NOT NULL AND national_amount IS NULL AS bad_national,
           foreign_text IS NOT NULL AND foreign_amount IS NULL AS bad_foreign,
           amount IS NOT NULL AND rate_text IS NOT NULL AND rate IS NULL AS bad_rate
    FROM parsed),
total_facts AS (
    SELECT source_id, publisher_id, col_idx, period, type, type_description, amount, rate FROM indicators i
    WHERE amount IS NOT NULL AND NOT EXISTS (
        FROM indicators e WHERE e.source_id = i.source_id AND (e.bad_national OR e.bad_foreign OR e.bad_rate)
            AND (e.col_idx < i.col_idx OR e.col_idx = i.col_idx AND e.type <= i.type)))"""

_RATE_NUMBERS = f"""national_text, foreign_text,
    {sql.parse_plain_number("national_text")} AS national_rate, {sql.parse_plain_number("foreign_text")} AS foreign_rate"""

SHEET_SELECTION = f"""WITH {_SHEETS}
SELECT source_id, mart, issued_sheet_idx, rates_sheet_idx,
       CASE WHEN mart NOT IN ('agri', 'industry', 'total') THEN 'unknown_mart'
            WHEN issued_sheet_idx IS NULL THEN 'no_issued_sheet'
            WHEN mart = 'total' AND rates_sheet_idx IS NULL THEN 'no_rates_sheet' ELSE 'ok' END AS outcome
FROM chosen"""

FLATTEN_HEADERS = f"""WITH {_HEADERS}
SELECT source_id, col_idx, mart, name, CASE repeats WHEN 0 THEN name ELSE name || '_' || repeats END AS unique_name
FROM headers"""

UNPIVOT_INDUSTRIES = (
    f"WITH {_HEADERS}, {_INDUSTRY} SELECT * EXCLUDE (sheet_idx) FROM industry_cells"
)

UNPIVOT_SECTORS = f"""WITH {_HEADERS}, {_AGRI}
SELECT c.source_id, c.publisher_id, v.row_idx, c.period, c.type, {sql.normalize_whitespace("l.text")} AS sector, c.col_idx,
       {sql.parse_localized_number("v.text")} AS amount
FROM counting c
JOIN issued v ON v.source_id = c.source_id AND v.col_idx = c.col_idx
JOIN issued l ON l.source_id = v.source_id AND l.row_idx = v.row_idx AND l.col_idx = 0
WHERE v.row_idx >= 7 AND l.text IS NOT NULL AND replace(v.text, ' ', '') <> '' AND amount IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY c.source_id, v.row_idx, c.period, c.type ORDER BY c.col_idx DESC) = 1"""

PERIOD_BLOCKS = f"WITH {_SHEETS}, {_BLOCKS} SELECT * FROM blocks"

PERIOD_RATES = f"WITH {_SHEETS}, {_RATES} SELECT source_id, label, col_idx, {_RATE_NUMBERS} FROM rates"

WORKBOOK_RATES = f"""WITH {_SHEETS},
found AS (
    SELECT source_id,
           min(row_idx) FILTER (row_idx > 0 AND col_idx = 0 AND contains(lower(text), 'по всем кредитам')) AS row_idx
    FROM rated GROUP BY ALL),
texts AS (
    SELECT *, {_cell_text_sql("rated", "f", "f.row_idx", 7)} AS national_text,
              {_cell_text_sql("rated", "f", "f.row_idx", 8)} AS foreign_text
    FROM found f)
SELECT source_id, row_idx, {_RATE_NUMBERS} FROM texts"""

KEYWORD_ROW_LOOKUP = f"""WITH {_SHEETS},
keywords(keyword, from_row) AS (
    VALUES ('сельское', 0), ('всего кредиты выданные', 1), ('малого предпринимательства', 1),
           ('среднего предпринимательства', 1), ('крупного предпринимательства', 1), ('по всем кредитам', 1)),
hits AS (
    SELECT source_id, sheet_idx, keyword, count(*) AS matches, min(row_idx) AS row_idx, arg_min(text, row_idx) AS label
    FROM cells JOIN keywords ON row_idx >= from_row AND contains(lower(text), keyword) WHERE col_idx = 0 GROUP BY ALL)
SELECT source_id, sheet_idx, keyword, coalesce(matches, 0) AS match_count, row_idx, label, value_text
FROM (SELECT source_id, sheet_idx, unnest((SELECT list(keyword) FROM keywords)) AS keyword FROM sheets)
LEFT JOIN hits USING (source_id, sheet_idx, keyword)
LEFT JOIN (SELECT source_id, sheet_idx, row_idx, text AS value_text FROM cells WHERE col_idx = 2)
    USING (source_id, sheet_idx, row_idx)"""

PERIOD_LABEL_PARSING = f"""
SELECT label, {sql.named_period("label")} AS named_period, {sql.prefix_period("label")} AS prefix_period,
       {sql.strict_period("label")} AS strict_period, {sql.noisy_period("label")} AS noisy_period
FROM (SELECT DISTINCT text AS label FROM sheet_cells WHERE kind = 'text' AND row_idx IN (3, 4) AND text IS NOT NULL)"""

AMOUNT_TEXT_PARSING = f"""
SELECT value_text, {sql.parse_plain_number("value_text")} AS plain_value, {sql.parse_localized_number("value_text")} AS local_value,
       {sql.round_exact("local_value")} AS rounded_exact, {sql.to_cents("local_value")} / 100 AS rounded_scaled
FROM (SELECT DISTINCT text AS value_text FROM sheet_cells WHERE row_idx >= 5 AND col_idx >= 1 AND text IS NOT NULL)"""

# DuckDB computes edit distance on bytes, so first encode each character as one byte from its position in match_text.
LABEL_MAPPING = f"""
WITH codes AS (SELECT * FROM code_lists WHERE mart = 'industry'),
counted AS (
    SELECT {sql.normalize_whitespace("text")} AS label, count(DISTINCT source_id) AS workbook_count FROM sheet_cells
    WHERE mart = 'industry' AND col_idx = 0 AND row_idx >= 5 AND text IS NOT NULL GROUP BY ALL),
labels AS (SELECT *, lower({sql.strip_ordinal("label")}) AS normalized FROM counted),
distances AS (
    SELECT label, type, levenshtein(
        array_to_string([chr(33 + instr(match_text, c)::int) FOR c IN regexp_extract_all(normalized, '.')], ''),
        array_to_string([chr(33 + instr(match_text, c)::int) FOR c IN regexp_extract_all(match_text, '.')], '')
    ) AS edits
    FROM labels JOIN codes ON abs(length(normalized) - length(match_text)) <= 3)
SELECT l.*, e.type AS exact_type, m.type,
       CASE WHEN m.type IS NULL THEN
           (SELECT first(d.type ORDER BY d.edits, d.type) FROM distances d WHERE d.label = l.label AND d.edits <= 3)
       END AS suggested_type
FROM labels l LEFT JOIN codes e ON e.draft_match_text = l.label LEFT JOIN codes m ON m.match_text = l.normalized"""

LAYOUT_DRIFT = f"""WITH {_SHEETS},
period_cells AS (
    SELECT source_id, row_idx, CASE mart WHEN 'agri' THEN {sql.named_period("text")}
        WHEN 'industry' THEN {sql.prefix_period("text")} ELSE {sql.noisy_period("text")} END AS period
    FROM issued WHERE kind = 'text' AND col_idx > 0),
topmost AS (
    SELECT source_id, row_idx AS period_row, count(DISTINCT period) AS periods FROM period_cells
    WHERE period IS NOT NULL GROUP BY source_id, row_idx
    QUALIFY row_idx = min(row_idx) OVER (PARTITION BY source_id))
SELECT source_id, publisher_id, mart, CASE mart WHEN 'agri' THEN 4 ELSE 3 END AS expected_row, period_row,
       coalesce(periods, 0) AS period_count,
       CASE WHEN period_row IS NULL THEN 'no_periods' WHEN period_row = expected_row THEN 'ok'
            ELSE 'shifted' END AS outcome
FROM chosen LEFT JOIN topmost USING (source_id) WHERE issued_sheet_idx IS NOT NULL"""

STATED_TOTAL_CHECK = f"""WITH {_SHEETS}, {_BLOCKS},
numbers AS (SELECT source_id, row_idx, col_idx, {sql.parse_plain_number("text")} AS number FROM issued WHERE mart = 'total')
SELECT b.source_id, l.row_idx, b.col_idx, b.publisher_id, b.period, l.text AS label, s.number AS stated,
       n.number + f.number AS computed
FROM blocks b
JOIN issued l ON l.source_id = b.source_id AND l.col_idx = 0 AND l.row_idx >= 5 AND l.text IS NOT NULL
JOIN numbers s ON s.source_id = b.source_id AND s.row_idx = l.row_idx AND s.col_idx = b.col_idx
JOIN numbers n ON n.source_id = b.source_id AND n.row_idx = l.row_idx AND n.col_idx = b.national_col
JOIN numbers f ON f.source_id = b.source_id AND f.row_idx = l.row_idx AND f.col_idx = b.foreign_col
WHERE abs(stated - computed) > 0.05::double"""

AGRI_REPORT_FACTS = f"WITH {_HEADERS}, {_AGRI} SELECT * FROM agri_facts"

INDUSTRY_REPORT_FACTS = f"WITH {_HEADERS}, {_INDUSTRY} SELECT * FROM industry_facts"

TOTAL_REPORT_FACTS = f"WITH {_SHEETS}, {_TOTAL} SELECT * FROM total_facts"

AGRI_MART = f"""WITH {_HEADERS}, {_AGRI},
figures AS (
    SELECT publisher_id, type, type_description, arg_min(amount, source_id) AS amount, period, 'month' AS period_type
    FROM agri_facts GROUP BY ALL
    UNION ALL
    SELECT publisher_id, type, type_description, {sql.round_exact("sum(amount)")}, max(period), 'year'
    FROM agri_facts GROUP BY publisher_id, type, type_description, year(period) HAVING count(DISTINCT period) = 12)
SELECT publisher_id, {_LOAD_TIME} AS load_date, {_next_package_id_sql("agri")} AS package_id, type, type_description,
       amount AS agricultural_industry, period, period_type
FROM figures"""

INDUSTRY_MART = f"""WITH {_HEADERS}, {_INDUSTRY},
years AS (
    SELECT source_id, publisher_id, type, label, max(period) AS period, sum(amount) AS amount FROM industry_facts
    GROUP BY source_id, publisher_id, type, label, year(period) HAVING count(DISTINCT period) = 12),
figures AS (
    SELECT publisher_id, type, label, period, 'month' AS period_type, amount FROM industry_facts
    QUALIFY row_number() OVER (PARTITION BY publisher_id, period, type ORDER BY source_id, col_idx, row_idx) = 1
    UNION ALL
    SELECT publisher_id, type, label, period, 'year', amount FROM years
    QUALIFY row_number() OVER (PARTITION BY publisher_id, period, type ORDER BY source_id, label) = 1)
SELECT publisher_id, {_LOAD_TIME} AS load_date, type, {sql.strip_ordinal("label")} AS type_description, period,
       period_type, amount AS issued_loan_sum, {_next_package_id_sql("industry")} AS package_id
FROM figures"""

TOTAL_MART = f"""WITH {_SHEETS}, {_TOTAL}
SELECT publisher_id, {_LOAD_TIME} AS load_date, {_next_package_id_sql("total")} AS package_id, type, type_description,
       amount AS issued_month_kzt, rate AS rate_percentage, period
FROM total_facts QUALIFY row_number() OVER (PARTITION BY publisher_id, period, type ORDER BY source_id, col_idx) = 1"""

BAD_VALUE_QUARANTINE = f"""WITH {_HEADERS}, {_AGRI}, {_INDUSTRY}, {_TOTAL},
bad(source_id, sheet_idx, row_idx, col_idx, publisher_id, mart, scope, reason, raw) AS (
    SELECT source_id, sheet_idx, row_idx, col_idx, publisher_id, 'agri', 'cell', 'bad_amount', raw
    FROM agri_values WHERE number IS NULL
    UNION ALL
    SELECT source_id, sheet_idx, row_idx, col_idx, publisher_id, 'industry', 'file', reason, value_text
    FROM industry_values WHERE reason IS NOT NULL
    UNION ALL
    SELECT source_id, sheet_idx, row_idx, national_col, publisher_id, 'total', 'rest_of_file', 'bad_amount',
           national_text
    FROM indicators WHERE bad_national
    UNION ALL
    SELECT source_id, sheet_idx, row_idx, foreign_col, publisher_id, 'total', 'rest_of_file', 'bad_amount', foreign_text
    FROM indicators WHERE bad_foreign
    UNION ALL
    SELECT source_id, rate_sheet, 5, rate_col, publisher_id, 'total', 'rest_of_file', 'bad_rate', rate_text
    FROM indicators WHERE bad_rate)
SELECT source_id, sheet_idx, row_idx, col_idx, publisher_id, mart, scope, min(reason) AS reason, raw
FROM bad GROUP BY ALL"""
