"""DuckDB equivalents of the column functions, used to build the SQL queries that accompany the jobs."""

from sheetmart.functions.periods import MONTH_NAMES

WHITESPACE_PATTERN = r"[\t\n\v\f\r\x{85}\p{Z}]"


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def normalize_whitespace(text: str) -> str:
    return f"regexp_replace({strip(text)}, '{WHITESPACE_PATTERN}+', ' ', 'g')"


def strip_ordinal(label: str) -> str:
    return rf"regexp_replace({label}, '^\d+\. *', '')"


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def nan_to_null(value: str) -> str:
    return f"CASE WHEN NOT isnan({value}) THEN {value} END"


def parse_plain_number(text: str) -> str:
    is_well_formed = (
        rf"regexp_full_match({strip(text)}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    )
    return f"CASE WHEN {is_well_formed} THEN {finite_or_null(f'try_cast({strip(text)} AS double)')} END"


def parse_localized_number(text: str) -> str:
    cleaned = f"replace(replace({text}, ' ', ''), ',', '.')"
    return f"CASE WHEN {cleaned} = '' THEN 0 ELSE {parse_plain_number(cleaned)} END"


def round_exact(value: str) -> str:
    return f"printf('%.2f', {value})::double"


def to_cents(value: str) -> str:
    return f"printf('%.0f', {value} * 100)::double"


def differs(left: str, right: str) -> str:
    return f"({to_cents(left)} IS DISTINCT FROM {to_cents(right)})"


def year_end(period: str) -> str:
    return f"make_date(year({period}), 12, 31)"


def named_period(label: str) -> str:
    pattern = rf"за{WHITESPACE_PATTERN}([\p{{L}}\d_]+){WHITESPACE_PATTERN}(\d{{4}})"
    month = f"list_position({list(MONTH_NAMES)}, lower(regexp_extract({label}, '{pattern}', 1)))"
    return _month_end(f"nullif(regexp_extract({label}, '{pattern}', 2), '0000')", month)


def prefix_period(label: str) -> str:
    return _parse_numeric_period(strip(label), r"^(\d\d)\.(\d\d)(\D|$)")


def strict_period(label: str) -> str:
    return _parse_numeric_period(strip(label), r"^(\d+)\.(\d\d)$")


def noisy_period(label: str) -> str:
    return strict_period(rf"regexp_replace({label}, '[^\d.]', '', 'g')")


def _parse_numeric_period(label: str, pattern: str) -> str:
    month = f"try_cast(regexp_extract({label}, '{pattern}', 1) AS int)"
    return _month_end(f"'20' || regexp_extract({label}, '{pattern}', 2)", month)


def _month_end(year: str, month: str) -> str:
    return f"last_day(try_cast({year} || '-' || {month} || '-01' AS date))"
