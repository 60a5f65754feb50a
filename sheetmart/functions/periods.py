"""Period label parsing and calendar arithmetic. A period is represented by its month-end date; ``YY`` means 20YY."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    concat,
    last_day,
    lit,
    lower,
    make_date,
    regexp_extract,
    regexp_replace,
    when,
)

from sheetmart.functions.literals import lookup
from sheetmart.functions.text import strip

# Russian month names in the nominative case, January to December.
MONTH_NAMES = (
    "январь",
    "февраль",
    "март",
    "апрель",
    "май",
    "июнь",
    "июль",
    "август",
    "сентябрь",
    "октябрь",
    "ноябрь",
    "декабрь",
)
MONTHS_IN_YEAR = 12

_NAMED_PERIOD_PATTERN = r"(?U)за\s([\p{L}0-9_]++)\s([0-9]{4})"
_PERIOD_PREFIX_PATTERN = r"(?U)^\s*+([0-9]{2})\.([0-9]{2})(?![0-9])"
_FULL_PERIOD_PATTERN = r"^0*([0-9]{1,2})\.([0-9]{2})\z"
_FOUR_DIGIT_YEAR_PATTERN = r"(?U)^\s*+[0-9]{1,2}\.[0-9]{4}(?![0-9])"


def month_end(year: Column, month: Column) -> Column:
    """Return the last day of the month, or null if the year or month is invalid."""
    return when(
        month.between(1, MONTHS_IN_YEAR) & (year > 0),
        last_day(make_date(year, month, lit(1))),
    )


def year_end(period: Column | str) -> Column:
    return make_date(F.year(period), lit(12), lit(31))


def month_index(period: Column | str) -> Column:
    """Return an absolute month number, so that consecutive months differ by one."""
    return F.year(period) * MONTHS_IN_YEAR + F.month(period)


def count_months(period: Column | str) -> Column:
    """Count the distinct months of the year in a group. A bitmask avoids the extra shuffle of a distinct count."""
    return bit_count(bit_or(call_function("shiftleft", lit(1), F.month(period))))


def named_period(label: Column | str) -> Column:
    """Parse the first ``за <month> <yyyy>`` in the label. Return null for ranges and inflected month names."""
    month_numbers = {name: number for number, name in enumerate(MONTH_NAMES, start=1)}
    month = lookup(
        lower(regexp_extract(label, _NAMED_PERIOD_PATTERN, 1)), month_numbers
    )
    return month_end(_extract_int(label, _NAMED_PERIOD_PATTERN, 2), month)


def prefix_period(label: Column | str) -> Column:
    """Parse a leading ``MM.YY`` that is not followed by a digit: ``01.24 г.`` matches and ``1.24`` does not."""
    return _parse_numeric_period(label, _PERIOD_PREFIX_PATTERN)


def strict_period(label: Column | str) -> Column:
    """Parse the entire label as ``<month>.YY``: ``1.24`` matches and ``01.24*`` does not."""
    return _parse_numeric_period(strip(label), _FULL_PERIOD_PATTERN)


def noisy_period(label: Column | str) -> Column:
    """Parse strictly after removing all but digits and dots: ``01.24*`` matches and ``01.24 г.`` does not."""
    return _parse_numeric_period(
        regexp_replace(label, r"[^0-9.]+", ""), _FULL_PERIOD_PATTERN
    )


def has_period_prefix(label: Column) -> Column:
    """Check whether the label starts with the ``MM.YY`` pattern, even if the month is invalid."""
    return label.rlike(_PERIOD_PREFIX_PATTERN)


def has_four_digit_year(label: Column) -> Column:
    """Check whether the label looks like ``01.2024``. No parser supports this format, so loads report it."""
    return label.rlike(_FOUR_DIGIT_YEAR_PATTERN)


def _parse_numeric_period(label: Column | str, pattern: str) -> Column:
    return month_end(
        _extract_int(label, pattern, 2) + 2000, _extract_int(label, pattern, 1)
    )


def _extract_int(label: Column | str, pattern: str, group: int) -> Column:
    """Extract a capture group as an integer, or 0 if unmatched. A failed cast would cost ten times the regex match."""
    return concat(lit("0"), regexp_extract(label, pattern, group)).cast("int")
