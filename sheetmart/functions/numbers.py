"""Column expressions for parsing, rounding and comparing amounts."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    nanvl,
    regexp_extract,
    replace,
    rint,
    signum,
    try_divide,
    when,
)

# Stricter than a cast, which also accepts "1d", "0x1p3" and "inf".
_DECIMAL_PATTERN = (
    r"(?U)^\s*+([+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)

# From this magnitude up, adjacent doubles are more than 0.01 apart, so rounding to two decimal places is a no-op.
_CENT_PRECISION_LIMIT = 2.0**53 / 100
_VELTKAMP_SPLITTER = 2.0**27 + 1


def is_finite(value: Column | str) -> Column:
    """Check whether the value is finite: false for NaN and infinities, null for null input."""
    return F.abs(value) <= sys.float_info.max


def finite_or_null(value: Column) -> Column:
    return when(is_finite(value), value)


def nan_to_null(value: Column | str) -> Column:
    return nanvl(value, lit(None))


def plain_number(text: Column) -> Column:
    """Parse a finite number with a dot as decimal separator and an optional sign and exponent; null if invalid."""
    return finite_or_null(regexp_extract(text, _DECIMAL_PATTERN, 1).try_cast("double"))


def local_number(text: Column, group_separators: str = " ") -> Column:
    """Parse a localized number such as ``1 234,5``: zero if empty or only group separators, null if invalid."""
    cleaned = replace(text, lit(","), lit("."))
    for separator in group_separators:
        cleaned = replace(cleaned, lit(separator))
    return when(cleaned == "", 0.0).otherwise(plain_number(cleaned))


def to_cents(value: Column) -> Column:
    """Multiply by 100 and round half to even. Sums of the results are exact and order-independent."""
    return rint(value * 100)


def round_scaled(value: Column) -> Column:
    """Round to two decimal places by scaling first, as array libraries do: 2.675 rounds to 2.68."""
    return to_cents(value) / 100


def round_exact(value: Column) -> Column:
    """Round the exact binary value to two decimal places, half to even: 2.675 (stored as 2.67499...) rounds to 2.67.

    Spark's ``round`` and ``bround`` use the shortest decimal representation instead. Scaling by 100 can only give
    the wrong result when the product is an exact tie. In that case, the rounding error of the multiplication
    (recovered with Dekker's exact product) determines the rounding direction.
    """
    scaled = value * 100
    split_product = value * _VELTKAMP_SPLITTER
    high = split_product - (split_product - value)
    rounding_error = (high * 100 - scaled) + (value - high) * 100
    nearest = rint(scaled)
    return (
        when(F.abs(value) >= _CENT_PRECISION_LIMIT, value)
        .when(
            F.abs(scaled - nearest) == 0.5,
            rint(scaled + signum(rounding_error) / 2) / 100,
        )
        .otherwise(nearest / 100)
    )


def differs(left: Column, right: Column) -> Column:
    """Check whether two values differ when rounded to two decimal places, using a null-safe comparison."""
    return ~to_cents(left).eqNullSafe(to_cents(right))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    return when(denominator > 0, try_divide(numerator, denominator))
