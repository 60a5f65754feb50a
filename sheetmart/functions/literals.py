"""Helpers that embed small Python values in a query plan as literals."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import create_map, lit, named_struct, try_element_at


def lookup(key: Column, mapping: Mapping) -> Column:
    """Return the mapped value for the key, or null if absent. A literal map avoids both a join and a broadcast."""
    return try_element_at(
        create_map(*(lit(item) for entry in mapping.items() for item in entry)), key
    )


def record(**fields: object) -> Column:
    """Build a struct from columns or literals, using the keyword names as field names."""
    return named_struct(*(lit(item) for field in fields.items() for item in field))


def wall_clock(moment: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, which is independent of the session time zone."""
    return lit(moment.isoformat(" ")).cast("timestamp_ntz")
