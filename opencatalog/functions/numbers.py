"""Lenient number parsing: a value either reads cleanly or becomes NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from opencatalog.functions.text import strip

# Whole numbers with an optional sign.
INT_PATTERN = r"^[+-]?[0-9]+$"
# Decimal or exponent numbers with an optional sign, no thousands separators.
FLOAT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Plain decimal numbers: no exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def to_long(c: Column) -> Column:
    """Trimmed text that is a whole number, as bigint; anything else NULL."""
    t = strip(c)
    return F.when(t.rlike(INT_PATTERN), t.try_cast("bigint"))


def to_double(c: Column) -> Column:
    """Trimmed text that is a decimal or exponent number, as double."""
    t = strip(c)
    return F.when(t.rlike(FLOAT_PATTERN), t.try_cast("double"))


def to_plain_double(c: Column) -> Column:
    """Trimmed text that is a plain decimal number, as double; '1,234' is NULL."""
    t = strip(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
