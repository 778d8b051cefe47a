"""Strict number parsing for amounts, coordinates and account numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with an optional fraction, optional exponent. No thousands separators.
_DECIMAL_PATTERN = r"^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?$"
# Optional sign and digits only.
_INTEGER_PATTERN = r"^[+-]?\d+$"


def finite_or_null(col: Column | str) -> Column:
    """The double itself when finite, else null (NaN and infinities become null)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))), c)


def parse_decimal(col: Column | str) -> Column:
    """Text to double after trimming spaces; null unless a plain finite decimal number."""
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    number = c.try_cast("double")
    # The pattern leaves out NaN, so only numbers too large for a double remain to be told apart.
    return F.when(c.rlike(_DECIMAL_PATTERN) & (F.abs(number) < F.lit(float("inf"))), number)


def parse_account(col: Column | str) -> Column:
    """Text to a signed 64-bit account number after trimming spaces; null otherwise."""
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.when(c.rlike(_INTEGER_PATTERN), c.try_cast("bigint"))
