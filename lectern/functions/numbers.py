"""Numeric column expressions that never fail a job on bad input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII decimal digits only.
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strict_int(col: str | Column) -> Column:
    """Text to a 32-bit integer, or NULL when the text is not a plain integer.

    Surrounding space characters are removed first (``' 73'`` gives 73).  The
    rest must be an optional sign and decimal digits that fit in 32 bits, so
    ``'absent'``, ``''`` and ``'73.5'`` give NULL instead of an error.
    """
    text = F.trim(_c(col))
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("int"))


def failed_int(col: str | Column) -> Column:
    """True when ``col`` holds text that :func:`strict_int` cannot convert."""
    return _c(col).isNotNull() & strict_int(col).isNull()


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Floating-point ratio; NULL when the denominator is 0 or NULL."""
    return F.try_divide(_c(numerator).cast("double"), _c(denominator).cast("double"))


def square_root(col: str | Column) -> Column:
    """Non-negative square root as a double."""
    return F.sqrt(_c(col).cast("double"))
