"""Column expressions for numeric parsing, rounding and range checks.

The parsers are stricter than a cast, which would accept ``63d`` or ``NaN``. Invalid input
becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER = r"[+-]?[0-9]++"
PLAIN_DECIMAL = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
DECIMAL = PLAIN_DECIMAL + r"(?:[eE][+-]?[0-9]++)?"

SPACES = " *+"
WHITE_SPACE = r"\s*+"


def matches_pattern(text: Column, pattern: str, padding: str = "") -> Column:
    """Check whether the entire text matches ``pattern``, allowing ``padding`` on both sides."""
    return text.rlike(rf"\A{padding}{pattern}{padding}\z")


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with NULL."""
    return F.when(F.abs(value) < float("inf"), value)


def parse_decimal(
    text: Column, pattern: str = PLAIN_DECIMAL, padding: str = SPACES
) -> Column:
    """Parse text as a finite DOUBLE, returning NULL if invalid."""
    return F.when(
        matches_pattern(text, pattern, padding), finite(text.try_cast("double"))
    )


def parse_integer(text: Column, padding: str = SPACES) -> Column:
    """Parse text as a 32-bit integer, returning NULL if invalid."""
    return F.when(matches_pattern(text, INTEGER, padding), text.try_cast("int"))


def truncate(value: Column) -> Column:
    """Truncate toward zero, keeping the floating-point type to avoid overflow."""
    return value - value % 1


def round_half_even(value: Column, decimals: int) -> Column:
    """Round as NumPy does: scale in double precision, round half to even, scale back.

    ``round`` would turn 0.125 into 0.13 and ``bround`` 1.015 into 1.02; this gives 0.12 and 1.01.
    """
    scale = 10.0**decimals
    return F.rint(value * scale) / scale


def clamp(
    value: Column, lower: float = float("-inf"), upper: float = float("inf")
) -> Column:
    """Clamp values to the given bounds, preserving NULLs."""
    return (
        F.when(value < lower, float(lower))
        .when(value > upper, float(upper))
        .otherwise(value)
    )


def null_outside(
    value: Column, lower: float = float("-inf"), upper: float = float("inf")
) -> Column:
    """Replace values outside the inclusive bounds with NULL."""
    return F.when(value.between(lower, upper), value)
