"""Numeric parsing, safe division and exact rounding."""

from __future__ import annotations

import math
from collections.abc import Iterable
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN_NUMBER_PATTERN = r"\A-?[0-9]+[.][0-9]+\z"
_PADDED_NUMBER_PATTERN = r"(?U)\A\s*+([+-]?+(?:[0-9]++[.,]?+[0-9]*+|[.,][0-9]++)(?:[eE][+-]?+[0-9]++)?+)\s*+\z"


def _is_finite(value: str) -> str:
    # Spark orders NaN above infinity.
    return f"abs(double({value})) < double('Infinity')"


def finite_or_null(value: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.expr(f"if({_is_finite(value)}, {value}, NULL)")


def all_finite(values: Iterable[str]) -> Column:
    """Check that none of the values is null, NaN or infinite. The result is never null."""
    return F.expr(
        " AND ".join(f"{value} IS NOT NULL AND {_is_finite(value)}" for value in values)
    )


def parse_amount(text: str) -> Column:
    """Read hand-typed money as ``decimal(18,3)``, rounding half away from zero.

    Outer white space, a decimal comma, a sign and an exponent are accepted. Anything else, such
    as ``1,234.5``, ``12d`` or ``nan``, and any number that does not fit, gives null.
    """
    number_sql = (
        f"replace(regexp_extract({text}, r'{_PADDED_NUMBER_PATTERN}'), ',', '.')"
    )
    # The second branch stops the decimal cast from expanding every zero of 1e-999999999 to round it.
    normalized_sql = f"""CASE WHEN {text} RLIKE r'{_PLAIN_NUMBER_PATTERN}' THEN {text}
                    WHEN abs(try_cast({number_sql} AS double)) < 1e-6 THEN '0'
                    ELSE {number_sql} END"""
    return F.expr(f"try_cast({normalized_sql} AS decimal(18,3))")


def total(value: str, scale: int = 3) -> Column:
    """Aggregate to an exact ``decimal(38, scale)`` sum, or 0 if there are no non-null values."""
    decimal_type = f"decimal(38,{scale})"
    return F.expr(
        f"coalesce(cast(sum({value}) AS {decimal_type}), cast(0 AS {decimal_type}))"
    )


def ratio(part: str, whole: str, factor: int = 1) -> Column:
    """Return ``factor * part / whole`` as a double, or null if ``whole`` is 0."""
    return F.expr(f"try_divide({factor} * double({part}), double({whole}))")


def percent(part: str, whole: str) -> Column:
    """Return ``100 * part / whole`` as a double, or null if ``whole`` is 0."""
    return ratio(part, whole, factor=100)


def rounded_ratio(part: str, whole: str, places: int = 2, factor: int = 1) -> Column:
    """Return ``factor * part / whole`` for integers or decimals, rounded half away from zero.

    Returns null if ``whole`` is 0. Plain decimal division rounds to six places first, so double
    rounding would turn 0.0049999996 into 0.01. To avoid this, the quotient is truncated one digit
    past ``places`` and then rounded once.
    """
    shift = 10 ** (places + 1)
    dividend = (
        f"cast(cast({part} AS decimal(31,7)) * {factor * shift}BD AS decimal(37,7))"
    )
    divisor = f"cast({whole} AS decimal(31,7))"
    unscaled = (
        f"cast(({dividend} - {dividend} % {divisor}) / {divisor} AS decimal(28,0))"
    )
    quotient = f"cast({unscaled} * {1 / Decimal(shift):f}BD AS decimal(24,{places}))"
    return F.expr(f"if(({whole}) != 0, {quotient}, NULL)")


def rounded_percent(part: str, whole: str) -> Column:
    """Round ``100 * part / whole`` half away from zero to two places; null if ``whole`` is 0."""
    return rounded_ratio(part, whole, factor=100)


def unscaled_to_decimal(unscaled: int, scale: int) -> Decimal:
    """Return ``unscaled * 10**-scale`` as a Decimal without losing precision."""
    return Decimal(f"{unscaled}e-{scale}")


def round_half_away(value: Fraction) -> int:
    """Round to the nearest integer, with ties away from zero as in SQL."""
    magnitude = math.floor(abs(value) + Fraction(1, 2))
    return magnitude if value >= 0 else -magnitude
