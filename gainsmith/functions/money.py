"""Exact decimal arithmetic on monetary amounts.

Amounts are used as join keys, so any precision loss can change a match. Spark silently reduces
the scale when a result's precision would exceed 38; these helpers keep every step within that limit.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,4)"
TOTAL_TYPE = "decimal(28,4)"
VALUE_TYPE = "decimal(30,2)"
EXACT_VALUE_TYPE = "decimal(36,8)"
REMAINDER_TYPE = "decimal(32,4)"
TAX_TYPE = "decimal(28,2)"

_INTEGER_TYPE = "decimal(38,0)"
# Well above the relative error accumulated by a few floating-point operations.
_FLOAT_TOLERANCE = 1e-14


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount with 0."""
    return F.coalesce(amount, F.lit(0))


def total(amount: Column | str, data_type: str = TOTAL_TYPE) -> Column:
    """Sum an amount column, returning 0 for empty or all-null input."""
    return coalesce_zero(F.sum(amount)).cast(data_type)


def value_of(quantity: Column, price: Column) -> Column:
    """Multiply quantity by price and round to two decimal places, half away from zero."""
    return F.round(quantity * price, 2).cast(VALUE_TYPE)


def _prorate_exactly(
    amount: Column, numerator: Column, denominator: Column, scale: int, places: int
) -> Column:
    """Prorate by long division over the amount's digits to avoid decimal overflow.

    The quotient is truncated after the digit that determines rounding, so it still rounds correctly.
    """
    amount_str = F.abs(amount).cast(f"decimal(38,{scale})").cast("string")
    digits = F.regexp_extract_all(amount_str, F.lit("([0-9])")).cast("array<int>")
    numerator, denominator = (numerator * 10_000).cast(_INTEGER_TYPE), (
        denominator * 10_000
    ).cast(_INTEGER_TYPE)

    def build_state(quotient: Column, remainder: Column) -> Column:
        return F.struct(
            quotient.cast(_INTEGER_TYPE).alias("quotient"),
            remainder.cast(_INTEGER_TYPE).alias("rest"),
        )

    def divide_step(acc: Column, digit: Column) -> Column:
        dividend = acc["rest"] * 10 + digit * numerator
        return build_state(
            acc["quotient"] * 10 + F.call_function("div", dividend, denominator),
            dividend % denominator,
        )

    quotient = F.aggregate(digits, build_state(F.lit(0), F.lit(0)), divide_step)[
        "quotient"
    ]
    return F.round(quotient * F.sign(amount).cast("int"), places - scale) / 10**scale


def prorate(
    amount: Column, numerator: Column, denominator: Column, *, scale: int, places: int
) -> Column:
    """Compute ``amount * numerator / denominator`` exactly, rounded once to ``places`` decimals.

    Ties round away from zero. ``amount`` has at most ``scale`` decimals, and ``scale`` must exceed
    ``places``; ``numerator`` and ``denominator`` are positive with at most four decimals. A
    floating-point fast path handles results that are further from a rounding tie than their error
    bound; only the rest fall back to the much slower exact division.
    """
    estimate = amount.cast("double") * ratio(numerator, denominator) * 10**places
    rounded = F.rint(estimate)
    is_safe_to_round = (
        F.abs(estimate - rounded) + F.abs(estimate) * _FLOAT_TOLERANCE < 0.5
    )
    result_type = f"decimal(34,{places})"
    fast_result = (rounded.cast("bigint") * Decimal(1).scaleb(-places)).cast(
        result_type
    )
    exact_result = _prorate_exactly(amount, numerator, denominator, scale, places).cast(
        result_type
    )
    return F.when(is_safe_to_round, fast_result).otherwise(exact_result)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide in floating point to avoid the fixed scale of decimal division."""
    return numerator.cast("double") / denominator.cast("double")


def format_percent(rate: Column) -> Column:
    """Format a rate as a percentage string, such as ``15.0%`` or ``12.5%``."""
    return F.concat((rate * 100).cast("double").cast("string"), F.lit("%"))
