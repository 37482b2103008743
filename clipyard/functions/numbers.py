"""Exact integer arithmetic that avoids floating-point errors in edge cases."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A-?[0-9]+\z"


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding toward negative infinity. The divisor must be positive."""
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def rounded_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Divide two integers with exact half-up rounding; null unless the denominator is positive."""
    scale = 10**decimals
    scaled_numerator = numerator.cast("bigint") * (2 * scale) + denominator
    return F.when(
        denominator > 0,
        floor_div(scaled_numerator, denominator.cast("bigint") * 2) / scale,
    )


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional minus sign; null if malformed or out of range for `data_type`."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def counter_sum(increment: Column) -> Column:
    """Sum 64-bit increments, treating null as 0.

    Partial sums use a wider decimal type, so row order cannot cause an intermediate overflow. Returns null
    if the final total overflows 64 bits.
    """
    return F.coalesce(F.sum(increment.cast("decimal(20,0)")), F.lit(0)).try_cast(
        "bigint"
    )
