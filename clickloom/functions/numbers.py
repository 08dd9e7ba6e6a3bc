"""Integer parsing and exact arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, pmod, when


def parse_unsigned_int(text: Column, max_digits: int) -> Column:
    """Parse 1 to `max_digits` ASCII digits as a bigint. Any other input, including signs or whitespace, yields null."""
    return when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.try_cast("bigint"))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide an integer by a positive divisor, rounding towards negative infinity without using floating point."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Round `numerator / denominator` half up to two decimals. Rounding is exact, so 29/200 gives 0.15."""
    return floor_div(200 * numerator + denominator, 2 * denominator) / 100
