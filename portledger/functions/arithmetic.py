"""Exact sums, ratios, means and percentages.

Rounded values drive rankings and labels, so an error in the last digit changes which rows are returned.
Spark divides integers as doubles and keeps only four extra decimal places in a decimal `avg`; these functions
avoid both. Rounding is HALF_UP (ties away from zero), and a zero or null divisor returns null.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    expr,
    lit,
    try_divide,
    try_mod,
    when,
)

_LOW_BITS = 21


def _scale_unit(places: int) -> Column:
    return lit(Decimal(1).scaleb(-places))


def decimal_sum(column: str, places: int, result_digits: int) -> Column:
    """Aggregate: the exact sum of a decimal column with precision up to 15, several times faster than `sum`.

    Spark stores a sum with precision above 18 as a byte array, which it decodes and encodes for every row.
    """
    return combine_split_sum(*split_sum_exprs(column, places), places, result_digits)


def split_sum_exprs(column: str, places: int) -> tuple[str, str]:
    """Return two bigint SQL aggregates that together encode a decimal sum, with headroom for trillions of rows.

    Each value is converted to its unscaled integer, which a double represents exactly up to 15 digits.
    The high and low bits of that integer are summed separately.
    """
    unscaled = f"bigint(rint(double({column}) * {10**places}))"
    return f"sum({unscaled} >> {_LOW_BITS})", f"sum({unscaled} & {2**_LOW_BITS - 1})"


def combine_split_sum(high: str, low: str, places: int, result_digits: int) -> Column:
    """Reconstruct a decimal from the results of `split_sum_exprs`, or from sums of those results."""
    unscaled = f"cast({high} AS decimal(19,0)) * {2**_LOW_BITS} + {low}"
    return expr(
        f"cast(({unscaled}) * 1e-{places}BD AS decimal({result_digits},{places}))"
    )


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Divide two decimals or integers without double rounding.

    Subtracting the remainder first makes the quotient exact at `places + 1` decimal places,
    even when Spark's decimal rules reduce the scale of the result.
    """
    modulus = F.abs(denominator) * _scale_unit(places + 1)
    return F.round(
        try_divide(numerator - try_mod(numerator, modulus), denominator), places
    )


def percentage(part: Column, total: Column, places: int) -> Column:
    """Return a subset count as a percentage of the total count, using integer arithmetic."""
    unscaled = call_function(
        "div", part * (200 * 10**places) + total, when(total != 0, total * 2)
    )
    return (unscaled.cast("int") * _scale_unit(places)).cast(
        f"decimal({3 + places},{places})"
    )


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percentage change from `previous`, rounded to one decimal place."""
    return rounded_ratio((current - previous) * 100, previous, 1).cast("decimal(25,1)")


def mean_from_total(total: Column, count: Column) -> Column:
    """Return the unrounded mean of scale-2 decimals. Dividing unscaled integers gives equal means identical doubles."""
    return try_divide((total * 100).cast("double"), count * 100)


def rounded_mean(column: str, places: int) -> Column:
    """Aggregate: the exactly rounded mean of a decimal or integer column."""
    return rounded_ratio(F.sum(column), F.count(column), places)


def rounded_mean_of_quotients(quotient: Column | str, places: int) -> Column:
    """Aggregate: the rounded mean of decimal quotients already rounded to 15 or more decimal places.

    Rounding to 15 places first restores exact ties lost to rounding error in the inputs, such as thirds.
    """
    return F.round(F.round(avg(quotient), 15), places)


def sum_where(condition: Column, column: str) -> Column:
    """Aggregate: the sum over rows that match a condition, or 0 if none match."""
    return zero_if_null(F.sum(when(condition, col(column))))


def zero_if_null(column: Column | str) -> Column:
    """Replace null with 0. The literal is a tinyint, so it does not widen the column's type."""
    return coalesce(column, expr("0Y"))
