"""Aggregates over a group of declarations. All ignore nulls."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, count, count_if, expr

from portledger.functions.arithmetic import (
    decimal_sum,
    combine_split_sum,
    mean_from_total,
    percentage,
    rounded_ratio,
    split_sum_exprs,
)

# Prefix for the cleaned columns when a DataFrame has both raw and cleaned measures.
CLEAN_PREFIX = "clean_"

# The decimal (scale, precision) of each measure's total.
_TOTAL_TYPES = {
    "declared_value": (2, 25),
    "statistical_value": (2, 25),
    "weight_kg": (3, 22),
    "duty_amount": (2, 22),
    "tax_amount": (2, 22),
    "risk_score": (2, 18),
}


def sum_measure(measure: str, where: str | None = None) -> Column:
    """Return the exact sum of a measure, optionally filtered by the SQL predicate `where`."""
    return decimal_sum(
        f"if({where}, {measure}, NULL)" if where else measure,
        *_TOTAL_TYPES[measure.removeprefix(CLEAN_PREFIX)],
    )


def partial_totals(*measures: str) -> dict[str, Column]:
    """Return partial sums as named integer columns that are cheap to re-aggregate. Decode with `finalize_total`."""
    return {
        f"{measure}_{suffix}": expr(agg_expr)
        for measure in measures
        for suffix, agg_expr in zip(
            ("high", "low"), split_sum_exprs(measure, _TOTAL_TYPES[measure][0])
        )
    }


def finalize_total(measure: str) -> Column:
    return combine_split_sum(
        f"{measure}_high", f"{measure}_low", *_TOTAL_TYPES[measure]
    )


def mean(measure: str) -> Column:
    """Return the unrounded mean as a double."""
    return mean_from_total(sum_measure(measure), count(measure))


def rounded_mean_score() -> Column:
    return rounded_ratio(sum_measure("risk_score"), count("risk_score"), 2).cast(
        "decimal(5,2)"
    )


def flagged_percentage(places: int) -> Column:
    return percentage(count_if("is_flagged"), count("*"), places)


def count_risk_level(level: str) -> Column:
    return count_if(col("risk_level") == level)
