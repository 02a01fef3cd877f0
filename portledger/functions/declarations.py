"""Cleaning rules and derived columns for declarations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    trim,
    try_divide,
    upper,
    when,
)

from portledger.schema import MAX_SCORE, MIN_SCORE

CLEARED = "CLEARED"
# A declaration is late if it arrives more than this many days after its date.
LATE_THRESHOLD_DAYS = 7

# Economic sectors by inclusive range of Harmonized System chapters.
SECTOR_CHAPTERS = (
    ("01", "15", "Agricultural & Food Products"),
    ("25", "27", "Mineral Products & Fuels"),
    ("28", "38", "Chemical & Pharmaceutical"),
    ("50", "63", "Textiles & Apparel"),
    ("71", "71", "Precious Metals & Stones"),
    ("72", "76", "Base Metals"),
    ("78", "83", "Base Metals"),
    ("84", "85", "Machinery & Electronics"),
    ("86", "89", "Transport Equipment"),
)
OTHER_SECTOR = "Other"


def clean_code(column: str) -> Column:
    """Trim surrounding spaces and convert to upper case. Tabs are not trimmed."""
    return upper(trim(column))


def clean_amount(column: str) -> Column:
    """Replace a negative or null amount with 0."""
    return expr(f"greatest({column}, 0BD)")


def clean_score() -> Column:
    """Clamp the risk score to its valid range, replacing null with the minimum."""
    return expr(f"least(greatest(risk_score, {MIN_SCORE}BD), {MAX_SCORE}BD)")


def clean_flag() -> Column:
    return coalesce("is_flagged", lit(False))


def was_inspected() -> Column:
    """Return whether an inspection result is recorded. Expects cleaned rows; never null."""
    return coalesce("inspection_result", lit("")) != ""


def has_finding() -> Column:
    """Return whether an inspection result other than `CLEARED` is recorded. Expects cleaned rows; never null."""
    return ~coalesce("inspection_result", lit("")).isin("", CLEARED)


def has_unit_value() -> Column:
    """Return whether value and weight are both positive, so that their ratio is a valid unit price."""
    return (col("declared_value") > 0) & (col("weight_kg") > 0)


def unit_value(prefix: str = "") -> Column:
    """Return the declared value per kilogram from the columns with the given prefix, or null for a zero weight."""
    return try_divide(
        col(f"{prefix}declared_value").cast("double"),
        col(f"{prefix}weight_kg").cast("double"),
    )


def duty_at_rate(value: Column, rate_percent: Column) -> Column:
    """Return the duty on a value, rounded exactly to two decimal places."""
    return F.round(value * rate_percent * expr("0.01"), 2)


def sector(hs_chapter: str) -> Column:
    """Map a tariff chapter to its economic sector. Anything but exactly two digits maps to `OTHER_SECTOR`."""
    chapter = col(hs_chapter)
    label = when(~chapter.rlike(r"\A[0-9]{2}\z"), OTHER_SECTOR)
    for first_chapter, last_chapter, sector_name in SECTOR_CHAPTERS:
        label = label.when(chapter.between(first_chapter, last_chapter), sector_name)
    return label.otherwise(OTHER_SECTOR)
