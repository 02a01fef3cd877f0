"""The cleaned staging view of the fact table, used by the marts and most analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, trim

from portledger.functions.declarations import (
    clean_amount,
    clean_code,
    clean_flag,
    clean_score,
)
from portledger.sources.star import Star

STAGING_VIEW = "stg_declarations"

AMOUNT_COLUMNS = ("declared_value", "weight_kg", "duty_amount", "tax_amount")
CODE_COLUMNS = ("risk_level", "inspection_result", "declaration_type", "currency_code")


def cleaning_rules() -> dict[str, Column]:
    """Map each column that staging changes to its cleaning expression over the raw columns.

    A null statistical value falls back to the raw declared value, so it can be negative. Risk score, risk level
    and flag are independent upstream fields; none is derived from another.
    """
    return {
        "declaration_no": trim("declaration_no"),
        "statistical_value": coalesce("statistical_value", "declared_value"),
        "risk_score": clean_score(),
        "is_flagged": clean_flag(),
        **{column: clean_amount(column) for column in AMOUNT_COLUMNS},
        **{column: clean_code(column) for column in CODE_COLUMNS},
    }


def clean(declarations: DataFrame) -> DataFrame:
    """Standardise stored declarations or feed messages, in batch or streaming mode. No rows are dropped."""
    return declarations.withColumns(cleaning_rules())


def staged(star: Star) -> DataFrame:
    """Return the fact table with the cleaning rules applied."""
    return clean(star.fact)
