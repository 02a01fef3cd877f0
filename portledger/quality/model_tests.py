"""Declarative data tests for the staging view and the marts.

Unlike the checks on stored tables, only the not-null tests report nulls; the unique, relationships and
accepted-values tests ignore them. Tests run against the last published version of a mart, or compute it on
demand if it has never been published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from portledger.operators.joins import union_all
from portledger.plans.publishing import MODELS, PublishedStar
from portledger.plans.staging import STAGING_VIEW
from portledger.quality.checks import REQUIRED_COLUMNS
from portledger.quality.rules import (
    UNKNOWN_RISK_LEVEL,
    SCORE_OUT_OF_RANGE,
    Label,
    ParentRule,
    RowRule,
    Rule,
    ValueRule,
    count_violations,
    find_violating_rows,
    find_violating_values,
    find_orphans,
)
from portledger.schema import FACT
from portledger.sources.star import Star

# Per model, KEY_COLUMNS must be unique and non-null; NOT_NULL_COLUMNS only need to be non-null.
KEY_COLUMNS = {
    STAGING_VIEW: ("declaration_id", "declaration_no"),
    "fct_daily_trade": ("date_key",),
    "dim_commodity_enriched": ("commodity_key", "hs_code"),
}
NOT_NULL_COLUMNS = {
    STAGING_VIEW: (*REQUIRED_COLUMNS[FACT.name], "is_flagged", "currency_code"),
    "fct_daily_trade": ("total_declarations",),
    "fct_risk_summary": ("importer_key", "year", "month"),
    "dim_commodity_enriched": ("commodity_sector",),
}
RELATIONSHIP_KEYS = ("date_key", "importer_key")

NEGATIVE_AMOUNT = "least(declared_value, weight_kg, duty_amount) < 0"
INVALID_RISK = f"{SCORE_OUT_OF_RANGE} OR {UNKNOWN_RISK_LEVEL}"


def _build_model_tests() -> dict[Label, Rule]:
    tests: dict[Label, Rule] = {}
    for model in MODELS:
        keys = KEY_COLUMNS.get(model, ())
        for column in keys:
            tests[model, "unique", column] = ValueRule(
                model, column, times=2, among=f"{column} IS NOT NULL"
            )
        for column in (*keys, *NOT_NULL_COLUMNS[model]):
            tests[model, "not_null", column] = RowRule(model, f"{column} IS NULL")
    view = STAGING_VIEW
    for key in RELATIONSHIP_KEYS:
        tests[view, "relationships", key] = ParentRule(
            view, key, FACT.foreign_keys[key], among=f"{key} IS NOT NULL"
        )
    tests[view, "accepted_values", "risk_level"] = ValueRule(
        view, "risk_level", times=1, among=UNKNOWN_RISK_LEVEL
    )
    tests[view, "assert_positive_values", ""] = RowRule(view, NEGATIVE_AMOUNT)
    tests[view, "assert_valid_risk_scores", ""] = RowRule(view, INVALID_RISK)
    return tests


# Rules keyed by (model, test name, column).
TESTS = _build_model_tests()


def _get_staging_rules(test_name: str) -> dict[str, Rule]:
    """Return the staging view's rules for `test_name`, keyed by column."""
    return {
        column: rule
        for (model, test, column), rule in TESTS.items()
        if (model, test) == (STAGING_VIEW, test_name)
    }


def run_model_tests(star: Star) -> DataFrame:
    """Return each test's `failures` count. Pass the result to `require_pass` to use it as a quality gate."""
    violation_counts = count_violations(
        PublishedStar(star), TESTS, ["model", "test_name", "column_name"]
    )
    return violation_counts.withColumnRenamed("violations", "failures").withColumn(
        "passed", col("failures") == 0
    )


def missing_values(star: Star) -> DataFrame:
    """Return one row per staged declaration and required column that is still null after cleaning."""
    violations = find_violating_rows(
        PublishedStar(star), _get_staging_rules("not_null"), "column_name"
    )
    return violations.select("column_name", "declaration_id", "declaration_no")


def unknown_keys(star: Star) -> DataFrame:
    """Return one row per staged declaration and tested foreign key with no match in its dimension table."""
    models = PublishedStar(star)
    return union_all(
        find_orphans(models, rule).selectExpr(
            f"'{key}' AS column_name", "declaration_id", f"{key} AS missing_key"
        )
        for key, rule in _get_staging_rules("relationships").items()
    )


def repeated_keys(star: Star) -> DataFrame:
    """Return the duplicate key values in each model, with their row counts."""
    models = PublishedStar(star)
    return union_all(
        find_violating_values(models, rule).selectExpr(
            f"'{model}' AS model",
            f"'{column}' AS column_name",
            f"string({column}) AS repeated_value",
            "n_records",
        )
        for (model, test, column), rule in TESTS.items()
        if test == "unique"
    )


def unexpected_levels(star: Star) -> DataFrame:
    """Return the risk levels that are still invalid after cleaning, with their row counts."""
    return find_violating_values(
        PublishedStar(star), _get_staging_rules("accepted_values")["risk_level"]
    )


def _filter_raw_and_staged(star: Star, condition: str, *columns: str) -> DataFrame:
    layers = {"raw": star.fact, "staged": MODELS[STAGING_VIEW](star)}
    return union_all(
        df.filter(condition).select(
            lit(layer).alias("layer"), "declaration_id", "declaration_no", *columns
        )
        for layer, df in layers.items()
    )


def negative_amounts(star: Star) -> DataFrame:
    """Return declarations with a negative value, weight or duty. Cleaning should leave none in the staged layer."""
    return _filter_raw_and_staged(
        star, NEGATIVE_AMOUNT, "declared_value", "weight_kg", "duty_amount"
    )


def invalid_risk(star: Star) -> DataFrame:
    """Return raw and staged declarations with an out-of-range risk score or an unknown risk level."""
    return _filter_raw_and_staged(star, INVALID_RISK, "risk_score", "risk_level")
