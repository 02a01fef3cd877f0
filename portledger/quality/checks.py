"""Quality checks on the tables as they are stored.

Nulls are not spared here: a null foreign key is an orphan, and several nulls are a repeated value. To run
checks of your own, build them with the four functions below and pass them to `run_checks`.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, count, count_if, struct

from portledger.plans.publishing import PublishedStar
from portledger.quality.rules import (
    UNKNOWN_RISK_LEVEL,
    SCORE_OUT_OF_RANGE,
    ParentRule,
    RowRule,
    Rule,
    ValueRule,
    count_violations,
)
from portledger.schema import COMMODITIES, DATES, EXPORTERS, FACT, IMPORTERS, POSTS
from portledger.sources.star import Star

COMPLETENESS, UNIQUENESS, REFERENTIAL, RANGE = CATEGORIES = (
    "completeness",
    "uniqueness",
    "referential",
    "range",
)


@dataclass(frozen=True)
class Check:
    """A named rule. `unit` is what its violations are called in the report."""

    category: str
    name: str
    unit: str
    rule: Rule


def not_null(table: str, column: str) -> Check:
    return Check(
        COMPLETENESS,
        f"{table}.{column}",
        "NULL(s)",
        RowRule(table, f"{column} IS NULL"),
    )


def unique(table: str, column: str) -> Check:
    return Check(
        UNIQUENESS,
        f"{table}.{column}",
        "duplicate group(s)",
        ValueRule(table, column, times=2),
    )


def has_parent(
    table: str, key: str, parent: str, parent_key: str | None = None
) -> Check:
    rule = ParentRule(table, key, parent, parent_key=parent_key)
    return Check(
        REFERENTIAL, f"{table}.{key} -> {parent}.{parent_key or key}", "orphan(s)", rule
    )


def in_range(table: str, expectation: str, unit: str, broken_when: str) -> Check:
    return Check(RANGE, f"{table}.{expectation}", unit, RowRule(table, broken_when))


def parse_checks(descriptions: Iterable[Mapping[str, str]]) -> list[Check]:
    """Checks from plain data, such as a JSON file. Each names a function above as `check`, beside its arguments."""
    builders = {
        build.__name__: build for build in (not_null, unique, has_parent, in_range)
    }

    def described(check: str, **arguments: str) -> Check:
        if check not in builders:
            raise ValueError(
                f"{check!r} is no kind of check; choose from {', '.join(builders)}"
            )
        return builders[check](**arguments)

    return [described(**description) for description in descriptions]


# The columns that must never be null.
REQUIRED_COLUMNS = {
    FACT.name: (
        "declaration_no",
        "date_key",
        "importer_key",
        "exporter_key",
        "commodity_key",
        "route_key",
        "declared_value",
        "weight_kg",
        "risk_score",
        "risk_level",
    ),
    IMPORTERS.name: ("importer_id", "importer_name"),
    EXPORTERS.name: ("exporter_id", "exporter_name"),
    COMMODITIES.name: ("hs_code", "description"),
    DATES.name: ("full_date",),
}

STANDARD_CHECKS = (
    *(
        not_null(table, column)
        for table, columns in REQUIRED_COLUMNS.items()
        for column in columns
    ),
    *(
        unique(table.name, *table.unique_keys[0])
        for table in (FACT, IMPORTERS, EXPORTERS, COMMODITIES, POSTS, DATES)
    ),
    *(has_parent(FACT.name, key, parent) for key, parent in FACT.foreign_keys.items()),
    in_range(FACT.name, "risk_score IN [0,100]", "out-of-range", SCORE_OUT_OF_RANGE),
    in_range(FACT.name, "declared_value >= 0", "negative", "declared_value < 0"),
    in_range(FACT.name, "weight_kg >= 0", "negative", "weight_kg < 0"),
    in_range(FACT.name, "risk_level valid enum", "invalid", UNKNOWN_RISK_LEVEL),
)


def standard_checks(*categories: str) -> list[Check]:
    if unknown := set(categories) - set(CATEGORIES):
        raise ValueError(
            f"no check category {', '.join(sorted(unknown))}; choose from {', '.join(CATEGORIES)}"
        )
    return [
        check
        for check in STANDARD_CHECKS
        if check.category in (categories or CATEGORIES)
    ]


def run_checks(star: Star, checks: Iterable[Check]) -> DataFrame:
    """One row per check: whether it `passed`, a `detail` for people, and its number of `violations`.

    Checks may name models and summaries too. All are run, whatever fails; `require_pass` turns the result into a gate.
    """
    rules = {(check.category, check.name, check.unit): check.rule for check in checks}
    if not rules:
        raise ValueError("there is no check to run")
    return count_violations(
        PublishedStar(star), rules, ["category", "name", "unit"]
    ).selectExpr(
        "category",
        "name",
        "violations = 0 AS passed",
        "if(violations = 0, 'OK', violations || ' ' || unit) AS detail",
        "violations",
    )


def quality_report(
    star: Star, categories: Iterable[str] = CATEGORIES, verbose: bool = False
) -> DataFrame:
    """The failed checks of the chosen categories, or all if `verbose`, each with the whole run's totals.

    Pass the result to `require_pass` to use it as a gate.
    """
    run = run_checks(star, standard_checks(*categories)).agg(
        collect_list(struct("*")).alias("checks"),
        count("*").alias("total_checks"),
        count_if("passed").alias("passed_checks"),
    )
    report = run.selectExpr(
        "inline(array_sort(checks))",
        "total_checks",
        "passed_checks",
        "total_checks - passed_checks AS failed_checks",
        "total_checks = passed_checks AS run_passed",
    )
    return report if verbose else report.filter("NOT passed")
