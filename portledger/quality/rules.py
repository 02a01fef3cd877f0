"""Count and list data quality rule violations.

All row rules on a table share one scan. Value count and foreign key rules pre-aggregate by value before the
shuffle, so a heavily skewed value contributes only one row per task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from portledger.operators.joins import lookup, union_all
from portledger.schema import MAX_SCORE, MIN_SCORE, RISK_LEVELS
from portledger.sources.star import Frames, Star

# Nulls do not match either predicate, so they are not counted as violations.
SCORE_OUT_OF_RANGE = f"risk_score NOT BETWEEN {MIN_SCORE} AND {MAX_SCORE}"
UNKNOWN_RISK_LEVEL = f"risk_level NOT IN {RISK_LEVELS}"

Label = tuple[str, ...]


class QualityFailure(Exception):
    """Raised when at least one quality check or model test fails."""


@dataclass(frozen=True)
class RowRule:
    """A rule violated by each row that matches the SQL predicate `broken_when`."""

    table: str
    broken_when: str


@dataclass(frozen=True)
class ValueRule:
    """A rule violated by each value of `column` that occurs in at least `times` rows matching the filter `among`."""

    table: str
    column: str
    times: int
    among: str = "true"


@dataclass(frozen=True)
class ParentRule:
    """A rule violated by each row that matches the filter `among` and whose `key` is not in the `parent` table.

    The referenced column is `parent_key`, which defaults to `key`. It may contain nulls and duplicates.
    """

    table: str
    key: str
    parent: str
    among: str = "true"
    parent_key: str | None = None

    def parent_values(self, star: Star) -> DataFrame:
        return star.read(self.parent).select(
            col(self.parent_key or self.key).alias(self.key)
        )


Rule = RowRule | ValueRule | ParentRule


def find_violating_rows(
    star: Star, rules: Mapping[str, RowRule], label_column: str
) -> DataFrame:
    """Return each violating row once per rule it violates, with the rule name in `label_column`."""
    (table,) = {rule.table for rule in rules.values()}
    violation_exprs = ", ".join(
        f"if({rule.broken_when}, {_sql_string_literal(name)}, NULL)"
        for name, rule in rules.items()
    )
    return (
        star.read(table)
        .filter(" OR ".join(f"({rule.broken_when})" for rule in rules.values()))
        .selectExpr(
            f"explode(array_compact(array({violation_exprs}))) AS {label_column}", "*"
        )
    )


def find_violating_values(star: Star, rule: ValueRule) -> DataFrame:
    """Return the values that violate `rule`, with their row counts in `n_records`."""
    value_counts = (
        star.read(rule.table)
        .filter(rule.among)
        .groupBy(rule.column)
        .agg(count("*").alias("n_records"))
    )
    return value_counts.filter(col("n_records") >= rule.times)


def find_orphans(star: Star, rule: ParentRule) -> DataFrame:
    """Return the rows with no matching parent key. The table's first column should be a row identifier."""
    child_df = star.read(rule.table).filter(rule.among)
    parent_keys = rule.parent_values(star).distinct()
    return lookup(
        child_df, parent_keys, rule.key, "left_anti", spread_by=child_df.columns[:1]
    )


def count_violations(
    star: Star, rules: Mapping[Label, Rule], label_columns: Sequence[str]
) -> DataFrame:
    """Return one row per rule, with its label in `label_columns` and a `violations` count that may be 0."""
    count_fns = {
        RowRule: _count_row_violations,
        ValueRule: _count_value_violations,
        ParentRule: _count_orphans,
    }
    table_names = {
        name
        for rule in rules.values()
        for name in (rule.table, getattr(rule, "parent", rule.table))
    }
    tables = Frames(**{name: star.read(name) for name in table_names})
    rule_groups = defaultdict(dict)
    for label, rule in rules.items():
        rule_groups[type(rule), _rule_group_key(tables, rule)][label] = rule
    count_dfs = [
        count_fns[rule_type](tables, group)
        for (rule_type, _), group in rule_groups.items()
    ]
    return union_all(count_dfs).toDF(*label_columns, "violations")


def _rule_group_key(star: Star, rule: Rule) -> tuple:
    """Return the key for batching rules of the same type: the scanned table, the shuffled data type, or both."""
    if isinstance(rule, RowRule):
        return (rule.table,)
    dtypes = dict(star.read(rule.table).dtypes)
    return (
        (dtypes.get(rule.column),)
        if isinstance(rule, ValueRule)
        else (rule.table, dtypes.get(rule.key))
    )


def _count_row_violations(star: Star, rules: Mapping[Label, RowRule]) -> DataFrame:
    (table,) = {rule.table for rule in rules.values()}
    return _aggregate_by_label(
        star.read(table),
        {label: f"count_if({rule.broken_when})" for label, rule in rules.items()},
    )


def _count_value_violations(star: Star, rules: Mapping[Label, ValueRule]) -> DataFrame:
    value_dfs, count_exprs = [], {}
    for index, (label, rule) in enumerate(rules.items()):
        filtered_df = star.read(rule.table).filter(rule.among)
        value_dfs.append(
            filtered_df.selectExpr(f"{index} AS rule", f"{rule.column} AS value")
        )
        count_exprs[label] = f"count_if(rule = {index} AND count >= {rule.times})"
    return _aggregate_by_label(
        union_all(value_dfs).groupBy("rule", "value").count(), count_exprs
    )


def _count_orphans(star: Star, rules: Mapping[Label, ParentRule]) -> DataFrame:
    (table,) = {rule.table for rule in rules.values()}
    indexed_rules = list(enumerate(rules.values()))
    stack_args = ", ".join(
        f"{index}, {rule.key}, {rule.among}" for index, rule in indexed_rules
    )
    stacked_df = star.read(table).selectExpr(
        f"stack({len(rules)}, {stack_args}) AS (rule, value, applies)"
    )
    parent_keys = union_all(
        rule.parent_values(star).selectExpr(f"{index} AS rule", f"{rule.key} AS value")
        for index, rule in indexed_rules
    )
    value_counts = stacked_df.filter("applies").groupBy("rule", "value").count()
    # Avoid an anti-join: Spark would push it below the aggregation and send all rows of a skewed key to one task.
    joined_df = value_counts.join(
        parent_keys.distinct().withColumn("is_known", lit(True)),
        ["rule", "value"],
        "left",
    )
    count_exprs = {
        label: f"coalesce(sum(count) FILTER (WHERE rule = {index}), 0)"
        for index, label in enumerate(rules)
    }
    return _aggregate_by_label(joined_df.filter("is_known IS NULL"), count_exprs)


def _aggregate_by_label(df: DataFrame, agg_exprs: Mapping[Label, str]) -> DataFrame:
    struct_exprs = ", ".join(
        f"struct({', '.join(map(_sql_string_literal, label))}, {expr})"
        for label, expr in agg_exprs.items()
    )
    return df.selectExpr(f"array({struct_exprs}) AS counts").selectExpr(
        "inline(counts)"
    )


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def require_pass(results: DataFrame) -> None:
    """Raise `QualityFailure` if `passed` is false for any row of a quality report or test suite."""
    failures = results.filter("NOT passed").collect()
    if failures:
        lines = (
            " ".join(value for value in row if isinstance(value, str))
            for row in failures
        )
        raise QualityFailure(f"{len(failures)} failed:\n" + "\n".join(lines))
