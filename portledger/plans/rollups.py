"""Fact table aggregates shared by marts and summaries.

Summaries use raw measures and marts use cleaned ones, so rollups contain both. A job that builds one table computes
only the measures it selects. A job that builds several uses `MaterializedRollups` to compute each rollup once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr

from portledger.functions.declarations import unit_value
from portledger.functions.measures import CLEAN_PREFIX, mean, sum_measure
from portledger.operators import bitmaps
from portledger.operators.aggregates import merge_partial_totals, summarize
from portledger.plans.staging import AMOUNT_COLUMNS, cleaning_rules
from portledger.scratch import materialize
from portledger.session import run_concurrently
from portledger.sources.star import Star

_DISTINCT_COUNT_COLUMNS = {
    "distinct_importers": "importer_key",
    "distinct_exporters": "exporter_key",
    "distinct_commodities": "commodity_key",
    "distinct_routes": "route_key",
}
# Distinct counts published per grouping key. Cleaning never changes keys, so the raw and cleaned layers share them.
DISTINCT_COUNTS_BY_KEY = {
    "date_key": ("distinct_importers", "distinct_exporters", "distinct_commodities"),
    "commodity_key": ("distinct_importers", "distinct_exporters"),
    "importer_key": ("distinct_commodities", "distinct_routes"),
    "route_key": ("distinct_importers", "distinct_commodities"),
}


def day_totals(declarations: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute re-aggregatable sums, counts and maxima by date key and `extra_keys`. The extra keys may be null."""
    raw_sums = {
        f"total_{column}": sum_measure(column)
        for column in (*AMOUNT_COLUMNS, "risk_score")
    }
    measure_columns = (*AMOUNT_COLUMNS, "statistical_value", "risk_score")
    clean_sums = {
        f"{CLEAN_PREFIX}total_{column}": sum_measure(CLEAN_PREFIX + column)
        for column in measure_columns
    }
    stats = {
        "total_declarations": count("*"),
        "flagged_count": count_if("is_flagged"),
        "valued_count": count("declared_value"),
        "scored_count": count("risk_score"),
        f"{CLEAN_PREFIX}high_risk_count": expr(
            f"count_if({CLEAN_PREFIX}risk_level = 'HIGH')"
        ),
        f"{CLEAN_PREFIX}critical_risk_count": expr(
            f"count_if({CLEAN_PREFIX}risk_level = 'CRITICAL')"
        ),
        "max_risk_score": F.max("risk_score"),
        f"{CLEAN_PREFIX}max_risk_score": F.max(f"{CLEAN_PREFIX}risk_score"),
    }
    grouped = (
        _with_cleaned_columns(declarations)
        .filter("date_key IS NOT NULL")
        .groupBy("date_key", *extra_keys)
    )
    return grouped.agg(
        *(
            measure.alias(name)
            for name, measure in (stats | raw_sums | clean_sums).items()
        )
    )


def _with_cleaned_columns(declarations: DataFrame) -> DataFrame:
    return declarations.withColumns(
        {CLEAN_PREFIX + name: rule for name, rule in cleaning_rules().items()}
    )


class Rollups(Star):
    """A star schema with rollups that are recomputed on each use."""

    def __init__(self, star: Star):
        self._star = star

    @staticmethod
    def of(star: Star) -> Rollups:
        return star if isinstance(star, Rollups) else Rollups(star)

    def read(self, name: str) -> DataFrame:
        return self._star.read(name)

    def by_day(self) -> DataFrame:
        return day_totals(self.fact)

    def by_day_and_level(self) -> DataFrame:
        return day_totals(self.fact, "risk_level")

    def by_commodity(self) -> DataFrame:
        measures = {}
        for prefix in ("", CLEAN_PREFIX):
            measures |= {
                f"{prefix}total_declared_value": sum_measure(f"{prefix}declared_value"),
                f"{prefix}total_weight_kg": sum_measure(f"{prefix}weight_kg"),
                f"{prefix}avg_unit_value": avg(unit_value(prefix)),
                f"{prefix}avg_risk_score": mean(f"{prefix}risk_score"),
            }
        return summarize(
            _with_cleaned_columns(self.fact),
            ["commodity_key"],
            total_declarations=count("*"),
            flagged_count=count_if("is_flagged"),
            first_seen_date_key=F.min("date_key"),
            last_seen_date_key=F.max("date_key"),
            **measures,
        )

    def variety(self, key: str) -> DataFrame:
        """Return the distinct counts listed in `DISTINCT_COUNTS_BY_KEY`, grouped by `key`."""
        bitmap_df = bitmaps.collect_bitmaps(
            self.fact,
            [key],
            map(_DISTINCT_COUNT_COLUMNS.get, DISTINCT_COUNTS_BY_KEY[key]),
        )
        return bitmaps.bitmap_cardinalities(
            bitmap_df, [key], DISTINCT_COUNTS_BY_KEY[key]
        )


class MaterializedRollups(Rollups):
    """Rollups that are materialized once, with the distinct counts for all keys computed in a single pass."""

    _PAIRS = [
        (key, name) for key, names in DISTINCT_COUNTS_BY_KEY.items() for name in names
    ]

    def __init__(self, star: Star):
        super().__init__(star)
        stack_args = ", ".join(
            f"{index}, {key}, {_DISTINCT_COUNT_COLUMNS[name]}"
            for index, (key, name) in enumerate(self._PAIRS)
        )
        distinct_counts = (
            self.fact.selectExpr(
                f"stack({len(self._PAIRS)}, {stack_args}) AS (which, key, value)"
            )
            .groupBy("which", "key", bitmaps.word_index("value"))
            .agg(bitmaps.bitmap_word_agg("value"))
            .groupBy("which", "key")
            .agg(expr("sum(bit_count(bits)) AS count"))
        )
        rollups = super().by_day_and_level(), super().by_commodity(), distinct_counts
        self._days, self._commodities, self._counts = run_concurrently(
            distinct_counts.sparkSession, materialize, rollups
        )

    def by_day(self) -> DataFrame:
        max_columns = [name for name in self._days.columns if "max_" in name]
        return merge_partial_totals(
            [self._days.drop("risk_level")], "date_key", greatest=max_columns
        )

    def by_day_and_level(self) -> DataFrame:
        return self._days

    def by_commodity(self) -> DataFrame:
        return self._commodities

    def variety(self, key: str) -> DataFrame:
        names_by_index = {
            self._PAIRS.index((key, name)): name for name in DISTINCT_COUNTS_BY_KEY[key]
        }
        count_exprs = (
            expr(f"sum(if(which = {index}, count, 0)) AS {name}")
            for index, name in names_by_index.items()
        )
        return (
            self._counts.filter(col("which").isin(*names_by_index))
            .groupBy(col("key").alias(key))
            .agg(*count_exprs)
        )
