"""Query entry points that run data quality checks and model tests on a snapshot directory."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from portledger.quality import checks, duplicates, model_tests, reconcile, volumes
from portledger.quality.rules import QualityFailure, require_pass
from portledger.scratch import checkpoint
from portledger.sources.star import Snapshot

logger = logging.getLogger(__name__)

# Checks the registry team monitors in addition to the standard ones.
REGISTRY_CHECKS = (
    checks.not_null("dim_importer", "tax_id"),
    checks.unique("dim_importer", "tax_id"),
    checks.has_parent(
        "dim_commodity_enriched", "last_seen_date_key", "dim_date", "date_key"
    ),
    checks.has_parent(
        "dim_route", "origin_country_name", "dim_exporter", "country_name"
    ),
    checks.has_parent("dim_importer", "country_code", "dim_route", "dest_country_code"),
    checks.has_parent("dim_importer", "importer_key", "fact_declarations"),
)


def dq_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each required column."""
    return checks.run_checks(
        Snapshot(spark, data_dir), checks.standard_checks(checks.COMPLETENESS)
    )


def dq_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicated values of each natural key."""
    return checks.run_checks(
        Snapshot(spark, data_dir), checks.standard_checks(checks.UNIQUENESS)
    )


def dq_referential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the declarations with no matching dimension row, for each foreign key."""
    return checks.run_checks(
        Snapshot(spark, data_dir), checks.standard_checks(checks.REFERENTIAL)
    )


def dq_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-range risk scores, negative values and weights, and unknown risk levels."""
    return checks.run_checks(
        Snapshot(spark, data_dir), checks.standard_checks(checks.RANGE)
    )


def dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of all standard checks, with run-level totals and overall pass/fail status."""
    return checks.quality_report(Snapshot(spark, data_dir), verbose=True)


def dq_custom_checks(
    spark: SparkSession,
    data_dir: str,
    own_checks: Sequence[checks.Check] = REGISTRY_CHECKS,
    strict: bool = False,
) -> DataFrame:
    """Run custom checks and return the results. If any fail, log an error, or raise `QualityFailure` if `strict`."""
    results = checkpoint(checks.run_checks(Snapshot(spark, data_dir), own_checks))
    try:
        require_pass(results)
    except QualityFailure as exc:
        if strict:
            raise
        logger.error("%s", exc)
    return results


def model_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of all model tests on the staging view and the marts."""
    return model_tests.run_model_tests(Snapshot(spark, data_dir))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged declarations with a null in a required column."""
    return model_tests.missing_values(Snapshot(spark, data_dir))


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate key values in each model."""
    return model_tests.repeated_keys(Snapshot(spark, data_dir))


def unknown_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged declarations whose date or importer key has no matching dimension row."""
    return model_tests.unknown_keys(Snapshot(spark, data_dir))


def unexpected_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk levels that are not among the four accepted values after cleaning."""
    return model_tests.unexpected_levels(Snapshot(spark, data_dir))


def negative_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and staged declarations with a negative value, weight or duty."""
    return model_tests.negative_amounts(Snapshot(spark, data_dir))


def invalid_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and staged declarations with an out-of-range risk score or an unknown risk level."""
    return model_tests.invalid_risk(Snapshot(spark, data_dir))


def reconcile_raw_and_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the differences between raw and staged declarations by month."""
    return reconcile.reconcile_raw_and_staged(Snapshot(spark, data_dir))


def repeated_declarations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate declarations stored under a new id, with the columns that differ from the original."""
    return duplicates.repeated_declarations(Snapshot(spark, data_dir))


def daily_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customs post's daily volume with previous weeks to detect missing or duplicate loads."""
    return volumes.daily_volume_check(Snapshot(spark, data_dir))
