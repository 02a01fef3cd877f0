"""Inspection planning and monitoring for customs posts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    datediff,
    desc,
    floor,
    least,
    lit,
    min_by,
    percentile,
    shiftright,
    struct,
    try_divide,
    xxhash64,
)

from portledger.functions.arithmetic import percentage, sum_where
from portledger.functions.declarations import (
    LATE_THRESHOLD_DAYS,
    has_finding,
    was_inspected,
)
from portledger.operators.aggregates import summarize
from portledger.operators.dedupe import top_per_key
from portledger.operators.joins import lookup, star_join
from portledger.operators.selection import values_at_rank
from portledger.plans.staging import staged
from portledger.schema import MAX_SCORE
from portledger.sources.star import Star

HIGH_RISK_LEVELS = ("HIGH", "CRITICAL")


def _inspection_counts() -> dict[str, Column]:
    return {
        "declarations": count("*"),
        "flagged_count": count_if("is_flagged"),
        "inspected_count": count_if(was_inspected()),
        "finding_count": count_if(has_finding()),
    }


def inspection_worklist(star: Star, per_post: int = 10) -> DataFrame:
    """Return each post's highest-risk flagged declarations that are not yet inspected, ranked by `priority`.

    Only HIGH and CRITICAL declarations qualify, regardless of age. They are ranked by cleaned risk score
    descending, then declared value descending, then id ascending.
    """
    pending_df = staged(star).filter(
        col("is_flagged") & col("risk_level").isin(*HIGH_RISK_LEVELS) & ~was_inspected()
    )
    priority_order = [desc("risk_score"), desc("declared_value"), "declaration_id"]
    return (
        top_per_key(
            pending_df, ["customs_post_key"], priority_order, per_post, "priority"
        )
        .join(star.posts.select("customs_post_key", "post_code"), "customs_post_key")
        .join(
            star.importers.select("importer_key", "importer_name"),
            "importer_key",
            "left",
        )
        .join(
            star.commodities.select("commodity_key", "hs_code"), "commodity_key", "left"
        )
        .select(
            "customs_post_key",
            "post_code",
            "priority",
            "declaration_id",
            "declaration_no",
            "date_key",
            "risk_level",
            "risk_score",
            "declared_value",
            "importer_name",
            "hs_code",
        )
    )


def customs_post_workload(star: Star) -> DataFrame:
    """Return the monthly volume, peak day and inspection hit rate of each customs post.

    Weekend and holiday volume is also reported separately for staffing. Ties for the peak day go to the earliest date.
    `hit_pct` is the percentage of inspections, flagged or not, with a finding, and is null without inspections.
    """
    daily_df = summarize(
        staged(star), ["customs_post_key", "date_key"], **_inspection_counts()
    )
    return summarize(
        daily_df.join(star.dates, "date_key").join(star.posts, "customs_post_key"),
        ["customs_post_key", "post_code", "year", "month"],
        declarations=F.sum("declarations"),
        off_day_declarations=sum_where(
            col("is_weekend") | col("is_holiday"), "declarations"
        ),
        peak_date=min_by("full_date", struct(-col("declarations"), "full_date")),
        peak_declarations=F.max("declarations"),
        flagged_count=F.sum("flagged_count"),
        inspected_count=F.sum("inspected_count"),
        finding_count=F.sum("finding_count"),
        hit_pct=percentage(F.sum("finding_count"), F.sum("inspected_count"), 2),
    )


def filing_delays(star: Star, late_after_days: int = LATE_THRESHOLD_DAYS) -> DataFrame:
    """Summarize the delay in days between declaration date and warehouse load, per post and month.

    This shows how long late-arriving data keeps changing a month's metrics, and which posts lag. The percentiles
    are exact, and are computed from a histogram of delays rather than from individual declarations.
    """
    grain = ["customs_post_key", "year", "month"]
    enriched_df = star_join(
        star.fact,
        star.dates.select("date_key", "full_date", "year", "month"),
        star.posts.select("customs_post_key"),
    )
    histogram_df = enriched_df.groupBy(
        *grain, datediff("created_at", "full_date").alias("delay")
    ).count()
    return summarize(
        histogram_df,
        grain,
        declarations=F.sum("count"),
        late_count=sum_where(col("delay") > late_after_days, "count"),
        median_delay_days=percentile("delay", 0.5, col("count")),
        p95_delay_days=percentile("delay", 0.95, col("count")),
        max_delay_days=F.max("delay"),
    )


def risk_score_calibration(star: Star, band_width: int = 10) -> DataFrame:
    """Compute the inspection hit rate per year and band of the upstream risk score.

    For a predictive score, `hit_pct` rises with the band. `lift` is the band's hit rate divided by the year's,
    and `findings_captured` is the cumulative share of the year's findings in this band or higher.
    """
    band_start = (
        floor(least("risk_score", lit(MAX_SCORE - 1)) / band_width).cast("int")
        * band_width
    )
    with_year_df = star_join(staged(star), star.dates.select("date_key", "year"))
    bands_df = summarize(
        with_year_df.withColumn("score_from", band_start),
        ["year", "score_from"],
        **_inspection_counts(),
    )

    findings = col("finding_count")
    inspections = col("inspected_count")
    year_window = Window.partitionBy("year")
    yearly_findings = F.sum(findings).over(year_window)
    yearly_hit_rate = try_divide(yearly_findings, F.sum(inspections).over(year_window))
    return bands_df.withColumns(
        {
            "hit_pct": percentage(findings, inspections, 2),
            "lift": try_divide(try_divide(findings, inspections), yearly_hit_rate),
            "findings_captured": try_divide(
                F.sum(findings).over(year_window.orderBy(desc("score_from"))),
                yearly_findings,
            ),
        }
    )


def sample_for_inspection(star: Star, rate: float = 0.02, seed: int = 0) -> DataFrame:
    """Draw a stratified random sample of unflagged declarations: `rate` of each post and month, rounded up.

    Each declaration gets a collision-free hash of its id and `seed` (the `ticket` column), and the lowest hashes
    in each stratum are selected, so the sample is deterministic regardless of row order. Only each stratum's
    cutoff hash is computed, which avoids sorting the strata.
    """
    if not 0 < rate <= 1:
        raise ValueError("the sampling rate must be above 0 and at most 1")

    def sample_size(stratum_size: Column) -> Column:
        return ceil(stratum_size * lit(Decimal(str(rate)))).cast("bigint")

    stratum_keys = ["customs_post_key", "year", "month"]
    eligible_df = star_join(
        staged(star).filter("NOT is_flagged"),
        star.dates.select("date_key", "year", "month"),
        star.posts.select("customs_post_key"),
    ).select(
        "declaration_id",
        *stratum_keys,
        xxhash64(lit(seed), "declaration_id").alias("ticket"),
    )
    cutoffs_df = values_at_rank(
        eligible_df,
        stratum_keys,
        "ticket",
        sample_size,
        first_bin=shiftright("ticket", 58),
    )
    stratum_size = col("size")
    return (
        lookup(eligible_df, cutoffs_df, stratum_keys, "inner")
        .filter("ticket <= upper")
        .select(
            "declaration_id",
            *stratum_keys,
            stratum_size.alias("stratum_rows"),
            sample_size(stratum_size).alias("sample_rows"),
            (stratum_size / sample_size(stratum_size)).alias("sample_weight"),
        )
    )
