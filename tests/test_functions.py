import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from portledger.functions import arithmetic
from portledger.functions.dates import between_dates, subtract_months
from portledger.functions.declarations import sector
from portledger.ingest.seeds import build_calendar
from tests.builders import make_df_from_columns


def round_half_up(value: Fraction, places: int) -> Decimal:
    unscaled = int(abs(value) * 10**places + Fraction(1, 2))
    return Decimal(unscaled if value >= 0 else -unscaled).scaleb(-places)


@pytest.mark.parametrize(("digits", "places"), [(15, 2), (12, 3), (5, 2)])
def test_decimal_sum_is_exact_up_to_max_precision(spark, digits, places):
    rng = random.Random(0)
    max_unscaled = 10**digits - 1
    unscaled_values = [max_unscaled, -max_unscaled, 0, -1, None] + [
        rng.randint(-max_unscaled, max_unscaled) for _ in range(20_000)
    ]
    decimal_strings = [
        None if value is None else f"{value}e-{places}" for value in unscaled_values
    ]
    df = make_df_from_columns(
        spark, id=range(len(decimal_strings)), text=decimal_strings
    ).withColumn("x", col("text").cast(f"decimal({digits},{places})"))
    sums_df = df.rollup("id").agg(
        F.sum("x").alias("plain"), arithmetic.decimal_sum("x", places, 25).alias("fast")
    )
    assert sums_df.filter("plain IS DISTINCT FROM fast").collect() == []


def test_percent_change_is_exact_near_rounding_boundary(spark):
    rng = random.Random(1)
    cents = [
        (rng.randrange(-4000, 4000), rng.choice([-2000, -16, 3, 80, 2000]))
        for _ in range(300)
    ]
    cents += [(10005 * 10**15 + offset, 10**19) for offset in (-1, 0, 1)]
    df = make_df_from_columns(
        spark,
        now=(f"{current}e-2" for current, _ in cents),
        before=(f"{prior}e-2" for _, prior in cents),
    )
    pct_change = arithmetic.percent_change(
        *(col(name).cast("decimal(25,2)") for name in df.columns)
    )
    expected = [
        round_half_up(Fraction(100 * (current - prior), prior), 1)
        for current, prior in cents
    ]
    assert [row[0] for row in df.select(pct_change).collect()] == expected


@pytest.mark.parametrize("places", [1, 2])
def test_percentage_rounds_half_up(spark, places):
    counts = [
        (part, whole) for whole in (1, 3, 32, 80, 160) for part in range(whole + 1)
    ] + [(10**13, 3 * 10**13)]
    df = make_df_from_columns(
        spark, part=(part for part, _ in counts), whole=(whole for _, whole in counts)
    )
    percentages = df.select(
        arithmetic.percentage(col("part"), col("whole"), places)
    ).collect()
    assert [row[0] for row in percentages] == [
        round_half_up(Fraction(100 * part, whole), places) for part, whole in counts
    ]


def test_division_by_zero_returns_null(spark):
    one, zero = lit(1), lit(0)
    quotients = arithmetic.percentage(zero, zero, 2), arithmetic.rounded_ratio(
        one, zero, 2
    )
    assert tuple(spark.range(1).select(*quotients).first()) == (None, None)


def test_rounded_mean_avoids_double_rounding(spark):
    df = spark.range(20_001).selectExpr(
        "cast(if(id < 10000, 0.01, 0) AS decimal(5,2)) AS x"
    )
    assert df.agg(arithmetic.rounded_mean("x", 2)).first()[0] == 0


def test_mean_of_repeating_quotients_rounds_up_at_midpoint(spark):
    df = make_df_from_columns(spark, value=["0.01", "0.01", "0.01", "0.03"])
    quotient = expr("cast(value AS decimal(15,2)) / cast(3 AS decimal(12,3))")
    assert df.agg(arithmetic.rounded_mean_of_quotients(quotient, 2)).first()[
        0
    ] == Decimal("0.01")


def test_sector_requires_two_digit_chapter(spark):
    expected = {
        "01": "Agricultural & Food Products",
        "15": "Agricultural & Food Products",
        "78": "Base Metals",
    }
    expected |= {"71": "Precious Metals & Stones"} | dict.fromkeys(
        ["00", "16", "77", "8", "1", "0A", "08 "], "Other"
    )
    assert (
        dict(
            make_df_from_columns(spark, chapter=expected)
            .select("chapter", sector("chapter"))
            .collect()
        )
        == expected
    )


def test_calendar_uses_iso_weeks_and_october_fiscal_year_start(spark):
    rows_by_date = {
        row.full_date: row
        for row in build_calendar(spark, date(2022, 1, 1), date(2022, 12, 31)).collect()
    }
    jan_1 = rows_by_date[date(2022, 1, 1)]
    oct_1 = rows_by_date[date(2022, 10, 1)]
    assert (jan_1.week, jan_1.day_of_week, jan_1.day_name) == (52, 6, "Saturday ")
    assert (
        jan_1.fiscal_year,
        oct_1.fiscal_year,
        rows_by_date[date(2022, 9, 30)].fiscal_year,
    ) == (2022, 2023, 2022)
    assert [
        rows_by_date[date(2022, month, 1)].fiscal_quarter for month in (1, 4, 7, 10)
    ] == [1, 2, 3, 1]


def test_calendar_supports_four_fiscal_quarters(spark):
    calendar_df = build_calendar(
        spark, date(2022, 1, 1), date(2022, 12, 31), four_fiscal_quarters=True
    )
    assert dict(
        calendar_df.select("quarter", "fiscal_quarter").distinct().collect()
    ) == {1: 2, 2: 3, 3: 4, 4: 1}


def test_trailing_period_start_is_clamped_to_month_end(spark):
    df = make_df_from_columns(spark, date_key=[20230227, 20230228, 99991231])
    recent_df = df.filter(between_dates(subtract_months(date(2024, 2, 29), 12)))
    assert [row.date_key for row in recent_df.collect()] == [20230228, 99991231]


def test_mean_of_quotients_rounds_down_just_below_midpoint(spark):
    quotient = expr("4999999.99::decimal(15,2) / 999999998.001::decimal(12,3)")
    assert (
        spark.range(1).agg(arithmetic.rounded_mean_of_quotients(quotient, 2)).first()[0]
        == 0
    )
