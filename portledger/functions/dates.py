"""Calendar attributes and date range filters on the `yyyyMMdd` date key."""

from __future__ import annotations

from calendar import monthrange
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_format,
    dayofmonth,
    lit,
    quarter,
    rpad,
    weekofyear,
    when,
)

FISCAL_YEAR_FIRST_MONTH = 10
# Month and day names are padded with spaces to the length of "September" and "Wednesday".
NAME_WIDTH = 9


def date_key(date_col: Column) -> Column:
    return (
        F.year(date_col).cast("bigint") * 10_000
        + F.month(date_col) * 100
        + dayofmonth(date_col)
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal that is independent of time zone settings."""
    return lit(timestamp.replace(tzinfo=None).isoformat(" ")).cast("timestamp_ntz")


def fiscal_quarter(date_col: Column, four_quarters: bool = False) -> Column:
    """Return the fiscal period: 1 for October to March, 2 for April to June and 3 for July to September.

    With `four_quarters`, the fiscal year is split into four three-month quarters instead.
    """
    if four_quarters:
        return quarter(date_col) % 4 + 1
    return when(F.month(date_col) >= FISCAL_YEAR_FIRST_MONTH, 1).otherwise(
        quarter(date_col)
    )


def calendar_attributes(
    date_col: Column, four_fiscal_quarters: bool = False
) -> dict[str, Column]:
    """Return the date dimension columns for a date. Weeks and weekdays follow ISO 8601."""
    weekday = F.weekday(date_col) + 1
    return {
        "date_key": date_key(date_col),
        "full_date": date_col,
        "year": F.year(date_col),
        "quarter": quarter(date_col),
        "month": F.month(date_col),
        "month_name": rpad(date_format(date_col, "MMMM"), NAME_WIDTH, " "),
        "week": weekofyear(date_col),
        "day_of_month": dayofmonth(date_col),
        "day_of_week": weekday,
        "day_name": rpad(date_format(date_col, "EEEE"), NAME_WIDTH, " "),
        "is_weekend": weekday > 5,
        "is_holiday": lit(False),
        "fiscal_year": F.year(add_months(date_col, 13 - FISCAL_YEAR_FIRST_MONTH)),
        "fiscal_quarter": fiscal_quarter(date_col, four_fiscal_quarters),
    }


def subtract_months(base_date: date, months: int) -> date:
    """Subtract months from a date, clamping the day to the end of the resulting month."""
    year, month = divmod(12 * base_date.year + base_date.month - 1 - months, 12)
    return date(year, month + 1, min(base_date.day, monthrange(year, month + 1)[1]))


def between_dates(start: date, end: date | None = None) -> Column:
    """Return an inclusive date range predicate, open-ended if `end` is omitted. It is pushed down to the scan."""
    is_on_or_after_start = col("date_key") >= int(f"{start:%Y%m%d}")
    return (
        is_on_or_after_start & (col("date_key") <= int(f"{end:%Y%m%d}"))
        if end
        else is_on_or_after_start
    )
