"""Helpers for epoch days and epoch timestamps. All results are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealwake.catalog import TableSpec

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def epoch_millis(dt: datetime) -> int:
    return (as_utc(dt) - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(milliseconds=1)


def to_epoch_day(day: date) -> int:
    """Return the number of days since 1970-01-01."""
    return (day - date(1970, 1, 1)).days


def epoch_days_to_dates(table: TableSpec) -> dict[str, Column]:
    """Return ``withColumns`` expressions that convert a table's epoch days to dates."""
    return {name: F.date_from_unix_date(name) for name in table.date_columns}


def dates_to_epoch_days(table: TableSpec) -> dict[str, Column]:
    """Return ``withColumns`` expressions that convert a table's dates to epoch days."""
    return {name: F.unix_date(name) for name in table.date_columns}


def calendar_parts(date_col: Column) -> dict[str, Column]:
    """Return ``withColumns`` expressions for the attributes of a date dimension."""
    return {
        "year": F.year(date_col),
        "month": F.month(date_col),
        "day": F.dayofmonth(date_col),
        "quarter": F.quarter(date_col),
        "day_of_week": F.date_format(date_col, "EEEE"),
    }


def period_number(ts_ms: Column, period_ms: int) -> Column:
    """Return the number of whole periods from the epoch to ``ts_ms``, rounding down even before 1970."""
    return F.call_function(
        "div", ts_ms - F.pmod(ts_ms, F.lit(period_ms)), F.lit(period_ms)
    )


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        period_number(F.unix_millis(timestamp), DAY_MS).cast("int")
    )


def truncate_to_hour(ts_ms: Column) -> Column:
    """Truncate epoch milliseconds to the UTC hour. Return null if the result overflows a timestamp."""
    return F.timestamp_micros(
        F.try_multiply(period_number(ts_ms, HOUR_MS), F.lit(HOUR_MS * 1000))
    )
