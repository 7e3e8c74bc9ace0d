"""Date ranges: explicit bounds, the last N days and the month so far.

Bounds are plain dates (``DateType``), inclusive at both ends. A reversed range is an
error, raised before any table is read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_date(value: str | dt.date | dt.datetime) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def check_range(start, end) -> tuple[dt.date, dt.date]:
    """Parse both bounds and reject start after end."""
    s, e = as_date(start), as_date(end)
    if s > e:
        raise ValueError(f"start {s} is after end {e}")
    return s, e


def last_days(as_of, days: int) -> tuple[dt.date, dt.date]:
    """The ``days`` days ending at ``as_of`` inclusive."""
    if days < 1:
        raise ValueError("days must be at least 1")
    end = as_date(as_of)
    return end - dt.timedelta(days=days - 1), end


def month_to_date(as_of) -> tuple[dt.date, dt.date]:
    end = as_date(as_of)
    return end.replace(day=1), end


def in_range(col: str | Column, start: dt.date, end: dt.date) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.between(F.lit(start), F.lit(end))


def day_count(start: dt.date, end: dt.date) -> int:
    return (end - start).days + 1


def calendar(start: dt.date, end: dt.date) -> Column:
    """Array of every date from start to end; explode it to get one row per day."""
    return F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))


def years_before(as_of: dt.date, years: int) -> dt.date:
    """Same month and day ``years`` earlier; 29 February falls back to the 28th."""
    try:
        return as_of.replace(year=as_of.year - years)
    except ValueError:
        return as_of.replace(year=as_of.year - years, day=28)


def filter_period(df: DataFrame, start, end, date_col: str = "target_date") -> DataFrame:
    """Rows dated in [start, end], inclusive at both ends (start after end is an error)."""
    s, e = check_range(start, end)
    return df.where(in_range(date_col, s, e))


def filter_relative(
    df: DataFrame, as_of, days: int | None = 30, month_to_date_only: bool = False, date_col: str = "target_date"
) -> DataFrame:
    """Rows of the last ``days`` days ending at ``as_of`` (inclusive), or of the month so far."""
    s, e = month_to_date(as_of) if month_to_date_only else last_days(as_of, days)
    return df.where(in_range(date_col, s, e))
