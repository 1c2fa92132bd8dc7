"""Calendar features of naive timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month and day pairs flagged as holidays: Christmas Day and New Year's Eve.
HOLIDAYS = ((12, 25), (12, 31))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of_week(ts: str | Column) -> Column:
    """Monday 0 to Sunday 6."""
    return F.weekday(_col(ts))


def hour_of_day(ts: str | Column) -> Column:
    return F.hour(_col(ts))


def month_of_year(ts: str | Column) -> Column:
    return F.month(_col(ts))


def is_weekend(ts: str | Column) -> Column:
    """True on Saturday and Sunday."""
    return F.weekday(_col(ts)) >= 5


def holiday_indicator(ts: str | Column, days=HOLIDAYS) -> Column:
    """1 on the given (month, day) pairs, 0 on other days and for NULL."""
    t = _col(ts)
    hit = F.lit(False)
    for month, day in days:
        hit = hit | ((F.month(t) == month) & (F.dayofmonth(t) == day))
    return F.when(hit, 1).otherwise(0)


def whole_days_between(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end`` (23:00 to 01:00 is 0)."""
    return F.timestamp_diff("DAY", _col(start), _col(end))
