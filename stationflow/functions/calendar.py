"""Calendar fields of wall-clock trip times (no zone conversion).

Weeks are ISO weeks: they start on Monday and week 1 holds the year's first
Thursday, so a week belongs to its ISO year (2021-01-01 is in week 53 of
2020). Weekday counts Monday as 0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_week(ts: str | Column) -> Column:
    return F.weekofyear(_col(ts))


def iso_year(ts: str | Column) -> Column:
    return F.extract(F.lit("YEAROFWEEK"), _col(ts)).cast("int")


def weekday(ts: str | Column) -> Column:
    """Monday 0 to Sunday 6."""
    return F.weekday(_col(ts))


def day_of_month(ts: str | Column) -> Column:
    return F.dayofmonth(_col(ts))


def hour_of_day(ts: str | Column) -> Column:
    return F.hour(_col(ts))


def _wall_clock(value: dt.datetime) -> Column:
    """A wall-clock literal, independent of the session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


#: Start and end (exclusive) as wall-clock times.
Period = tuple[dt.datetime, dt.datetime]


def iso_week_bounds(year: int, week: int) -> tuple[dt.datetime, dt.datetime]:
    """[start, end) of ISO week ``week`` of ISO year ``year`` as wall-clock times."""
    start = dt.datetime.fromisocalendar(year, week, 1)
    return start, start + dt.timedelta(days=7)


def in_iso_week(ts: str | Column, week: int, year: int | None = None) -> Column:
    """Whether ``ts`` lies in ISO week ``week`` (of any year unless ``year`` is given).

    With a year the test is a plain time range.
    """
    c = _col(ts)
    if year is None:
        return iso_week(c) == week
    start, end = iso_week_bounds(year, week)
    return (c >= _wall_clock(start)) & (c < _wall_clock(end))


def has_iso_week(year: int, week: int) -> bool:
    """Whether an ISO year has week ``week``: all have 52, some 53."""
    return 1 <= week <= dt.date(year, 12, 28).isocalendar().week


def iso_years_around(months: list[str]) -> list[int]:
    """The ISO years that days of the ``yyyy-MM`` months can belong to."""
    years = {int(m[:4]) for m in months}
    return sorted(years | {y - 1 for y in years} | {y + 1 for y in years})


def day_in_months(months: list[str], day: int) -> list[Period]:
    """Day ``day`` of each ``yyyy-MM`` month that has it."""
    first = [dt.datetime(int(m[:4]), int(m[5:]), 1) for m in months]
    days = [f + dt.timedelta(days=day - 1) for f in first]
    return [(d, d + dt.timedelta(days=1)) for f, d in zip(first, days, strict=True) if d.month == f.month]


def months_between_bounds(start: dt.datetime, end: dt.datetime) -> list[str]:
    """``yyyy-MM`` labels of the months that [start, end) touches."""
    months, cur = [], dt.date(start.year, start.month, 1)
    last = (end - dt.timedelta(microseconds=1)).date()
    while cur <= last:
        months.append(f"{cur.year:04d}-{cur.month:02d}")
        cur = dt.date(cur.year + (cur.month == 12), cur.month % 12 + 1, 1)
    return months


def on_day_of_month(ts: str | Column, day: int, year: int | None = None, month: int | None = None) -> Column:
    """Whether ``ts`` falls on day ``day`` of a month (any month unless given)."""
    c = _col(ts)
    if year is not None and month is not None:
        start = dt.datetime(year, month, day)
        return (c >= _wall_clock(start)) & (c < _wall_clock(start + dt.timedelta(days=1)))
    return day_of_month(c) == day
