"""Date expressions.

All run dates are UTC calendar dates of an instant.  They are computed from
epoch seconds so that the result does not depend on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    days = F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int")
    return F.date_from_unix_date(days)


def month_start(d: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(d), "month")


def month_index(d: Column | str) -> Column:
    """Months since year 0: consecutive calendar months differ by one."""
    c = _col(d)
    return F.year(c) * F.lit(12) + F.month(c) - F.lit(1)


def as_date(value: str | _dt.date) -> _dt.date:
    """Parse a run date given as ``YYYY-MM-DD`` text or a date."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def add_months(d: _dt.date, months: int) -> _dt.date:
    """Calendar month offset that clamps the day to the month's end (31 Jan - 1 = 31 Dec)."""
    total = d.year * 12 + (d.month - 1) + months
    year, month = divmod(total, 12)
    month += 1
    nxt = _dt.date(year + (month == 12), month % 12 + 1, 1)
    last = (nxt - _dt.timedelta(days=1)).day
    return _dt.date(year, month, min(d.day, last))


def lookback_start(as_of: str | _dt.date, months: int = 60) -> _dt.date:
    """First month start on or after ``as_of`` minus ``months`` calendar months."""
    d = add_months(as_date(as_of), -months)
    if d.day == 1:
        return d
    return add_months(_dt.date(d.year, d.month, 1), 1)


def lookback_start_col(as_of: Column | str, months: int = 60) -> Column:
    """Column form of ``lookback_start`` for per-row run dates."""
    d = F.add_months(_col(as_of), -months)
    return F.when(F.dayofmonth(d) == 1, d).otherwise(F.add_months(F.trunc(d, "month"), 1))
