"""Date helpers: ages from birth months, calendar windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def as_timestamp(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def age_from_yyyymm(c, as_of) -> Column:
    """Whole years from the first day of a 'yyyymm' birth month to ``as_of``.

    The first four characters are the year, the rest the month; both must be
    digits and the month 1-12, otherwise null.
    """
    x = _c(c)
    y_txt = F.substring(x, 1, 4)
    m_txt = F.substring(x, 5, 1 << 20)
    valid = y_txt.rlike("^[0-9]{4}$") & m_txt.rlike("^[0-9]+$")
    year = y_txt.try_cast("int")
    month = m_txt.try_cast("int")
    d = as_date(as_of)
    before = (F.month(d) < month) | ((F.month(d) == month) & (F.dayofmonth(d) < 1))
    age = F.year(d) - year - F.when(before, 1).otherwise(0)
    return F.when(valid & (month >= 1) & (month <= 12), age).cast("int")


def month_window(year: int, month: int):
    """Half-open [first instant of the month, first instant of the next)."""
    start = dt.datetime(year, month, 1)
    end = dt.datetime(year + (month == 12), month % 12 + 1, 1)
    return as_timestamp(start), as_timestamp(end)
