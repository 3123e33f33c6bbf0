"""Ordinal days (``yyyyDDD``) and calendar dates as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numbers import strip

SEVEN_DIGITS = r"^[0-9]{7}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_from_text(c) -> Column:
    """An ordinal day written as text: the trimmed text when it is exactly
    seven digits, as an integer; otherwise null."""
    t = strip(_col(c))
    return F.when(t.rlike(SEVEN_DIGITS), t.cast("int"))


def ordinal_to_date(c) -> Column:
    """``yyyyDDD`` to a date, leniently: January 1 of the year plus the
    day-of-year minus one, so 2023366 rolls to 2024-01-01 and 2024000 is
    2023-12-31. Days outside 1000000..9999999 give null."""
    d = _col(c).cast("int")
    ok = (d >= 1000000) & (d <= 9999999)
    year = F.when(ok, F.floor(d / 1000).cast("int"))
    start = F.make_date(year, F.lit(1), F.lit(1))
    return F.when(ok, F.date_add(start, (d % 1000 - 1).cast("int")))


def valid_day_of_year(c) -> Column:
    """True when the last three digits of the day lie in 1..366."""
    doy = _col(c) % 1000
    return (doy >= 1) & (doy <= 366)
