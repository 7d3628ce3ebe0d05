"""Date expressions: strict ISO parsing, business days and display labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A Monday; business-day counts are measured from it.
_EPOCH_MONDAY = "1970-01-05"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def as_date_col(value: dt.date | str | Column) -> Column:
    """A literal date, or an existing DATE column, as a Column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def strict_date(text: Column) -> Column:
    """DATE when ``text`` is exactly a valid ``YYYY-MM-DD`` date, else NULL.

    Spark's own cast also accepts ``2024-1-5`` and a trailing time, so the
    shape is checked first; impossible days such as ``2024-02-30`` fail the
    cast and give NULL.
    """
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def _weekdays_before(day: Column) -> Column:
    """Monday-to-Friday days in [1970-01-05, day): a monotone day counter."""
    n = F.datediff(day, F.lit(_EPOCH_MONDAY).cast("date"))
    return F.floor(n / 7) * 5 + F.least(F.pmod(n, F.lit(7)), F.lit(5))


def business_days_between(start: Column, end: Column) -> Column:
    """Signed business-day age from ``start`` to ``end`` (Monday to Friday).

    For start <= end: weekdays d with start <= d < end. For start > end: minus
    the weekdays in (end, start]. NULL when either side is NULL.
    """
    forward = _weekdays_before(end) - _weekdays_before(start)
    backward = _weekdays_before(F.date_add(end, 1)) - _weekdays_before(F.date_add(start, 1))
    return F.when(start <= end, forward).otherwise(backward).cast("int")


def nth_business_day(start: Column, i: Column) -> Column:
    """Business day ``i`` (from 0): the (i+1)-th weekday on or after ``start``."""
    m = _weekdays_before(start) + i
    days = F.floor(m / 5) * 7 + F.pmod(m, F.lit(5))
    return F.date_add(F.lit(_EPOCH_MONDAY).cast("date"), days.cast("int"))


def ordinal_label(day: Column) -> Column:
    """``Mar 11th``, ``Mar 22nd``: month abbreviation, day and English suffix."""
    d = F.dayofmonth(day)
    suffix = (
        F.when(d.between(11, 13), "th")
        .when(F.pmod(d, F.lit(10)) == 1, "st")
        .when(F.pmod(d, F.lit(10)) == 2, "nd")
        .when(F.pmod(d, F.lit(10)) == 3, "rd")
        .otherwise("th")
    )
    return F.concat(F.date_format(day, "MMM"), F.lit(" "), d.cast("string"), suffix)
