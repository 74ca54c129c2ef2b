"""Column helpers shared by the analyses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """round(numerator / denominator) for non-negative integers, halves away
    from zero, computed exactly in integer arithmetic (no floating point).
    NULL when the denominator is 0 or NULL."""
    n = col(numerator).cast("long")
    d = col(denominator).cast("long")
    # floor((2n + d) / 2d) == round(n / d) half up; exact while 2n + d < 2^52.
    return F.when(d > 0, F.floor((2 * n + d) / (2 * d)).cast("long"))


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double; NULL when the denominator is 0."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def hour_label(ts: str | Column) -> Column:
    """Two-digit hour of day, '00' to '23', as stored: the session's time zone
    and its clock changes don't matter."""
    return F.lpad(F.hour(col(ts)).cast("string"), 2, "0")


def day_name(ts: str | Column) -> Column:
    """Full English weekday name, 'Monday' to 'Sunday'."""
    names = F.array(*map(F.lit, WEEKDAYS))
    return F.when(col(ts).isNotNull(), F.element_at(names, F.weekday(col(ts)) + 1))


def month_label(ts: str | Column) -> Column:
    """Calendar month as 'yyyy-MM'."""
    year, month = F.year(col(ts)).cast("string"), F.month(col(ts)).cast("string")
    return F.concat(F.lpad(year, 4, "0"), F.lit("-"), F.lpad(month, 2, "0"))


def hour_start(ts: str | Column) -> Column:
    """The time at which the hour began, without time zone."""
    c = col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.day(c), F.hour(c), F.lit(0), F.lit(0))


def month_index(ts: str | Column) -> Column:
    """Months since year 0, so that differences count calendar months."""
    c = col(ts)
    return (F.year(c) * 12 + F.month(c) - 1).cast("long")


def months_between_calendar(start: str | Column, end: str | Column) -> Column:
    """Whole calendar months from the month of start to the month of end."""
    return month_index(end) - month_index(start)


def zero_if_null(c: str | Column) -> Column:
    return F.coalesce(col(c).cast("long"), F.lit(0).cast("long"))
