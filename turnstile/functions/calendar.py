"""Calendar helpers: month keys, weekday and month labels, offseason tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday names, Monday first (index 0), as the dashboard shows them.
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

# Three-letter month labels, January first (index 1).
MONTH_LABELS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# Months outside the regular season, removed when the offseason is excluded.
OFFSEASON_MONTHS = (11, 12, 1, 2, 3, 4)


def month_start(d: Column) -> Column:
    """First day of the month of a date or timestamp, as a date (no time zone involved)."""
    return F.trunc(d.cast("date"), "month")


def day_index(d: Column) -> Column:
    """0 for Monday ... 6 for Sunday."""
    return F.weekday(d)


def weekday_name(d: Column) -> Column:
    """English weekday name: Monday ... Sunday."""
    return F.date_format(d, "EEEE")


def month_label(d: Column) -> Column:
    """Three-letter English month: Jan ... Dec."""
    return F.date_format(d, "MMM")


def month_label_of_index(idx: Column) -> Column:
    """Three-letter English month for a month number 1-12."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_LABELS]), idx)


def weekday_name_of_index(idx: Column) -> Column:
    """English weekday name for a Monday-first index 0-6."""
    return F.element_at(F.array(*[F.lit(d) for d in WEEKDAY_NAMES]), idx + 1)
