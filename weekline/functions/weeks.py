"""ISO week labels such as ``2020-31`` and the arithmetic on them.

A label ``YYYY-WW`` names ISO week ``WW`` of ISO year ``YYYY``. Labels compare
chronologically as text only when zero-padded, so arithmetic (previous week, a
four-week window, the gap between two weeks) goes through a week index: the
number of whole weeks since Monday 1970-01-05. Everything here is a built-in
Spark expression and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEK_LABEL_PATTERN = r"^[0-9]{4}-[0-9]{2}$"
# The Monday that starts week index 0.
EPOCH_MONDAY = "1970-01-05"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def iso_week_label(date_col: Column | str) -> Column:
    """Date to its ISO week label: 2021-01-03 is ``2020-53``, 2020-07-31 ``2020-31``."""
    d = _c(date_col)
    label = F.format_string("%04d-%02d", F.extract(F.lit("YEAROFWEEK"), d), F.weekofyear(d))
    return F.when(d.isNotNull(), label)


def week_monday(label: Column | str) -> Column:
    """Monday of the ISO week a label names; null when the label is not a real week."""
    lab = _c(label)
    ok = lab.rlike(WEEK_LABEL_PATTERN)
    year = F.substring(lab, 1, 4).try_cast("int")
    week = F.substring(lab, 6, 2).try_cast("int")
    jan4 = F.make_date(year, F.lit(1), F.lit(4))
    monday1 = F.date_sub(jan4, F.weekday(jan4))
    weeks_in_year = F.weekofyear(F.make_date(year, F.lit(12), F.lit(28)))
    valid = ok & (year >= 1) & (week >= 1) & (week <= weeks_in_year)
    return F.when(valid, F.date_add(monday1, (week - 1) * 7))


def week_sunday(label: Column | str) -> Column:
    """Sunday that ends the ISO week a label names."""
    return F.date_add(week_monday(label), 6)


def week_index(label: Column | str) -> Column:
    """Whole weeks since Monday 1970-01-05; consecutive ISO weeks differ by one."""
    return (F.datediff(week_monday(label), F.lit(EPOCH_MONDAY)) / 7).cast("int")


def label_of_index(index: Column | str) -> Column:
    """Inverse of :func:`week_index`."""
    monday = F.date_add(F.lit(EPOCH_MONDAY).cast("date"), _c(index) * 7)
    return iso_week_label(monday)


def utc_date(ts: Column | str) -> Column:
    """Calendar date in UTC of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(ts)) / 86400).cast("int"))


def previous_day(date_text: Column | str) -> Column:
    """The day before a date given as text or as a date."""
    return F.date_sub(F.to_date(_c(date_text)), 1)
