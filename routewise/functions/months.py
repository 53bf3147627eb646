"""Month arithmetic on columns.

Months are stored as ``YYYY-MM`` text. Inside a job they are either the first
day of the month (a DATE) or a month index ``year * 12 + month`` so that
"the calendar month before" is index - 1, across year ends.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_PATTERN = r"^\d{4}-(0[1-9]|1[0-2])$"
_MONTH_RE = re.compile(MONTH_PATTERN)


def is_month_label(value: str) -> bool:
    """True for a well-formed ``YYYY-MM`` month label."""
    return isinstance(value, str) and bool(_MONTH_RE.match(value))


def month_start(ts: Column) -> Column:
    """First day of the calendar month holding a timestamp (DATE)."""
    return F.trunc(F.to_date(ts), "month")


def month_label(day: Column) -> Column:
    """``YYYY-MM`` text of a date or timestamp."""
    return F.date_format(day, "yyyy-MM")


def label_to_date(label: Column) -> Column:
    """First day of a ``YYYY-MM`` label; NULL for text that is no month."""
    return F.when(label.rlike(MONTH_PATTERN), F.to_date(F.concat(label, F.lit("-01"))))


def month_index(label: Column) -> Column:
    """``year * 12 + month`` of a ``YYYY-MM`` label, so consecutive months differ by 1."""
    return F.substring(label, 1, 4).cast("int") * 12 + F.substring(label, 6, 2).cast("int")


def date_month_index(day: Column) -> Column:
    """``year * 12 + month`` of a date or timestamp."""
    return F.year(day) * 12 + F.month(day)


def previous_month_label(label: Column) -> Column:
    """The calendar month before a ``YYYY-MM`` label (2019-01 gives 2018-12)."""
    return month_label(F.add_months(label_to_date(label), -1))


def previous_label(label: str) -> str:
    """Driver-side twin of :func:`previous_month_label` for a single run parameter."""
    if not is_month_label(label):
        raise ValueError(f"not a YYYY-MM month: {label!r}")
    year, month = int(label[:4]), int(label[5:7])
    year, month = (year - 1, 12) if month == 1 else (year, month - 1)
    return f"{year:04d}-{month:02d}"
