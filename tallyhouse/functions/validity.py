"""Validity predicates for account and exchange rate versions.

A version is valid from `data_actual_date` to `data_actual_end_date`, inclusive. A version with a
null bound is never valid.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_lit

VALID_FROM = "data_actual_date"
VALID_TO = "data_actual_end_date"


def _to_date_column(day: Column | date) -> Column:
    return date_lit(day) if isinstance(day, date) else day


def overlaps(start: Column | date, end: Column | date) -> Column:
    """Check whether a version starts on or before `end` and ends on or after `start`."""
    return (F.col(VALID_FROM) <= _to_date_column(end)) & (
        F.col(VALID_TO) >= _to_date_column(start)
    )


def is_valid_on(day: Column | date) -> Column:
    return overlaps(day, day)


def has_valid_date_range() -> Column:
    """Check that a version's bounds are non-null and in order. The result is never null."""
    return F.coalesce(F.col(VALID_FROM) <= F.col(VALID_TO), F.lit(False))
