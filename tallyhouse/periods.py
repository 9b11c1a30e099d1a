"""Business date ranges."""

from __future__ import annotations

import calendar
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_lit

ONE_DAY = timedelta(days=1)


def collect_distinct_dates(rows: DataFrame, column: str) -> list[date]:
    """Collect a column's distinct non-null dates, sorted. Date cardinality bounds the result size."""
    # Use Arrow, because `collect` shifts dates that fall in the Julian-Gregorian cutover gap.
    return sorted(rows.select(column).dropna().distinct().toArrow()[column].to_pylist())


@dataclass(frozen=True, order=True)
class DateRange:
    """A date range from `first` to `last`, inclusive."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the range ends on {self.last}, before it starts on {self.first}"
            )

    @classmethod
    def single(cls, day: date) -> DateRange:
        return cls(day, day)

    @classmethod
    def month_of(cls, day: date) -> DateRange:
        days_in_month = calendar.monthrange(day.year, day.month)[1]
        return cls(day.replace(day=1), day.replace(day=days_in_month))

    @classmethod
    def spanning(cls, days: Iterable[date | None]) -> DateRange:
        """Return the shortest range covering all non-null days, or a placeholder day if there are none."""
        non_null_days = [day for day in days if day is not None] or [date(1970, 1, 1)]
        return cls(min(non_null_days), max(non_null_days))

    @classmethod
    def reported_on(cls, report_date: date) -> DateRange:
        """Return the reporting period, from one month before `report_date` to the day before it.

        The start is clamped to the end of a shorter month, so March 31 reports from February 28.
        """
        previous_month_end = report_date.replace(day=1) - ONE_DAY
        first = previous_month_end.replace(
            day=min(report_date.day, previous_month_end.day)
        )
        return cls(first, report_date - ONE_DAY)

    @property
    def day_before(self) -> date:
        """The preceding day, whose closing balances are the range's opening balances."""
        return self.first - ONE_DAY

    @property
    def day_after(self) -> date:
        return self.last + ONE_DAY

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def __iter__(self) -> Iterator[date]:
        return (self.first + timedelta(days=offset) for offset in range(len(self)))

    def months(self) -> list[DateRange]:
        """Return the full calendar months that overlap the range, in order."""
        return sorted({DateRange.month_of(day) for day in self})

    def holds(self, column: str) -> Column:
        """Return a predicate that is true when the date column is within the range."""
        return F.col(column).between(date_lit(self.first), date_lit(self.last))
