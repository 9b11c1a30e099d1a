"""Date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# The bank's local time, a fixed offset from UTC.
BANK_OFFSET = timedelta(hours=3)

_ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DAY_FIRST_DATE = r"^([0-9]{1,2})([./-])([0-9]{1,2})\2(?!0000)([0-9]{4})\z"
_ISO_TIME = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
)
_OFFSET = r"(Z|[+-][0-9]{2}(:[0-9]{2}){0,2})"


def micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def date_lit(day: date) -> Column:
    return F.expr(f"DATE '{day.isoformat()}'")


def is_in_dates(column: str, days: Iterable[date]) -> Column:
    """Build a predicate that matches any of `days` and supports partition pruning."""
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(set(days)))
    return F.expr(f"{column} IN ({date_literals})") if date_literals else F.lit(False)


def explode_date_range(start: Column | str, end: Column | str) -> Column:
    """Generate one row per day from `start` to `end`, inclusive. Requires `start <= end`."""
    return F.explode(F.sequence(start, end))


def is_weekend(day: Column | str) -> Column:
    return F.weekday(day) >= 5


def intervals_since_epoch(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the number of whole intervals from the Unix epoch to `timestamp`."""
    epoch_us = F.unix_micros(timestamp)
    interval_us = F.lit(micros(interval))
    return F.call_function("div", epoch_us - F.pmod(epoch_us, interval_us), interval_us)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        intervals_since_epoch(timestamp, timedelta(days=1)).cast("int")
    )


def utc_hour_start(timestamp: Column | str) -> Column:
    return F.timestamp_seconds(
        intervals_since_epoch(timestamp, timedelta(hours=1)) * 3600
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def format_local_time(
    timestamp: Column | str, offset: timedelta = BANK_OFFSET
) -> Column:
    """Format as `yyyy-MM-dd HH:mm:ss` at a fixed UTC offset, truncating fractional seconds."""
    shifted = F.timestamp_micros(F.unix_micros(timestamp) + micros(offset))
    return F.format_string(
        "%s %02d:%02d:%02d",
        utc_date(shifted).cast("string"),
        F.pmod(intervals_since_epoch(shifted, timedelta(hours=1)), F.lit(24)),
        F.pmod(intervals_since_epoch(shifted, timedelta(minutes=1)), F.lit(60)),
        F.pmod(intervals_since_epoch(shifted, timedelta(seconds=1)), F.lit(60)),
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a strict `yyyy-MM-dd` date, returning null for other formats and invalid dates."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_date(text: Column) -> Column:
    """Parse an ISO date or a day-first date such as `9.1.2018`, `09-01-2018` or `09/01/2018`."""
    year_first_text = F.regexp_replace(text, _DAY_FIRST_DATE, "$4-$3-$1")
    parsed_day_first = F.when(
        text.rlike(_DAY_FIRST_DATE), year_first_text.try_cast("date")
    )
    return parsed_day_first.otherwise(parse_iso_date(text))


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp with up to microsecond precision. Assume UTC if it has no offset."""
    with_offset = F.when(
        text.rlike(rf"^{_ISO_TIME}\z"), F.concat(text, F.lit("Z"))
    ).otherwise(text)
    return F.when(
        with_offset.rlike(rf"^{_ISO_TIME}{_OFFSET}\z"),
        with_offset.try_cast("timestamp"),
    )


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp so that it round-trips through `parse_timestamp` in any time zone."""
    return F.date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX")
