"""Operations on spans: rows valid from `from_date` to `to_date`, inclusive."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_lit, explode_date_range
from tallyhouse.functions.validity import (
    VALID_FROM,
    VALID_TO,
    has_valid_date_range,
    overlaps,
)
from tallyhouse.operators.ordering import (
    PRECEDING_FRAME,
    CUMULATIVE_FRAME,
    UNBOUNDED_FRAME,
)
from tallyhouse.periods import DateRange


def span_days() -> Column:
    return F.datediff("to_date", "from_date") + 1


def span_contains(date_col: str) -> Column:
    return F.col(date_col).between(F.col("from_date"), F.col("to_date"))


def version_spans(versions: DataFrame, days: DateRange | None = None) -> DataFrame:
    """Convert versions with a valid date range to spans, clipped to `days` if given."""
    from_date = F.col(VALID_FROM)
    to_date = F.col(VALID_TO)
    if days is not None:
        versions = versions.where(overlaps(days.first, days.last))
        from_date = F.greatest(from_date, date_lit(days.first))
        to_date = F.least(to_date, date_lit(days.last))
    return versions.where(has_valid_date_range()).withColumns(
        {"from_date": from_date, "to_date": to_date}
    )


def explode_days(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per day, with the date in `on_date`."""
    return spans.withColumn("on_date", explode_date_range("from_date", "to_date"))


def explode_selected_days(spans: DataFrame, days: Iterable[date]) -> DataFrame:
    """Explode spans like `explode_days`, but generate rows only for a few selected days."""
    selected_days = F.array(*(date_lit(day) for day in sorted(set(days))))
    return spans.withColumn("on_date", F.explode(selected_days)).where(
        span_contains("on_date")
    )


def split_by_month(spans: DataFrame) -> DataFrame:
    """Split spans at month boundaries and store each segment's month in `month_start`."""
    first_month = F.trunc("from_date", "month")
    max_month_offset = F.months_between(F.trunc("to_date", "month"), first_month).cast(
        "int"
    )
    month_start = F.add_months(first_month, F.col("_month"))
    segment_cols = {
        "month_start": month_start,
        "from_date": F.greatest("from_date", month_start),
        "to_date": F.least("to_date", F.last_day(month_start)),
    }
    exploded = spans.withColumn(
        "_month", F.explode(F.sequence(F.lit(0), max_month_offset))
    )
    return exploded.withColumns(segment_cols).drop("_month")


def merge_adjacent(
    spans: DataFrame, key: str, same: Sequence[str] = (), totals: Sequence[Column] = ()
) -> DataFrame:
    """Merge each key's contiguous spans that have equal values in the `same` columns.

    A key's spans must not overlap, so it has at most one per calendar day.
    """
    window = Window.partitionBy(key).orderBy("from_date")
    extends_previous = F.datediff("from_date", F.lag("to_date").over(window)) == 1
    for column in same:
        extends_previous &= F.col(column).eqNullSafe(F.lag(column).over(window))
    return (
        spans.withColumn("_starts", F.when(extends_previous, 0).otherwise(1))
        .withColumn(
            "_run", F.sum("_starts").over(window.rowsBetween(*CUMULATIVE_FRAME))
        )
        .groupBy(key, "_run", *same)
        .agg(
            F.min("from_date").alias("from_date"),
            F.max("to_date").alias("to_date"),
            *totals,
        )
        .drop("_run")
    )


def resolve_overlaps(
    spans: DataFrame, key: str, latest: Sequence[str], smallest: Sequence[str]
) -> DataFrame:
    """Split each key's spans into non-overlapping segments with the highest-priority span's values.

    Spans are ranked by the `latest` dates descending, then by the `smallest` columns ascending with
    nulls last. The result contains `key`, the segment bounds and the `smallest` columns.
    """
    window = Window.partitionBy(key).orderBy("from_date", "to_date")
    overlaps_previous = F.max("to_date").over(
        window.rowsBetween(*PRECEDING_FRAME)
    ) >= F.col("from_date")
    overlaps_next = F.lead("from_date").over(window) <= F.col("to_date")
    # This aggregation leaves one row per key and date range, however many versions the key had.
    flagged = (
        spans.where(F.col(key).isNotNull())
        .groupBy(key, "from_date", "to_date")
        .agg(F.min(priority_key(latest, smallest)).alias("_winner"))
        .withColumns(
            {
                "_contested": F.coalesce(
                    overlaps_previous | overlaps_next, F.lit(False)
                ),
                "_longest": F.max(span_days()).over(
                    window.rowsBetween(*UNBOUNDED_FRAME)
                ),
            }
        )
    )
    non_overlapping = flagged.where(~F.col("_contested")).drop("_contested", "_longest")
    segments = non_overlapping.unionByName(
        _resolve_overlapping_segments(flagged.where("_contested"), key)
    )
    return segments.select(
        key, "from_date", "to_date", *(f"_winner.{name}" for name in smallest)
    )


def priority_key(latest: Sequence[str], smallest: Sequence[str]) -> Column:
    """Build a struct sort key from the given columns that puts the highest-priority row first."""
    fields = []
    for name in latest:
        fields += [(-F.unix_date(name)).alias(f"_age_{name}"), F.col(name)]
    for name in smallest:
        fields += [F.isnull(name).alias(f"_no_{name}"), F.col(name)]
    return F.struct(*fields)


def _resolve_overlapping_segments(spans: DataFrame, key: str) -> DataFrame:
    """Find the highest-priority span between consecutive boundaries without a pairwise self-join.

    Dates are divided into aligned blocks of 1, 2, 4, ... days (dyadic intervals). A span is covered
    by the first and last block of each size that fit inside it, and is a candidate for those blocks.
    Each segment takes the highest-priority candidate among the blocks containing its first day.
    Both phases take one step per block size.
    """
    start = F.unix_date("from_date")
    stop = F.unix_date("to_date") + 1
    levels = F.explode(F.sequence(F.lit(0), F.floor(F.log2("_longest")).cast("int")))
    block_size = F.pow(2, "_level")
    first_block = F.ceil(start / block_size)
    last_block = F.floor(stop / block_size) - 1

    candidates = (
        spans.withColumn("_level", levels)
        .where(first_block <= last_block)
        .withColumn("_block", F.explode(F.array(first_block, last_block)))
        .groupBy(key, "_level", "_block")
        .agg(F.min("_winner").alias("_winner"))
    )
    segments = (
        spans.select(key, "_longest", F.explode(F.array(start, stop)).alias("_start"))
        .withColumn(
            "_stop", F.lead("_start").over(Window.partitionBy(key).orderBy("_start"))
        )
        .where(F.col("_start") < F.col("_stop"))
    )
    return (
        segments.withColumn("_level", levels)
        .withColumn("_block", F.floor(F.col("_start") / block_size))
        .join(candidates.hint("merge"), [key, "_level", "_block"])
        .groupBy(
            key,
            F.date_from_unix_date("_start").alias("from_date"),
            F.date_from_unix_date(F.col("_stop") - 1).alias("to_date"),
        )
        .agg(F.min("_winner").alias("_winner"))
    )
