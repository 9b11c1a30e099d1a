"""Repartition spans by their exploded row count before exploding them."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_lit
from tallyhouse.operators.lookup import rows_per_task
from tallyhouse.operators.spans import span_days
from tallyhouse.periods import DateRange

# Longer tiles would shuffle fewer segments, but reduce the parallelism within a month.
TILE_DAYS = 4


def _split_by_day_bucket(spans: DataFrame, days: DateRange) -> DataFrame:
    """Split spans into buckets of `TILE_DAYS` days and store the bucket index in `_stretch`."""
    range_start = date_lit(days.first)
    first_bucket, last_bucket = (
        (F.datediff(bound, range_start) / TILE_DAYS).cast("int")
        for bound in ("from_date", "to_date")
    )
    bucket_start = F.date_add(range_start, F.col("_stretch") * TILE_DAYS)
    bounds = {
        "from_date": F.greatest("from_date", bucket_start),
        "to_date": F.least("to_date", F.date_add(bucket_start, TILE_DAYS - 1)),
    }
    return spans.withColumn(
        "_stretch", F.explode(F.sequence(first_bucket, last_bucket))
    ).withColumns(bounds)


def repartition_by_tile(spans: DataFrame, key: str, days: DateRange) -> DataFrame:
    """Repartition materialized `spans` into tiles: one partition per day bucket and key hash bucket.

    The number of hash buckets depends on each day bucket's row count, so a tile explodes to at most
    about `rows_per_task` rows per day. This holds for a date range of any length and keeps each
    day's output files well sized. A key's spans must not overlap.
    """
    segments = _split_by_day_bucket(spans, days)
    # Safe to collect: one row per day bucket, so the date range bounds the result.
    row_counts = dict(segments.groupBy("_stretch").agg(F.sum(span_days())).collect())
    bucket_lengths = [
        min(TILE_DAYS, len(days) - start) for start in range(0, len(days), TILE_DAYS)
    ]
    tile_counts = [
        math.ceil(
            row_counts.get(bucket, 0) / length / rows_per_task(spans.sparkSession)
        )
        for bucket, length in enumerate(bucket_lengths)
    ]
    first_tile_id = F.get(F.lit(list(accumulate(tile_counts, initial=0))), "_stretch")
    tile_id = first_tile_id + F.pmod(
        F.xxhash64(key), F.get(F.lit(tile_counts), "_stretch")
    )
    return segments.repartitionById(max(1, sum(tile_counts)), tile_id.cast("int")).drop(
        "_stretch"
    )
