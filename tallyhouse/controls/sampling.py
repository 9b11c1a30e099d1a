"""A reproducible random sample of each day's postings, for auditors."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.marts.legs import require_arrival_times
from tallyhouse.operators.lookup import Lookup
from tallyhouse.scratch import materialize
from tallyhouse.tables import POSTINGS

_BUCKETS_PER_DAY = 1 << 14

_DRAWS_SCHEMA = pa.schema(
    {
        "oper_date": pa.date32(),
        "draw_no": pa.int32(),
        "place": pa.int64(),
        "day_postings": pa.int64(),
    }
)


def sample_daily_postings(
    postings: DataFrame, sample_size: int = 25, seed: int = 0
) -> DataFrame:
    """Sample up to `sample_size` postings per business day without replacement.

    Random positions are drawn from each day's rows, logically ordered by hash bucket and then by
    value. Every row, including duplicates, is equally likely regardless of input order. Bucket
    counts identify the buckets that contain a sampled position, and only those are shuffled.
    """
    require_arrival_times(postings)
    bucket_keys = ["oper_date", "bucket"]
    columns = POSTINGS.columns
    bucketed = postings.where(F.col("oper_date").isNotNull()).withColumn(
        "bucket", F.pmod(F.xxhash64(*columns), F.lit(_BUCKETS_PER_DAY))
    )
    bucket_counts = materialize(bucketed.groupBy(*bucket_keys).count())

    day_window = Window.partitionBy("oper_date").orderBy("bucket")
    sampled_buckets = Lookup.of(
        _add_group_offsets(bucket_counts, day_window)
        .join(_sample_positions(bucket_counts, sample_size, seed), "oper_date")
        .where(_contains_position())
        .withColumn("place", F.col("place") - F.col("ahead"))
        .drop("ahead", "count")
    )

    candidates = sampled_buckets.attach(bucketed, bucket_keys, "left_semi").groupBy(
        "bucket", *columns
    )
    bucket_window = Window.partitionBy(*bucket_keys).orderBy(*columns)
    with_offsets = _add_group_offsets(candidates.count(), bucket_window)
    weight = F.col("day_postings") / F.least("day_postings", F.lit(sample_size))
    return sampled_buckets.attach(
        with_offsets, bucket_keys, "inner", where=_contains_position()
    ).select(
        "oper_date", "draw_no", *columns[1:], "day_postings", weight.alias("weight")
    )


def _add_group_offsets(group_counts: DataFrame, window: WindowSpec) -> DataFrame:
    """Add each group's starting offset as `ahead`: the sum of `count` over preceding groups."""
    return group_counts.withColumn(
        "ahead", F.sum("count").over(window) - F.col("count")
    )


def _contains_position() -> Column:
    return (F.col("place") - F.col("ahead")).between(0, F.col("count") - 1)


def _sample_positions(
    bucket_counts: DataFrame, sample_size: int, seed: int
) -> DataFrame:
    """Sample zero-based positions per day, determined only by the seed, date and row count."""
    draws = []
    days, daily_counts = (
        bucket_counts.groupBy("oper_date").sum("count").toArrow().to_pydict().values()
    )
    for day, row_count in zip(days, daily_counts, strict=True):
        positions = random.Random(f"{seed} {day}").sample(
            range(row_count), min(sample_size, row_count)
        )
        draws += [
            {
                "oper_date": day,
                "draw_no": draw_no,
                "place": position,
                "day_postings": row_count,
            }
            for draw_no, position in enumerate(positions, start=1)
        ]
    return bucket_counts.sparkSession.createDataFrame(
        pa.Table.from_pylist(draws, _DRAWS_SCHEMA)
    )
