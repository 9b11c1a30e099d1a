"""Skew-resistant ordered calculations over groups of any size.

A plain window sorts each group in one task, which fails for the account that holds a third of
all postings. Instead, rows are range-partitioned about evenly over the full sort order. Each
partition is computed independently and then combined with the totals of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.compare import join_null_safe
from tallyhouse.operators.lookup import rows_per_task
from tallyhouse.scratch import materialize
from tallyhouse.session import get_shuffle_partitions

# Window frames for running aggregates.
CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
PRECEDING_FRAME = (Window.unboundedPreceding, -1)
UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)

_COMBINERS = {
    F.sum: lambda offset, local: F.coalesce(offset + local, offset, local),
    F.min: F.least,
    F.max: F.greatest,
}


@dataclass(frozen=True)
class RunningAggregate:
    """`F.sum`, `F.min` or `F.max` of a value over a window frame of the group's ordered rows."""

    aggregate: Callable[[Column | str], Column]
    value: Column | str
    frame: tuple[int, int] = CUMULATIVE_FRAME


def _range_partition(
    rows: DataFrame, order_by: Sequence[Column | str], num_tasks: int | None = None
) -> DataFrame:
    """Range-partition the rows and store the partition ID in `_slice`.

    The source partition ID is the last sort key, so long runs of identical rows can be split too.
    Such rows compress very well, so the partition count is fixed to stop Spark coalescing them.
    """
    return (
        rows.withColumn("_slice", F.spark_partition_id())
        .repartitionByRange(
            num_tasks or get_shuffle_partitions(rows.sparkSession), *order_by, "_slice"
        )
        .withColumn("_slice", F.spark_partition_id())
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per group of `keys`. Ties in `order_by` are ordered arbitrarily."""
    # Range bounds are resampled on each evaluation, so the partitions must be materialized.
    partitioned = materialize(_range_partition(rows, [*keys, *order_by]))
    group_cols = [*keys, "_slice"]
    totals_window = Window.partitionBy(*keys).orderBy("_slice")
    local_window = Window.partitionBy(*group_cols).orderBy(*order_by)
    partition_totals = partitioned.groupBy(*group_cols).agg(
        *(spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items())
    )

    offset_cols, local_cols, final_cols = [], {}, {}
    for name, spec in aggregates.items():
        is_unbounded = spec.frame == UNBOUNDED_FRAME
        offset_window = totals_window.rowsBetween(
            *(UNBOUNDED_FRAME if is_unbounded else PRECEDING_FRAME)
        )
        offset = spec.aggregate(name).over(offset_window)
        # Summing decimal sums widens the precision so much that a further addition would lose scale.
        offset_cols.append(
            offset.cast(partition_totals.schema[name].dataType).alias(
                f"_carried_{name}"
            )
        )
        local_cols[name] = spec.aggregate(spec.value).over(
            local_window.rowsBetween(*spec.frame)
        )
        combine = F.coalesce if is_unbounded else _COMBINERS[spec.aggregate]
        final_cols[name] = combine(F.col(f"_carried_{name}"), F.col(name))

    is_split = (
        F.count("*").over(totals_window.rowsBetween(*UNBOUNDED_FRAME)) > 1
    ).alias("_split")
    # Only a partition's first and last groups can cross its boundaries, so the broadcast holds at
    # most two rows per shuffle partition.
    offsets = F.broadcast(
        partition_totals.select(*group_cols, *offset_cols, is_split).where("_split")
    )
    partials = partitioned.repartitionById(
        get_shuffle_partitions(rows.sparkSession), "_slice"
    ).withColumns(local_cols)
    joined = join_null_safe(partials, offsets, group_cols, "left")
    return joined.withColumns(final_cols).select(*rows.columns, *aggregates)


def number_rows(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    num_tasks: int | None = None,
) -> DataFrame:
    """Prepend a column of consecutive row numbers, starting at 1 and ordered by `order_by`.

    The sort uses `num_tasks` tasks, which defaults to the number of shuffle partitions.
    """
    # These IDs are consecutive within a partition and increase across partitions.
    partitioned = materialize(
        _range_partition(rows, order_by, num_tasks)
        .sortWithinPartitions(*order_by)
        .withColumn("_id", F.monotonically_increasing_id())
    )
    cumulative_count = F.sum("_rows").over(Window.orderBy("_slice"))
    # One row per shuffle partition.
    offsets = (
        partitioned.groupBy("_slice")
        .agg(F.count("*").alias("_rows"), F.max("_id").alias("_last_id"))
        .select("_slice", (cumulative_count - F.col("_last_id")).alias("_shift"))
    )
    row_number = F.col("_id") + F.col("_shift")
    return partitioned.join(F.broadcast(offsets), "_slice").select(
        row_number.alias(output_col), *rows.columns
    )


def exact_percentiles(
    rows: DataFrame, keys: Sequence[str], value_col: str, **percentiles: int
) -> DataFrame:
    """Compute exact nearest-rank percentiles (0-100) for each group.

    Nulls are ignored. `value_count` is the number of values in the group.
    """
    frequencies = (
        rows.where(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    cumulative = with_running_aggregates(
        frequencies,
        keys,
        [value_col],
        reached=RunningAggregate(F.sum, "count"),
        group_size=RunningAggregate(F.sum, "count", UNBOUNDED_FRAME),
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(
                F.col("reached") * 100 >= F.col("group_size") * percent,
                F.col(value_col),
            )
        )

    return cumulative.groupBy(*keys).agg(
        F.max("group_size").alias("value_count"),
        *(percentile(percent).alias(name) for name, percent in percentiles.items()),
    )


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times in `count_col`, distributing large counts across tasks."""
    chunk_size = min(rows_per_task(rows.sparkSession), 10_000)
    remaining_count = F.explode(
        F.sequence(F.col(count_col), F.lit(1), F.lit(-chunk_size))
    )
    return (
        rows.where(F.col(count_col) > 0)
        .withColumn("_due", remaining_count)
        .withColumn("_origin", F.spark_partition_id())
        # Use a fixed partition count, because the chunks are tiny until they are exploded.
        .repartition(
            get_shuffle_partitions(rows.sparkSession), *rows.columns, "_due", "_origin"
        )
        .withColumn(
            "_copy", F.explode(F.sequence(F.lit(1), F.least("_due", F.lit(chunk_size))))
        )
        .drop(count_col, "_due", "_origin", "_copy")
    )
