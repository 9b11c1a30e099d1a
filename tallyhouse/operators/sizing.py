"""Size shuffles by row count, so that larger inputs get more tasks rather than larger ones.

Spark sizes tasks by compressed bytes. Narrow rows of keys and amounts need many times that much
memory in a sort or a hash table, and one task may hold several of these at once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.compare import join_null_safe
from tallyhouse.operators.lookup import find_skewed_keys
from tallyhouse.session import get_shuffle_partitions

SORTED_ROWS_PER_TASK = "spark.tallyhouse.sortedRowsPerTask"


def tasks_for_rows(spark: SparkSession, row_count: int) -> int | None:
    """Return the task count needed for `row_count` rows, or None if Spark's default is enough."""
    required_tasks = math.ceil(
        row_count / int(spark.conf.get(SORTED_ROWS_PER_TASK, "250000"))
    )
    default_tasks = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return required_tasks if required_tasks > default_tasks else None


def tasks_for_inputs(*inputs: DataFrame) -> int | None:
    """Apply `tasks_for_rows` to materialized inputs, counting rows without reading any columns."""
    combined = reduce(DataFrame.union, (df.select() for df in inputs))
    return tasks_for_rows(combined.sparkSession, combined.count())


def repartition_by_key(rows: DataFrame, key: str, num_tasks: int | None) -> DataFrame:
    """Hash-partition by `key` for downstream joins, windows and aggregations, if `num_tasks` is set.

    All rows of a key go to one task, so pre-aggregate any input with unbounded rows per key.
    """
    return rows.repartition(num_tasks, key) if num_tasks else rows


def aggregate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    num_tasks: int | None,
) -> DataFrame:
    """Partition materialized rows by `keys` and apply `aggregate`, which yields few groups per key.

    When most groups have only a row or two, map-side aggregation saves little and makes each task
    hold its input files in a hash table. Only skewed keys are therefore pre-aggregated, at the cost
    of two extra scans. `aggregate` must accept its own output as input.
    """
    if not num_tasks:
        return aggregate(rows)
    skewed_keys = find_skewed_keys(rows, keys)
    pre_aggregated = aggregate(join_null_safe(rows, skewed_keys, keys, "left_semi"))
    non_skewed = join_null_safe(rows, skewed_keys, keys, "left_anti")
    return aggregate(
        non_skewed.unionByName(pre_aggregated).repartition(num_tasks, *keys)
    )
