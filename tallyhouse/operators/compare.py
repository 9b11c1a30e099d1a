"""Null-safe joins and table comparisons."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class MismatchError(RuntimeError):
    """Raised when two tables that must contain the same rows differ."""


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_other_{key}" for key in keys}
    on = reduce(
        and_, (F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), on, how).drop(*aliases.values())


def differences(
    old: DataFrame, new: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Return the rows whose occurrence counts differ between two tables, using one shuffle.

    `change` is 'added' or 'removed', and `copies` is the absolute difference. Set `num_partitions`
    to repartition before aggregating, which suits large tables with few duplicate rows.
    """
    columns = old.columns
    signed = old.withColumn("_sign", F.lit(-1)).unionByName(
        new.withColumn("_sign", F.lit(1))
    )
    if num_partitions:
        signed = signed.repartition(num_partitions, *columns)
    count_diff = F.col("_surplus")
    return (
        signed.groupBy(*columns)
        .agg(F.sum("_sign").alias("_surplus"))
        .where(count_diff != 0)
        .select(
            F.when(count_diff > 0, "added").otherwise("removed").alias("change"),
            *columns,
            F.abs(count_diff).alias("copies"),
        )
    )


def require_same_rows(expected: DataFrame, actual: DataFrame, label: str) -> None:
    """Raise `MismatchError` if `actual` has missing or extra rows compared with `expected`."""
    example = differences(expected, actual).first()
    if example is not None:
        raise MismatchError(
            f"{label} differs from its source, for example in {example}"
        )
