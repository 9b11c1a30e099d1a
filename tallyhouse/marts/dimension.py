"""Maintain the account dimension: upsert changes and repair its version history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.validity import VALID_FROM, VALID_TO, has_valid_date_range
from tallyhouse.operators.lookup import Lookup
from tallyhouse.operators.spans import (
    merge_adjacent,
    priority_key,
    resolve_overlaps,
    version_spans,
)
from tallyhouse.tables import ACCOUNT_ATTRIBUTES, ACCOUNTS, MERGED_ACCOUNTS

VERSION_KEY = ["account_rk", VALID_FROM]


def has_version_key() -> Column:
    return F.col("account_rk").isNotNull() & F.col(VALID_FROM).isNotNull()


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the change with the highest `change_id` for each version."""
    return (
        changes.where(has_version_key())
        .groupBy(*VERSION_KEY)
        .agg(
            F.max(F.struct("change_id", VALID_TO, *ACCOUNT_ATTRIBUTES)).alias("newest")
        )
        .select(*VERSION_KEY, "newest.*")
    )


def merge_changes(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the change with the highest `change_id` per version, replacing all its target rows.

    Previously merged rows keep their `change_id` and are compared with the new changes, so the
    result does not depend on how the changes are batched, ordered or replayed.
    """
    target = MERGED_ACCOUNTS.pad(target)
    has_change_id = F.col("change_id").isNotNull()
    candidates = MERGED_ACCOUNTS.conform(changes).unionByName(
        target.where(has_change_id)
    )
    latest_changes = Lookup.of(get_latest_changes(candidates))
    unchanged = latest_changes.attach(
        target.where(~has_change_id), VERSION_KEY, "left_anti"
    )
    return MERGED_ACCOUNTS.conform(unchanged.unionByName(latest_changes.rows))


def is_usable_version() -> Column:
    return F.col("account_rk").isNotNull() & has_valid_date_range()


def repair_history(accounts: DataFrame) -> DataFrame:
    """Resolve overlapping versions and merge adjacent identical ones, preserving gaps.

    For each day, versions are ranked by latest start, then latest end, then smallest attributes.
    An older version resumes after a shorter, newer one has ended.
    """
    # Among versions with the same start date only the longest can apply, so keep one per date.
    candidates = (
        accounts.where(is_usable_version())
        .groupBy(*VERSION_KEY)
        .agg(F.min(priority_key([VALID_TO], ACCOUNT_ATTRIBUTES)).alias("best"))
        .select(
            *VERSION_KEY, *(f"best.{name}" for name in (VALID_TO, *ACCOUNT_ATTRIBUTES))
        )
    )
    disjoint_spans = resolve_overlaps(
        version_spans(candidates),
        "account_rk",
        latest=[VALID_FROM],
        smallest=ACCOUNT_ATTRIBUTES,
    )
    merged_spans = merge_adjacent(disjoint_spans, "account_rk", same=ACCOUNT_ATTRIBUTES)
    return ACCOUNTS.conform(
        merged_spans.withColumnsRenamed({"from_date": VALID_FROM, "to_date": VALID_TO})
    )
