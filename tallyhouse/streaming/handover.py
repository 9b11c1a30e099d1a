"""Coordinate writes to the turnover mart between batch loads and the posting stream.

The stream keeps no aggregation state of its own. Each micro-batch adds to the mart's previous
totals: those that batch loads wrote to the base table, or those of the latest earlier micro-batch
that has updated them since. A backfill overwrites its days in the base table and drops their change
log entries. Other days are unaffected, and the stream continues from the backfilled totals.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import is_in_dates
from tallyhouse.operators.lookup import Lookup
from tallyhouse.periods import collect_distinct_dates
from tallyhouse.streaming.journal import MergeOnReadTable
from tallyhouse.tables import BIGINT, DATE, TURNOVER, Table, layout
from tallyhouse.warehouse.store import Warehouse

ACCOUNT_DAY_KEY = ("on_date", "account_rk")
AMOUNT_COLUMNS = ("credit_amount", "debet_amount")

STREAMED_TURNOVER = MergeOnReadTable(TURNOVER, ACCOUNT_DAY_KEY)

# The days written by the last micro-batch before each handover. Spark may still replay that batch.
APPLIED_BATCH_DAYS = Table(
    "streams", "turnover_settled", layout(on_date=DATE, batch_id=BIGINT)
)


def take_over(warehouse: Warehouse) -> None:
    """If the mart is a plain table, use its rows as the stream's initial totals."""
    if not warehouse.is_view(TURNOVER):
        _record_applied_days(warehouse, F.lit(True))
        STREAMED_TURNOVER.take_over(warehouse)


@contextmanager
def batch_refill_scope(warehouse: Warehouse, days: Collection[date]) -> Iterator[Table]:
    """Yield the target table for a backfill of `days`, then drop their change log partitions."""
    if not warehouse.is_view(TURNOVER):
        yield TURNOVER
        return
    _record_applied_days(warehouse, is_in_dates("on_date", days))
    yield STREAMED_TURNOVER.base
    log_table = STREAMED_TURNOVER.changes.entries
    backfilled_days = set(map(str, days))
    stale_partitions = [
        partition
        for partition in warehouse.partitions(log_table)
        if partition[0] in backfilled_days
    ]
    warehouse.drop_partitions(log_table, stale_partitions)


def _record_applied_days(warehouse: Warehouse, drop_condition: Column) -> None:
    """Record the days that the latest batch wrote among the entries about to be dropped."""
    log_table = STREAMED_TURNOVER.changes.entries
    if warehouse.exists(log_table) and (partitions := warehouse.partitions(log_table)):
        is_latest_batch = F.col("batch_id") == max(
            int(batch_id) for _, batch_id in partitions
        )
        applied_days_df = APPLIED_BATCH_DAYS.conform(
            warehouse.read(log_table).where(is_latest_batch & drop_condition)
        )
        warehouse.append(APPLIED_BATCH_DAYS, applied_days_df.distinct())


def get_applied_days(warehouse: Warehouse, batch_id: int) -> list[date]:
    """Return the days whose base totals already include a previous attempt at this batch."""
    if not warehouse.exists(APPLIED_BATCH_DAYS):
        return []
    return collect_distinct_dates(
        warehouse.read(APPLIED_BATCH_DAYS).where(F.col("batch_id") == batch_id),
        "on_date",
    )


def get_pre_batch_totals(
    warehouse: Warehouse, batch_id: int, affected_keys: Lookup, days: Iterable[date]
) -> DataFrame:
    """Return the pre-batch totals in account currency for `affected_keys`, stable across retries.

    Overlapping versions or rates produce several rows per account-day, differing only in their
    rouble amounts. The result may also include totals for other account-days.
    """
    date_filter = is_in_dates("on_date", days)
    base_df = warehouse.read(STREAMED_TURNOVER.base).withColumn("batch_id", F.lit(-1))
    streamed_df = (
        warehouse.read(STREAMED_TURNOVER.changes.entries)
        .where(F.col("batch_id") < batch_id)
        .withColumns({name: F.col("versions")[0][name] for name in AMOUNT_COLUMNS})
    )
    columns = [*ACCOUNT_DAY_KEY, *AMOUNT_COLUMNS, "batch_id"]
    previous_totals_df = (
        base_df.select(*columns).union(streamed_df.select(*columns)).where(date_filter)
    )
    return (
        affected_keys.select(*ACCOUNT_DAY_KEY)
        .narrow(previous_totals_df)
        .groupBy(*ACCOUNT_DAY_KEY)
        .agg(*(F.max_by(name, "batch_id").alias(name) for name in AMOUNT_COLUMNS))
    )
