"""Streaming jobs that maintain running totals of postings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.accounts import CREDIT, DEBIT, when_side
from tallyhouse.functions.dates import is_in_dates, utc_date, utc_hour_start
from tallyhouse.functions.money import MONEY, zero_if_null, total
from tallyhouse.marts import statements
from tallyhouse.marts.legs import (
    Valuation,
    account_timeline,
    lag_days,
    posting_legs,
    posting_date_range,
)
from tallyhouse.marts.rates import effective_rates
from tallyhouse.marts.turnover import day_totals, convert_totals_to_rub
from tallyhouse.operators.lookup import Lookup
from tallyhouse.operators.sizing import repartition_by_key, tasks_for_rows
from tallyhouse.periods import DateRange, collect_distinct_dates
from tallyhouse.scratch import materialize
from tallyhouse.sources.ledger import Ledger
from tallyhouse.streaming import handover
from tallyhouse.streaming.handover import STREAMED_TURNOVER
from tallyhouse.streaming.journal import ChangeLog
from tallyhouse.streaming.runs import for_each_batch
from tallyhouse.streaming.shares import DailyPartialAggregates
from tallyhouse.tables import BIGINT, DATE, TIMESTAMP, INT, TURNOVER, Table, layout
from tallyhouse.warehouse.store import Warehouse

_HOURLY_COLUMNS = {
    "hour_start": TIMESTAMP,
    "ledger_account": INT,
    "legs": BIGINT,
    "debet_rub": MONEY,
    "credit_rub": MONEY,
}
_HOURLY_PARTIAL_AGGREGATES = DailyPartialAggregates.of(
    "hourly_shares", "received_on", **_HOURLY_COLUMNS
)
HOURLY_TURNOVER = Table(
    "dm",
    "dm_ledger_hourly_f",
    layout(**_HOURLY_COLUMNS, received_on=DATE),
    ("received_on",),
)

CURRENT_BALANCES = ChangeLog(
    Table(
        "dm",
        "dm_account_current_f",
        layout(
            account_rk=BIGINT, balance=MONEY, legs=BIGINT, last_received_at=TIMESTAMP
        ),
    ),
    keys=("account_rk",),
)

REFILL_QUEUE = ChangeLog(
    Table(
        "dm",
        "dm_refill_queue_f",
        layout(
            account_rk=BIGINT,
            refill_from=DATE,
            late_legs=BIGINT,
            last_received_at=TIMESTAMP,
        ),
    ),
    keys=("account_rk",),
)


def maintain_turnover(
    warehouse: Warehouse, ledger: Ledger, postings: DataFrame
) -> DataStreamWriter:
    """Incrementally add streamed postings to the turnover mart, however late they arrive.

    Each micro-batch aggregates, converts and writes only the account-days it has postings for.
    Rouble amounts are always computed from the full totals and rounded once. Batch jobs may fill
    the mart while the stream is stopped, but must read exactly the postings ingested so far and
    none that the stream has yet to receive.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        handover.take_over(warehouse)
        pending_df = batch_df.where(
            ~is_in_dates("oper_date", handover.get_applied_days(warehouse, batch_id))
        )
        deltas = Lookup.of(day_totals(pending_df))
        days = collect_distinct_dates(deltas.rows, "on_date")
        prior_totals = materialize(
            handover.get_pre_batch_totals(warehouse, batch_id, deltas, days)
        )
        flagged_deltas = deltas.rows.withColumn("moved", F.lit(True))
        combined_df = flagged_deltas.unionByName(prior_totals, allowMissingColumns=True)
        # Shuffle by account once for the aggregation, account version join and change log write.
        num_tasks = tasks_for_rows(warehouse.spark, deltas.measured_rows)
        combined_df = (
            repartition_by_key(combined_df, "account_rk", num_tasks)
            if num_tasks
            else combined_df.repartition("account_rk")
        )
        totals = (
            combined_df.groupBy(*STREAMED_TURNOVER.keys)
            .agg(
                F.max("moved").alias("moved"),
                *(total(c).alias(c) for c in handover.AMOUNT_COLUMNS),
            )
            .where("moved")
            .drop("moved")
        )
        accounts = deltas.select("account_rk").narrow(ledger.accounts)
        turnover = convert_totals_to_rub(
            totals, accounts, ledger.rates, DateRange.spanning(days), num_tasks
        )
        STREAMED_TURNOVER.record(warehouse, batch_id, turnover)

    warehouse.create(TURNOVER)
    return for_each_batch(warehouse, "turnover", postings, write_batch)


def maintain_hourly_turnover(
    warehouse: Warehouse, ledger: Ledger, postings: DataFrame
) -> DataStreamWriter:
    """Maintain `HOURLY_TURNOVER`: leg counts and rouble totals per ledger account and hour.

    Hours are based on UTC arrival time. Account versions are read once, when the job is built,
    so restart it after they change.
    """
    arrival_cols = {
        "received_on": utc_date("received_at"),
        "hour_start": utc_hour_start("received_at"),
    }
    group_keys = [*arrival_cols, "ledger_account"]
    timeline = account_timeline(ledger.accounts)

    def merge_partials(partials_df: DataFrame) -> DataFrame:
        sum_exprs = (
            F.sum(name).alias(name) for name in ("legs", "debet_rub", "credit_rub")
        )
        return partials_df.groupBy(*group_keys).agg(*sum_exprs)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        valuation = Valuation(
            timeline, effective_rates(ledger.rates, posting_date_range(batch_df))
        )
        partials_df = (
            valuation.valued_legs(batch_df.withColumns(arrival_cols))
            .where(F.col("ledger_account").isNotNull())
            .groupBy(*group_keys)
            .agg(
                F.count("*").alias("legs"),
                zero_if_null(total(when_side(DEBIT, "amount_rub"))).alias("debet_rub"),
                zero_if_null(total(when_side(CREDIT, "amount_rub"))).alias(
                    "credit_rub"
                ),
            )
        )
        days = _HOURLY_PARTIAL_AGGREGATES.record(
            warehouse, batch_id, partials_df, summed=merge_partials
        )
        warehouse.replace_partitions(
            HOURLY_TURNOVER,
            merge_partials(_HOURLY_PARTIAL_AGGREGATES.read(warehouse, days)),
        )

    warehouse.create(HOURLY_TURNOVER)
    return for_each_batch(warehouse, "hourly_turnover", postings, write_batch)


def maintain_balances(
    warehouse: Warehouse, ledger: Ledger, postings: DataFrame, seed_date: date
) -> DataStreamWriter:
    """Maintain `CURRENT_BALANCES`, starting from the opening balances on the seed date.

    The state store holds one running sum per account. Each batch writes only updated accounts.
    """
    opening_balances = materialize(
        statements.account_openings(ledger.accounts, ledger.opening_balances, seed_date)
    )
    CURRENT_BALANCES.create(warehouse)
    if warehouse.read(CURRENT_BALANCES.entries).isEmpty():
        seed_df = opening_balances.withColumns(
            {"balance": F.col("opening"), "legs": F.lit(0)}
        )
        CURRENT_BALANCES.record(warehouse, -1, seed_df)

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        # The join could skip its input, but state is committed only if the batch is fully consumed.
        joined_df = materialize(updates_df).join(opening_balances, "account_rk")
        balances = joined_df.withColumn(
            "balance", statements.balance_after("net_debits")
        )
        CURRENT_BALANCES.record(warehouse, batch_id, balances)

    running_sums = (
        statements.applied_legs(postings, seed_date)
        .groupBy("account_rk")
        .agg(
            F.sum(statements.net_debit()).alias("net_debits"),
            F.count("*").alias("legs"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    return for_each_batch(warehouse, "balances", running_sums, write_batch, "update")


def maintain_refill_queue(
    warehouse: Warehouse, postings: DataFrame
) -> DataStreamWriter:
    """Maintain `REFILL_QUEUE`: the earliest date affected by a back-dated posting, per account."""
    refill_queue = (
        posting_legs(postings.where(lag_days() > 0))
        .where(F.col("account_rk").isNotNull())
        .groupBy("account_rk")
        .agg(
            F.min("oper_date").alias("refill_from"),
            F.count("*").alias("late_legs"),
            F.max("received_at").alias("last_received_at"),
        )
    )

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        REFILL_QUEUE.record(warehouse, batch_id, updates_df)

    REFILL_QUEUE.create(warehouse)
    return for_each_batch(
        warehouse, "refill_queue", refill_queue, write_batch, "update"
    )
