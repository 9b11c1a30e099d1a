"""Run the streaming jobs over a full ledger snapshot, restarting between deliveries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import tables
from tallyhouse.defaults import HANDOVER_DAYS, SEED_DATE
from tallyhouse.periods import collect_distinct_dates
from tallyhouse.plans.fills import fill_turnover
from tallyhouse.plans.trial import create_sandbox
from tallyhouse.scratch import new_scratch_path
from tallyhouse.sources.archive import read_archived_lines
from tallyhouse.streaming import alerts, ingest, totals
from tallyhouse.streaming.replay import replay_files, replay_rows
from tallyhouse.tables import POSTINGS
from tallyhouse.warehouse.store import Warehouse, needs_repartition


def stream_posting_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all posting files and return the rows with their source file and line number."""
    warehouse, _ = create_sandbox(spark, data_dir)
    lines = read_archived_lines(spark, data_dir, POSTINGS)
    replay_files(lines, partial(ingest.load_posting_files, warehouse))
    postings = warehouse.read(ingest.STREAMED_POSTINGS)
    return postings.select("file_name", "line_no", *tables.RAW_POSTINGS.columns)


def stream_account_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account dimension after upserting all streamed changes."""
    warehouse, ledger = create_sandbox(spark, data_dir, tables.ACCOUNTS)
    build_writer = partial(ingest.merge_account_changes, warehouse)
    replay_rows(ledger.account_changes, tables.ACCOUNT_CHANGES, build_writer)
    return tables.MERGED_ACCOUNTS.conform(warehouse.read(tables.MERGED_ACCOUNTS))


def stream_account_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turnover mart after streaming all postings."""
    warehouse, ledger = create_sandbox(spark, data_dir)
    replay_rows(
        ledger.postings, POSTINGS, partial(totals.maintain_turnover, warehouse, ledger)
    )
    return warehouse.read(tables.TURNOVER)


def turnover_handover(
    spark: SparkSession, data_dir: str, handover_dates: Sequence[date] = HANDOVER_DAYS
) -> DataFrame:
    """Return the turnover mart after alternating between batch fills and streaming.

    A batch fill runs first, and the mode switches with the postings received on each of the
    `handover_dates`. Each phase reopens the warehouse to simulate a separate job.
    """
    warehouse, ledger = create_sandbox(spark, data_dir)
    landing = new_scratch_path(spark, "landing")
    for phase, postings in enumerate(ledger.postings_cut_at(handover_dates)):
        warehouse = Warehouse(spark, warehouse.root, warehouse.prefix)
        warehouse.append(
            POSTINGS, postings, regroup=needs_repartition(POSTINGS, postings)
        )
        if phase % 2:
            build_writer = partial(totals.maintain_turnover, warehouse, ledger)
            replay_rows(postings, POSTINGS, build_writer, landing=landing)
        else:
            stored_ledger = ledger.with_stored(warehouse, POSTINGS)
            fill_turnover(
                warehouse, stored_ledger, collect_distinct_dates(postings, "oper_date")
            )
    return warehouse.read(tables.TURNOVER)


def stream_account_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's current balance after streaming all postings."""
    warehouse, ledger = create_sandbox(spark, data_dir)
    build_writer = partial(
        totals.maintain_balances, warehouse, ledger, seed_date=SEED_DATE
    )
    replay_rows(ledger.postings, POSTINGS, build_writer)
    return totals.CURRENT_BALANCES.read(warehouse)


def stream_ledger_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rouble turnover per ledger account and arrival hour."""
    warehouse, ledger = create_sandbox(spark, data_dir)
    build_writer = partial(totals.maintain_hourly_turnover, warehouse, ledger)
    replay_rows(ledger.postings, POSTINGS, build_writer)
    return warehouse.read(totals.HOURLY_TURNOVER).drop("received_on")


def stream_refill_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balance backfill start date for each account with back-dated postings."""
    warehouse, ledger = create_sandbox(spark, data_dir)
    replay_rows(
        ledger.postings, POSTINGS, partial(totals.maintain_refill_queue, warehouse)
    )
    return totals.REFILL_QUEUE.read(warehouse)


def stream_resent_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each posting that was resent within 24 hours."""
    warehouse, ledger = create_sandbox(spark, data_dir)
    replay_rows(ledger.postings, POSTINGS, partial(alerts.detect_resends, warehouse))
    return warehouse.read(alerts.RESEND_ALERTS).drop("received_on")


def stream_reversal_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings reversed within three days, with their reversal times."""
    warehouse, ledger = create_sandbox(spark, data_dir)
    replay_rows(ledger.postings, POSTINGS, partial(alerts.detect_reversals, warehouse))
    return warehouse.read(alerts.REVERSED_POSTINGS).drop("received_on")


def stream_debit_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return debit bursts per account, including those still open when the input ends."""
    warehouse, ledger = create_sandbox(spark, data_dir)
    replay_rows(ledger.postings, POSTINGS, partial(alerts.detect_bursts, warehouse))
    return alerts.DEBIT_BURSTS.read(warehouse)
