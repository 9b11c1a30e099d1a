"""Streaming detection of resends, reversals and debit bursts.

An out-of-order posting can change an alert that was already raised, so each micro-batch recomputes
the alerts in the time window around its postings and upserts them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.controls import sequences
from tallyhouse.functions.dates import date_lit, is_in_dates, utc_date
from tallyhouse.functions.money import MONEY
from tallyhouse.operators.lookup import Lookup
from tallyhouse.periods import ONE_DAY, DateRange
from tallyhouse.scratch import materialize, materialize_with_metrics
from tallyhouse.streaming.journal import ChangeLog
from tallyhouse.streaming.runs import for_each_batch
from tallyhouse.streaming.shares import DailyPartialAggregates
from tallyhouse.tables import (
    BIGINT,
    DATE,
    TIMESTAMP,
    POSTING_CONTENT_COLUMNS,
    POSTINGS,
    Table,
    layout,
)
from tallyhouse.warehouse.store import Warehouse


def _build_alert_table(name: str, timestamp_col: str) -> Table:
    table = POSTINGS.named("dm", name).with_columns(
        **{timestamp_col: TIMESTAMP}, received_on=DATE
    )
    return table.partitioned("received_on")


RESEND_ALERTS = _build_alert_table("dm_posting_resend_f", "previous_received_at")
REVERSED_POSTINGS = _build_alert_table("dm_posting_reversal_f", "reversed_at")

_DEBIT_SESSION_SCHEMA = layout(
    account_rk=BIGINT,
    first_received_at=TIMESTAMP,
    last_received_at=TIMESTAMP,
    postings=BIGINT,
    debet_amount=MONEY,
)
_DEBIT_SESSION_KEY = ("account_rk", "first_received_at", "last_received_at")
DEBIT_BURSTS = ChangeLog(
    Table("dm", "dm_debit_burst_f", _DEBIT_SESSION_SCHEMA), _DEBIT_SESSION_KEY
)
# Store the date range in which a posting could join each session, so Parquet can skip old sessions.
_DEBIT_SESSIONS = ChangeLog(
    Table("streams", "debit_runs", _DEBIT_SESSION_SCHEMA).with_columns(
        reaches_from=DATE, reaches_to=DATE
    ),
    (*_DEBIT_SESSION_KEY, "reaches_from", "reaches_to"),
)


def _with_received_on(postings: DataFrame) -> DataFrame:
    return postings.withColumn("received_on", utc_date("received_at"))


def _get_days_in_window(days: Iterable[date], window: timedelta) -> set[date]:
    """Return the days within `window` of any timestamp in `days`. A negative window looks back."""
    step = ONE_DAY if window > timedelta() else -ONE_DAY
    return {
        day + step * offset
        for day in days
        for offset in range(math.ceil(window / step) + 1)
    }


def _filter_match_candidates(history_df: DataFrame, batch_id: int) -> DataFrame:
    """Keep the rows whose `likeness` hash occurs in this batch and more than once overall.

    Nearly all postings have a unique match key and are dropped here by shuffling only the hashes.
    Hash collisions are harmless because the exact comparison happens downstream.
    """
    is_candidate = (F.count("*") > 1) & F.bool_or(F.col("batch_id") == batch_id)
    candidate_hashes_df = (
        history_df.groupBy("likeness")
        .agg(is_candidate.alias("matters"))
        .where("matters")
    )
    return Lookup.of(candidate_hashes_df.select("likeness")).attach(
        history_df, ["likeness"], "left_semi"
    )


def _maintain_alerts(
    warehouse: Warehouse,
    postings: DataFrame,
    alert_table: Table,
    find_alerts: Callable[[DataFrame], DataFrame],
    match_key: Column,
    window: timedelta,
) -> DataStreamWriter:
    """Incrementally maintain `alert_table` as the result of `find_alerts` on all postings so far.

    A posting may only affect alerts that share its `match_key` and fall within `window` of it
    (negative if they precede it). Each batch therefore reads only a few days of history.
    """
    column_types = {field.name: field.dataType for field in POSTINGS.schema}
    history = DailyPartialAggregates.of(
        f"{alert_table.name}_history", "received_on", **column_types, likeness=BIGINT
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        hashed_df = _with_received_on(batch_df).withColumn(
            "likeness", F.xxhash64(match_key)
        )
        affected_days = _get_days_in_window(
            history.record(warehouse, batch_id, hashed_df, regroup=False), window
        )
        history_df = history.read(
            warehouse, _get_days_in_window(affected_days, -window)
        )
        alerts_df = _with_received_on(
            find_alerts(_filter_match_candidates(history_df, batch_id))
        )
        warehouse.upsert(
            alert_table,
            alerts_df.where(is_in_dates("received_on", affected_days)),
            POSTINGS.columns,
        )

    warehouse.create(alert_table)
    return for_each_batch(warehouse, alert_table.name, postings, process_batch)


def detect_resends(warehouse: Warehouse, postings: DataFrame) -> DataStreamWriter:
    """Maintain `RESEND_ALERTS`: postings that duplicate one from the previous 24 hours."""
    match_key = F.struct(*POSTING_CONTENT_COLUMNS)
    window = sequences.RESEND_WINDOW
    return _maintain_alerts(
        warehouse, postings, RESEND_ALERTS, sequences.find_resends, match_key, window
    )


def detect_reversals(warehouse: Warehouse, postings: DataFrame) -> DataStreamWriter:
    """Maintain `REVERSED_POSTINGS`: postings that were reversed within three days."""
    reversible_df = postings.where(sequences.is_reversible())
    match_key = sequences.canonical_leg_pair()
    window = -sequences.REVERSAL_WINDOW
    return _maintain_alerts(
        warehouse,
        reversible_df,
        REVERSED_POSTINGS,
        sequences.find_reversals,
        match_key,
        window,
    )


def detect_bursts(warehouse: Warehouse, postings: DataFrame) -> DataStreamWriter:
    """Maintain `DEBIT_BURSTS`: five or more debits on one account with no gap over ten minutes.

    A burst is reported as soon as it reaches the threshold, and updated until it ends. Shorter
    sessions are also stored, since a late-arriving posting may merge them.
    """
    gap = F.lit(sequences.BURST_GAP)
    session_start = F.col("first_received_at")
    session_end = F.col("last_received_at")
    pruning_columns = {
        "reaches_from": utc_date(session_start - gap),
        "reaches_to": utc_date(session_end + gap),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_sessions_df, date_bounds = materialize_with_metrics(
            sequences.aggregate_debit_runs(batch_df),
            first=F.min(utc_date(session_start)),
            last=F.max(utc_date(session_end)),
        )
        date_range = DateRange.spanning(date_bounds.values())
        existing_sessions_df = materialize(
            _DEBIT_SESSIONS.read(warehouse, before=batch_id)
            .where(F.col("reaches_from") <= date_lit(date_range.last))
            .where(F.col("reaches_to") >= date_lit(date_range.first))
            .join(new_sessions_df, "account_rk", "left_semi")
            .drop(*pruning_columns)
        )
        merged_sessions_df = sequences.merge_debit_runs(
            existing_sessions_df.unionByName(new_sessions_df)
        )
        previous_counts_df = existing_sessions_df.select(
            *_DEBIT_SESSION_KEY, F.col("postings").alias("had")
        )
        # Sessions with unchanged bounds are rewritten; changed bounds tombstone the old key.
        comparison_df = merged_sessions_df.join(
            previous_counts_df, list(_DEBIT_SESSION_KEY), "full"
        )
        changes_df = materialize(
            comparison_df.withColumn("withdrawn", F.isnull("postings"))
        )
        _DEBIT_SESSIONS.record(
            warehouse, batch_id, changes_df.withColumns(pruning_columns)
        )
        meets_threshold = F.greatest("postings", "had") >= sequences.BURST_MIN_POSTINGS
        DEBIT_BURSTS.record(warehouse, batch_id, changes_df.where(meets_threshold))

    _DEBIT_SESSIONS.create(warehouse)
    DEBIT_BURSTS.create(warehouse)
    return for_each_batch(warehouse, "bursts", postings, process_batch)
