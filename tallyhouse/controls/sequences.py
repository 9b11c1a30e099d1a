"""Detect resends, reversals and bursts from the arrival order of postings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import micros, micros_between, intervals_since_epoch
from tallyhouse.functions.money import MONEY, total
from tallyhouse.operators.ordering import (
    PRECEDING_FRAME,
    RunningAggregate,
    repeat_rows,
    with_running_aggregates,
)
from tallyhouse.tables import POSTING_CONTENT_COLUMNS, POSTINGS

RESEND_WINDOW = timedelta(hours=24)
REVERSAL_WINDOW = timedelta(hours=72)
BURST_GAP = timedelta(minutes=10)
BURST_MIN_POSTINGS = 5


def find_resends(postings: DataFrame) -> DataFrame:
    """Return one row for each posting that duplicates another within `RESEND_WINDOW`.

    `previous_received_at` is the arrival time of the previous occurrence. Among identical rows,
    all but one count as resends.
    """
    posting_counts = postings.groupBy(*POSTINGS.columns).agg(
        F.count("*").alias("copies")
    )
    with_previous = with_running_aggregates(
        posting_counts,
        POSTING_CONTENT_COLUMNS,
        ["received_at"],
        before=RunningAggregate(F.max, "received_at", PRECEDING_FRAME),
    )
    within_window = micros_between("before", "received_at") <= micros(RESEND_WINDOW)
    stacked_resend_counts = F.stack(
        F.lit(2),
        "before",
        within_window.cast("bigint"),
        "received_at",
        F.col("copies") - 1,
    )
    alerts = with_previous.select(
        *POSTINGS.columns, stacked_resend_counts.alias("previous_received_at", "alerts")
    )
    return repeat_rows(alerts, "alerts")


def is_reversible() -> Column:
    has_positive_amounts = (F.col("debet_amount") > 0) & (F.col("credit_amount") > 0)
    return has_positive_amounts & (
        F.col("debet_account_rk") != F.col("credit_account_rk")
    )


def canonical_leg_pair() -> Column:
    """Sort a posting's two legs so that the posting and its reversal share the same key."""
    leg_schema = f"struct<account_rk: bigint, amount: {MONEY.simpleString()}>"
    debit = F.struct("debet_account_rk", "debet_amount").cast(leg_schema)
    credit = F.struct("credit_account_rk", "credit_amount").cast(leg_schema)
    return F.struct(F.least(debit, credit), F.greatest(debit, credit))


def find_reversals(postings: DataFrame) -> DataFrame:
    """Return distinct postings reversed within `REVERSAL_WINDOW`, with the earliest `reversed_at`.

    Postings with the same two legs are scanned newest first, keeping a running minimum of the
    arrival time per direction. This avoids a self-join against candidate reversals.
    """
    debits_lower_key = F.col("debet_account_rk") < F.col("credit_account_rk")
    distinct_postings = (
        postings.where(is_reversible()).select(*POSTINGS.columns).distinct()
    )
    # Emit each posting twice: as an original in its own direction and as a candidate reversal
    # (`answers`) in the opposite direction.
    exploded = distinct_postings.select(
        "*",
        canonical_leg_pair().alias("legs"),
        F.explode(F.array(F.lit(False), F.lit(True))).alias("answers"),
    )
    with_reversed_at = with_running_aggregates(
        exploded.withColumn("direction", debits_lower_key != F.col("answers")),
        ["legs", "direction"],
        [F.desc("received_at"), "answers"],
        reversed_at=RunningAggregate(
            F.min, F.when(F.col("answers"), F.col("received_at"))
        ),
    )
    within_window = micros_between("received_at", "reversed_at") <= micros(
        REVERSAL_WINDOW
    )
    reversed_postings = with_reversed_at.where(within_window & ~F.col("answers"))
    return reversed_postings.select(*POSTINGS.columns, "reversed_at")


def aggregate_debit_runs(postings: DataFrame) -> DataFrame:
    """Aggregate each account's debits into tumbling windows of length `BURST_GAP`.

    A window is too short to contain a gap that would end a burst.
    """
    return (
        postings.where(F.col("debet_account_rk").isNotNull())
        .groupBy(
            F.col("debet_account_rk").alias("account_rk"),
            intervals_since_epoch("received_at", BURST_GAP).alias("interval"),
        )
        .agg(
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            F.count("*").alias("postings"),
            total("debet_amount").alias("debet_amount"),
        )
        .drop("interval")
    )


def merge_debit_runs(runs: DataFrame) -> DataFrame:
    """Merge each account's debit runs that overlap or are at most `BURST_GAP` apart.

    The input is pre-aggregated by `aggregate_debit_runs`, so the window processes only a few rows
    per interval regardless of the account's posting volume.
    """
    account_window = Window.partitionBy("account_rk").orderBy(
        "first_received_at", "last_received_at"
    )
    previous_end = F.max("last_received_at").over(
        account_window.rowsBetween(*PRECEDING_FRAME)
    )
    within_gap = micros_between(previous_end, "first_received_at") <= micros(BURST_GAP)
    return (
        runs.withColumn(
            "opens_at", F.when(within_gap, None).otherwise(F.col("first_received_at"))
        )
        .withColumn("opened_at", F.max("opens_at").over(account_window))
        .groupBy("account_rk", F.col("opened_at").alias("first_received_at"))
        .agg(
            F.max("last_received_at").alias("last_received_at"),
            F.sum("postings").alias("postings"),
            total("debet_amount").alias("debet_amount"),
        )
    )
