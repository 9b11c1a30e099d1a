"""Diagnostic queries for each step from opening balances and turnover to the balance mart."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.defaults import MONTH, QUARTER, SEED_DATE
from tallyhouse.functions.accounts import debit_sign, signed_movement
from tallyhouse.functions.money import as_money, total
from tallyhouse.functions.validity import is_valid_on
from tallyhouse.inquiries.postings import daily_net_debits
from tallyhouse.marts import preview
from tallyhouse.marts.balances import (
    accepted_spans,
    daily_balances,
    get_rejections,
    build_validated_spans,
    filter_by_date,
)
from tallyhouse.marts.turnover import day_totals
from tallyhouse.operators.lookup import Lookup
from tallyhouse.operators.ordering import CUMULATIVE_FRAME, number_rows
from tallyhouse.scratch import materialize
from tallyhouse.sources.ledger import Ledger


def numbered_opening_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the opening balances for review, by date descending (nulls first), then account."""
    tiebreakers = map(F.asc_nulls_last, ("account_rk", "currency_rk", "balance_out"))
    opening_balances = Ledger.in_folder(spark, data_dir).opening_balances
    return number_rows(
        opening_balances, [F.desc_nulls_first("on_date"), *tiebreakers], "position"
    )


def versions_with_opening_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join versions valid on the seed date to that date's balance total and row count."""
    ledger = Ledger.in_folder(spark, data_dir)
    balance_lookup = Lookup.of(
        filter_by_date(ledger.opening_balances, SEED_DATE)
        .groupBy("account_rk")
        .agg(
            F.count("*").alias("balance_rows"),
            total("balance_out").alias("balance_out"),
        )
    )
    return balance_lookup.attach(
        ledger.accounts.where(is_valid_on(SEED_DATE)), ["account_rk"], "inner"
    )


def versions_with_turnover(
    spark: SparkSession, data_dir: str, day: date = MONTH.last
) -> DataFrame:
    """Return every version valid on `day`, with that day's turnover totals, if any."""
    ledger = Ledger.in_folder(spark, data_dir)
    versions = ledger.accounts.where(is_valid_on(day)).select("account_rk", "char_type")
    totals = filter_by_date(day_totals(ledger.postings), day).drop("on_date")
    return Lookup.of(totals).attach(versions, ["account_rk"])


def day_movements(
    spark: SparkSession, data_dir: str, day: date = MONTH.last
) -> DataFrame:
    """Compute each valid version's balance change on `day`; null for an unknown account type."""
    movement = as_money(signed_movement(debit_sign(), "debet_amount", "credit_amount"))
    return versions_with_turnover(spark, data_dir, day).withColumn("movement", movement)


def cumulative_net_debits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's running total of net debits, without resets.

    Each account has at most one row per day.
    """
    account_window = (
        Window.partitionBy("account_rk")
        .orderBy("on_date")
        .rowsBetween(*CUMULATIVE_FRAME)
    )
    running_total = as_money(F.sum("net_debit").over(account_window))
    return daily_net_debits(spark, data_dir).withColumn(
        "net_debit_to_date", running_total
    )


def quarter_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarter's daily balances, which reset to 0 after a gap or unknown account type."""
    return daily_balances(preview.spans(Ledger.in_folder(spark, data_dir), QUARTER))


def turnover_with_previous_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month's daily totals with the previous calendar day's closing balance, if any.

    The first day uses the opening balance. Rejected accounts get a null `balance_in`.
    """
    ledger = Ledger.in_folder(spark, data_dir)
    seed = preview.seed(ledger, MONTH)
    turnover = preview.turnover(ledger, MONTH)
    validated_spans = materialize(
        build_validated_spans(ledger.accounts, seed, turnover, MONTH)
    )
    opening_balances = seed.distinct().join(
        get_rejections(validated_spans), "account_rk", "left_anti"
    )
    balances = daily_balances(accepted_spans(validated_spans)).unionByName(
        opening_balances
    )
    previous_balances = balances.select(
        F.date_add("on_date", 1).alias("on_date"),
        "account_rk",
        F.col("balance_out").alias("balance_in"),
    )
    totals = day_totals(ledger.postings).where(MONTH.holds("on_date"))
    # Force a sort-merge join: Spark's size estimate ignores the explode to daily rows, so it might
    # otherwise choose a broadcast join.
    return totals.join(
        previous_balances.hint("merge"), ["on_date", "account_rk"], "left"
    )
