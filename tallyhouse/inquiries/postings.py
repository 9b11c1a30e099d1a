"""Queries for each intermediate step from the postings to the turnover mart."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.defaults import MONTH
from tallyhouse.functions.dates import format_local_time
from tallyhouse.functions.money import (
    RATE,
    as_money,
    convert_to_roubles,
    zero_if_null,
    total,
)
from tallyhouse.marts.legs import posting_legs, posting_date_range
from tallyhouse.marts.turnover import day_totals, with_currencies, with_rates
from tallyhouse.periods import DateRange
from tallyhouse.sources.ledger import Ledger
from tallyhouse.warehouse.audit import fill_description_column


def postings_of_period(
    spark: SparkSession, data_dir: str, days: DateRange = MONTH
) -> DataFrame:
    """Return the postings whose operation date is in the given range."""
    return Ledger.in_folder(spark, data_dir).postings.where(days.holds("oper_date"))


def postings_of_day(
    spark: SparkSession, data_dir: str, day: date = MONTH.last
) -> DataFrame:
    """Return the postings for a single operation date."""
    return postings_of_period(spark, data_dir, DateRange.single(day))


def postings_in_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings with the received timestamp formatted in the bank's time zone."""
    postings = Ledger.in_folder(spark, data_dir).postings
    return postings.withColumn("received_local", format_local_time("received_at"))


def postings_per_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the postings for each fill's audit log description. Undated postings have no fill."""
    daily_counts = (
        Ledger.in_folder(spark, data_dir).postings.groupBy("oper_date").count()
    )
    return daily_counts.select(
        fill_description_column(F.col("oper_date")).alias("description"),
        F.col("count").alias("postings"),
    )


def legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each posting into a debit leg and a credit leg."""
    return posting_legs(Ledger.in_folder(spark, data_dir).postings)


def daily_debits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the debits by day and account, including those with a null account."""
    postings = Ledger.in_folder(spark, data_dir).postings
    by_account = postings.groupBy(
        "oper_date", F.col("debet_account_rk").alias("account_rk")
    )
    return by_account.agg(total("debet_amount").alias("debet_amount"))


def daily_side_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the leg amounts by day, side and account."""
    by_side = legs(spark, data_dir).groupBy("oper_date", "side", "account_rk")
    return by_side.agg(total("amount").alias("amount"))


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credit and debit totals per day and account, before currency conversion."""
    return day_totals(Ledger.in_folder(spark, data_dir).postings)


def daily_net_debits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return debits minus credits per day and account, treating a null amount as 0."""
    net_debit = as_money(zero_if_null("debet_amount") - zero_if_null("credit_amount"))
    return daily_totals(spark, data_dir).select(
        "on_date", "account_rk", net_debit.alias("net_debit")
    )


def daily_totals_with_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the daily totals to each currency that the account had on that day."""
    ledger = Ledger.in_folder(spark, data_dir)
    days = posting_date_range(ledger.postings)
    return with_currencies(
        day_totals(ledger.postings), ledger.accounts, days
    ).distinct()


def daily_totals_with_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the daily totals to each applicable currency and exchange rate."""
    ledger = Ledger.in_folder(spark, data_dir)
    days = posting_date_range(ledger.postings)
    totals = with_currencies(day_totals(ledger.postings), ledger.accounts, days)
    return with_rates(totals, ledger.rates, days).distinct()


def converted_debits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily debit total with the applied exchange rate and the amount in roubles."""
    debits = daily_totals_with_rate(spark, data_dir).drop("credit_amount")
    applied_rate = F.coalesce("rate", F.lit(1).cast(RATE))
    return (
        debits.where(F.isnotnull("debet_amount"))
        .withColumn("rate", applied_rate)
        .distinct()
        .withColumn(
            "debet_amount_rub", convert_to_roubles(F.col("debet_amount"), F.col("rate"))
        )
    )


def rounding_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the error from rounding converted debits to eight decimals, by day and currency."""
    unrounded = (F.col("debet_amount") * F.col("rate")).cast("decimal(31,16)")
    return (
        daily_totals_with_rate(spark, data_dir)
        .where(unrounded.isNotNull())
        .groupBy("on_date", "currency_rk")
        .agg(
            total(as_money(unrounded)).alias("debet_amount_rub"),
            F.sum(as_money(unrounded) - unrounded).alias("rounding"),
        )
    )
