"""Diagnostic queries showing how the marts select and classify account versions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.defaults import MONTH, MONTHLY_REPORT_DATES
from tallyhouse.functions.accounts import currency_class, ledger_account
from tallyhouse.functions.validity import VALID_FROM, VALID_TO, overlaps, is_valid_on
from tallyhouse.marts.form101 import (
    PERIOD,
    consistent_chart,
    report_periods,
    versions_per_period,
)
from tallyhouse.operators.spans import explode_days, version_spans
from tallyhouse.periods import DateRange
from tallyhouse.plans.trial import create_sandbox
from tallyhouse.sources.ledger import Ledger
from tallyhouse.tables import ACCOUNTS


def distinct_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account versions with exact duplicates removed, as in the balance mart load."""
    return Ledger.in_folder(spark, data_dir).accounts.distinct()


def versions_on_day(
    spark: SparkSession, data_dir: str, day: date = MONTH.last
) -> DataFrame:
    """Return the account versions that get a balance on `day`.

    The table's sort order lets the scan skip expired versions.
    """
    warehouse, _ = create_sandbox(spark, data_dir, ACCOUNTS)
    return warehouse.read(ACCOUNTS).where(is_valid_on(day))


def versions_in_period(
    spark: SparkSession, data_dir: str, days: DateRange = MONTH
) -> DataFrame:
    """Return the account versions that overlap the reporting period."""
    return Ledger.in_folder(spark, data_dir).accounts.where(
        overlaps(days.first, days.last)
    )


def open_days(spark: SparkSession, data_dir: str, days: DateRange = MONTH) -> DataFrame:
    """Return one row per account and day in the period on which it has a valid version."""
    spans = version_spans(Ledger.in_folder(spark, data_dir).accounts, days)
    return explode_days(spans).select("account_rk", "on_date").distinct()


def version_boundary_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day before and the day after each version's validity range.

    Adjacent versions must cover these days for a balance to carry forward.
    """
    return Ledger.in_folder(spark, data_dir).accounts.select(
        "account_rk",
        F.date_sub(VALID_FROM, 1).alias("day_before"),
        VALID_FROM,
        VALID_TO,
        F.date_add(VALID_TO, 1).alias("day_after"),
    )


def classified_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify versions as rouble or foreign currency, dropping those without a currency code."""
    accounts = Ledger.in_folder(spark, data_dir).accounts
    return accounts.withColumn("currency_class", currency_class()).dropna(
        subset="currency_class"
    )


def versions_with_ledger_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each version's ledger account from its account number; null if malformed."""
    return Ledger.in_folder(spark, data_dir).accounts.select(
        "account_rk", "account_number", ledger_account().alias("ledger_account")
    )


def versions_in_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions that map to a Form 101 line, with its chapter and characteristic."""
    chart = consistent_chart(Ledger.in_folder(spark, data_dir).chart)
    return versions_with_ledger_account(spark, data_dir).join(chart, "ledger_account")


def versions_per_report_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count versions and distinct accounts per monthly report line.

    More versions than accounts means that the report double-counts some accounts.
    """
    ledger = Ledger.in_folder(spark, data_dir)
    return (
        versions_per_period(ledger.accounts, report_periods(MONTHLY_REPORT_DATES))
        .groupBy(ledger_account().alias("ledger_account"), *PERIOD)
        .agg(
            F.count("account_rk").alias("versions"),
            F.count_distinct("account_rk").alias("accounts"),
        )
        .join(consistent_chart(ledger.chart), "ledger_account")
    )
