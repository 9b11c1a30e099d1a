"""Entry points for running the data quality checks on a ledger snapshot."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.controls import accounts, marts, postings, rates, sampling
from tallyhouse.defaults import MONTH, QUARTER, REPORT_DATE, SEED_DATE
from tallyhouse.marts import preview
from tallyhouse.marts.legs import Valuation
from tallyhouse.periods import DateRange
from tallyhouse.sources.ledger import Ledger


def double_entry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each day's debits and credits balance in roubles."""
    ledger = Ledger.in_folder(spark, data_dir)
    return postings.check_double_entry(
        Valuation.of(ledger).postings_in_roubles(ledger.postings)
    )


def duplicate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate postings. The marts do not deduplicate them."""
    return postings.find_duplicates(Ledger.in_folder(spark, data_dir).postings)


def orphan_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize legs whose account is null, unknown or not open on the posting date."""
    ledger = Ledger.in_folder(spark, data_dir)
    return postings.find_orphan_legs(ledger.postings, ledger.accounts)


def posting_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute posting arrival lag, which indicates when a business day can be closed."""
    return postings.compute_lateness(Ledger.in_folder(spark, data_dir).postings)


def posting_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return debits far above their account's median."""
    return postings.find_amount_outliers(Ledger.in_folder(spark, data_dir).postings)


def posting_audit_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Sample 25 postings per business day. The result is deterministic for a given seed."""
    return sampling.sample_daily_postings(
        Ledger.in_folder(spark, data_dir).postings, seed=seed
    )


def dormant_accounts(
    spark: SparkSession, data_dir: str, as_of: date = QUARTER.last
) -> DataFrame:
    """Return open accounts with no postings in the 30 days ending on `as_of`."""
    ledger = Ledger.in_folder(spark, data_dir)
    return accounts.find_dormant_accounts(ledger.accounts, ledger.postings, as_of)


def account_version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts whose versions have duplicates, invalid date ranges, overlaps or gaps."""
    return accounts.find_version_conflicts(Ledger.in_folder(spark, data_dir).accounts)


def account_chart_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the account versions that Form 101 would drop or misclassify."""
    ledger = Ledger.in_folder(spark, data_dir)
    return accounts.find_chart_mismatches(ledger.accounts, ledger.chart)


def rate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarter's date ranges with missing or conflicting foreign currency rates."""
    ledger = Ledger.in_folder(spark, data_dir)
    date_range = DateRange(SEED_DATE, QUARTER.last)
    leg_counts = Valuation.of(ledger, date_range).leg_counts(
        ledger.postings.where(date_range.holds("oper_date"))
    )
    return rates.find_coverage_issues(
        ledger.currencies, ledger.rates, leg_counts, date_range
    )


def turnover_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days in a closed month whose turnover is stale due to late-arriving postings."""
    ledger = Ledger.in_folder(spark, data_dir)
    turnover_at_close = preview.turnover(ledger.as_known_before(REPORT_DATE), MONTH)
    return marts.find_turnover_drift(
        turnover_at_close, ledger.postings.where(MONTH.holds("oper_date"))
    )


def form_101_break_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each Form 101 reconciliation break to its account-level causes."""
    ledger = Ledger.in_folder(spark, data_dir)
    inputs = preview.report_inputs(ledger, [MONTH])
    return marts.find_break_causes(*inputs, ledger.accounts, ledger.chart, MONTH)
