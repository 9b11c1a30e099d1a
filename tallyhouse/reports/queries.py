"""Report queries over a ledger snapshot."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import (
    MONTH,
    MONTHLY_REPORT_DATES,
    QUARTER,
    REPORT_DATE,
    SEED_DATE,
)
from tallyhouse.marts import preview
from tallyhouse.marts.legs import Valuation
from tallyhouse.marts.statements import account_openings, statements
from tallyhouse.periods import ONE_DAY
from tallyhouse.plans.trial import create_sandbox
from tallyhouse.reports import audit_log, balances, estimates, form101, listings
from tallyhouse.sources.ledger import Ledger
from tallyhouse.tables import BALANCE_INTERVALS


def _build_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return preview.report(Ledger.in_folder(spark, data_dir), [REPORT_DATE])


def _build_quarter_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return preview.spans(Ledger.in_folder(spark, data_dir), QUARTER)


def form_101_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each Form 101 line reconciles over time and across currency classes."""
    return form101.reconcile_report(_build_report(spark, data_dir))


def form_101_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Form 101 with subtotals and grand totals."""
    return form101.add_subtotals(_build_report(spark, data_dir))


def form_101_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the quarter's second and third monthly reports with their preceding reports."""
    reports = preview.report(Ledger.in_folder(spark, data_dir), MONTHLY_REPORT_DATES)
    return form101.compare_month_over_month(reports, MONTHLY_REPORT_DATES[:-1])


def form_101_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filed Form 101 figures that change when late-arriving postings are included."""
    ledger = Ledger.in_folder(spark, data_dir)
    filed_report = preview.report(ledger.as_known_before(REPORT_DATE), [REPORT_DATE])
    return form101.compute_restatement(
        filed_report, preview.report(ledger, [REPORT_DATE])
    )


def ledger_top_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten accounts by month-end balance within each ledger account."""
    spans = preview.spans(Ledger.in_folder(spark, data_dir), MONTH)
    return balances.get_top_accounts(spans, MONTH.last)


def daily_trial_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily turnover and closing balance per ledger account for the quarter."""
    return balances.compute_trial_balance(_build_quarter_spans(spark, data_dir))


def fx_revaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalue balances at the quarter's month-end exchange rates."""
    ledger = Ledger.in_folder(spark, data_dir)
    month_ends = [day - ONE_DAY for day in MONTHLY_REPORT_DATES]
    return balances.compute_revaluation(
        preview.spans(ledger, QUARTER), ledger.rates, month_ends
    )


def currency_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bank's daily position in each currency for the quarter."""
    ledger = Ledger.in_folder(spark, data_dir)
    return balances.compute_currency_positions(
        preview.spans(ledger, QUARTER), ledger.rates, QUARTER
    )


def average_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average, minimum and maximum daily rouble balance per account and month."""
    return balances.compute_monthly_averages(_build_quarter_spans(spark, data_dir))


def balance_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the quarter's balance history as intervals of unchanged balance."""
    warehouse, ledger = create_sandbox(spark, data_dir)
    intervals = balances.find_unchanged_intervals(preview.spans(ledger, QUARTER))
    warehouse.replace(BALANCE_INTERVALS, intervals)
    return warehouse.read(BALANCE_INTERVALS)


def negative_balance_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in the quarter when an account had a negative balance."""
    return balances.find_negative_balance_periods(
        _build_quarter_spans(spark, data_dir), QUARTER.last
    )


def dropped_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find balances that drop out of the balance mart during the quarter without a posting."""
    return balances.find_dropped_balances(
        _build_quarter_spans(spark, data_dir), QUARTER.last
    )


def account_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each account's statement: its postings in order, with a running balance."""
    ledger = Ledger.in_folder(spark, data_dir)
    openings = account_openings(ledger.accounts, ledger.opening_balances, SEED_DATE)
    return statements(ledger.postings, openings, SEED_DATE)


def turnover_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full turnover mart with stable row numbers for pagination."""
    return listings.add_turnover_row_numbers(
        preview.turnover(Ledger.in_folder(spark, data_dir))
    )


def accounts_valid_on_date(
    spark: SparkSession, data_dir: str, day: date = MONTH.last
) -> DataFrame:
    """List the accounts open on `day`, with ledger account, currency class and currency symbol."""
    ledger = Ledger.in_folder(spark, data_dir)
    return listings.list_open_accounts(
        ledger.accounts, ledger.chart, ledger.currencies, day
    )


def ledger_correspondence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly flows between ledger accounts."""
    ledger = Ledger.in_folder(spark, data_dir)
    return listings.aggregate_ledger_flows(
        Valuation.of(ledger).valued_postings(ledger.postings)
    )


def audit_log_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit log in the bank's local time."""
    return audit_log.format_audit_log(Ledger.in_folder(spark, data_dir).audit_log)


def audit_stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize runs and durations per stage and month."""
    return audit_log.summarize_stage_durations(
        Ledger.in_folder(spark, data_dir).audit_log
    )


def audit_stale_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which days were never populated and which balances are older than their inputs."""
    return audit_log.compute_day_status(Ledger.in_folder(spark, data_dir).audit_log)


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active accounts per day, week and month."""
    return estimates.estimate_active_accounts(
        Ledger.in_folder(spark, data_dir).postings
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of posting leg amounts in roubles per ledger account and side."""
    ledger = Ledger.in_folder(spark, data_dir)
    return estimates.estimate_amount_quantiles(
        Valuation.of(ledger).valued_legs(ledger.postings)
    )


def approx_busiest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which accounts appear in at least 0.5% of all debits or credits."""
    return estimates.estimate_frequent_accounts(
        Ledger.in_folder(spark, data_dir).postings
    )
