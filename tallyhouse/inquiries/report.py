"""Queries for the sections of Form 101, including the ledger accounts that the form excludes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.defaults import MONTH
from tallyhouse.functions.accounts import sum_by_currency_class
from tallyhouse.functions.money import total
from tallyhouse.marts import form101, preview
from tallyhouse.operators.spans import explode_selected_days
from tallyhouse.sources.ledger import Ledger
from tallyhouse.tables import BALANCES, FORM_101
from tallyhouse.warehouse.audit import filter_fill_entries

_REPORT_LINE_KEYS = ["ledger_account", "chapter", "characteristic"]


def _map_to_report_lines(ledger: Ledger, figures: DataFrame) -> DataFrame:
    account_figures = form101.join_overlapping_versions(
        figures, ledger.accounts, [MONTH]
    )
    return account_figures.join(
        form101.consistent_chart(ledger.chart), "ledger_account"
    )


def _get_opening_figures(ledger: Ledger) -> DataFrame:
    return _map_to_report_lines(
        ledger, form101.balance_figures(preview.seed(ledger, MONTH), [MONTH])
    )


def _get_turnover_figures(ledger: Ledger) -> DataFrame:
    return _map_to_report_lines(
        ledger, form101.turnover_figures(preview.turnover(ledger, MONTH), [MONTH])
    )


def _get_closing_figures(ledger: Ledger) -> DataFrame:
    closing_balances = BALANCES.conform(
        explode_selected_days(preview.spans(ledger, MONTH), [MONTH.last])
    )
    return _map_to_report_lines(
        ledger, form101.balance_figures(closing_balances, [MONTH])
    )


def _aggregate_section(figures: DataFrame, *amount_cols: str) -> DataFrame:
    agg_groups = (sum_by_currency_class(F.col(name), name) for name in amount_cols)
    return figures.groupBy(*_REPORT_LINE_KEYS).agg(
        *(expr for group in agg_groups for expr in group)
    )


def opening_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rouble, foreign and total balances per ledger account on the day before the month."""
    return _aggregate_section(
        _get_opening_figures(Ledger.in_folder(spark, data_dir)), "balance_in"
    )


def turnover_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rouble, foreign and total turnover per ledger account, even with no opening balance."""
    return _aggregate_section(
        _get_turnover_figures(Ledger.in_folder(spark, data_dir)), "turn_deb", "turn_cre"
    )


def closing_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rouble, foreign and total balances per ledger account at month end."""
    return _aggregate_section(
        _get_closing_figures(Ledger.in_folder(spark, data_dir)), "balance_out"
    )


def full_chart_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all three sections to the chart of accounts, including accounts the form excludes."""
    chart = form101.consistent_chart(Ledger.in_folder(spark, data_dir).chart)
    sections = (
        build_section(spark, data_dir).drop("chapter", "characteristic")
        for build_section in (opening_section, turnover_section, closing_section)
    )
    return reduce(
        lambda acc, section: acc.join(section, "ledger_account", "left"),
        sections,
        chart,
    )


def opening_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the form at month start, with its full schema and only opening balances populated."""
    opening_balances = opening_section(spark, data_dir)
    return FORM_101.pad(
        form101.explode_by_period(opening_balances, [MONTH], lambda period: F.lit(True))
    )


def opening_by_chapter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the opening balance sheet: assets and liabilities per chapter."""
    by_chapter = _get_opening_figures(Ledger.in_folder(spark, data_dir)).groupBy(
        "chapter", "characteristic"
    )
    return by_chapter.agg(total("balance_in").alias("balance_in_total"))


def opening_by_currency_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the opening assets and liabilities into rouble and foreign currency totals."""
    by_side = _get_opening_figures(Ledger.in_folder(spark, data_dir)).groupBy(
        "characteristic"
    )
    return by_side.agg(*sum_by_currency_class(F.col("balance_in"), "balance_in"))


def turnover_by_ledger_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the month's debits and credits by ledger account, including accounts not in the chart."""
    ledger = Ledger.in_folder(spark, data_dir)
    figures = form101.turnover_figures(preview.turnover(ledger, MONTH), [MONTH])
    return (
        form101.join_overlapping_versions(figures, ledger.accounts, [MONTH])
        .groupBy("ledger_account")
        .agg(
            total("turn_deb").alias("turn_deb_total"),
            total("turn_cre").alias("turn_cre_total"),
        )
    )


def logged_fill_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business date of each fill in the audit log, parsed from its description."""
    fills = filter_fill_entries(Ledger.in_folder(spark, data_dir).audit_log)
    return fills.select("id", "table_name", "on_date")


def logged_report_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting period and opening date of each Form 101 fill in the audit log."""
    reports = logged_fill_dates(spark, data_dir).where(
        F.col("table_name") == FORM_101.name
    )
    period_start = F.add_months("on_date", -1)
    return reports.select(
        "id",
        F.col("on_date").alias("report_date"),
        F.date_sub(period_start, 1).alias("opening_date"),
        period_start.alias("from_date"),
        F.date_sub("on_date", 1).alias("to_date"),
    )
