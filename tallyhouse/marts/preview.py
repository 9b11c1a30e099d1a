"""Compute the marts directly from a ledger, for reports that do not need stored mart tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.marts.balances import (
    balance_spans,
    filter_by_date,
    seed_balances,
    estimate_span_tasks,
)
from tallyhouse.marts.form101 import (
    form_101,
    report_periods,
    snapshot_days,
    versions_per_period,
)
from tallyhouse.marts.legs import posting_date_range
from tallyhouse.marts.turnover import daily_turnover, estimate_turnover_tasks
from tallyhouse.operators.sizing import tasks_for_inputs
from tallyhouse.operators.spans import explode_selected_days
from tallyhouse.periods import DateRange
from tallyhouse.scratch import materialize
from tallyhouse.sources.ledger import Ledger
from tallyhouse.tables import BALANCES


def turnover(ledger: Ledger, days: DateRange | None = None) -> DataFrame:
    """Compute turnover for `days`, by default for every day with postings."""
    postings = ledger.postings
    accounts = ledger.accounts
    days = days or posting_date_range(postings)
    tasks = estimate_turnover_tasks(postings, accounts, days)
    return daily_turnover(postings, accounts, ledger.rates, days, tasks)


def seed(ledger: Ledger, days: DateRange) -> DataFrame:
    """Return the opening balances, with rouble amounts, for the day before `days`."""
    valued = seed_balances(ledger.opening_balances, ledger.rates, days.day_before)
    return filter_by_date(valued, days.day_before)


def spans(ledger: Ledger, days: DateRange) -> DataFrame:
    """Compute `balance_spans` for `days`, starting from the opening balances."""
    postings = ledger.postings
    accounts = ledger.accounts
    tasks = estimate_turnover_tasks(postings, accounts, days)
    turnover_df = daily_turnover(postings, accounts, ledger.rates, days, tasks)
    return balance_spans(accounts, seed(ledger, days), turnover_df, days, tasks=tasks)


def report_inputs(
    ledger: Ledger, periods: Sequence[DateRange]
) -> tuple[DataFrame, DataFrame]:
    """Return the opening and closing balances of the periods, and the turnover within them."""
    days = DateRange(
        min(period.first for period in periods), max(p.last for p in periods)
    )
    opening_balances = seed(ledger, days)
    turnover_df = materialize(turnover(ledger, days))
    tasks = estimate_span_tasks(ledger.accounts, opening_balances, turnover_df, days)
    spans_df = balance_spans(
        ledger.accounts, opening_balances, turnover_df, days, tasks=tasks
    )
    later_balances = explode_selected_days(
        spans_df, snapshot_days(periods) - {days.day_before}
    )
    return opening_balances.unionByName(BALANCES.conform(later_balances)), turnover_df


def report(ledger: Ledger, report_dates: Iterable[date]) -> DataFrame:
    """Build Form 101 for `report_dates`, rolling balances forward from the first period's start."""
    periods = report_periods(report_dates)
    accounts = ledger.accounts
    balances, turnover_df = report_inputs(ledger, periods)
    tasks = tasks_for_inputs(turnover_df, versions_per_period(accounts, periods))
    if tasks:
        # Materialize because aggregating with `tasks` scans the input more than once.
        balances = materialize(
            balances.select("account_rk", "on_date", "balance_out_rub")
        )
    return form_101(balances, turnover_df, accounts, ledger.chart, periods, tasks=tasks)
