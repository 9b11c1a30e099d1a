"""Jobs that refresh populated marts after their source data changes."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import is_in_dates
from tallyhouse.marts.balances import (
    balance_spans,
    daily_balances,
    drop_report_columns,
    rejected_accounts,
    estimate_span_tasks,
)
from tallyhouse.marts.rates import days_with_changed_rates
from tallyhouse.operators.compare import differences
from tallyhouse.operators.sizing import tasks_for_inputs
from tallyhouse.operators.spans import version_spans
from tallyhouse.periods import ONE_DAY, DateRange, collect_distinct_dates
from tallyhouse.plans import fills, loads
from tallyhouse.scratch import materialize, scratch_scope
from tallyhouse.sources.ledger import Ledger
from tallyhouse.tables import BALANCES, POSTINGS, RATES, TURNOVER
from tallyhouse.warehouse import audit
from tallyhouse.warehouse.store import Warehouse, needs_repartition

SUPERSEDED_RATES = RATES.named("ds", "md_exchange_rate_superseded_d")


def withdraw_postings(
    warehouse: Warehouse, ledger: Ledger, day: date, refill_range: DateRange
) -> None:
    """Delete a business day's postings, then refill turnover for that day and `refill_range`."""
    warehouse.delete_where(POSTINGS, is_in_dates("oper_date", [day]))
    fills.fill_turnover(
        warehouse, ledger.with_stored(warehouse, POSTINGS), {day, *refill_range}
    )


def refill_day(warehouse: Warehouse, ledger: Ledger, day: date) -> None:
    """Refill one day in the turnover and balance marts without recomputing later balances.

    Accounts rejected on the previous day, or over a longer range that includes `day`, remain
    excluded until that range is refilled.
    """
    fills.fill_turnover(warehouse, ledger, [day])
    excluded = fills.get_rejected_accounts(warehouse, day - ONE_DAY)
    if excluded is not None:
        range_rejections = fills.get_rejected_accounts(warehouse, day).where(
            "from_date < to_date"
        )
        excluded = excluded.union(range_rejections)
    fills.fill_balances(warehouse, ledger, DateRange.single(day), excluded)


def apply_late_postings(
    warehouse: Warehouse,
    ledger: Ledger,
    late_postings: DataFrame,
    closed_period: DateRange,
) -> None:
    """Append `late_postings` to the stored postings and update the marts for `closed_period`.

    If this fails after the append, recover with `refill_late_days`, which is idempotent.
    """
    days = collect_distinct_dates(
        late_postings.where(closed_period.holds("oper_date")), "oper_date"
    )
    warehouse.append(
        POSTINGS, late_postings, regroup=needs_repartition(POSTINGS, late_postings)
    )
    refill_late_days(
        warehouse, ledger.with_stored(warehouse, POSTINGS), days, closed_period
    )


def refill_late_days(
    warehouse: Warehouse, ledger: Ledger, days: Iterable[date], closed_period: DateRange
) -> None:
    """Refill turnover for `days`, and balances from the earliest of them to the period end.

    Accounts are validated over all of `closed_period`, so the result matches a full refill of it.
    """
    days = sorted(days)
    if not days:
        return
    fills.fill_turnover(warehouse, ledger, days)
    refill_range = DateRange(days[0], closed_period.last)
    descriptions = audit.format_fill_descriptions(refill_range)
    with audit.log_stage(warehouse, BALANCES, audit.LOAD, descriptions), scratch_scope(
        warehouse.spark
    ):
        balances, turnover = warehouse.read(BALANCES), warehouse.read(TURNOVER)
        excluded = fills.get_rejected_accounts(warehouse, closed_period.day_before)
        rejected = rejected_accounts(
            ledger.accounts, balances, turnover, closed_period, excluded
        )
        rejected = materialize(rejected)
        fills.replace_quarantine(warehouse, rejected, closed_period)
        accepted = ledger.accounts.join(rejected, "account_rk", "left_anti")
        if closed_period.first < refill_range.first:
            _sync_balance_accounts(
                warehouse,
                accepted,
                DateRange(closed_period.first, refill_range.first - ONE_DAY),
            )
        balances = warehouse.read(BALANCES)
        num_tasks = estimate_span_tasks(
            ledger.accounts, balances, turnover, refill_range
        )
        spans = balance_spans(
            accepted, balances, turnover, refill_range, tasks=num_tasks
        )
        fills.write_balance_spans(
            warehouse, materialize(drop_report_columns(spans)), refill_range
        )


def _sync_balance_accounts(
    warehouse: Warehouse, accounts: DataFrame, days: DateRange
) -> None:
    """Add or remove balances so `days` covers exactly `accounts`, without recomputing stored rows.

    Skips the write if the set of accounts is unchanged, as it usually is after late postings.
    """
    balances = warehouse.read(BALANCES)
    stored_rows = balances.where(days.holds("on_date"))
    expected_keys = (
        version_spans(accounts, days).select("account_rk").dropna().distinct()
    )
    changed_keys = materialize(
        differences(stored_rows.select("account_rk").distinct(), expected_keys)
    )
    if changed_keys.isEmpty():
        return
    missing_accounts = accounts.join(changed_keys, "account_rk", "left_semi")
    new_rows = daily_balances(
        balance_spans(missing_accounts, balances, warehouse.read(TURNOVER), days)
    )
    unchanged_rows = stored_rows.join(changed_keys, "account_rk", "left_anti")
    fills.overwrite_day_partitions(
        warehouse, BALANCES, unchanged_rows.unionByName(new_rows), days
    )


def reload_rates(warehouse: Warehouse, ledger: Ledger, path: str) -> DataFrame:
    """Replace the ledger's exchange rates and refill turnover for the affected days.

    Returns the mart rows that were 'removed' and 'added'. The old rates are kept until the refill
    succeeds, so a retry can still identify the affected days.
    """
    if not warehouse.exists(SUPERSEDED_RATES):
        warehouse.replace(SUPERSEDED_RATES, ledger.rates)
    loads.load_table(warehouse, path, loads.RATE_LOAD)
    turnover = warehouse.read(TURNOVER)
    filled_days = set(collect_distinct_dates(turnover, "on_date"))
    rate_versions = (warehouse.read(SUPERSEDED_RATES), warehouse.read(RATES))
    affected_days = filled_days.intersection(
        days_with_changed_rates(*rate_versions, DateRange.spanning(filled_days))
    )

    old_rows = materialize(turnover.where(is_in_dates("on_date", affected_days)))
    fills.fill_turnover(warehouse, ledger.with_stored(warehouse, RATES), affected_days)
    warehouse.drop(SUPERSEDED_RATES)
    new_rows = warehouse.read(TURNOVER).where(is_in_dates("on_date", affected_days))
    return differences(old_rows, new_rows, tasks_for_inputs(old_rows, new_rows)).drop(
        "copies"
    )
