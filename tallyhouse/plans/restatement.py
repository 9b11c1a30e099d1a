"""Incremental restatement of closed months after backdated account changes.

An account's turnover, balances and quarantine status are independent of other accounts, so only
the changed accounts are recomputed. In Form 101, only the lines they map to before or after the
change are re-aggregated. Unchanged days and reports are not rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.accounts import ledger_account
from tallyhouse.functions.dates import date_lit
from tallyhouse.functions.validity import VALID_FROM
from tallyhouse.marts import balances, form101
from tallyhouse.marts.dimension import has_version_key
from tallyhouse.marts.turnover import convert_totals_to_rub
from tallyhouse.operators.lookup import Lookup
from tallyhouse.operators.tiles import repartition_by_tile
from tallyhouse.periods import DateRange
from tallyhouse.plans import accounts, fills
from tallyhouse.reports.form101 import diff_measures
from tallyhouse.scratch import materialize, scratch_scope
from tallyhouse.sources.ledger import Ledger
from tallyhouse.tables import ACCOUNTS, BALANCES, FORM_101, MERGED_ACCOUNTS, TURNOVER
from tallyhouse.warehouse import audit
from tallyhouse.warehouse.store import Warehouse

SUPERSEDED_REPORTS = FORM_101.named("dm", "dm_f101_superseded_f").partitioned()


def restate_for_account_changes(
    warehouse: Warehouse, ledger: Ledger, changes: DataFrame, closed_period: DateRange
) -> DataFrame:
    """Merge backdated account changes and restate the months in `closed_period`.

    The result matches rerunning the closes on the merged versions, with the seed unchanged.
    Returns each Form 101 measure that changed. The old reports are kept until all months are
    restated, so a retry can still compare against them.
    """
    fill_ids = audit.get_latest_fill_ids(warehouse, FORM_101)
    if open_months := [
        month for month in closed_period.months() if month.day_after not in fill_ids
    ]:
        raise ValueError(f"the month of {open_months[0].first} has not been closed")
    if not warehouse.exists(SUPERSEDED_REPORTS):
        warehouse.replace(SUPERSEDED_REPORTS, warehouse.read(FORM_101))

    backdated = changes.where(
        has_version_key() & (F.col(VALID_FROM) <= date_lit(closed_period.last))
    )
    (start_date,) = backdated.agg(
        F.min(F.greatest(VALID_FROM, date_lit(closed_period.first)))
    ).first()
    with scratch_scope(warehouse.spark):
        changed_keys = Lookup.of(backdated.select("account_rk").distinct())
        report_lines = _get_affected_ledger_accounts(
            warehouse.read(ACCOUNTS), ledger.chart, backdated, changed_keys
        )
        accounts.merge_accounts(warehouse, changes)
        if start_date:
            affected_range = DateRange(start_date, closed_period.last)
            versions = materialize(changed_keys.matching(warehouse.read(ACCOUNTS)))
            _revalue_turnover(
                warehouse, versions, ledger.rates, changed_keys, affected_range
            )
            for month in affected_range.months():
                _carry_balances(warehouse, versions, changed_keys, month)
            report_dates = [month.day_after for month in affected_range.months()]
            _recompute_report_lines(
                warehouse, ledger.chart, changed_keys, report_lines, report_dates
            )

    report_versions = (warehouse.read(SUPERSEDED_REPORTS), warehouse.read(FORM_101))
    restated = materialize(
        diff_measures(*report_versions, ["from_date", "to_date", "ledger_account"])
    )
    warehouse.drop(SUPERSEDED_REPORTS)
    return restated


def _get_affected_ledger_accounts(
    stored_accounts: DataFrame,
    chart: DataFrame,
    changes: DataFrame,
    changed_keys: Lookup,
) -> Lookup:
    """The ledger accounts of the changed accounts, before the merge and after it.

    If a stream or an earlier attempt has merged any of the changes, the versions that they replaced
    are gone. Any line could then be affected.
    """
    stored_versions = changed_keys.matching(MERGED_ACCOUNTS.pad(stored_accounts))
    if (
        not stored_versions.dropna(subset="change_id")
        .join(changes, "change_id", "left_semi")
        .isEmpty()
    ):
        return Lookup.of(chart.select("ledger_account").distinct())
    account_numbers = stored_versions.select("account_number").union(
        changes.select("account_number")
    )
    return Lookup.of(
        account_numbers.select(ledger_account().alias("ledger_account")).distinct()
    )


def _revalue_turnover(
    warehouse: Warehouse,
    versions: DataFrame,
    rates: DataFrame,
    changed_keys: Lookup,
    days: DateRange,
) -> None:
    """Recompute rouble turnover for the changed accounts from their stored totals.

    Account versions do not affect totals in the account's own currency, so no postings are read.
    """
    in_range = days.holds("on_date")
    with audit.log_stage(
        warehouse, TURNOVER, audit.LOAD_FOR_DAY, audit.format_fill_descriptions(days)
    ):
        stored_turnover = changed_keys.matching(
            warehouse.read(TURNOVER).where(in_range)
        )
        totals = stored_turnover.select(
            "on_date", "account_rk", "credit_amount", "debet_amount"
        )
        rows = convert_totals_to_rub(totals, versions, rates, days)
        warehouse.replace_rows(TURNOVER, rows, changed_keys, in_range)


def _carry_balances(
    warehouse: Warehouse, versions: DataFrame, changed_keys: Lookup, month: DateRange
) -> None:
    descriptions = audit.format_fill_descriptions(month)
    with audit.log_stage(warehouse, BALANCES, audit.LOAD, descriptions), scratch_scope(
        warehouse.spark
    ):
        opening_balances = changed_keys.matching(
            balances.filter_by_date(warehouse.read(BALANCES), month.day_before)
        )
        turnover = changed_keys.matching(
            warehouse.read(TURNOVER).where(month.holds("on_date"))
        )
        excluded = fills.get_rejected_accounts(
            warehouse, month.day_before, among=changed_keys
        )
        validated_spans = balances.build_validated_spans(
            versions, opening_balances, turnover, month, held_back=excluded
        )
        validated_spans = materialize(balances.drop_report_columns(validated_spans))

        rejected = form101.explode_by_period(
            balances.get_rejections(validated_spans), [month], lambda _: F.lit(True)
        )
        in_month = month.holds("from_date") & month.holds("to_date")
        warehouse.replace_rows(
            fills.REJECTED_ACCOUNTS, rejected, changed_keys, in_month
        )
        partitioned_spans = repartition_by_tile(
            balances.accepted_spans(validated_spans), "account_rk", month
        )
        rows = balances.daily_balances(partitioned_spans)
        warehouse.replace_rows(BALANCES, rows, changed_keys, month.holds("on_date"))


def _recompute_report_lines(
    warehouse: Warehouse,
    chart: DataFrame,
    changed_keys: Lookup,
    lines: Lookup,
    report_dates: Sequence[date],
) -> None:
    """Re-aggregate each line from all its accounts' stored rows, to distinguish null from 0."""
    periods = form101.report_periods(report_dates)
    account_dim = warehouse.read(ACCOUNTS)
    in_periods = _is_in_periods(periods)
    with audit.log_stage(
        warehouse, FORM_101, audit.LOAD, audit.format_fill_descriptions(report_dates)
    ):
        malformed = form101.malformed_accounts(
            changed_keys.matching(account_dim), periods
        )
        warehouse.replace_rows(
            fills.MALFORMED_ACCOUNTS, malformed, changed_keys, in_periods
        )

        with_ledger_account = account_dim.withColumn("ledger_account", ledger_account())
        versions = lines.matching(with_ledger_account).drop("ledger_account")
        account_keys = Lookup.of(versions.select("account_rk").distinct())
        marts = form101.filter_report_inputs(
            warehouse.read(BALANCES), warehouse.read(TURNOVER), periods
        )
        # `form_101` itself filters out accounts that have no row in `versions`.
        report = form101.form_101(
            *map(account_keys.narrow, marts), versions, chart, periods
        )
        warehouse.replace_rows(FORM_101, report, lines, in_periods)


def _is_in_periods(periods: Sequence[DateRange]) -> Column:
    bounds = [
        F.array(date_lit(period.first), date_lit(period.last)) for period in periods
    ]
    return F.array(*form101.PERIOD).isin(bounds)
