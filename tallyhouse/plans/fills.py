"""Jobs that populate the data marts.

Fills are idempotent: each overwrites only its own days or periods, even if the result is empty.
Later days are not recomputed. Data is written before the audit log entry.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse import tables
from tallyhouse.functions.dates import date_lit, is_in_dates
from tallyhouse.functions.money import MONEY, convert_currency
from tallyhouse.marts import balances, form101
from tallyhouse.marts.rates import seed_rates
from tallyhouse.marts.turnover import daily_turnover, estimate_turnover_tasks
from tallyhouse.operators.lookup import Lookup
from tallyhouse.operators.sizing import tasks_for_inputs
from tallyhouse.operators.tiles import repartition_by_tile
from tallyhouse.periods import DateRange, collect_distinct_dates
from tallyhouse.scratch import materialize, scratch_scope
from tallyhouse.session import run_concurrently
from tallyhouse.sources.ledger import Ledger
from tallyhouse.streaming import handover
from tallyhouse.tables import BALANCES, DATE, FORM_101, TURNOVER, Table
from tallyhouse.warehouse import audit
from tallyhouse.warehouse.store import Warehouse


def _build_period_quarantine_table(name: str, schema: StructType) -> Table:
    table = Table("quarantine", name, schema, partition_by=form101.PERIOD)
    return table.with_columns(from_date=DATE, to_date=DATE)


REJECTED_ACCOUNTS = _build_period_quarantine_table(
    "balance_accounts", tables.layout(account_rk=tables.BIGINT, reason=tables.STRING)
)
MALFORMED_ACCOUNTS = _build_period_quarantine_table(
    "report_accounts", tables.ACCOUNTS.schema
)
CONFLICTING_CHART_ROWS = _build_period_quarantine_table(
    "report_chart_rows", tables.CHART_OF_ACCOUNTS.schema
)


def overwrite_day_partitions(
    warehouse: Warehouse, mart: Table, rows: DataFrame, days: Iterable[date]
) -> None:
    partitions = [(day,) for day in days]
    warehouse.replace_partitions(mart, rows, partitions, regroup=len(partitions) != 1)


def replace_periods(
    warehouse: Warehouse, table: Table, rows: DataFrame, periods: list[DateRange]
) -> None:
    """Overwrite period partitions. Rows without period columns are written to every period."""
    if "from_date" not in rows.columns:
        rows = form101.explode_by_period(rows, periods, lambda period: F.lit(True))
    warehouse.replace_partitions(
        table, rows, [(period.first, period.last) for period in periods]
    )


def fill_turnover(
    warehouse: Warehouse, ledger: Ledger, days: Iterable[date] | None = None
) -> None:
    """Fill turnover for `days` (e.g. a `DateRange`), defaulting to all days with postings."""
    postings = ledger.postings
    days = (
        collect_distinct_dates(postings, "oper_date")
        if days is None
        else sorted(set(days))
    )
    date_range = DateRange.spanning(days)
    if len(days) < len(date_range):
        postings = postings.where(is_in_dates("oper_date", days))
    with audit.log_stage(
        warehouse, TURNOVER, audit.LOAD_FOR_DAY, audit.format_fill_descriptions(days)
    ):
        num_tasks = estimate_turnover_tasks(postings, ledger.accounts, date_range)
        rows = daily_turnover(
            postings, ledger.accounts, ledger.rates, date_range, num_tasks
        )
        with handover.batch_refill_scope(warehouse, days) as mart:
            overwrite_day_partitions(warehouse, mart, rows, days)


def copy_opening_balances(warehouse: Warehouse, ledger: Ledger) -> None:
    """Overwrite the balance mart with the opening balances, which have no rouble column yet."""
    warehouse.replace(tables.UNCONVERTED_BALANCES, ledger.opening_balances)


def create_balance_mart(warehouse: Warehouse, ledger: Ledger, seed_date: date) -> None:
    """Recreate the balance mart from the opening balances and add their rouble equivalents."""
    copy_opening_balances(warehouse, ledger)
    warehouse.add_column(BALANCES, "balance_out_rub", MONEY)
    warehouse.update_from(
        BALANCES,
        seed_rates(ledger.rates, seed_date),
        ["currency_rk"],
        matched={
            "balance_out_rub": convert_currency(F.col("balance_out"), F.col("rate"))
        },
        unmatched={"balance_out_rub": F.col("balance_out")},
    )


def write_seed_balances(warehouse: Warehouse, ledger: Ledger, seed_date: date) -> None:
    """Write the converted opening balances without overwriting days that are already filled.

    Does nothing if the mart exists and has a fill on or before the seed date. It is already
    seeded, and reconverting its opening balances at a later day's rates would change closed months.
    """
    fill_ids = audit.get_latest_fill_ids(warehouse, BALANCES)
    if any(day <= seed_date for day in fill_ids) and warehouse.exists(BALANCES):
        return
    seed = balances.seed_balances(ledger.opening_balances, ledger.rates, seed_date)
    rows_to_write = seed.where(F.isnull("on_date") | ~is_in_dates("on_date", fill_ids))
    overwrite_day_partitions(
        warehouse, BALANCES, rows_to_write, {seed_date} - set(fill_ids)
    )


def fill_balance_day(warehouse: Warehouse, ledger: Ledger, day: date) -> None:
    """Fill one day from stored turnover and the previous day's balances, rejecting no accounts."""
    with audit.log_stage(
        warehouse, BALANCES, audit.LOAD, audit.format_fill_descriptions([day])
    ):
        rows = balances.next_day_balances(
            ledger.accounts, warehouse.read(BALANCES), warehouse.read(TURNOVER), day
        )
        overwrite_day_partitions(warehouse, BALANCES, rows, [day])


def get_rejected_accounts(
    warehouse: Warehouse, day: date, among: Lookup | None = None
) -> DataFrame | None:
    """Return accounts that have no balance on `day` because a fill of that day rejected them."""
    if not warehouse.exists(REJECTED_ACCOUNTS):
        return None
    from_date = F.col("from_date")
    to_date = F.col("to_date")
    rejected = warehouse.read(REJECTED_ACCOUNTS).where(
        date_lit(day).between(from_date, to_date)
    )
    day_balances = balances.filter_by_date(warehouse.read(BALANCES), day)
    if among:
        rejected = among.matching(rejected)
        day_balances = among.matching(day_balances)
    return rejected.join(day_balances, "account_rk", "left_anti")


def replace_quarantine(
    warehouse: Warehouse, rejected: DataFrame, days: DateRange
) -> None:
    """Write the accounts rejected over `days`, replacing all quarantine partitions within it."""
    warehouse.create(REJECTED_ACCOUNTS)
    date_strings = set(map(str, days))
    partitions_in_range = filter(
        date_strings.issuperset, warehouse.partitions(REJECTED_ACCOUNTS)
    )
    rows = rejected.withColumns(
        {"from_date": date_lit(days.first), "to_date": date_lit(days.last)}
    )
    warehouse.replace_partitions(
        REJECTED_ACCOUNTS, rows, partitions_in_range, regroup=False
    )


def write_balance_spans(
    warehouse: Warehouse, spans: DataFrame, days: DateRange
) -> None:
    """Overwrite the balances for `days`. Each task expands and writes one tile or bucket."""
    if not warehouse.buckets_of(BALANCES):
        spans = repartition_by_tile(spans, "account_rk", days)
    rows = balances.daily_balances(spans)
    partitions = [(day,) for day in days]
    warehouse.replace_partitions(BALANCES, rows, partitions, regroup=False)


def fill_balances(
    warehouse: Warehouse,
    ledger: Ledger,
    days: DateRange,
    held_back: DataFrame | None = None,
) -> None:
    """Fill balances for `days`. Inconsistent and `held_back` accounts go to `REJECTED_ACCOUNTS`.

    Balances are computed once as spans and expanded to daily rows only in the write tasks.
    """
    marts = (warehouse.read(BALANCES), warehouse.read(TURNOVER))
    num_buckets = warehouse.buckets_of(TURNOVER)
    descriptions = audit.format_fill_descriptions(days)
    with audit.log_stage(warehouse, BALANCES, audit.LOAD, descriptions), scratch_scope(
        warehouse.spark
    ):
        if held_back is not None:
            # Materialize first: these may come from the quarantine table this fill overwrites.
            held_back = materialize(held_back.select("account_rk"))
        num_tasks = (
            None
            if num_buckets
            else balances.estimate_span_tasks(ledger.accounts, *marts, days)
        )
        validated_spans = balances.build_validated_spans(
            ledger.accounts, *marts, days, num_buckets, held_back, num_tasks
        )
        # For bucketed marts, materializing the spans would lose the bucketing and add a shuffle.
        if not num_buckets:
            validated_spans = materialize(balances.drop_report_columns(validated_spans))
        replace_quarantine(warehouse, balances.get_rejections(validated_spans), days)
        write_balance_spans(warehouse, balances.accepted_spans(validated_spans), days)


def fill_daily_marts(warehouse: Warehouse, ledger: Ledger, days: DateRange) -> None:
    """Run the independent seed and turnover steps concurrently, then fill balances for `days`."""
    write_seed = partial(write_seed_balances, warehouse, ledger, days.day_before)
    run_concurrently(
        warehouse.spark, [write_seed, partial(fill_turnover, warehouse, ledger, days)]
    )
    fill_balances(warehouse, ledger, days)


def fill_form_101(
    warehouse: Warehouse,
    ledger: Ledger,
    report_dates: Iterable[date],
    *,
    point_in_time: bool = False,
) -> None:
    """Fill Form 101 from the stored marts for the month before each report date.

    Account versions with a malformed number are written to `MALFORMED_ACCOUNTS`, and conflicting
    chart of accounts rows to `CONFLICTING_CHART_ROWS`.
    """
    report_dates = set(report_dates)
    periods = form101.report_periods(report_dates)
    accounts, chart = ledger.accounts, ledger.chart
    marts = (warehouse.read(BALANCES), warehouse.read(TURNOVER))
    quarantine_outputs = (
        (MALFORMED_ACCOUNTS, form101.malformed_accounts(accounts, periods)),
        (CONFLICTING_CHART_ROWS, form101.conflicting_chart_rows(chart)),
    )
    with audit.log_stage(
        warehouse, FORM_101, audit.LOAD, audit.format_fill_descriptions(report_dates)
    ):
        writes = [
            partial(replace_periods, warehouse, *output, periods)
            for output in quarantine_outputs
        ]
        run_concurrently(warehouse.spark, writes)
        # Point-in-time mode does not aggregate by account; bucketing co-locates an account's rows.
        skip_repartition = point_in_time or warehouse.buckets_of(TURNOVER)
        num_tasks = (
            None
            if skip_repartition
            else tasks_for_inputs(*form101.filter_report_inputs(*marts, periods))
        )
        report = form101.form_101(
            *marts,
            accounts,
            chart,
            periods,
            point_in_time=point_in_time,
            tasks=num_tasks,
        )
        replace_periods(warehouse, FORM_101, report, periods)
