"""Month-end close jobs."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_lit, explode_date_range
from tallyhouse.functions.money import total
from tallyhouse.marts.balances import filter_by_date
from tallyhouse.periods import DateRange
from tallyhouse.plans import exchange, fills, loads
from tallyhouse.sources.ledger import Ledger
from tallyhouse.tables import AUDIT_LOG, BALANCES, FORM_101, TURNOVER, Table
from tallyhouse.warehouse import audit
from tallyhouse.warehouse.store import Warehouse


def run_month_close(
    warehouse: Warehouse, ledger: Ledger, month: date, *, resume: bool = False
) -> None:
    """Fill turnover, balances and Form 101 for the given date's month, stopping at the first failure.

    The month starts from the previous close's balances, falling back to the opening balances.
    Earlier days and reports are not modified. An account rejected by the previous close has no
    balance to carry forward, and stays rejected until that close is rerun.

    With `resume`, a stage is skipped if the audit log shows that all its days were filled after
    those of the preceding stage.
    """
    days = DateRange.month_of(month)
    if not (resume and _has_balances(warehouse, days.day_before)):
        fills.write_seed_balances(warehouse, ledger, days.day_before)

    stages = (
        (TURNOVER, days, fills.fill_turnover),
        (BALANCES, days, _carry_balances),
        (FORM_101, [days.day_after], fills.fill_form_101),
    )
    last_fill_id = 0
    for table, dates, run_stage in stages:
        if resume:
            fill_ids = audit.get_latest_fill_ids(warehouse, table)
            resume = all(fill_ids.get(day, 0) > last_fill_id for day in dates)
        if resume:
            last_fill_id = max(fill_ids[day] for day in dates)
        else:
            run_stage(warehouse, ledger, dates)


def _carry_balances(warehouse: Warehouse, ledger: Ledger, days: DateRange) -> None:
    fills.fill_balances(
        warehouse, ledger, days, fills.get_rejected_accounts(warehouse, days.day_before)
    )


def _has_balances(warehouse: Warehouse, day: date) -> bool:
    return (
        warehouse.exists(BALANCES)
        and not filter_by_date(warehouse.read(BALANCES), day).isEmpty()
    )


def run_close_from_extracts(
    warehouse: Warehouse, inbox_path: str, month: date, export_path: str
) -> None:
    """Load the source extracts, close the month, then export and reimport the report."""
    loads.record_file_counts(warehouse, loads.load_inbox(warehouse, inbox_path))
    run_month_close(warehouse, Ledger.in_warehouse(warehouse), month)
    exchange.export_form_101(warehouse, export_path)
    exchange.reimport_form_101(warehouse, export_path)


def compute_control_totals(warehouse: Warehouse, month: date) -> DataFrame:
    """Return the row count, rouble total and audit row count per day and report of a closed month."""
    days = DateRange.month_of(month)
    compute_totals = partial(_compute_table_control_totals, warehouse)
    report_date = F.when(
        F.col("from_date") == date_lit(days.first), F.date_add("to_date", 1)
    )
    return reduce(
        DataFrame.unionByName,
        [
            compute_totals(TURNOVER, days, F.col("on_date"), "debet_amount_rub"),
            compute_totals(BALANCES, days, F.col("on_date"), "balance_out_rub"),
            compute_totals(
                FORM_101,
                DateRange.single(days.day_after),
                report_date,
                "balance_out_total",
            ),
        ],
    )


def _compute_table_control_totals(
    warehouse: Warehouse, table: Table, dates: DateRange, date_expr: Column, amount: str
) -> DataFrame:
    date_spine = warehouse.spark.range(1, numPartitions=1).select(
        explode_date_range(date_lit(dates.first), date_lit(dates.last)).alias("on_date")
    )
    table_rows = warehouse.read(table).select(
        date_expr.alias("on_date"),
        F.lit(1).alias("stored"),
        F.col(amount).alias("amount"),
    )
    audit_log = warehouse.read(AUDIT_LOG).where(F.col("table_name") == table.name)
    audit_rows = audit.filter_fill_entries(audit_log).select(
        "on_date", F.lit(1).alias("logged")
    )
    return (
        date_spine.unionByName(table_rows, allowMissingColumns=True)
        .unionByName(audit_rows, allowMissingColumns=True)
        .where(dates.holds("on_date"))
        .groupBy(F.lit(table.name).alias("table_name"), "on_date")
        .agg(
            F.count("stored").alias("row_count"),
            total("amount").alias("amount_rub"),
            F.count("logged").alias("audit_rows"),
        )
    )
