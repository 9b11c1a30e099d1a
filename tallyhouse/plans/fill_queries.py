"""Queries that run the fill and refill jobs on a ledger snapshot, each in a sandbox warehouse."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import tables
from tallyhouse.defaults import (
    MONTH,
    MONTHLY_REPORT_DATES,
    QUARTER,
    REPORT_DATE,
    SEED_DATE,
)
from tallyhouse.functions.dates import date_lit
from tallyhouse.functions.money import total
from tallyhouse.marts import preview, routines
from tallyhouse.marts.balances import rejected_accounts, filter_by_date
from tallyhouse.marts.legs import lag_days, posting_legs
from tallyhouse.operators.lookup import Lookup
from tallyhouse.periods import ONE_DAY, DateRange
from tallyhouse.plans import accounts, close, fills, refills, sql_fills
from tallyhouse.plans.restatement import restate_for_account_changes
from tallyhouse.plans.trial import create_sandbox
from tallyhouse.scratch import materialize
from tallyhouse.session import configure, get_shuffle_partitions
from tallyhouse.sources.archive import unpack_inbox
from tallyhouse.tables import AUDIT_LOG, BALANCES, FORM_101, POSTINGS, TURNOVER
from tallyhouse.warehouse import audit
from tallyhouse.warehouse.store import needs_repartition


def account_turnover_day(
    spark: SparkSession, data_dir: str, day: date = MONTH.last
) -> DataFrame:
    """Return the turnover mart after filling a single day."""
    warehouse, ledger = create_sandbox(spark, data_dir)
    fills.fill_turnover(warehouse, ledger, [day])
    return warehouse.read(TURNOVER)


def account_turnover_range(
    spark: SparkSession, data_dir: str, days: DateRange = MONTH
) -> DataFrame:
    """Return the turnover mart after filling a date range."""
    warehouse, ledger = create_sandbox(spark, data_dir)
    fills.fill_turnover(warehouse, ledger, days)
    return warehouse.read(TURNOVER)


def account_turnover_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turnover mart after backfilling every day that has postings."""
    warehouse, ledger = create_sandbox(spark, data_dir)
    fills.fill_turnover(warehouse, ledger)
    return warehouse.read(TURNOVER)


def audit_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot's audit log with one row appended per day of a turnover backfill."""
    warehouse, ledger = create_sandbox(spark, data_dir, AUDIT_LOG)
    fills.fill_turnover(warehouse, ledger)
    return warehouse.read(AUDIT_LOG)


def audit_rows_of_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit rows added by a month's daily mart fills, continuing the id sequence."""
    warehouse, ledger = create_sandbox(spark, data_dir, AUDIT_LOG)
    last_existing_id = audit.get_last_id(warehouse)
    fills.fill_daily_marts(warehouse, ledger, MONTH)
    new_rows = warehouse.read(AUDIT_LOG).where(F.col("id") > last_existing_id)
    return new_rows.drop("start_stage", "end_stage")


def balance_seed(
    spark: SparkSession, data_dir: str, seed_date: date = SEED_DATE
) -> DataFrame:
    """Return the balance mart after initializing it from the opening balances."""
    warehouse, ledger = create_sandbox(spark, data_dir)
    fills.create_balance_mart(warehouse, ledger, seed_date)
    return warehouse.read(BALANCES)


def account_balance_day(
    spark: SparkSession, data_dir: str, day: date = MONTH.first
) -> DataFrame:
    """Return the balances for the day after the opening balances."""
    warehouse, ledger = create_sandbox(spark, data_dir)
    fills.write_seed_balances(warehouse, ledger, day - ONE_DAY)
    fills.fill_turnover(warehouse, ledger, [day])
    fills.fill_balance_day(warehouse, ledger, day)
    return filter_by_date(warehouse.read(BALANCES), day)


def account_balance_range(
    spark: SparkSession, data_dir: str, days: DateRange = MONTH
) -> DataFrame:
    """Return each account's daily balances over a date range."""
    warehouse, ledger = create_sandbox(spark, data_dir)
    fills.fill_daily_marts(warehouse, ledger, days)
    return warehouse.read(BALANCES).where(days.holds("on_date"))


def balance_rejected_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts quarantined by a month's balance fill, with rejection reasons."""
    warehouse, ledger = create_sandbox(spark, data_dir)
    fills.fill_daily_marts(warehouse, ledger, MONTH)
    return warehouse.read(fills.REJECTED_ACCOUNTS).select("account_rk", "reason")


def form_101_report(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return Form 101 for the month before the report date, built from the stored marts."""
    warehouse, ledger = create_sandbox(spark, data_dir)
    fills.fill_daily_marts(warehouse, ledger, DateRange.reported_on(report_date))
    fills.fill_form_101(warehouse, ledger, [report_date])
    return warehouse.read(FORM_101)


def form_101_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Form 101 for each month of the quarter and for the month before its last day."""
    warehouse, ledger = create_sandbox(spark, data_dir)
    fills.fill_daily_marts(warehouse, ledger, QUARTER)
    fills.fill_form_101(warehouse, ledger, [*MONTHLY_REPORT_DATES, QUARTER.last])
    return warehouse.read(FORM_101)


def form_101_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time Form 101, counting each account once and keeping new ledger accounts."""
    warehouse, ledger = create_sandbox(spark, data_dir)
    fills.fill_daily_marts(warehouse, ledger, MONTH)
    fills.fill_form_101(warehouse, ledger, [REPORT_DATE], point_in_time=True)
    return warehouse.read(FORM_101).select(
        "chapter", "ledger_account", "characteristic", *tables.FORM_101_MEASURES
    )


def form_101_from_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Form 101 by calling its SQL routine on the stored marts."""
    warehouse, ledger = create_sandbox(spark, data_dir)
    fills.fill_daily_marts(warehouse, ledger, MONTH)
    routines.define_mart_routines(
        ledger, warehouse.read(BALANCES), warehouse.read(TURNOVER)
    )
    return spark.sql(
        "SELECT * FROM form_101(:report_date)", {"report_date": REPORT_DATE}
    )


def balances_from_sql(
    spark: SparkSession, data_dir: str, day: date = MONTH.first
) -> DataFrame:
    """Return the first day's balances by calling the `account_balance` SQL routine."""
    _, ledger = create_sandbox(spark, data_dir)
    days = DateRange.single(day)
    seed = preview.seed(ledger, days)
    turnover = preview.turnover(ledger, days)
    routines.define_mart_routines(ledger, seed, turnover)
    return spark.sql("SELECT * FROM account_balance(:day)", {"day": day})


def marts_filled_from_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill two days using only SQL in a new session, rerun one, and return the balance mart."""
    warehouse, ledger = create_sandbox(
        spark, data_dir, POSTINGS, tables.ACCOUNTS, tables.RATES
    )
    fills.write_seed_balances(warehouse, ledger, SEED_DATE)
    routines.store_routines(warehouse)
    scripts = sql_fills.build_turnover_script(
        warehouse
    ), sql_fills.build_balance_script(warehouse)
    other_session = configure(spark.newSession())
    for day in (MONTH.first, MONTH.first + ONE_DAY, MONTH.first + ONE_DAY):
        for script in scripts:
            other_session.sql(script, {"day": day})
    return warehouse.read(BALANCES)


def month_close(
    spark: SparkSession, data_dir: str, month: date = MONTH.first
) -> DataFrame:
    """Run a month-end close and return its control totals."""
    warehouse, ledger = create_sandbox(spark, data_dir)
    close.run_month_close(warehouse, ledger, month)
    return close.compute_control_totals(warehouse, month)


def bucketed_month_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the close on marts bucketed by account, so the balance fill shuffles neither mart.

    `spark.tallyhouse.buckets` sets the bucket count and defaults to the shuffle partition count.
    """
    num_buckets = int(
        spark.conf.get("spark.tallyhouse.buckets", str(get_shuffle_partitions(spark)))
    )
    warehouse, ledger = create_sandbox(spark, data_dir, buckets=num_buckets)
    close.run_month_close(warehouse, ledger, MONTH.first)
    return close.compute_control_totals(warehouse, MONTH.first)


def following_month_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals for a second month, with balances carried forward from the first."""
    warehouse, ledger = create_sandbox(spark, data_dir)
    close.run_month_close(warehouse, ledger, MONTH.first)
    close.run_month_close(warehouse, ledger, MONTH.day_after)
    return close.compute_control_totals(warehouse, MONTH.day_after)


def turnover_truncate_refill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return turnover mart statistics after a backfill, a truncate and a single-day refill."""
    warehouse, ledger = create_sandbox(spark, data_dir)

    def compute_mart_stats(step: str) -> DataFrame:
        mart = warehouse.read(TURNOVER)
        stats = mart.select(
            F.lit(step).alias("step"),
            F.count("*").alias("row_count"),
            F.count_distinct("on_date").alias("days"),
            total("debet_amount_rub").alias("debet_amount_rub"),
            total("credit_amount_rub").alias("credit_amount_rub"),
            F.lit(len(mart.columns)).alias("column_count"),
        )
        return materialize(stats)

    fills.fill_turnover(warehouse, ledger)
    filled_stats = compute_mart_stats("filled")
    warehouse.truncate(TURNOVER)
    truncated_stats = compute_mart_stats("truncated")
    fills.fill_turnover(warehouse, ledger, [MONTH.last])
    return filled_stats.unionByName(truncated_stats).unionByName(
        compute_mart_stats("refilled")
    )


def withdraw_posting_day(
    spark: SparkSession, data_dir: str, day: date = date(2018, 1, 15)
) -> DataFrame:
    """Return daily posting counts and turnover totals after deleting one day's postings."""
    warehouse, ledger = create_sandbox(spark, data_dir, POSTINGS)
    fills.fill_turnover(warehouse, ledger)
    refills.withdraw_postings(
        warehouse, ledger, day, DateRange(day - ONE_DAY, day + ONE_DAY)
    )
    dfs = [
        warehouse.read(POSTINGS).select(
            F.col("oper_date").alias("on_date"), F.lit(1).alias("p")
        ),
        warehouse.read(TURNOVER).select(
            "on_date", "debet_amount_rub", F.lit(1).alias("t")
        ),
        spark.range(1, numPartitions=1).select(date_lit(day).alias("on_date")),
    ]
    return (
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
        .groupBy("on_date")
        .agg(
            F.count("p").alias("postings"),
            F.count("t").alias("turnover_rows"),
            total("debet_amount_rub").alias("debet_amount_rub"),
        )
    )


def balance_day_refill(
    spark: SparkSession, data_dir: str, day: date = date(2018, 1, 11)
) -> DataFrame:
    """Return a month's balances from on-time postings, with one day refilled from all postings.

    Accounts rejected under either set of postings are excluded to keep all days comparable.
    """
    warehouse, ledger = create_sandbox(spark, data_dir)
    on_time_ledger = ledger.with_table(POSTINGS, ledger.postings.where(lag_days() <= 0))
    fills.write_seed_balances(warehouse, ledger, SEED_DATE)
    fills.fill_turnover(warehouse, on_time_ledger, MONTH)
    full_turnover = preview.turnover(ledger, MONTH)
    excluded = rejected_accounts(
        ledger.accounts, warehouse.read(BALANCES), full_turnover, MONTH
    )
    fills.fill_balances(warehouse, ledger, MONTH, held_back=excluded)
    refills.refill_day(warehouse, ledger, day)
    return warehouse.read(BALANCES).where(MONTH.holds("on_date"))


def late_posting_refill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balances in a closed month that change after applying late-arriving postings."""
    warehouse, ledger = create_sandbox(spark, data_dir)
    ledger_at_close = ledger.as_known_before(REPORT_DATE)
    known_postings = ledger_at_close.postings
    warehouse.replace(
        POSTINGS, known_postings, regroup=needs_repartition(POSTINGS, known_postings)
    )
    fills.fill_daily_marts(warehouse, ledger_at_close, MONTH)
    late_postings = ledger.postings_since(REPORT_DATE)
    # A balance depends only on its own account's postings, so other accounts cannot change.
    late_legs = posting_legs(late_postings.where(MONTH.holds("oper_date")))
    affected_accounts = Lookup.of(late_legs.select("account_rk").distinct())

    def read_affected_balances() -> DataFrame:
        stored_balances = warehouse.read(BALANCES).where(MONTH.holds("on_date"))
        return affected_accounts.narrow(stored_balances.drop("currency_rk"))

    rename_map = {
        "balance_out": "old_balance_out",
        "balance_out_rub": "old_balance_out_rub",
    }
    old_balances = materialize(read_affected_balances().withColumnsRenamed(rename_map))
    refills.apply_late_postings(warehouse, ledger, late_postings, MONTH)
    return (
        old_balances.join(read_affected_balances(), ["account_rk", "on_date"])
        .where(F.struct(*rename_map) != F.struct(*rename_map.values()))
        .select(
            "account_rk",
            "on_date",
            "old_balance_out",
            "balance_out",
            "old_balance_out_rub",
            "balance_out_rub",
        )
    )


def rate_reload_refill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turnover rows removed and added by loading the corrected exchange rates."""
    warehouse, ledger = create_sandbox(spark, data_dir, tables.RATES)
    fills.fill_turnover(warehouse, ledger)
    inbox = unpack_inbox(spark, data_dir, [tables.RATES])
    return refills.reload_rates(warehouse, ledger, f"{inbox}/{tables.RATES.name}")


def account_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account dimension after upserting the pending changes."""
    warehouse, ledger = create_sandbox(spark, data_dir, tables.ACCOUNTS)
    accounts.merge_accounts(warehouse, ledger.account_changes)
    return warehouse.read(tables.MERGED_ACCOUNTS)


def account_change_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report measures in a closed quarter restated by backdated account changes."""
    warehouse, ledger = create_sandbox(spark, data_dir, tables.ACCOUNTS)
    for month in QUARTER.months():
        close.run_month_close(warehouse, ledger, month.first)
    restated = restate_for_account_changes(
        warehouse, ledger, ledger.account_changes, QUARTER
    )
    return restated.drop("to_date")


def account_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account history with overlaps resolved and redundant versions merged."""
    warehouse, ledger = create_sandbox(spark, data_dir)
    accounts.repair_accounts(warehouse, ledger.accounts)
    return warehouse.read(accounts.REPAIRED_ACCOUNTS)
