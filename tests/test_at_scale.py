"""Query plans for a large ledger, and their results on a small dataset of edge cases."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tallyhouse import DateRange, Ledger, Warehouse
from tallyhouse.controls import queries as controls
from tallyhouse.defaults import MONTH
from tallyhouse.marts import preview
from tallyhouse.marts import queries as marts
from tallyhouse.marts.balances import balance_spans, filter_by_date
from tallyhouse.marts.form101 import form_101
from tallyhouse.marts.legs import Valuation
from tallyhouse.models.queries import counter_account_suggestions
from tallyhouse.operators.lookup import ROWS_PER_TASK
from tallyhouse.operators.tiles import TILE_DAYS
from tallyhouse.plans import fills
from tallyhouse.reports import queries as reports
from tallyhouse.tables import BALANCES, TURNOVER
from tests import small_bank
from tests.support import (
    OPEN_END_DATE,
    assert_rows,
    get_physical_plan,
    collect_rows,
    override_spark_conf,
)


def get_parquet_scans(df):
    plan = df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        block
        for block in plan.split("\n\n")
        if re.match(r"\s*\(\d+\) Scan parquet", block)
    ]


def test_turnover_scans_postings_once_with_date_pushdown(spark, snapshot):
    turnover = preview.turnover(
        Ledger.in_folder(spark, snapshot), DateRange.single(MONTH.last)
    )
    (scan,) = (scan for scan in get_parquet_scans(turnover) if "ft_posting_f" in scan)
    assert (
        "GreaterThanOrEqual(oper_date,2018-01-31)" in scan and "received_at" not in scan
    )


@pytest.mark.usefixtures("as_if_large")
def test_single_day_postings_are_shuffled_once(spark, snapshot):
    turnover = preview.turnover(
        Ledger.in_folder(spark, snapshot), DateRange.single(MONTH.last)
    )
    join_subplan = re.search(
        r"Join \[account_rk.*?FileScan", get_physical_plan(turnover), re.DOTALL
    )[0]
    assert join_subplan.count("Exchange") == 1


@pytest.mark.usefixtures("as_if_large")
def test_valuation_pushes_down_date_filter_with_large_accounts_table(spark, snapshot):
    ledger = Ledger.in_folder(spark, snapshot)
    legs = Valuation.of(ledger, DateRange.single(MONTH.last)).valued_legs(
        ledger.postings
    )
    (scan,) = (scan for scan in get_parquet_scans(legs) if "ft_posting_f" in scan)
    assert "GreaterThanOrEqual(oper_date,2018-01-31)" in scan


def test_balances_are_computed_once_and_exploded_without_shuffle(
    spark, warehouse, monkeypatch
):
    plans = {}
    original_in_even_files = warehouse._in_even_files

    def capture_plan(table, *args):
        output_df = original_in_even_files(table, *args)
        plans[table.name] = get_physical_plan(output_df)
        return output_df

    monkeypatch.setattr(warehouse, "_in_even_files", capture_plan)
    fills.fill_daily_marts(warehouse, small_bank.ledger(spark), MONTH)
    after_shuffle, _, before_shuffle = plans[BALANCES.name].partition("Exchange")
    assert re.search(r"Generate explode.*\[on_date", after_shuffle)
    assert not re.search("Exchange|Window|on_date", before_shuffle)
    assert "Window" not in plans[fills.REJECTED_ACCOUNTS.name]
    assert len(
        warehouse.read(BALANCES).where(MONTH.holds("on_date")).inputFiles()
    ) == len(MONTH)


@pytest.mark.parametrize(
    "days", [MONTH, DateRange(MONTH.first, date(2018, 12, 31))], ids=len
)
def test_each_task_writes_at_most_one_balance_tile(spark, warehouse, days):
    # Most accounts open in the last few days, so those days need more partitions than the others.
    late_open_date = days.last - timedelta(days=9)
    open_dates = {
        account: days.first if account < 150 else late_open_date
        for account in range(700)
    }
    versions = [
        (account, "30102", "А", 1, 810, open_date, OPEN_END_DATE)
        for account, open_date in open_dates.items()
    ]
    postings = [(days.first + timedelta(days=5), 1, 2, 3, 3)]
    ledger = small_bank.ledger(
        spark, postings, versions, opening=[(1, 1, 10, days.day_before)]
    )
    with override_spark_conf(spark, {ROWS_PER_TASK: "200"}):
        fills.fill_daily_marts(warehouse, ledger, days)

    def get_expected_balance(account, day):
        return ({1: 7, 2: 3} if day >= postings[0][0] else {1: 10}).get(account, 0)

    balances_df = warehouse.read(BALANCES).where(days.holds("on_date"))
    expected = [
        (account, day, get_expected_balance(account, day))
        for account in open_dates
        for day in days
        if day >= open_dates[account]
    ]
    assert_rows(balances_df.select("account_rk", "on_date", "balance_out"), expected)
    task_id = F.regexp_extract(F.input_file_name(), "part-([0-9]+)", 1)
    rows_per_task = [
        row_count
        for _, row_count in collect_rows(
            balances_df.select(task_id.alias("t")).groupBy("t").count()
        )
    ]
    assert (
        len(rows_per_task) > len(days) / TILE_DAYS
        and max(rows_per_task) <= 1.1 * TILE_DAYS * 200
    )
    assert len(filter_by_date(balances_df, days.first).inputFiles()) == 1


def test_routine_call_pushes_down_date_filter(spark, snapshot):
    result_df = marts.sql_routine_call(spark, snapshot)
    assert any(
        "EqualTo(oper_date,2018-01-09)" in scan for scan in get_parquet_scans(result_df)
    )
    assert not re.search(
        "CartesianProduct|NestedLoopJoin", get_physical_plan(result_df)
    )


def test_legs_prune_unused_amount_columns(spark, snapshot):
    assert not any(
        "amount" in scan
        for scan in get_parquet_scans(controls.dormant_accounts(spark, snapshot))
    )


def test_fills_prune_unneeded_partitions(spark, warehouse):
    ledger = small_bank.ledger(spark)
    fills.fill_daily_marts(warehouse, ledger, MONTH)
    mart_dfs = (warehouse.read(BALANCES), warehouse.read(TURNOVER))

    def get_scanned_balance_dates(df):
        return set(
            re.findall(r"balance_f/on_date=([0-9-]+)", " ".join(df.inputFiles()))
        )

    assert get_scanned_balance_dates(
        balance_spans(ledger.accounts, *mart_dfs, MONTH)
    ) == {"2017-12-31"}
    report = form_101(*mart_dfs, ledger.accounts, ledger.chart, [MONTH])
    assert get_scanned_balance_dates(report) == {"2017-12-31", "2018-01-31"}


def test_balance_fill_does_not_shuffle_bucketed_marts(spark):
    warehouse = Warehouse.temporary(spark, buckets=3)
    ledger = small_bank.ledger(spark)
    fills.fill_daily_marts(warehouse, ledger, MONTH)
    assert_rows(
        filter_by_date(warehouse.read(BALANCES), MONTH.last),
        small_bank.CLOSING_BALANCES,
    )

    reopened = Warehouse(spark, warehouse.root, warehouse.prefix)
    mart_dfs = (reopened.read(BALANCES), reopened.read(TURNOVER))
    spans = balance_spans(
        ledger.accounts, *mart_dfs, MONTH, reopened.buckets_of(TURNOVER)
    )
    above_union, _, union_inputs = get_physical_plan(spans).partition("Union")
    mart_inputs = union_inputs.partition("LocalTableScan")[2]
    assert (
        mart_inputs.count("FileScan") == 2
        and "Exchange" not in above_union + mart_inputs
    )


@pytest.mark.parametrize(
    "query", [reports.ledger_top_accounts, counter_account_suggestions]
)
def test_top_n_limit_is_applied_before_shuffle(spark, hostile_snapshot, query):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_physical_plan(query(spark, hostile_snapshot))
    )


def test_audit_sample_filters_postings_before_shuffle(spark, hostile_snapshot):
    plan = get_physical_plan(controls.posting_audit_sample(spark, hostile_snapshot))
    assert "LeftSemi" in plan.rpartition("Exchange hashpartitioning")[2]
