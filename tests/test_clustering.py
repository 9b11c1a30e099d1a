"""Test that clustering lets single-day queries skip most of a long account history."""

from datetime import date

from tallyhouse import DateRange
from tallyhouse.functions.validity import is_valid_on
from tallyhouse.marts.turnover import daily_turnover
from tallyhouse.plans.accounts import merge_accounts
from tallyhouse.tables import ACCOUNT_CHANGES, ACCOUNTS
from tests import small_bank
from tests.support import (
    OPEN_END_DATE,
    assert_multiset_equal,
    frame,
    collect_plan_metrics,
    collect_rows,
    override_spark_conf,
)

DAY = date(2018, 1, 9)
ACCOUNT_COUNT, MONTHS = 5000, 120


def make_long_history(spark):
    """Generate ten years of monthly versions for each account, ordered by account."""
    return spark.range(ACCOUNT_COUNT * MONTHS).selectExpr(
        f"id div {MONTHS} AS account_rk",
        "'30102' AS account_number",
        "'А' AS char_type",
        "3L AS currency_rk",
        "840 AS currency_code",
        f"add_months(DATE '2009-01-01', CAST(id % {MONTHS} AS INT)) AS data_actual_date",
        "last_day(data_actual_date) AS data_actual_end_date",
    )


def count_scanned_rows(df):
    return sum(collect_plan_metrics(df, "Scan parquet", "numOutputRows"))


def test_single_day_turnover_skips_expired_versions_after_load_and_merge(
    spark, warehouse
):
    ledger = small_bank.ledger(spark)
    history_df = make_long_history(spark)

    def compute_turnover(accounts_df):
        return daily_turnover(
            ledger.postings, accounts_df, ledger.rates, DateRange.single(DAY)
        )

    warehouse.replace(ACCOUNTS, history_df)
    assert (
        ACCOUNT_COUNT
        <= count_scanned_rows(compute_turnover(warehouse.read(ACCOUNTS)))
        < history_df.count() / 8
    )
    assert_multiset_equal(
        collect_rows(compute_turnover(warehouse.read(ACCOUNTS))),
        collect_rows(compute_turnover(history_df)),
    )

    change = (-1, "30102", "А", 1, 810, "2009-01-01", OPEN_END_DATE, 1, "2018-01-01")
    merge_accounts(warehouse, frame(spark, ACCOUNT_CHANGES, [change]))
    valid_df = warehouse.read(ACCOUNTS).where(is_valid_on(DAY))
    assert (
        valid_df.count() == ACCOUNT_COUNT + 1
        and count_scanned_rows(valid_df) < history_df.count() / 8
    )


def test_identical_versions_are_written_by_multiple_tasks(spark, warehouse):
    duplicates_df = spark.range(0, 40_000, 1, 8).selectExpr("1L AS account_rk")
    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        warehouse.replace(ACCOUNTS, ACCOUNTS.pad(duplicates_df))
    assert len(warehouse.read(ACCOUNTS).inputFiles()) >= 4
