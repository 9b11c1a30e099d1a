"""Test that account versions used for turnover valuation are split into tasks sized by row count."""

from tallyhouse.defaults import MONTH
from tallyhouse.marts.turnover import with_currencies
from tallyhouse.operators.lookup import ROWS_PER_TASK
from tallyhouse.tables import ACCOUNTS
from tests.support import (
    OPEN_END_DATE,
    assert_rows,
    frame,
    shuffle_rows_per_task,
    override_spark_conf,
    count_shuffled_rows,
)

LOW_VOLUME_ACCOUNTS = range(1000, 3000)


def test_versions_are_shuffled_once_and_merged_for_hot_accounts(spark):
    versions = [
        (account, "30102", "А", 1, 810, MONTH.first, OPEN_END_DATE)
        for account in LOW_VOLUME_ACCOUNTS
    ]
    versions += [
        (1, "30102", "А", 2, 840, MONTH.first, end)
        for end in (MONTH.first, OPEN_END_DATE)
    ] * 500
    versions += [(1, "30102", "А", 3, 978, MONTH.last, OPEN_END_DATE)]
    versions += [(None, "30102", "А", 1, 810, MONTH.first, OPEN_END_DATE)]
    turnover_keys = [
        (MONTH.last, account) for account in (1, 2, LOW_VOLUME_ACCOUNTS[0], None)
    ]
    totals = frame(spark, "on_date date, account_rk bigint", turnover_keys)
    with override_spark_conf(spark, {ROWS_PER_TASK: "50"}):
        enriched_df = with_currencies(
            totals, frame(spark, ACCOUNTS, versions), MONTH, tasks=40
        )
    assert shuffle_rows_per_task(enriched_df) < 1.1 * len(LOW_VOLUME_ACCOUNTS) / 40
    assert count_shuffled_rows(enriched_df) < 1.1 * len(LOW_VOLUME_ACCOUNTS)
    expected_currencies = [
        (1, 2),
        (1, 3),
        (2, None),
        (LOW_VOLUME_ACCOUNTS[0], 1),
        (None, None),
    ]
    assert_rows(enriched_df, [(MONTH.last, *row) for row in expected_currencies])
