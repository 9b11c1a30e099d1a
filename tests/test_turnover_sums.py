"""Test that large turnover inputs are aggregated after one shuffle, with hot accounts pre-aggregated."""

import pytest

from tallyhouse.defaults import MONTH
from tallyhouse.marts import preview
from tallyhouse.operators.lookup import ROWS_PER_TASK
from tallyhouse.operators.sizing import SORTED_ROWS_PER_TASK
from tests import small_bank
from tests.support import (
    OPEN_END_DATE,
    assert_rows,
    override_spark_conf,
    count_shuffled_rows,
)

LOW_VOLUME_ACCOUNTS = range(1000, 3000)


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with override_spark_conf(spark, {ROWS_PER_TASK: "50", SORTED_ROWS_PER_TASK: "200"}):
        yield


def make_payroll_ledger(spark, payer):
    """Build a ledger where `payer` pays 2 to each low-volume account. Only account 1 has a version."""
    postings = [(MONTH.first, account, payer, 2, 2) for account in LOW_VOLUME_ACCOUNTS]
    versions = [(1, "30102", "А", 1, 810, MONTH.first, OPEN_END_DATE)]
    return small_bank.ledger(
        spark, postings, versions, opening=[(1, 1, 10, MONTH.day_before)]
    )


@pytest.mark.parametrize(
    ("payer", "paid"), [(1, 2 * len(LOW_VOLUME_ACCOUNTS)), (None, None)]
)
def test_legs_are_shuffled_once_and_preaggregated_for_hot_accounts(spark, payer, paid):
    turnover = preview.turnover(make_payroll_ledger(spark, payer), MONTH)
    assert (
        len(LOW_VOLUME_ACCOUNTS)
        <= count_shuffled_rows(turnover)
        < 1.1 * len(LOW_VOLUME_ACCOUNTS)
    )
    credit_rows = [
        (MONTH.first, account, 2, 2, None, None) for account in LOW_VOLUME_ACCOUNTS
    ]
    assert_rows(turnover, [*credit_rows, (MONTH.first, payer, None, None, paid, paid)])


def test_balances_do_not_reshuffle_legs(spark):
    spans = preview.spans(make_payroll_ledger(spark, 1), MONTH)
    assert (
        len(LOW_VOLUME_ACCOUNTS)
        <= count_shuffled_rows(spans)
        < 1.1 * len(LOW_VOLUME_ACCOUNTS)
    )
    balances = spans.select("account_rk", "from_date", "to_date", "balance_out")
    assert_rows(
        balances, [(1, MONTH.first, MONTH.last, 10 + 2 * len(LOW_VOLUME_ACCOUNTS))]
    )
