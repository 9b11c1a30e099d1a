"""Test that turnover tasks for one high-volume day are sized by row count, as for a date range."""

from tallyhouse.defaults import MONTH
from tallyhouse.marts import preview
from tallyhouse.operators.lookup import ROWS_PER_TASK
from tallyhouse.operators.sizing import SORTED_ROWS_PER_TASK
from tallyhouse.periods import DateRange
from tests.support import (
    assert_rows,
    shuffle_rows_per_task,
    override_spark_conf,
    count_shuffled_rows,
)
from tests.test_turnover_sums import LOW_VOLUME_ACCOUNTS, make_payroll_ledger


def test_high_volume_day_uses_more_tasks_with_single_shuffle(spark):
    with override_spark_conf(spark, {ROWS_PER_TASK: "50", SORTED_ROWS_PER_TASK: "50"}):
        turnover = preview.turnover(
            make_payroll_ledger(spark, 1), DateRange.single(MONTH.first)
        )
    assert shuffle_rows_per_task(turnover) <= 50
    assert (
        len(LOW_VOLUME_ACCOUNTS)
        <= count_shuffled_rows(turnover)
        < 1.1 * len(LOW_VOLUME_ACCOUNTS)
    )
    credit_rows = [
        (MONTH.first, account, 2, 2, None, None) for account in LOW_VOLUME_ACCOUNTS
    ]
    paid = 2 * len(LOW_VOLUME_ACCOUNTS)
    assert_rows(turnover, [*credit_rows, (MONTH.first, 1, None, None, paid, paid)])
