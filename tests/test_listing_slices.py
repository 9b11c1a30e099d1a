"""Test that larger listings are sorted in more partitions rather than larger partitions."""

from tallyhouse.defaults import MONTH
from tallyhouse.operators.sizing import SORTED_ROWS_PER_TASK
from tallyhouse.reports.listings import add_turnover_row_numbers
from tallyhouse.tables import TURNOVER
from tests.support import assert_rows, frame, override_spark_conf


def test_listing_partition_count_scales_with_row_count(spark):
    accounts = range(1, 1501)
    turnover_df = frame(
        spark, TURNOVER, [(MONTH.first, account) for account in reversed(accounts)]
    )
    with override_spark_conf(spark, {SORTED_ROWS_PER_TASK: "50"}):
        listing_df = add_turnover_row_numbers(turnover_df)
    assert len(listing_df.inputFiles()) == 30
    assert_rows(listing_df.select("position", "account_rk"), [(n, n) for n in accounts])
