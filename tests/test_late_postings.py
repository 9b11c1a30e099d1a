"""Tests for listing the balances changed by late-arriving postings."""

from tallyhouse import Ledger
from tallyhouse.plans import fill_queries
from tests import small_bank
from tests.small_bank import JANUARY
from tests.support import (
    OPEN_END_DATE,
    assert_rows,
    override_spark_conf,
    count_shuffled_rows,
)


def test_only_accounts_with_late_postings_are_compared(spark, monkeypatch):
    versions = [
        (account, "30102", "А", 1, 810, JANUARY.first, OPEN_END_DATE)
        for account in range(100)
    ]
    postings = [(JANUARY.last, 1, 2, 3, 3, "2018-02-02 10:00")]
    ledger = small_bank.ledger(
        spark, postings, versions, opening=[(1, 1, 10, JANUARY.day_before)]
    )
    monkeypatch.setattr(Ledger, "in_folder", lambda *_: ledger)
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        changed_df = fill_queries.late_posting_refill(spark, "")
        assert count_shuffled_rows(changed_df) <= 4 * len(JANUARY)
    assert_rows(
        changed_df, [(1, JANUARY.last, 10, 7, 10, 7), (2, JANUARY.last, 0, 3, 0, 3)]
    )
