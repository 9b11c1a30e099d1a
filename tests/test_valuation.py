"""Test rouble valuation of postings when the accounts table is too large to broadcast."""

from tallyhouse.controls.expected_sql import DOUBLE_ENTRY_SQL
from tallyhouse.controls.queries import double_entry_check
from tallyhouse.marts.legs import Valuation
from tests import small_bank
from tests.support import (
    assert_matches_sql,
    assert_multiset_equal,
    collect_rows,
    count_shuffled_rows,
)


def test_postings_between_rouble_accounts_are_not_shuffled(spark, as_if_large):
    rouble_postings = [("2018-01-09", 1, 3, amount, amount) for amount in range(3000)]
    ledger = small_bank.ledger(spark, small_bank.POSTINGS + rouble_postings)
    valuation = Valuation.of(ledger)
    valued_df = valuation.postings_in_roubles(ledger.postings)
    assert count_shuffled_rows(valued_df) < len(rouble_postings) / 10
    expected_df = valuation.valued_postings(ledger.postings).select(*valued_df.columns)
    assert_multiset_equal(collect_rows(valued_df), collect_rows(expected_df))


def test_double_entry_check_matches_sql_without_broadcasts(
    spark, hostile_snapshot, as_if_large
):
    result = double_entry_check(spark, hostile_snapshot)
    assert_matches_sql(result, DOUBLE_ENTRY_SQL, hostile_snapshot)
