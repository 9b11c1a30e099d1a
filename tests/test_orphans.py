"""Test that orphan legs, which affect no balance, are found without shuffling valid legs."""

from tallyhouse.controls.postings import find_orphan_legs
from tests import small_bank
from tests.small_bank import JANUARY
from tests.support import OPEN_END_DATE, assert_rows, count_shuffled_rows


def test_legs_of_continuously_open_accounts_are_not_shuffled(spark, as_if_large):
    first_day, last_day = JANUARY.first, JANUARY.last
    versions = [
        (account, "30102", "А", 1, 810, first_day, OPEN_END_DATE)
        for account in range(100)
    ]
    valid_postings = [
        (day, account, 0, 1, 1) for account in range(100) for day in JANUARY
    ]
    orphan_postings = [
        (None, 1, None, 2, 3),
        (JANUARY.day_before, 2, 500, 4, 5),
        (last_day, None, 3, 6, 7),
    ]
    ledger = small_bank.ledger(spark, valid_postings + orphan_postings, versions)
    orphans_df = find_orphan_legs(ledger.postings, ledger.accounts)
    assert count_shuffled_rows(orphans_df) < len(valid_postings) / 3
    assert_rows(
        orphans_df,
        [
            ("null_date", 1, 0, 1, 2, None, None),
            ("null_account", None, 1, 1, 9, last_day, last_day),
            ("not_open", 2, 0, 1, 4, JANUARY.day_before, JANUARY.day_before),
            ("unknown_account", 500, 1, 0, 5, JANUARY.day_before, JANUARY.day_before),
        ],
    )
