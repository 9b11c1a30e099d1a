"""Test incremental restatement of changed accounts against a full recompute of the same months."""

from datetime import date

import pytest

from tallyhouse import DateRange, Ledger, Warehouse
from tallyhouse.defaults import QUARTER
from tallyhouse.plans import close, fills, restatement
from tallyhouse.plans.restatement import restate_for_account_changes
from tallyhouse.tables import (
    ACCOUNT_CHANGES,
    ACCOUNTS,
    BALANCES,
    FORM_101,
    POSTINGS,
    TURNOVER,
)
from tests import small_bank
from tests.small_bank import JANUARY
from tests.support import (
    OPEN_END_DATE,
    assert_rows,
    assert_multiset_equal,
    frame,
    collect_rows,
)

OUTPUT_TABLES = (
    TURNOVER,
    BALANCES,
    FORM_101,
    fills.REJECTED_ACCOUNTS,
    fills.MALFORMED_ACCOUNTS,
)


def run_closes(warehouse, ledger, date_range):
    warehouse.replace(ACCOUNTS, ledger.accounts)
    for month in date_range.months():
        close.run_month_close(warehouse, ledger, month.first)
    return warehouse


def assert_matches_full_recompute(warehouse, ledger, date_range):
    merged_ledger = ledger.with_stored(warehouse, ACCOUNTS)
    expected_warehouse = run_closes(
        Warehouse.temporary(warehouse.spark), merged_ledger, date_range
    )
    for table in OUTPUT_TABLES:
        assert_multiset_equal(
            collect_rows(warehouse.read(table)),
            collect_rows(expected_warehouse.read(table)),
        )


def test_restated_quarter_matches_full_recompute(spark, warehouse, hostile_snapshot):
    ledger = Ledger.in_folder(spark, hostile_snapshot)
    changes_subset = ledger.account_changes.where("account_rk % 3 > 0")
    run_closes(warehouse, ledger, QUARTER)
    assert not restate_for_account_changes(
        warehouse, ledger, changes_subset, QUARTER
    ).isEmpty()
    assert_matches_full_recompute(warehouse, ledger, QUARTER)


def test_single_change_recomputes_one_account_without_reading_postings(
    spark, warehouse, monkeypatch
):
    ledger = small_bank.ledger(spark)
    recomputed_keys = {}
    original_replace_rows = warehouse.replace_rows
    run_closes(warehouse, ledger, JANUARY)

    def spy_replace_rows(table, rows, keys, within):
        recomputed_keys[table.name] = set(collect_rows(rows.select(*keys.rows.columns)))
        original_replace_rows(table, rows, keys, within)

    def list_unaffected_files(table):
        return set(
            warehouse.read(table).where("on_date < DATE '2018-01-10'").inputFiles()
        )

    # Account 2 is denominated in roubles from January 10 onward.
    expired_version = (*small_bank.ACCOUNTS[1][:6], "2018-01-09", 1, "2018-03-01")
    new_version = (
        2,
        "30102810",
        "А",
        1,
        810,
        "2018-01-10",
        OPEN_END_DATE,
        2,
        "2018-03-01",
    )
    changes = frame(spark, ACCOUNT_CHANGES, [expired_version, new_version])
    original_files = list_unaffected_files(TURNOVER), list_unaffected_files(BALANCES)
    monkeypatch.setattr(warehouse, "replace_rows", spy_replace_rows)
    restate_for_account_changes(
        warehouse, ledger.with_table(POSTINGS, None), changes, JANUARY
    )

    assert recomputed_keys[TURNOVER.name] == recomputed_keys[BALANCES.name] == {(2,)}
    assert recomputed_keys[FORM_101.name] == {(30102,)}
    assert (
        list_unaffected_files(TURNOVER),
        list_unaffected_files(BALANCES),
    ) == original_files
    assert_matches_full_recompute(warehouse, ledger, JANUARY)


@pytest.mark.usefixtures("as_if_large")
def test_retry_clears_previous_report_line_of_reclassified_account(
    spark, warehouse, monkeypatch
):
    ledger = small_bank.ledger(spark)
    run_closes(warehouse, ledger, JANUARY)
    reclassified_version = (2, "45201840", *small_bank.ACCOUNTS[1][2:], 1, "2018-03-01")
    changes = frame(spark, ACCOUNT_CHANGES, [reclassified_version])

    def crash(*_):
        raise RuntimeError("planned failure")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="planned failure"
    ):
        patch.setattr(restatement, "_carry_balances", crash)
        restate_for_account_changes(warehouse, ledger, changes, JANUARY)
    restated_df = restate_for_account_changes(warehouse, ledger, changes, JANUARY)
    closing_balances = restated_df.where("measure = 'balance_out_val'")
    expected = [(30102, 634.7, None), (45201, None, 634.7)]
    assert_rows(
        closing_balances.select("ledger_account", "old_value", "new_value"), expected
    )


def test_restating_unclosed_month_raises(spark, warehouse):
    ledger = small_bank.ledger(spark)
    february = DateRange.month_of(date(2018, 2, 1))
    with pytest.raises(ValueError, match="has not been closed"):
        restate_for_account_changes(warehouse, ledger, ledger.account_changes, february)
