"""Tests for batch job outputs, audit logging and preservation of unaffected data."""

from datetime import date

import pytest

from tallyhouse import DateRange, Ledger, tables
from tallyhouse.marts import preview
from tallyhouse.marts.balances import daily_balances
from tallyhouse.marts.dimension import repair_history
from tallyhouse.plans import accounts, close, fills, refills
from tallyhouse.plans.restatement import restate_for_account_changes
from tallyhouse.tables import AUDIT_LOG, BALANCES, FORM_101, POSTINGS, TURNOVER
from tallyhouse.warehouse import audit
from tests import small_bank
from tests.small_bank import JANUARY, REPORT_DATE
from tests.support import (
    OPEN_END_DATE,
    assert_rows,
    assert_multiset_equal,
    failing,
    frame,
    collect_rows,
)

NINTH, TENTH = date(2018, 1, 9), date(2018, 1, 10)
FEBRUARY = DateRange.month_of(REPORT_DATE)
# A second version of account 3 that conflicts with the first for a few days in January.
OVERLAPPING_VERSION = (3, "40702", "П", 2, 643, "2018-01-20", "2018-01-22")


def get_fills_after(warehouse, last_id):
    new_entries_df = warehouse.read(AUDIT_LOG).where(f"id > {last_id}")
    return audit.filter_fill_entries(new_entries_df).select("table_name", "on_date")


def read_report(warehouse, table=FORM_101):
    return warehouse.read(table).select(*small_bank.REPORT_COLUMNS)


def count_balance_days(warehouse, account):
    balances_df = warehouse.read(BALANCES).where("year(on_date) = 2018")
    return balances_df.where(f"account_rk = {account}").count()


def test_fill_is_idempotent_and_logs_each_run(spark, warehouse):
    ledger = small_bank.ledger(spark)
    fills.fill_turnover(warehouse, ledger, [NINTH, JANUARY.last])
    fills.fill_turnover(warehouse, ledger, [NINTH])
    assert_rows(
        warehouse.read(TURNOVER), small_bank.TURNOVER[:3] + small_bank.TURNOVER[7:]
    )
    assert_rows(
        warehouse.read(AUDIT_LOG).select("id", "stage_name", "description"),
        [
            (1, "load data for", "date of report - 2018-01-09"),
            (2, "load data for", "date of report - 2018-01-31"),
            (3, "load data for", "date of report - 2018-01-09"),
        ],
    )


def test_fill_overflow_preserves_existing_rows_and_logs_nothing(spark, warehouse):
    fills.fill_turnover(warehouse, small_bank.ledger(spark), [NINTH])
    overflow_ledger = small_bank.ledger(spark, [("2018-01-09", 2, 1, 10**14, 1)])
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        fills.fill_turnover(warehouse, overflow_ledger, [NINTH])
    assert_rows(warehouse.read(TURNOVER), small_bank.TURNOVER[:3])
    assert audit.get_last_id(warehouse) == 1


def test_withdrawn_day_is_deleted_from_postings_and_turnover(spark, warehouse):
    ledger = small_bank.ledger(spark)
    warehouse.replace(POSTINGS, ledger.postings)
    fills.fill_turnover(warehouse, ledger, JANUARY)
    refills.withdraw_postings(warehouse, ledger, NINTH, DateRange(NINTH, TENTH))
    assert_rows(warehouse.read(POSTINGS), small_bank.POSTINGS[3:])
    assert_rows(warehouse.read(TURNOVER), small_bank.TURNOVER[3:])
    assert_rows(
        get_fills_after(warehouse, 31), [(TURNOVER.name, NINTH), (TURNOVER.name, TENTH)]
    )


def test_month_close_resumes_from_failed_stage(spark, warehouse):
    ledger = small_bank.ledger(spark)
    failing_ledger = ledger.with_table(
        tables.ACCOUNTS, failing(ledger.accounts, "char_type")
    )
    with pytest.raises(Exception, match="planned failure"):
        close.run_month_close(warehouse, failing_ledger, JANUARY.first)
    assert warehouse.read(BALANCES).where(JANUARY.holds("on_date")).isEmpty()
    assert audit.get_last_id(warehouse) == 31
    turnover_files = set(warehouse.read(TURNOVER).inputFiles())

    for _ in range(2):
        close.run_month_close(warehouse, ledger, JANUARY.first, resume=True)
        assert audit.get_last_id(warehouse) == 63
    assert set(warehouse.read(TURNOVER).inputFiles()) == turnover_files
    assert_rows(read_report(warehouse), small_bank.REPORT)

    fills.fill_turnover(warehouse, ledger, [NINTH])
    close.run_month_close(warehouse, ledger, JANUARY.first, resume=True)
    expected_refills = [
        *((BALANCES.name, day) for day in JANUARY),
        (FORM_101.name, REPORT_DATE),
    ]
    assert_rows(get_fills_after(warehouse, 64), expected_refills)


def test_month_close_quarantines_invalid_input_once(spark, warehouse):
    overlapping = (5, "45201", "А", 1, 810, "2018-01-20", OPEN_END_DATE)
    malformed = (6, "AB123", "А", 1, 810, "2018-01-20", OPEN_END_DATE)
    ledger = small_bank.ledger(
        spark,
        accounts=[*small_bank.ACCOUNTS, overlapping, malformed],
        chart=[*small_bank.CHART, (99999, "В", "П"), (30102, "А", "А", "another name")],
    )
    for _ in range(2):
        close.run_month_close(warehouse, ledger, JANUARY.first)

    def read_quarantined(table):
        return warehouse.read(table).drop("from_date", "to_date")

    assert_rows(
        read_quarantined(fills.REJECTED_ACCOUNTS), [(5, "overlapping_versions")]
    )
    assert_rows(read_quarantined(fills.MALFORMED_ACCOUNTS), [malformed])
    assert_rows(
        read_quarantined(fills.CONFLICTING_CHART_ROWS),
        [(99999, "В", "А"), (99999, "В", "П")],
    )
    assert_rows(read_report(warehouse), small_bank.REPORT)
    assert_rows(
        close.compute_control_totals(warehouse, JANUARY.first).select("audit_rows"),
        [(2,)] * 63,
    )


def test_month_close_preserves_earlier_balances_and_reports(spark, warehouse):
    ledger = small_bank.ledger(spark)
    close.run_month_close(warehouse, ledger, JANUARY.first)
    balances_before = collect_rows(warehouse.read(BALANCES))
    close.run_month_close(warehouse, ledger, FEBRUARY.first)
    assert_rows(
        warehouse.read(BALANCES).where("on_date <= '2018-01-31'"), balances_before
    )
    fills.fill_form_101(warehouse, ledger, [REPORT_DATE])
    january_report_df = warehouse.read(FORM_101).where(JANUARY.holds("from_date"))
    assert_rows(january_report_df.select(*small_bank.REPORT_COLUMNS), small_bank.REPORT)


def test_rejected_account_is_excluded_until_month_is_reclosed(spark, warehouse):
    invalid_ledger = small_bank.ledger(
        spark, accounts=[*small_bank.ACCOUNTS, OVERLAPPING_VERSION]
    )
    close.run_month_close(warehouse, invalid_ledger, JANUARY.first)
    for day in (JANUARY.first, JANUARY.last):
        refills.refill_day(warehouse, invalid_ledger, day)
    close.run_month_close(warehouse, invalid_ledger, FEBRUARY.first)
    refills.refill_late_days(warehouse, invalid_ledger, [FEBRUARY.last], FEBRUARY)
    assert (count_balance_days(warehouse, 3), count_balance_days(warehouse, 1)) == (
        0,
        59,
    )
    assert_rows(
        warehouse.read(fills.REJECTED_ACCOUNTS),
        [
            (3, "overlapping_versions", JANUARY.first, JANUARY.last),
            (3, "rejected_earlier", JANUARY.first, JANUARY.first),
            (3, "rejected_earlier", JANUARY.last, JANUARY.last),
            (3, "rejected_earlier", FEBRUARY.first, FEBRUARY.last),
        ],
    )

    for month in (JANUARY, FEBRUARY):
        close.run_month_close(warehouse, small_bank.ledger(spark), month.first)
    assert_rows(warehouse.read(fills.REJECTED_ACCOUNTS), [])
    closing_df = warehouse.read(BALANCES).where(
        "account_rk = 3 AND on_date = '2018-02-28'"
    )
    assert_rows(closing_df.select("balance_out"), [(693.5,)])


def test_account_changes_reinstate_and_reject_accounts_in_closed_months(
    spark, warehouse
):
    ledger = small_bank.ledger(
        spark, accounts=[*small_bank.ACCOUNTS, OVERLAPPING_VERSION]
    )
    warehouse.replace(tables.ACCOUNTS, ledger.accounts)
    for month in (JANUARY, FEBRUARY):
        close.run_month_close(warehouse, ledger, month.first)
    invalidated_version = (*OVERLAPPING_VERSION[:6], None, 1, "2018-03-01")
    new_overlap = (2, "30102", "А", 3, 840, "2018-02-27", "2018-02-27", 2, "2018-03-01")
    changes_df = frame(
        spark, tables.ACCOUNT_CHANGES, [invalidated_version, new_overlap]
    )
    closed_period = DateRange(JANUARY.first, FEBRUARY.last)

    restated_df = restate_for_account_changes(
        warehouse, ledger, changes_df, closed_period
    )
    assert_rows(
        restated_df.where("measure = 'balance_out_total'").drop("to_date", "measure"),
        [
            (JANUARY.first, 40702, None, 643.5, 643.5),
            (FEBRUARY.first, 40702, None, 693.5, 693.5),
            (FEBRUARY.first, 30102, 1762.5, 1127.8, -634.7),
        ],
    )
    assert (count_balance_days(warehouse, 3), count_balance_days(warehouse, 2)) == (
        59,
        31,
    )
    assert_rows(warehouse.read(fills.REJECTED_ACCOUNTS).select("account_rk"), [(2,)])
    assert_rows(
        restate_for_account_changes(warehouse, ledger, changes_df, closed_period), []
    )


def test_late_postings_can_reject_and_reinstate_account(spark, warehouse):
    rates = [*small_bank.RATES, (3, 60, "2018-01-30", "2018-01-30")]
    postings = list(small_bank.POSTINGS)
    ledger = small_bank.ledger(spark, rates=rates)
    warehouse.replace(POSTINGS, ledger.postings)
    fills.fill_daily_marts(warehouse, ledger, JANUARY)

    # Overlapping rates give the first posting two converted amounts. The second nets both to 0.
    for amount, expected_day_count in ((4, 0), (-4, 31)):
        late_postings = [("2018-01-30", 1, 2, amount, amount, "2018-02-05 10:00")]
        postings += late_postings
        last_id = audit.get_last_id(warehouse)
        refills.apply_late_postings(
            warehouse, ledger, frame(spark, POSTINGS, late_postings), JANUARY
        )

        balances_df = warehouse.read(BALANCES).where(JANUARY.holds("on_date"))
        expected_spans_df = preview.spans(
            small_bank.ledger(spark, postings, rates=rates), JANUARY
        )
        assert_multiset_equal(
            collect_rows(balances_df), collect_rows(daily_balances(expected_spans_df))
        )
        assert balances_df.where("account_rk = 2").count() == expected_day_count
        balance_refills = [(BALANCES.name, "2018-01-30"), (BALANCES.name, "2018-01-31")]
        assert_rows(
            get_fills_after(warehouse, last_id),
            [(TURNOVER.name, "2018-01-30"), *balance_refills],
        )


def test_rate_reload_refills_affected_days_even_on_retry(spark, warehouse, tmp_path):
    ledger = small_bank.ledger(spark)
    fills.fill_turnover(warehouse, ledger, JANUARY)
    rates_path = tmp_path / "rates.csv"
    rates_path.write_text(
        "header\n3;50;30.12.2017;09.01.2018\n3;56.5;10.01.2018;31.01.2018\n"
    )
    failing_ledger = ledger.with_table(
        POSTINGS, failing(ledger.postings, "debet_amount")
    )
    with pytest.raises(Exception, match="planned failure"):
        refills.reload_rates(warehouse, failing_ledger, str(rates_path))

    updated_ledger = ledger.with_stored(warehouse, tables.RATES)
    changes_df = refills.reload_rates(warehouse, updated_ledger, str(rates_path))
    assert_rows(
        changes_df.select("change", "debet_amount_rub"),
        [("removed", 115.2), ("added", 100)],
    )
    assert_rows(get_fills_after(warehouse, 31), [(TURNOVER.name, NINTH)])


def test_account_merge_ignores_duplicate_and_stale_changes(spark, warehouse):
    existing_rows = [(1, "a", "А", 1, 810, "2017-01-01", OPEN_END_DATE)] * 2 + [
        (None, "b"),
        (2, "c"),
    ]
    newer_change = (1, None, "П", 1, 810, "2017-01-01", "2018-01-31", 20, "2018-01-01")
    older_change = (
        1,
        "old",
        "А",
        1,
        810,
        "2017-01-01",
        OPEN_END_DATE,
        10,
        "2018-01-02",
    )
    null_key_change = (2, "d", "А", 1, 810, None, OPEN_END_DATE, 30, "2018-01-01")
    warehouse.replace(tables.ACCOUNTS, frame(spark, tables.ACCOUNTS, existing_rows))
    for batch in ([newer_change, null_key_change], [older_change, null_key_change]):
        accounts.merge_accounts(warehouse, frame(spark, tables.ACCOUNT_CHANGES, batch))
        assert_rows(
            warehouse.read(tables.MERGED_ACCOUNTS),
            [newer_change[:8], *existing_rows[2:]],
        )
        assert_rows(warehouse.read(accounts.KEYLESS_CHANGES), [null_key_change])


def test_history_repair_is_idempotent(spark, hostile_snapshot, warehouse):
    accounts.repair_accounts(
        warehouse, Ledger.in_folder(spark, hostile_snapshot).accounts
    )
    repaired_df = warehouse.read(accounts.REPAIRED_ACCOUNTS)
    assert_multiset_equal(
        collect_rows(repair_history(repaired_df)), collect_rows(repaired_df)
    )
    assert not warehouse.read(accounts.UNUSABLE_VERSIONS).isEmpty()
