"""Test report, control and alert rules on synthetic rows with hand-computed expected results."""

from datetime import UTC, datetime, timedelta

import pytest

from tallyhouse import tables
from tallyhouse.inquiries import balances, postings, report
from tallyhouse.reports import audit_log
from tallyhouse.reports import queries as reports
from tallyhouse.streaming import alerts
from tallyhouse.streaming.runs import catch_up, stream_table
from tests import small_bank
from tests.support import OPEN_END_DATE, assert_rows, frame

DAY = 24 * 3600


@pytest.fixture(scope="module")
def bank(spark, tmp_path_factory):
    return small_bank.write_snapshot(spark, tmp_path_factory.mktemp("bank"))


def timestamp_at(seconds):
    return datetime(2018, 1, 9, 23, 50, tzinfo=UTC) + timedelta(seconds=seconds)


def stream(detector, warehouse, landing_dir, rows):
    """Stream alternating rows in two batches, so that pairs are split and arrive out of order."""
    for batch in (rows[1::2], rows[::2]):
        frame(warehouse.spark, tables.POSTINGS, batch).write.parquet(
            str(landing_dir), "append"
        )
        catch_up(
            detector(
                warehouse,
                stream_table(warehouse.spark, str(landing_dir), tables.POSTINGS),
            )
        )


def test_resend_window_includes_24_hour_boundary(warehouse, tmp_path):
    arrival_offsets = [0, DAY, 2 * DAY + 1, 2 * DAY + 1]
    rows = [
        ("2018-01-09", 1, None, 5, 5, timestamp_at(seconds))
        for seconds in arrival_offsets
    ]
    stream(
        alerts.detect_resends,
        warehouse,
        tmp_path,
        [*rows, ("2018-01-10", 1, None, 5, 5, timestamp_at(1))],
    )
    result_df = warehouse.read(alerts.RESEND_ALERTS).select(
        "previous_received_at", "received_at"
    )
    assert_rows(
        result_df,
        [
            (timestamp_at(0), timestamp_at(DAY)),
            (timestamp_at(2 * DAY + 1), timestamp_at(2 * DAY + 1)),
        ],
    )


def test_reversal_window_includes_72_hour_boundary_and_excludes_zero_delay(
    warehouse, tmp_path
):
    rows = []
    for account, delay in ((1, 3 * DAY), (2, 3 * DAY + 1), (3, 0)):
        rows += [
            ("2018-01-09", account, 9, 5, 7, timestamp_at(0)),
            (None, 9, account, 7, 5, timestamp_at(delay)),
        ]
    rows += [
        ("2018-01-09", 4, 9, 5, 7, timestamp_at(0)),
        ("2018-01-09", 9, 4, 5, 7, timestamp_at(1)),
    ]
    stream(alerts.detect_reversals, warehouse, tmp_path, rows)
    result_df = warehouse.read(alerts.REVERSED_POSTINGS).select(
        "credit_account_rk", "reversed_at"
    )
    assert_rows(result_df, [(1, timestamp_at(3 * DAY))])


def test_burst_requires_five_debits_with_gaps_of_at_most_10_minutes(
    warehouse, tmp_path
):
    arrival_offsets = {
        1: [0, 600, 1200, 1800, 2400, 3001],
        2: [0, 600, 1201, 1800, 2400],
        3: [0] * 4,
    }
    rows = [
        (None, 9, account, 2, 2, timestamp_at(s))
        for account in arrival_offsets
        for s in arrival_offsets[account]
    ]
    stream(alerts.detect_bursts, warehouse, tmp_path, rows)
    assert_rows(
        alerts.DEBIT_BURSTS.read(warehouse),
        [(1, timestamp_at(0), timestamp_at(2400), 5, 10)],
    )


def test_form_101_opening_turnover_and_closing_sections(spark, bank):
    assets, deposits, loans = small_bank.CHART[:3]

    def get_section_lines(section_query):
        section_df = section_query(spark, bank)
        return section_df.select(
            "ledger_account", "chapter", "characteristic", *section_df.columns[3:]
        )

    expected_opening = [(*assets, 1000, 576, 1576), (*deposits, 500, 20, 520)]
    assert_rows(get_section_lines(report.opening_section), expected_opening)
    assert_rows(
        get_section_lines(report.turnover_section),
        [
            (*assets, 200, 115.2, 315.2, 122.2, 56.5, 178.7),
            (*deposits, 56.5, None, 56.5, 200, 5, 205),
            (*loans, 300, None, 300),
        ],
    )
    assert_rows(
        get_section_lines(report.closing_section),
        [
            (*assets, 1077.8, 634.7, 1712.5),
            (*deposits, 643.5, None, 643.5),
            (*loans, 300, None, 300),
        ],
    )


def test_reconciliation_flags_account_closed_with_nonzero_balance(spark, bank):
    assert_rows(
        reports.form_101_reconciliation(spark, bank),
        [
            (30102, "А", 1712.5, 1712.5, 0, "ok", 0),
            (40702, "П", 668.5, 643.5, -25, "break", 0),
        ],
    )


def test_posting_received_at_midnight_restates_form_101(spark, tmp_path):
    received_at_by_amount = {1: "2018-01-31 23:59:59", 40: "2018-02-01 00:00:00"}
    late_postings = [
        ("2018-01-20", 3, 1, amount, amount, received_at)
        for amount, received_at in received_at_by_amount.items()
    ]
    snapshot_dir = small_bank.write_snapshot(
        spark, tmp_path, postings=[*small_bank.POSTINGS, *late_postings]
    )
    changed_measures = zip(
        [30102, 40702] * 2, ["turn_deb", "turn_cre", "balance_out", "balance_out"]
    )
    expected = [
        (ledger_account, f"{measure}_{suffix}", 40)
        for ledger_account, measure in changed_measures
        for suffix in ("rub", "total")
    ]
    restated_df = reports.form_101_restatement(spark, snapshot_dir)
    assert_rows(restated_df.drop("filed_value", "final_value"), expected)


def test_dropped_balances_reports_each_reason(spark, tmp_path):
    def make_version(account, valid_from, valid_to, char_type="А"):
        return (account, "30102", char_type, 1, 810, valid_from, valid_to)

    accounts = [
        make_version(account, "2017-01-01", "2018-01-15") for account in (1, 2, 3, 4, 5)
    ]
    accounts += [
        make_version(2, "2018-01-17", OPEN_END_DATE),
        make_version(3, "2018-01-16", OPEN_END_DATE, "?"),
    ]
    accounts += [make_version(4, "2018-01-16", "2018-03-31")]
    opening = [
        (account, 1, 10 * (account != 5), "2017-12-31") for account in (1, 2, 3, 4, 5)
    ]
    overrides = {"postings": [], "accounts": accounts, "opening": opening}
    snapshot_dir = small_bank.write_snapshot(spark, tmp_path, **overrides)
    reasons = enumerate(["closed", "gap", "unknown_type"], 1)
    expected = [(account, "2018-01-15", 10, 10, reason) for account, reason in reasons]
    assert_rows(reports.dropped_balances(spark, snapshot_dir), expected)


def test_day_is_stale_only_if_upstream_fill_ended_strictly_later(spark):
    def make_log_entry(table, day, end_offset, prefix="date of report - "):
        return (
            0,
            "dm",
            table.name,
            "",
            None,
            timestamp_at(end_offset),
            f"{prefix}2018-01-0{day}",
        )

    log_entries = [
        make_log_entry(tables.TURNOVER, day, end_offset)
        for day, end_offset in {1: 5, 2: 7, 3: 1, 5: 1, 6: 1}.items()
    ]
    log_entries += [
        make_log_entry(tables.BALANCES, day, end_offset)
        for day, end_offset in {1: 5, 2: 6, 3: 9, 6: 8}.items()
    ]
    log_entries += [make_log_entry(tables.BALANCES, 5, 9, "Date of report - ")]
    status_rows = (
        audit_log.compute_day_status(frame(spark, tables.AUDIT_LOG, log_entries))
        .orderBy("on_date")
        .collect()
    )
    expected = ["current", "stale", "current", "no_turnover", "no_balance", "stale"]
    assert [row.status for row in status_rows] == expected


def test_first_day_uses_opening_balance_as_previous_balance(spark, tmp_path):
    rows = [(day, 5, 1, 10, 10, day) for day in ("2018-01-01", "2018-01-02")]
    opening = small_bank.OPENING_BALANCES * 2
    snapshot_dir = small_bank.write_snapshot(
        spark, tmp_path, postings=rows, opening=opening
    )
    result_df = balances.turnover_with_previous_balance(spark, snapshot_dir)
    assert_rows(
        result_df.select("on_date", "account_rk", "balance_in"),
        [
            ("2018-01-01", 1, 1000),
            ("2018-01-02", 1, 1010),
            ("2018-01-01", 5),
            ("2018-01-02", 5),
        ],
    )


def test_converted_debits_include_applied_rate(spark, bank):
    result_df = postings.converted_debits(spark, bank).where("on_date = '2018-01-09'")
    expected = [(1, 1, 200), (2, 57.6, 115.2)]
    assert_rows(result_df.select("account_rk", "rate", "debet_amount_rub"), expected)
