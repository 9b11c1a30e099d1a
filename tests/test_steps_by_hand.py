"""Test individual calculation steps on a small synthetic dataset against hand-computed results."""

import pyarrow.parquet as pq
import pytest

from tallyhouse.inquiries import accounts, balances, postings, report
from tallyhouse.tables import AUDIT_LOG, FORM_101
from tests import small_bank
from tests.support import OPEN_END_DATE, make_arrow_table, assert_rows

EVE = "2017-12-31"
BEFORE_LAST = "2018-01-30"
LAST = "2018-01-31"
NEXT = "2018-02-01"
TINY_AMOUNT = "0.00000001"

ACCOUNTS = [
    (1, "30102810", "А", 1, 810, "2017-01-01", OPEN_END_DATE),
    *[(2, "40702840", "П", 3, 840, EVE, LAST)] * 2,
    # Latin rather than Cyrillic account type, malformed account number and null currency code.
    (3, "4070x", "A", 1, None, LAST, LAST),
    (4, "30102643", "А", 2, 643, "2017-01-01", EVE),
    (5, "11111810", "А", 1, 810, "2018-01-01", None),
]
RATES = [(3, 2, EVE, BEFORE_LAST), (3, 0.5, LAST, LAST)]
OPENING_BALANCE_ROWS = [
    (1, 1, 100, EVE),
    (1, 1, 100, EVE),
    (2, 3, 10, EVE),
    (4, 2, 7, "2017-12-30"),
]
POSTINGS = [
    (BEFORE_LAST, 2, 1, 3, 6, f"{BEFORE_LAST} 20:59:59"),
    (LAST, 1, 2, 4, TINY_AMOUNT, f"{LAST} 21:00"),
    (LAST, 3, None, 1, 9, f"{LAST} 10:00"),
    (NEXT, 1, 1, 2, None, f"{NEXT} 10:00"),
    (None, 1, 1, 8, 8, f"{NEXT} 10:00"),
]
LOG = [
    (1, "dm", FORM_101.name, "load data", None, None, "date of report - 2018-03-31"),
    (2, "dm", FORM_101.name, "load data", None, None, "date of report - 2018-02-30"),
    (3, "dm", "other", "load data", None, None, "date of report - 2018-03-05"),
]

# Maps each query to (columns to compare, expected rows).
CASES = {
    accounts.distinct_versions: ("account_rk", [(1,), (2,), (3,), (4,), (5,)]),
    accounts.versions_on_day: ("account_rk", [(1,), (2,), (2,), (3,)]),
    accounts.versions_in_period: ("account_rk", [(1,), (2,), (2,), (3,)]),
    accounts.open_days: (
        "count(*) min(on_date) max(on_date)",
        [(63, "2018-01-01", LAST)],
    ),
    accounts.version_boundary_days: (
        "min(day_before) min(day_after)",
        [("2016-12-31", "2018-01-01")],
    ),
    accounts.classified_versions: ("account_rk", [(1,), (2,), (2,), (4,), (5,)]),
    accounts.versions_with_ledger_account: (
        "ledger_account",
        [(30102,), (40702,), (40702,), (None,), (30102,), (11111,)],
    ),
    accounts.versions_in_chart: (
        "account_rk characteristic",
        [(1, "А"), (2, "П"), (2, "П"), (4, "А")],
    ),
    accounts.versions_per_report_line: (
        "ledger_account month(from_date) versions accounts",
        [(30102, 1, 1, 1), (30102, 2, 1, 1), (30102, 3, 1, 1), (40702, 1, 2, 1)],
    ),
    postings.postings_of_day: ("credit_amount", [(4,), (1,)]),
    postings.postings_of_period: ("credit_amount", [(3,), (4,), (1,)]),
    postings.postings_in_local_time: (
        "received_local",
        [(f"{BEFORE_LAST} 23:59:59",), (f"{NEXT} 00:00:00",), (f"{LAST} 13:00:00",)]
        + [(f"{NEXT} 13:00:00",)] * 2,
    ),
    postings.postings_per_fill: (
        "description postings",
        [
            (f"date of report - {day}", 1 + (day == LAST))
            for day in (BEFORE_LAST, LAST, NEXT, "")
        ],
    ),
    postings.daily_debits: (
        "*",
        [
            (BEFORE_LAST, 1, 6),
            (LAST, 2, TINY_AMOUNT),
            (LAST, None, 9),
            (NEXT, 1, None),
            (None, 1, 8),
        ],
    ),
    postings.daily_totals: (
        "day(on_date) account_rk credit_amount debet_amount",
        [(30, 1, None, 6), (30, 2, 3), (1, 1, 2)]
        + [(31, 1, 4), (31, 2, None, TINY_AMOUNT), (31, 3, 1), (31, None, None, None)],
    ),
    postings.daily_totals_with_rate: (
        "day(on_date) account_rk currency_rk rate",
        [
            (30, 1, 1),
            (30, 2, 3, 2),
            (31, 1, 1),
            (31, 2, 3, 0.5),
            (31, 3, 1),
            (31,),
            (1, 1, 1),
        ],
    ),
    postings.rounding_differences: ("*", [(LAST, 3, TINY_AMOUNT, "0.000000005")]),
    balances.numbered_opening_balances: (
        "position account_rk",
        [(1, 1), (2, 1), (3, 2), (4, 4)],
    ),
    balances.versions_with_opening_balance: (
        "account_rk balance_rows balance_out",
        [(1, 2, 200), (2, 1, 10), (2, 1, 10)],
    ),
    balances.day_movements: (
        "account_rk movement",
        [(1, -4), *[(2, f"-{TINY_AMOUNT}")] * 2, (3, None)],
    ),
    balances.cumulative_net_debits: (
        "account_rk net_debit_to_date",
        [(1, 6), (1, 2), (1, 0), (2, -3), (2, "-2.99999999"), (3, -1), (None, 0)],
    ),
    report.opening_by_chapter: ("*", [("А", "А", 200), ("А", "П", 40)]),
    report.opening_by_currency_class: (
        "*",
        [("А", 200, None, 200), ("П", None, 40, 40)],
    ),
    report.turnover_by_ledger_account: (
        "*",
        [(30102, 6, 4), (40702, "0.00000002", 12), (None, None, 1)],
    ),
    report.full_chart_report: (
        "ledger_account balance_in_total turn_cre_total balance_out_total",
        [(30102, 200, 4, 102), (40702, 40, 12, "51.99999998"), (45201,), (99999,)],
    ),
    report.logged_fill_dates: ("id on_date", [(1, "2018-03-31"), (3, "2018-03-05")]),
    report.logged_report_periods: (
        "opening_date from_date to_date",
        [("2018-02-27", "2018-02-28", "2018-03-30")],
    ),
}


@pytest.fixture(scope="module")
def bank(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("steps")
    pq.write_table(make_arrow_table(AUDIT_LOG.schema, LOG), folder / "load_log.parquet")
    rows_by_table = {
        "postings": POSTINGS,
        "accounts": ACCOUNTS,
        "rates": RATES,
        "opening": OPENING_BALANCE_ROWS,
    }
    return small_bank.write_snapshot(spark, folder, **rows_by_table)


@pytest.mark.parametrize("query", CASES)
def test_step_matches_hand_computed_rows(spark, bank, query):
    columns, expected = CASES[query]
    assert_rows(query(spark, bank).selectExpr(*columns.split()), expected)
