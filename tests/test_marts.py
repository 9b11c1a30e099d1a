"""Tests for the turnover, balance and Form 101 business rules."""

import random
from datetime import date, timedelta

import pytest
from pyspark.errors import ArithmeticException

from tallyhouse import DateRange, Ledger, tables
from tallyhouse.marts import balances, form101, preview, routines
from tallyhouse.marts.legs import Valuation
from tallyhouse.scratch import materialize
from tests import small_bank
from tests.small_bank import JANUARY, REPORT_DATE
from tests.support import (
    OPEN_END_DATE,
    assert_rows,
    assert_multiset_equal,
    frame,
    collect_rows,
)


def version(account, valid_from, valid_to, char_type="А", currency=1, number="30102"):
    return (account, number, char_type, currency, 810, valid_from, valid_to)


def test_small_bank_turnover(spark):
    assert_rows(
        preview.turnover(small_bank.ledger(spark), JANUARY), small_bank.TURNOVER
    )


def test_small_bank_balances(spark):
    daily_df = balances.daily_balances(preview.spans(small_bank.ledger(spark), JANUARY))
    assert daily_df.count() == 3 * 31 + 15 + 22
    assert_rows(
        balances.filter_by_date(daily_df, JANUARY.last), small_bank.CLOSING_BALANCES
    )


def test_small_bank_report(spark):
    report_df = preview.report(small_bank.ledger(spark), [REPORT_DATE])
    assert_rows(report_df.select(*small_bank.REPORT_COLUMNS), small_bank.REPORT)


def test_null_accounts_produce_one_row_with_null_amounts(spark):
    ledger = small_bank.ledger(
        spark, [("2018-01-09", None, None, 5, 6)] * 2 + [(None, 1, 1, 1, 1)]
    )
    assert_rows(preview.turnover(ledger), [("2018-01-09",)])


@pytest.mark.parametrize(
    ("rates", "roubles"),
    [([], [3]), ([None], [3]), ([2, 2], [6]), ([2, 5], [6, 15]), ([None, 1], [3])],
)
def test_turnover_has_one_row_per_distinct_result(spark, rates, roubles):
    rate_rows = [(3, rate, "2018-01-09", "2018-01-09") for rate in rates]
    rate_rows.append((3, 9, "2018-01-01", None))
    ledger = small_bank.ledger(spark, [("2018-01-09", 2, 2, 3, None)], rates=rate_rows)
    assert_rows(
        preview.turnover(ledger), [("2018-01-09", 2, 3, value) for value in roubles]
    )


def test_roubles_are_rounded_once_and_away_from_zero(spark):
    postings = [("2018-01-09", 2, 2, "0.00000001", "-0.00000001")] * 3
    ledger = small_bank.ledger(
        spark, postings, rates=[(3, 0.5, "2018-01-01", OPEN_END_DATE)]
    )
    amounts_rub_df = preview.turnover(ledger).select(
        "credit_amount_rub", "debet_amount_rub"
    )
    assert_rows(amounts_rub_df, [("0.00000002", "-0.00000002")])


def test_overflow_raises(spark):
    ledger = small_bank.ledger(spark, [("2018-01-09", 2, 1, 10**14, 1)])
    with pytest.raises(ArithmeticException):
        preview.turnover(ledger).collect()


def test_seed_balances_use_latest_then_highest_rate_even_if_null(spark):
    rates = [
        (3, 9, "2017-12-01", OPEN_END_DATE),
        (3, 2, "2017-12-30", OPEN_END_DATE),
        (3, 4, "2017-12-30", OPEN_END_DATE),
        (3, None, "2017-12-30", OPEN_END_DATE),
        (4, 7, "2017-12-01", OPEN_END_DATE),
        (4, None, "2017-12-31", OPEN_END_DATE),
    ]
    opening = [
        (1, 3, 10, "2016-01-01"),
        (2, 4, 10, None),
        (3, 5, 10, None),
        (4, None, 10, None),
    ]
    ledger = small_bank.ledger(spark, rates=rates, opening=opening)
    seed_df = balances.seed_balances(
        ledger.opening_balances, ledger.rates, JANUARY.day_before
    )
    assert_rows(
        seed_df.select("account_rk", "balance_out_rub"),
        [(1, 40), (2,), (3, 10), (4, 10)],
    )


def test_balance_spans_match_day_by_day_calculation(spark):
    rng, days = random.Random(1), list(JANUARY)
    versions, turnover_rows, expected = [], [], []
    seeds = {account: rng.choice([None, -5, 70]) for account in range(40)}
    for account in range(60):
        balance, char_type = seeds.get(account), "closed"
        for day in days:
            if day == days[0] or rng.random() < 0.2:
                char_type = rng.choice(["А", "А", "П", "A", None, "closed"])
                versions.append([account, "30102", char_type, 1, 810, day, day])
            versions[-1][-1] = day
            debit = rng.choice([None, 3])
            credit = rng.choice([None, None, 11])
            if debit or credit:
                turnover_rows.append((day, account, credit, credit, debit, debit))
            sign = {"А": 1, "П": -1}.get(char_type)
            balance = sign and (balance or 0) + sign * ((debit or 0) - (credit or 0))
            if char_type != "closed":
                expected.append((account, 1, balance, day, balance))

    opening = [
        (account, 1, seed, JANUARY.day_before, seed) for account, seed in seeds.items()
    ]
    spans_df = balances.balance_spans(
        frame(spark, tables.ACCOUNTS, [row for row in versions if row[2] != "closed"]),
        frame(spark, tables.BALANCES, [*opening, (59, 1, 1000, "2017-12-30", 1000)]),
        frame(spark, tables.TURNOVER, turnover_rows),
        JANUARY,
    )
    assert_rows(balances.daily_balances(spans_df), expected)


def test_accounts_are_rejected_for_conflicting_rows_but_not_exact_duplicates(spark):
    accounts = [
        version(account, "2017-01-01", OPEN_END_DATE)
        for account in (1, 1, 2, 3, 4, 5, 6)
    ]
    accounts += [
        version(3, "2017-06-01", OPEN_END_DATE),
        version(4, "2018-01-31", "2018-01-31"),
    ]
    accounts += [
        version(6, "2018-02-01", OPEN_END_DATE),
        version(6, "2018-01-20", "2018-01-10"),
    ]
    opening = [(1, 1, 5, "2017-12-31")] * 2 + [
        (2, 1, 5, "2017-12-31"),
        (2, None, 5, "2017-12-31"),
    ]
    inputs = (
        frame(spark, tables.ACCOUNTS, accounts),
        frame(spark, tables.BALANCES, opening),
        frame(
            spark, tables.TURNOVER, [("2018-01-09", 5, 1, 2), ("2018-01-09", 5, 1, 3)]
        ),
        JANUARY,
    )
    overlapping = [(3, "overlapping_versions"), (4, "overlapping_versions")]
    assert_rows(
        balances.rejected_accounts(*inputs),
        [(2, "conflicting_seeds"), *overlapping, (5, "ambiguous_turnover")],
    )
    valid_df = balances.balance_spans(*inputs).select("account_rk", "balance_out")
    assert_rows(valid_df, [(1, 5), (6, 0)])


def test_split_version_is_double_counted_unless_point_in_time(spark):
    account = small_bank.ACCOUNTS[0]
    versions = [
        (*account[:6], "2018-01-15"),
        (*account[:5], "2018-01-16", OPEN_END_DATE),
        *small_bank.ACCOUNTS[1:],
    ]
    ledger = small_bank.ledger(spark, accounts=versions)
    inputs = (
        *preview.report_inputs(ledger, [JANUARY]),
        ledger.accounts,
        ledger.chart,
        [JANUARY],
    )
    columns = ("ledger_account", "balance_in_rub", "balance_out_rub")
    as_filed_df = form101.form_101(*inputs).select(*columns)
    assert_rows(as_filed_df, [(30102, 2000, 2155.6), (40702, 500, 643.5)])
    point_in_time_df = form101.form_101(*inputs, point_in_time=True).select(*columns)
    assert_rows(
        point_in_time_df,
        [(30102, 1000, 1077.8), (40702, 500, 643.5), (45201, None, 300)],
    )


def test_report_includes_account_with_null_opening_balance(spark):
    ledger = small_bank.ledger(spark, opening=[(5, 1, None, "2017-12-31")])
    report_df = preview.report(ledger, [REPORT_DATE])
    totals_df = report_df.select("ledger_account", "balance_in_total", "turn_deb_total")
    assert_rows(totals_df, [(45201, None, 300)])


def test_valuation_falls_back_to_older_version_after_newer_version_expires(spark):
    newer_version = version(1, "2018-01-10", "2018-01-11", currency=3, number="40702")
    accounts = [version(1, "2017-01-01", OPEN_END_DATE), newer_version]
    postings = [(f"2018-01-{day:02d}", None, 1, None, 2) for day in (9, 10, 12)]
    ledger = small_bank.ledger(spark, postings, accounts)
    debits_df = Valuation.of(ledger).valued_legs(ledger.postings).where("side = 'db'")
    assert_rows(
        debits_df.select("oper_date", "ledger_account", "amount_rub"),
        [
            ("2018-01-09", 30102, 2),
            ("2018-01-10", 40702, 113),
            ("2018-01-12", 30102, 2),
        ],
    )


@pytest.mark.parametrize(
    ("report_date", "first"),
    [
        ("2018-02-01", "2018-01-01"),
        ("2018-03-31", "2018-02-28"),
        ("2020-01-15", "2019-12-15"),
    ],
)
def test_report_period_starts_a_month_earlier(report_date, first):
    day = date.fromisoformat(report_date)
    period = DateRange(date.fromisoformat(first), day - timedelta(days=1))
    assert DateRange.reported_on(day) == period


def test_sql_routines_match_dataframe_results(spark, hostile_snapshot):
    ledger = Ledger.in_folder(spark, hostile_snapshot)
    day = JANUARY.first
    balances_df, turnover_df = map(
        materialize, preview.report_inputs(ledger, [JANUARY])
    )
    routines.define_turnover_routine(small_bank.ledger(spark))
    routines.define_turnover_routine(ledger)
    routines.define_mart_routines(ledger, balances_df, turnover_df)
    expected = {
        f"account_turnover(DATE '{day}')": balances.filter_by_date(turnover_df, day),
        f"account_balance(DATE '{day}')": balances.next_day_balances(
            ledger.accounts, balances_df, turnover_df, day
        ),
        f"form_101(DATE '{REPORT_DATE}')": preview.report(ledger, [REPORT_DATE]),
    }
    for call, expected_df in expected.items():
        assert not expected_df.isEmpty()
        assert_multiset_equal(
            collect_rows(spark.sql(f"SELECT * FROM {call}")), collect_rows(expected_df)
        )
        assert spark.sql(f"SELECT * FROM {call.partition('(')[0]}(NULL)").isEmpty()
