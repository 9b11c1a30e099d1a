"""Synthetic data for a bank with five accounts, with hand-calculated results for January."""

from datetime import date

import pyarrow.parquet as pq

from tallyhouse import DateRange, tables
from tallyhouse.tables import FORM_101_MEASURES
from tests.support import OPEN_END_DATE, make_ledger

JANUARY = DateRange.month_of(date(2018, 1, 1))
REPORT_DATE = date(2018, 2, 1)

CHART = [(30102, "А", "А"), (40702, "А", "П"), (45201, "А", "А"), (99999, "В", "А")]
ACCOUNTS = [
    (1, "30102810000000000001", "А", 1, 810, "2017-01-01", OPEN_END_DATE),
    (2, "30102840000000000002", "А", 3, 840, "2017-01-01", OPEN_END_DATE),
    (3, "40702643000000000003", "П", 2, 643, "2017-01-01", OPEN_END_DATE),
    (4, "40702978000000000004", "П", 4, 978, "2017-01-01", "2018-01-15"),
    (5, "45201810000000000005", "А", 1, 810, "2018-01-10", OPEN_END_DATE),
]
RATES = [(3, 57.6, "2017-12-30", "2018-01-09"), (3, 56.5, "2018-01-10", "2018-01-31")]
OPENING_BALANCES = [
    (1, 1, 1000, "2017-12-31"),
    (2, 3, 10, "2017-12-31"),
    (3, 2, 500, "2017-12-31"),
    (4, 4, 20, "2017-12-31"),
]
POSTINGS = [
    ("2018-01-09", 3, 1, 100, 100, "2018-01-09 10:00"),
    ("2018-01-09", 3, 1, 100, 100, "2018-01-09 10:00"),
    ("2018-01-09", 1, 2, 115.2, 2, "2018-01-09 11:00"),
    ("2018-01-10", 2, 3, 1, 56.5, "2018-01-10 10:00"),
    ("2018-01-10", 4, 5, 5, 300, "2018-01-10 10:00"),
    ("2018-01-31", 1, 9, 7, 7, "2018-01-31 10:00"),
    ("2018-02-01", 3, 1, 50, 50, "2018-02-01 10:00"),
]

TURNOVER = [
    ("2018-01-09", 1, 115.2, 115.2, 200, 200),
    ("2018-01-09", 2, None, None, 2, 115.2),
    ("2018-01-09", 3, 200, 200, None, None),
    ("2018-01-10", 2, 1, 56.5, None, None),
    ("2018-01-10", 3, None, None, 56.5, 56.5),
    ("2018-01-10", 4, 5, 5, None, None),
    ("2018-01-10", 5, None, None, 300, 300),
    ("2018-01-31", 1, 7, 7, None, None),
    ("2018-01-31", 9, None, None, 7, 7),
]
CLOSING_BALANCES = [
    (1, 1, 1077.8, "2018-01-31", 1077.8),
    (2, 3, 11, "2018-01-31", 634.7),
    (3, 2, 643.5, "2018-01-31", 643.5),
    (5, 1, 300, "2018-01-31", 300),
]
# Ledger account 45201 has no opening balance row, so it is omitted from the report.
# The closing balance of 40702 is short by 25 because account 4 closed with a non-zero balance.
REPORT_COLUMNS = ["ledger_account", *FORM_101_MEASURES]
REPORT = [
    (
        30102,
        1000,
        576,
        1576,
        200,
        115.2,
        315.2,
        122.2,
        56.5,
        178.7,
        1077.8,
        634.7,
        1712.5,
    ),
    (40702, 500, 20, 520, 56.5, None, 56.5, 200, 5, 205, 643.5, None, 643.5),
]


def ledger(
    spark,
    postings=POSTINGS,
    accounts=ACCOUNTS,
    rates=RATES,
    opening=OPENING_BALANCES,
    chart=CHART,
):
    return make_ledger(
        spark,
        ft_posting_f=postings,
        md_account_d=accounts,
        md_exchange_rate_d=rates,
        ft_balance_f=opening,
        md_ledger_account_s=chart,
    )


def write_snapshot(spark, output_dir, **overrides):
    """Write the bank's tables as a Parquet snapshot. Accepts the same overrides as `ledger`."""
    source = ledger(spark, **overrides)
    dimensions = (tables.ACCOUNTS, tables.RATES, tables.CHART_OF_ACCOUNTS)
    for table in (tables.POSTINGS, tables.OPENING_BALANCES, *dimensions):
        pq.write_table(
            source.read(table).toArrow(), output_dir / f"{table.name}.parquet"
        )
    return str(output_dir)


def write_inbox(output_dir):
    """Write the bank's tables as the six source CSV files for ingestion."""
    source_files = {
        "ft_posting_f": ([row[:5] for row in POSTINGS], ";"),
        "ft_balance_f": (OPENING_BALANCES, ","),
        "md_account_d": (ACCOUNTS, ";"),
        "md_currency_d": ([(3, "840", "$", "Dollar")], ";"),
        "md_exchange_rate_d": (RATES, ";"),
        "md_ledger_account_s": (CHART, ";"),
    }
    for name, (rows, separator) in source_files.items():
        lines = ["header", *(separator.join(map(str, row)) for row in rows)]
        (output_dir / f"{name}.csv").write_text("\n".join(lines), encoding="utf-8")
    return str(output_dir)
