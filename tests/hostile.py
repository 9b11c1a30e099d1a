"""Generate a small synthetic ledger snapshot that is far dirtier than real data.

One account holds a third of the postings and another a third of the versions. One posting is
heavily duplicated, timestamps fall exactly on alert window boundaries, and dates reach both ends
of the supported range.
"""

from __future__ import annotations

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tallyhouse import tables
from tests.support import make_arrow_table

BUSY_ACCOUNT, MANY_VERSIONS_ACCOUNT = 1, 2
_ACCOUNTS = [*range(1, 60), -7, 2**63 - 1]
_LEDGERS = [30102, 30109, 40702, 40817, 45201, 47422, 60301, 7, 99999]
_FIRST_DAY = date(2017, 12, 25)
_ARRIVAL_DELAYS = [
    timedelta(),
    timedelta(minutes=10),
    timedelta(hours=24),
    timedelta(hours=72),
]


class _RandomDataGenerator(random.Random):
    def spoil(self, row, null_rate=0.04):
        return tuple(None if self.random() < null_rate else value for value in row)

    def with_copies(self, rows):
        return rows + self.sample(rows, len(rows) // 12)

    def day(self):
        boundary_dates = [
            date(2018, 1, 1),
            date(2018, 1, 11),
            date(2018, 1, 31),
            date(2018, 3, 31),
        ]
        random_date = _FIRST_DAY + timedelta(days=self.randrange(102))
        return self.choice(boundary_dates) if self.random() < 0.2 else random_date

    def amount(self):
        random_amount = Decimal(
            self.randrange(-(10**9), 10 ** self.randrange(9, 19))
        ).scaleb(-8)
        return self.choice(
            [
                random_amount,
                random_amount,
                Decimal(0),
                Decimal(100),
                Decimal("0.00000001"),
            ]
        )

    def version(self, account, valid_from, valid_to):
        account_number = (
            f"{self.choice([*_LEDGERS, 11111]):05d}810{abs(account) % 1000:012d}"
        )
        account_number = self.choice(
            [account_number] * 12 + ["", "3010", "３０１０２1", " 30102", "-1234567"]
        )
        char_type = self.choice(
            ["А" if account % 2 else "П"] * 20 + ["А", "П", "A", "п", ""]
        )
        currency, currency_code = self.choice(
            [(1, 810), (2, 643), (3, 840), (4, 978), (5, 156)]
        )
        return self.spoil(
            (
                account,
                account_number,
                char_type,
                currency,
                currency_code,
                valid_from,
                valid_to,
            ),
            0.02,
        )

    def accounts(self):
        rows = [
            (BUSY_ACCOUNT, "30102810", "А", 1, 810, date(1, 1, 2), date(9999, 12, 30))
        ]
        common_start_dates = [date(2010, 5, 5), date(2017, 12, 31), date(2018, 1, 1)]
        for account in _ACCOUNTS[2:-4]:
            valid_from = self.choice([*common_start_dates, self.day()])
            for _ in range(self.randrange(4)):
                valid_to = max(valid_from, self.day())
                rows.append(self.version(account, valid_from, valid_to))
                valid_from = valid_to + timedelta(
                    days=self.choice([1] * 6 + [2, 9, 0, -5])
                )
            valid_to = self.choice([date(2050, 12, 31)] * 4 + [self.day()])
            rows.append(self.version(account, valid_from, valid_to))
        rows += [
            self.version(MANY_VERSIONS_ACCOUNT, self.day(), self.day())
            for _ in range(70)
        ]
        return self.with_copies(rows)

    def rates(self):
        rows = [(5, Decimal("8.12345678"), date(2018, 2, 10), date(2050, 12, 31))]
        for currency in (3, 4):
            for day_offset in range(0, 102, 3):
                valid_from = _FIRST_DAY + timedelta(days=day_offset)
                duration_days = self.choice([2] * 12 + [1, -1] + [3] * (currency == 4))
                rate = Decimal(self.randrange(1, 10**10)).scaleb(-8)
                rows.append(
                    self.spoil(
                        (
                            currency,
                            rate,
                            valid_from,
                            valid_from + timedelta(days=duration_days),
                        )
                    )
                )
        return self.with_copies(rows)

    def postings(self):
        rows = []
        for _ in range(1500):
            day, amount = self.day(), self.amount()
            debit = BUSY_ACCOUNT if self.random() < 0.33 else self.choice(_ACCOUNTS)
            credit = self.choice(_ACCOUNTS[: self.choice([8, 61])])
            delay = timedelta(minutes=5 * self.randrange(12))
            delay += timedelta(days=self.choice([0] * 9 + [-1, 1, 25]))
            received_at = datetime(day.year, day.month, day.day, tzinfo=UTC) + delay
            posting = self.spoil(
                (day, credit, debit, amount, self.choice([amount, self.amount()]))
            )
            rows.append((*posting, received_at))
            while self.random() < 0.25:
                received_at += self.choice(_ARRIVAL_DELAYS) + timedelta(
                    microseconds=self.choice([0, 0, 1])
                )
                if self.random() < 0.5:
                    posting = tuple(posting[index] for index in (0, 2, 1, 4, 3))
                rows.append((*posting, received_at))
        duplicate_posting = (
            date(2018, 1, 9),
            3,
            BUSY_ACCOUNT,
            5,
            5,
            datetime(2018, 1, 9, 20, tzinfo=UTC),
        )
        before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC)
        extreme_dates = (
            date(1, 1, 9),
            date(1582, 10, 10),
            date(1969, 12, 31),
            date(9999, 12, 31),
        )
        extreme_date_rows = [
            (day, 5, 6, 2, 2, timestamp)
            for day in extreme_dates
            for timestamp in (before_epoch, duplicate_posting[5])
        ]
        return rows + extreme_date_rows + [duplicate_posting] * 700

    def log(self):
        notes = [
            "",
            None,
            'a "b",\nc',
            "x\r\ny ",
            "date of report - 2017-02-30",
            "NA\\",
        ]
        target_tables = [
            tables.TURNOVER.name,
            tables.BALANCES.name,
            tables.FORM_101.name,
        ]
        rows = []
        for index in range(300):
            start = datetime(2017, 3, 25, tzinfo=UTC) + timedelta(
                hours=self.randrange(400)
            )
            end = start + timedelta(
                microseconds=self.choice([0, -1, self.randrange(10**8)])
            )
            report_note = f"date of report - {date(2017, 3, 1) + timedelta(days=self.randrange(45))}"
            note = self.choice([report_note] * 14 + [f"{report_note} ", *notes])
            rows.append(
                (
                    index * 7 + 3,
                    "dm",
                    self.choice(target_tables),
                    "load data",
                    start,
                    end,
                    note,
                )
            )
        return rows

    def field(self, value):
        if value is None:
            return self.choice(["", "NA", '"NULL"', "NaN"])
        text = format(value, "f") if isinstance(value, Decimal) else str(value)
        if isinstance(value, date) and self.random() < 0.6:
            text = self.choice("./-").join(
                [str(value.day), f"{value.month:02d}", text[:4]]
            )
        if self.random() < 0.02:
            # Deliberately corrupted fields.
            return self.choice(
                [
                    '"',
                    'a"b',
                    '"a"b',
                    ' "1"',
                    "+1",
                    "1.",
                    ".5",
                    "1e3",
                    "9" * 19,
                    "1,5",
                    "1;2",
                    "\t1",
                ]
                + [
                    "31.02.2018",
                    "1.1-2018",
                    "0000-01-01",
                    "2018-1-9",
                    " NA ",
                    "na",
                    "a\rb",
                    "١٢",
                ]
                + [
                    "0.000000005",
                    "-0.000000005",
                    "999999999999999.999999995",
                    "0" * 50 + "7",
                ]
            )
        if any(char in text for char in '",;') or self.random() < 0.1:
            return '"' + text.replace('"', '""') + '"'
        return f" {text} " if self.random() < 0.03 else text

    def lines(self, file_names, table, rows, separator=";"):
        lines = []
        for file_index, file_name in enumerate(file_names):
            data_lines = [
                separator.join(map(self.field, row))
                for row in rows[file_index :: len(file_names)]
            ]
            numbered_lines = enumerate(
                [separator.join(table.columns), *data_lines], start=1
            )
            for line_no, text in numbered_lines:
                truncated = text[: self.randrange(len(text) + 1)]
                text = (
                    self.choice([text] * 40 + [truncated, "", None])
                    if line_no > 1
                    else text
                )
                if file_index != 1 or self.random() < 0.9 and line_no > 1:
                    lines.append((file_name, line_no, text and text.replace("\n", " ")))
        return lines

    def lookup_lines(self, table, rows, encoding):
        def encode(text):
            # Occasionally append a byte that is invalid in both encodings.
            return text and text.encode(encoding, "replace") + b"\x81" * (
                self.random() < 0.05
            )

        lines = self.lines([f"{table.name}.csv"], table, rows)
        return [
            (file_name, line_no, encode(text) or None)
            for file_name, line_no, text in lines
        ]


def write_snapshot(output_dir: Path, seed: int = 0) -> str:
    generator = _RandomDataGenerator(seed)
    accounts = generator.accounts()
    rates = generator.rates()
    postings = generator.postings()
    opening_balances = generator.with_copies(
        [
            generator.spoil(
                (account, generator.randrange(1, 6), generator.amount(), day)
            )
            for account in [*_ACCOUNTS, *generator.sample(_ACCOUNTS[2:], 5)]
            for day in [generator.choice([date(2017, 12, 31)] * 9 + [generator.day()])]
        ]
    )
    chapters = ["А", " В ", 'a,"b"', "x\ny", "NA", "", "#", "\\", None]
    chart = [
        (ledger, chapter, generator.choice("АПАПA"), f"Счёт; «{ledger}»")
        for ledger, chapter in zip(_LEDGERS, generator.sample(chapters, 9), strict=True)
    ]
    chart += [
        chart[0],
        (*chart[1][:3], "𝒜"),
        (chart[2][0], "Г", "П", None),
        (None, "А", "А", ""),
    ]
    currencies = [(1, "810", "₽"), (2, "643", None), (3, "840", "$"), (3, None, "€")]
    currencies += [
        (4, "978", "€"),
        (5, "156", "¥"),
        (6, "0810", "é"),
        (None, "036", "Ž"),
    ]
    account_changes = [
        (
            *generator.version(row[0] or 900, row[5], generator.day()),
            5 * n,
            generator.choice(postings)[5],
        )
        for n, row in enumerate(generator.choices(accounts[:60], k=80))
    ]

    notes = ["", " ;x ", '"', "\\", "ж" * 9000, '""' * 4000]
    raw_postings = [
        (*row[:5], generator.choice(notes[: generator.choice([4] * 30 + [6])]))
        for row in postings
    ]
    file_names = ["a.csv", "no header.csv", "_b+%2F=#/ж.csv"]
    header_only = [("empty.csv", 1, ";".join(tables.RAW_POSTINGS.columns))]
    named_currencies = [(*currency, "œ") for currency in currencies]
    lookups = [
        *generator.lookup_lines(tables.RAW_CURRENCIES, named_currencies, "cp1252"),
        *generator.lookup_lines(
            tables.RATES, generator.rates()[:40] + rates[40:], "utf-8"
        ),
        *generator.lookup_lines(tables.CHART_OF_ACCOUNTS, chart, "utf-8"),
        ("unknown.csv", 2, b"1;2"),
    ]
    text_line_schema = tables.layout(
        file_name=tables.STRING, line_no=tables.BIGINT, line=tables.STRING
    )
    binary_line_schema = tables.layout(
        file_name=tables.STRING, line_no=tables.BIGINT, line=tables.BINARY
    )
    datasets = {
        "ft_posting_f": (tables.POSTINGS.schema, postings),
        "ft_balance_f": (tables.OPENING_BALANCES.schema, opening_balances),
        "md_account_d": (tables.ACCOUNTS.schema, accounts),
        "md_account_delta": (tables.ACCOUNT_CHANGES.schema, account_changes),
        "md_exchange_rate_d": (tables.RATES.schema, rates),
        "md_ledger_account_s": (tables.CHART_OF_ACCOUNTS.schema, chart),
        "md_currency_d": (tables.CURRENCIES.schema, currencies),
        "load_log": (tables.AUDIT_LOG.schema, generator.log()),
        "posting_csv": (
            text_line_schema,
            generator.lines(file_names, tables.RAW_POSTINGS, raw_postings)
            + header_only,
        ),
        "balance_csv": (
            text_line_schema,
            generator.lines(file_names, tables.OPENING_BALANCES, opening_balances, ","),
        ),
        "account_csv": (
            text_line_schema,
            generator.lines(file_names, tables.ACCOUNTS, accounts),
        ),
        "lookup_csv": (binary_line_schema, lookups),
    }
    for name, (schema, rows) in datasets.items():
        generator.shuffle(rows)
        pq.write_table(make_arrow_table(schema, rows), output_dir / f"{name}.parquet")
    return str(output_dir)
