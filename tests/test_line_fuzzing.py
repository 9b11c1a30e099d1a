"""Fuzz the line parser against a character-by-character reference implementation."""

import random
import re
from collections import Counter
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

from tallyhouse.functions.money import RATE
from tallyhouse.sources.extracts import parse_lines
from tallyhouse.tables import BIGINT, DATE, STRING, layout
from tests.support import assert_rows, frame

SCHEMA = layout(day=DATE, key=BIGINT, rate=RATE, note=STRING)
NOISE_TOKENS = [
    '"',
    '""',
    ";",
    " ",
    "-",
    ".",
    "/",
    "0",
    "9",
    "NA",
    "\\",
    "\t",
    "\r",
    " ",
    "😀",
    "\0",
]


def split_fields(line):
    """Split a line into fields, or return None if its quoting is malformed."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            state = "closed" if character == '"' else state
            fields[-1] += character.strip('"')
        elif character == ";":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' * (state == "closed")
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1] += character
            state = "plain"
    return None if state == "quoted" else fields


def parse_day(text):
    if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return date.fromisoformat(text)
    for sep in "./-":
        if re.fullmatch(f"[0-9][0-9]?[{sep}][0-9][0-9]?[{sep}][0-9]{{4}}", text):
            return date(*map(int, reversed(text.split(sep))))
    raise ValueError(text)


def parse_key(text):
    if re.fullmatch("-?[0-9]+", text) and -(2**63) <= int(text) < 2**63:
        return int(text)
    raise ValueError(text)


def parse_rate(text):
    if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        rate = Decimal(text).quantize(Decimal("1e-8"), ROUND_HALF_UP, Context(prec=200))
        if abs(rate) < 10**6:
            return rate
    raise ValueError(text)


def reference_parse_line(line):
    """Return the rejection reason and column (if any), or (None, None, *values) if valid."""
    fields = split_fields(line)
    if fields is None:
        return ("bad_quote",)
    if len(fields) > len(SCHEMA):
        return ("surplus_fields",)
    values = []
    for field, name, parser in zip(
        fields, SCHEMA.names, (parse_day, parse_key, parse_rate, str)
    ):
        text = field if name == "note" else field.strip(" ")
        try:
            values.append(None if text in ("", "NA", "NULL", "NaN") else parser(text))
        except ValueError:
            return ("bad_value", name)
    return (None, None, *values)


def random_line(rng):
    year = rng.choice([0, 1, 1582, 1900, 2000, 2018, 9999])
    month = rng.choice([2, 10, rng.randrange(14)])
    day = rng.randrange(33)
    day_first = rng.choice("./-").join([str(day), f"{month:02d}", f"{year:04d}"])
    decimals = "".join(rng.choices("04599999", k=rng.choice([1, 8, 9, 60])))
    fields = [
        rng.choice([day_first, f"{year:04d}-{month:02d}-{day:02d}", "NULL"]),
        str(rng.choice([2**63 - 1, 2**63, -(2**63), 7, "-0", "0" * 40, "NaN", ""])),
        f"{rng.choice(['0', '-0', '999999', '-999999', '0' * 40])}.{decimals}",
        "".join(rng.choices(NOISE_TOKENS, k=rng.randrange(4))),
    ]
    line = ";".join(
        '"' + field.replace('"', '""') + '"' if rng.random() < 0.4 else field
        for field in fields
    )
    for _ in range(rng.choice([0, 0, 1, 2])):
        index = rng.randrange(len(line) + 1)
        line = (
            line[:index]
            + rng.choice(["", *NOISE_TOKENS])
            + line[index + rng.randrange(2) :]
        )
    return line


def test_parser_matches_reference_implementation(spark):
    rng = random.Random(0)
    expected = {
        line: reference_parse_line(line)
        for line in (random_line(rng) for _ in range(30_000))
    }
    assert min(Counter(result[0] for result in expected.values()).values()) > 500

    lines_df = frame(spark, "line string", [(line,) for line in expected])
    parsed_df = parse_lines(lines_df, SCHEMA, ";", "utf-8").selectExpr(
        "line", "reason", "column_name", "if(reason IS NULL, record, NULL) AS record"
    )
    assert_rows(
        parsed_df.select("line", "reason", "column_name", "record.*"),
        [(line, *result) for line, result in expected.items()],
    )
