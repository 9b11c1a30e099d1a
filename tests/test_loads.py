"""Tests for parsing and loading source files. All malformed lines are synthetic test data."""

from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException

from tallyhouse import Ledger, tables
from tallyhouse.controls.postings import compute_lateness
from tallyhouse.functions.money import MONEY
from tallyhouse.plans import loads
from tallyhouse.sources.archive import unpack
from tallyhouse.sources.exports import write_csv_folder
from tallyhouse.sources.extracts import (
    RecordLayout,
    number_lines,
    parse_lines,
    scan_lines,
)
from tallyhouse.tables import AUDIT_LOG, DATE, INT, STRING, Table, layout
from tests import small_bank
from tests.support import assert_rows, frame, collect_rows, override_spark_conf

SCHEMA = layout(day=DATE, code=INT, amount=MONEY, note=STRING)
NOTES = Table("ds", "notes", SCHEMA)
NINTH = "2018-01-09"


def parse_test_lines(spark, lines, encoding="utf-8"):
    raw_rows = [(line if isinstance(line, bytes) else line.encode(),) for line in lines]
    return parse_lines(frame(spark, "line binary", raw_rows), SCHEMA, ";", encoding)


def test_parses_valid_lines(spark):
    date_strings = [
        "09.01.2018",
        "9.1.2018",
        "09-01-2018",
        "9/01/2018",
        " 2018-01-09  ",
        f'"{NINTH}"',
    ]
    valid_cases = dict.fromkeys(date_strings, (NINTH,)) | {
        ';036;" -1.50 "; padded ': (None, 36, -1.5, " padded "),
        'NA;"NULL"; NaN ;NA': (),
        ";;; NA": (None, None, None, " NA"),
        ';;;"a;""b"" \\"': (None, None, None, 'a;"b" \\'),
        ";;0.000000005": (None, None, "0.00000001"),
        ";;-0.000000005": (None, None, "-0.00000001"),
        ";;999999999999999.999999994": (None, None, "999999999999999.99999999"),
        ';;;"' + '""' * 20_000 + '"': (None, None, None, '"' * 20_000),
    }
    result = parse_test_lines(spark, valid_cases)
    assert_rows(
        result.select("reason", "record.*"),
        [(None, *row) for row in valid_cases.values()],
    )


def test_reports_first_matching_rejection_reason(spark):
    bad_dates = [
        "31.02.2018",
        "2018-1-9",
        "9.1-2018",
        "9.1.18",
        "0000-01-01",
        f"{NINTH} 10:00",
    ]
    bad_amounts = [
        "1,5",
        "+1",
        "1.",
        ".5",
        "1e3",
        "1 000",
        "\t1",
        "999999999999999.999999995",
    ]
    invalid_cases = {
        b'x;"\xff': ("bad_encoding",),
        **dict.fromkeys(['x;;;"open', ';;;a"b;', ';;;"a"b', ';;; "a"'], ("bad_quote",)),
        "x;;;;": ("surplus_fields",),
        **dict.fromkeys(bad_dates, ("bad_value", "day")),
        **{
            f";{code};x": ("bad_value", "code")
            for code in ["2147483648", "1.0", "١", "na"]
        },
        **{f";;{amount}": ("bad_value", "amount") for amount in bad_amounts},
    }
    assert_rows(
        parse_test_lines(spark, invalid_cases).select("reason", "column_name"),
        invalid_cases.values(),
    )


@pytest.mark.parametrize(
    ("encoding", "undefined", "text"),
    [("cp1252", b"\x81", "€é"), ("cp1251", b"\x98", "Ђй")],
)
def test_single_byte_encodings(spark, encoding, undefined, text):
    result = parse_test_lines(spark, [b";;;\x80\xe9", b";;;" + undefined], encoding)
    assert_rows(
        result.select("record.note", "reason"), [(text,), (None, "bad_encoding")]
    )


def test_rejects_wide_encodings(spark):
    with pytest.raises(ValueError, match="utf-16"):
        parse_test_lines(spark, [], "utf-16")


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    lines = ["" if line_no % 7 == 0 else str(line_no) for line_no in range(1, 3001)]
    (tmp_path / "a b+ж%20.csv").write_bytes("\r\n".join(lines).encode())
    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        scanned_df = scan_lines(spark, str(tmp_path))
        assert scanned_df.select("block_start").distinct().count() > 10
        numbered_df = number_lines(scanned_df)
    expected = [
        ("a b+ж%20.csv", line_no, text.encode())
        for line_no, text in enumerate(lines, 1)
    ]
    assert_rows(numbered_df, expected)


def test_archived_lines_round_trip_through_part_files(spark, tmp_path):
    lines = [
        (name, n, f"{name}{n}\r")
        for name in ("a=1/b", "", "_")
        for n in (2, 3, 9, 10, 31)
    ]
    archived_df = frame(
        spark, "file_name string, line_no bigint, line string", lines[::-1]
    )
    unpack(archived_df.repartition(3), str(tmp_path / "files"), part_lines=4)
    numbered_df = number_lines(scan_lines(spark, str(tmp_path / "files"))).where(
        "length(line) > 0"
    )
    assert_rows(
        numbered_df, [(name, line_no, text.encode()) for name, line_no, text in lines]
    )


def test_load_is_idempotent_for_table_and_quarantine(warehouse, tmp_path):
    csv_path = tmp_path / "balances.csv"
    csv_path.write_bytes(
        b"header\n1,1,5,31.12.2017\n1,1,5,31.12.2017\n\n2,1,\xff\n3,1,1,5,x\n4"
    )
    config = replace(loads.OPENING_BALANCE_LOAD, description="from the branch")
    loads.load_table(warehouse, str(csv_path), config)
    counts_df = loads.load_table(warehouse, str(csv_path), config)

    assert_rows(counts_df, [("ft_balance_f", "balances.csv", 5, 3, 2)])
    assert_rows(warehouse.read(config.table), [(1, 1, 5, "2017-12-31")] * 2 + [(4,)])
    assert_rows(
        warehouse.read(loads.REJECTED_LINES).select("line_no", "reason", "line"),
        [(5, "bad_encoding", b"2,1,\xff"), (6, "surplus_fields", b"3,1,1,5,x")],
    )
    assert_rows(
        warehouse.read(AUDIT_LOG).drop("start_stage", "end_stage"),
        [
            (run, "ds", "ft_balance_f", "first load data", "from the branch")
            for run in (1, 2)
        ],
    )


def test_schema_is_inferred_from_all_lines_of_all_files(warehouse, tmp_path):
    header = "id;rate;number;day;no value;a.b\n"
    (tmp_path / "a.csv").write_text(
        header + "1;2;30102810900000002185;09.01.2018;NA;036\n"
    )
    (tmp_path / "b.csv").write_text(header + "NA;2.5;1\n")
    table = Table("ds", "undeclared", layout())
    loads.load_table(warehouse, str(tmp_path), loads.LoadConfig(table))
    loaded_df = warehouse.read(table)
    assert loaded_df.columns == header.strip().split(";")
    assert [dtype for _, dtype in loaded_df.dtypes] == [
        "bigint",
        "double",
        *["string"] * 3,
        "bigint",
    ]
    full_row = (1, 2.0, "30102810900000002185", "09.01.2018", None, 36)
    assert_rows(loaded_df, [full_row, (None, 2.5, "1")])


def test_failed_load_preserves_table_and_does_not_block_other_loads(
    spark, warehouse, tmp_path
):
    table_without_source = tables.RATES.named("ds", "undelivered")
    warehouse.replace(
        table_without_source, frame(spark, table_without_source, small_bank.RATES)
    )
    with pytest.raises(AnalysisException):
        configs = [loads.LoadConfig(table_without_source), loads.ACCOUNT_LOAD]
        loads.load_inbox(warehouse, small_bank.write_inbox(tmp_path), configs)
    assert_rows(warehouse.read(table_without_source), small_bank.RATES)
    assert_rows(warehouse.read(tables.ACCOUNTS), small_bank.ACCOUNTS)
    assert_rows(warehouse.read(AUDIT_LOG).select("table_name"), [("md_account_d",)])


def test_empty_directory_preserves_table_but_header_only_file_clears_it(
    spark, warehouse, tmp_path
):
    warehouse.replace(tables.RATES, small_bank.ledger(spark).rates)
    with pytest.raises(FileNotFoundError):
        loads.load_table(warehouse, str(tmp_path), loads.RATE_LOAD)
    assert_rows(warehouse.read(tables.RATES), small_bank.RATES)
    assert not warehouse.exists(AUDIT_LOG)
    (tmp_path / "rates.csv").write_text("header\n")
    loads.load_table(warehouse, str(tmp_path), loads.RATE_LOAD)
    assert_rows(warehouse.read(tables.RATES), [])


@pytest.mark.usefixtures("as_if_large")
def test_columns_are_mapped_by_per_file_header(spark, warehouse, tmp_path):
    bad_headers = [
        "day;code;amount",
        "Day;code;amount;note",
        "day;code;amount;note;note",
        "",
    ]
    files = {
        f"bad{index}": f"{header}\n;1\n" for index, header in enumerate(bad_headers)
    }
    files["a"] = "day;code;amount;note\n9.1.2018;1;2;x\n"
    files["b"] = (
        'note;"amount";code;day\n' + "x;2;1;9.1.2018\n" * 40 + "short;3\n;;;;\n"
    )
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        loads.load_table(
            warehouse,
            str(tmp_path),
            loads.LoadConfig(NOTES, layout=RecordLayout(by_header=True)),
        )
    assert_rows(
        warehouse.read(NOTES), [(NINTH, 1, 2, "x")] * 41 + [(None, None, 3, "short")]
    )
    bad_header_rows = [
        (f"bad{index}", line_no, "bad_header")
        for index in range(4)
        for line_no in (1, 2)
    ]
    rejected_df = warehouse.read(loads.REJECTED_LINES).select(
        "file_name", "line_no", "reason"
    )
    assert_rows(rejected_df, [*bad_header_rows, ("b", 43, "surplus_fields")])


@pytest.mark.usefixtures("as_if_large")
def test_multiline_records_can_span_input_splits(spark, warehouse, tmp_path):
    notes = [
        "a\nb",
        "\r\n\n",
        'day;code\n;1;2;"x"\n',
        '"\n"',
        "lone\rreturn",
        "line\r\n" * 99,
    ]
    records = [
        f';{code};;"{note.replace('"', '""')}"' for code, note in enumerate(notes)
    ]
    lines = ["header", ';;;stray"quote', *records, ';;;"never closed', ";9"]
    (tmp_path / "notes.csv").write_bytes("\r\n".join(lines).encode())
    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "50"}):
        loads.load_table(
            warehouse,
            str(tmp_path),
            loads.LoadConfig(NOTES, layout=RecordLayout(multiline=True)),
        )
    assert_rows(warehouse.read(NOTES).select("code", "note"), [*enumerate(notes), (9,)])
    rejected_df = warehouse.read(loads.REJECTED_LINES).select("reason", "line")
    assert_rows(
        rejected_df, [("bad_quote", lines[index].encode()) for index in (1, -2)]
    )


def test_exported_timestamps_and_text_round_trip_across_time_zones(
    spark, warehouse, tmp_path
):
    texts = ["a\rb", "\r", ' a,\\"b" \r\n', "#\n", "\\", "\t"]
    # The first two have the same New York local time, before and after the end of DST.
    timestamps = [
        "2017-11-05 05:30:00.000001",
        "2017-11-05 06:30:00.000001",
        "1850-01-01",
    ]
    rows = [
        (n, text, "t", "s", timestamps[n % 3], None, text)
        for n, text in enumerate(texts)
    ]
    log_df = frame(spark, AUDIT_LOG, rows)
    restored_table = AUDIT_LOG.named("logs", "restored")
    with override_spark_conf(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        write_csv_folder(log_df, str(tmp_path / "log"))
    config = loads.LoadConfig(
        restored_table, ",", layout=RecordLayout(by_header=True, multiline=True)
    )
    loads.load_table(warehouse, str(tmp_path / "log"), config)
    assert_rows(warehouse.read(restored_table), collect_rows(log_df))


def test_lateness_raises_when_loaded_postings_lack_received_at(warehouse, tmp_path):
    loads.load_inbox(warehouse, small_bank.write_inbox(tmp_path), [loads.POSTING_LOAD])
    with pytest.raises(ValueError, match="needs the column received_at"):
        compute_lateness(Ledger.in_warehouse(warehouse).postings)
