"""Test multiline record parsing against a sequential reference parser.

All input files are synthetic, including their stray quotes and other defects.
"""

import random
from collections import Counter
from dataclasses import replace

import pytest

from tallyhouse.operators.lookup import ROWS_PER_TASK
from tallyhouse.plans import loads
from tallyhouse.sources.extracts import RecordLayout
from tallyhouse.sources.inference import summarize_columns
from tallyhouse.tables import AUDIT_LOG, INT, STRING, Table, layout
from tests.support import assert_rows, collect_rows, override_spark_conf
from tests.test_line_fuzzing import split_fields

MULTILINE = RecordLayout(multiline=True)
TEXTS = loads.LoadConfig(
    Table("ds", "texts", layout(a=STRING, b=STRING, c=STRING)), layout=MULTILINE
)
NOTES = loads.LoadConfig(
    Table("ds", "notes", layout(id=INT, note=STRING, size=INT)), layout=MULTILINE
)
UNDECLARED = loads.LoadConfig.undeclared("ds", "undeclared")


def write_files(folder, **texts):
    for name, text in texts.items():
        (folder / name).write_bytes(text if isinstance(text, bytes) else text.encode())
    return str(folder)


def reference_parse_records(text, max_fields):
    """Yield (line number, fields) for each record, with fields set to None for rejected lines."""
    lines, start = text.split("\n"), 1
    while start < len(lines):
        stop = start + 1
        while stop < len(lines) and "".join(lines[start:stop]).count('"') % 2:
            stop += 1
        record = "\n".join(lines[start:stop]).removesuffix("\r")
        fields = split_fields(record)
        if fields is None or len(fields) > max_fields:
            fields, stop = None, start + 1
        if record:
            yield start + 1, fields
        start = stop


def random_file(rng, num_entries):
    """Generate CSV text mixing valid records with lines that may open a record, close one, or both."""
    fragments = [
        '"',
        '"',
        'x;"',
        'y"',
        '";"',
        '";z',
        '"";"',
        '""',
        'p"q',
        '"a"b',
        ";;;",
        "w",
        "",
    ]

    def generate_record():
        values = ("".join(rng.choices('v;"\n\r', k=rng.randrange(5))) for _ in range(3))
        return ";".join('"' + value.replace('"', '""') + '"' for value in values)

    entries = (
        generate_record() if rng.random() < 0.2 else rng.choice(fragments)
        for _ in range(num_entries)
    )
    return "a;b;c\n" + "".join(entry + rng.choice(["\n", "\r\n"]) for entry in entries)


def assert_matches_reference(spark, folder, texts, load=TEXTS):
    extract = loads.read_extract(spark, write_files(folder, **texts), load)
    parsed = [
        (name, *record)
        for name, text in texts.items()
        for record in reference_parse_records(text, 3)
    ]
    records = [
        (*location, *(field or None for field in fields))
        for *location, fields in parsed
        if fields
    ]
    assert_rows(extract.numbered_records, records)
    rejected = [location for *location, fields in parsed if not fields]
    assert_rows(extract.rejected.select("file_name", "line_no"), rejected)
    return Counter("\n" in "".join(fields) if fields else None for *_, fields in parsed)


@pytest.mark.parametrize(
    ("block_lines", "load"), [(1, TEXTS), (3, UNDECLARED), (1000, TEXTS)]
)
def test_random_files_match_reference_parser(spark, tmp_path, block_lines, load):
    rng = random.Random(block_lines)
    texts = {f"file{size}": random_file(rng, size) for size in (0, 1, 2, 5, 300, 3000)}
    small_partition_conf = {
        ROWS_PER_TASK: str(block_lines),
        "spark.sql.files.maxPartitionBytes": "4000",
    }
    with override_spark_conf(spark, small_partition_conf):
        outcomes = assert_matches_reference(spark, tmp_path, texts, load)
    assert len(outcomes) == 3 and min(outcomes.values()) > 300


def test_quote_state_propagates_when_every_line_is_ambiguous(spark, tmp_path):
    texts = {"even": "header\n" + '"\n' * 120, "odd": 'header\nx;"\n' + '"\n' * 120}
    with override_spark_conf(spark, {ROWS_PER_TASK: "7"}):
        assert assert_matches_reference(spark, tmp_path, texts) == {True: 120, None: 1}


def test_record_spanning_multiple_partitions_loads_intact(spark, tmp_path):
    note = "start\n" + "7777;looks like a row;1\n" * 120_000 + "end"
    folder = write_files(tmp_path, long=f'header\n1;"{note}";5\n2;short;6\n')
    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "400000"}):
        extract = loads.read_extract(spark, folder, NOTES)
    assert_rows(extract.records, [(1, note, 5), (2, "short", 6)])
    assert_rows(extract.rejected, [])


def test_unclosed_quote_rejects_only_its_own_line(warehouse, tmp_path):
    valid_rows = [(number, "plain") for number in range(1000)]
    lines = [
        "header",
        '1;"unclosed',
        *(f"{n};{note}" for n, note in valid_rows),
        '2;"a\n3;inner\nb"',
    ]
    counts = loads.load_table(
        warehouse, write_files(tmp_path, one="\n".join(lines)), NOTES
    )
    assert_rows(warehouse.read(NOTES.table), [*valid_rows, (2, "a\n3;inner\nb")])
    assert_rows(counts, [("notes", "one", 1002, 1001, 1)])


@pytest.mark.parametrize("by_header", [False, True])
def test_numeric_fields_cannot_span_lines_and_other_errors_reject_whole_record(
    spark, tmp_path, by_header
):
    malformed_records = [b'x;"bad id\n4;inner\nend"', b'5;"bad byte\n6;\xff\nend"']
    lines = [
        b"id;note;size",
        b'1;open size;"7',
        b"2;kept;8",
        b'3;stray;9"',
        *malformed_records,
    ]
    load = replace(NOTES, layout=replace(MULTILINE, by_header=by_header))
    extract = loads.read_extract(
        spark, write_files(tmp_path, one=b"\n".join(lines)), load
    )
    assert_rows(extract.records, [(2, "kept", 8)])
    reasons = ["bad_quote", "bad_quote", "bad_value", "bad_encoding"]
    assert_rows(
        extract.rejected.select("reason", "line"), zip(reasons, [lines[1], *lines[3:]])
    )


@pytest.mark.parametrize("large", [False, True])
def test_undeclared_files_are_merged_by_header_name(
    warehouse, tmp_path, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    folder = write_files(
        tmp_path,
        a='id;amount;note\n1; 2 ;" two\n9;x;lines"\n2;NA\nnot a number;1;2;3\n',
        b='note;"new\nname";amount;ID\n"open;;\n NA ;;2.5;9223372036854775807\n;;;9\n',
        repeated="id;id;only here\nx;y\n",
        unnamed="id;;lost\nx;y\n",
        unreadable='i"d\nx\n',
        missing="\nx\n",
    )
    loads.load_table(warehouse, folder, UNDECLARED)
    stored_df = warehouse.read(UNDECLARED.table)
    rows = [(1, 2.0, " two\n9;x;lines"), (2,), (None, 2.5, " NA ", None, 2**63 - 1)]
    assert_rows(stored_df, [*rows, (None, None, None, None, 9)])
    assert collect_rows(summarize_columns(stored_df)) == [
        ("id", "bigint", 2, 2, 3.0, None),
        ("amount", "double", 2, 2, 4.5, None),
        ("note", "string", 2, 2, None, 18),
        ("new\nname", "string", 4, 0, None, None),
        ("ID_", "bigint", 2, 2, 2.0**63, None),
    ]
    bad_files = ("repeated", "unnamed", "unreadable", "missing")
    assert_rows(
        warehouse.read(loads.REJECTED_LINES).select("file_name", "line_no", "reason"),
        [("a", 5, "surplus_fields"), ("b", 3, "bad_quote")]
        + [(name, line_no, "bad_header") for name in bad_files for line_no in (1, 2)],
    )


def test_failed_undeclared_load_preserves_table_and_logs_nothing(warehouse, tmp_path):
    positional_load = replace(UNDECLARED, layout=MULTILINE)
    loads.load_table(
        warehouse, write_files(tmp_path, a='id;note\n1;"x\ny"\n'), positional_load
    )
    with pytest.raises(ValueError, match="load them by header"):
        loads.load_table(
            warehouse, write_files(tmp_path, b="note;id\n"), positional_load
        )
    with pytest.raises(ValueError, match="readable header"):
        loads.load_table(
            warehouse, write_files(tmp_path, a="x;x\n1\n", b=";\n"), UNDECLARED
        )
    assert_rows(warehouse.read(UNDECLARED.table), [(1, "x\ny")])
    assert warehouse.read(AUDIT_LOG).count() == 1
