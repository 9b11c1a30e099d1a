"""Tests for ARC parsing and conversion to WARC. All captures and corruption are synthetic."""

import base64
import gzip
import hashlib
import random
import re
import zlib

import pytest

from tallyhouse.llm import warc
from tallyhouse.llm.arc import STREAM_ERRORS, ParseFailure, open_stream, parse_arc
from tallyhouse.llm.warc import (
    read_archive_files,
    convert_arc_to_warc,
    read_warc,
    resolve_revisits,
)
from tests.llm.support import add_conflicting_columns
from tests.support import assert_rows, frame, count_shuffled_rows

FILE_SCHEMA = "path string, content binary"
HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\n"


def record(url, content, date="19961104142103", version=1, kind="text/html"):
    v2_fields = (
        " 200 fac069150613fe55599cc7fa88aa089d - 209 a.arc" if version == 2 else ""
    )
    return (
        f"{url} 192.0.2.7 {date} {kind}{v2_fields} {len(content)}\n".encode()
        + content
        + b"\n"
    )


def make_file_header(version):
    return record(
        "filedesc://a.arc", b"%d 0 Test\nURL ...\n" % version, version=version
    )


def digest(content):
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def convert_and_read_warc(spark, output_dir, arc_files, **options):
    files_df = add_conflicting_columns(
        frame(spark, FILE_SCHEMA, arc_files), "url", "original"
    )
    errors_df = convert_arc_to_warc(files_df, str(output_dir), **options)
    return errors_df, read_warc(read_archive_files(spark, str(output_dir))).where(
        "record_type <> 'warcinfo'"
    )


@pytest.mark.parametrize("version", [1, 2])
@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_parse_arc_splits_records_by_declared_length(version, pack):
    contents = [
        b"",
        b"\n\n",
        record("http://inner.example/", b"looks like a record"),
        b"\xff\x00",
    ]
    content_type = "text/html; charset=utf-8"
    records = [
        record("http://a.example/x y", c, version=version, kind=content_type)
        for c in contents
    ]
    captures = list(
        parse_arc(b"".join(map(pack, [make_file_header(version), *records])))
    )
    assert [capture.content for capture in captures] == contents
    assert {(c.url, c.ip, str(c.fetched_at), c.content_type) for c in captures} == {
        ("http://a.example/x y", "192.0.2.7", "1996-11-04 14:21:03+00:00", content_type)
    }
    assert captures[1].offset == len(make_file_header(version) + records[0])


def test_open_stream_concatenates_padded_gzip_members_and_rejects_corruption():
    contents = [b"a", b"", random.Random(0).randbytes(50_000), b"\0" * 20_000_000, b"z"]
    assert open_stream(
        b"\0\0".join(map(gzip.compress, contents)) + b"\0"
    ).read() == b"".join(contents)
    wrong_checksum = gzip.compress(b"a")[:-8] + gzip.compress(b"b")[-8:]
    for corrupt_data in (
        wrong_checksum,
        gzip.compress(b"a")[:-1],
        gzip.compress(b"a") + b"noise",
    ):
        with pytest.raises(STREAM_ERRORS):
            open_stream(corrupt_data).read()


def test_parse_arc_reports_corrupt_records_and_continues():
    valid_record = record("http://a.example/", b"fine")
    corrupt_records = {
        "unreadable header line": b"noise\nmore noise\n",
        "wrong declared length": valid_record.replace(b" 4\n", b" 2\n"),
        "impossible date": record("http://a.example/", b"x", "19961304000000"),
    }
    arc_file = (
        make_file_header(1)
        + valid_record.join(corrupt_records.values())
        + valid_record
        + valid_record[:-3]
    )
    actual = [
        r.reason if isinstance(r, ParseFailure) else r.content
        for r in parse_arc(arc_file)
    ]
    expected = [part for reason in corrupt_records for part in (reason, b"fine")]
    assert actual == [*expected, "cut off or damaged"]
    assert list(parse_arc(make_file_header(3) + valid_record)) == [
        ParseFailure(0, "unknown version")
    ]
    assert (
        list(parse_arc(gzip.compress(valid_record)[:30]))[-1].reason
        == "cut off or damaged"
    )


@pytest.mark.usefixtures("as_if_large")
def test_duplicate_payloads_become_revisits_of_earliest_capture(spark, tmp_path):
    def make_capture(name, payload, year, version):
        return record(
            f"http://{name}.example/",
            HTTP_HEADER + payload,
            f"{year}0101000000",
            version,
        )

    v1_captures = [
        ("a", b"same", 2001),
        ("b", b"x", 2001),
        *[("hot", b"same", 2005)] * 50,
    ]
    v2_captures = [("c", b"same", 1999), ("d", b"x", 1999), ("tie", b"same", 1999)]
    arc_files = [
        (
            str(version),
            make_file_header(version)
            + b"".join(make_capture(*c, version) for c in captures),
        )
        for version, captures in ((1, v1_captures), (2, v2_captures))
    ]
    _, records_df = convert_and_read_warc(
        spark, tmp_path / "out", arc_files, min_revisit_bytes=2
    )
    rows = records_df.collect()
    assert len({row.record_id for row in rows}) == len(rows) == 55
    responses = {row.url[7]: row for row in rows if row.record_type == "response"}
    payloads = {name: row.payload for name, row in responses.items()}
    assert payloads == {"b": b"x", "c": b"same", "d": b"x"}
    revisit_rows = [row for row in rows if row.record_type == "revisit"]
    revisits = [
        (row.refers_to, row.payload_digest, row.payload) for row in revisit_rows
    ]
    assert revisits == [(responses["c"].record_id, digest(b"same"), None)] * 52


@pytest.mark.usefixtures("as_if_large")
def test_unique_payloads_are_not_shuffled_when_duplicates_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    payloads = [b"page %d" % (n % 1990) for n in range(2000)]
    arc_file = b"".join(
        record("http://a.example/", HTTP_HEADER + payload) for payload in payloads
    )
    original_write = warc.write_members
    shuffled_row_counts = []

    def spy_write_members(members_df, *args):
        shuffled_row_counts.append(count_shuffled_rows(members_df))
        original_write(members_df, *args)

    monkeypatch.setattr(warc, "write_members", spy_write_members)
    _, records_df = convert_and_read_warc(
        spark, tmp_path / "out", [("a.arc", arc_file)]
    )
    expected = zip(["response"] * 1990 + ["revisit"] * 10, map(digest, payloads))
    assert_rows(records_df.select("record_type", "payload_digest"), expected)
    assert 30 <= sum(shuffled_row_counts) < 40


def test_writes_one_valid_warc_record_per_gzip_member(spark, tmp_path):
    arc_file = record("http://a.example/x y", HTTP_HEADER + b"page") + record(
        "dns:a.example", b"1.2.3.4"
    )
    runs = []
    for name in ("first", "second"):
        convert_and_read_warc(spark, tmp_path / name, [("a.arc", arc_file)])
        (remaining,) = filter(
            None, (file.read_bytes() for file in (tmp_path / name).glob("*.warc.gz"))
        )
        records = []
        while remaining:
            decompressor = zlib.decompressobj(31)
            header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
            remaining = decompressor.unused_data
            fields = dict(re.findall("\r\n(.+?): ([^\r]*)", header.decode()))
            assert (
                decompressor.eof
                and header.startswith(b"WARC/1.1\r\n")
                and block.endswith(b"\r\n\r\n")
            )
            assert fields["Content-Length"] == str(len(block) - 4)
            assert fields["WARC-Block-Digest"] == f"sha1:{digest(block[:-4])}"
            assert re.fullmatch("<urn:uuid:[-0-9a-f]{36}>", fields["WARC-Record-ID"])
            records.append(fields)
        runs.append(records)
    assert [fields["WARC-Type"] for fields in records] == [
        "warcinfo",
        "response",
        "resource",
    ]
    assert records[1]["WARC-Target-URI"] == "http://a.example/x%20y"
    assert records[1]["WARC-Date"] == "1996-11-04T14:21:03Z"
    assert records[1]["WARC-Payload-Digest"] == f"sha1:{digest(b'page')}"
    assert runs[0][1:] == runs[1][1:]


def test_conversion_handles_edge_case_inputs(spark, tmp_path):
    payloads = [b"", bytes(range(256)) * 70_000, b"\r\n\r\nWARC/1.1\r\n"]
    arc_file = gzip.compress(
        b"".join(record("http://a.example/", HTTP_HEADER + p) for p in payloads)
    )
    duplicate_files = [
        ("twice", record("http://b.example/", HTTP_HEADER + b"again"))
    ] * 2
    arc_files = [
        (None, arc_file),
        ("null", None),
        ("empty", b""),
        ("bad", b"no archive"),
        *duplicate_files,
    ]
    errors_df, records_df = convert_and_read_warc(spark, tmp_path / "out", arc_files)
    assert_rows(errors_df, [("bad", 0, "unreadable header line")])
    expected = [
        (len(payload), digest(payload)) for payload in [*payloads, b"again", b"again"]
    ]
    assert_rows(records_df.select("payload_bytes", "payload_digest", "fault"), expected)
    for result_df in convert_and_read_warc(spark, tmp_path / "nothing", []):
        assert_rows(result_df, [])


def test_read_warc_flags_corrupt_records(spark):
    header = b"WARC/1.0\r\nWARC-Payload-Digest: sha1:%b\r\nContent-Length: 2\r\n\r\n"
    valid_record = header % digest(b"ok").encode() + b"ok\r\n\r\n"
    warc_files = [
        ("a", valid_record),
        ("b", valid_record.replace(b"ok", b"no")),
        ("c", valid_record[:-5]),
        ("d", b"x"),
    ]
    expected_errors = [
        None,
        "wrong payload digest",
        "cut off or damaged",
        "unreadable header",
    ]
    records_df = read_warc(frame(spark, FILE_SCHEMA, [*warc_files, ("e", None)]))
    assert_rows(records_df.select("path", "fault"), zip("abcd", expected_errors))


def test_resolve_revisits_copies_size_and_columns_from_original(spark):
    schema = "record_id string, refers_to string, payload_bytes long, url string"
    rows = [
        *[("a", None, 5, "first")] * 2,
        ("b", "a", None, "again"),
        ("c", "gone"),
        (None,),
    ]
    records_df = add_conflicting_columns(
        frame(spark, schema, rows), "original", "original_url"
    )
    resolved_df = resolve_revisits(records_df, "url").select(
        "record_id", "payload_bytes", "original_url"
    )
    assert_rows(resolved_df, [("a", 5), ("a", 5), ("b", 5, "first"), ("c",), (None,)])
    assert_rows(resolve_revisits(frame(spark, schema, [])), [])
