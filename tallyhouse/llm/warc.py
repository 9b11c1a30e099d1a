"""Convert legacy ARC archives to WARC 1.1 (ISO 28500), and read WARC files.

The ARC files are read twice. The first pass computes only digests, which Spark uses to choose the
capture of each duplicated payload to store in full. The second writes that capture as a response
record and its duplicates as revisit records. IDs are derived from the records, so they are stable
across task retries and reruns. File I/O uses Spark's built-in readers and commit protocol.

When there are too many duplicated payloads to broadcast, a Bloom filter of their digests selects
the captures that must be shuffled, and a third pass writes the rest without a shuffle.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse import files
from tallyhouse.llm.arc import (
    STREAM_ERRORS,
    ParseFailure,
    open_stream,
    parse_arc,
    read_in_chunks,
)
from tallyhouse.operators.lookup import Lookup
from tallyhouse.scratch import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_WARCINFO_BLOCK = b"software: tallyhouse\r\nformat: WARC File Format 1.1\r\n"
_BLANK_LINE_RE = re.compile(rb"\r?\n\r?\n")
_UNSAFE_URL_CHAR_RE = re.compile(r"[\x00-\x20\x7f]")
_BATCH_BYTES = 8 << 20

_CAPTURE_METADATA_SCHEMA = (
    "path string, offset long, fault string, record_id string, url string, date string,"
    " http_headers string, payload_bytes long, payload_digest string"
)
_CAPTURE_CONTENT_SCHEMA = "ip string, content_type string, head binary, payload binary"
_RECORD_METADATA_SCHEMA = (
    "path string, fault string, record_id string, record_type string, url string, date string,"
    " refers_to string, http_headers string, payload_bytes long, payload_digest string"
)


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Load each file's `path` and `content`. A file is read by one task and must be under 2 GB."""
    return spark.read.format("binaryFile").load(path).select("path", "content")


def gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into a gzip member ending in a zero byte, as `write_members` requires.

    The last byte is the most significant byte of the record's length. For records of 16 MiB or
    more, an empty member is appended, which readers skip.
    """
    member = zlib.compress(record, level, wbits=31)
    return member + zlib.compress(b"", wbits=31) if member[-1] else member


def write_members(members: DataFrame, output_dir: str, extension: str) -> None:
    """Concatenate the `member` values into one file per partition in a new directory."""
    # The text writer passes bytes through and appends a separator, which restores the last byte.
    trimmed_member = F.substr("member", F.lit(1), F.length("member") - 1).cast("string")
    members.select(trimmed_member).write.text(
        output_dir, compression="none", lineSep="\0"
    )
    files.set_part_extension(members.sparkSession, output_dir, extension)


def _map_rows(
    rows: DataFrame,
    transform: Callable[[Iterator[dict]], Iterable[dict]],
    schema_ddl: str,
) -> DataFrame:
    """Apply `transform` to each partition, emitting `schema_ddl` rows in byte-bounded batches."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    column_names = schema.names

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in transform(row for batch in batches for row in batch.to_pylist()):
            buffer.append({name: row.get(name) for name in column_names})
            buffer_bytes += sum(
                len(v) for v in buffer[-1].values() if isinstance(v, bytes | str)
            )
            if buffer_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, schema)

    return rows.mapInArrow(map_partition, schema_ddl)


def _digest(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _record_id(*parts: object) -> str:
    return uuid.uuid5(uuid.NAMESPACE_URL, " ".join(map(str, parts))).urn


def _split_record_block(block: bytes, is_http: bool) -> dict:
    """Split a block into its HTTP `head`, if it has one, and its `payload`."""
    header_end = 0
    if is_http:
        header_end = (
            blank_line.end()
            if (blank_line := _BLANK_LINE_RE.search(block))
            else len(block)
        )
    head = block[:header_end]
    payload = block[header_end:]
    return {
        "head": head,
        "http_headers": head.decode("latin-1"),
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": _digest(payload),
    }


def _parse_captures(arc_files: Iterator[dict]) -> Iterator[dict]:
    for file in arc_files:
        for record in parse_arc(file["content"] or b""):
            location = {"path": file["path"], "offset": record.offset}
            if isinstance(record, ParseFailure):
                yield location | {"fault": record.reason}
                continue
            parts = _split_record_block(
                record.content, record.content.startswith(b"HTTP/")
            )
            url = _UNSAFE_URL_CHAR_RE.sub(lambda match: quote(match[0]), record.url)
            date = _format_warc_date(record.fetched_at)
            yield location | parts | {
                "record_id": _record_id(
                    *location.values(), url, date, parts["payload_digest"]
                ),
                "url": url,
                "date": date,
                "ip": record.ip,
                "content_type": " ".join(record.content_type.split()),
            }


def _format_warc_date(timestamp: datetime) -> str:
    return timestamp.isoformat(timespec="seconds").replace("+00:00", "Z")


def _serialize_record(
    kind: str, record_id: str, date: str, fields: dict[str, str], block: bytes
) -> bytes:
    header = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        **fields,
    }
    header |= {
        "WARC-Block-Digest": f"sha1:{_digest(block)}",
        "Content-Length": len(block),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in header.items())
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (lines.encode(), block)


def _capture_to_warc_record(capture: dict) -> bytes:
    record_type = "response"
    block = capture["head"] + capture["payload"]
    fields = {
        "WARC-Target-URI": capture["url"],
        "WARC-Payload-Digest": f"sha1:{capture['payload_digest']}",
        "Content-Type": "application/http;msgtype=response",
    }
    if capture["ip"] not in ("-", "0.0.0.0"):
        fields["WARC-IP-Address"] = capture["ip"]
    if not capture["head"]:
        declared_type = capture["content_type"]
        record_type = "resource"
        fields["Content-Type"] = (
            declared_type if "/" in declared_type else "application/octet-stream"
        )
    if original := capture["original"]:
        record_type, block = "revisit", capture["head"]
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{original['record_id']}>",
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
        }
    return _serialize_record(
        record_type, capture["record_id"], capture["date"], fields, block
    )


def _build_gzip_members(captures: Iterator[dict], level: int) -> Iterator[dict]:
    """Yield the gzip members of one output file, starting with its `warcinfo` record."""
    for index, capture in enumerate(captures):
        if index == 0:
            info_id = _record_id("warcinfo", capture["record_id"])
            now = _format_warc_date(datetime.now(UTC))
            fields = {"Content-Type": "application/warc-fields"}
            info = _serialize_record("warcinfo", info_id, now, fields, _WARCINFO_BLOCK)
            yield {"member": gzip_member(info, level)}
        yield {"member": gzip_member(_capture_to_warc_record(capture), level)}


def convert_arc_to_warc(
    arc_files: DataFrame,
    output_dir: str,
    dedup_order: Sequence[Column | str] = ("date",),
    min_revisit_bytes: int = 0,
    compression_level: int = 3,
) -> DataFrame:
    """Convert ARC files to `.warc.gz` files in a new `output_dir` and return the parse failures.

    Payloads of at least `min_revisit_bytes` are deduplicated: the first capture by `dedup_order`
    is stored in full and the rest become revisit records. The ordering may use `url`, `date`,
    `http_headers`, `path` and `offset`; the last two break ties. HTTP captures become response
    records and all others resource records. Payloads may be empty or of any length.

    Only the `path` and `content` columns are read. A file with null or empty content yields no
    captures, and a file listed twice is converted twice. Unreadable data is skipped and reported
    with its `path`, `offset` and `fault`. Empty input produces no captures and no failures.
    """
    arc_files = arc_files.select("path", "content")
    is_readable = F.col("fault").isNull()
    capture_index = materialize(
        _map_rows(arc_files, _parse_captures, _CAPTURE_METADATA_SCHEMA)
    )

    # Spark keeps only each task's top two rows per digest before the shuffle, regardless of skew.
    digest_window = Window.partitionBy("payload_digest").orderBy(
        *dedup_order, "path", "offset"
    )
    row_num = F.col("place")
    originals = Lookup.of(
        capture_index.where(is_readable & (F.col("payload_bytes") >= min_revisit_bytes))
        .withColumn("place", F.row_number().over(digest_window))
        .where(row_num <= 2)
        .groupBy("payload_digest")
        .agg(
            F.min_by(F.struct("record_id", "url", "date"), row_num).alias("original"),
            F.max(row_num),
        )
        .where(F.col("max(place)") == 2)
        .select("payload_digest", "original")
    )
    full_captures = _map_rows(
        arc_files,
        _parse_captures,
        f"{_CAPTURE_METADATA_SCHEMA}, {_CAPTURE_CONTENT_SCHEMA}",
    ).where(is_readable)
    duplicate_candidates, unique_captures = originals.screen(
        full_captures, ["payload_digest"]
    )
    captures = originals.attach(
        duplicate_candidates,
        ["payload_digest"],
        where=F.col("record_id") != F.col("original.record_id"),
        sized_by=capture_index,
    ).unionByName(unique_captures, allowMissingColumns=True)
    members = _map_rows(
        captures,
        lambda rows: _build_gzip_members(rows, compression_level),
        "member binary",
    )
    write_members(members, output_dir, ".warc.gz")
    return capture_index.where(~is_readable).select("path", "offset", "fault")


def _read_record(fields: dict[str, str], block: bytes) -> dict:
    def get_uri(name: str) -> str | None:
        return (
            fields[name].removeprefix("<").removesuffix(">") if name in fields else None
        )

    record = _split_record_block(
        block, fields.get("content-type", "").startswith("application/http")
    )
    algorithm, _, declared_digest = fields.get("warc-payload-digest", "").partition(":")
    if fields.get("warc-type") == "revisit":
        record |= {
            "payload": None,
            "payload_bytes": None,
            "payload_digest": declared_digest or None,
        }
    elif (
        algorithm == "sha1"
        and len(declared_digest) == 32
        and declared_digest != record["payload_digest"]
    ):
        record["fault"] = "wrong payload digest"
    return record | {
        "record_id": get_uri("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "refers_to": get_uri("warc-refers-to"),
    }


def _parse_warc_records(warc_files: Iterator[dict]) -> Iterator[dict]:
    for file in warc_files:
        stream = open_stream(file["content"] or b"")
        location = {"path": file["path"]}
        try:
            for line in iter(stream.readline, b""):
                if line.isspace():
                    continue
                fields = {}
                while header_line := stream.readline().strip():
                    name, _, value = header_line.decode(errors="replace").partition(":")
                    fields[name.lower()] = value.strip(" \t")
                length = fields.get("content-length", "")
                if not line.startswith(b"WARC/") or not re.fullmatch(
                    "[0-9]{1,18}", length
                ):
                    yield location | {"fault": "unreadable header"}
                    break
                yield location | _read_record(
                    fields, read_in_chunks(stream, int(length))
                )
        except STREAM_ERRORS:
            yield location | {"fault": "cut off or damaged"}


def read_warc(warc_files: DataFrame, payloads: bool = True) -> DataFrame:
    """Parse plain or gzipped WARC files, given as `path` and `content`, into one row per record.

    `payload_bytes` and `payload_digest` (base32 SHA-1) are computed from the data read. A revisit
    has no payload, only the declared digest and its original's record ID in `refers_to`. `fault`
    marks a payload digest mismatch or the point at which a file became unreadable. A file with
    null or empty content yields no records. If `payloads` is false, `payload` is omitted.
    """
    schema_ddl = _RECORD_METADATA_SCHEMA + (", payload binary" if payloads else "")
    return _map_rows(
        warc_files.select("path", "content"), _parse_warc_records, schema_ddl
    )


def resolve_revisits(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Fill in `payload_bytes` for each revisit in `read_warc` output from its original record.

    Each of the original's `extra_cols` is added as `original_<name>`, replacing any column of that
    name. It is null for other records and when the original is missing. If several originals share
    an ID, the minimum values are used. All rows are preserved, and empty input gives empty output.
    `records` is scanned three times, so materialise it first.
    """
    referenced_ids = records.select(F.col("refers_to").alias("record_id")).distinct()
    originals = Lookup.of(
        records.join(referenced_ids, "record_id")
        .groupBy(F.col("record_id").alias("refers_to"))
        .agg(F.min(F.struct("payload_bytes", *extra_cols)).alias("original"))
    )
    record_struct = F.struct("*").alias("record")
    payload_bytes = F.coalesce("record.payload_bytes", "original.payload_bytes")
    resolved = F.col("record").withField("payload_bytes", payload_bytes)
    for name in extra_cols:
        resolved = resolved.withField(f"original_{name}", F.col("original")[name])
    joined = originals.attach(records.select("refers_to", record_struct), ["refers_to"])
    return joined.select(resolved.alias("record")).select("record.*")
