"""Parse incoming CSV files so that every line is either loaded or rejected with a reason."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallyhouse.functions.delimited import (
    decode_line,
    clean_field,
    cast_field,
    split_fields,
)
from tallyhouse.operators.lookup import Lookup
from tallyhouse.operators.ordering import CUMULATIVE_FRAME
from tallyhouse.scratch import materialize
from tallyhouse.sources import headers
from tallyhouse.sources.inference import infer_types
from tallyhouse.sources.records import MultilineRecordAssembler
from tallyhouse.tables import STRING

BAD_HEADER = "bad_header"

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}
_BLOCK_KEY = ["file_path", "block_start"]

# A file too large for one task to write is split into parts under Spark partition directories.
_PART_FOLDER_PATTERN = (
    r"/file_name=(?:__HIVE_DEFAULT_PARTITION__|([^/]*))/first_line=([0-9]+)/[^/]*\z"
)


@dataclass(frozen=True)
class RecordLayout:
    """Options for header matching and multiline records.

    With `by_header`, each file's header must contain every column exactly once and determines the
    field order. Extra columns are allowed only with `further_columns`, and are ignored. Without
    `by_header`, the header is skipped and fields are matched by position. If no columns are
    declared, the union of all header columns is used, and with `by_header` a file may omit some.

    With `multiline`, quoted string fields may contain line breaks. If a record has a misplaced or
    unclosed quote, extra fields or a line break in a date or number, only its first line is
    rejected and parsing resumes on the next. Any other invalid record is rejected in full.
    """

    by_header: bool = False
    further_columns: bool = False
    multiline: bool = False


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return each line as raw bytes without its line ending, with its file path and block offset."""
    raw_bytes = F.col("value").cast("binary")
    without_cr = F.substring(raw_bytes, 1, F.length(raw_bytes) - 1)
    return text_df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.when(F.col("value").endswith("\r"), without_cr)
        .otherwise(raw_bytes)
        .alias("line"),
        F.col("value").endswith("\r").alias("_had_return"),
    )


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a file or of all files in a directory, splitting large files across tasks."""
    return _with_file_metadata(spark.read.text(path, **_TEXT_OPTIONS))


def stream_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream the lines of files arriving in `input_dir`, in the same format as `scan_lines`."""
    return _with_file_metadata(spark.readStream.text(input_dir, **_TEXT_OPTIONS))


def number_lines(scanned_lines: DataFrame) -> DataFrame:
    """Assign `file_name` and `line_no`. The input must not have been shuffled or filtered."""
    return _assign_line_numbers(
        *_materialize_with_block_offsets(_with_row_ids(scanned_lines)), "line"
    )


def _with_row_ids(scanned_lines: DataFrame) -> DataFrame:
    return scanned_lines.withColumn("_id", F.monotonically_increasing_id())


def _source_file_path() -> Column:
    """Return the path of a line's source file, or of the directory containing the file's parts."""
    return F.regexp_replace("file_path", r"/first_line=[0-9]+/[^/]*\z", "")


def _part_first_line() -> Column:
    return F.regexp_extract("file_path", _PART_FOLDER_PATTERN, 2).try_cast("bigint")


def _materialize_with_block_offsets(
    scanned_lines: DataFrame,
) -> tuple[DataFrame, Lookup]:
    """Return the materialized lines and a lookup of each block's first row ID and line number.

    IDs are consecutive within a block, so mapping them to line numbers only shuffles block sizes.
    """
    lines = materialize(scanned_lines)
    file_window = (
        Window.partitionBy("file_path")
        .orderBy("block_start")
        .rowsBetween(*CUMULATIVE_FRAME)
    )
    part_start = _part_first_line()
    line_offset = F.sum("_lines").over(file_window) - F.col("_lines")
    # The path is percent-encoded, so a file name in a partition directory is double-encoded.
    encoded_name = F.when(
        part_start.isNotNull(),
        _percent_decode(F.regexp_extract("file_path", _PART_FOLDER_PATTERN, 1)),
    ).otherwise(F.substring_index("file_path", "/", -1))
    blocks = (
        lines.groupBy(*_BLOCK_KEY)
        .agg(F.count("*").alias("_lines"), F.min("_id").alias("_first_id"))
        .select(
            *_BLOCK_KEY,
            "_first_id",
            _percent_decode(encoded_name).alias("file_name"),
            (F.coalesce(part_start, F.lit(1)) + line_offset).alias("_first_line_no"),
        )
    )
    return lines, Lookup.of(blocks)


def _assign_line_numbers(lines: DataFrame, blocks: Lookup, *columns: str) -> DataFrame:
    line_no = F.col("_first_line_no") + F.col("_id") - F.col("_first_id")
    joined_df = blocks.attach(lines, _BLOCK_KEY, "inner")
    return joined_df.select("file_name", line_no.alias("line_no"), *columns)


def _percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _parse_header_names(lines: DataFrame, separator: str, encoding: str) -> DataFrame:
    """Parse the header of each `_file` into `names`, which is null if the header is malformed."""
    # The header is at the start of the file, or of its first part if it was split.
    is_first_block = (F.col("block_start") == 0) & (
        F.coalesce(_part_first_line(), F.lit(1)) == 1
    )
    header_names = split_fields(decode_line(F.col("line"), encoding), separator)
    return (
        lines.where(is_first_block)
        .withColumn(
            "_rank", F.row_number().over(Window.partitionBy("_file").orderBy("_id"))
        )
        .where(F.col("_rank") == 1)
        .select("_file", header_names.alias("names"))
    )


def _resolve_columns(
    lines: DataFrame,
    declared_schema: StructType,
    separator: str,
    encoding: str,
    layout: RecordLayout,
) -> tuple[DataFrame, StructType]:
    """Return the lines with the header metadata needed for parsing, and the target schema.

    If `declared_schema` is empty, the columns come from the headers and are all strings.
    """
    if declared_schema.fields and not layout.by_header:
        return _with_multiline_flags(lines, declared_schema), declared_schema
    headers_df = _parse_header_names(lines, separator, encoding)
    header_names = F.col("names")
    if declared_schema.fields:
        schema, columns = declared_schema, declared_schema.fieldNames()
        is_valid = headers.header_matches_columns(
            header_names, columns, layout.further_columns
        )
    else:
        headers_df = materialize(headers_df)
        is_valid = headers.is_valid_header(header_names)
        columns = headers.collect_header_columns(headers_df, layout.by_header)
        unique_names = headers.deduplicate_column_names(lines.sparkSession, columns)
        schema = StructType([StructField(name, STRING) for name in unique_names])
    if layout.by_header:
        field_positions = headers.get_field_positions(header_names, columns).alias(
            "_header"
        )
        non_string_cols = [
            column.name for column in schema if column.dataType != STRING
        ]
        multiline_flags = F.transform(
            header_names, lambda name: ~name.isin(non_string_cols)
        ).alias("_breakable")
        header_lookup = Lookup.of(
            headers_df.where(is_valid).select("_file", field_positions, multiline_flags)
        )
        return header_lookup.attach(lines, ["_file"]), schema
    return _with_multiline_flags(lines, schema), schema


def _with_multiline_flags(lines: DataFrame, schema: StructType) -> DataFrame:
    return lines.withColumn(
        "_breakable", F.lit([column.dataType == STRING for column in schema])
    )


def _with_inferred_types(parsed_lines: DataFrame) -> DataFrame:
    """Cast the string fields of each `record` to the types inferred from the valid records."""
    schema = infer_types(parsed_lines.where(F.isnull("reason")).select("record.*"))

    def cast_column(column: StructField) -> Column:
        text = clean_field(F.col("record")[column.name], column.dataType)
        return cast_field(text, column.dataType).alias(column.name)

    return parsed_lines.withColumn("record", F.struct(*map(cast_column, schema)))


def parse_lines(
    lines: DataFrame, schema: StructType, separator: str, encoding: str
) -> DataFrame:
    """Parse each `line` into a typed `record`, with the `reason` and `column_name` of any error.

    Fields are matched to the schema by position, or by the `_header` column if present. Missing
    trailing fields are null.
    """
    fields = F.col("_fields")
    by_header = "_header" in lines.columns
    max_fields = F.col("_header.width") if by_header else F.lit(len(schema))
    text_exprs, value_exprs = {}, {}
    for index, column in enumerate(schema):
        position = F.get("_header.places", index) if by_header else index
        text_exprs[f"_text_{index}"] = clean_field(
            F.get(fields, position), column.dataType
        )
        value_exprs[f"_value_{index}"] = cast_field(
            F.col(f"_text_{index}"), column.dataType
        )
    columns = list(zip(schema.fieldNames(), text_exprs, value_exprs, strict=True))

    first_invalid_column = F.coalesce(
        *(
            F.when(F.isnotnull(text) & F.isnull(value), name)
            for name, text, value in columns
        )
    )
    line_error = (
        F.when(max_fields.isNull(), BAD_HEADER)
        .when(F.isnull("_decoded"), "bad_encoding")
        .when(fields.isNull(), "bad_quote")
        .when(F.size(fields) > max_fields, "surplus_fields")
    )
    return (
        lines.withColumn(
            "_decoded", decode_line(F.col("line").cast("binary"), encoding)
        )
        .withColumn("_fields", split_fields(F.col("_decoded"), separator))
        .withColumns(text_exprs)
        .withColumns(value_exprs)
        .withColumns({"_line_fault": line_error, "_column": first_invalid_column})
        .select(
            *lines.columns,
            F.struct(*(F.col(value).alias(name) for name, _, value in columns)).alias(
                "record"
            ),
            F.coalesce(
                "_line_fault", F.when(F.isnotnull("_column"), "bad_value")
            ).alias("reason"),
            F.when(F.isnull("_line_fault"), F.col("_column")).alias("column_name"),
        )
    )


@dataclass(frozen=True)
class ParsedExtract:
    """The parsed and materialized data lines of an extract, excluding headers and empty lines."""

    lines: DataFrame
    blocks: Lookup
    bad_headers: DataFrame

    @classmethod
    def of(
        cls,
        scanned_lines: DataFrame,
        schema: StructType,
        separator: str,
        encoding: str,
        layout: RecordLayout = RecordLayout(),
    ) -> ParsedExtract:
        """Parse scanned lines, inferring column names and types if `schema` is empty."""
        lines = _with_row_ids(scanned_lines).withColumn("_file", _source_file_path())
        assembler = MultilineRecordAssembler(separator, encoding)
        if layout.multiline:
            lines, blocks = _materialize_with_block_offsets(lines)
            lines = assembler.join_headers(
                _assign_line_numbers(lines, blocks, *lines.columns).drop("file_name")
            )
        lines, resolved_schema = _resolve_columns(
            lines, schema, separator, encoding, layout
        )
        if layout.multiline:
            lines = assembler.join_records(lines)
        parsed_lines = (
            parse_lines(lines, resolved_schema, separator, encoding)
            .withColumn("_filled", F.length("line") > 0)
            .withColumn("line", F.when(F.isnotnull("reason"), F.col("line")))
            .drop("_file", "line_no", "_header", "_breakable", "_had_return")
        )
        lines, blocks = (
            (materialize(parsed_lines), blocks)
            if layout.multiline
            else _materialize_with_block_offsets(parsed_lines)
        )

        # One ID per file stays small enough to broadcast even when the block lookup is too large.
        first_blocks = blocks.where(F.col("_first_line_no") == 1)
        header_ids = first_blocks.select(F.col("_first_id").alias("_id")).remeasured()
        bad_header_lines = lines.where(
            F.lit(layout.by_header) & (F.col("reason") == BAD_HEADER)
        )
        data_lines = header_ids.attach(lines.where("_filled"), ["_id"], "left_anti")
        bad_headers = header_ids.attach(bad_header_lines, ["_id"], "left_semi")
        return cls(
            data_lines if schema.fields else _with_inferred_types(data_lines),
            blocks,
            bad_headers,
        )

    @property
    def records(self) -> DataFrame:
        """The valid records, with one column per field."""
        return self.lines.where(F.isnull("reason")).select("record.*")

    @property
    def numbered_records(self) -> DataFrame:
        """The `records` with their `file_name` and `line_no`."""
        return _assign_line_numbers(
            self.lines.where(F.isnull("reason")), self.blocks, "record.*"
        )

    @property
    def rejected(self) -> DataFrame:
        """The rejected lines as raw bytes, with file name, line number and rejection reason.

        If a whole file is rejected, its header is included.
        """
        rejected_lines = self.lines.where(F.isnotnull("reason")).unionByName(
            self.bad_headers
        )
        return _assign_line_numbers(
            rejected_lines, self.blocks, "reason", "column_name", "line"
        )

    @property
    def file_counts(self) -> DataFrame:
        """Total, loaded and rejected data line counts per file, including files without data."""
        counts = {
            "data_lines": F.count("*"),
            "loaded_rows": F.count_if(F.isnull("reason")),
            "rejected_lines": F.count("reason"),
        }
        block_counts = self.lines.groupBy(*_BLOCK_KEY).agg(
            *(counts[name].alias(name) for name in counts)
        )
        return (
            self.blocks.rows.join(block_counts, _BLOCK_KEY, "left")
            .groupBy("file_name")
            .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in counts))
        )
