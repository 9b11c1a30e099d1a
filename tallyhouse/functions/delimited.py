"""Strict parsing of delimited lines.

Spark's CSV reader silently repairs stray quotes and replaces undecodable bytes, and does not
report why it rejected a line. A ledger has to account for every line, so these expressions return
null for anything they cannot parse exactly.
"""

from __future__ import annotations

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    TimestampType,
)

from tallyhouse.functions.dates import parse_date, parse_timestamp

# Tokens that represent a missing value in extracts.
MISSING_TOKENS = ("", "NA", "NULL", "NaN")

INTEGER_PATTERN = r"^-?[0-9]+\z"
DECIMAL_PATTERN = r"^-?[0-9]+\.[0-9]+\z"
_NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'


def _escape_regex_char(character: str) -> str:
    return f"\\x{{{ord(character):x}}}"


def _get_code_page_overrides(encoding: str) -> dict[str, str | None]:
    """Return a single-byte encoding's differences from Latin-1; None marks an undefined byte."""
    overrides = {}
    for byte in range(256):
        try:
            character = codecs.getincrementaldecoder(encoding)().decode(bytes([byte]))
        except UnicodeDecodeError:
            character = None
        if character == "" or (byte < 128 and character != chr(byte)):
            raise ValueError(
                f"{encoding} is neither UTF-8 nor a single-byte extension of ASCII"
            )
        if character != chr(byte):
            overrides[chr(byte)] = character
    return overrides


def decode_line(line: Column, encoding: str) -> Column:
    """Decode a binary line, returning null if its bytes are invalid in `encoding`."""
    if codecs.lookup(encoding).name == "utf-8":
        return F.try_validate_utf8(line.cast("string"))
    overrides = _get_code_page_overrides(encoding)
    char_map = {latin: character for latin, character in overrides.items() if character}
    undefined = "".join(
        _escape_regex_char(latin) for latin in overrides if latin not in char_map
    )
    latin1_text = F.decode(line, "ISO-8859-1")
    text = F.translate(latin1_text, "".join(char_map), "".join(char_map.values()))
    return F.when(~latin1_text.rlike(f"[{undefined}]"), text) if undefined else text


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def _build_field_pattern(separator: str) -> str:
    if len(separator) != 1 or separator.isalnum() or separator in '"\r\n':
        raise ValueError(f"{separator!r} cannot separate fields")
    return f'(?:{_QUOTED_FIELD_PATTERN}|[^"{_escape_regex_char(separator)}]*+)'


def _has_valid_quoting(line: Column, separator: str) -> Column:
    field_pattern = _build_field_pattern(separator)
    return line.rlike(
        rf"^{field_pattern}(?:{_escape_regex_char(separator)}{field_pattern})*+\z"
    )


def split_raw_fields(line: Column, separator: str) -> Column:
    """Split a line into fields, preserving quotes; null if a quote is unclosed or misplaced."""
    field_pattern = F.lit(
        f"({_build_field_pattern(separator)}){_escape_regex_char(separator)}"
    )
    terminated = F.concat(line, F.lit(separator))
    return F.when(
        _has_valid_quoting(line, separator),
        F.regexp_extract_all(terminated, field_pattern),
    )


def count_fields(line: Column, separator: str) -> Column:
    """Count the fields returned by `split_raw_fields`; null if the quoting is invalid."""
    return F.array_size(split_raw_fields(line, separator))


def split_fields(line: Column, separator: str) -> Column:
    """Split a line into unquoted fields; null if a quote is unclosed or misplaced."""
    simple_split = F.when(~line.contains('"'), F.split(line, f"\\{separator}"))
    return simple_split.otherwise(
        F.transform(split_raw_fields(line, separator), _unquote)
    )


def null_if_missing(text: Column) -> Column:
    return F.when(~text.isin(*MISSING_TOKENS), text)


def clean_field(field: Column, data_type: DataType) -> Column:
    """Trim the field unless its type is string, then convert missing-value tokens to null."""
    return null_if_missing(
        field if isinstance(data_type, StringType) else F.trim(field)
    )


def cast_field(text: Column, data_type: DataType) -> Column:
    """Cast the output of `clean_field` to `data_type`; null if malformed or out of range."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, DateType):
        return parse_date(text)
    if isinstance(data_type, TimestampType):
        return parse_timestamp(text)
    if isinstance(data_type, NumericType):
        pattern = (
            INTEGER_PATTERN if isinstance(data_type, IntegralType) else _NUMBER_PATTERN
        )
        return F.when(text.rlike(pattern), text.try_cast(data_type.simpleString()))
    raise ValueError(
        f"an extract cannot hold a column of type {data_type.simpleString()}"
    )
