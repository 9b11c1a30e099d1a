"""The chat template: turn markers, marker escaping, and parsing of formatted conversations.

    <s>[SYS]system text[/SYS][INST]user text[/INST]assistant text</s>[ROLE]tool[/ROLE]text[/TURN]

A marker inside a message is escaped by inserting a backslash after its first character, even if
there are backslashes there already. All other text is left unchanged.
"""

from __future__ import annotations

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F

BOS_TOKEN = "<s>"
ASSISTANT = "assistant"

_ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("", "</s>"),
}
_MARKER_SUFFIX_PATTERN = r"/?(?:s>|(?:SYS|INST|ROLE|TURN)\])"
_OPENING_PATTERN = r"(?s)^(?:\[SYS\]|\[INST\]|\[ROLE\](.*?)\[/ROLE\]|)"
_CLOSING_PATTERN = r"\[/(?:SYS|INST|TURN)\]|</s>"


def escape(text: Column) -> Column:
    escaped = F.regexp_replace(
        text, rf"([<\[])(?=\\*+{_MARKER_SUFFIX_PATTERN})", r"$1\\"
    )
    return F.when(text.contains("s>") | text.contains("]"), escaped).otherwise(text)


def unescape(text: Column) -> Column:
    unescaped = F.regexp_replace(
        text, rf"([<\[])\\(?=\\*+{_MARKER_SUFFIX_PATTERN})", "$1"
    )
    return F.when(text.contains("\\"), unescaped).otherwise(text)


def _marker_for_role(role: Column, marker_index: int, default: Column) -> Column:
    cases = (
        F.when(role == name, F.lit(markers[marker_index]))
        for name, markers in _ROLE_MARKERS.items()
    )
    return F.coalesce(*cases, default)


def opening_marker(role: Column) -> Column:
    return _marker_for_role(
        role, 0, F.concat(F.lit("[ROLE]"), escape(role), F.lit("[/ROLE]"))
    )


def closing_marker(role: Column) -> Column:
    return _marker_for_role(role, 1, F.lit("[/TURN]"))


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the `role` and unescaped `text` of each turn."""

    def parse_turn(turn: Column) -> Column:
        marker, custom_role = (
            F.regexp_extract(turn, _OPENING_PATTERN, group) for group in (0, 1)
        )
        cases = (
            F.when(marker == opening, F.lit(role))
            for role, (opening, _) in _ROLE_MARKERS.items()
        )
        role = F.coalesce(*cases, unescape(custom_role))
        text = F.substr(turn, F.length(marker) + 1)
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    # The last element is the empty string after the final closing marker.
    parts = F.split(F.substr(formatted, F.lit(len(BOS_TOKEN) + 1)), _CLOSING_PATTERN)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), parse_turn)


def extract_masked_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""

    # Spark scans a string from the start to find an offset, while UTF-32 bytes allow random access.
    def extract_spans(utf32_bytes: Column) -> Column:
        def extract_span(span: Column) -> Column:
            span_bytes = F.substr(
                utf32_bytes, 4 * span["start"] + 1, 4 * span["length"]
            )
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), span_bytes), "UTF-32")

        return F.transform(loss_spans, extract_span)

    # Pass the bytes as a lambda argument so that the text is encoded once rather than per span.
    span_texts = F.transform(F.array(F.encode(formatted, "UTF-32")), extract_spans)[0]
    return F.array_join(F.transform(span_texts, unescape), "")
