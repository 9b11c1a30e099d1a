"""Detect multiline CSV records in files that are split across tasks.

Parsing is modelled as a state machine. Between lines, the parser is either outside a record or
inside the quoted field at a given index. A record with a misplaced quote, more fields than its
header or no closing quote is abandoned: its first line stays unmerged, and parsing resumes on the
next line.

No backtracking is needed. A line that opens a record has an odd number of quotes, so it would have
ended any record still open. The lines inside an abandoned record therefore stay unmerged too.

A task cannot know the entry state of a block of lines, so it computes the exit state for every
possible entry state. These transition tables are composed in file order, and each block is then
parsed from its actual entry state. Only a few numbers per line containing a quote are shuffled,
plus the lines being merged.

Input rows have `_file`, `line_no`, binary `line` and `_had_return`. Other columns pass through.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.delimited import count_fields, decode_line
from tallyhouse.operators.lookup import Lookup, rows_per_task
from tallyhouse.operators.ordering import (
    PRECEDING_FRAME,
    RunningAggregate,
    with_running_aggregates,
)
from tallyhouse.scratch import materialize, materialize_with_metrics

_OUTSIDE_QUOTES = -1
_LINES_PER_BLOCK = 512
_BLOCK_KEY = ["_file", "block"]


def _build_state(field_index: Column | int, opened_at: Column | int | None) -> Column:
    """Build a parser state. `opened_at` is null if the record began before the current block."""
    return F.struct(
        F.lit(field_index).alias("field"),
        F.lit(opened_at).cast("bigint").alias("opened_at"),
    )


def _completes_record(state: Column, marker: Column) -> Column:
    within_field_limit = state["field"] + marker["passes"] < F.size("breakable")
    return (state["field"] != _OUTSIDE_QUOTES) & marker["is_odd"] & within_field_limit


def _next_state(state: Column, marker: Column) -> Column:
    end_field_index = state["field"] + marker["passes"]
    continues_record = (
        (state["field"] != _OUTSIDE_QUOTES)
        & ~marker["is_odd"]
        & F.get("breakable", end_field_index)
    )
    return (
        F.when(continues_record, _build_state(end_field_index, state["opened_at"]))
        .when(_completes_record(state, marker), _build_state(_OUTSIDE_QUOTES, 0))
        .when(
            F.get("breakable", marker["opens"]),
            _build_state(marker["opens"], marker["line_no"]),
        )
        .otherwise(_build_state(_OUTSIDE_QUOTES, 0))
    )


def _compute_exit_states() -> Column:
    """Compute a block's exit state for each entry state: outside quotes, then inside each field."""
    # A line that cannot continue a record resets the state, so earlier lines can be skipped.
    reset_indices = F.transform(
        "marks", lambda marker, index: F.when(marker["passes"].isNull(), index)
    )
    relevant_markers = F.slice(
        "marks", F.zeroifnull(F.array_max(reset_indices)) + 1, F.size("marks")
    )
    field_indices = F.sequence(F.lit(_OUTSIDE_QUOTES), F.size("breakable") - 1)
    return F.aggregate(
        relevant_markers,
        F.transform(field_indices, lambda field_index: _build_state(field_index, None)),
        lambda states, marker: F.transform(
            states, lambda state: _next_state(state, marker)
        ),
    )


def _compose_transitions(earlier_col: str, later_col: str) -> Column:
    def apply_transition(state: Column) -> Column:
        exit_state = F.get(later_col, state["field"] - _OUTSIDE_QUOTES)
        return _build_state(
            exit_state["field"], F.coalesce(exit_state["opened_at"], state["opened_at"])
        )

    return F.transform(earlier_col, apply_transition)


def _resolve_entry_states(blocks_df: DataFrame) -> DataFrame:
    """Return each block's entry state as `entry`.

    `entries` maps each entry state of the earlier block `since` to this block's entry state. These
    usually agree immediately. Where they differ, each iteration doubles the range of blocks they
    cover (pointer jumping).
    """
    previous_block = RunningAggregate(
        F.max, F.struct("block", "exits"), PRECEDING_FRAME
    )
    transitions_df = with_running_aggregates(
        blocks_df.select(*_BLOCK_KEY, "exits"),
        ["_file"],
        ["block"],
        before=previous_block,
    ).select(
        *_BLOCK_KEY,
        F.col("before.block").alias("since"),
        F.coalesce("before.exits", F.array(_build_state(_OUTSIDE_QUOTES, 0))).alias(
            "entries"
        ),
    )
    is_ambiguous = F.exists("entries", lambda state: state != F.col("entries")[0])
    while True:
        transitions_df, metrics = materialize_with_metrics(
            transitions_df, in_doubt=F.count_if(is_ambiguous)
        )
        if not metrics["in_doubt"]:
            return transitions_df.select(
                *_BLOCK_KEY, F.col("entries")[0].alias("entry")
            )
        earlier_df = transitions_df.toDF(
            "_file", "since", "earlier_since", "earlier_entries"
        )
        composed_df = (
            transitions_df.where(is_ambiguous)
            .join(earlier_df, ["_file", "since"])
            .select(
                *_BLOCK_KEY,
                "earlier_since",
                _compose_transitions("earlier_entries", "entries"),
            )
        )
        transitions_df = transitions_df.where(~is_ambiguous).union(composed_df)


def _find_record_spans() -> Column:
    """Return the first and last line number of each multiline record that ends in a block."""

    def accumulate_spans(acc: Column, marker: Column) -> Column:
        state, spans = acc["state"], acc["spans"]
        span = F.struct(
            state["opened_at"].alias("opened_at"), marker["line_no"].alias("closed_at")
        )
        spans = F.when(
            _completes_record(state, marker), F.concat(spans, F.array(span))
        ).otherwise(spans)
        return F.struct(_next_state(state, marker).alias("state"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<opened_at: bigint, closed_at: bigint>>")
    initial_acc = F.struct(F.col("entry").alias("state"), empty_spans.alias("spans"))
    return F.aggregate("marks", initial_acc, accumulate_spans)["spans"]


def _merge_multiline_records(lines_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Merge the lines of each span into its first line, preserving the original line endings."""
    join_keys = ["_file", "line_no"]
    exploded_line_no = F.explode(F.sequence("opened_at", "closed_at")).alias("line_no")
    span_lookup = Lookup.of(spans_df.select("_file", "opened_at", exploded_line_no))
    if span_lookup.was_empty:
        return lines_df

    def append_line_ending(part: Column, index: Column) -> Column:
        line_ending = F.when(index == F.size("parts") - 1, "").when(
            part["_had_return"], "\r\n"
        )
        return F.concat(part["line"].cast("string"), line_ending.otherwise("\n"))

    is_first_line = F.col("line_no") == F.col("opened_at")
    records_df = (
        span_lookup.attach(lines_df, join_keys, "inner")
        .groupBy("_file", "opened_at")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("line_no", "line", "_had_return"))
            ).alias("parts"),
            F.first(
                F.when(is_first_line, F.struct(*lines_df.columns)), ignorenulls=True
            ).alias("first"),
        )
        .select("first.*", "parts")
        .withColumn(
            "line",
            F.array_join(F.transform("parts", append_line_ending), "").cast("binary"),
        )
    )
    return span_lookup.attach(lines_df, join_keys, "left_anti").union(
        records_df.select(*lines_df.columns)
    )


@dataclass(frozen=True)
class MultilineRecordAssembler:
    separator: str
    encoding: str

    def join_headers(self, lines_df: DataFrame) -> DataFrame:
        """Merge each header into a single row, even if a column name contains a line break."""
        markers_df = self._marks(lines_df)
        marker = F.col("mark")
        header_starts_df = markers_df.where(
            (F.col("line_no") == 1) & marker["opens"].isNotNull()
        )
        file_lookup = Lookup.of(header_starts_df.select("_file"))
        if file_lookup.was_empty:
            return lines_df
        candidate_ends_df = markers_df.where(
            (F.col("line_no") > 1) & (marker["is_odd"] | marker["passes"].isNull())
        )
        spans_df = (
            file_lookup.attach(candidate_ends_df, ["_file"], "left_semi")
            .groupBy("_file")
            .agg(F.min(marker).alias("mark"))
            .where(marker["passes"].isNotNull())
            .selectExpr("_file", "1L AS opened_at", "mark.line_no AS closed_at")
        )
        return _merge_multiline_records(lines_df, spans_df)

    def join_records(self, lines_df: DataFrame) -> DataFrame:
        """Merge each multiline record after the header into a single row.

        `_breakable` has one flag per field allowed in the file, indicating whether that field may
        contain a line break. If it is null, the file's lines are left unchanged.
        """
        lines_per_block = min(_LINES_PER_BLOCK, rows_per_task(lines_df.sparkSession))
        blocks_df = materialize(
            self._marks(
                lines_df.where((F.col("line_no") > 1) & F.isnotnull("_breakable"))
            )
            .groupBy("_file", F.expr(f"line_no div {lines_per_block}").alias("block"))
            .agg(
                F.sort_array(F.collect_list("mark")).alias("marks"),
                F.first("_breakable").alias("breakable"),
            )
            .withColumn("exits", _compute_exit_states())
        )
        candidate_blocks_df = blocks_df.where(F.array_contains("marks.is_odd", True))
        resolved_blocks_df = candidate_blocks_df.join(
            _resolve_entry_states(blocks_df), _BLOCK_KEY
        )
        return _merge_multiline_records(
            lines_df, resolved_blocks_df.select("_file", F.inline(_find_record_spans()))
        )

    def _marks(self, lines_df: DataFrame) -> DataFrame:
        """Return the lines containing a quote, with the state machine's input in `mark`.

        `passes` is the number of separators crossed if the line starts inside a quoted field, or
        null if a quote is misplaced. `opens` is the index of the field left open if the line starts
        outside quotes, or null if there is none.
        """
        text = F.col("_text")
        has_odd_quotes = F.col("_is_odd")
        quote = F.lit('"')
        get_field_count = partial(count_fields, separator=self.separator)
        quoted_text = F.concat(quote, text, F.when(has_odd_quotes, "").otherwise(quote))
        marker = F.struct(
            "line_no",
            has_odd_quotes.alias("is_odd"),
            (get_field_count(quoted_text) - 1).alias("passes"),
            F.when(has_odd_quotes, get_field_count(F.concat(text, quote)) - 1).alias(
                "opens"
            ),
        )
        fallback_text = F.decode("line", "ISO-8859-1")
        return (
            lines_df.where(F.col("line").cast("string").contains(quote))
            .withColumn(
                "_text",
                F.coalesce(decode_line(F.col("line"), self.encoding), fallback_text),
            )
            .withColumn(
                "_is_odd", (F.length(text) - F.length(F.replace(text, quote))) % 2 == 1
            )
            .withColumn("mark", marker)
        )
