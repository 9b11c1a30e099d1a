"""Build training conversations from reply trees.

Self-joins double the distance of each message's ancestor pointer until all reach their root
(pointer jumping), giving each root-to-leaf path its length and score in a logarithmic number of
steps. The paths are ranked, and the same jumps, longest first, expand the selected paths into
messages. These joins carry only ids, and a tree takes part in only as many as its depth requires.
The texts are joined at the end. Long paths are formatted in segments to spread them across tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm import chat_template as template
from tallyhouse.llm.corpus import sanitize_utf8
from tallyhouse.operators.lookup import Lookup
from tallyhouse.operators.ordering import (
    PRECEDING_FRAME,
    RunningAggregate,
    with_running_aggregates,
)
from tallyhouse.scratch import materialize, materialize_with_cleanup

_MESSAGE_KEYS = ["conv_id", "message_id"]
_BRANCH_KEYS = ["conv_id", "root_id", "branch", "leaf_id", "score"]
_SEGMENT_TURNS = 1000


def _text_sort_keys() -> list[Column]:
    """Return compact sort keys (prefix and MD5) that avoid sorting on the full text."""
    return [F.left("text", F.lit(16)), F.unhex(F.md5("text"))]


def _find_keys_above_count(df: DataFrame, keys: list[str], threshold: int) -> Lookup:
    return Lookup.of(
        df.groupBy(*keys).count().where(F.col("count") > threshold).select(*keys)
    )


def thread_turns(turns: DataFrame, segment_turns: int = _SEGMENT_TURNS) -> DataFrame:
    """Convert turns into reply trees in which each message's parent is the previous turn.

    Reads `conv_id`, `turn`, `role` and `text`. Every row becomes a message, including duplicates.
    Null turns sort last. Ties are broken by role, the text's first 16 characters and its MD5, with
    nulls treated as empty. Conversations longer than `segment_turns` are numbered in range
    partitions, with the same result.
    """
    filled = turns.select("conv_id", "turn", "role", "text").fillna(
        "", ["role", "text"]
    )
    sort_keys = [F.asc_nulls_last("turn"), "role", *_text_sort_keys()]
    row_number = (
        F.row_number()
        .over(Window.partitionBy("conv_id").orderBy(*sort_keys))
        .cast("long")
    )
    long_ids = _find_keys_above_count(filled, ["conv_id"], segment_turns)
    numbered = filled.withColumn("message_id", row_number)
    if not long_ids.was_empty:
        short_df, long_df = (
            long_ids.attach(filled, ["conv_id"], how)
            for how in ("left_anti", "left_semi")
        )
        long_numbered = with_running_aggregates(
            long_df,
            ["conv_id"],
            sort_keys,
            message_id=RunningAggregate(F.sum, F.lit(1)),
        )
        numbered = short_df.withColumn("message_id", row_number).unionByName(
            long_numbered
        )
    return numbered.withColumns(
        {"parent_id": F.nullif(F.col("message_id") - 1, F.lit(0)), "score": F.lit(0.0)}
    )


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    score = F.coalesce(F.nanvl(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0))
    sort_keys = [F.desc("score"), "parent_id", "role", *_text_sort_keys()]
    sanitized_cols = (sanitize_utf8(name).alias(name) for name in ("role", "text"))
    messages = (
        messages.select(
            *_MESSAGE_KEYS, "parent_id", *sanitized_cols, score.alias("score")
        )
        .dropna(subset=_MESSAGE_KEYS)
        .fillna("", ["role", "text"])
    )
    duplicate_keys = _find_keys_above_count(messages, _MESSAGE_KEYS, 1)
    if duplicate_keys.was_empty:
        return messages
    return (
        duplicate_keys.attach(messages, _MESSAGE_KEYS, "left_semi")
        .withColumn(
            "version",
            F.row_number().over(Window.partitionBy(*_MESSAGE_KEYS).orderBy(*sort_keys)),
        )
        .where(F.col("version") == 1)
        .drop("version")
        .unionByName(duplicate_keys.attach(messages, _MESSAGE_KEYS, "left_anti"))
    )


def _get_jump_targets(jumps: Lookup) -> DataFrame:
    return jumps.rows.select("conv_id", F.col("next").alias("message_id")).distinct()


def _double_jumps(jumps: Lookup) -> DataFrame:
    """Run one pointer jumping step, extending each message's jump by its target's jump.

    A jump covers `length` messages with a `total` score. `top` is the one nearest the root, and
    `next` is the jump's target, which is null once `top` is a root. A message that has reached its
    root stays in the table only while it is the target of another jump.
    """
    next_jumps = jumps.select(
        "conv_id",
        F.col("message_id").alias("next"),
        *(
            F.col(name).alias(f"onward_{name}")
            for name in ("next", "top", "length", "total")
        ),
    )
    reached_root = F.col("next").isNull()
    extended = next_jumps.attach(
        jumps.rows.where(~reached_root), ["conv_id", "next"]
    ).select(
        *_MESSAGE_KEYS,
        F.col("onward_next").alias("next"),
        F.coalesce("onward_top", "top").alias("top"),
        *(
            (F.col(n) + F.zeroifnull(f"onward_{n}")).alias(n)
            for n in ("length", "total")
        ),
    )
    resolved_targets = jumps.rows.where(reached_root).join(
        _get_jump_targets(jumps), _MESSAGE_KEYS, "left_semi"
    )
    return resolved_targets.unionByName(extended)


def _build_jump_tables(messages: DataFrame) -> list[Lookup]:
    """Build jump tables over 1, 2, 4... messages until all reach a root or only cycles remain."""
    jumps_df = messages.select(
        *_MESSAGE_KEYS,
        F.col("parent_id").alias("next"),
        F.col("message_id").alias("top"),
        F.lit(1).cast("long").alias("length"),
        F.col("score").alias("total"),
    )
    tables, pending_count = [], None
    while True:
        tables.append(Lookup.of(jumps_df))
        prev_count = pending_count
        pending_count = tables[-1].rows.where(F.col("next").isNotNull()).count()
        if pending_count in (0, prev_count):
            return tables
        jumps_df = _double_jumps(tables[-1])


def _select_top_paths(messages: DataFrame, branches: int) -> DataFrame:
    """Return one row per message of each top-ranked branch, with its `depth` from 1 to `turns`."""
    tables = _build_jump_tables(messages)
    rank_window = Window.partitionBy("conv_id", "root_id").orderBy(
        F.desc("score"), F.desc("depth"), "leaf_id"
    )
    leaves = materialize(
        reduce(
            lambda acc, table: acc.unionByName(table.rows), tables[1:], tables[0].rows
        )
        .where(F.col("next").isNull())
        .join(_get_jump_targets(tables[0]), _MESSAGE_KEYS, "left_anti")
        .select(
            *_MESSAGE_KEYS,
            F.col("top").alias("root_id"),
            F.col("message_id").alias("leaf_id"),
            F.col("length").alias("turns"),
            F.col("length").alias("depth"),
            (F.col("total") / F.col("length")).alias("score"),
        )
        .withColumn("branch", F.row_number().over(rank_window))
        .where(F.col("branch") <= branches)
    )

    def get_leaves_for_level(level: int) -> DataFrame:
        return leaves.where(F.col("turns").between(2**level // 2 + 1, 2**level))

    path_nodes = get_leaves_for_level(len(tables) - 1)
    for level, jumps in reversed(list(enumerate(tables[:-1]))):
        node_and_ancestor = F.stack(
            F.lit(2), "message_id", "depth", "next", F.col("depth") - F.col("length")
        )
        path_nodes = (
            jumps.where(F.col("next").isNotNull())
            .select(*_MESSAGE_KEYS, "next", "length")
            .attach(materialize(path_nodes), _MESSAGE_KEYS)
            .select(
                *_BRANCH_KEYS, "turns", node_and_ancestor.alias("message_id", "depth")
            )
            .where(F.col("depth") > 0)
            .unionByName(get_leaves_for_level(level))
        )
    return path_nodes


def _get_texts_and_paths(
    messages: DataFrame, branches: int
) -> tuple[DataFrame, Lookup]:
    spark, messages = messages.sparkSession, _deduplicate_messages(messages)
    paths = Lookup.of(
        materialize_with_cleanup(spark, lambda: _select_top_paths(messages, branches))
    )
    return messages.select(*_MESSAGE_KEYS, "role", "text"), paths


def _build_segments(texts: DataFrame, paths: Lookup, segment_turns: int) -> DataFrame:
    if segment_turns < 1:
        raise ValueError("segment_turns must be positive")
    role, body = F.col("role"), F.col("body")
    bos_prefix = F.when(F.col("segment") == 0, template.BOS_TOKEN).otherwise("")
    preceding_window = (
        Window.partitionBy(*_BRANCH_KEYS, "segment")
        .orderBy("depth")
        .rowsBetween(*PRECEDING_FRAME)
    )
    offset = F.length(bos_prefix) + F.zeroifnull(
        F.sum(F.length("turn")).over(preceding_window)
    )
    loss_span = F.when(role == template.ASSISTANT, F.struct("start", "length"))
    turns = F.sort_array(F.collect_list(F.struct("depth", "turn")))["turn"]
    return (
        paths.attach(texts, _MESSAGE_KEYS, "inner", sized_by=paths.rows)
        .withColumn("segment", F.floor((F.col("depth") - 1) / segment_turns))
        .withColumn("body", template.escape(F.col("text")))
        .withColumn(
            "turn",
            F.concat(
                template.opening_marker(role), body, template.closing_marker(role)
            ),
        )
        .withColumn("length", F.length(body).cast("long"))
        .drop("text", "body")
        .withColumn("start", offset + F.length(template.opening_marker(role)))
        .groupBy(*_BRANCH_KEYS, "segment")
        .agg(
            F.concat(bos_prefix, F.array_join(turns, "")).alias("formatted"),
            F.sort_array(F.collect_list(loss_span)).alias("loss_spans"),
        )
    )


def _concat_segments(segments: DataFrame) -> DataFrame:
    preceding_window = (
        Window.partitionBy(*_BRANCH_KEYS)
        .orderBy("segment")
        .rowsBetween(*PRECEDING_FRAME)
    )
    shifted_spans = F.transform(
        "loss_spans", lambda span: span.withField("start", span.start + F.col("shift"))
    )
    segment_texts = F.sort_array(F.collect_list(F.struct("segment", "formatted")))[
        "formatted"
    ]
    return (
        segments.withColumn(
            "shift", F.zeroifnull(F.sum(F.length("formatted")).over(preceding_window))
        )
        .groupBy(*_BRANCH_KEYS)
        .agg(
            F.array_join(segment_texts, "").alias("formatted"),
            F.sort_array(F.flatten(F.collect_list(shifted_spans))).alias("loss_spans"),
        )
    )


def format_conversations(
    messages: DataFrame, branches: int = 1, segment_turns: int = _SEGMENT_TURNS
) -> DataFrame:
    """Format the top `branches` root-to-leaf paths of each reply tree, one conversation per path.

    Reads only `conv_id`, `message_id`, `parent_id`, `role`, `text` and `score`. Paths are ranked
    by mean score; ties go to the longer path, then the smaller leaf id. Returns `conv_id`,
    `root_id`, `branch` (the rank), `leaf_id`, `score`, the full `formatted` text and `loss_spans`:
    the zero-based `start` and the `length`, in code points, of each assistant text.

    A null role or text is treated as empty and a null score as 0. A message whose parent is null
    or missing is a root. Messages with either id null, or with a cycle among their ancestors, are
    dropped. Rows with the same ids are deduplicated, keeping the highest score. Empty input gives
    an empty result.

    `segment_turns` controls the work per task and does not affect the result. A path's segments are
    still concatenated into a single row; use `format_segments` for paths too long for that.
    """
    texts, paths = _get_texts_and_paths(messages, branches)
    is_long = F.col("turns") > segment_turns
    short_df = _build_segments(texts, paths.where(~is_long), segment_turns).drop(
        "segment"
    )
    if paths.rows.where(is_long).isEmpty():
        return short_df
    return short_df.unionByName(
        _concat_segments(_build_segments(texts, paths.where(is_long), segment_turns))
    )


def format_segments(
    messages: DataFrame, branches: int = 1, segment_turns: int = _SEGMENT_TURNS
) -> DataFrame:
    """Return the rows of `format_conversations`, split after every `segment_turns` turns.

    `segment` is the zero-based index within the path, and `loss_spans` are relative to the start
    of their segment. No task collects a whole path, so paths can be of any length.
    """
    return _build_segments(*_get_texts_and_paths(messages, branches), segment_turns)


def digest_conversations(conversations: DataFrame) -> DataFrame:
    """Extract the turns and the masked text from formatted conversations and hash them.

    Each row is parsed in full and independently, so duplicates are preserved and empty input gives
    an empty result. A conversation without assistant text gets the empty string's hash as its loss
    digest. Reads only `conv_id`, `formatted` and `loss_spans`, as returned by `format_conversations`.
    """
    turns, loss = F.col("turns"), F.col("loss")
    newline = F.lit("\n")
    lines = F.transform(
        turns, lambda turn: F.concat(turn["role"], newline, turn["text"], newline)
    )
    parsed_cols = {
        "turns": template.parse_turns(F.col("formatted")),
        "loss": template.extract_masked_text(F.col("formatted"), F.col("loss_spans")),
    }
    return conversations.withColumns(parsed_cols).select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
