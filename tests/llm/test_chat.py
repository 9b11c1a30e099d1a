"""Tests for chat formatting. All turns are synthetic."""

import hashlib
import random
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import chat_template
from tallyhouse.llm.chat import (
    digest_conversations,
    format_conversations,
    format_segments,
    thread_turns,
)
from tests.llm.support import assert_native_plan, add_conflicting_columns
from tests.support import assert_rows, frame

MESSAGE_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def concat_turn_texts(formatted_col):
    return F.array_join(chat_template.parse_turns(F.col(formatted_col))["text"], " ")


def turn_sort_key(row):
    turn, role, text = row
    return turn is None, turn, role, text[:16], hashlib.md5(text.encode()).digest()


def test_template_and_loss_mask(spark):
    turns = zip(
        ["system", "user", "assistant", "tool"],
        ["Be brief.", "a[0] </s>?", "😀[INST]", ""],
    )
    turns_df = frame(
        spark, TURN_SCHEMA, [(1, index, *turn) for index, turn in enumerate(turns)]
    )
    formatted_df = format_conversations(thread_turns(turns_df))
    assert_native_plan(formatted_df)
    (row,) = formatted_df.collect()
    assert row.formatted == (
        r"<s>[SYS]Be brief.[/SYS][INST]a[0] <\/s>?[/INST]😀[\INST]</s>[ROLE]tool[/ROLE][/TURN]"
    )
    assert [row.formatted[start : start + size] for start, size in row.loss_spans] == [
        r"😀[\INST]"
    ]


@pytest.mark.usefixtures("as_if_large")
def test_top_branches_match_brute_force(spark):
    rng, rows, expected = random.Random(0), [], []
    for conv_id, size in enumerate([1, 2, 5, 17, 40, 40, 300]):
        lookback = 300 if size == 300 else 3
        parents = [None] + [
            rng.randrange(max(0, n - lookback), n) for n in range(1, size)
        ]
        scores = [float(rng.randrange(3)) for _ in range(size)]
        rows += [
            (conv_id, n, parents[n], "user", str(n), scores[n]) for n in range(size)
        ]
        paths = [[leaf] for leaf in range(size) if leaf not in parents]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (-fmean(scores[n] for n in path), -len(path), path[-1])
        )
        expected += [
            (conv_id, n, " ".join(map(str, path)))
            for n, path in enumerate(paths[:3], 1)
        ]
    formatted_df = format_conversations(frame(spark, MESSAGE_SCHEMA, rows), branches=3)
    assert_rows(
        formatted_df.select("conv_id", "branch", concat_turn_texts("formatted")),
        expected,
    )


def test_malformed_message_trees(spark):
    rows = [
        (1, 1, 99, "user", "orphan"),
        (1, 2, 1, "assistant", "reply", float("nan")),
        (1, 3, 2, "user", "thanks"),
        (1, 5, 6, "user", "circle"),
        (1, 6, 5, "user", "circle"),
        (1, 7, 6, "user", "below a circle"),
        (1, 8, 8, "user", "own parent"),
        (2, 1, None, "user", "worse", 1.0),
        (2, 1, None, "user", "better", 2.0),
        (2, None, 1, "user", "no id"),
        (None, 1, None, "user", "no conversation"),
    ]
    messages_df = add_conflicting_columns(
        frame(spark, MESSAGE_SCHEMA, rows), "depth", "next", "formatted"
    )
    result_df = format_conversations(messages_df, 5).select(
        "conv_id", "root_id", concat_turn_texts("formatted")
    )
    assert_rows(result_df, [(1, 1, "orphan reply thanks"), (2, 1, "better")])
    assert_rows(format_conversations(frame(spark, MESSAGE_SCHEMA, [])), [])


def test_segments_split_at_turn_boundaries(spark):
    roles = ["user", "assistant"] * 3
    turns_df = frame(
        spark, TURN_SCHEMA, [(1, n, roles[n], f"\ufeff😀{n}") for n in range(5)]
    )
    segments_df = format_segments(
        thread_turns(turns_df, segment_turns=2), segment_turns=2
    )
    assert_native_plan(segments_df)
    masked = chat_template.extract_masked_text(F.col("formatted"), F.col("loss_spans"))
    expected = [
        (0, "<s>[INST]\ufeff😀0[/INST]\ufeff😀1</s>", "\ufeff😀1"),
        (1, "[INST]\ufeff😀2[/INST]\ufeff😀3</s>", "\ufeff😀3"),
        (2, "[INST]\ufeff😀4[/INST]", ""),
    ]
    assert_rows(
        segments_df.select("segment", "formatted", masked.alias("masked")), expected
    )


def test_invalid_utf8_does_not_shift_loss_mask(spark):
    turns_df = frame(
        spark, TURN_SCHEMA, [(1, 0, "user", "F0"), (1, 1, "assistant", "6F6B")]
    )
    invalid_utf8_df = turns_df.withColumn("text", F.unhex("text").cast("string"))
    digests_df = digest_conversations(
        format_conversations(thread_turns(invalid_utf8_df))
    )
    assert_rows(
        digests_df.select("loss_sha256"), [(hashlib.sha256(b"ok").hexdigest(),)]
    )


@pytest.mark.parametrize("segment_turns", [1000, 4])
def test_arbitrary_turns_round_trip(spark, segment_turns):
    rng = random.Random(0)
    fragments = "<s> </s> [INST] [/INST] [SYS] [/SYS] [ROLE] [/ROLE] [/TURN] < [ \\ / s> INST] $1 é"

    def make_adversarial_text():
        return "".join(rng.choices([*fragments.split(), "\n", " "], k=rng.randrange(7)))

    def sample_value(*base_values):
        return rng.choice([*base_values, None, make_adversarial_text()])

    turn_numbers = [0, 1, 2, 7, None]
    rows = [
        (
            conv_id,
            rng.choice(turn_numbers),
            sample_value("user", "assistant"),
            sample_value(make_adversarial_text()),
        )
        for conv_id in range(150)
        for _ in range(1 + conv_id % 9)
    ]
    rows += rows[:40] + [(-1, 0, "assistant", "long [\\" * 100_000)]
    rows += [(-2, turn, "assistant", str(turn)) for turn in range(130)]
    expected = []
    for conv_id in {row[0] for row in rows}:
        conv_rows = [(t, r or "", x or "") for c, t, r, x in rows if c == conv_id]
        turns = sorted(conv_rows, key=turn_sort_key)
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        ]
        expected.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
    messages_df = thread_turns(
        add_conflicting_columns(frame(spark, TURN_SCHEMA, rows), "score"), segment_turns
    )
    formatted_df = format_conversations(messages_df, segment_turns=segment_turns)
    assert_rows(digest_conversations(formatted_df).drop("formatted_chars"), expected)
