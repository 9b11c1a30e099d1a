"""Tests for source mixing with weighted fair queueing."""

import math
import random
from collections import Counter
from itertools import accumulate

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.mixing import (
    MAX_GAP_CANDIDATES,
    MixConfig,
    mix_sources,
    weights_by_source,
    plan_mix,
    cyclic_weights,
)
from tests.llm.support import read_snapshot_rows, add_conflicting_columns
from tests.support import assert_rows, frame, collect_rows
from tests.test_lost_executors import simulate_shuffle_output_loss

SOURCE_DOCUMENT_SCHEMA = "doc_id bigint, source string, text string"


def reference_targets(sizes):
    """Compute the standard mix's targets, redistributing the excess until none exceeds its cap."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 3 * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped[source] = 3 * sizes[source]
            del weights[source]


def assert_near_targets(mix_rows, sizes):
    """Assert that each source's sampled word count is within tolerance of its target.

    `mix_rows` has one row per document, with `source`, `size`, `source_size`, `target` and `taken`.
    """
    sampled_words = Counter()
    targets = reference_targets(sizes)
    for row in mix_rows:
        assert row.target == pytest.approx(targets[row.source])
        assert row.source_size == sizes[row.source]
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)
        sampled_words[row.source] += row.taken
    for source, target in targets.items():
        max_doc_size = max(row.size for row in mix_rows if row.source == source)
        assert abs(sampled_words[source] - target) <= min(
            max_doc_size + 0.05 * target, 0.1 * target
        )
    assert (
        0 <= sizes.total() - sampled_words.total() < max(row.size for row in mix_rows)
    )


@pytest.mark.usefixtures("as_if_large")
def test_mix_caps_small_sources_and_is_deterministic(spark):
    counts = {"Z": 2, "a": 600, "b": 90, "c": 60, "é": 0, None: 50}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [(n, source, "word " * (1 + n % 5)) for n, source in enumerate(sources)]
    rows.append((-1, "é", ""))
    first_df, second_df = (
        plan_mix(
            frame(spark, SOURCE_DOCUMENT_SCHEMA, input_rows).repartition(
                num_partitions
            ),
            queries.STANDARD_MIX,
        )
        for input_rows, num_partitions in ((rows, 1), (rows[::-1], 7))
    )
    assert sorted(first_df.collect()) == sorted(second_df.collect())
    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += len(text.split())
    assert_near_targets(
        first_df.selectExpr("*", "size * size(offsets) AS taken").collect(), sizes
    )


@pytest.mark.usefixtures("as_if_large")
def test_mix_is_unchanged_after_shuffle_output_loss(spark):
    corpus_df = frame(
        spark,
        SOURCE_DOCUMENT_SCHEMA,
        [(n, "aab"[n % 3], "word " * (n % 7)) for n in range(40)],
    )
    expected = collect_rows(plan_mix(corpus_df, queries.STANDARD_MIX))
    with simulate_shuffle_output_loss(spark):
        recomputed_df = plan_mix(corpus_df, queries.STANDARD_MIX)
    assert sorted(collect_rows(recomputed_df)) == sorted(expected)


def reference_offsets(rows):
    """Compute each document's offsets in the standard mix from (id, source, size, hash) rows."""
    sizes, copies = Counter(), []
    for _, source, size, _ in rows:
        sizes[source] += size
    for source, target in reference_targets(sizes).items():
        pending = sorted(
            (doc_hash, n, size)
            for n, doc_source, size, doc_hash in rows
            if doc_source == source and size
        )
        remaining_budget = math.floor(target) % sizes[source]
        selected = []
        while pending[0][2] <= remaining_budget:
            remaining_budget -= pending[0][2]
            selected.append(pending.pop(0))
        for candidate in pending[1 : 1 + MAX_GAP_CANDIDATES]:
            if candidate[2] <= remaining_budget:
                remaining_budget -= candidate[2]
                selected.append(pending.pop(pending.index(candidate)))
        queue = (selected + pending) * 3
        cumulative_words = accumulate(size for _, _, size in queue)
        copies += [
            (words / target, n, size)
            for words, (_, n, size) in zip(cumulative_words, queue)
        ]
    offsets, start = {row[0]: [] for row in rows}, 0
    for _, doc_id, size in sorted(copies):
        if start + size > sizes.total():
            break
        offsets[doc_id].append(start)
        start += size
    return offsets


def test_offsets_match_reference_queue(spark):
    rng = random.Random(0)
    sources = rng.choices(["a", "b", "c", "d", None], [30, 5, 3, 1, 2], k=900)
    sizes = rng.choices([0, 1, 7, 40, 55, 3000], [1, 1, 5, 5, 5, 1], k=900)
    rows = [
        (n, source, "word " * size)
        for n, (source, size) in enumerate(zip(sources, sizes))
    ]
    plan_df = plan_mix(frame(spark, SOURCE_DOCUMENT_SCHEMA, rows), queries.STANDARD_MIX)
    doc_hashes = dict(collect_rows(plan_df.selectExpr("doc_id", "xxhash64(doc_id, 0)")))
    hashed_rows = [(n, sources[n], sizes[n], doc_hashes[n]) for n in range(900)]
    assert dict(collect_rows(plan_df.select("doc_id", "offsets"))) == reference_offsets(
        hashed_rows
    )


def test_each_stream_window_has_target_source_proportions(spark):
    rows = [(doc_id, "abc"[doc_id % 3], "two words") for doc_id in range(300)]
    config = MixConfig(weights_by_source({"a": 3, "b": 1}), budget_share=0.8)
    stream = (
        mix_sources(frame(spark, SOURCE_DOCUMENT_SCHEMA, rows), config)
        .orderBy("mix_offset")
        .collect()
    )
    assert [row.mix_offset for row in stream] == list(range(0, 480, 2))
    for start in range(0, 240, 20):
        assert Counter(row.source for row in stream[start : start + 20]) == {
            "a": 15,
            "b": 5,
        }
    source_a_rows = [row for row in stream if row.source == "a"]
    assert [row.epoch for row in source_a_rows] == [0] * 100 + [1] * 80
    assert [row.doc_id for row in source_a_rows[:100]] != list(range(0, 300, 3))


def test_handles_edge_case_rows(spark):
    long_text = "word\t" * 200_000
    rows = [
        (1, "a", None),
        (2, None, " \n"),
        (None, "a", "no id"),
        *[(3, "a", long_text)] * 2,
    ]
    corpus_df = add_conflicting_columns(
        frame(spark, SOURCE_DOCUMENT_SCHEMA, rows), "size", "epoch"
    )
    mixed_df = mix_sources(
        corpus_df, MixConfig(cyclic_weights([1]), budget_share=9, max_epochs=2)
    )
    assert_rows(
        mixed_df,
        [(3, "a", long_text, "clutter", epoch, epoch * 200_000) for epoch in (0, 1)],
    )
    assert_rows(
        plan_mix(frame(spark, SOURCE_DOCUMENT_SCHEMA, []), queries.STANDARD_MIX), []
    )


def test_snapshot_mix_is_within_tolerance_of_targets(spark, snapshot):
    snapshot_rows = read_snapshot_rows(snapshot, "documents")
    sizes = Counter()
    for row in snapshot_rows:
        sizes[row["source"]] += len((row["text"] or "").encode().split())
    mix_rows = queries.source_mix(spark, snapshot).collect()
    assert sorted(row.doc_id for row in mix_rows) == sorted(
        row["doc_id"] for row in snapshot_rows
    )
    assert_near_targets(mix_rows, sizes)
