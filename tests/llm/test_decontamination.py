"""Tests for benchmark decontamination against a brute-force reference."""

import random

import pytest

from tallyhouse.llm import decontamination, queries
from tallyhouse.llm.decontamination import decontaminate, find_contamination
from tallyhouse.llm.expected_sql import BENCHMARK_CONTAMINATION_SQL
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    assert_native_plan,
    make_documents_df,
    random_words,
    add_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_rows, frame, count_shuffled_rows

ITEM_SCHEMA = "item_id bigint, text string"


def shingles(words):
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


@pytest.mark.usefixtures("as_if_large")
def test_matches_brute_force_across_item_sizes_and_containment_levels(spark):
    rng = random.Random(1)
    items = [
        random_words(size, size) for size in (5, 6, 9, 14, 20, 21, 29, 36, 37, 54, 200)
    ]
    texts = []
    for i in range(400):
        item = rng.choice(items)
        num_trimmed = rng.randrange(len(item) // 3 + 1)
        start = rng.randint(0, num_trimmed)
        excerpt = item[start : start + len(item) - num_trimmed]
        texts.append(
            random_words(f"a{i}", rng.choice([0, 3, 300])) + excerpt * (1 + i % 2)
        )
    expected = [
        (doc_id, item_id, overlap, len(item), overlap / len(item))
        for doc_id, text in enumerate(map(shingles, texts))
        for item_id, item in enumerate(map(shingles, items))
        if 5 * (overlap := len(text & item)) >= 4 * len(item)
    ]
    assert 100 < len(expected) < 350 and any(row[4] == 0.8 for row in expected)
    benchmark_df = make_documents_df(spark, items).toDF("item_id", "text")
    result_df = find_contamination(make_documents_df(spark, texts), benchmark_df)
    assert_native_plan(result_df)
    assert_rows(result_df, expected)


def test_distinguishes_items_with_shared_boilerplate(spark):
    items = [random_words("stock", 20) + random_words(i, i) for i in range(12)]
    benchmark_df = make_documents_df(spark, items).toDF("item_id", "text")
    result_df = find_contamination(
        make_documents_df(spark, [items[11], items[0][:15]]), benchmark_df
    )
    assert_rows(
        result_df.select("doc_id", "item_id"),
        [(0, item_id) for item_id in (0, 1, 2, 3, 4, 11)],
    )


def test_detects_short_items_and_scripts_without_spaces(spark):
    items = [
        "Who painted Guernica?",
        "中国最长的河流是什么？",
        "Zugzwang",
        "who painted it all red",
        "?",
    ]
    texts = [
        "A quiz asks: who painted GUERNICA, and when?",
        "Guernica: who painted it?",
        "老师问道：请问中国最长的河流是什么呢。",
        "中国最长的城墙是什么",
        "zugzwang",
        "问zugzwang答",
    ]
    benchmark_df = make_documents_df(spark, items).toDF("item_id", "text")
    result_df = find_contamination(make_documents_df(spark, texts), benchmark_df).drop(
        "containment"
    )
    assert_rows(result_df, [(0, 0, 1, 1), (2, 1, 6, 6), (4, 2, 1, 1), (5, 2, 1, 1)])


@pytest.mark.usefixtures("as_if_large")
def test_large_benchmark_prunes_most_shingles_before_shuffle(spark, monkeypatch):
    items = [random_words(f"item{i}", 12) for i in range(100)]
    texts = [random_words(i, 1000) + items[i] * (i < 10) for i in range(100)]
    shuffled_row_counts = []
    original_candidates = decontamination._candidates

    def candidates_spy(*args):
        pairs_df = original_candidates(*args)
        assert_native_plan(pairs_df)
        shuffled_row_counts.append(count_shuffled_rows(pairs_df))
        return pairs_df

    monkeypatch.setattr(decontamination, "_candidates", candidates_spy)
    benchmark_df = make_documents_df(spark, items).toDF("item_id", "text")
    result_df = find_contamination(make_documents_df(spark, texts), benchmark_df)
    assert_rows(result_df.select("doc_id", "item_id"), [(i, i) for i in range(10)])
    # Only 40 of the 100,000 shingles match one of the 400 sketch values.
    assert 440 <= shuffled_row_counts[0] < 800


def test_edge_case_rows(spark):
    item = "Which river flows through the old town?"
    reformatted_item = "WHICH river,\nflows -- through the (old) town"
    long_text = " ".join([*random_words(0, 100_000), item])
    rows = [
        (1, None),
        (2, ""),
        (3, reformatted_item),
        (3, reformatted_item),
        (4, long_text),
        (None, item),
    ]
    rows += [(5, "too short"), (6, item), (6, "the greater text counts")]
    items = [
        (1, item),
        (1, item),
        (2, None),
        (3, ""),
        (4, "too brief"),
        (None, item),
        (5, item),
    ]
    corpus_df = add_conflicting_columns(
        frame(spark, DOCUMENT_SCHEMA, rows), "item_id", "words", "count"
    )
    benchmark_df = add_conflicting_columns(
        frame(spark, ITEM_SCHEMA, items), "doc_id", "minhash"
    )
    expected_pairs = [
        (doc_id, item_id, 3, 3, 1.0) for doc_id in (3, 4) for item_id in (1, 5)
    ]
    assert_rows(find_contamination(corpus_df, benchmark_df), expected_pairs)
    expected_clean_rows = [(*rows[index], *["clutter"] * 3) for index in (0, 1, 6, 8)]
    assert_rows(decontaminate(corpus_df, benchmark_df), expected_clean_rows)


def test_empty_tables(spark):
    rows = [(1, "one two three four five")]
    assert_rows(
        decontaminate(
            frame(spark, DOCUMENT_SCHEMA, rows), frame(spark, ITEM_SCHEMA, [])
        ),
        rows,
    )
    assert_rows(
        find_contamination(
            frame(spark, DOCUMENT_SCHEMA, []), frame(spark, ITEM_SCHEMA, rows)
        ),
        [],
    )


def test_snapshot_matches_reference_sql(spark, snapshot):
    assert_matches_sql(
        queries.benchmark_leaks(spark, snapshot), BENCHMARK_CONTAMINATION_SQL, snapshot
    )
