"""Tests for license scanning. The text surrounding each notice is synthetic."""

import random
from difflib import SequenceMatcher

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.expected_sql import BASE_PHRASE_POSITIONS_SQL
from tallyhouse.llm.licenses import Template, scan_licenses
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    assert_native_plan,
    make_documents_df,
    random_words,
    add_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_rows, frame

BASE_COLUMNS = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"]


def explode_spans(df):
    return df.selectExpr("doc_id", "inline(spans)").drop("template")


def test_detects_edited_notices_across_adjacent_diagonals(spark):
    notice = random_words(0, 20)
    texts = [
        random_words(1, 7) + notice,
        notice[:10] + ["put", "in"] + notice[10:],
        notice[:9] + notice[11:],
        notice[:10] + ["changed"] + notice[11:],
        notice[:9] + notice[10:] + notice[:9] + notice[10:],
        notice[:10] + random_words(2, 30) + notice[10:],
        notice[10:] + notice[:10],
        notice[:15],
    ]
    result_df = scan_licenses(
        make_documents_df(spark, texts), [Template("x", " ".join(notice), 0.8)]
    )
    assert_native_plan(result_df)
    expected = [(0, 7, 26, 1.0), (1, 0, 21, 20 / 22), (2, 0, 17, 0.9), (3, 0, 19, 0.95)]
    expected += [(4, 0, 18, 0.95), (4, 19, 37, 0.95)]
    assert_rows(explode_spans(result_df).drop("label"), expected)


def reference_alignment(words, notice):
    """Return the span and score of the matching blocks of at least three words."""
    matches = SequenceMatcher(None, words, notice, autojunk=False).get_matching_blocks()
    blocks = [match for match in matches if match.size >= 3]
    start = blocks[0].a
    stop = blocks[-1].a + blocks[-1].size
    return (
        start,
        stop - 1,
        sum(match.size for match in blocks) / max(len(notice), stop - start),
    )


def test_merged_spans_match_reference_alignment(spark):
    rng = random.Random(0)
    notice = random_words("notice", 40)
    texts = []
    for doc_id in range(300):
        words = list(notice)
        for _ in range(doc_id % 5):
            position = rng.randrange(len(words))
            replacement = ["other"] * rng.randrange(2)
            words[position : position + rng.randrange(2)] = replacement
        texts.append(
            random_words(doc_id, doc_id % 7) + words + random_words(-doc_id - 1, 3)
        )
    alignments = [
        (doc_id, *reference_alignment(words, notice))
        for doc_id, words in enumerate(texts)
    ]
    expected = [row for row in alignments if row[-1] >= 0.92]
    assert 200 < len(expected) < 290
    result_df = scan_licenses(
        make_documents_df(spark, texts), [Template("x", " ".join(notice), 0.92)]
    )
    assert_rows(explode_spans(result_df).drop("label"), expected)


def test_base_phrases_count_only_exact_occurrences(spark, tmp_path):
    texts = [
        "CC BY-NC cc by nc,cc_by_nc",
        "under the mit under the MIT License the mit license",
        "under the mit x the mit license",
        "under the MİT license; apache license version 20; cc by ncé; cc by nc",
        "x Apache License, Version 2.0 and under\nthe\tMIT license. All rights reserved.",
        "cc by",
        None,
    ]
    make_documents_df(spark, texts).toPandas().to_parquet(
        tmp_path / "documents.parquet"
    )
    result_df = queries.document_licenses(spark, str(tmp_path))
    assert_matches_sql(
        result_df.select(*BASE_COLUMNS), BASE_PHRASE_POSITIONS_SQL, tmp_path
    )
    assert_rows(
        result_df.where("score > 0").select(
            "doc_id", "n_base", "first_word", "last_word", "labels"
        ),
        [
            (0, 3, 0, 6, "cc-by-nc"),
            (1, 1, 3, 3, "mit"),
            (4, 2, 1, 7, "all-rights-reserved,apache-2,mit"),
        ],
    )


def test_edge_case_rows(spark):
    long_text = " ".join(random_words(0, 100_000)) + " cc by nc" * 3000
    rows = [
        (1, None),
        (2, ""),
        (None, "cc by nc"),
        *[(4, "cc by sa")] * 2,
        (5, long_text),
    ]
    result_df = scan_licenses(
        add_conflicting_columns(
            frame(spark, DOCUMENT_SCHEMA, rows), "label", "hash", "words"
        )
    )
    counts_df = result_df.selectExpr("doc_id", "n_words", "size(spans)")
    assert_rows(
        counts_df, [(1, 0, 0), (2, 0, 0), (None, 3, 1), (4, 3, 1), (5, 109_000, 3000)]
    )
    assert_rows(scan_licenses(frame(spark, DOCUMENT_SCHEMA, [])), [])


def test_rejects_two_word_template(spark):
    with pytest.raises(ValueError, match="3 words"):
        scan_licenses(frame(spark, DOCUMENT_SCHEMA, []), [Template("x", "MIT license")])


def test_snapshot_matches_reference_sql(spark, snapshot):
    result_df = queries.document_licenses(spark, snapshot)
    assert_matches_sql(
        result_df.select(*BASE_COLUMNS), BASE_PHRASE_POSITIONS_SQL, snapshot
    )
