"""Tests for the filter audit against a brute-force run of every filter order. All texts are synthetic."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import filter_audit, queries
from tallyhouse.llm.expected_sql import FILTER_INTERACTIONS_SQL
from tallyhouse.llm.filter_audit import audit_filters, flag_documents, standard_filters
from tallyhouse.llm.repeats import fingerprint, find_duplicate_candidates
from tallyhouse.operators import bloom
from tallyhouse.scratch import materialize
from tests.llm.support import random_words, add_conflicting_columns
from tests.support import (
    assert_matches_sql,
    assert_rows,
    frame,
    collect_rows,
    override_spark_conf,
    count_shuffled_rows,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"
LABEL_SCHEMA = "doc_id long, quality int, toxic int"


def get_failed_filters(doc_id, text, rows):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    same_text_ids = [
        n
        for n, other_text, _ in rows
        if (other_text or "") == text and None not in (n, doc_id)
    ]
    failures = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": re.search("[#$%&*|]", text),
        "E": any(n < doc_id for n in same_text_ids),
    }
    return {filter_id for filter_id in failures if failures[filter_id]}


def evaluate_filter_permutations(rows, labels):
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[n] == 1} - {None} for n in (1, 2)
    )
    flagged_docs = [
        (lang or "", n, get_failed_filters(n, text or "", rows))
        for n, text, lang in rows
    ]
    report, shapley = [], Counter()
    for group in {group for group, _, _ in flagged_docs}:
        group_docs = [
            (n, failed) for doc_group, n, failed in flagged_docs if doc_group == group
        ]
        for order in map("".join, permutations("ABCDE")):
            remaining = group_docs
            for step, filter_id in enumerate(order, 1):
                removed = [n for n, failed in remaining if filter_id in failed]
                remaining = [
                    (n, failed) for n, failed in remaining if filter_id not in failed
                ]
                redundant_count = sum(
                    filter_id in failed for _, failed in group_docs
                ) - len(removed)
                unique_count = sum(failed == {filter_id} for _, failed in group_docs)
                removed_by_label = (
                    sum(n in labelled_ids for n in removed)
                    for labelled_ids in (good_ids, toxic_ids)
                )
                counts = (
                    len(remaining),
                    len(removed),
                    redundant_count,
                    unique_count,
                    *removed_by_label,
                )
                report.append((group, order, step, *counts))
                shapley[group, filter_id] += len(removed)
    filter_ids = (row[1][row[2] - 1] for row in report)
    return [
        (*row, shapley[row[0], filter_id], filter_id)
        for row, filter_id in zip(report, filter_ids)
    ]


def make_edge_case_corpus():
    rng = random.Random(0)

    def make_text(seed):
        words = random_words(seed, rng.choice([3, 79, 80, 99, 100]))
        words += words[:1] * rng.choice([0, 0, 20, 21]) + rng.choice([[], ["a|b"]])
        joined = rng.choice([" ", "\t\n", "\v", "\xa0"]).join(words)
        return joined.upper() if seed % 3 == 0 else joined

    texts = [*map(make_text, range(70)), None, "", " ", "Aééééééééé", "Aéééééééé"]
    texts += [texts[1]] * 35
    rows = [(n, *map(rng.choice, (texts, ["en", "de", "", None]))) for n in range(200)]
    long_text = " ".join(random_words(1, 100_000))
    rows += [(n, long_text + suffix, "fr") for n, suffix in enumerate("aba", 201)]
    rows += [
        (-1, "tied", "en"),
        (-1, "tied", "de"),
        (300, "tied", "en"),
        (None, "tied", "en"),
    ]
    rows += rows[150:153]
    labels = [(rng.randrange(220), *rng.choices([0, 1, None], k=2)) for _ in range(200)]
    return rows, [*labels, (None, 1, 1)]


@pytest.mark.parametrize("large", [False, True])
def test_report_matches_brute_force_permutations(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    rows, labels = make_edge_case_corpus()
    conflicting_cols = (
        "mask",
        "part",
        "fingerprint",
        "block",
        "pattern",
        "good",
        "first_ids",
        "step",
    )
    input_dfs = frame(spark, DOCUMENT_SCHEMA, rows), frame(spark, LABEL_SCHEMA, labels)
    result_df = audit_filters(
        *(add_conflicting_columns(df, *conflicting_cols) for df in input_dfs),
        standard_filters(),
    )
    assert_rows(result_df, evaluate_filter_permutations(rows, labels))


def test_duplicate_flags_are_exact_with_saturated_filter_and_hash_collisions(
    spark, monkeypatch
):
    monkeypatch.setattr(
        filter_audit, "fingerprint", lambda text: F.length(text).cast("long") % 3
    )
    rows, _ = make_edge_case_corpus()
    flagged_df = flag_documents(
        frame(spark, DOCUMENT_SCHEMA, rows), {}, counters_per_text=0.1
    )
    expected = [
        (n, int("E" in get_failed_filters(n, text or "", rows))) for n, text, _ in rows
    ]
    assert_rows(flagged_df.drop("part"), expected)


def test_merged_sketches_find_all_duplicates_with_few_false_positives(spark):
    row_id = F.col("id")
    # The first 100 texts are duplicated across partitions, and the next 100 within a partition.
    text_expr = F.when(row_id.between(100, 199), row_id - row_id % 2).otherwise(
        row_id % 19_900
    )
    texts_df = spark.range(0, 20_000, 1, 7).withColumn("text", text_expr.cast("string"))
    texts_df = texts_df.withColumn("fingerprint", fingerprint(F.col("text")))
    candidate_ids = {
        n
        for (n,) in collect_rows(
            find_duplicate_candidates(texts_df, texts_df, 20_000).select("id")
        )
    }
    assert candidate_ids >= {*range(200), *range(19_900, 20_000)}
    assert len(candidate_ids) < 300 + 0.005 * 20_000


@pytest.mark.parametrize("stored", [False, True])
def test_text_is_not_shuffled_when_filter_exceeds_broadcast_limit(
    spark, as_if_large, monkeypatch, stored
):
    text_expr = (
        "CAST(CASE WHEN id % 3 = 0 THEN -1 ELSE id % 8700 END AS STRING) AS text"
    )
    texts_df = spark.range(0, 9_000, 1, 7).selectExpr(
        "nullif(id, 1) AS doc_id", text_expr
    )
    texts_df, shuffled_row_counts = (
        texts_df.withColumn("fingerprint", fingerprint(F.col("text"))),
        [],
    )
    texts_df, extra_materializations = (
        (materialize(texts_df), 0) if stored else (texts_df, 1)
    )

    def materialize_spy(df, path=None):
        if "text" in df.columns:
            shuffled_row_counts.append(count_shuffled_rows(df))
        return materialize(df, path)

    monkeypatch.setattr(bloom, "materialize", materialize_spy)
    with override_spark_conf(spark, {bloom.MAX_FILTER_BYTES: "4000"}):
        candidates_df = find_duplicate_candidates(
            texts_df, texts_df.drop("text"), 9_000
        )
    text_counts = Counter(text for _, text, _ in collect_rows(texts_df))
    duplicates = {row for row in collect_rows(texts_df) if text_counts[row[1]] > 1}
    assert (
        duplicates <= set(collect_rows(candidates_df))
        and candidates_df.count() < len(duplicates) + 0.01 * 9_000
    )
    assert (
        shuffled_row_counts == [0] * (extra_materializations + 3)
        and count_shuffled_rows(candidates_df) == 0
    )


def test_empty_tables(spark):
    empty_labels_df = frame(spark, LABEL_SCHEMA, [])
    row = (1, "short", "en")
    for rows in ([], [row]):
        result_df = audit_filters(
            frame(spark, DOCUMENT_SCHEMA, rows), empty_labels_df, standard_filters()
        )
        assert_rows(result_df, evaluate_filter_permutations(rows, []))


def test_snapshot_matches_reference_sql(spark, snapshot):
    result_df = queries.filter_interactions(spark, snapshot)
    assert_matches_sql(result_df, FILTER_INTERACTIONS_SQL, snapshot)
