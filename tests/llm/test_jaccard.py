"""Tests for the Jaccard similarity join against a brute-force reference."""

import random
from itertools import combinations

import pytest

from tallyhouse.llm import jaccard, queries
from tallyhouse.llm.expected_sql import DUPLICATE_CLUSTERS_SQL
from tallyhouse.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from tallyhouse.llm.shingles import JaccardThreshold, links_between
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    make_documents_df,
    random_words,
    add_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_rows, frame


def brute_force_clusters(texts, similarity):
    width = similarity.width
    shingle_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width, 0) + 1)
        }
        - {()}
        for words in texts
    ]
    labels = list(range(len(texts)))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= similarity.percent * len(left | right):
            low, high = sorted((labels[a], labels[b]))
            labels = (
                [low if label == high else label for label in labels]
                if low < high
                else labels
            )
    return [
        (doc_id, len(shingle_sets[doc_id]), label)
        for doc_id, label in enumerate(labels)
    ]


def make_near_threshold_corpus(seed):
    """Generate clusters, chains and shared passages with many pairs on either side of the threshold."""
    rng = random.Random(seed)

    def apply_random_edits(words, num_edits):
        words = list(words)
        for _ in range(num_edits):
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randrange(2)] = rng.choices(
                "abc", k=position % 2
            )
        return words

    texts = [random_words(i, rng.randrange(80)) for i in range(40)]
    for length, cluster_size, max_edits in (
        (150, 200, 9),
        (36, 40, 2),
        (68, 40, 4),
        (900, 12, 50),
    ):
        base = random_words(f"crowd{length}", length)
        texts += [
            apply_random_edits(base, rng.randint(0, max_edits))
            for _ in range(cluster_size)
        ]
    passage = random_words("passage", 60)
    chain_words = random_words("road", 400)
    texts += [
        passage + random_words(f"tail{suffix_length}", suffix_length)
        for suffix_length in range(40)
    ]
    texts += [chain_words[start : start + 94] for start in range(0, 300, 10)]
    texts += [random_words("growing", round(4 + 1.24**step)) for step in range(30)]
    texts += [rng.choices("xy", k=rng.randrange(14)) for _ in range(150)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("similarity", [JaccardThreshold(), JaccardThreshold(2, 55)])
def test_clusters_match_brute_force(spark, similarity):
    texts = make_near_threshold_corpus(similarity.percent)
    clusters_df = cluster_near_duplicates(make_documents_df(spark, texts), similarity)
    assert_rows(clusters_df, brute_force_clusters(texts, similarity))


@pytest.mark.usefixtures("as_if_large")
def test_small_tiles_and_shuffled_lookups_preserve_clusters(spark):
    texts = make_near_threshold_corpus(7)
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, texts), tile_shingles=3000
    )
    assert_rows(clusters_df, brute_force_clusters(texts, JaccardThreshold()))


def test_edges_from_later_rounds_merge_components(spark, monkeypatch):
    texts = make_near_threshold_corpus(3)
    edge_counts = []
    original_merge = jaccard._merged

    def merge_spy(components, edges):
        edge_counts.append(edges.count())
        return original_merge(components, edges)

    monkeypatch.setattr(jaccard, "_FIRST_HOSTS", 1)
    monkeypatch.setattr(jaccard, "_merged", merge_spy)
    assert_rows(
        cluster_near_duplicates(make_documents_df(spark, texts)),
        brute_force_clusters(texts, JaccardThreshold()),
    )
    assert edge_counts


@pytest.fixture
def compared(spark, monkeypatch):
    """Return an accumulator that counts the candidate pairs compared."""
    pair_count = spark.sparkContext.accumulator(0)

    def links_between_spy(tile, split, similarity):
        pair_count.add(int(split * (len(tile) - split)))
        return links_between(tile, split, similarity)

    monkeypatch.setattr(jaccard, "links_between", links_between_spy)
    return pair_count


def make_near_duplicate_cluster(size):
    """Generate template copies with 7 of 22 possible edits each, plus outliers with fewer or no matches."""
    rng = random.Random(size)
    template = random_words("template", 400)
    texts = []
    for copy_index in range(size):
        edit_positions = rng.sample(
            range(10, 400, 18), 7 if copy_index > 3 else 14 + 2 * copy_index
        )
        texts.append(
            [
                f"edit{n}" if n in edit_positions else word
                for n, word in enumerate(template)
            ]
        )
    return texts


def test_comparisons_scale_linearly_for_cluster_with_shared_edits(spark, compared):
    texts = make_near_duplicate_cluster(1000)
    assert_rows(
        cluster_near_duplicates(make_documents_df(spark, texts)),
        brute_force_clusters(texts, JaccardThreshold()),
    )
    baseline_count = compared.value
    cluster_near_duplicates(make_documents_df(spark, make_near_duplicate_cluster(4000)))
    assert (
        baseline_count < 150 * len(texts)
        and compared.value - baseline_count <= 6 * baseline_count
    )


def test_copies_just_below_threshold_avoid_all_pairs_comparison(spark, compared):
    rng = random.Random(0)
    original = random_words("original", 100)
    texts = [original, original[:84]]
    for copy_index in range(800):
        edit_positions = rng.sample(range(len(original)), rng.randint(1, 4))
        texts.append(
            [
                f"x{copy_index}" if n in edit_positions else word
                for n, word in enumerate(original)
            ]
        )
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, texts), tile_shingles=2000
    )
    assert_rows(clusters_df, brute_force_clusters(texts, JaccardThreshold()))
    assert compared.value < 15 * len(texts)


@pytest.mark.parametrize("percent", [30, 80, 99, 100])
def test_similar_sets_share_a_size_band_that_bounds_their_difference(percent):
    similarity = JaccardThreshold(percent=percent)
    for small_size in range(1, 140):
        for large_size in range(small_size, small_size * 100 // percent + 1):
            min_overlap = -(-percent * (small_size + large_size) // (100 + percent))
            band = small_size.bit_length()
            for size in (small_size, large_size):
                assert band in similarity.bands(size)
                max_difference = similarity.max_difference(size, band)
                assert (
                    small_size + large_size - 2 * min_overlap
                    <= max_difference
                    < similarity.segment_count(band)
                )


def test_edge_case_rows(spark):
    long_words = random_words(0, 60_000)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "A b"),
        (6, "a\t\vB "),
        (7, "a b c"),
    ]
    rows += [
        (8, "É"),
        (9, "é"),
        (10, "a b"),
        (None, "a b"),
        (-5, "x"),
        (-5, "x"),
        (5, "A"),
    ]
    rows += [(2**62, " ".join(long_words)), (11, " ".join(long_words[:50_000]))]
    corpus_df = add_conflicting_columns(
        frame(spark, DOCUMENT_SCHEMA, rows), "size", "component_id", "digest"
    )
    singletons = [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 0),
        (7, 1),
        (8, 1),
        (9, 1),
        (10, 1),
        (-5, 1),
    ]
    clustered = [(5, 1, 5), (6, 1, 5), (11, 49_996, 11), (2**62, 59_996, 11)]
    assert_rows(
        cluster_near_duplicates(corpus_df),
        [(n, size, n) for n, size in singletons] + clustered,
    )
    expected_deduplicated = [
        (doc_id, *["clutter"] * 3) for doc_id in (5, 11, *dict(singletons))
    ]
    assert_rows(drop_near_duplicates(corpus_df).drop("text"), expected_deduplicated)


def test_empty_table(spark):
    assert_rows(cluster_near_duplicates(frame(spark, DOCUMENT_SCHEMA, [])), [])


def test_snapshot_matches_reference_sql(spark, snapshot):
    assert_matches_sql(
        queries.duplicate_classes(spark, snapshot), DUPLICATE_CLUSTERS_SQL, snapshot
    )
