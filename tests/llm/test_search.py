"""Test exact top-k search against a brute-force reference."""

import random

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.expected_sql import NEAREST_VECTORS_SQL
from tallyhouse.llm.search import quantize, top_k
from tests.llm.support import add_conflicting_columns
from tests.support import assert_matches_sql, assert_rows, frame

VECTOR_SCHEMA = "vec_id long, terms array<long>, weights array<long>"


def make_sparse_vectors_df(spark, vectors):
    return frame(
        spark,
        VECTOR_SCHEMA,
        [(n, list(v), list(v.values())) for n, v in vectors.items()],
    )


@pytest.mark.parametrize("skip_self", [True, False])
def test_top_k_matches_brute_force_with_multiple_tiles_and_ties(spark, skip_self):
    rng = random.Random(0)
    terms = [0] * 30 + [-1, 2**40, *range(40)]
    vectors = {
        n - 20: {term: rng.randint(-2, 2) for term in rng.sample(terms, n % 6)}
        for n in range(300)
    }
    query_vectors = dict(list(vectors.items())[::7])
    expected = []
    for query_id, query in query_vectors.items():
        ranked = sorted(
            (
                -sum(weight * vector.get(term, 0) for term, weight in query.items()),
                vec_id,
            )
            for vec_id, vector in vectors.items()
            if not (skip_self and vec_id == query_id)
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:4], 1)
        ]
    result_df = top_k(
        make_sparse_vectors_df(spark, query_vectors),
        make_sparse_vectors_df(spark, vectors),
        4,
        skip_self,
        10,
        70,
    )
    assert_rows(result_df, expected)


def test_handles_edge_case_rows(spark):
    invalid_embeddings = [None, [1.0, None], [float("nan")], [float("-inf")]]
    rows = [
        (0, [0.5, -0.001]),
        (1, [1.0]),
        (1, [1.0]),
        (2, []),
        (3, [1.0] * 20_000),
        (None, [1.0]),
    ]
    rows += enumerate(invalid_embeddings, 4)
    embeddings_df = frame(spark, "vec_id long, embedding array<float>", rows)
    vectors_df = add_conflicting_columns(
        quantize(add_conflicting_columns(embeddings_df, "weights"), 256),
        "tile",
        "score",
    )
    result_df = top_k(vectors_df.where("vec_id IN (0, 4, 5, 6)"), vectors_df, 5)
    assert_rows(result_df, [(0, 1, 1, 128 * 256), (0, 2, 3, 127 * 256), (0, 3, 2, 0)])


def test_every_finite_vector_is_a_candidate(spark):
    huge = 2.0**120
    rows = [
        (0, [1.0, 1.0]),
        (1, [1e7]),
        (2, [0.5]),
        (3, [huge, -huge]),
        (4, [-huge]),
        (5, [-1.0]),
    ]
    vectors_df = quantize(
        frame(spark, "vec_id long, embedding array<float>", rows), 256
    )
    expected = [
        (0, 1, 1, 655_360_000_000),
        (0, 2, 2, 128 * 256),
        (0, 3, 3, 0),
        (0, 4, 5, -256 * 256),
    ]
    assert_rows(top_k(vectors_df.where("vec_id = 0"), vectors_df, 4), expected)
    with pytest.raises(Exception, match="query 0 does not fit a long"):
        top_k(vectors_df.where("vec_id = 0"), vectors_df, 5).collect()


def test_returns_no_rows_without_queries_or_candidates(spark):
    single_row_df = make_sparse_vectors_df(spark, {1: {1: 1}})
    empty_df = make_sparse_vectors_df(spark, {})
    for inputs in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert_rows(top_k(*inputs, 3), [])


def test_snapshot_nearest_vectors_match_reference_sql(spark, snapshot):
    assert_matches_sql(
        queries.nearest_vectors(spark, snapshot), NEAREST_VECTORS_SQL, snapshot
    )
