"""Exact top-k search by integer inner product, using term-at-a-time scoring.

Candidates are hash-partitioned into shards and queries into blocks; each (block, shard) pair is a
tile. For each tile, a task builds an inverted index of the shard, accumulates each query's weighted
postings into a dense score array, and selects the top k with a partial sort. The per-shard results
are then merged. Nothing is broadcast, so both sides may be of any size.

A vector is a row of `vec_id`, `terms` and `weights`, the last two being integer arrays.
Weights too large for a long are passed as doubles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    flatten_lists,
    lengths_to_offsets,
    lengths_to_row_indices,
)
from tallyhouse.llm.corpus import deduplicate_by_id
from tallyhouse.scratch import materialize_with_metrics
from tallyhouse.session import get_shuffle_partitions

# Inner products cannot overflow a long when both squared norms are below this limit.
_MAX_SQUARED_LENGTH = 2.0**62
_INT64_INFO = np.iinfo(np.int64)


def quantize(
    embeddings: DataFrame, scale: int, vector_col: str = "embedding"
) -> DataFrame:
    """Convert dense vectors to sparse format, with floor(scale * x) as each position's weight.

    Vectors that are null or contain a null or non-finite component are dropped.
    """

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        # Larger doubles are already integers and could overflow the long that `floor` returns.
        return (
            F.when(F.abs(scaled) < 2.0**53, F.floor(scaled))
            .otherwise(scaled)
            .cast("double")
        )

    return embeddings.where(F.forall(vector_col, _is_finite)).select(
        "vec_id",
        F.transform(vector_col, lambda _, position: position).alias("terms"),
        F.transform(vector_col, quantize_component).alias("weights"),
    )


def _is_finite(number: Column) -> Column:
    # Spark orders NaN above every number, so this also rejects NaN.
    return F.abs(number.cast("double")) < math.inf


def _materialize_vectors(
    vectors: DataFrame, rows_per_bucket: int
) -> tuple[DataFrame, int]:
    """Return the valid, deduplicated vectors with an `is_long` flag, and the number of buckets."""
    squared_norm = F.aggregate(
        "weights", F.lit(0.0), lambda acc, weight: acc + F.pow(weight, 2)
    )
    is_valid = (
        (F.size("terms") == F.size("weights"))
        & (F.size("terms") == F.size(F.array_distinct(F.array_compact("terms"))))
        & F.forall("weights", _is_finite)
    )
    typed_df = vectors.select(
        F.col("vec_id").cast("long"),
        F.col("terms").cast("array<long>"),
        "weights",
        (squared_norm >= _MAX_SQUARED_LENGTH).alias("is_long"),
    )
    valid_df, metrics = materialize_with_metrics(
        typed_df.where(is_valid), count=F.count("*")
    )
    num_buckets = max(1, math.ceil(metrics["count"] / rows_per_bucket))
    return deduplicate_by_id(valid_df, "vec_id", "weights"), num_buckets


def _nonzero_entries(
    vectors: pa.Table, dtype: type
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, term and weight of each nonzero entry, in row order."""
    terms, lengths = flatten_lists(vectors["terms"].combine_chunks())
    weights = vectors["weights"].combine_chunks().flatten().to_numpy()
    weights = (
        np.frompyfunc(int, 1, 1)(weights) if dtype is object else weights.astype(dtype)
    )
    nonzero = weights != 0
    return (
        lengths_to_row_indices(lengths)[nonzero],
        terms.to_numpy()[nonzero],
        weights[nonzero],
    )


def _build_inverted_index(
    shard: pa.Table, dtype: type
) -> dict[int, tuple[np.ndarray | slice, np.ndarray]]:
    """Map each term to its rows and weights. Frequent terms' postings are stored as dense arrays."""
    rows, terms, weights = _nonzero_entries(shard, dtype)
    term_order = np.argsort(terms, kind="stable")
    unique_terms, starts = np.unique(terms[term_order], return_index=True)
    postings = {}
    for term, indices in zip(unique_terms.tolist(), np.split(term_order, starts[1:])):
        postings[term] = rows[indices], weights[indices]
        if 4 * len(indices) > len(shard):
            dense = np.zeros(len(shard), dtype)
            dense[rows[indices]] = weights[indices]
            postings[term] = slice(None), dense
    return postings


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the k highest scores, breaking ties by lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    cutoff = np.partition(scores, -k)[-k]
    return np.concatenate(
        (np.flatnonzero(scores > cutoff), np.flatnonzero(scores == cutoff))
    )[:k]


def _top_k_per_query(
    block: pa.Table, shard: pa.Table, k: int, skip_self: bool
) -> Iterator[np.ndarray]:
    """Yield each query's id, top candidate ids, scores clipped to int64, and overflow signs."""
    # Python integers are slow but never overflow.
    dtype = (
        object
        if block["is_long"][0].as_py() or shard["is_long"][0].as_py()
        else np.int64
    )
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    postings = _build_inverted_index(shard, dtype)
    rows, terms, weights = _nonzero_entries(block, dtype)
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(block)))
    for query_id, start, stop in zip(block["vec_id"].to_numpy(), offsets, offsets[1:]):
        scores = np.zeros(len(ids), dtype)
        for term, weight in zip(terms[start:stop].tolist(), weights[start:stop]):
            if posting := postings.get(term):
                scores[posting[0]] += weight * posting[1]
        top_idx = _top_k_indices(scores, k + skip_self)
        if skip_self:
            top_idx = top_idx[ids[top_idx] != query_id]
        clipped = scores[top_idx].clip(_INT64_INFO.min, _INT64_INFO.max)
        columns = (
            np.full(len(top_idx), query_id),
            ids[top_idx],
            clipped,
            np.sign(scores[top_idx] - clipped),
        )
        yield np.array(columns, np.int64)


def _search_tile(block: pa.Table, shard: pa.Table, k: int, skip_self: bool) -> pa.Table:
    """Search one candidate shard for one block of queries.

    Large-norm vectors are searched separately, so only their pairs need slow big-integer arithmetic.
    """

    def split_by_norm(vectors: pa.Table) -> Iterator[pa.Table]:
        groups = (
            vectors.filter(pc.equal(vectors["is_long"], flag)) for flag in (False, True)
        )
        return filter(len, groups)

    results = [np.empty((4, 0), np.int64)]
    if len(block) and len(shard):
        for pair in product(split_by_norm(block), split_by_norm(shard)):
            results += _top_k_per_query(*pair, k, skip_self)
    return pa.table(
        list(np.hstack(results)), names=["query_id", "vec_id", "score", "excess"]
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_self: bool = True,
    block_rows: int = 4096,
    shard_rows: int = 8192,
) -> DataFrame:
    """Return each query's top `k` candidates as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Ties go to the smaller id, and `skip_self` excludes self-matches. A vector with no terms always
    scores 0. Rows with a null id, a null vector or element, a non-finite weight or a duplicate term
    are dropped. Scores are exact for vectors of any norm, and the search fails only if a returned
    score overflows a long. Rows are deduplicated by id, keeping the greatest weights. Other columns
    are ignored, and the result is empty if either input is. `block_rows` and `shard_rows` control
    the work per task and do not affect the result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    (queries, num_blocks), (candidates, num_shards) = (
        _materialize_vectors(queries, block_rows),
        _materialize_vectors(candidates, shard_rows),
    )
    num_partitions = get_shuffle_partitions(queries.sparkSession)

    def group_by_tile(
        vectors: DataFrame, start: Column, num_tiles: int, step: int
    ) -> GroupedData:
        tile_ids = F.sequence(
            start, start + (num_tiles - 1) * step, F.lit(step).cast("long")
        )
        # Assign tiles round-robin, because they cost far more to compute than their size suggests.
        partition_id = (F.col("tile") % num_partitions).cast("int")
        tiled_df = vectors.withColumn("tile", F.explode(tile_ids)).withColumn(
            "task", partition_id
        )
        return tiled_df.repartitionById(num_partitions, "task").groupBy("task", "tile")

    def hash_to_bucket(num_buckets: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets))

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_tile(block, shard, k, skip_self)

    rank_window = Window.partitionBy("query_id").orderBy(
        F.desc("score"), F.desc("excess"), "vec_id"
    )
    overflow = F.raise_error(
        F.format_string("a score of query %d does not fit a long", "query_id")
    )
    return (
        group_by_tile(queries, hash_to_bucket(num_blocks) * num_shards, num_shards, 1)
        .cogroup(
            group_by_tile(
                candidates, hash_to_bucket(num_shards), num_blocks, num_shards
            )
        )
        .applyInArrow(search, "query_id long, vec_id long, score long, excess long")
        .withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") <= k)
        .withColumn(
            "score", F.when(F.col("excess") == 0, F.col("score")).otherwise(overflow)
        )
        .select("query_id", "rank", "vec_id", "score")
    )
