"""A Bloom filter for pruning rows before a shuffle, built and probed with Spark expressions.

The filter is a table of eight-word blocks. A key sets one bit in each word of one block, so a
probe is a single broadcast join lookup. It takes about three bytes per key, regardless of row
width.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.compare import join_null_safe
from tallyhouse.scratch import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
    scratch_scope,
)

MAX_FILTER_BYTES = "spark.tallyhouse.maxFilterBytes"

_WORD_COLUMNS = [f"_word_{index}" for index in range(8)]
_BLOCK_BITS = 64 * len(_WORD_COLUMNS)
# Size of a block in a hash table: its words, block ID, row header and hash table entry.
_BLOCK_BYTES = 8 * len(_WORD_COLUMNS) + 40
# These give false positive rates of about 1 in 1,000 and 1 in 3, respectively.
_BITS_PER_KEY, _FEWEST_BITS_PER_KEY = 16, 4
# Logical plan nodes that never combine multiple input rows into one.
_ROW_WISE_PLAN_NODES = {
    "Project",
    "Filter",
    "SubqueryAlias",
    "Repartition",
    "RepartitionByExpression",
}


def _max_blocks(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_FILTER_BYTES, str(64 << 20))) // _BLOCK_BYTES


def _block(keys: Sequence[str], num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(num_blocks))


def _bit_masks(keys: Sequence[str]) -> dict[str, Column]:
    """Return the key's single-bit mask per word, each derived from six bits of a second hash."""
    rehash = F.xxhash64(F.xxhash64(*keys))
    offsets = (
        F.shiftright(rehash, 6 * index).bitwiseAND(63)
        for index in range(len(_WORD_COLUMNS))
    )
    return {
        word: F.call_function("shiftleft", F.lit(1).cast("bigint"), offset.cast("int"))
        for word, offset in zip(_WORD_COLUMNS, offsets, strict=True)
    }


@dataclass(frozen=True)
class BloomFilter:
    """A split-block Bloom filter with no false negatives. Probe and build key types must match."""

    words: DataFrame
    blocks: int

    @classmethod
    def of(cls, keys: DataFrame, count: int) -> BloomFilter | None:
        """Build a filter for up to `count` keys, or return None if its size limit is too small."""
        count = max(count, 1)
        max_blocks = _max_blocks(keys.sparkSession)
        num_blocks = min(math.ceil(count * _BITS_PER_KEY / _BLOCK_BITS), max_blocks)
        if num_blocks * _BLOCK_BITS < count * _FEWEST_BITS_PER_KEY:
            return None
        words = keys.groupBy(
            _block(keys.columns, num_blocks).alias("_filter_block")
        ).agg(
            *(
                F.bit_or(mask).alias(word)
                for word, mask in _bit_masks(keys.columns).items()
            )
        )
        return cls(materialize(words), num_blocks)

    def passing(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose keys may be in the filter, including false positives."""
        return self._probe(rows, keys, "left_semi")

    def failing(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose keys are definitely not in the filter."""
        return self._probe(rows, keys, "left_anti")

    def _probe(self, rows: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
        block_matches = _block(keys, self.blocks) == F.col("_filter_block")
        bit_checks = (
            F.col(word).bitwiseAND(mask) != 0 for word, mask in _bit_masks(keys).items()
        )
        return rows.join(
            F.broadcast(self.words), reduce(and_, bit_checks, block_matches), how
        )


def _has_stable_file_lineage(rows: DataFrame) -> bool:
    """Return whether each row comes from a single file, the same one on every recomputation."""
    plan = node = rows._jdf.queryExecution().analyzed()
    while node.nodeName() in _ROW_WISE_PLAN_NODES:
        node = node.child()
    is_scan = node.nodeName() == "LogicalRelation" and plan.metadataOutput().nonEmpty()
    return is_scan and plan.deterministic()


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Materialize the rows whose key may be in the single column of `keys`. Matching is null-safe.

    Full rows are read once and never shuffled, regardless of key count or ordering. A scan of the
    key column finds the requested keys in each file. Files are then grouped into batches whose keys
    fit one Bloom filter, and each batch reads only its own files. A file with more requested keys
    than a filter can hold is returned unfiltered.

    Input not read directly from files is materialized first. One row per batch is collected.
    """
    spark, (key_name,) = rows.sparkSession, keys.columns
    key = F.col(key_name)
    path = new_scratch_path(spark, "sifted")
    capacity = _max_blocks(spark) * _BLOCK_BITS // _BITS_PER_KEY
    if not capacity:
        raise ValueError(f"{MAX_FILTER_BYTES} leaves no room for a filter")
    cast_keys = keys.select(
        key.try_cast(rows.schema[key_name].dataType).alias(key_name)
    ).distinct()
    with scratch_scope(spark):
        source = rows if _has_stable_file_lineage(rows) else materialize(rows)
        file_hash = F.xxhash64(source.metadataColumn("_metadata")["file_path"])
        file_keys = source.select(file_hash.alias("_file"), key).distinct()
        matched, metrics = materialize_with_metrics(
            join_null_safe(file_keys, cast_keys, [key_name], "left_semi"),
            count=F.count("*"),
        )
        if not metrics["count"]:
            return rows.limit(0)
        num_batches = math.ceil(metrics["count"] / capacity)
        batch_keys = materialize(
            matched.repartitionByRange(num_batches, "_file").withColumn(
                "_pass", F.spark_partition_id()
            )
        )
        batch_stats = batch_keys.groupBy("_pass").agg(
            F.min("_file"), F.max("_file"), F.count("*")
        )
        for batch_id, min_hash, max_hash, count in batch_stats.collect():
            batch = source.where(file_hash.between(min_hash, max_hash))
            bloom = BloomFilter.of(
                batch_keys.where(F.col("_pass") == batch_id).select(key), count
            )
            materialize(
                bloom.passing(batch, [key_name]) if bloom else batch,
                f"{path}/{batch_id}",
            )
    return spark.read.schema(rows.schema).parquet(path, recursiveFileLookup=True)
