"""Find exact duplicate texts without shuffling the unique ones.

Each text increments four counters in a counting Bloom filter. Counters saturate at two and are
stored in blocks of 64 as two bit planes, `once` and `twice`. Tasks build partial sketches that are
merged by block, so the filter is a Spark table that scales with the corpus. A text with any counter
below two is guaranteed to be unique. Only the remaining candidates are compared in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.bloom import prefilter_by_keys
from tallyhouse.operators.lookup import Lookup
from tallyhouse.operators.ordering import PRECEDING_FRAME

_COUNTERS_PER_BLOCK = 64
# A text maps to one counter in each quarter of its block.
_LANES, _LANE_COUNTERS = 4, 16


def fingerprint(text: Column) -> Column:
    """Hash a text for the Bloom filter. A collision only adds a candidate to compare."""
    return F.xxhash64(text)


def _counter_positions(num_blocks: int) -> dict[str, Column]:
    """Map a row's `fingerprint` to its `block` and to `pattern`, the bitmask of its counters."""
    lane_masks = (
        f"shiftleft(1L, {offset} + pmod(hash(fingerprint, {offset}), {_LANE_COUNTERS}))"
        for offset in range(0, _COUNTERS_PER_BLOCK, _LANE_COUNTERS)
    )
    return {
        "block": F.pmod("fingerprint", F.lit(num_blocks)),
        "pattern": F.expr(" | ".join(lane_masks)),
    }


def _build_partial_sketches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate each batch to one row per updated block, however many duplicates it contains."""
    for batch in filter(len, batches):
        blocks, patterns = (
            column.to_numpy() for column in batch.sort_by("block").columns
        )
        unique_blocks, starts = np.unique(blocks, return_index=True)
        bits = np.unpackbits(patterns.view(np.uint8)).reshape(-1, _COUNTERS_PER_BLOCK)
        counts = np.add.reduceat(bits, starts, dtype=np.int32)
        once, twice = (
            np.packbits(counts >= threshold).view(np.int64) for threshold in (1, 2)
        )
        yield pa.record_batch({"block": unique_blocks, "once": once, "twice": twice})


def _merged(sketches: DataFrame) -> DataFrame:
    """Merge partial sketches, keeping blocks with enough saturated counters to match a text."""
    preceding_window = (
        Window.partitionBy("block").orderBy("once").rowsBetween(*PRECEDING_FRAME)
    )
    repeated_bits = F.col("once").bitwiseAND(
        F.zeroifnull(F.bit_or("once").over(preceding_window))
    )
    return (
        sketches.withColumn("twice", F.col("twice").bitwiseOR(repeated_bits))
        .groupBy("block")
        .agg(F.bit_or("twice").alias("twice"))
        .where(F.bit_count("twice") >= _LANES)
    )


def find_duplicate_candidates(
    texts: DataFrame,
    fingerprints: DataFrame,
    num_rows: int,
    counters_per_text: float = 32,
) -> DataFrame:
    """Return the rows that may have duplicate text, with no false negatives.

    Both inputs hold the same `num_rows` rows with `doc_id` and `fingerprint`; `fingerprints` is
    cheaper to scan. Lowering `counters_per_text` shrinks the filter but adds false positives. If the
    filter is too large to broadcast, it is probed with the fingerprints alone and the texts are then
    filtered by candidate id, so this step never shuffles text at any scale.
    """
    counter_cols = _counter_positions(
        max(1, math.ceil(num_rows * counters_per_text / _COUNTERS_PER_BLOCK))
    )
    increments = fingerprints.withColumns(counter_cols).select(*counter_cols)
    bloom_filter = Lookup.of(
        _merged(
            increments.mapInArrow(
                _build_partial_sketches, "block long, once long, twice long"
            )
        )
    )
    all_saturated = F.col("twice").bitwiseAND(F.col("pattern")) == F.col("pattern")
    probe_df = (texts if bloom_filter.is_small else fingerprints).withColumns(
        counter_cols
    )
    candidates = bloom_filter.attach(
        probe_df, ["block"], "left_semi", where=all_saturated, sized_by=increments
    )
    return (
        candidates.drop(*counter_cols)
        if bloom_filter.is_small
        else prefilter_by_keys(texts, candidates.select("doc_id"))
    )


def first_ids(candidates: DataFrame) -> DataFrame:
    """For each `fingerprint` with multiple rows, collect the minimum `doc_id` per distinct `text`.

    Map-side partial aggregation ensures that each text is shuffled at most once per task.
    """
    return (
        candidates.groupBy("fingerprint", "text")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
        .groupBy("fingerprint")
        .agg(
            F.collect_set("first_id").alias("first_ids"),
            F.sum("copies").alias("copies"),
        )
        .where(F.col("copies") > 1)
        .drop("copies")
    )
