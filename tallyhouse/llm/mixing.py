"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of its documents in shuffled order, repeated for a few epochs. A document's
virtual finish time is its source's cumulative word count, including the document, divided by the
source's target. Sorting all queues by that time interleaves the sources so that every segment of
the stream has the target proportions, and the stream is truncated at the budget. See Demers, Keshav
and Shenker, "Analysis and simulation of a fair queueing algorithm" (1989).

A large document that straddles its source's target would push all later documents past the cutoff
(head-of-line blocking), so subsequent smaller documents that still fit are moved ahead of it.

All running totals are computed over range partitions, so no task sorts a whole source.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import join_by_id, deduplicate_by_id, word_count
from tallyhouse.operators.lookup import Lookup
from tallyhouse.operators.ordering import (
    PRECEDING_FRAME,
    UNBOUNDED_FRAME,
    RunningAggregate,
    number_rows,
    with_running_aggregates,
)
from tallyhouse.scratch import materialize, materialize_with_cleanup

# Adds a `weight` column to a DataFrame with one row per `source`.
Weighting = Callable[[DataFrame], DataFrame]

# How many documents after the one straddling a target are considered for the remaining gap.
MAX_GAP_CANDIDATES = 256


def weights_by_source(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Assign weights by source name. Unlisted sources and the null source get `default`."""

    def add_weights(sources: DataFrame) -> DataFrame:
        pairs = (
            F.lit(item)
            for name, weight in weights.items()
            for item in (name, float(weight))
        )
        weight_map = F.create_map(*pairs).cast("map<string,double>")
        return sources.withColumn(
            "weight", F.coalesce(weight_map[F.col("source")], F.lit(default))
        )

    return add_weights


def cyclic_weights(pattern: Sequence[float]) -> Weighting:
    """Assign weights from `pattern` round-robin to the sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = number_rows(sources, [F.asc_nulls_last("source")], "number")
        index = ((F.col("number") - 1) % len(pattern)).cast("int")
        weight = F.get(F.lit([float(weight) for weight in pattern]), index)
        return numbered.withColumn("weight", weight).drop("number")

    return add_weights


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of `budget_share` of all words, up to `max_epochs` copies per document."""

    weighting: Weighting
    budget_share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget_share < 0 or self.max_epochs < 1:
            raise ValueError(
                "the budget must not be negative, and one epoch is the least"
            )


def _allocate_source_budgets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's capacity by weight.

    Uses water-filling: sources are exhausted in order of capacity per unit weight. Assuming the
    first k are exhausted gives a lower bound on the words per unit weight that the rest must
    supply, and the correct k gives the largest of these bounds.
    """
    capacity = F.col("source_size") * max_epochs
    weight = F.col("weight")
    running_totals = with_running_aggregates(
        sources.where(weight > 0),
        [],
        [capacity / weight, "source"],
        dry_supply=RunningAggregate(F.sum, capacity, PRECEDING_FRAME),
        dry_weight=RunningAggregate(F.sum, weight, PRECEDING_FRAME),
        all_weight=RunningAggregate(F.sum, weight, UNBOUNDED_FRAME),
    ).fillna(0, ["dry_supply", "dry_weight"])
    bound = F.try_divide(
        budget - F.col("dry_supply"), F.col("all_weight") - F.col("dry_weight")
    )
    (words_per_weight,) = running_totals.agg(F.max(bound)).first()
    fair_share = F.greatest(weight, F.lit(0.0)) * (words_per_weight or 0.0)
    return sources.withColumn("target", F.least(capacity.cast("double"), fair_share))


def _with_cumulative_words(documents: DataFrame, seed: int) -> DataFrame:
    """Add `queued`: the cumulative word count per `queue`, including the current document."""
    size = F.col("size")
    cumulative_words = F.col("queued")
    sort_keys = ["lot", "doc_id"]
    hashed = documents.withColumn("lot", F.xxhash64("doc_id", F.lit(seed)))
    word_sum = RunningAggregate(F.sum, size)
    row_count = RunningAggregate(F.sum, F.lit(1))
    shuffled = materialize(
        with_running_aggregates(
            hashed, ["queue"], sort_keys, queued=word_sum, place=row_count
        )
    )

    last_epoch_words = F.floor("target") % F.col("source_size")
    over_target = cumulative_words > last_epoch_words
    gap = last_epoch_words - (cumulative_words - size)
    max_pos = (F.col("place") + MAX_GAP_CANDIDATES).alias("reach")
    gaps = Lookup.of(
        shuffled.where(over_target & (gap > 0)).select(
            "queue", gap.alias("gap"), max_pos
        )
    )

    def first_fit(acc: Column, doc: Column) -> Column:
        remaining = acc["room"] - doc["size"]
        selected = F.array_append(acc["at"], doc["queued"])
        return F.when(
            remaining >= 0, F.struct(remaining.alias("room"), selected.alias("at"))
        ).otherwise(acc)

    initial = F.struct(
        F.col("gap").alias("room"), F.array().cast("array<long>").alias("at")
    )
    candidates = F.sort_array(F.collect_list(F.struct(cumulative_words, size)))
    gap_fillers = Lookup.of(
        gaps.attach(
            shuffled.where(over_target),
            ["queue"],
            "inner",
            where=F.expr("place <= reach"),
        )
        .groupBy("queue", "gap")
        .agg(F.aggregate(candidates, initial, first_fit).alias("filling"))
        .select(
            "queue",
            F.explode("filling.at").alias("queued"),
            F.lit(True).alias("fills_gap"),
        )
    )
    flagged = gap_fillers.attach(shuffled, ["queue", "queued"])
    prioritized = flagged.withColumn("waits", over_target & F.isnull("fills_gap")).drop(
        "queued", "fills_gap"
    )
    return with_running_aggregates(
        prioritized, ["queue"], ["waits", *sort_keys], queued=word_sum
    )


def _build_mix_plan(documents: DataFrame, config: MixConfig) -> DataFrame:
    # The prefix keeps the null source's queue key from colliding with that of a named source.
    queue_key = F.coalesce(F.concat(F.lit("+"), "source"), F.lit("-")).alias("queue")
    size = F.col("size")
    n_words = word_count(F.col("text"))
    sizes = materialize(documents.select("doc_id", "source", n_words.alias("size")))
    totals = materialize(sizes.groupBy("source").agg(F.sum(size).alias("source_size")))
    budget = config.budget_share * (totals.agg(F.sum("source_size")).first()[0] or 0)
    sources = _allocate_source_budgets(
        config.weighting(totals), budget, config.max_epochs
    )
    targets = Lookup.of(sources.select(queue_key, "source_size", "target"))
    with_targets = targets.attach(sizes.select("*", queue_key), ["queue"])

    eligible = with_targets.where((size > 0) & (F.col("target") > 0))
    cumulative_words = F.col("epoch") * F.col("source_size") + F.col("queued")
    copies = (
        _with_cumulative_words(eligible, config.seed)
        .withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(config.max_epochs - 1)))
        )
        .select("doc_id", size, (cumulative_words / F.col("target")).alias("finish"))
    )
    stream = with_running_aggregates(
        materialize(copies), [], ["finish", "doc_id"], end=RunningAggregate(F.sum, size)
    )
    selected = (
        stream.where(F.col("end") <= budget)
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.col("end") - size)).alias("offsets"))
    )
    offsets = F.coalesce("offsets", F.array())
    return (
        with_targets.drop("queue")
        .join(selected, "doc_id", "left")
        .withColumn("offsets", offsets)
    )


def plan_mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how often and where each document appears in the mixed stream.

    Reads only `doc_id`, `source` and the full, untruncated `text`. Returns one row per document
    with its `doc_id`, `source` and `size` in words, its source's `source_size` and `target`, and
    `offsets`: the starting word offset of each copy, empty if the document is not selected. Empty
    input returns no rows.

    A null source is treated like any other source. Documents with no words and sources with no
    weight are never selected. Ties in finish time are broken by id, so results are deterministic
    regardless of partitioning. Rows with a null id are dropped, and rows that share an id are
    deduplicated by keeping the greatest text.
    """
    documents = deduplicate_by_id(
        documents.select("doc_id", "source", "text"), "doc_id", "text"
    )
    return materialize_with_cleanup(
        documents.sparkSession, lambda: _build_mix_plan(documents, config)
    )


def mix_sources(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mix described by `plan_mix`: one row per document copy, with all input columns.

    `epoch` is the zero-based index of the copy, and sorting by `mix_offset` gives the training
    order. Existing columns with these names are replaced.
    """
    documents = deduplicate_by_id(
        documents.drop("epoch", "mix_offset"), "doc_id", "text"
    )
    plan = materialize_with_cleanup(
        documents.sparkSession, lambda: _build_mix_plan(documents, config)
    )
    copies = Lookup.of(
        plan.select("doc_id", F.posexplode("offsets").alias("epoch", "mix_offset"))
    )
    return join_by_id(documents, copies, "doc_id", "inner")
