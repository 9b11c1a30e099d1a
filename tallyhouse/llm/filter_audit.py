"""Measure how document filters overlap and what each one removes under every filter order.

Each document gets a bitmask of the filters it fails. Mask counts are additive across any
partitioning of the flagged documents and are sufficient to evaluate every order. The text is
scanned twice regardless of the number of orders: once for masks and once for duplicate candidates.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate, permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.repeats import fingerprint, first_ids, find_duplicate_candidates
from tallyhouse.operators.lookup import Lookup
from tallyhouse.scratch import materialize_with_metrics

# The report has one row per step of each permutation: 35,280 rows per group at this limit.
MAX_FILTERS = 7
_STEPS_SCHEMA = (
    "array<struct<filter_order: string, step: int, own: long, applied: long>>"
)


def _text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def standard_filters() -> dict[str, Column]:
    """Return failure conditions on `text`: A short, B repetitive, C excess capitals, D symbols."""
    text = _text()
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), 0)
    n_words = F.size(words).cast("long")
    n_distinct = F.size(F.array_distinct(words)).cast("long")
    n_uppercase = F.regexp_count(text, F.lit("[A-Z]")).cast("long")
    return {
        "A": n_words < 100,
        "B": 100 * n_distinct < 80 * n_words,
        "C": 100 * n_uppercase > 10 * F.length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
    }


def flag_documents(
    documents: DataFrame,
    filters: Mapping[str, Column],
    group_col: str = "lang",
    counters_per_text: float = 32,
) -> DataFrame:
    """Return each row's `doc_id`, group (`part`) and `mask`, with bit i set if it fails filter i.

    One extra bit marks exact duplicates: a row with a smaller id, in any group, has the same
    `text`. A null text or group is treated as empty, and a null condition as a pass. Texts are
    compared in full. All rows are kept, including duplicates. Rows tied for the smallest id of
    their text pass the duplicate check, as do rows with a null id. Other columns are ignored, and
    empty input produces an empty result.
    """
    failure_bits = (
        F.coalesce(condition, F.lit(False)).cast("long") * (1 << bit)
        for bit, condition in enumerate(filters.values())
    )
    key_cols = ["doc_id", fingerprint(_text()).alias("fingerprint")]
    group_key = F.coalesce(F.col(group_col).cast("string"), F.lit("")).alias("part")
    masks, metrics = materialize_with_metrics(
        documents.select(
            *key_cols, group_key, sum(failure_bits, F.lit(0)).alias("mask")
        ),
        count=F.count("*"),
    )
    texts = documents.select(*key_cols, _text().alias("text"))
    candidates = find_duplicate_candidates(
        texts, masks, metrics["count"], counters_per_text
    )
    is_duplicate = F.coalesce(
        ~F.array_contains("first_ids", F.col("doc_id")), F.lit(False)
    )
    mask = F.col("mask") + is_duplicate.cast("long") * (1 << len(filters))
    flagged = Lookup.of(first_ids(candidates)).attach(masks, ["fingerprint"])
    return flagged.select("doc_id", "part", mask.alias("mask"))


def count_by_mask(flagged: DataFrame, labels: DataFrame) -> DataFrame:
    """Count all `documents`, and those labelled `good` or `toxic`, per `part` and `mask`.

    A document is good if any of its `labels` rows has `quality` = 1, and toxic if any has
    `toxic` = 1.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("good"),
        F.bool_or(F.col("toxic") == 1).alias("toxic"),
    )
    labelled = Lookup.of(doc_labels.where("good OR toxic")).attach(flagged, ["doc_id"])
    return labelled.groupBy("part", "mask").agg(
        F.count("*").alias("documents"),
        *(F.count_if(label).alias(label) for label in ("good", "toxic")),
    )


def _steps(filter_names: Sequence[str]) -> Iterator[dict]:
    """Yield each step of each order, with its filter bit (`own`) and running mask (`applied`)."""
    for order in map("".join, permutations(filter_names)):
        bits = [1 << filter_names.index(name) for name in order]
        for step, (filter_bit, applied_mask) in enumerate(
            zip(bits, accumulate(bits)), 1
        ):
            yield {
                "filter_order": order,
                "step": step,
                "own": filter_bit,
                "applied": applied_mask,
            }


def build_filter_order_report(
    counts: DataFrame, filter_names: Sequence[str]
) -> DataFrame:
    """Expand `count_by_mask` output into one row per `part`, `filter_order` and `step`.

    `filter_names` has one letter per mask bit. Steps with zero counts are included. Each row has
    the step's `filter` and counts of the documents that remain (`kept`), that it drops (`removed`),
    that fail it but were dropped earlier (`redundant`) and that fail only this filter
    (`unique_fails`). `good_lost` and `toxic_lost` count the labelled documents it drops. `shapley`
    sums `removed` over all orders: the filter's Shapley value times the number of orders.
    """
    if len(filter_names) > MAX_FILTERS or sorted(filter_names) != sorted(
        set("".join(filter_names))
    ):
        raise ValueError(
            f"name up to {MAX_FILTERS} filters, each by a letter of its own"
        )
    steps = F.from_json(F.lit(json.dumps(list(_steps(filter_names)))), _STEPS_SCHEMA)

    def sum_if(condition: Column, count_col: str = "documents") -> Column:
        return F.sum(F.when(condition, F.col(count_col)).otherwise(0))

    filter_name = F.substring("filter_order", F.col("step"), 1)
    mask, filter_bit, applied_mask = map(F.col, ("mask", "own", "applied"))
    fails_filter = mask.bitwiseAND(filter_bit) != 0
    is_removed = mask.bitwiseAND(applied_mask) == filter_bit
    return (
        counts.select("*", F.inline(steps))
        .groupBy("part", "filter_order", "step")
        .agg(
            sum_if(mask.bitwiseAND(applied_mask) == 0).alias("kept"),
            sum_if(is_removed).alias("removed"),
            sum_if(fails_filter & ~is_removed).alias("redundant"),
            sum_if(mask == filter_bit).alias("unique_fails"),
            sum_if(is_removed, "good").alias("good_lost"),
            sum_if(is_removed, "toxic").alias("toxic_lost"),
        )
        .withColumn(
            "shapley", F.sum("removed").over(Window.partitionBy("part", filter_name))
        )
        .withColumn("filter", filter_name)
    )


def audit_filters(
    documents: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, Column],
    dedup_filter_name: str = "E",
    group_col: str = "lang",
) -> DataFrame:
    """Run `build_filter_order_report` for `filters` plus an exact deduplication filter.

    See `flag_documents` and `count_by_mask` for edge cases. Empty input produces an empty result.
    """
    counts = count_by_mask(flag_documents(documents, filters, group_col), labels)
    return build_filter_order_report(counts, [*filters, dedup_filter_name])
