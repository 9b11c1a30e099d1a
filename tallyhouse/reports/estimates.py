"""Approximate aggregates from mergeable sketches, with a fixed shuffle size per group."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import explode_date_range
from tallyhouse.marts.legs import posting_legs
from tallyhouse.operators.lookup import Lookup
from tallyhouse.operators.ordering import exact_percentiles
from tallyhouse.scratch import materialize

PERCENTILES = {"p50_rub": 50, "p90_rub": 90, "p99_rub": 99}

# 2**15 HyperLogLog registers give a standard error of about 0.6%.
_DISTINCT_SKETCH_BITS = 15
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# Counters per top-k item, enough to keep the count error below 10% of the minimum reported count.
_COUNTERS_PER_RESULT = 45
# Pre-aggregate the scan tasks' sketches in this many groups to avoid merging them all in one task.
_SKETCH_MERGE_GROUPS = 512


def estimate_active_accounts(postings: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and month-to-date counts of distinct active accounts.

    Builds one HyperLogLog sketch per day and merges the daily sketches for the longer periods.
    """
    account_sketch = F.hll_union(
        F.hll_sketch_agg("debet_account_rk", _DISTINCT_SKETCH_BITS),
        F.hll_sketch_agg("credit_account_rk", _DISTINCT_SKETCH_BITS),
    )
    daily_sketches = (
        postings.where(F.col("oper_date").isNotNull())
        .groupBy(F.col("oper_date").alias("day"))
        .agg(F.count("*").alias("postings"), account_sketch.alias("sketch"))
    )
    week_end = F.date_add("day", 6)
    month_end = F.last_day("day")

    def estimate_distinct_accounts(window_end: Column) -> Column:
        sketch_in_window = F.when(F.col("oper_date") <= window_end, F.col("sketch"))
        return F.hll_sketch_estimate(F.hll_union_agg(sketch_in_window))

    return (
        daily_sketches.withColumn(
            "oper_date", explode_date_range("day", F.greatest(week_end, month_end))
        )
        .groupBy("oper_date")
        .agg(
            F.sum(F.when(F.col("oper_date") == F.col("day"), F.col("postings"))).alias(
                "postings"
            ),
            estimate_distinct_accounts(F.col("day")).alias("day_accounts"),
            estimate_distinct_accounts(week_end).alias("week_accounts"),
            estimate_distinct_accounts(month_end).alias("month_accounts"),
        )
        .where(F.col("postings").isNotNull())
    )


def estimate_amount_quantiles(valued_legs: DataFrame) -> DataFrame:
    """Compute the min, max and approximate rouble amount percentiles per ledger account and side.

    The sketch operates on doubles, so a second pass maps each estimate back to its exact amount.
    Groups where precision loss makes that mapping ambiguous fall back to exact percentiles.
    """
    keys = ["ledger_account", "side"]
    amount = F.col("amount_rub")
    valid_legs = valued_legs.where(
        F.isnotnull("ledger_account") & F.isnotnull("amount")
    )
    legs = materialize(
        valid_legs.select(*keys, amount, amount.cast("double").alias("rough"))
    )
    probabilities = [percent / 100 for percent in PERCENTILES.values()]
    approx_quantiles = F.percentile_approx("rough", probabilities, _QUANTILE_ACCURACY)
    estimates = Lookup.of(legs.groupBy(*keys).agg(approx_quantiles.alias("estimates")))

    candidates = {
        name: F.when(F.col("rough") == F.col("estimates")[index], amount)
        for index, name in enumerate(PERCENTILES)
    }
    summary = materialize(
        estimates.attach(legs, keys, "inner")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("legs"),
            F.min(amount).alias("min_rub"),
            *(F.min(col).alias(name) for name, col in candidates.items()),
            F.max(amount).alias("max_rub"),
            F.greatest(*(F.min(col) < F.max(col) for col in candidates.values())).alias(
                "blurred"
            ),
        )
    )
    resolved = summary.where(~F.col("blurred"))
    ambiguous = summary.where("blurred").drop(*PERCENTILES)
    if ambiguous.isEmpty():
        return resolved.drop("blurred")
    ambiguous_legs = Lookup.of(ambiguous).attach(legs, keys, "left_semi")
    exact = exact_percentiles(ambiguous_legs, keys, "amount_rub", **PERCENTILES).drop(
        "value_count"
    )
    return resolved.unionByName(ambiguous.join(exact, keys)).drop("blurred")


def estimate_frequent_accounts(
    postings: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find accounts with at least `min_share` of all debit or credit legs, in a single scan.

    The threshold is lowered by 10% so that sketch error cannot cause false negatives.
    """
    threshold = 0.9 * min_share
    k = math.ceil(1 / threshold)
    num_counters = k * _COUNTERS_PER_RESULT
    partial_sketch = F.expr(f"approx_top_k_accumulate(account_rk, {num_counters})")
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {k})"
    )
    return (
        posting_legs(postings)
        .where(F.col("account_rk").isNotNull())
        .withColumn(
            "relay", F.pmod(F.spark_partition_id(), F.lit(_SKETCH_MERGE_GROUPS))
        )
        .groupBy("side", "relay")
        .agg(partial_sketch.alias("sketch"), F.count("*").alias("postings"))
        .groupBy("side")
        .agg(top_k.alias("top"), F.sum("postings").alias("side_postings"))
        .select(
            "side",
            F.inline("top").alias("account_rk", "estimated_postings"),
            "side_postings",
        )
        .where(F.col("estimated_postings") >= threshold * F.col("side_postings"))
    )
