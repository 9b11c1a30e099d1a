"""Anomaly scoring of postings for audit review.

The model is a set of histograms. For each feature, it estimates the frequency of each value given
the debited ledger account. A feature's surprisal is the negative logarithm of that frequency, and a
posting's score is the sum of its surprisals, so every score can be broken down by feature.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import is_weekend, intervals_since_epoch
from tallyhouse.marts.legs import lag_days, require_arrival_times
from tallyhouse.operators.lookup import Lookup
from tallyhouse.scratch import materialize

FEATURES = ("pair", "amount", "imbalance", "timing")

# Smoothing weight of the bank-wide prior, as a pseudo-count of postings per ledger account.
_PRIOR_POSTINGS = 20
_UNKNOWN_BUCKET = -1_000_000


def _signed_log_bucket(value: Column) -> Column:
    """Bucket a value on a signed log2 scale, mapping 0 to bucket 0."""
    value = value.cast("double")
    return F.signum(value) * F.ceil(F.log2(1 + F.abs(value)))


def _feature_columns() -> dict[str, Column]:
    debit = F.col("debet_amount_rub")
    credit = F.col("credit_amount_rub")
    max_amount = F.greatest(F.abs(debit), F.abs(credit), F.lit(1)).cast("double")
    imbalance_pct = F.floor(100 * F.abs(debit - credit).cast("double") / max_amount)
    time_bucket = F.pmod(
        intervals_since_epoch("received_at", timedelta(hours=4)), F.lit(6)
    )
    features = {
        "context": F.col("debet_ledger"),
        "pair": F.col("credit_ledger"),
        "amount": _signed_log_bucket(debit),
        "imbalance": _signed_log_bucket(imbalance_pct),
        "timing": _signed_log_bucket(lag_days()) * 100
        + is_weekend("oper_date").cast("int") * 10
        + time_bucket,
    }
    return {
        name: F.coalesce(value.cast("int"), F.lit(_UNKNOWN_BUCKET))
        for name, value in features.items()
    }


def _build_surprisal_lookup(features_df: DataFrame) -> Lookup:
    """Build a lookup of surprisal (`surprise`) by feature (`trait`), `value` and `context`.

    Counts are leave-one-out, so a posting cannot lower its own score. Ledger accounts have five
    digits and the other features have few buckets, which bounds the window partition sizes.
    """
    counts = features_df.unpivot("context", list(FEATURES), "trait", "value")
    counts = counts.groupBy("trait", "context", "value").count()

    def leave_one_out_count(*partition_cols: str) -> Column:
        return F.sum("count").over(Window.partitionBy("trait", *partition_cols)) - 1

    prior = (leave_one_out_count("value") + 1) / features_df.count()
    likelihood = (F.col("count") - 1 + _PRIOR_POSTINGS * prior) / (
        leave_one_out_count("context") + _PRIOR_POSTINGS
    )
    return Lookup.of(
        counts.withColumn("surprise", F.abs(F.log(likelihood))).drop("count")
    )


def score_postings(valued_postings: DataFrame) -> DataFrame:
    """Add feature surprisals, their sum (`anomaly_score`) and the top feature (`main_reason`)."""
    require_arrival_times(valued_postings)
    scored = features_df = materialize(valued_postings.withColumns(_feature_columns()))
    model = _build_surprisal_lookup(features_df)
    for feature in FEATURES:
        feature_lookup = model.where(F.col("trait") == feature).select(
            "context",
            F.col("value").alias(feature),
            F.col("surprise").alias(f"{feature}_surprise"),
        )
        scored = feature_lookup.attach(
            scored, ["context", feature], "inner", sized_by=features_df
        )

    surprisals = [F.col(f"{feature}_surprise") for feature in FEATURES]
    labelled_surprisals = (
        F.struct(surprisal.alias("surprise"), F.lit(feature).alias("trait"))
        for surprisal, feature in zip(surprisals, FEATURES, strict=True)
    )
    return scored.select(
        *valued_postings.columns,
        *surprisals,
        sum(surprisals).alias("anomaly_score"),
        F.greatest(*labelled_surprisals)["trait"].alias("main_reason"),
    )
