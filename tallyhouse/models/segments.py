"""Account segmentation by usage."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.accounts import DEBIT
from tallyhouse.functions.dates import is_weekend
from tallyhouse.marts.legs import posting_legs
from tallyhouse.scratch import materialize


def usage_profiles(postings: DataFrame) -> DataFrame:
    """Return each account's leg count, distinct counterparties, and debit and weekend shares."""
    total_legs = F.sum("legs")
    return (
        posting_legs(postings.where(F.col("oper_date").isNotNull()))
        .where(F.col("account_rk").isNotNull())
        .groupBy("account_rk", "counter_account_rk")
        .agg(
            F.count("*").alias("legs"),
            F.count_if(F.col("side") == DEBIT).alias("debits"),
            F.count_if(is_weekend("oper_date")).alias("weekend_legs"),
        )
        .groupBy("account_rk")
        .agg(
            total_legs.alias("legs"),
            F.count("counter_account_rk").alias("counterparties"),
            (F.sum("debits") / total_legs).alias("debit_share"),
            (F.sum("weekend_legs") / total_legs).alias("weekend_share"),
        )
    )


def _standardize_features(profiles: DataFrame) -> list[Column]:
    """Scale the usage features to zero mean and unit variance, dropping constant features."""
    features = [
        F.log("legs"),
        F.log1p("counterparties"),
        F.col("debit_share"),
        F.col("weekend_share"),
    ]
    stats = profiles.agg(
        *(F.struct(F.avg(x), F.stddev_pop(x), F.min(x) < F.max(x)) for x in features)
    ).first()
    return [
        (feature - mean) / stddev
        for feature, (mean, stddev, has_variance) in zip(features, stats, strict=True)
        if has_variance
    ]


def segment_accounts(
    postings: DataFrame, num_segments: int = 6, seed: int = 0
) -> DataFrame:
    """Return `usage_profiles` with each account's k-means cluster as `segment`."""
    profiles = materialize(usage_profiles(postings).sortWithinPartitions("account_rk"))
    features = _standardize_features(profiles)
    if not features:
        return profiles.withColumn("segment", F.lit(0))
    features_df = profiles.withColumn("features", array_to_vector(F.array(*features)))
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=5e-3, predictionCol="segment"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
