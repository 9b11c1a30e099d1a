"""Model queries on a ledger snapshot. The quarter's last month is held out for evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import LAST_MONTH, QUARTER
from tallyhouse.marts.legs import Valuation
from tallyhouse.models import anomalies, dormancy, segments, suggestions, volume
from tallyhouse.periods import DateRange
from tallyhouse.sources.ledger import Ledger


def ledger_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each ledger account's daily leg count for March from January and February."""
    ledger = Ledger.in_folder(spark, data_dir)
    legs = Valuation.of(ledger, QUARTER).leg_counts(ledger.postings)
    return volume.forecast_legs(
        legs, DateRange(QUARTER.first, LAST_MONTH.day_before), LAST_MONTH
    )


def account_dormancy_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each account active in February becomes dormant in March."""
    february = DateRange.month_of(LAST_MONTH.day_before)
    predictions = dormancy.predict_dormancy(
        Ledger.in_folder(spark, data_dir).postings, february
    )
    return predictions.withColumnRenamed("legs", "february_legs")


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into six segments by usage."""
    return segments.segment_accounts(Ledger.in_folder(spark, data_dir).postings)


def counter_account_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the top three credit accounts per debit account, based on postings before March."""
    postings = Ledger.in_folder(spark, data_dir).postings
    return suggestions.suggest_credit_accounts(postings, LAST_MONTH.first)


def posting_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each posting from its ledger accounts, amounts and timing."""
    ledger = Ledger.in_folder(spark, data_dir)
    return anomalies.score_postings(
        Valuation.of(ledger).valued_postings(ledger.postings)
    )
