"""Predict which active accounts will have no postings next month."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_lit
from tallyhouse.marts.legs import posting_legs
from tallyhouse.periods import DateRange
from tallyhouse.scratch import materialize, materialize_with_metrics

# Task completion order affects the low-order bits of the weights. Round so that reruns match.
_WEIGHT_DECIMALS = 6


def _monthly_activity(postings: DataFrame, days: DateRange) -> DataFrame:
    days_to_month_end = F.datediff(F.last_day("oper_date"), "oper_date")
    day_bit = F.call_function("shiftleft", F.lit(1), days_to_month_end)
    return (
        posting_legs(postings.where(days.holds("oper_date")))
        .where(F.col("account_rk").isNotNull())
        .groupBy(F.trunc("oper_date", "month").alias("month"), "account_rk")
        .agg(
            F.count("*").alias("legs"),
            F.count_if(days_to_month_end < 7).alias("last_week_legs"),
            F.bit_count(F.bit_or(day_bit)).alias("active_days"),
            F.min(days_to_month_end).alias("idle_days"),
            F.max(F.dayofmonth("oper_date")).alias("days_until_last_leg"),
        )
    )


def _features() -> list[Column]:
    """Return features for an account's activity level and month-end inactivity relative to it."""
    missed_active_days = (
        F.col("idle_days") * (F.col("active_days") - 1) / F.col("days_until_last_leg")
    )
    return [
        F.log("legs"),
        F.log("active_days"),
        F.log1p("last_week_legs"),
        F.log1p("idle_days"),
        F.log1p(missed_active_days),
    ]


def _build_labelled_examples(activity: DataFrame, month: DateRange) -> DataFrame:
    """Return the accounts active in `month`, labelled `went_silent` if inactive the next month."""
    next_activity = activity.where(F.col("month") == date_lit(month.day_after))
    return (
        activity.where(F.col("month") == date_lit(month.first))
        .join(
            next_activity.select("account_rk", F.col("legs").alias("later")),
            "account_rk",
            "left",
        )
        .withColumn("went_silent", F.isnull("later"))
    )


def _fit_logistic_model(examples: DataFrame) -> Column:
    """Fit a logistic regression for `went_silent` and return its probability expression.

    Falls back to the smoothed base rate if all examples have the same label.
    """
    training_df, metrics = materialize_with_metrics(
        examples.select(
            array_to_vector(F.array(*_features())).alias("features"),
            F.col("went_silent").cast("double").alias("label"),
        ),
        accounts=F.count("*"),
        silent=F.count_if(F.col("label") == 1),
    )
    if metrics["silent"] in (0, metrics["accounts"]):
        return F.lit((metrics["silent"] + 1) / (metrics["accounts"] + 2))
    model = LogisticRegression(regParam=1e-3, tol=1e-5).fit(training_df)
    log_odds = F.lit(round(model.intercept, _WEIGHT_DECIMALS))
    for weight, feature in zip(model.coefficients.toArray(), _features(), strict=True):
        log_odds += round(float(weight), _WEIGHT_DECIMALS) * feature
    return 1 / (1 + F.exp(-log_odds))


def predict_dormancy(postings: DataFrame, month: DateRange) -> DataFrame:
    """Predict the `probability` that each account active in `month` has no postings the next month.

    The model trains on the previous month's features with labels from `month`, so no future data
    leaks into it. `went_silent` is the observed outcome for the next month, used for evaluation.
    """
    prev_month = DateRange.month_of(month.day_before)
    next_month = DateRange.month_of(month.day_after)
    activity = materialize(
        _monthly_activity(postings, DateRange(prev_month.first, next_month.last))
    )
    probability = _fit_logistic_model(_build_labelled_examples(activity, prev_month))
    return _build_labelled_examples(activity, month).select(
        "account_rk", "legs", "went_silent", probability.alias("probability")
    )
