"""Daily exchange rates.

Exploding the rate versions into daily rows turns a range join into an equi-join. The result has
about one row per currency and day, which is small enough for Spark to broadcast automatically.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.validity import VALID_FROM, is_valid_on
from tallyhouse.operators.spans import explode_days, version_spans
from tallyhouse.periods import DateRange, collect_distinct_dates


def _latest_rate_agg() -> Column:
    return F.max(F.struct(VALID_FROM, "reduced_cource"))["reduced_cource"].alias("rate")


def quoted_rates(rates: DataFrame, days: DateRange) -> DataFrame:
    """Return every distinct `rate` valid per `currency_rk` and `on_date`, including null rates."""
    daily_rates = explode_days(version_spans(rates, days))
    return daily_rates.select(
        "currency_rk", "on_date", F.col("reduced_cource").alias("rate")
    ).distinct()


def effective_rates(rates: DataFrame, days: DateRange) -> DataFrame:
    """Return the latest non-null `rate` per `currency_rk` and `on_date`; ties take the highest."""
    non_null_rates = rates.where(F.col("reduced_cource").isNotNull())
    daily_rates = explode_days(version_spans(non_null_rates, days))
    return daily_rates.groupBy("currency_rk", "on_date").agg(_latest_rate_agg())


def seed_rates(rates: DataFrame, seed_date: date) -> DataFrame:
    """Return the latest `rate` per `currency_rk` valid on the seed date, even if it is null."""
    return (
        rates.where(is_valid_on(seed_date))
        .groupBy("currency_rk")
        .agg(_latest_rate_agg())
    )


def days_with_changed_rates(
    old: DataFrame, new: DataFrame, days: DateRange
) -> list[date]:
    """Return the dates on which two snapshots of the rate table differ for any currency."""
    combined_rates = quoted_rates(old, days).unionByName(quoted_rates(new, days))
    changed_rates = (
        combined_rates.groupBy(*combined_rates.columns)
        .count()
        .where(F.col("count") == 1)
    )
    return collect_distinct_dates(changed_rates, "on_date")
