"""Daily leg count forecasts per ledger account, used to detect incomplete deliveries."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_lit
from tallyhouse.periods import DateRange
from tallyhouse.scratch import materialize


def _is_month_end(day: date) -> bool:
    return day == DateRange.month_of(day).last


@dataclass(frozen=True)
class BankSeasonality:
    """Bank-wide baseline volume per weekday, with a month-end multiplier."""

    by_weekday: tuple[float, ...]
    month_end_factor: float

    @classmethod
    def fit(cls, volumes: Mapping[date, int], period: DateRange) -> BankSeasonality:
        """Fit to daily volumes, using medians so that holidays do not lower the baseline."""
        if len(period) < 7:
            raise ValueError("learning the weekly pattern takes at least a week")
        by_weekday = tuple(
            median(volumes.get(day, 0) for day in period if day.weekday() == weekday)
            for weekday in range(7)
        )
        month_ends = list(filter(_is_month_end, period))
        baseline = sum(by_weekday[day.weekday()] for day in month_ends)
        observed = sum(volumes.get(day, 0) for day in month_ends)
        return cls(by_weekday, observed / baseline if baseline else 1.0)

    def expected(self, day: date) -> float:
        return self.by_weekday[day.weekday()] * (
            self.month_end_factor if _is_month_end(day) else 1.0
        )


def _poisson_median(mean: Column) -> Column:
    """Approximate the Poisson median, which minimizes absolute error and is 0 for rare events."""
    return (
        F.when(mean > 0.5, F.floor(mean + 1 / 3 - 0.02 / mean))
        .otherwise(0)
        .cast("double")
    )


def forecast_legs(
    leg_counts: DataFrame, history: DateRange, horizon: DateRange
) -> DataFrame:
    """Return actual, historical mean and forecast legs per ledger account and day of `horizon`.

    The forecast is the ledger account's share of all legs in `history` times the expected volume
    from `BankSeasonality`. Pooling seasonality avoids overfitting on small ledger accounts.
    """
    keys = ["ledger_account", "on_date"]
    daily_counts = materialize(
        leg_counts.where(F.col("ledger_account").isNotNull())
        .where(history.holds("on_date") | horizon.holds("on_date"))
        .groupBy(*keys)
        .agg(F.sum("legs").alias("legs"))
    )
    history_counts = daily_counts.where(history.holds("on_date"))
    volumes = dict(history_counts.groupBy("on_date").agg(F.sum("legs")).collect())
    seasonality = BankSeasonality.fit(volumes, history)
    total_legs = max(sum(volumes.values()), 1)

    def daily_factor_struct(day: date) -> Column:
        factor = F.lit(seasonality.expected(day) / total_legs)
        return F.struct(date_lit(day).alias("on_date"), factor.alias("per_past_leg"))

    return (
        history_counts.groupBy("ledger_account")
        .agg(F.sum("legs").alias("past_legs"))
        .select("*", F.inline(F.array(*map(daily_factor_struct, horizon))))
        .join(daily_counts, keys, "left")
        .select(
            *keys,
            F.coalesce("legs", F.lit(0)).alias("actual_legs"),
            (F.col("past_legs") / len(history)).alias("baseline_legs"),
            _poisson_median(F.col("past_legs") * F.col("per_past_leg")).alias(
                "forecast_legs"
            ),
        )
    )
