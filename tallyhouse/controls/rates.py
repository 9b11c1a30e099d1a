"""Data quality checks for exchange rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.accounts import ROUBLE_CODES
from tallyhouse.functions.dates import date_lit, explode_date_range
from tallyhouse.marts.rates import quoted_rates
from tallyhouse.operators.spans import merge_adjacent
from tallyhouse.periods import DateRange


def find_coverage_issues(
    currencies: DataFrame,
    rates: DataFrame,
    leg_counts: DataFrame,
    date_range: DateRange,
) -> DataFrame:
    """Return date ranges with missing or conflicting foreign currency rates, and their leg counts.

    The turnover mart defaults missing rates to 1 and produces multiple rows for conflicting rates.
    """
    key_cols = ["currency_rk", "on_date"]
    total_legs = F.sum("legs").alias("legs")
    is_rouble = F.col("currency_code").isin(*map(str, ROUBLE_CODES))
    foreign_currency_days = (
        currencies.where(F.col("currency_rk").isNotNull())
        .groupBy("currency_rk")
        .agg(F.count_if(is_rouble).alias("rouble_rows"))
        .where(F.col("rouble_rows") == 0)
        .withColumn(
            "on_date",
            explode_date_range(date_lit(date_range.first), date_lit(date_range.last)),
        )
    )
    quote_counts = (
        quoted_rates(rates, date_range)
        .groupBy(*key_cols)
        .agg(F.count("rate").alias("quotes"))
    )
    daily_leg_counts = leg_counts.groupBy(*key_cols).agg(total_legs)
    status = F.when(F.col("quotes") == 0, "missing").when(
        F.col("quotes") > 1, "conflicting"
    )
    issue_days = (
        foreign_currency_days.join(quote_counts, key_cols, "left")
        .join(daily_leg_counts, key_cols, "left")
        .fillna(0, ["quotes", "legs"])
        .withColumns(
            {
                "status": status,
                "from_date": F.col("on_date"),
                "to_date": F.col("on_date"),
            }
        )
        .where(F.col("status").isNotNull())
    )
    issue_intervals = merge_adjacent(
        issue_days, "currency_rk", ["status"], [total_legs]
    )
    return issue_intervals.select(
        "currency_rk", "from_date", "to_date", "status", "legs"
    )
