"""Daily turnover: each account's credit and debit totals, in its currency and in roubles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.accounts import CREDIT, DEBIT, when_side
from tallyhouse.functions.dates import date_lit
from tallyhouse.functions.money import convert_to_roubles, total
from tallyhouse.marts.legs import posting_legs
from tallyhouse.marts.rates import quoted_rates
from tallyhouse.operators.sizing import (
    aggregate_by_key,
    repartition_by_key,
    tasks_for_inputs,
)
from tallyhouse.operators.spans import span_contains, version_spans
from tallyhouse.periods import DateRange


def day_totals(postings: DataFrame) -> DataFrame:
    """Sum `credit_amount` and `debet_amount` per `on_date` and `account_rk`.

    A side without amounts is null, not 0. Legs without an account produce one row per day, with
    null amounts. Each task aggregates map-side first, so a hot account adds little to the shuffle.
    """
    return _aggregate_totals_by_day(
        F.col("oper_date"), postings.where(F.col("oper_date").isNotNull())
    )


def _aggregate_totals_by_day(
    day: Column, postings: DataFrame, tasks: int | None = None
) -> DataFrame:
    amount = F.when(F.col("account_rk").isNotNull(), F.col("amount"))
    sides = {
        "credit_amount": when_side(CREDIT, amount),
        "debet_amount": when_side(DEBIT, amount),
    }
    legs = (
        posting_legs(postings)
        .withColumns(sides)
        .select("oper_date", "account_rk", *sides)
    )

    def sum_amounts(df: DataFrame) -> DataFrame:
        sums = (total(side).alias(side) for side in sides)
        return df.groupBy(day.alias("oper_date"), "account_rk").agg(*sums)

    totals = aggregate_by_key(legs, ["account_rk"], sum_amounts, tasks)
    return totals.withColumnRenamed("oper_date", "on_date")


def with_currencies(
    totals: DataFrame, accounts: DataFrame, days: DateRange, tasks: int | None = None
) -> DataFrame:
    """Add the `currency_rk` of the account versions valid on `on_date`, or null if none match."""
    spans = version_spans(accounts, days).select(
        F.col("account_rk").alias("_account"), "from_date", "currency_rk", "to_date"
    )

    # Keep one span per account, start date and currency: the longest, which covers the others.
    def keep_longest_spans(df: DataFrame) -> DataFrame:
        grouped = df.groupBy("_account", "from_date", "currency_rk")
        return grouped.agg(F.max("to_date").alias("to_date"))

    currencies = aggregate_by_key(spans, ["_account"], keep_longest_spans, tasks)
    if tasks:
        totals = repartition_by_key(totals, "account_rk", tasks)
        currencies = currencies.hint("shuffle_hash")
    join_condition = (F.col("account_rk") == F.col("_account")) & span_contains(
        "on_date"
    )
    return totals.join(currencies, join_condition, "left").select(
        *totals.columns, "currency_rk"
    )


def with_rates(df: DataFrame, rates: DataFrame, days: DateRange) -> DataFrame:
    """Join each `rate` quoted for the row's currency and date, or null if none match."""
    joined = df.join(quoted_rates(rates, days), ["currency_rk", "on_date"], "left")
    return joined.select(*df.columns, "rate")


def convert_totals_to_rub(
    totals: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    days: DateRange,
    tasks: int | None = None,
) -> DataFrame:
    """Convert `day_totals` to mart rows, partitioning the accounts across `tasks` if given.

    A missing version, missing rate or null rate converts at 1. Overlapping versions or rates
    produce one row per distinct result, which is how the balance job detects the conflict.
    """
    totals_with_rates = with_rates(
        with_currencies(totals, accounts, days, tasks), rates, days
    )

    def to_roubles(amount_col: str) -> Column:
        return convert_to_roubles(F.col(amount_col), F.col("rate")).alias(
            f"{amount_col}_rub"
        )

    return totals_with_rates.select(
        "on_date",
        "account_rk",
        "credit_amount",
        to_roubles("credit_amount"),
        "debet_amount",
        to_roubles("debet_amount"),
    ).distinct()


def daily_turnover(
    postings: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    days: DateRange,
    tasks: int | None = None,
) -> DataFrame:
    """Compute the turnover mart's rows for `days` in one scan of the postings.

    With `tasks`, each task holds only its partition of the accounts. Detecting hot accounts and
    summing their legs then take one scan each.
    """
    # With a literal date, the aggregation shuffles by account only and the join reuses the shuffle.
    day = date_lit(days.first) if len(days) == 1 else F.col("oper_date")
    totals = _aggregate_totals_by_day(
        day, postings.where(days.holds("oper_date")), tasks
    )
    return convert_totals_to_rub(totals, accounts, rates, days, tasks)


def estimate_turnover_tasks(
    postings: DataFrame, accounts: DataFrame, days: DateRange
) -> int | None:
    """Estimate the number of `tasks` needed to compute turnover for `days`."""
    return tasks_for_inputs(postings.where(days.holds("oper_date")), accounts)
