"""Balance history reports.

All reports take `balance_spans` as input, so their cost scales with the number of days an account
had activity rather than the number of days it existed.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_lit
from tallyhouse.functions.money import (
    as_money,
    convert_currency,
    convert_to_roubles,
    zero_if_null,
    multiply_by_count,
    total,
)
from tallyhouse.marts.rates import effective_rates
from tallyhouse.operators.spans import (
    explode_days,
    split_by_month,
    merge_adjacent,
    explode_selected_days,
    span_days,
)
from tallyhouse.periods import DateRange
from tallyhouse.scratch import materialize


def get_top_accounts(spans: DataFrame, day: date, top_n: int = 10) -> DataFrame:
    """Return each ledger account's largest absolute balances on `day` and their share of total."""
    abs_balance = F.abs("balance_out_rub")
    balances = materialize(
        explode_selected_days(spans, [day])
        .where(F.col("ledger_account").isNotNull() & (abs_balance > 0))
        .select("ledger_account", "account_rk", "balance_out_rub")
    )
    totals = balances.groupBy("ledger_account").agg(
        F.sum(abs_balance).cast("double").alias("whole")
    )
    rank_window = Window.partitionBy("ledger_account").orderBy(
        abs_balance.desc(), "account_rk"
    )
    # Spark applies the top-N limit in each task before the shuffle, so skewed keys are safe.
    ranked = balances.withColumn("position", F.row_number().over(rank_window))
    return (
        ranked.where(F.col("position") <= top_n)
        .join(totals, "ledger_account")
        .withColumn("share", abs_balance.cast("double") / F.col("whole"))
        .select("ledger_account", "position", "account_rk", "balance_out_rub", "share")
    )


def _aggregate_spans_by_day(
    spans: DataFrame, key: str, **measures: Column
) -> DataFrame:
    """Sum `measures` by `key` and date range, then explode each range into one row per day."""
    sums = (F.sum(measure).alias(name) for name, measure in measures.items())
    return explode_days(spans.groupBy(key, "from_date", "to_date").agg(*sums))


def compute_trial_balance(spans: DataFrame) -> DataFrame:
    """Compute rouble turnover and closing balance per day and ledger account."""
    daily_totals = _aggregate_spans_by_day(
        spans.where(F.col("ledger_account").isNotNull()),
        "ledger_account",
        accounts=F.lit(1),
        debits=F.col("debet_amount_rub"),
        credits=F.col("credit_amount_rub"),
        balances=F.col("balance_out_rub"),
    )
    is_span_start = F.col("on_date") == F.col("from_date")
    return daily_totals.groupBy("on_date", "ledger_account").agg(
        F.sum("accounts").alias("accounts"),
        zero_if_null(total(F.when(is_span_start, F.col("debits")))).alias(
            "debet_amount_rub"
        ),
        zero_if_null(total(F.when(is_span_start, F.col("credits")))).alias(
            "credit_amount_rub"
        ),
        zero_if_null(total("balances")).alias("balance_out_rub"),
    )


def compute_currency_positions(
    spans: DataFrame, rates: DataFrame, days: DateRange
) -> DataFrame:
    """Compute assets, liabilities and the net position per day and currency."""
    balance = F.col("balance_out")
    daily_balances = _aggregate_spans_by_day(
        spans.where(F.col("currency_rk").isNotNull() & balance.isNotNull()),
        "currency_rk",
        assets=F.when(F.col("sign") == 1, balance),
        liabilities=F.when(F.col("sign") == -1, balance),
    )
    net_position = F.col("assets") - F.col("liabilities")
    return (
        daily_balances.groupBy("on_date", "currency_rk")
        .agg(
            *(
                zero_if_null(total(side)).alias(side)
                for side in ("assets", "liabilities")
            )
        )
        .join(effective_rates(rates, days), ["on_date", "currency_rk"], "left")
        .withColumn("net_position", as_money(net_position))
        .withColumn("net_position_rub", convert_to_roubles(net_position, F.col("rate")))
        .drop("rate")
    )


def compute_revaluation(
    spans: DataFrame, rates: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Revalue balances at each day's rates and compute the difference from rouble carrying value.

    Balances whose currency has no rate on that day cannot be revalued and are excluded.
    """
    balances = explode_selected_days(
        spans.where(F.col("balance_out").isNotNull()), days
    )
    return (
        balances.join(
            effective_rates(rates, DateRange.spanning(days)), ["on_date", "currency_rk"]
        )
        .select(
            "on_date",
            "account_rk",
            "currency_rk",
            "balance_out",
            "balance_out_rub",
            "rate",
        )
        .withColumn(
            "revalued_rub", convert_currency(F.col("balance_out"), F.col("rate"))
        )
        .withColumn(
            "difference", as_money(F.col("revalued_rub") - F.col("balance_out_rub"))
        )
    )


def compute_monthly_averages(spans: DataFrame) -> DataFrame:
    """Compute the average, minimum, maximum and last daily rouble balance per account and month."""
    balance = F.col("balance_out_rub")
    days = F.sum(span_days())
    earliest_peak = F.min(F.struct((-balance).alias("lowness"), "from_date"))
    return (
        split_by_month(spans.where(balance.isNotNull()))
        .groupBy("account_rk", "month_start")
        .agg(
            days.cast("int").alias("days"),
            (
                F.sum(multiply_by_count(balance, span_days())).cast("double") / days
            ).alias("average_rub"),
            F.min(balance).alias("min_rub"),
            F.max(balance).alias("max_rub"),
            earliest_peak["from_date"].alias("max_date"),
            F.max_by(balance, "to_date").alias("last_rub"),
        )
    )


def find_unchanged_intervals(spans: DataFrame) -> DataFrame:
    """Return the maximal date ranges in which an account's currency and balances are unchanged."""
    tracked_cols = ["currency_rk", "balance_out", "balance_out_rub"]
    intervals = merge_adjacent(spans, "account_rk", tracked_cols)
    return intervals.select("account_rk", "from_date", "to_date", *tracked_cols)


def find_negative_balance_periods(spans: DataFrame, end_date: date) -> DataFrame:
    """Return contiguous periods of negative balance. `end_date` is the last day of the history."""
    lowest = F.min(F.struct("balance_out", "from_date")).alias("lowest")
    periods = merge_adjacent(
        spans.where(F.col("balance_out") < 0), "account_rk", totals=[lowest]
    )
    return periods.select(
        "account_rk",
        "from_date",
        "to_date",
        span_days().alias("days"),
        F.col("lowest.balance_out").alias("lowest_balance"),
        F.col("lowest.from_date").alias("lowest_date"),
        (F.col("to_date") == date_lit(end_date)).alias("ongoing"),
    )


def find_dropped_balances(spans: DataFrame, end_date: date) -> DataFrame:
    """Find non-zero balances that are dropped without an offsetting posting.

    This happens when an account closes, has a validity gap or changes to an unknown type.
    """
    account_window = Window.partitionBy("account_rk").orderBy("from_date")
    days_to_next = F.datediff(F.lead("from_date").over(account_window), "to_date")
    reason = (
        F.when(days_to_next.isNull(), "closed")
        .when(days_to_next > 1, "gap")
        .when(F.lead("sign").over(account_window).isNull(), "unknown_type")
    )
    is_nonzero = (F.col("balance_out") != 0) | (F.col("balance_out_rub") != 0)
    return (
        spans.withColumns({"on_date": F.col("to_date"), "reason": reason})
        .where(
            is_nonzero & F.isnotnull("reason") & (F.col("on_date") < date_lit(end_date))
        )
        .select("account_rk", "on_date", "balance_out", "balance_out_rub", "reason")
    )
