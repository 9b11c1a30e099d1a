"""Running balances after each posting, in each account's own currency.

Unlike the daily mart, this ignores validity dates, so it covers only accounts that have the same
known type in all their versions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.accounts import DEBIT, debit_sign
from tallyhouse.functions.dates import date_lit
from tallyhouse.functions.money import as_money, zero_if_null
from tallyhouse.marts.balances import filter_by_date
from tallyhouse.marts.legs import posting_legs, require_arrival_times
from tallyhouse.operators.lookup import Lookup
from tallyhouse.operators.ordering import RunningAggregate, with_running_aggregates


def account_openings(
    accounts: DataFrame, opening_balances: DataFrame, seed_date: date
) -> DataFrame:
    """Return each eligible account's `sign` and max `opening` balance on `seed_date` (or 0)."""
    sign = F.coalesce(debit_sign(), F.lit(0))
    account_signs = (
        accounts.where(F.col("account_rk").isNotNull())
        .groupBy("account_rk")
        .agg(F.when(F.min(sign) == F.max(sign), F.min(sign)).alias("sign"))
        .where(F.col("sign") != 0)
    )
    max_balances = (
        filter_by_date(opening_balances, seed_date)
        .groupBy("account_rk")
        .agg(F.max("balance_out").alias("opening"))
    )
    return account_signs.join(max_balances, "account_rk", "left").withColumn(
        "opening", zero_if_null("opening")
    )


def applied_legs(postings: DataFrame, seed_date: date) -> DataFrame:
    """Return the legs that affect a balance: after the seed date, with an account and amount."""
    later_postings = postings.where(F.col("oper_date") > date_lit(seed_date))
    return posting_legs(later_postings).where(
        F.isnotnull("account_rk") & F.isnotnull("amount")
    )


def net_debit() -> Column:
    return F.when(F.col("side") == DEBIT, F.col("amount")).otherwise(-F.col("amount"))


def balance_after(net_debit_col: str) -> Column:
    """Return the balance of an `account_openings` row after applying the net debits."""
    net_debits = zero_if_null(net_debit_col)
    return as_money(
        F.col("opening") + F.when(F.col("sign") == 1, net_debits).otherwise(-net_debits)
    )


def statements(postings: DataFrame, openings: DataFrame, seed_date: date) -> DataFrame:
    """Return each account's legs, numbered in order from 1, with the running balance."""
    require_arrival_times(postings)
    line_cols = ["oper_date", "received_at", "side", "amount", "counter_account_rk"]
    legs = applied_legs(postings, seed_date).select("account_rk", *line_cols)
    lines = with_running_aggregates(
        Lookup.of(openings).attach(legs, ["account_rk"], "inner"),
        ["account_rk"],
        [F.asc_nulls_last(column) for column in line_cols],
        line_no=RunningAggregate(F.sum, F.lit(1)),
        moved=RunningAggregate(F.sum, net_debit()),
    )
    return lines.select(
        "account_rk",
        "line_no",
        *line_cols,
        balance_after("moved").alias("balance_after"),
    )
