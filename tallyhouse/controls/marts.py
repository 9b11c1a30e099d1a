"""Reconciliation checks between the marts and their source data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.accounts import debit_sign, signed_movement
from tallyhouse.functions.dates import date_lit
from tallyhouse.functions.money import zero_if_null, total
from tallyhouse.marts import form101
from tallyhouse.marts.balances import balance_spans
from tallyhouse.marts.turnover import day_totals
from tallyhouse.operators.compare import differences
from tallyhouse.operators.spans import span_days
from tallyhouse.periods import DateRange
from tallyhouse.tables import FORM_101_FIGURES


def find_turnover_drift(mart: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the days whose stored turnover no longer matches the postings and needs recomputing.

    Each gap is the posting total minus the mart total, summed without currency conversion.
    """
    expected = day_totals(postings)

    def sum_difference(amount_col: str) -> Column:
        value = zero_if_null(amount_col)
        return total(F.when(F.col("change") == "added", value).otherwise(-value))

    return (
        differences(mart.select(*expected.columns).distinct(), expected)
        .groupBy("on_date")
        .agg(
            F.count_distinct("account_rk").alias("accounts"),
            sum_difference("debet_amount").alias("debet_gap"),
            sum_difference("credit_amount").alias("credit_gap"),
        )
    )


def find_break_causes(
    balances: DataFrame,
    turnover: DataFrame,
    accounts: DataFrame,
    chart: DataFrame,
    period: DateRange,
) -> DataFrame:
    """Return the causes of Form 101 reconciliation breaks between opening and closing balances.

    Each account's contribution to a line's difference is attributed to the first matching cause,
    so the amounts per cause sum to the line's total difference.
    """
    figures = form101.balance_figures(balances, [period]).unionByName(
        form101.turnover_figures(turnover, [period])
    )
    account_totals = (
        form101.join_overlapping_versions(figures, accounts, [period])
        .groupBy("account_rk", "ledger_account")
        .agg(
            F.max("has_opening").alias("has_opening"),
            *(total(figure).alias(figure) for figure in FORM_101_FIGURES),
        )
        .join(form101.consistent_chart(chart), "ledger_account")
    )
    sign = F.coalesce("sign", F.lit(0))
    span_summary = (
        balance_spans(accounts, balances, turnover, period)
        .groupBy("account_rk")
        .agg(
            F.sum(span_days()).alias("open_days"),
            F.max("to_date").alias("last_day"),
            F.when(F.min(sign) == F.max(sign), F.min(sign)).alias("steady_sign"),
        )
    )
    line_sign = debit_sign("characteristic")
    cause = (
        F.when(F.isnull("open_days"), "no_balances")
        .when(F.col("last_day") < date_lit(period.last), "closed")
        .when(~F.equal_null("steady_sign", line_sign), "type_differs")
        .when(F.col("open_days") < len(period), "not_open_throughout")
        .otherwise("repeated_opening")
    )
    balance_change = zero_if_null("balance_out") - zero_if_null("balance_in")
    difference = balance_change - signed_movement(line_sign, "turn_deb", "turn_cre")
    line_has_opening = F.max("has_opening").over(Window.partitionBy("ledger_account"))
    return (
        account_totals.join(span_summary, "account_rk", "left")
        .groupBy("ledger_account", cause.alias("cause"))
        .agg(
            F.max("has_opening").alias("has_opening"),
            F.count_if(difference != 0).alias("accounts"),
            total(difference).alias("difference"),
        )
        .withColumn("has_opening", line_has_opening)
        .where(F.col("has_opening") & (F.col("accounts") > 0))
        .drop("has_opening")
    )
