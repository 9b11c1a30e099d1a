"""Data quality checks for the account dimension."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.accounts import debit_sign, ledger_account
from tallyhouse.functions.dates import date_lit
from tallyhouse.functions.validity import (
    VALID_FROM,
    VALID_TO,
    has_valid_date_range,
    is_valid_on,
)
from tallyhouse.marts.legs import posting_legs
from tallyhouse.operators.ordering import CUMULATIVE_FRAME
from tallyhouse.tables import ACCOUNTS


def find_dormant_accounts(
    accounts: DataFrame, postings: DataFrame, as_of: date, lookback_days: int = 30
) -> DataFrame:
    """Return open accounts that predate the lookback window and have no postings within it."""
    lookback_start = date_lit(as_of - timedelta(days=lookback_days - 1))
    eligible_accounts = (
        accounts.where(F.col("account_rk").isNotNull())
        .groupBy("account_rk")
        .agg(
            F.min(VALID_FROM).alias("first_date"),
            F.bool_or(is_valid_on(as_of)).alias("is_open"),
        )
        .where(F.col("is_open") & (F.col("first_date") < lookback_start))
        .drop("is_open")
    )
    last_posting_dates = (
        posting_legs(postings.where(F.col("oper_date") <= date_lit(as_of)))
        .groupBy("account_rk")
        .agg(F.max("oper_date").alias("last_posting_date"))
    )
    return (
        eligible_accounts.join(last_posting_dates, "account_rk", "left")
        .where(
            F.isnull("last_posting_date")
            | (F.col("last_posting_date") < lookback_start)
        )
        .withColumn("idle_days", F.datediff(date_lit(as_of), "last_posting_date"))
    )


def find_version_conflicts(accounts: DataFrame) -> DataFrame:
    """Return accounts whose versions have duplicates, invalid date ranges, overlaps or gaps.

    Overlaps and gaps are detected with a running count of valid versions to avoid a self-join.
    """
    distinct_versions = (
        accounts.where(F.col("account_rk").isNotNull())
        .groupBy(*ACCOUNTS.columns)
        .count()
    )
    version_counts = distinct_versions.groupBy("account_rk").agg(
        F.sum("count").alias("versions"),
        F.sum(F.col("count") - 1).alias("repeated_rows"),
        F.count_if(~has_valid_date_range()).alias("unusable_rows"),
    )
    boundary_events = F.stack(
        F.lit(2),
        F.unix_date(VALID_FROM),
        F.lit(1),
        F.unix_date(VALID_TO) + 1,
        F.lit(-1),
    )
    account_window = Window.partitionBy("account_rk").orderBy("day")
    intervals = (
        distinct_versions.where(has_valid_date_range())
        .select("account_rk", boundary_events.alias("day", "step"))
        .groupBy("account_rk", "day")
        .agg(F.sum("step").alias("step"))
        .select(
            "account_rk",
            F.sum("step")
            .over(account_window.rowsBetween(*CUMULATIVE_FRAME))
            .alias("valid_versions"),
            (F.lead("day").over(account_window) - F.col("day")).alias("days"),
        )
    )

    def sum_days_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("days")))

    coverage = intervals.groupBy("account_rk").agg(
        sum_days_where(F.col("valid_versions") > 1).alias("overlap_days"),
        sum_days_where(F.col("valid_versions") == 0).alias("gap_days"),
    )
    return (
        version_counts.join(coverage, "account_rk", "left")
        .fillna(0, ["overlap_days", "gap_days"])
        .where(
            F.greatest("repeated_rows", "unusable_rows", "overlap_days", "gap_days") > 0
        )
    )


def find_chart_mismatches(accounts: DataFrame, chart: DataFrame) -> DataFrame:
    """Count the versions that Form 101 would drop or misclassify, per account and issue."""
    chart_sign = debit_sign("characteristic")
    account_sign = debit_sign()
    chart_summary = chart.groupBy("ledger_account").agg(
        F.min(chart_sign).alias("lowest_sign"),
        F.max(chart_sign).alias("highest_sign"),
        F.count("*").alias("chart_rows"),
    )
    issue_conditions = {
        "bad_number": F.isnull("ledger_account"),
        "not_in_chart": F.isnotnull("ledger_account") & F.isnull("chart_rows"),
        "bad_type": account_sign.isNull(),
        "type_differs": (account_sign != F.col("lowest_sign"))
        | (account_sign != F.col("highest_sign")),
        "no_currency": F.isnull("currency_rk") | F.isnull("currency_code"),
    }
    detected_issues = F.array(
        *(F.when(condition, issue) for issue, condition in issue_conditions.items())
    )
    return (
        accounts.where(F.col("account_rk").isNotNull())
        .withColumn("ledger_account", ledger_account())
        .join(chart_summary, "ledger_account", "left")
        .select("account_rk", F.explode(detected_issues).alias("issue"))
        .where(F.col("issue").isNotNull())
        .groupBy("account_rk", "issue")
        .agg(F.count("*").alias("versions"))
    )
