"""Data quality checks for postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.accounts import CREDIT, DEBIT
from tallyhouse.functions.money import as_money, zero_if_null, multiply_by_count, total
from tallyhouse.functions.validity import VALID_FROM, VALID_TO, is_valid_on
from tallyhouse.marts.legs import lag_days, posting_legs, require_arrival_times
from tallyhouse.operators.lookup import Lookup
from tallyhouse.operators.ordering import (
    CUMULATIVE_FRAME,
    UNBOUNDED_FRAME,
    exact_percentiles,
)
from tallyhouse.tables import POSTING_CONTENT_COLUMNS


def check_double_entry(valued_postings: DataFrame, tolerance_rub: int = 1) -> DataFrame:
    """Count postings per day that are incomplete (missing an account or amount) or unbalanced."""
    required_cols = (
        "debet_account_rk",
        "credit_account_rk",
        "debet_amount",
        "credit_amount",
    )
    is_incomplete = F.greatest(*map(F.isnull, required_cols))
    exceeds_tolerance = (
        F.abs(F.col("debet_amount_rub") - F.col("credit_amount_rub")) > tolerance_rub
    )
    return (
        valued_postings.groupBy("oper_date")
        .agg(
            F.count("*").alias("postings"),
            F.count_if(is_incomplete).alias("incomplete"),
            F.count_if(exceeds_tolerance & ~is_incomplete).alias("unbalanced"),
            zero_if_null(total("debet_amount_rub")).alias("debet_rub"),
            zero_if_null(total("credit_amount_rub")).alias("credit_rub"),
        )
        .withColumn("difference", as_money(F.col("debet_rub") - F.col("credit_rub")))
    )


def find_duplicates(postings: DataFrame) -> DataFrame:
    """Return duplicate postings and the excess debit turnover they add.

    Unique postings are filtered out by shuffling only hashes. The rest are then compared exactly.
    """
    require_arrival_times(postings)
    hashed = postings.withColumn("likeness", F.xxhash64(*POSTING_CONTENT_COLUMNS))
    duplicate_hashes = Lookup.of(
        hashed.groupBy("likeness").count().where(F.col("count") > 1).drop("count")
    )
    excess_amount = multiply_by_count(F.col("debet_amount"), F.col("copies") - 1)
    return (
        duplicate_hashes.attach(hashed, ["likeness"], "left_semi")
        .groupBy(*POSTING_CONTENT_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("received_at").alias("arrivals"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .where(F.col("copies") > 1)
        .withColumn("excess_debet_amount", as_money(excess_amount))
    )


def _filter_orphan_candidates(legs: DataFrame, versions: DataFrame) -> DataFrame:
    """Drop an account's legs if a single account version covers their entire date range.

    A few false positives may remain. The check shuffles one row per account rather than the legs.
    """
    leg_date_ranges = legs.groupBy("account_rk").agg(
        F.min("oper_date").alias("first_date"),
        F.max("oper_date").alias("last_date"),
        F.every(F.isnotnull("oper_date")).alias("dated"),
    )
    covers_all_legs = (
        is_valid_on(F.col("first_date"))
        & is_valid_on(F.col("last_date"))
        & F.col("dated")
    )
    candidates = leg_date_ranges.join(
        versions, (F.col("account_rk") == F.col("known")) & covers_all_legs, "left_anti"
    )
    # Use the account hash as the join key so that null accounts also match.
    account_hash = F.xxhash64("account_rk").alias("likeness")
    candidate_hashes = Lookup.of(candidates.select(account_hash))
    return candidate_hashes.narrow(legs.select("*", account_hash)).drop("likeness")


def find_orphan_legs(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Summarize the legs not included in any balance, by reason and account.

    Candidate legs are pre-aggregated by account and day before the join to account versions.
    """
    versions = accounts.select(F.col("account_rk").alias("known"), VALID_FROM, VALID_TO)
    # Keep only the longest version per account and start date, since it covers the others.
    longest_versions = versions.groupBy("known", VALID_FROM).agg(
        F.max(VALID_TO).alias(VALID_TO)
    )
    daily_totals = (
        _filter_orphan_candidates(posting_legs(postings), longest_versions)
        .groupBy("account_rk", "oper_date")
        .agg(
            F.count_if(F.col("side") == DEBIT).alias("debet_legs"),
            F.count_if(F.col("side") == CREDIT).alias("credit_legs"),
            F.sum("amount").alias("amount"),
        )
    )
    same_account = F.col("account_rk") == F.col("known")
    reason = (
        F.when(F.isnull("account_rk"), "null_account")
        .when(F.isnull("known"), "unknown_account")
        .when(F.isnull("oper_date"), "null_date")
        .otherwise("not_open")
    )
    is_open = same_account & is_valid_on(F.col("oper_date"))
    return (
        daily_totals.join(longest_versions, is_open, "left_anti")
        .join(versions.select("known").distinct(), same_account, "left")
        .groupBy(reason.alias("reason"), "account_rk")
        .agg(
            F.sum("debet_legs").alias("debet_legs"),
            F.sum("credit_legs").alias("credit_legs"),
            total("amount").alias("amount"),
            F.min("oper_date").alias("first_date"),
            F.max("oper_date").alias("last_date"),
        )
    )


def compute_lateness(postings: DataFrame) -> DataFrame:
    """Compute posting arrival lag statistics per business day. The 99th percentile is exact."""
    require_arrival_times(postings)
    lag, count = F.col("lag"), F.col("count")
    # Pre-aggregate each day's postings into a histogram with one row per lag value.
    histogram = (
        postings.where(F.col("oper_date").isNotNull())
        .groupBy("oper_date", lag_days().alias("lag"))
        .count()
    )
    lag_window = Window.partitionBy("oper_date").orderBy(lag)
    cumulative_count = F.sum(count).over(lag_window.rowsBetween(*CUMULATIVE_FRAME))
    daily_count = F.sum(count).over(lag_window.rowsBetween(*UNBOUNDED_FRAME))
    days_to_month_end = F.datediff(F.last_day("oper_date"), "oper_date")
    return (
        histogram.withColumn("covers", cumulative_count * 100 >= daily_count * 99)
        .groupBy("oper_date")
        .agg(
            F.sum(count).alias("postings"),
            F.sum(F.when(lag > 0, count).otherwise(0)).alias("late_postings"),
            F.sum(F.when(lag > days_to_month_end, count).otherwise(0)).alias(
                "after_month_end"
            ),
            F.max(lag).alias("max_lag_days"),
            F.min(F.when(F.col("covers"), lag)).alias("p99_lag_days"),
        )
    )


def find_amount_outliers(
    postings: DataFrame, factor: int = 50, min_postings: int = 10
) -> DataFrame:
    """Return debits above `factor` times their account's exact median as likely entry errors."""
    key_cols = ["debet_account_rk"]
    debits = postings.where(
        F.isnotnull("debet_account_rk") & (F.col("debet_amount") > 0)
    ).select("oper_date", "debet_account_rk", "credit_account_rk", "debet_amount")
    medians = Lookup.of(
        exact_percentiles(debits, key_cols, "debet_amount", median_amount=50)
        .where(F.col("value_count") >= min_postings)
        .select(
            *key_cols, "median_amount", F.col("value_count").alias("account_postings")
        )
    )
    is_outlier = F.col("debet_amount") > F.col("median_amount") * factor
    return medians.attach(debits, key_cols, "inner", where=is_outlier)
