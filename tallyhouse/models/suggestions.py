"""Credit account suggestions for a debit account, to help repair incomplete postings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_lit
from tallyhouse.network.flows import transfers
from tallyhouse.scratch import materialize


def suggest_credit_accounts(
    postings: DataFrame, cutoff_date: date, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` likeliest credit accounts for each account debited before `cutoff_date`.

    An account's own counterparties rank first, by frequency and then recency. If it has too few,
    the bank's most frequently credited accounts are used as fallbacks.
    """
    debit = "debet_account_rk"
    credit = "credit_account_rk"
    pairs = materialize(
        transfers(postings.where(F.col("oper_date") < date_lit(cutoff_date)))
        .groupBy(debit, credit)
        .agg(F.count("*").alias("postings"), F.max("oper_date").alias("last_date"))
    )
    # Take one extra fallback, because an account is never suggested for itself.
    credit_counts = pairs.groupBy(credit).agg(F.sum("postings").alias("postings"))
    popular = (
        credit_counts.orderBy(F.desc("postings"), credit).select(credit).take(top_n + 1)
    )
    fallbacks = F.array(*(F.lit(account) for (account,) in popular)).cast(
        "array<bigint>"
    )
    debit_accounts = pairs.select(debit).distinct()
    fallback_pairs = debit_accounts.select(
        debit, F.posexplode(fallbacks).alias("rank", credit)
    )

    rank_window = Window.partitionBy(debit).orderBy(
        F.desc_nulls_last("postings"),
        F.asc_nulls_last("rank"),
        F.desc("last_date"),
        credit,
    )
    return (
        pairs.unionByName(fallback_pairs, allowMissingColumns=True)
        .where(F.col(debit) != F.col(credit))
        .groupBy(debit, credit)
        .agg(*(F.max(name).alias(name) for name in ("postings", "rank", "last_date")))
        .withColumn("position", F.row_number().over(rank_window))
        .where(F.col("position") <= top_n)
        .select(debit, "position", credit)
    )
