"""Turnover, account and ledger flow listings for review."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.accounts import currency_class, ledger_account
from tallyhouse.functions.money import total
from tallyhouse.functions.validity import is_valid_on
from tallyhouse.operators.ordering import number_rows
from tallyhouse.operators.sizing import tasks_for_inputs
from tallyhouse.scratch import materialize


def add_turnover_row_numbers(turnover: DataFrame) -> DataFrame:
    """Add a `position` row number for pagination, ordered by date descending, then by account.

    Nulls sort as the highest value.
    """
    tiebreakers = map(
        F.asc_nulls_last, ("account_rk", "credit_amount_rub", "debet_amount_rub")
    )
    sort_cols = [F.desc_nulls_first("on_date"), *tiebreakers]
    # Materialize to avoid recomputing the input for the count, range boundary sampling and sort.
    materialized = materialize(turnover)
    return number_rows(
        materialized, sort_cols, "position", tasks_for_inputs(materialized)
    )


def list_open_accounts(
    accounts: DataFrame, chart: DataFrame, currencies: DataFrame, day: date
) -> DataFrame:
    """Return the account versions valid on `day`, with ledger account, currency class and symbol.

    Lookup tables are deduplicated to the minimum name or symbol per key to avoid join fan-out.
    """

    def deduplicate(lookup: DataFrame, join_key: str, value_col: str) -> DataFrame:
        return lookup.groupBy(join_key).agg(F.min(value_col).alias(value_col))

    return (
        accounts.where(is_valid_on(day))
        .withColumn("ledger_account", ledger_account())
        .join(
            deduplicate(chart, "ledger_account", "ledger_account_name"),
            "ledger_account",
            "left",
        )
        .join(deduplicate(currencies, "currency_rk", "symbol"), "currency_rk", "left")
        .select(
            "account_rk",
            "account_number",
            "char_type",
            "ledger_account",
            "ledger_account_name",
            currency_class().alias("currency_class"),
            "symbol",
        )
    )


def aggregate_ledger_flows(valued_postings: DataFrame) -> DataFrame:
    """Aggregate posting counts and rouble amounts by month and debit/credit ledger account pair."""
    month_start = F.trunc("oper_date", "month").alias("month_start")
    return (
        valued_postings.where(F.col("oper_date").isNotNull())
        .groupBy(month_start, "debet_ledger", "credit_ledger")
        .agg(
            F.count("*").alias("postings"),
            total("debet_amount_rub").alias("debet_amount_rub"),
            total("credit_amount_rub").alias("credit_amount_rub"),
        )
    )
