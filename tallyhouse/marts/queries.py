"""Predefined read-only queries on a ledger snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.marts.legs import Valuation
from tallyhouse.marts.routines import define_turnover_routine
from tallyhouse.sources.ledger import Ledger


def posting_legs_valued(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each leg with its ledger account, currency and rouble amount as of its date."""
    ledger = Ledger.in_folder(spark, data_dir)
    return Valuation.of(ledger).valued_legs(ledger.postings)


def sql_routine_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call the `account_turnover` SQL function for a holiday, a working day and a month end."""
    define_turnover_routine(Ledger.in_folder(spark, data_dir))
    return spark.sql("""
        SELECT * FROM account_turnover(DATE '2018-01-07')
        UNION ALL SELECT * FROM account_turnover(DATE '2018-01-09')
        UNION ALL SELECT * FROM account_turnover(DATE '2018-01-31')
        """)
