"""Network analysis queries on a ledger snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.marts.legs import Valuation
from tallyhouse.network import flows
from tallyhouse.sources.ledger import Ledger


def related_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by transfers in both directions, excluding the bank's own hubs."""
    return flows.find_related_groups(Ledger.in_folder(spark, data_dir).postings)


def account_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's PageRank centrality in the posting graph."""
    return flows.flow_rank(Ledger.in_folder(spark, data_dir).postings)


def circular_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find same-day cycles of three accounts, which inflate turnover without changing balances."""
    return flows.find_transfer_cycles(Ledger.in_folder(spark, data_dir).postings)


def funds_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the accounts the ten largest receipts could reach within a week and four hops."""
    ledger = Ledger.in_folder(spark, data_dir)
    origins = flows.largest_receipts(ledger.postings, Valuation.of(ledger))
    return flows.trace_funds(ledger.postings, origins)
