"""Queries that run the load jobs on a snapshot's archived extracts, each in a sandbox warehouse."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import tables
from tallyhouse.defaults import MONTH
from tallyhouse.plans import loads
from tallyhouse.plans.close import run_close_from_extracts
from tallyhouse.sources.archive import unpack_inbox
from tallyhouse.sources.inference import summarize_columns
from tallyhouse.sources.ledger import Ledger
from tallyhouse.tables import Table
from tallyhouse.warehouse.store import Warehouse


def _load_and_read_table(
    spark: SparkSession,
    data_dir: str,
    config: loads.LoadConfig,
    over: Table | None = None,
) -> DataFrame:
    """Run one load and return its table, prepopulating `over` from the snapshot if given."""
    warehouse = Warehouse.temporary(spark)
    if over:
        warehouse.replace(over, Ledger.in_folder(spark, data_dir).read(over))
    inbox = unpack_inbox(spark, data_dir, [config.table])
    loads.load_table(warehouse, f"{inbox}/{config.table.name}", config)
    return warehouse.read(config.table)


def _unpack_all_extracts(spark: SparkSession, data_dir: str) -> str:
    return unpack_inbox(
        spark, data_dir, [config.table for config in loads.STANDARD_LOADS]
    )


def load_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the postings, including their notes, from the semicolon-separated extract."""
    return _load_and_read_table(spark, data_dir, loads.POSTING_LOAD)


def load_opening_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the opening balances from the comma-separated extract."""
    config = replace(
        loads.OPENING_BALANCE_LOAD, description="opening balances of the branch"
    )
    return _load_and_read_table(spark, data_dir, config)


def load_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the account versions, preserving account numbers and types exactly as written."""
    return _load_and_read_table(spark, data_dir, loads.ACCOUNT_LOAD)


def load_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the currency table with the cp1252 extract, which adds a column."""
    return _load_and_read_table(
        spark, data_dir, loads.CURRENCY_LOAD, over=tables.CURRENCIES
    )


def load_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the exchange rate table with a reissued extract."""
    return _load_and_read_table(spark, data_dir, loads.RATE_LOAD, over=tables.RATES)


def load_ledger_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the chart of accounts with a new version."""
    return _load_and_read_table(
        spark, data_dir, loads.CHART_LOAD, over=tables.CHART_OF_ACCOUNTS
    )


def reload_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite all days of the stored postings with an extract that also replaces one column."""
    return _load_and_read_table(
        spark, data_dir, loads.POSTING_LOAD, over=tables.POSTINGS
    )


def load_undeclared_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the account extract with schema inference and return column types and statistics."""
    config = loads.LoadConfig.undeclared(
        tables.ACCOUNTS.schema_name, tables.ACCOUNTS.name
    )
    return summarize_columns(_load_and_read_table(spark, data_dir, config))


def load_any_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all six loads and return the loaded and rejected line counts per file."""
    return loads.load_inbox(
        Warehouse.temporary(spark), _unpack_all_extracts(spark, data_dir)
    )


def load_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all six loads and return the location and reason for each rejected line."""
    warehouse = Warehouse.temporary(spark)
    loads.load_inbox(warehouse, _unpack_all_extracts(spark, data_dir))
    return warehouse.read(loads.REJECTED_LINES).drop("line")


def extracts_to_form_101(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end from the extracts and return the re-imported Form 101."""
    warehouse = Warehouse.temporary(spark)
    export_path = f"{warehouse.root}/export/f101.csv"
    run_close_from_extracts(
        warehouse, _unpack_all_extracts(spark, data_dir), MONTH.first, export_path
    )
    return warehouse.read(tables.FORM_101_COPY)
