"""Sandbox for running jobs on a ledger snapshot without modifying a real warehouse."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tallyhouse.sources.ledger import Ledger
from tallyhouse.tables import Table
from tallyhouse.warehouse.store import Warehouse


def create_sandbox(
    spark: SparkSession,
    data_dir: str,
    *preload_tables: Table,
    buckets: int | None = None,
) -> tuple[Warehouse, Ledger]:
    """Return a temporary warehouse and the ledger snapshot in `data_dir`.

    `preload_tables` are copied from the snapshot into the warehouse.
    """
    warehouse = Warehouse.temporary(spark, buckets)
    ledger = Ledger.in_folder(spark, data_dir)
    for table in preload_tables:
        warehouse.replace(table, ledger.read(table))
    return warehouse, ledger
