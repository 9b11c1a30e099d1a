"""Append-only audit log of successful stages."""

from __future__ import annotations

import threading
import time
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import parse_iso_date
from tallyhouse.tables import AUDIT_LOG, Table
from tallyhouse.warehouse.store import Warehouse

# Stage names and fixed descriptions expected by the bank's monitoring.
FIRST_LOAD = "first load data"
LOAD = "load data"
LOAD_FOR_DAY = "load data for"
EXPORT = "export data"
REIMPORT = "f101_v2"
EXPORT_DESCRIPTION = "export data to local csv"
# A fill's description is this prefix followed by the filled date.
FILL_PREFIX = "date of report - "

_id_allocation_lock = threading.Lock()
# Cache of the log's files and max id as of the last append, valid while the file set is unchanged.
_last_appends: WeakKeyDictionary[Warehouse, tuple[set[str], int]] = WeakKeyDictionary()


def format_fill_descriptions(days: Iterable[date]) -> list[str]:
    return [FILL_PREFIX + day.isoformat() for day in sorted(days)]


def fill_description_column(date_col: Column) -> Column:
    """Build the fill description for `date_col`. A null date yields only the prefix."""
    return F.concat_ws("", F.lit(FILL_PREFIX), date_col.cast("string"))


def filter_fill_entries(log_df: DataFrame) -> DataFrame:
    """Return entries that exactly match the fill description format, with the date in `on_date`."""
    fill_date = parse_iso_date(F.substr("description", F.lit(len(FILL_PREFIX) + 1)))
    fills = log_df.where(F.col("description").startswith(FILL_PREFIX)).withColumn(
        "on_date", fill_date
    )
    return fills.where(F.col("on_date").isNotNull())


def get_latest_fill_ids(warehouse: Warehouse, table: Table) -> dict[date, int]:
    """Return the latest fill id for each filled date in `table`."""
    if not warehouse.exists(AUDIT_LOG):
        return {}
    table_filter = (F.col("schema_name") == table.schema_name) & (
        F.col("table_name") == table.name
    )
    fills = filter_fill_entries(warehouse.read(AUDIT_LOG).where(table_filter))
    return dict(fills.groupBy("on_date").agg(F.max("id")).collect())


def _list_log_files(warehouse: Warehouse) -> set[str]:
    return set(warehouse.read(AUDIT_LOG).inputFiles())


def get_last_id(warehouse: Warehouse) -> int:
    """Return the maximum stored id, or 0 if the log is empty."""
    if not warehouse.exists(AUDIT_LOG):
        return 0
    cached_files, cached_id = _last_appends.get(warehouse, (None, 0))
    if cached_files and cached_files == _list_log_files(warehouse):
        return cached_id
    latest_entry = warehouse.read(AUDIT_LOG).select("id").orderBy(F.desc("id")).first()
    return latest_entry.id if latest_entry else 0


def compact(warehouse: Warehouse) -> None:
    """Compact the log's small files (one per logged stage) without changing any rows."""
    with _id_allocation_lock:
        warehouse.replace(AUDIT_LOG, warehouse.read(AUDIT_LOG).hint("rebalance", "id"))


@contextmanager
def log_stage(
    warehouse: Warehouse, table: Table, stage: str, descriptions: Iterable[str] = ("",)
) -> Iterator[None]:
    """Log one row per description once the block has succeeded. A failed block logs nothing.

    Ids increment from the maximum stored id. A lock serializes threads within one application;
    separate applications must not write to the same warehouse concurrently.
    """
    start_micros = time.time_ns() // 1000
    yield
    end_micros = max(start_micros, time.time_ns() // 1000)
    messages = list(descriptions)
    with _id_allocation_lock:
        first_id = get_last_id(warehouse) + 1
        arrow_table = pa.table(
            {
                "id": pa.array(range(first_id, first_id + len(messages)), pa.int64()),
                "description": pa.array(messages, pa.string()),
            }
        )
        entries = warehouse.spark.createDataFrame(arrow_table).withColumns(
            {
                "schema_name": F.lit(table.schema_name),
                "table_name": F.lit(table.name),
                "stage_name": F.lit(stage),
                "start_stage": F.timestamp_micros(F.lit(start_micros)),
                "end_stage": F.timestamp_micros(F.lit(end_micros)),
            }
        )
        warehouse.append(AUDIT_LOG, entries.coalesce(1))
        _last_appends[warehouse] = (
            _list_log_files(warehouse),
            first_id + len(messages) - 1,
        )
