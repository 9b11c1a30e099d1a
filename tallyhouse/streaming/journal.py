"""Merge-on-read tables whose streaming write cost scales with batch size, not table size.

A batch updates accounts throughout a large table, so copy-on-write would rewrite every file.
Instead, each batch writes its changed rows to its own partition, and a view with the table's name
returns the latest row for each key.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyhouse.functions.dates import is_in_dates
from tallyhouse.tables import BIGINT, BOOLEAN, Table, layout
from tallyhouse.warehouse.store import Partition, Warehouse


def get_recent_partitions(
    warehouse: Warehouse, table: Table, batch_ids: range
) -> tuple[Column, list[Partition]]:
    """Return a row filter and the partitions for the days written by `batch_ids`.

    Both cover all batches up to and including the last of `batch_ids`. The table must be
    partitioned by an optional date column followed by `batch_id`.
    """
    completed_partitions = [
        partition
        for partition in warehouse.partitions(table)
        if int(partition[-1]) < batch_ids.stop
    ]
    affected_prefixes = {
        partition[:-1]
        for partition in completed_partitions
        if int(partition[-1]) in batch_ids
    }
    condition = (F.col("batch_id") < batch_ids.stop) & F.lit(bool(affected_prefixes))
    if len(table.partition_by) > 1:
        condition &= is_in_dates(
            table.partition_by[0],
            (date.fromisoformat(day) for (day,) in affected_prefixes),
        )
    return condition, [
        partition
        for partition in completed_partitions
        if partition[:-1] in affected_prefixes
    ]


@dataclass(frozen=True)
class ChangeLog:
    """A keyed change log in which the entry with the highest `newest_by` is current.

    If the table is partitioned by day, so are its log entries.
    """

    table: Table
    keys: tuple[str, ...]
    fold_every: int = 100
    newest_by: str = "batch_id"

    @property
    def entries(self) -> Table:
        renamed_table = self.table.named(
            self.table.schema_name, f"{self.table.name}_journal"
        )
        log_table = renamed_table.with_columns(withdrawn=BOOLEAN, batch_id=BIGINT)
        return log_table.partitioned(*self.table.partition_by, "batch_id")

    def create(self, warehouse: Warehouse) -> None:
        """Create the log table and its view if they do not exist."""
        warehouse.create(self.entries)
        view_name = warehouse.sql_name(self.table)
        warehouse.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {view_name} AS {self._current(warehouse)}"
        )

    def record(self, warehouse: Warehouse, batch_id: int, df: DataFrame) -> None:
        """Write a batch's rows, one per key. A `withdrawn` row is a tombstone for its key."""
        if batch_id > 0 and batch_id % self.fold_every == 0:
            self._fold(warehouse, batch_id - 1)
        entries_df = df.withColumn("batch_id", F.lit(batch_id))
        batch_partitions = [] if self.table.partition_by else [(batch_id,)]
        warehouse.replace_partitions(self.entries, entries_df, batch_partitions)

    def read(self, warehouse: Warehouse, before: int | None = None) -> DataFrame:
        """Read the current rows, or the state preceding batch `before` (stable across retries)."""
        batch_filter = "TRUE" if before is None else f"batch_id < {before}"
        return warehouse.spark.sql(self._current(warehouse, batch_filter))

    def _current(self, warehouse: Warehouse, batch_filter: str = "TRUE") -> str:
        log_table_name = warehouse.sql_name(self.entries)
        warehouse.spark.catalog.refreshTable(log_table_name)
        columns = ", ".join(self.table.columns)
        latest_sql = self._newest(f"{log_table_name} WHERE {batch_filter}")
        return f"SELECT {columns} FROM ({latest_sql}) WHERE withdrawn IS NOT TRUE"

    def _newest(self, source_sql: str) -> str:
        key_columns = ", ".join(self.keys)
        value_columns = (
            name for name in (*self.table.columns, "withdrawn") if name not in self.keys
        )
        latest_values_sql = ", ".join(
            f"max_by({name}, {self.newest_by}) AS {name}" for name in value_columns
        )
        return f"SELECT {key_columns}, {latest_values_sql}, count(*) AS entries FROM {source_sql} GROUP BY {key_columns}"

    def _fold(self, warehouse: Warehouse, last_batch_id: int) -> None:
        """Compact completed batches into `last_batch_id` to keep reads cheap."""
        batch_ids = range(last_batch_id - self.fold_every + 1, last_batch_id + 1)
        compaction_filter, partitions = get_recent_partitions(
            warehouse, self.entries, batch_ids
        )
        entries_df = warehouse.read(self.entries).where(compaction_filter)
        latest_df = warehouse.spark.sql(self._newest("{due}"), due=entries_df)
        # Keep each tombstone until the rows it supersedes are deleted, in case the job stops here.
        retained_df = latest_df.where("withdrawn IS NOT TRUE OR entries > 1")
        compacted_df = retained_df.withColumn("batch_id", F.lit(last_batch_id))
        warehouse.replace_partitions(self.entries, compacted_df, partitions)


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table shared with batch jobs that a stream maintains as a base table plus a change log.

    A key may have several rows, and its latest change replaces them all. The table name resolves
    to a merged view until a job writes to that name, which turns it back into a plain table.
    """

    table: Table
    keys: tuple[str, ...]
    newest_by: str = "batch_id"

    @property
    def base(self) -> Table:
        return self.table.named(self.table.schema_name, f"{self.table.name}_base")

    @property
    def changes(self) -> ChangeLog:
        column_types = {field.name: field.dataType for field in self.table.schema}
        key_types = {name: column_types.pop(name) for name in self.keys}
        schema = layout(**key_types, versions=ArrayType(layout(**column_types)))
        name = f"{self.table.name}_changes"
        changes_table = Table(
            self.table.schema_name, name, schema, self.table.partition_by
        )
        return ChangeLog(changes_table, self.keys, newest_by=self.newest_by)

    def take_over(
        self, warehouse: Warehouse, changed_before: Column | None = None
    ) -> None:
        """Copy the plain table to the base and seed the log with rows matching `changed_before`."""
        if warehouse.is_view(self.table):
            return
        warehouse.create(self.table)
        base_table = self.base
        warehouse.replace(
            base_table, base_table.pad(warehouse.read(self.table)), regroup=False
        )
        self.changes.create(warehouse)
        warehouse.truncate(self.changes.entries)
        if changed_before is not None:
            self.record(warehouse, -1, warehouse.read(base_table).where(changed_before))

        columns = ", ".join(self.table.columns)
        changes_view = warehouse.sql_name(self.changes.table)
        # A change's date is never null. Plain equality lets date filters prune log partitions too.
        key_operators = {
            name: "=" if name in self.table.partition_by else "<=>"
            for name in self.keys
        }
        join_condition = " AND ".join(
            f"b.{name} {operator} c.{name}" for name, operator in key_operators.items()
        )
        warehouse.replace_by_view(
            self.table,
            f"SELECT {columns} FROM {warehouse.sql_name(base_table)} b"
            f" ANTI JOIN {changes_view} c ON {join_condition}"
            f" UNION ALL SELECT {columns} FROM (SELECT *, inline(versions) FROM {changes_view})",
        )

    def record(self, warehouse: Warehouse, batch_id: int, df: DataFrame) -> None:
        """Write the replacement rows for each key changed by a batch."""
        version = F.struct(
            *(name for name in self.table.columns if name not in self.keys)
        )
        versions_df = df.groupBy(*self.keys).agg(
            F.collect_list(version).alias("versions")
        )
        self.changes.record(warehouse, batch_id, versions_df)
