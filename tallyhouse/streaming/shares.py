"""Partial aggregates of a stream, partitioned by day and micro-batch.

Without a watermark, Spark's state store would retain every day on the executors indefinitely.
Stored in a table, a day uses no executor resources until late data makes a job read it again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tallyhouse.functions.dates import is_in_dates
from tallyhouse.streaming.journal import get_recent_partitions
from tallyhouse.tables import BIGINT, DATE, Table, layout
from tallyhouse.warehouse.store import Warehouse


@dataclass(frozen=True)
class DailyPartialAggregates:
    """Daily partial aggregates, compacted every `fold_every` batches.

    Compaction merges each updated day into one partition with a negative `batch_id`:
    -n holds the day's rows from all batches before batch n.
    """

    table: Table
    fold_every: int = 20

    @classmethod
    def of(cls, name: str, day: str, **columns: DataType) -> DailyPartialAggregates:
        schema = layout(**columns, **{day: DATE}, batch_id=BIGINT)
        return cls(Table("streams", name, schema, partition_by=(day, "batch_id")))

    def record(
        self,
        warehouse: Warehouse,
        batch_id: int,
        df: DataFrame,
        *,
        regroup: bool = True,
        summed: Callable[[DataFrame], DataFrame] = lambda partials_df: partials_df,
    ) -> set[date]:
        """Write a batch's rows, overwriting any earlier attempt, and return the days written.

        `summed` merges partial aggregates from several batches into fewer, equivalent rows.
        """
        if batch_id > 0 and batch_id % self.fold_every == 0:
            self._fold(warehouse, batch_id, summed)
        tagged_df = df.withColumn("batch_id", F.lit(batch_id))
        written_partitions = warehouse.replace_partitions(
            self.table, tagged_df, regroup=regroup
        )
        return {date.fromisoformat(day) for day, _ in written_partitions}

    def read(self, warehouse: Warehouse, days: Iterable[date]) -> DataFrame:
        """Return the rows from all batches for the given days."""
        date_filter = is_in_dates(self.table.partition_by[0], days)
        return warehouse.read(self.table).where(date_filter)

    def _fold(
        self,
        warehouse: Warehouse,
        batch_id: int,
        summed: Callable[[DataFrame], DataFrame],
    ) -> None:
        # Drop partitions already compacted by an interrupted attempt to avoid double counting.
        self._drop_folded(warehouse, batch_id)
        partition_filter, _ = get_recent_partitions(
            warehouse, self.table, range(batch_id)
        )
        merged_df = summed(warehouse.read(self.table).where(partition_filter))
        warehouse.replace_partitions(
            self.table, merged_df.withColumn("batch_id", F.lit(-batch_id))
        )
        self._drop_folded(warehouse, batch_id)

    def _drop_folded(self, warehouse: Warehouse, batch_id: int) -> None:
        existing = {
            (day, int(batch)) for day, batch in warehouse.partitions(self.table)
        }
        superseded = [
            (day, n)
            for day, n in existing
            if (day, -batch_id) in existing and abs(n) < batch_id
        ]
        warehouse.drop_partitions(self.table, superseded)
