"""Storage-independent access to a ledger's source tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import tables
from tallyhouse.session import configure
from tallyhouse.tables import Table
from tallyhouse.warehouse.store import Warehouse


@dataclass(frozen=True)
class Ledger:
    """Provides the input tables for jobs. Each table is read lazily, on access."""

    read: Callable[[Table], DataFrame]

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> Ledger:
        """A snapshot kept as `<table>.parquet`; the audit log is `load_log.parquet`."""
        configure(spark)

        def read_table(table: Table) -> DataFrame:
            name = "load_log" if table == tables.AUDIT_LOG else table.name
            return spark.read.schema(table.schema).parquet(f"{data_dir}/{name}.parquet")

        return cls(read_table)

    @classmethod
    def in_warehouse(cls, warehouse: Warehouse) -> Ledger:
        return cls(warehouse.read)

    def with_table(self, target_table: Table, df: DataFrame) -> Ledger:
        """Return a copy of the ledger with `target_table` overridden by `df`."""
        return Ledger(lambda table: df if table == target_table else self.read(table))

    def with_stored(self, warehouse: Warehouse, target_table: Table) -> Ledger:
        """Return a copy that re-reads `target_table` from the warehouse on every access."""
        return Ledger(
            lambda table: (warehouse if table == target_table else self).read(table)
        )

    def as_known_before(self, day: date) -> Ledger:
        """Return a copy of the ledger with only the postings received before `day` (UTC)."""
        return self.with_table(
            tables.POSTINGS, self.postings.where(~_received_since(day))
        )

    def postings_since(self, day: date) -> DataFrame:
        """Return the postings received on or after `day` (UTC)."""
        return self.postings.where(_received_since(day))

    def postings_cut_at(self, cutoff_dates: Iterable[date]) -> Iterator[DataFrame]:
        """Yield the postings received before the first cutoff, between cutoffs, then the rest."""
        remaining_df = self.postings
        for day in sorted(cutoff_dates):
            yield remaining_df.where(~_received_since(day))
            remaining_df = remaining_df.where(_received_since(day))
        yield remaining_df

    @property
    def postings(self) -> DataFrame:
        return self.read(tables.POSTINGS)

    @property
    def opening_balances(self) -> DataFrame:
        return self.read(tables.OPENING_BALANCES)

    @property
    def accounts(self) -> DataFrame:
        return self.read(tables.ACCOUNTS)

    @property
    def account_changes(self) -> DataFrame:
        return self.read(tables.ACCOUNT_CHANGES)

    @property
    def rates(self) -> DataFrame:
        return self.read(tables.RATES)

    @property
    def chart(self) -> DataFrame:
        return self.read(tables.CHART_OF_ACCOUNTS)

    @property
    def currencies(self) -> DataFrame:
        return self.read(tables.CURRENCIES)

    @property
    def audit_log(self) -> DataFrame:
        return self.read(tables.AUDIT_LOG)


def _received_since(day: date) -> Column:
    return F.col("received_at") >= F.lit(datetime.combine(day, time(), UTC))
