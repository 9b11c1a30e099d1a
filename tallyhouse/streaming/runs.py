"""Helpers for building and running streaming jobs.

Each job returns a `DataStreamWriter`; the caller picks a trigger and starts it. On restart, Spark
can replay the last micro-batch with the same id, so every job is idempotent.
No job sets a watermark, because a ledger must not drop late-arriving postings.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.scratch import scratch_scope
from tallyhouse.session import is_local
from tallyhouse.tables import Table
from tallyhouse.warehouse.store import Warehouse

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def stream_table(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read the Parquet files under `path` as a stream, using the table's schema."""
    return spark.readStream.schema(table.schema).parquet(path, recursiveFileLookup=True)


def for_each_batch(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch to `write_batch`.

    The checkpoint is stored in the warehouse because the batch ids in the tables are tied to it.
    On a cluster, per-account state outgrows the heap, so the state store defaults to RocksDB.
    """
    spark = warehouse.spark
    if not is_local(spark):
        spark.conf.set(
            _STATE_STORE_PROVIDER_KEY,
            spark.conf.get(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER),
        )

    def write_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            write_batch(batch_df, batch_id)

    return (
        stream.writeStream.queryName(warehouse.prefix + name)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/checkpoints/{name}")
        .foreachBatch(write_batch_with_cleanup)
    )


def catch_up(job: DataStreamWriter) -> None:
    """Resume from the checkpoint, process all available data and stop."""
    job.trigger(availableNow=True).start().awaitTermination()
