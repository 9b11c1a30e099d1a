"""Replay stored data through a streaming job for backfills or testing."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse import files
from tallyhouse.operators.lookup import Lookup
from tallyhouse.operators.ordering import number_rows
from tallyhouse.scratch import new_scratch_path
from tallyhouse.sources.archive import unpack
from tallyhouse.streaming.runs import catch_up, stream_table
from tallyhouse.tables import Table

NUM_DELIVERIES = 3


def by_arrival(rows: DataFrame, num_deliveries: int = NUM_DELIVERIES) -> Column:
    """Return each row's delivery index by binning `received_at` into equal-width intervals."""
    epoch_secs = F.unix_seconds("received_at")
    start, end = (
        bound or 0 for bound in rows.agg(F.min(epoch_secs), F.max(epoch_secs)).first()
    )
    return F.floor((epoch_secs - start) * num_deliveries / (end - start + 1))


def replay_rows(
    rows: DataFrame,
    table: Table,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    delivery: Column | None = None,
    landing: str | None = None,
) -> None:
    """Stream all `rows` to a job in several deliveries, in arrival order by default.

    To replay into the same job across multiple calls, pass the same `landing` directory each time.
    """
    spark = rows.sparkSession
    staging_dir = new_scratch_path(spark, "deliveries")
    tagged_df = rows.withColumn(
        "delivery", by_arrival(rows) if delivery is None else delivery
    )
    tagged_df.write.partitionBy("delivery").parquet(staging_dir)
    _replay_deliveries(
        spark,
        staging_dir,
        lambda path: build_writer(stream_table(spark, path, table)),
        landing,
    )


def replay_files(
    lines: DataFrame,
    build_writer: Callable[[str], DataStreamWriter],
    num_deliveries: int = NUM_DELIVERIES,
) -> None:
    """Replay archived files into a job's landing directory in several deliveries."""
    spark = lines.sparkSession
    staging_dir = new_scratch_path(spark, "deliveries")
    file_names = number_rows(
        lines.select("file_name").distinct(), ["file_name"], "position"
    )
    assignments = file_names.select(
        "file_name", F.pmod("position", F.lit(num_deliveries)).alias("delivery")
    )
    unpack(
        Lookup.of(assignments).attach(lines, ["file_name"]),
        staging_dir,
        by=["delivery"],
    )
    _replay_deliveries(spark, staging_dir, build_writer)


def _replay_deliveries(
    spark: SparkSession,
    staging_dir: str,
    build_writer: Callable[[str], DataStreamWriter],
    landing: str | None = None,
) -> None:
    """Move deliveries to `landing` one at a time, restarting from the checkpoint for each."""
    landing = landing or new_scratch_path(spark, "landing")
    files.make_folder(spark, landing)
    writer = build_writer(landing)
    for name in files.list_names(spark, staging_dir):
        if name.startswith("delivery="):
            files.move(
                spark, f"{staging_dir}/{name}", f"{landing}/{name}-{uuid.uuid4().hex}"
            )
            catch_up(writer)
