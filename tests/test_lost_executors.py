"""Test that results remain correct when shuffle output is lost mid-stage."""

import threading
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import Lookup
from tallyhouse.operators.ordering import (
    RunningAggregate,
    number_rows,
    with_running_aggregates,
)
from tallyhouse.scratch import materialize
from tallyhouse.tables import BIGINT, Table, layout
from tests.support import assert_rows, override_spark_conf

NUM_ROWS = 20_000
NUM_TASKS = 300


@contextmanager
def simulate_shuffle_output_loss(spark):
    """Simulate executor loss by unregistering all shuffle output during a stage with many tasks."""
    status_tracker = spark.sparkContext.statusTracker()
    spark_env = spark._jsc.sc().env()
    stop_event = threading.Event()
    interrupted_stage_ids = []

    def drop_shuffle_output_mid_stage():
        while not interrupted_stage_ids and not stop_event.wait(0.005):
            for stage in filter(
                None,
                map(status_tracker.getStageInfo, status_tracker.getActiveStageIds()),
            ):
                if (
                    stage.numTasks > 100
                    and 0 < stage.numCompletedTasks < stage.numTasks / 2
                ):
                    spark_env.mapOutputTracker().removeOutputsOnExecutor(
                        spark_env.executorId()
                    )
                    interrupted_stage_ids.append(stage.stageId)

    monitor_thread = threading.Thread(target=drop_shuffle_output_mid_stage)
    monitor_thread.start()
    try:
        with override_spark_conf(
            spark, {"spark.sql.shuffle.partitions": str(NUM_TASKS)}
        ):
            yield
    finally:
        stop_event.set()
        monitor_thread.join()
    if not any(
        status_tracker.getStageInfo(stage_id).currentAttemptId
        for stage_id in interrupted_stage_ids
    ):
        pytest.skip("the stage finished before its input could be taken away")


@pytest.fixture
def rows(spark, as_if_large):
    return spark.range(NUM_ROWS, numPartitions=16).withColumn(
        "key", F.least("id", F.lit(100))
    )


def test_running_totals(spark, rows):
    with simulate_shuffle_output_loss(spark):
        totals_df = with_running_aggregates(
            rows, ["key"], ["id"], line=RunningAggregate(F.sum, F.lit(1))
        )
    assert_rows(totals_df, [(n, min(n, 100), max(1, n - 99)) for n in range(NUM_ROWS)])


def test_row_numbers_with_duplicate_rows(spark, rows):
    skewed_df = rows.select(F.least("id", F.lit(NUM_ROWS // 2)).alias("key"))
    with simulate_shuffle_output_loss(spark):
        numbered_df = number_rows(skewed_df, ["key"], "position")
    assert_rows(numbered_df, [(n + 1, min(n, NUM_ROWS // 2)) for n in range(NUM_ROWS)])


def test_salted_lookup(spark, rows):
    lookup = Lookup.of(spark.range(101).selectExpr("id AS key", "-id AS value"))
    joined_df = lookup.attach(rows, ["key"])
    with simulate_shuffle_output_loss(spark):
        materialized_df = materialize(joined_df)
    assert_rows(
        materialized_df, [(n, min(n, 100), -min(n, 100)) for n in range(NUM_ROWS)]
    )


def test_partition_replacement(spark, rows, warehouse):
    table = Table("dm", "numbers", layout(id=BIGINT, key=BIGINT), partition_by=("key",))
    with simulate_shuffle_output_loss(spark):
        written_partitions = warehouse.replace_partitions(
            table, rows, [(key,) for key in range(101)]
        )
    assert len(written_partitions) == 101
    assert_rows(warehouse.read(table), [(n, min(n, 100)) for n in range(NUM_ROWS)])
