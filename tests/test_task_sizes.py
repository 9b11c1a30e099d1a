"""Test that per-account processing scales its task count with row count without changing results."""

import uuid

import pytest

from tallyhouse import Ledger
from tallyhouse.operators.sizing import SORTED_ROWS_PER_TASK
from tallyhouse.periods import collect_distinct_dates
from tallyhouse.plans import fill_queries
from tallyhouse.warehouse.audit import format_fill_descriptions
from tests.support import collect_rows, override_spark_conf

NUM_TASKS = 30


@pytest.fixture
def most_tasks(spark, hostile_snapshot):
    """Make the snapshot need over `NUM_TASKS` tasks; yield a getter for the max tasks per stage so far."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    ledger = Ledger.in_folder(spark, hostile_snapshot)
    tracker = sc.statusTracker()
    num_account_days = (
        ledger.postings.select("oper_date", "debet_account_rk").distinct().count()
    )

    def get_max_stage_tasks():
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stages = (
            tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
        )
        return max(stage.numTasks for stage in stages if stage)

    sc.setLocalProperty("spark.jobGroup.id", job_group)
    with override_spark_conf(
        spark, {SORTED_ROWS_PER_TASK: str(num_account_days // NUM_TASKS)}
    ):
        yield get_max_stage_tasks
    sc.setLocalProperty("spark.jobGroup.id", None)


def test_backfill_in_many_tasks_logs_each_day_once(spark, hostile_snapshot, most_tasks):
    ledger = Ledger.in_folder(spark, hostile_snapshot)
    audit_log = fill_queries.audit_log_append(spark, hostile_snapshot)
    new_entries = (
        audit_log.join(ledger.audit_log, "id", "left_anti")
        .orderBy("id")
        .select("description")
    )
    assert [
        description for (description,) in collect_rows(new_entries)
    ] == format_fill_descriptions(collect_distinct_dates(ledger.postings, "oper_date"))
    assert most_tasks() >= NUM_TASKS
