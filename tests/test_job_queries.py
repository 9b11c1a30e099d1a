"""Compare each job's stored output on a snapshot with its reference SQL."""

import pytest

from tallyhouse import Ledger
from tallyhouse.plans import (
    expected_sql,
    fill_queries,
)
from tallyhouse.reports.expected_sql import LOG_LISTING_SQL
from tests.support import assert_matches_sql


def test_backfill_appends_to_existing_audit_log(spark, snapshot):
    log_df = fill_queries.audit_log_append(spark, snapshot)
    without_timestamps_df = log_df.drop("start_stage", "end_stage")
    assert_matches_sql(without_timestamps_df, expected_sql.APPENDED_LOG_SQL, snapshot)
    original_log_df = Ledger.in_folder(spark, snapshot).audit_log
    assert original_log_df.exceptAll(log_df).isEmpty()
    assert (
        log_df.exceptAll(original_log_df)
        .where("(start_stage <= end_stage) IS NOT TRUE")
        .isEmpty()
    )
