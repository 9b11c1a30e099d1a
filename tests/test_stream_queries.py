"""Test each streaming query's final output on a snapshot against its reference SQL."""

import pytest

from tallyhouse.marts.expected_sql import TURNOVER_SQL
from tallyhouse.plans.expected_sql import MERGED_ACCOUNTS_SQL
from tallyhouse.streaming import expected_sql, queries
from tests.support import assert_matches_sql

EXPECTED = {
    queries.stream_posting_files: expected_sql.STREAMED_POSTINGS_SQL,
    queries.stream_account_upsert: MERGED_ACCOUNTS_SQL,
    queries.stream_account_turnover: TURNOVER_SQL,
    queries.turnover_handover: TURNOVER_SQL,
    queries.stream_account_balance: expected_sql.CURRENT_BALANCES_SQL,
    queries.stream_ledger_hourly: expected_sql.HOURLY_TURNOVER_SQL,
    queries.stream_refill_queue: expected_sql.REFILL_QUEUE_SQL,
    queries.stream_resent_postings: expected_sql.RESENT_POSTINGS_SQL,
    queries.stream_reversal_pairs: expected_sql.REVERSED_POSTINGS_SQL,
    queries.stream_debit_bursts: expected_sql.DEBIT_BURSTS_SQL,
}


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_reference_sql(spark, snapshot, query):
    assert_matches_sql(query(spark, snapshot), EXPECTED[query], snapshot)
