"""Tests for ingesting posting batches that are too large to broadcast."""

from tallyhouse.marts.expected_sql import TURNOVER_SQL
from tallyhouse.operators.bloom import MAX_FILTER_BYTES
from tallyhouse.operators.lookup import MAX_BROADCAST_BYTES
from tallyhouse.operators.sizing import SORTED_ROWS_PER_TASK
from tallyhouse.streaming.queries import turnover_handover
from tallyhouse.tables import POSTINGS
from tallyhouse.warehouse.store import needs_repartition
from tests.support import assert_matches_sql, override_spark_conf


def test_turnover_handover_matches_sql_without_bloom_filter(spark, hostile_snapshot):
    conf_overrides = {
        MAX_BROADCAST_BYTES: "0",
        MAX_FILTER_BYTES: "0",
        SORTED_ROWS_PER_TASK: "40",
    }
    with override_spark_conf(spark, conf_overrides):
        result = turnover_handover(spark, hostile_snapshot)
        assert_matches_sql(result, TURNOVER_SQL, hostile_snapshot)


def test_postings_need_repartition_only_to_avoid_small_files(spark):
    def make_postings_df(offset_expr):
        date_expr = (
            f"date_add(DATE '2018-01-01', CAST({offset_expr} AS INT)) AS oper_date"
        )
        return spark.range(0, 160_000, 1, 4).selectExpr(date_expr)

    assert not needs_repartition(POSTINGS, make_postings_df("id DIV 20000"))
    assert needs_repartition(POSTINGS, make_postings_df("id % 8"))
