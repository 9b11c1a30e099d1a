"""Test streaming jobs under worst-case delivery: out-of-order rows and every micro-batch run twice."""

from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyhouse import DateRange, Ledger, tables
from tallyhouse.defaults import SEED_DATE
from tallyhouse.plans import accounts, fills, refills
from tallyhouse.plans.accounts import KEYLESS_CHANGES
from tallyhouse.streaming import ingest, queries, replay, runs, totals
from tallyhouse.streaming.journal import ChangeLog
from tallyhouse.streaming.shares import DailyPartialAggregates
from tallyhouse.tables import AUDIT_LOG, BIGINT, DATE, STRING, Table, layout
from tests import small_bank
from tests.support import (
    assert_matches_sql,
    assert_rows,
    frame,
    collect_rows,
    override_spark_conf,
)
from tests.test_stream_queries import EXPECTED


@pytest.fixture
def crash_before_each_commit(monkeypatch):
    """Fail each micro-batch after its writes but before its commit, forcing Spark to rerun it."""
    original_scope = runs.scratch_scope
    original_catch_up = runs.catch_up
    attempts = []

    class CrashingScope:
        def __init__(self, spark):
            self.scope = original_scope(spark)

        def __enter__(self):
            self.scope.__enter__()

        def __exit__(self, *exc_info):
            self.scope.__exit__(*exc_info)
            attempts.append(exc_info[0])
            if exc_info[0] is None and len(attempts) % 2:
                raise RuntimeError("planned failure")

    def catch_up_after_crash(job):
        with pytest.raises(StreamingQueryException, match="planned failure"):
            original_catch_up(job)
        original_catch_up(job)

    monkeypatch.setattr(runs, "scratch_scope", CrashingScope)
    monkeypatch.setattr(replay, "catch_up", catch_up_after_crash)
    yield catch_up_after_crash
    assert len(attempts) >= 4


@pytest.fixture
def shuffled_deliveries(monkeypatch):
    def assign_random_batch(df):
        return F.floor(F.rand(seed=1) * 2)

    monkeypatch.setattr(replay, "by_arrival", assign_random_batch)


@pytest.mark.usefixtures("crash_before_each_commit", "shuffled_deliveries")
@pytest.mark.parametrize(
    "query", [q for q in EXPECTED if q is not queries.stream_posting_files]
)
def test_query_is_idempotent_and_order_independent(spark, hostile_snapshot, query):
    assert_matches_sql(
        query(spark, hostile_snapshot), EXPECTED[query], hostile_snapshot
    )


def test_each_line_and_batch_is_recorded_exactly_once(
    warehouse, tmp_path, crash_before_each_commit
):
    for name in ("b.csv", "a.csv"):
        # The last line is deliberately malformed.
        (tmp_path / name).write_text("header\n9.1.2018;1;2;3;3\n\n9.1.2018;x\n")
        crash_before_each_commit(ingest.load_posting_files(warehouse, str(tmp_path)))

    def read_line_locations(table):
        return warehouse.read(table).select("file_name", "line_no")

    assert_rows(
        read_line_locations(ingest.STREAMED_POSTINGS), [("a.csv", 2), ("b.csv", 2)]
    )
    assert_rows(
        read_line_locations(ingest.STREAMED_REJECTS), [("a.csv", 4), ("b.csv", 4)]
    )
    descriptions = warehouse.read(AUDIT_LOG).select("description")
    assert_rows(descriptions, [("stream batch 0",), ("stream batch 1",)])


def test_streamed_postings_are_appended_and_can_be_withdrawn(
    spark, warehouse, tmp_path
):
    ledger = small_bank.ledger(spark)
    jan_9 = date(2018, 1, 9)
    warehouse.replace(tables.POSTINGS, ledger.postings)
    (tmp_path / "more.csv").write_text("header\n9.1.2018;1;2;3;3\n11.1.2018;1;2;4;4\n")
    runs.catch_up(ingest.load_posting_files(warehouse, str(tmp_path)))
    refills.withdraw_postings(warehouse, ledger, jan_9, DateRange.single(jan_9))
    remaining_df = tables.POSTINGS.conform(warehouse.read(tables.POSTINGS))
    assert_rows(remaining_df, [*small_bank.POSTINGS[3:], ("2018-01-11", 1, 2, 4, 4)])


@pytest.mark.usefixtures("crash_before_each_commit")
def test_null_key_changes_are_quarantined_once(spark, warehouse):
    changes = [
        (None, "a", "А", 1, 810, "2018-01-01", None, n, f"2018-01-0{n}") for n in (1, 9)
    ]
    warehouse.replace(tables.ACCOUNTS, small_bank.ledger(spark).accounts)
    change_feed = frame(spark, tables.ACCOUNT_CHANGES, changes)
    job = partial(ingest.merge_account_changes, warehouse)
    replay.replay_rows(change_feed, tables.ACCOUNT_CHANGES, job)
    assert_rows(warehouse.read(KEYLESS_CHANGES), changes)
    stored_df = Ledger.in_warehouse(warehouse).accounts
    assert_rows(tables.ACCOUNTS.conform(stored_df), small_bank.ACCOUNTS)


def test_balances_start_from_the_opening_balances(spark, warehouse, tmp_path):
    empty_stream = runs.stream_table(spark, str(tmp_path), tables.POSTINGS)
    totals.maintain_balances(
        warehouse, small_bank.ledger(spark), empty_stream, SEED_DATE
    )
    expected = [(1, 1000, 0), (2, 10, 0), (3, 500, 0), (4, 20, 0), (5, 0, 0)]
    assert_rows(totals.CURRENT_BALANCES.read(warehouse), expected)


def test_change_log_compaction_preserves_rows_and_drops_old_batches(spark, warehouse):
    change_log = ChangeLog(
        Table("dm", "notes", layout(key=BIGINT, note=STRING)), ("key",), fold_every=2
    )
    change_log.create(warehouse)
    batches = [
        [(1, "a"), (2, "b"), (3, "c")],
        [(1, None)],
        [(2, None, True)],
        [(4, "d")],
        [(3, "newer")],
        [(2, "back")],
    ]
    for batch_id, rows in enumerate(batches, start=-1):
        for _ in range(2):
            batch_df = frame(spark, "key bigint, note string, withdrawn boolean", rows)
            change_log.record(warehouse, batch_id, batch_df)
    assert_rows(
        change_log.read(warehouse, before=4), [(1, None), (3, "newer"), (4, "d")]
    )
    assert_rows(
        warehouse.read(change_log.table),
        [(1, None), (2, "back"), (3, "newer"), (4, "d")],
    )
    assert_rows(
        warehouse.read(change_log.entries).select("batch_id"), [(3,), (3,), (3,), (4,)]
    )


def test_partitioned_change_log_compacts_only_changed_days(spark, warehouse):
    table = Table("dm", "notes", layout(day=DATE, note=STRING), ("day",))
    change_log = ChangeLog(table, ("day",), fold_every=2)
    change_log.create(warehouse)
    for batch_id, day in enumerate("11222"):
        batch_df = frame(spark, table, [(f"2018-01-0{day}", str(batch_id))])
        change_log.record(warehouse, batch_id, batch_df)
    assert_rows(change_log.read(warehouse), [("2018-01-01", "1"), ("2018-01-02", "4")])
    partitions = [("2018-01-01", "1"), ("2018-01-02", "3"), ("2018-01-02", "4")]
    assert warehouse.partitions(change_log.entries) == partitions


def test_interrupted_compaction_does_not_double_count_partial_aggregates(
    spark, warehouse, monkeypatch
):
    aggregates = DailyPartialAggregates(
        DailyPartialAggregates.of("counts", "day", amount=BIGINT).table, fold_every=2
    )

    def record_batch(batch_id):
        batch_df = frame(spark, "day date, amount long", [("2018-01-01", 10**batch_id)])
        aggregates.record(warehouse, batch_id, batch_df)

    for batch_id in range(5):
        with monkeypatch.context() as patch:
            patch.setattr(warehouse, "drop_partitions", lambda *_: None)
            record_batch(batch_id)
        record_batch(batch_id)
    assert_rows(
        aggregates.read(warehouse, [date(2018, 1, 1)]).agg(F.sum("amount")), [(11111,)]
    )
    assert warehouse.partitions(aggregates.table) == [
        ("2018-01-01", "-4"),
        ("2018-01-01", "4"),
    ]


def test_single_posting_writes_two_rows_preserved_by_later_fill(
    spark, warehouse, tmp_path
):
    ledger = small_bank.ledger(spark)
    change_log = totals.STREAMED_TURNOVER.changes
    initial_postings = [("2018-01-09", account, 1, 1, 1) for account in range(100, 600)]
    fills.fill_turnover(warehouse, ledger, [date(2018, 1, 31)])
    for batch in (initial_postings, [("2018-01-09", 100, 1, 5, 5)]):
        frame(spark, tables.POSTINGS, batch).write.parquet(str(tmp_path), "append")
        postings = runs.stream_table(spark, str(tmp_path), tables.POSTINGS)
        runs.catch_up(totals.maintain_turnover(warehouse, ledger, postings))
    assert warehouse.read(change_log.entries).where("batch_id = 1").count() == 2
    streamed_rows = collect_rows(warehouse.read(tables.TURNOVER))
    assert (
        len(streamed_rows) == 503
        and (date(2018, 1, 9), 1, None, None, 505, 505) in streamed_rows
    )

    fills.fill_turnover(warehouse, ledger, [date(2018, 1, 10)])
    assert_rows(
        warehouse.read(tables.TURNOVER), [*streamed_rows, *small_bank.TURNOVER[3:7]]
    )


def test_streamed_change_writes_one_row_and_never_overwrites_newer_merge(
    spark, warehouse
):
    def make_change(account, change_id):
        return (
            account,
            str(change_id),
            *small_bank.ACCOUNTS[0][2:],
            change_id,
            "2018-01-01",
        )

    warehouse.replace(tables.ACCOUNTS, small_bank.ledger(spark).accounts)
    accounts.merge_accounts(
        warehouse, frame(spark, tables.ACCOUNT_CHANGES, [make_change(1, 20)])
    )
    change_feed = frame(
        spark, tables.ACCOUNT_CHANGES, [make_change(1, 10), make_change(2, 11)]
    )
    job = partial(ingest.merge_account_changes, warehouse)
    replay.replay_rows(change_feed, tables.ACCOUNT_CHANGES, job)
    entries = warehouse.read(ingest.STREAMED_ACCOUNTS.changes.entries)
    assert entries.where("batch_id = 0").count() == 2
    expected = [
        make_change(1, 20)[:8],
        make_change(2, 11)[:8],
        *small_bank.ACCOUNTS[2:],
    ]
    assert_rows(warehouse.read(tables.MERGED_ACCOUNTS), expected)


def test_postings_compaction_preserves_rows(warehouse, tmp_path):
    for number in range(3):
        (tmp_path / f"{number}.csv").write_text(f"header\n9.1.2018;{number}\n")
        runs.catch_up(ingest.load_posting_files(warehouse, str(tmp_path)))
    ingest.compact_postings(warehouse)
    stored_df = warehouse.read(ingest.STREAMED_POSTINGS)
    assert_rows(
        stored_df.select("credit_account_rk", "batch_id"), [(0, -1), (1, -1), (2, 2)]
    )


@pytest.mark.usefixtures("crash_before_each_commit", "shuffled_deliveries")
def test_rocksdb_state_survives_restarts(spark, hostile_snapshot):
    query = queries.stream_account_balance
    with override_spark_conf(
        spark, {runs._STATE_STORE_PROVIDER_KEY: runs._ROCKSDB_PROVIDER}
    ):
        assert_matches_sql(
            query(spark, hostile_snapshot), EXPECTED[query], hostile_snapshot
        )
