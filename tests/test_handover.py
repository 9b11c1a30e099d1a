"""Tests for alternating batch and streaming writes to the turnover mart."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import Warehouse
from tallyhouse.marts import preview
from tallyhouse.marts.balances import filter_by_date
from tallyhouse.plans import fills
from tallyhouse.streaming import runs, totals
from tallyhouse.streaming.journal import ChangeLog, MergeOnReadTable
from tallyhouse.tables import AUDIT_LOG, POSTINGS, TURNOVER
from tests import small_bank
from tests.small_bank import JANUARY
from tests.support import assert_rows, assert_multiset_equal, frame, collect_rows

NINTH, TENTH = date(2018, 1, 9), date(2018, 1, 10)
# Account 2 gets two rows on January 10, and its tiny amounts round differently before and after summing.
RATES = [*small_bank.RATES, (3, "0.4", TENTH, TENTH)]
TINY_AMOUNT = "0.00000001"


class IngestionHarness:
    """Ingest postings by batch or stream, and compare the mart with a full recomputation."""

    def __init__(self, warehouse, landing):
        self.warehouse = warehouse
        self.landing = str(landing)
        self.postings = []

    @property
    def ledger(self):
        return small_bank.ledger(self.warehouse.spark, self.postings, rates=RATES)

    def reopened(self):
        return Warehouse(
            self.warehouse.spark, self.warehouse.root, self.warehouse.prefix
        )

    def fill(self, days, postings=()):
        self.postings += postings
        fills.fill_turnover(self.reopened(), self.ledger, days)

    def stream(self, postings=()):
        spark = self.warehouse.spark
        if postings:
            self.postings += postings
            frame(spark, POSTINGS, postings).write.parquet(self.landing, "append")
        stream_df = runs.stream_table(spark, self.landing, POSTINGS)
        runs.catch_up(totals.maintain_turnover(self.reopened(), self.ledger, stream_df))

    def assert_equals_one_fill(self):
        expected_df = preview.turnover(self.ledger, JANUARY)
        assert_multiset_equal(
            collect_rows(self.reopened().read(TURNOVER)), collect_rows(expected_df)
        )


@pytest.fixture
def bank(warehouse, tmp_path):
    harness = IngestionHarness(warehouse, tmp_path)
    harness.fill(JANUARY, small_bank.POSTINGS)
    return harness


def test_mart_matches_full_recompute_after_each_batch_or_stream_run(bank, warehouse):
    bank.stream(
        [
            (NINTH, 3, 1, 1, 1),
            (TENTH, 2, None, TINY_AMOUNT, 5),
            ("2018-01-20", 1, 3, None, 2),
        ]
    )
    account_turnover_df = (
        bank.reopened().read(TURNOVER).where(f"account_rk = 1 AND on_date = '{NINTH}'")
    )
    assert_rows(account_turnover_df, [(NINTH, 1, 115.2, 115.2, 201, 201)])
    bank.assert_equals_one_fill()

    bank.fill([NINTH], [(NINTH, 3, 1, 10, 10)])
    bank.assert_equals_one_fill()
    for _ in range(2):
        bank.stream(
            [
                (NINTH, 1, 3, 100, 100),
                (TENTH, 2, None, TINY_AMOUNT, 5),
                (None, 1, 3, 9, 9),
            ]
        )
        bank.assert_equals_one_fill()
    assert warehouse.read(AUDIT_LOG).count() == len(JANUARY) + 1


def test_stream_does_not_restore_rows_deleted_by_refill(bank):
    bank.stream([(NINTH, 3, 1, 1, 1)])
    bank.postings = [row for row in bank.postings if str(row[0]) != str(NINTH)]
    bank.fill([NINTH])
    bank.stream([(NINTH, 3, 1, 2, 2)])
    bank.assert_equals_one_fill()


def test_refill_and_resumed_stream_do_not_rewrite_other_partitions(bank, warehouse):
    def list_other_partition_files():
        root = Path(urlparse(warehouse.root).path)
        return {
            file for file in root.glob("dm/**/*.parquet") if str(NINTH) not in str(file)
        }

    bank.stream([(NINTH, 3, 1, 1, 1), (TENTH, 3, 1, 2, 2)])
    files_before = list_other_partition_files()
    bank.fill([NINTH], [(NINTH, 3, 1, 4, 4)])
    bank.stream([(NINTH, 3, 1, 8, 8)])
    assert list_other_partition_files() == files_before and len(files_before) == 3
    single_day_df = filter_by_date(bank.reopened().read(TURNOVER), TENTH)
    assert all(str(TENTH) in file for file in single_day_df.inputFiles())
    bank.assert_equals_one_fill()


@pytest.mark.parametrize("settled", [False, True])
@pytest.mark.parametrize("stored_days", ["TRUE", f"on_date = '{NINTH}'"])
def test_micro_batch_replayed_after_fill_is_applied_exactly_once(
    bank, monkeypatch, stored_days, settled
):
    original_record = MergeOnReadTable.record

    def record_and_crash(table, warehouse, batch_id, batch_df):
        original_record(table, warehouse, batch_id, batch_df.where(stored_days))
        raise RuntimeError("planned failure")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="planned"
    ):
        patch.setattr(MergeOnReadTable, "record", record_and_crash)
        bank.stream([(NINTH, 3, 1, 1, 1), (TENTH, 3, 1, 2, 2)])
    if settled:
        bank.reopened().settle(TURNOVER)
    bank.fill([NINTH], [(NINTH, 3, 1, 4, 4)])
    bank.stream()
    bank.assert_equals_one_fill()


def test_totals_accumulate_across_change_log_compaction(bank, monkeypatch):
    change_log = totals.STREAMED_TURNOVER.changes
    monkeypatch.setattr(
        MergeOnReadTable,
        "changes",
        ChangeLog(change_log.table, change_log.keys, fold_every=2),
    )
    for amount in (1, 10, 100, 1000):
        bank.stream([(NINTH, 3, 1, amount, amount)])
    bank.assert_equals_one_fill()
