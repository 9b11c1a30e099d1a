"""Test that Form 101 aggregates the stored marts in tasks sized by row count."""

from tallyhouse.defaults import MONTH, REPORT_DATE
from tallyhouse.operators.lookup import ROWS_PER_TASK
from tallyhouse.operators.sizing import SORTED_ROWS_PER_TASK
from tallyhouse.plans import fills
from tallyhouse.tables import BALANCES, FORM_101, TURNOVER
from tests import small_bank
from tests.support import (
    OPEN_END_DATE,
    assert_rows,
    frame,
    collect_plan_metrics,
    override_spark_conf,
)


def test_report_task_count_scales_with_mart_row_count(spark, warehouse, monkeypatch):
    accounts, reports = range(1000), {}
    versions = [
        (account, "30102", "А", 1, 810, MONTH.first, OPEN_END_DATE)
        for account in accounts
    ]
    ledger = small_bank.ledger(
        spark, [], versions, opening=[(1, 1, 10, MONTH.day_before)] * 500
    )
    fills.write_seed_balances(warehouse, ledger, MONTH.day_before)
    turnover = [(MONTH.first, account, 2, 2, 3, 3) for account in accounts]
    warehouse.replace(TURNOVER, frame(spark, TURNOVER, turnover))
    assert warehouse.read(BALANCES).count() == 500

    def capture_report(warehouse, table, rows, periods):
        reports[table.name] = rows

    monkeypatch.setattr(fills, "replace_periods", capture_report)
    with override_spark_conf(spark, {ROWS_PER_TASK: "50", SORTED_ROWS_PER_TASK: "50"}):
        fills.fill_form_101(warehouse, ledger, [REPORT_DATE])
    totals = reports[FORM_101.name].select(
        "balance_in_total", "turn_deb_total", "turn_cre_total"
    )
    assert 30 in collect_plan_metrics(totals, "Exchange", "numPartitions")
    assert_rows(totals, [(5000, 3000, 2000)])
