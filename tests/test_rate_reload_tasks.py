"""Test that the turnover diff after a rate reload scales its partition count with the row count."""

from tallyhouse.defaults import MONTH
from tallyhouse.operators.sizing import SORTED_ROWS_PER_TASK
from tallyhouse.plans import fills, loads, refills
from tallyhouse.tables import RATES
from tests.support import (
    OPEN_END_DATE,
    assert_rows,
    frame,
    make_ledger,
    override_spark_conf,
)


def test_diff_partition_count_scales_with_row_count(spark, warehouse, monkeypatch):
    day = MONTH.first
    ledger = make_ledger(
        spark,
        ft_posting_f=[(day, account, account, 2, 2) for account in range(750)],
        md_account_d=[(1, "30102", "А", 3, 840, day, OPEN_END_DATE)],
    )
    rate = {"currency_rk": 3, "reduced_cource": 60}
    rates_df = frame(
        spark, RATES, [[rate.get(column, day) for column in RATES.columns]]
    )
    monkeypatch.setattr(
        loads, "load_table", lambda *_: warehouse.replace(RATES, rates_df)
    )
    fills.fill_turnover(warehouse, ledger)
    with override_spark_conf(spark, {SORTED_ROWS_PER_TASK: "50"}):
        changes_df = refills.reload_rates(warehouse, ledger, "rates")
    assert changes_df.rdd.getNumPartitions() == 30
    result = changes_df.select("change", "account_rk", "debet_amount_rub")
    assert_rows(result, [("removed", 1, 2), ("added", 1, 120)])
