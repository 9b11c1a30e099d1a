"""Test populating the marts with SQL only, from a new session with no session-scoped definitions."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from tallyhouse import tables
from tallyhouse.marts.balances import filter_by_date
from tallyhouse.marts.routines import store_routines
from tallyhouse.plans import fills, sql_fills
from tallyhouse.tables import AUDIT_LOG, BALANCES, TURNOVER
from tests import small_bank
from tests.support import assert_rows, frame

NINTH = date(2018, 1, 9)
ELEVENTH = date(2018, 1, 11)


def test_scripts_replace_one_day_and_log_it(spark, warehouse):
    ledger = small_bank.ledger(
        spark, opening=[(1, 1, 1000, "2018-01-08"), (7, 1, 5, NINTH)]
    )
    for table in (tables.POSTINGS, tables.ACCOUNTS, tables.RATES):
        warehouse.replace(table, ledger.read(table))
    fills.create_balance_mart(warehouse, ledger, date(2018, 1, 8))
    stale_rows = [(NINTH, 8), (ELEVENTH, 8), ("2018-01-12", 8)]
    warehouse.replace(TURNOVER, frame(spark, TURNOVER, stale_rows))
    for _ in range(2):
        store_routines(warehouse)

    new_session = spark.newSession()
    for day in (NINTH, ELEVENTH):
        new_session.sql(sql_fills.build_turnover_script(warehouse), {"day": day})
    new_session.sql(sql_fills.build_balance_script(warehouse), {"day": NINTH})

    assert_rows(warehouse.read(TURNOVER), [*small_bank.TURNOVER[:3], stale_rows[2]])
    balances = warehouse.read(BALANCES)
    jan_9_balances = filter_by_date(balances, NINTH).select(
        "account_rk", "balance_out_rub"
    )
    assert_rows(jan_9_balances, [(1, 1084.8), (2, 115.2), (3, 200), (4, 0)])
    assert balances.count() == 5
    assert_rows(
        warehouse.read(AUDIT_LOG)
        .where("start_stage < end_stage")
        .drop("start_stage", "end_stage"),
        [
            (1, "dm", TURNOVER.name, "load data for", "date of report - 2018-01-09"),
            (2, "dm", TURNOVER.name, "load data for", "date of report - 2018-01-11"),
            (3, "dm", BALANCES.name, "load data", "date of report - 2018-01-09"),
        ],
    )


def test_scripts_reject_null_day_without_side_effects(spark, warehouse):
    ledger = small_bank.ledger(spark, opening=[(1, 1, 1000, None)])
    for table in (tables.POSTINGS, tables.ACCOUNTS, tables.RATES):
        warehouse.replace(table, ledger.read(table))
    fills.create_balance_mart(warehouse, ledger, date(2018, 1, 8))
    store_routines(warehouse)
    for build_script in (
        sql_fills.build_turnover_script,
        sql_fills.build_balance_script,
    ):
        with pytest.raises(SparkRuntimeException, match="a fill needs a day"):
            spark.newSession().sql(build_script(warehouse), {"day": None})
    assert_rows(warehouse.read(BALANCES), [(1, 1, 1000, None, 1000)])
    assert_rows(warehouse.read(AUDIT_LOG), [])
