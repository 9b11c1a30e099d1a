"""The three ledger calculations as SQL table functions that take a date.

    USE dm;
    SELECT * FROM account_turnover(DATE '2018-01-31')

Spark inlines each call, so the date argument prunes scans as a literal would. The routines can be
stored in a warehouse's catalog for all sessions, or defined for one session over any DataFrames.
They only return rows; `plans.sql_fills` has the SQL that stores and logs the results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse import tables
from tallyhouse.functions.accounts import ASSET, LIABILITY, ROUBLE_CODES
from tallyhouse.sources.ledger import Ledger
from tallyhouse.tables import BALANCES, FORM_101, FORM_101_MEASURES, TURNOVER, Table
from tallyhouse.warehouse.store import Warehouse

_INPUTS = {
    "postings": tables.POSTINGS,
    "accounts": tables.ACCOUNTS,
    "rates": tables.RATES,
    "chart": tables.CHART_OF_ACCOUNTS,
    "balances": BALANCES,
    "turnover": TURNOVER,
}

_ACCOUNT_TURNOVER_SQL = """
WITH legs AS (
  SELECT stack(2, credit_account_rk, credit_amount, NULL, debet_account_rk, NULL, debet_amount)
         AS (account_rk, credit, debet)
  FROM {postings} WHERE oper_date = for_date
), totals AS (
  SELECT account_rk,
         CAST(sum(credit) FILTER (WHERE account_rk IS NOT NULL) AS DECIMAL(23, 8)) AS credit_amount,
         CAST(sum(debet) FILTER (WHERE account_rk IS NOT NULL) AS DECIMAL(23, 8)) AS debet_amount
  FROM legs GROUP BY account_rk
), currencies AS (
  SELECT DISTINCT account_rk, currency_rk FROM {accounts}
  WHERE for_date BETWEEN data_actual_date AND data_actual_end_date
), rates AS (
  SELECT DISTINCT currency_rk, reduced_cource AS rate FROM {rates}
  WHERE for_date BETWEEN data_actual_date AND data_actual_end_date
), valued AS (
  SELECT DISTINCT account_rk,
    credit_amount, coalesce(CAST(credit_amount * rate AS DECIMAL(23, 8)), credit_amount) AS credit,
    debet_amount, coalesce(CAST(debet_amount * rate AS DECIMAL(23, 8)), debet_amount) AS debet
  FROM totals LEFT JOIN currencies USING (account_rk) LEFT JOIN rates USING (currency_rk)
)
SELECT for_date, * FROM valued
"""

# Equivalent versions are counted instead of joined, then replicated at the end. The previous day's
# balances use an inner join rather than an outer join, so that Spark can split skewed accounts.
_ACCOUNT_BALANCE_SQL = """
WITH kinds AS (
  SELECT account_rk, currency_rk, count(*) AS versions,
         CASE char_type WHEN '{asset}' THEN 1 WHEN '{liability}' THEN -1 END AS sign
  FROM {accounts} WHERE for_date BETWEEN data_actual_date AND data_actual_end_date
  GROUP BY account_rk, currency_rk, sign
), yesterday AS (
  SELECT account_rk, balance_out AS carried, balance_out_rub AS carried_rub
  FROM {balances} WHERE on_date = date_sub(for_date, 1)
), today AS (
  SELECT account_rk,
         coalesce(debet_amount, 0) - coalesce(credit_amount, 0) AS net_debit,
         coalesce(debet_amount_rub, 0) - coalesce(credit_amount_rub, 0) AS net_debit_rub
  FROM {turnover} WHERE on_date = for_date
), moving AS (
  SELECT * FROM kinds LEFT JOIN today USING (account_rk)
), opened AS (
  SELECT * FROM moving JOIN yesterday USING (account_rk)
  UNION ALL
  SELECT *, NULL, NULL FROM moving
  ANTI JOIN (SELECT DISTINCT account_rk FROM yesterday) USING (account_rk)
)
SELECT account_rk, currency_rk, coalesce(carried, 0) + sign * coalesce(net_debit, 0),
       for_date, coalesce(carried_rub, 0) + sign * coalesce(net_debit_rub, 0)
FROM opened
LATERAL VIEW explode(sequence(versions, 1, -10000)) AS still_due
LATERAL VIEW explode(sequence(1, least(still_due, 10000))) AS copy
"""

_FORM_101_SQL = """
WITH figures AS (
  SELECT account_rk, balance_out_rub AS amount,
         if(on_date < add_months(for_date, -1), 'balance_in', 'balance_out') AS figure
  FROM {balances}
  WHERE on_date IN (date_sub(add_months(for_date, -1), 1), date_sub(for_date, 1))
  UNION ALL
  SELECT account_rk, stack(2, debet_amount_rub, 'turn_deb', credit_amount_rub, 'turn_cre')
  FROM {turnover}
  WHERE on_date >= add_months(for_date, -1) AND on_date < for_date
), by_account AS (
  SELECT account_rk, figure, CAST(sum(amount) AS DECIMAL(23, 8)) AS amount
  FROM figures GROUP BY account_rk, figure
), placements AS (
  SELECT account_rk, CAST(count(*) AS DECIMAL(14, 0)) AS versions,
         try_cast(regexp_substr(account_number, '^[0-9]{{5}}') AS INT) AS ledger_account,
         CASE WHEN currency_code IN {rouble_codes} THEN 'rub'
              WHEN currency_code IS NOT NULL THEN 'val' END AS currency_class
  FROM {accounts}
  WHERE data_actual_date < for_date AND data_actual_end_date >= add_months(for_date, -1)
  GROUP BY account_rk, ledger_account, currency_class
), agreed_chart AS (
  SELECT ledger_account, min(chapter) AS chapter, min(characteristic) AS characteristic
  FROM (SELECT DISTINCT ledger_account, chapter, characteristic FROM {chart})
  GROUP BY ledger_account HAVING count(*) = 1
), lines AS (
  SELECT chapter, ledger_account, characteristic, {measures}
  FROM by_account JOIN placements USING (account_rk) JOIN agreed_chart USING (ledger_account)
  GROUP BY chapter, ledger_account, characteristic
  HAVING bool_or(figure = 'balance_in')
)
SELECT add_months(for_date, -1), date_sub(for_date, 1), * FROM lines
"""


def _measure_and_reserve_sql(measure: str) -> str:
    figure, split = measure.rsplit("_", 1)
    currency_filter = "" if split == "total" else f" AND currency_class = '{split}'"
    return (
        f"sum(amount * versions) FILTER (WHERE figure = '{figure}'{currency_filter}) AS {measure},"
        f" NULL AS r_{measure}"
    )


@dataclass(frozen=True)
class Routine:
    name: str
    result: Table
    body: str

    def store(self, warehouse: Warehouse) -> None:
        """Create or replace the routine in the database of the mart whose rows it returns."""
        name = warehouse.sql_name(self.result.named(self.result.schema_name, self.name))
        inputs = {label: warehouse.sql_name(table) for label, table in _INPUTS.items()}
        warehouse.spark.sql(
            f"CREATE OR REPLACE FUNCTION {self._definition(name, inputs)}"
        )

    def define(self, **inputs: DataFrame) -> None:
        """Create or replace the routine for this session, registering each input as a temp view."""
        views = {label: f"{self.name}_{label}" for label in inputs}
        for label, df in inputs.items():
            df.createOrReplaceTempView(views[label])
        spark = next(iter(inputs.values())).sparkSession
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {self._definition(self.name, views)}"
        )

    def _definition(self, name: str, inputs: dict[str, str]) -> str:
        columns = ", ".join(
            f"{f.name} {f.dataType.simpleString()}" for f in self.result.schema
        )
        body = self.body.format(
            **inputs,
            asset=ASSET,
            liability=LIABILITY,
            rouble_codes=ROUBLE_CODES,
            measures=", ".join(map(_measure_and_reserve_sql, FORM_101_MEASURES)),
        )
        return f"{name}(for_date DATE) RETURNS TABLE ({columns}) RETURN {body}"


ACCOUNT_TURNOVER = Routine("account_turnover", TURNOVER, _ACCOUNT_TURNOVER_SQL)
ACCOUNT_BALANCE = Routine("account_balance", BALANCES, _ACCOUNT_BALANCE_SQL)
REPORT = Routine("form_101", FORM_101, _FORM_101_SQL)


def store_routines(warehouse: Warehouse) -> None:
    """Create or replace all three routines in the warehouse, creating any missing tables first."""
    for table in (*_INPUTS.values(), tables.AUDIT_LOG):
        warehouse.create(table)
    for routine in (ACCOUNT_TURNOVER, ACCOUNT_BALANCE, REPORT):
        routine.store(warehouse)


def define_turnover_routine(ledger: Ledger) -> None:
    """Register `account_turnover(day)` for this session; it returns that day's turnover rows."""
    ACCOUNT_TURNOVER.define(
        postings=ledger.postings, accounts=ledger.accounts, rates=ledger.rates
    )


def define_mart_routines(
    ledger: Ledger, balances: DataFrame, turnover: DataFrame
) -> None:
    """Register temporary `account_balance(day)` and `form_101(report_date)` over these marts."""
    inputs = {"accounts": ledger.accounts, "balances": balances, "turnover": turnover}
    ACCOUNT_BALANCE.define(**inputs)
    REPORT.define(**inputs, chart=ledger.chart)
