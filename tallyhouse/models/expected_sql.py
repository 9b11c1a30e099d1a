"""DuckDB reference SQL for the models' exact output columns. Tests score predictions separately."""

from tallyhouse.marts.expected_sql import LEGS_SQL, VALUED_LEGS_SQL

DAILY_LEG_COUNTS_SQL = f"""
WITH legs AS ({VALUED_LEGS_SQL})
SELECT ledger_account, on_date,
       (SELECT count(*) FROM legs l
        WHERE l.ledger_account = known.ledger_account AND oper_date = on_date) AS actual_legs,
       baseline_legs
FROM (
  SELECT ledger_account, count(*) / 59 AS baseline_legs,
         DATE '2018-03-01' + unnest(range(31))::INT AS on_date
  FROM legs
  WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-02-28' AND ledger_account IS NOT NULL
  GROUP BY ledger_account) known
"""

DORMANCY_OUTCOMES_SQL = f"""
SELECT account_rk, count(*) FILTER (month = '2018-02') AS february_legs,
       NOT bool_or(month = '2018-03') AS went_silent
FROM (SELECT *, strftime(oper_date, '%Y-%m') AS month FROM ({LEGS_SQL}))
WHERE account_rk IS NOT NULL GROUP BY account_rk HAVING february_legs > 0
"""

USAGE_PROFILES_SQL = f"""
SELECT account_rk, count(*) AS legs, count(DISTINCT counter_account_rk) AS counterparties,
       avg((side = 'db')::INT) AS debit_share, avg((isodow(oper_date) > 5)::INT) AS weekend_share
FROM ({LEGS_SQL}) WHERE account_rk IS NOT NULL AND oper_date IS NOT NULL GROUP BY account_rk
"""
