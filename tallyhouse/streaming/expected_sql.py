"""DuckDB reference queries for the streams' final output, used by tests to verify Spark results."""

from tallyhouse.marts.expected_sql import (
    LEGS_SQL,
    RECEIVED_DATE,
    VALUED_LEGS_SQL,
    money_sql,
)
from tallyhouse.reports.expected_sql import ACCOUNT_OPENINGS_SQL, APPLIED_LEGS_SQL
from tallyhouse.sources.expected_sql import loaded_sql
from tallyhouse.tables import RAW_POSTINGS

STREAMED_POSTINGS_SQL = loaded_sql(RAW_POSTINGS, "file_name", "line_no")

CURRENT_BALANCES_SQL = f"""
SELECT account_rk, {money_sql("opening + coalesce(sum(sign * net_debit), 0)")} AS balance,
       count(side) AS legs, max(received_at) AS last_received_at
FROM ({ACCOUNT_OPENINGS_SQL}) LEFT JOIN ({APPLIED_LEGS_SQL}) USING (account_rk)
GROUP BY account_rk, opening
"""

HOURLY_TURNOVER_SQL = f"""
SELECT date_trunc('hour', make_timestamp(epoch_us(received_at))) AT TIME ZONE 'UTC' AS hour_start,
       ledger_account, count(*) AS legs,
       {money_sql("coalesce(sum(amount_rub) FILTER (side = 'db'), 0)")} AS debet_rub,
       {money_sql("coalesce(sum(amount_rub) FILTER (side = 'cr'), 0)")} AS credit_rub
FROM ({VALUED_LEGS_SQL}) WHERE ledger_account IS NOT NULL GROUP BY ALL
"""

REFILL_QUEUE_SQL = f"""
SELECT account_rk, min(oper_date) AS refill_from, count(*) AS late_legs,
       max(received_at) AS last_received_at
FROM ({LEGS_SQL}) WHERE {RECEIVED_DATE} > oper_date AND account_rk IS NOT NULL GROUP BY account_rk
"""

RESENT_POSTINGS_SQL = """
SELECT *, lag(received_at) OVER (
  PARTITION BY oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount
  ORDER BY received_at) AS previous_received_at
FROM ft_posting_f QUALIFY received_at <= previous_received_at + INTERVAL 24 HOUR
"""

REVERSED_POSTINGS_SQL = """
SELECT a.*, min(b.received_at) AS reversed_at
FROM ft_posting_f a JOIN ft_posting_f b
  ON b.credit_account_rk = a.debet_account_rk AND b.credit_amount = a.debet_amount
 AND b.debet_account_rk = a.credit_account_rk AND b.debet_amount = a.credit_amount
 AND b.received_at > a.received_at AND b.received_at <= a.received_at + INTERVAL 72 HOUR
WHERE a.debet_account_rk <> a.credit_account_rk AND a.debet_amount > 0 AND a.credit_amount > 0
GROUP BY ALL
"""

DEBIT_BURSTS_SQL = f"""
SELECT account_rk, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       count(*) AS postings, {money_sql("sum(debet_amount)")} AS debet_amount
FROM (
  SELECT *, count(*) FILTER (paused) OVER (PARTITION BY account_rk ORDER BY received_at) AS burst
  FROM (
    SELECT debet_account_rk AS account_rk, received_at, debet_amount,
           received_at - INTERVAL 10 MINUTE
             > lag(received_at) OVER (PARTITION BY debet_account_rk ORDER BY received_at) AS paused
    FROM ft_posting_f WHERE debet_account_rk IS NOT NULL))
GROUP BY account_rk, burst HAVING count(*) >= 5
"""
