"""DuckDB SQL reference implementations of the reports, used by tests to verify Spark results."""

from tallyhouse.marts.expected_sql import (
    CURRENCY_CLASS,
    DEBIT_SIGN,
    FORM_101_SQL,
    LEDGER_ACCOUNT,
    LEGS_SQL,
    MONTH_BALANCES_SQL,
    POSTINGS_AT_CLOSE,
    QUARTER_BALANCES_SQL,
    QUARTER_FORM_101_SQL,
    TURNOVER_SQL,
    VALUED_POSTINGS_SQL,
    balances_sql,
    effective_rate_sql,
    form_101_sql,
    money_sql,
    turnover_sql,
    valid_on_sql,
)
from tallyhouse.tables import FORM_101_FIGURES, FORM_101_MEASURES

RECONCILIATION_SQL = f"""
SELECT ledger_account, characteristic,
       {money_sql("coalesce(balance_in_total, 0) + sign * net_debit")} AS expected_out,
       {money_sql("coalesce(balance_out_total, 0)")} AS reported_out,
       {money_sql("reported_out - expected_out")} AS difference,
       CASE WHEN sign IS NULL THEN 'unknown_type' WHEN difference = 0 THEN 'ok' ELSE 'break' END
         AS status,
       {money_sql("reported_out - coalesce(balance_out_rub, 0) - coalesce(balance_out_val, 0)")}
         AS unclassified_out
FROM (SELECT *, CASE characteristic WHEN 'А' THEN 1 WHEN 'П' THEN -1 END AS sign,
             coalesce(turn_deb_total, 0) - coalesce(turn_cre_total, 0) AS net_debit
      FROM ({FORM_101_SQL}))
"""

_SUBTOTAL_EXPRS = ", ".join(
    money_sql(f"sum({figure}_total)") + f" AS {figure}_total"
    for figure in FORM_101_FIGURES
)

SUBTOTALS_SQL = f"""
WITH lines AS MATERIALIZED (
  SELECT *, ledger_account // 100 AS first_order_account FROM ({FORM_101_SQL}))
SELECT 'ledger' AS level, characteristic, chapter, first_order_account, ledger_account,
       count(*) AS report_rows, {_SUBTOTAL_EXPRS} FROM lines GROUP BY ALL
UNION ALL SELECT 'first_order', characteristic, chapter, first_order_account, NULL,
       count(*), {_SUBTOTAL_EXPRS} FROM lines GROUP BY ALL
UNION ALL SELECT 'chapter', characteristic, chapter, NULL, NULL, count(*), {_SUBTOTAL_EXPRS}
FROM lines GROUP BY ALL
UNION ALL SELECT 'total', characteristic, NULL, NULL, NULL, count(*), {_SUBTOTAL_EXPRS}
FROM lines GROUP BY ALL
"""

MONTH_OVER_MONTH_SQL = f"""
WITH reports AS MATERIALIZED ({QUARTER_FORM_101_SQL})
SELECT from_date, ledger_account,
       CASE WHEN p.to_date IS NULL THEN 'new' WHEN c.to_date IS NULL THEN 'gone' ELSE 'both' END
         AS presence,
       {money_sql("coalesce(p.balance_out_total, 0)")} AS previous_out,
       {money_sql("coalesce(c.balance_in_total, 0)")} AS balance_in,
       {money_sql("coalesce(c.balance_out_total, 0)")} AS balance_out,
       {money_sql("balance_in - previous_out")} AS carry_gap,
       (balance_out - previous_out)::DOUBLE / nullif(abs(previous_out), 0)::DOUBLE AS growth
FROM reports c
FULL JOIN (SELECT * REPLACE (to_date + 1 AS from_date) FROM reports) p
  USING (from_date, ledger_account)
WHERE from_date IN (DATE '2018-02-01', DATE '2018-03-01')
"""

_FILED_TURNOVER_SQL = turnover_sql(POSTINGS_AT_CLOSE)
_FILED_REPORT_SQL = form_101_sql(
    ["2018-02-01"], balances_sql("2018-01-31", _FILED_TURNOVER_SQL), _FILED_TURNOVER_SQL
)

RESTATEMENT_SQL = f"""
SELECT *, {money_sql("coalesce(final_value, 0) - coalesce(filed_value, 0)")} AS difference
FROM (
  SELECT ledger_account, unnest({list(FORM_101_MEASURES)}) AS measure,
         unnest([{", ".join(f"a.{name}" for name in FORM_101_MEASURES)}]) AS filed_value,
         unnest([{", ".join(f"b.{name}" for name in FORM_101_MEASURES)}]) AS final_value
  FROM ({_FILED_REPORT_SQL}) a FULL JOIN ({FORM_101_SQL}) b USING (ledger_account))
WHERE filed_value IS DISTINCT FROM final_value
"""


def _join_account_versions_sql(balances_query: str) -> str:
    return f"""(
    SELECT b.*, char_type, {LEDGER_ACCOUNT} AS ledger_account
    FROM ({balances_query}) b JOIN (SELECT DISTINCT * FROM md_account_d) a
      ON a.account_rk = b.account_rk AND {valid_on_sql("a", "on_date")})"""


TOP_ACCOUNTS_SQL = f"""
SELECT ledger_account,
       (row_number() OVER (PARTITION BY ledger_account
                           ORDER BY abs(balance_out_rub) DESC, account_rk))::INT AS position,
       account_rk, balance_out_rub,
       abs(balance_out_rub)::DOUBLE
         / (sum(abs(balance_out_rub)) OVER (PARTITION BY ledger_account))::DOUBLE AS share
FROM {_join_account_versions_sql(MONTH_BALANCES_SQL)}
WHERE on_date = DATE '2018-01-31' AND balance_out_rub <> 0 AND ledger_account IS NOT NULL
QUALIFY position <= 10
"""

TRIAL_BALANCE_SQL = f"""
SELECT on_date, ledger_account, count(*) AS accounts,
       {money_sql("sum(coalesce(debet_amount_rub, 0))")} AS debet_amount_rub,
       {money_sql("sum(coalesce(credit_amount_rub, 0))")} AS credit_amount_rub,
       {money_sql("sum(coalesce(balance_out_rub, 0))")} AS balance_out_rub
FROM {_join_account_versions_sql(QUARTER_BALANCES_SQL)} LEFT JOIN ({TURNOVER_SQL}) USING (account_rk, on_date)
WHERE ledger_account IS NOT NULL GROUP BY on_date, ledger_account
"""

REVALUATION_SQL = f"""
SELECT on_date, account_rk, currency_rk, balance_out, balance_out_rub, rate,
       {money_sql("balance_out * rate")} AS revalued_rub,
       {money_sql("revalued_rub - balance_out_rub")} AS difference
FROM (SELECT *, {effective_rate_sql("b.currency_rk", "b.on_date")} AS rate
      FROM ({QUARTER_BALANCES_SQL}) b WHERE on_date = last_day(on_date))
WHERE balance_out IS NOT NULL AND rate IS NOT NULL
"""

CURRENCY_POSITIONS_SQL = f"""
SELECT * EXCLUDE (rate), {money_sql("net_position * rate")} AS net_position_rub
FROM (
  SELECT *, {money_sql("assets - liabilities")} AS net_position,
         coalesce({effective_rate_sql("p.currency_rk", "p.on_date")}, 1)::DECIMAL(14, 8) AS rate
  FROM (
    SELECT on_date, currency_rk,
           {money_sql("sum(if(char_type = 'А', balance_out, 0))")} AS assets,
           {money_sql("sum(if(char_type = 'П', balance_out, 0))")} AS liabilities
    FROM {_join_account_versions_sql(QUARTER_BALANCES_SQL)}
    WHERE currency_rk IS NOT NULL AND balance_out IS NOT NULL GROUP BY on_date, currency_rk) p)
"""

MONTHLY_AVERAGES_SQL = f"""
SELECT account_rk, date_trunc('month', on_date)::DATE AS month_start, count(*)::INT AS days,
       sum(balance_out_rub)::DOUBLE / count(*) AS average_rub,
       min(balance_out_rub) AS min_rub, max(balance_out_rub) AS max_rub,
       first(on_date ORDER BY balance_out_rub DESC, on_date) AS max_date,
       first(balance_out_rub ORDER BY on_date DESC) AS last_rub
FROM ({QUARTER_BALANCES_SQL}) WHERE balance_out_rub IS NOT NULL GROUP BY account_rk, month_start
"""

BALANCE_INTERVALS_SQL = f"""
SELECT account_rk, min(on_date) AS from_date, max(on_date) AS to_date,
       currency_rk, balance_out, balance_out_rub
FROM (
  SELECT *, on_date - (row_number() OVER (
    PARTITION BY account_rk, currency_rk, balance_out, balance_out_rub
    ORDER BY on_date))::INT AS run
  FROM ({QUARTER_BALANCES_SQL}))
GROUP BY account_rk, currency_rk, balance_out, balance_out_rub, run
"""

NEGATIVE_BALANCE_PERIODS_SQL = f"""
SELECT account_rk, min(on_date) AS from_date, max(on_date) AS to_date, count(*)::INT AS days,
       min(balance_out) AS lowest_balance,
       first(on_date ORDER BY balance_out, on_date) AS lowest_date,
       max(on_date) = DATE '2018-03-31' AS ongoing
FROM (
  SELECT *, on_date - (row_number() OVER (PARTITION BY account_rk ORDER BY on_date))::INT AS run
  FROM ({QUARTER_BALANCES_SQL}) WHERE balance_out < 0)
GROUP BY account_rk, run
"""

DROPPED_BALANCES_SQL = f"""
WITH mart AS MATERIALIZED (
  SELECT *, max(on_date) OVER (PARTITION BY account_rk) AS final_day FROM ({QUARTER_BALANCES_SQL}))
SELECT b.account_rk, b.on_date, b.balance_out, b.balance_out_rub,
       CASE WHEN n.on_date IS NOT NULL THEN 'unknown_type'
            WHEN b.final_day > b.on_date THEN 'gap' ELSE 'closed' END AS reason
FROM mart b LEFT JOIN mart n ON n.account_rk = b.account_rk AND n.on_date = b.on_date + 1
WHERE b.on_date < DATE '2018-03-31' AND (b.balance_out <> 0 OR b.balance_out_rub <> 0)
  AND n.balance_out IS NULL
"""

ACCOUNT_OPENINGS_SQL = f"""
SELECT account_rk, min({DEBIT_SIGN}) AS sign,
       coalesce((SELECT max(balance_out) FROM ft_balance_f b
                 WHERE b.account_rk = a.account_rk AND on_date = DATE '2017-12-31'), 0) AS opening
FROM md_account_d a WHERE account_rk IS NOT NULL
GROUP BY account_rk HAVING abs(sum({DEBIT_SIGN})) = count(*)
"""

APPLIED_LEGS_SQL = f"""
SELECT *, if(side = 'db', amount, -amount) AS net_debit FROM ({LEGS_SQL})
WHERE amount IS NOT NULL AND oper_date >= DATE '2018-01-01'
"""

STATEMENTS_SQL = f"""
SELECT account_rk, count(*) OVER lines AS line_no, oper_date, received_at, side, amount,
       counter_account_rk, {money_sql("opening + sum(sign * net_debit) OVER lines")} AS balance_after
FROM ({APPLIED_LEGS_SQL}) JOIN ({ACCOUNT_OPENINGS_SQL}) USING (account_rk)
WINDOW lines AS (
  PARTITION BY account_rk
  ORDER BY oper_date, received_at, side, amount, counter_account_rk NULLS LAST
  ROWS UNBOUNDED PRECEDING)
"""

NUMBERED_TURNOVER_SQL = f"""
SELECT row_number() OVER (ORDER BY on_date DESC, account_rk NULLS LAST,
                          credit_amount_rub NULLS LAST, debet_amount_rub NULLS LAST) AS position, *
FROM ({TURNOVER_SQL})
"""

OPEN_ACCOUNTS_SQL = f"""
SELECT account_rk, account_number, char_type, ledger_account,
       (SELECT min(ledger_account_name) FROM md_ledger_account_s c
        WHERE c.ledger_account = a.ledger_account) AS ledger_account_name,
       {CURRENCY_CLASS} AS currency_class,
       (SELECT min(symbol) FROM md_currency_d c WHERE c.currency_rk = a.currency_rk) AS symbol
FROM (SELECT *, {LEDGER_ACCOUNT} AS ledger_account FROM md_account_d) a
WHERE {valid_on_sql("a", "DATE '2018-01-31'")}
"""

CORRESPONDENCE_SQL = f"""
SELECT date_trunc('month', oper_date)::DATE AS month_start, debet_ledger, credit_ledger,
       count(*) AS postings, {money_sql("sum(debet_amount_rub)")} AS debet_amount_rub,
       {money_sql("sum(credit_amount_rub)")} AS credit_amount_rub
FROM ({VALUED_POSTINGS_SQL}) WHERE oper_date IS NOT NULL GROUP BY ALL
"""


def local_time_sql(ts_expr: str) -> str:
    return f"strftime(make_timestamp(epoch_us({ts_expr})) + INTERVAL 3 HOUR, '%Y-%m-%d %H:%M:%S')"


LOG_LISTING_SQL = f"""
SELECT id, schema_name || '.' || table_name AS target,
       {local_time_sql("start_stage")} AS start_local, {local_time_sql("end_stage")} AS end_local,
       epoch_us(end_stage) - epoch_us(start_stage) AS duration_micros,
       stage_name || ': ' || coalesce(description, '') AS label
FROM load_log
"""

STAGE_DURATIONS_SQL = """
SELECT schema_name, table_name, stage_name, month_start, runs, negative_runs,
       sorted[(len(sorted) * 50 + 99) // 100] AS median_micros,
       sorted[(len(sorted) * 95 + 99) // 100] AS p95_micros, sorted[-1] AS max_micros
FROM (
  SELECT schema_name, table_name, stage_name,
         date_trunc('month', make_timestamp(epoch_us(end_stage)))::DATE AS month_start,
         count(*) AS runs, count(*) FILTER (micros < 0) AS negative_runs,
         list(micros ORDER BY micros) FILTER (micros >= 0) AS sorted
  FROM (SELECT *, epoch_us(end_stage) - epoch_us(start_stage) AS micros FROM load_log)
  GROUP BY ALL)
"""

LOGGED_FILLS_SQL = r"""
SELECT *, TRY_CAST(description[18:] AS DATE) AS on_date FROM load_log
WHERE regexp_full_match(description, 'date of report - \d{4}-\d\d-\d\d') AND year(on_date) > 0
"""

DAY_STATUS_SQL = f"""
WITH fills AS MATERIALIZED (
  SELECT on_date, end_stage, table_name = 'dm_account_turnover_f' AS of_turnover
  FROM ({LOGGED_FILLS_SQL}) WHERE table_name IN ('dm_account_turnover_f', 'dm_account_balance_f')
), days AS (
  SELECT on_date, max(end_stage) FILTER (of_turnover) AS turnover_filled_at,
         max(end_stage) FILTER (NOT of_turnover) AS balance_filled_at
  FROM (SELECT unnest(generate_series(min(on_date), max(on_date), INTERVAL 1 DAY))::DATE AS on_date
        FROM fills)
  LEFT JOIN fills USING (on_date) GROUP BY on_date)
SELECT *, CASE WHEN turnover_filled_at IS NULL THEN 'no_turnover'
               WHEN balance_filled_at IS NULL THEN 'no_balance'
               WHEN EXISTS (FROM fills f WHERE f.end_stage > d.balance_filled_at
                            AND f.on_date <= d.on_date - if(of_turnover, 0, 1)) THEN 'stale'
               ELSE 'current' END AS status
FROM days d
"""
