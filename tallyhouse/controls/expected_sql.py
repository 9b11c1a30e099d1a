"""DuckDB reference queries for the data quality checks, used in tests to verify Spark results."""

from tallyhouse.marts.expected_sql import (
    DEBIT_SIGN,
    LEDGER_ACCOUNT,
    LEGS_SQL,
    MONTH_BALANCES_SQL,
    POSTINGS_AT_CLOSE,
    RECEIVED_DATE,
    VALUED_LEGS_SQL,
    VALUED_POSTINGS_SQL,
    calendar_sql,
    day_totals_sql,
    money_sql,
    classified_figures_sql,
    valid_on_sql,
    version_days_sql,
)

DOUBLE_ENTRY_SQL = f"""
SELECT oper_date, count(*) AS postings, count(*) FILTER (lacking) AS incomplete,
       count(*) FILTER (NOT lacking AND abs(debet_amount_rub - credit_amount_rub) > 1)
         AS unbalanced,
       {money_sql("sum(coalesce(debet_amount_rub, 0))")} AS debet_rub,
       {money_sql("sum(coalesce(credit_amount_rub, 0))")} AS credit_rub,
       {money_sql("debet_rub - credit_rub")} AS difference
FROM (SELECT *, debet_account_rk IS NULL OR credit_account_rk IS NULL
                OR debet_amount IS NULL OR credit_amount IS NULL AS lacking
      FROM ({VALUED_POSTINGS_SQL}))
GROUP BY oper_date
"""

DUPLICATE_POSTINGS_SQL = f"""
SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount,
       count(*) AS copies, count(DISTINCT received_at) AS arrivals,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       {money_sql("sum(debet_amount) - min(debet_amount)")} AS excess_debet_amount
FROM ft_posting_f GROUP BY ALL HAVING count(*) > 1
"""

ORPHAN_LEGS_SQL = f"""
SELECT reason, account_rk, count(*) FILTER (side = 'db') AS debet_legs,
       count(*) FILTER (side = 'cr') AS credit_legs, {money_sql("sum(amount)")} AS amount,
       min(oper_date) AS first_date, max(oper_date) AS last_date
FROM (
  SELECT *, CASE
    WHEN account_rk IS NULL THEN 'null_account'
    WHEN NOT EXISTS (FROM md_account_d a WHERE a.account_rk = l.account_rk) THEN 'unknown_account'
    WHEN oper_date IS NULL THEN 'null_date'
    WHEN NOT EXISTS (FROM md_account_d a
                     WHERE a.account_rk = l.account_rk AND {valid_on_sql("a", "l.oper_date")})
      THEN 'not_open' END AS reason
  FROM ({LEGS_SQL}) l)
WHERE reason IS NOT NULL GROUP BY reason, account_rk
"""

LATENESS_SQL = f"""
SELECT oper_date, count(*) AS postings, count(*) FILTER (received > oper_date) AS late_postings,
       count(*) FILTER (received > last_day(oper_date)) AS after_month_end,
       max(received - oper_date)::INT AS max_lag_days,
       list(received - oper_date ORDER BY received)[(count(*) * 99 + 99) // 100]::INT
         AS p99_lag_days
FROM (SELECT oper_date, {RECEIVED_DATE} AS received FROM ft_posting_f)
WHERE oper_date IS NOT NULL GROUP BY oper_date
"""

AMOUNT_OUTLIERS_SQL = """
WITH debits AS (FROM ft_posting_f WHERE debet_amount > 0)
SELECT oper_date, debet_account_rk, credit_account_rk, debet_amount, median_amount, account_postings
FROM debits JOIN (
  SELECT debet_account_rk, count(*) AS account_postings,
         list(debet_amount ORDER BY debet_amount)[(count(*) + 1) // 2] AS median_amount
  FROM debits GROUP BY debet_account_rk
) USING (debet_account_rk)
WHERE account_postings >= 10 AND debet_amount > 50 * median_amount
"""

DORMANT_ACCOUNTS_SQL = f"""
SELECT account_rk, first_date, last_posting_date,
       (DATE '2018-03-31' - last_posting_date)::INT AS idle_days
FROM (SELECT account_rk, min(data_actual_date) AS first_date FROM md_account_d GROUP BY ALL)
SEMI JOIN (FROM md_account_d a WHERE {valid_on_sql("a", "DATE '2018-03-31'")}) USING (account_rk)
ANTI JOIN (FROM ({LEGS_SQL}) WHERE oper_date BETWEEN DATE '2018-03-02' AND DATE '2018-03-31')
  USING (account_rk)
LEFT JOIN (SELECT account_rk, max(oper_date) AS last_posting_date FROM ({LEGS_SQL})
           WHERE oper_date <= DATE '2018-03-31' GROUP BY ALL) USING (account_rk)
WHERE first_date < DATE '2018-03-02'
"""

VERSION_CONFLICTS_SQL = f"""
WITH different AS (
  SELECT *, count(*) AS copies, coalesce(data_actual_date <= data_actual_end_date, false) AS usable
  FROM md_account_d WHERE account_rk IS NOT NULL GROUP BY ALL
), stretches AS (
  SELECT account_rk, lead(bound) OVER (PARTITION BY account_rk ORDER BY bound) - bound AS days,
         (SELECT count(*) FROM different a
          WHERE a.account_rk = b.account_rk AND {valid_on_sql("a", "bound")}) AS depth
  FROM (SELECT DISTINCT account_rk, unnest([data_actual_date, data_actual_end_date + 1]) AS bound
        FROM different WHERE usable) b
)
SELECT account_rk, sum(copies)::BIGINT AS versions, sum(copies - 1)::BIGINT AS repeated_rows,
       count(*) FILTER (NOT usable) AS unusable_rows,
       coalesce(sum(days) FILTER (depth > 1), 0)::BIGINT AS overlap_days,
       coalesce(sum(days) FILTER (depth = 0), 0)::BIGINT AS gap_days
FROM (FROM different UNION ALL BY NAME FROM stretches)
GROUP BY account_rk HAVING repeated_rows + unusable_rows + overlap_days + gap_days > 0
"""

CHART_MISMATCHES_SQL = f"""
WITH a AS (SELECT *, {LEDGER_ACCOUNT} AS ledger_account FROM md_account_d)
SELECT account_rk, issue, count(*) AS versions FROM (
  SELECT account_rk, 'bad_number' AS issue FROM a WHERE ledger_account IS NULL
  UNION ALL
  SELECT account_rk, 'not_in_chart' FROM a ANTI JOIN md_ledger_account_s USING (ledger_account)
  WHERE ledger_account IS NOT NULL
  UNION ALL
  SELECT account_rk, 'bad_type' FROM a WHERE char_type IS NULL OR char_type NOT IN ('А', 'П')
  UNION ALL
  SELECT account_rk, 'type_differs' FROM a SEMI JOIN md_ledger_account_s c
    ON c.ledger_account = a.ledger_account
   AND c.characteristic = CASE char_type WHEN 'А' THEN 'П' WHEN 'П' THEN 'А' END
  UNION ALL
  SELECT account_rk, 'no_currency' FROM a WHERE currency_rk IS NULL OR currency_code IS NULL)
WHERE account_rk IS NOT NULL GROUP BY account_rk, issue
"""

RATE_COVERAGE_ISSUES_SQL = f"""
WITH foreign_currencies AS (
  SELECT currency_rk FROM md_currency_d WHERE currency_rk IS NOT NULL
  EXCEPT SELECT currency_rk FROM md_currency_d WHERE currency_code IN ('643', '810')
), days AS (
  SELECT *, (SELECT count(DISTINCT reduced_cource) FROM md_exchange_rate_d r
             WHERE r.currency_rk = c.currency_rk AND {valid_on_sql("r", "on_date")}) AS quotes
  FROM (SELECT currency_rk,
               unnest((SELECT list(on_date) FROM {calendar_sql("2017-12-31", "2018-03-31")})) AS on_date
        FROM foreign_currencies) c
), faults AS (
  SELECT *, if(quotes = 0, 'missing', 'conflicting') AS status, on_date - (row_number() OVER (
    PARTITION BY currency_rk, quotes = 0 ORDER BY on_date))::INT AS run
  FROM days WHERE quotes <> 1
)
SELECT f.currency_rk, min(on_date) AS from_date, max(on_date) AS to_date, status,
       count(side) AS legs
FROM faults f LEFT JOIN ({VALUED_LEGS_SQL}) l
  ON l.currency_rk = f.currency_rk AND l.oper_date = f.on_date
GROUP BY f.currency_rk, status, run
"""

TURNOVER_DRIFT_SQL = f"""
SELECT n.on_date, count(n.account_rk) AS accounts,
       {money_sql("sum(coalesce(n.debet_amount, 0) - coalesce(o.debet_amount, 0))")} AS debet_gap,
       {money_sql("sum(coalesce(n.credit_amount, 0) - coalesce(o.credit_amount, 0))")} AS credit_gap
FROM ({day_totals_sql()}) n LEFT JOIN ({day_totals_sql(POSTINGS_AT_CLOSE)}) o
  ON o.on_date = n.on_date AND o.account_rk IS NOT DISTINCT FROM n.account_rk
WHERE n.on_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31' AND n IS DISTINCT FROM o
GROUP BY n.on_date
"""

BREAK_CAUSES_SQL = f"""
WITH placed AS MATERIALIZED (
  SELECT *, CASE characteristic WHEN 'А' THEN 1 WHEN 'П' THEN -1 END AS sign
  FROM ({classified_figures_sql(["2018-02-01"], MONTH_BALANCES_SQL)})
  QUALIFY bool_or(figure = 'balance_in') OVER (PARTITION BY ledger_account)
), gaps AS (
  SELECT ledger_account, account_rk, sign,
         sum(amount * CASE figure WHEN 'balance_out' THEN 1 WHEN 'balance_in' THEN -1
                                  WHEN 'turn_deb' THEN -sign ELSE sign END) AS gap
  FROM placed WHERE sign IS NOT NULL GROUP BY ALL HAVING gap <> 0
), histories AS (
  SELECT account_rk, count(*) AS days, max(on_date) AS last_day, sum({DEBIT_SIGN}) AS signs
  FROM ({MONTH_BALANCES_SQL})
  JOIN ({version_days_sql("2018-01-01", "2018-01-31")}) USING (account_rk, on_date)
  GROUP BY account_rk
), openings AS (
  SELECT account_rk, count(*) AS copies FROM ft_balance_f
  WHERE on_date = DATE '2017-12-31' GROUP BY account_rk
)
SELECT ledger_account,
       CASE WHEN days IS NULL THEN 'no_balances' WHEN last_day < DATE '2018-01-31' THEN 'closed'
            WHEN signs IS DISTINCT FROM sign * days THEN 'type_differs'
            WHEN days < 31 THEN 'not_open_throughout'
            WHEN copies > 1 THEN 'repeated_opening' END AS cause,
       count(*) AS accounts, {money_sql("sum(gap)")} AS difference
FROM gaps LEFT JOIN histories USING (account_rk) LEFT JOIN openings USING (account_rk)
GROUP BY ALL
"""
