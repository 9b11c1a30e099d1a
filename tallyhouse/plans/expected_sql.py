"""DuckDB reference queries for the expected job outputs, which tests compare with the Spark results."""

from __future__ import annotations

from datetime import date

from tallyhouse import tables
from tallyhouse.marts.expected_sql import (
    CONSISTENT_CHART_SQL,
    FORM_101_SQL,
    LEDGER_ACCOUNT,
    MONTH_BALANCES_SQL,
    OPENING_SQL,
    POSTINGS_AT_CLOSE,
    QUARTER_BALANCES_SQL,
    QUARTER_FORM_101_SQL,
    RECEIVED_DATE,
    REJECTED_ACCOUNTS_SQL,
    SEED_SQL,
    TURNOVER_SQL,
    balances_sql,
    calendar_sql,
    effective_rate_sql,
    figures_sql,
    form_101_sql,
    measure_sql,
    money_sql,
    next_balance_sql,
    turnover_sql,
    valid_on_sql,
)
from tallyhouse.periods import DateRange
from tallyhouse.plans.loads import STANDARD_LOADS
from tallyhouse.sources.expected_sql import (
    valid_headers_sql,
    loaded_by_header_sql,
    loaded_sql,
    parsed_sql,
    undeclared_summary_sql,
)

LOADED_POSTINGS_SQL = loaded_sql(tables.RAW_POSTINGS)
LOADED_OPENING_BALANCES_SQL = loaded_sql(tables.OPENING_BALANCES)
LOADED_ACCOUNTS_SQL = loaded_sql(tables.ACCOUNTS)
LOADED_CURRENCIES_SQL = loaded_sql(tables.RAW_CURRENCIES)
LOADED_RATES_SQL = loaded_sql(tables.RATES)
LOADED_CHART_SQL = loaded_sql(tables.CHART_OF_ACCOUNTS)

_ALL_PARSED_LINES_SQL = " UNION ALL ".join(
    f"""SELECT '{load.table.name}' AS table_name, file_name, line_no, reason, column_name
        FROM ({parsed_sql(load.table)})"""
    for load in STANDARD_LOADS
)

REJECTED_LINES_SQL = (
    f"FROM ({_ALL_PARSED_LINES_SQL}) WHERE line_no > 1 AND reason IS NOT NULL"
)

FILE_COUNTS_SQL = f"""
SELECT table_name, file_name, count(line_no) AS data_lines,
       count(line_no) - count(reason) AS loaded_rows, count(reason) AS rejected_lines
FROM (
  SELECT 'ft_posting_f' AS table_name, file_name FROM posting_csv
  UNION SELECT 'ft_balance_f', file_name FROM balance_csv
  UNION SELECT 'md_account_d', file_name FROM account_csv
  UNION SELECT file_name[1:-5], file_name FROM lookup_csv
  WHERE file_name IN ('md_currency_d.csv', 'md_exchange_rate_d.csv', 'md_ledger_account_s.csv')
) LEFT JOIN (FROM ({_ALL_PARSED_LINES_SQL}) WHERE line_no > 1) USING (table_name, file_name)
GROUP BY table_name, file_name
"""


def _reimported_report_sql(report_query: str) -> str:
    null_normalized_cols = ", ".join(
        f"CASE WHEN {name} NOT IN ('', 'NA', 'NULL', 'NaN') THEN {name} END AS {name}"
        for name in ("chapter", "characteristic")
    )
    return f"SELECT * REPLACE ({null_normalized_cols}) FROM ({report_query})"


def _csv_records_sql(report_query: str) -> str:
    fields = ", ".join(
        f"""coalesce(CASE WHEN regexp_matches({name}::TEXT, '[,"\\r\\n]')
                          THEN '"' || replace({name}::TEXT, '"', '""') || '"'
                          ELSE {name}::TEXT END, '')"""
        for name in tables.FORM_101.columns
    )
    header = ",".join(tables.FORM_101.columns)
    return f"SELECT '{header}' AS line UNION ALL SELECT concat_ws(',', {fields}) FROM ({report_query})"


FORM_101_RECORDS_SQL = _csv_records_sql(FORM_101_SQL)
FORM_101_COPY_SQL = _reimported_report_sql(FORM_101_SQL)
QUARTER_RECORDS_SQL = _csv_records_sql(QUARTER_FORM_101_SQL)
QUARTER_COPY_SQL = _reimported_report_sql(QUARTER_FORM_101_SQL)

FORM_101_FROM_EXTRACTS_SQL = "WITH {} {}".format(
    ", ".join(
        f"{load.table.name} AS MATERIALIZED ({loaded_sql(load.table)})"
        for load in STANDARD_LOADS
    ),
    FORM_101_COPY_SQL,
)

MONTH_END_TURNOVER_SQL = f"FROM ({TURNOVER_SQL}) WHERE on_date = DATE '2018-01-31'"

MONTH_TURNOVER_SQL = f"""
FROM ({TURNOVER_SQL}) WHERE on_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31'
"""

FIRST_DAY_BALANCES_SQL = f"""
SELECT a.account_rk, a.currency_rk, {next_balance_sql("y")} AS balance_out, DATE '2018-01-01' AS on_date,
       {next_balance_sql("y", "_rub")} AS balance_out_rub
FROM (FROM md_account_d a WHERE {valid_on_sql("a", "DATE '2018-01-01'")}) a
LEFT JOIN ({OPENING_SQL}) y USING (account_rk)
LEFT JOIN (FROM ({TURNOVER_SQL}) WHERE on_date = DATE '2018-01-01') t USING (account_rk)
"""

FORM_101_PERIODS_SQL = form_101_sql(
    ["2018-02-01", "2018-03-01", "2018-03-31", "2018-04-01"], QUARTER_BALANCES_SQL
)

POINT_IN_TIME_FORM_101_SQL = f"""
WITH figures AS MATERIALIZED (
  SELECT row_number() OVER () AS row_id, * FROM (
    SELECT account_rk, on_date, figure, amount
    FROM ({figures_sql(["2018-02-01"], MONTH_BALANCES_SQL)}) WHERE figure <> 'balance_in'
    UNION ALL
    SELECT account_rk, on_date, 'balance_in', balance_out_rub
    FROM (SELECT DISTINCT * FROM ({OPENING_SQL}))))
SELECT chapter, ledger_account, characteristic,
       {", ".join(map(measure_sql, tables.FORM_101_MEASURES))}
FROM (
  SELECT figure, amount, currency_code, {LEDGER_ACCOUNT} AS ledger_account
  FROM figures f JOIN md_account_d a ON a.account_rk = f.account_rk AND {valid_on_sql("a", "on_date")}
  QUALIFY row_number() OVER (
    PARTITION BY row_id
    ORDER BY data_actual_date DESC, account_number NULLS LAST, currency_code NULLS LAST) = 1
) JOIN ({CONSISTENT_CHART_SQL}) USING (ledger_account)
GROUP BY ALL
"""


def _control_totals_sql(month: date) -> str:
    """Build the control totals query for the close of `month`. February assumes January is closed."""
    days = DateRange.month_of(month)
    first, last, report_date = map(str, (days.first, days.last, days.day_after))
    if days.first == date(2018, 1, 1):
        balances_query = MONTH_BALANCES_SQL
        report_query = FORM_101_SQL
    else:
        opening_query = (
            f"FROM ({MONTH_BALANCES_SQL}) WHERE on_date = DATE '{days.day_before}'"
        )
        balances_query = f"""FROM ({balances_sql(last, first=first, opening=opening_query)})
                       ANTI JOIN ({REJECTED_ACCOUNTS_SQL}) USING (account_rk)"""
        report_query = form_101_sql(
            [report_date], f"{opening_query} UNION ALL FROM ({balances_query})"
        )

    def daily_totals_sql(table_name: str, source_query: str, amount_col: str) -> str:
        return f"""
        SELECT '{table_name}' AS table_name, on_date, count(stored) AS row_count,
               {money_sql(f"sum({amount_col})")} AS amount_rub, 1::BIGINT AS audit_rows
        FROM {calendar_sql(first, last)} LEFT JOIN (SELECT *, 1 AS stored FROM ({source_query})) USING (on_date)
        GROUP BY on_date
        """

    return f"""
    {daily_totals_sql("dm_account_turnover_f", TURNOVER_SQL, "debet_amount_rub")}
    UNION ALL {daily_totals_sql("dm_account_balance_f", balances_query, "balance_out_rub")}
    UNION ALL
    SELECT 'dm_f101_round_f', DATE '{report_date}', count(*), {money_sql("sum(balance_out_total)")}, 1
    FROM ({report_query})
    """


CLOSE_CONTROL_TOTALS_SQL = _control_totals_sql(date(2018, 1, 1))
FOLLOWING_CLOSE_CONTROL_TOTALS_SQL = _control_totals_sql(date(2018, 2, 1))

TRUNCATE_STEPS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{step}' AS step, count(*) AS row_count, count(DISTINCT on_date) AS days,
           {money_sql("sum(debet_amount_rub)")} AS debet_amount_rub,
           {money_sql("sum(credit_amount_rub)")} AS credit_amount_rub, 6 AS column_count
    FROM ({TURNOVER_SQL}) WHERE {predicate}
    """
    for step, predicate in (
        ("filled", "true"),
        ("truncated", "false"),
        ("refilled", "on_date = DATE '2018-01-31'"),
    )
)

DAYS_AFTER_WITHDRAWAL_SQL = f"""
SELECT on_date, postings, coalesce(turnover_rows, 0) AS turnover_rows, debet_amount_rub
FROM (SELECT oper_date AS on_date, count(*) AS postings FROM ft_posting_f GROUP BY ALL)
LEFT JOIN (
  SELECT on_date, count(*) AS turnover_rows, {money_sql("sum(debet_amount_rub)")} AS debet_amount_rub
  FROM ({TURNOVER_SQL}) GROUP BY ALL
) USING (on_date)
WHERE on_date IS DISTINCT FROM DATE '2018-01-15'
UNION ALL SELECT DATE '2018-01-15', 0, 0, NULL
"""

_ON_TIME_TURNOVER_SQL = turnover_sql(
    f"(FROM ft_posting_f WHERE {RECEIVED_DATE} <= oper_date)"
)

BALANCES_AFTER_DAY_REFILL_SQL = f"""
WITH stored AS MATERIALIZED (
  FROM ({balances_sql("2018-01-31", _ON_TIME_TURNOVER_SQL)})
  ANTI JOIN ({REJECTED_ACCOUNTS_SQL}) USING (account_rk))
FROM stored WHERE on_date <> DATE '2018-01-11'
UNION ALL
SELECT DISTINCT s.account_rk, s.currency_rk, {next_balance_sql("y")}, s.on_date, {next_balance_sql("y", "_rub")}
FROM stored s
JOIN md_account_d a ON a.account_rk = s.account_rk AND {valid_on_sql("a", "s.on_date")}
LEFT JOIN stored y ON y.account_rk = s.account_rk AND y.on_date = s.on_date - 1
LEFT JOIN ({TURNOVER_SQL}) t ON t.account_rk = s.account_rk AND t.on_date = s.on_date
WHERE s.on_date = DATE '2018-01-11'
"""

BALANCES_CHANGED_BY_LATE_POSTINGS_SQL = f"""
SELECT account_rk, on_date, o.balance_out AS old_balance_out, n.balance_out,
       o.balance_out_rub AS old_balance_out_rub, n.balance_out_rub
FROM ({balances_sql("2018-01-31", turnover_sql(POSTINGS_AT_CLOSE))}) o
JOIN ({MONTH_BALANCES_SQL}) n USING (account_rk, on_date)
WHERE o.balance_out IS DISTINCT FROM n.balance_out
   OR o.balance_out_rub IS DISTINCT FROM n.balance_out_rub
"""

TURNOVER_CHANGED_BY_RATES_SQL = f"""
WITH new_rates AS MATERIALIZED ({LOADED_RATES_SQL}),
  earlier AS ({TURNOVER_SQL}), later AS ({turnover_sql(rates="new_rates")})
SELECT 'removed' AS change, * FROM (FROM earlier EXCEPT FROM later)
UNION ALL SELECT 'added', * FROM (FROM later EXCEPT FROM earlier)
"""

MERGED_ACCOUNTS_SQL = f"""
SELECT a.*, NULL::BIGINT AS change_id
FROM md_account_d a ANTI JOIN md_account_delta USING (account_rk, data_actual_date)
UNION ALL
SELECT {", ".join(tables.MERGED_ACCOUNTS.columns)} FROM md_account_delta
WHERE account_rk IS NOT NULL AND data_actual_date IS NOT NULL
QUALIFY change_id = max(change_id) OVER (PARTITION BY account_rk, data_actual_date)
"""

# Each of three sequential monthly closes matches a single fill from January to that month's end.
_SEQUENTIAL_CLOSE_REPORTS_SQL = form_101_sql(
    ["2018-02-01", "2018-03-01", "2018-04-01"],
    " UNION ALL ".join(
        f"FROM ({balances_sql(month_end)}) WHERE on_date = DATE '{month_end}'"
        for month_end in ("2018-01-31", "2018-02-28", "2018-03-31")
    ),
)
_CLOSED_FIGURES_SQL = f"""
SELECT from_date, ledger_account, unnest({list(tables.FORM_101_MEASURES)}) AS measure,
       unnest([{", ".join(tables.FORM_101_MEASURES)}]) AS figure
FROM ({_SEQUENTIAL_CLOSE_REPORTS_SQL})
"""

FIGURES_CHANGED_BY_ACCOUNTS_SQL = f"""
WITH merged AS MATERIALIZED (SELECT * EXCLUDE (change_id) FROM ({MERGED_ACCOUNTS_SQL}))
SELECT from_date, ledger_account, measure, o.figure AS old_value, n.figure AS new_value,
       {money_sql("coalesce(n.figure, 0) - coalesce(o.figure, 0)")} AS difference
FROM ({_CLOSED_FIGURES_SQL}) o
FULL JOIN ({_CLOSED_FIGURES_SQL.replace("md_account_d", "merged")}) n
  USING (from_date, ledger_account, measure)
WHERE o.figure IS DISTINCT FROM n.figure
"""

_FIGURE_COLUMNS = tables.FORM_101.columns[5:]

CORRECTED_FIGURES_SQL = f"""
SELECT *, {money_sql("coalesce(corrected_value, 0) - coalesce(exported_value, 0)")} AS difference
FROM (
  SELECT file_name, line_no, from_date, to_date, ledger_account,
         unnest({_FIGURE_COLUMNS}) AS measure,
         CASE WHEN e.file_name IS NULL THEN 'added' WHEN line_no IS NULL THEN 'removed'
              ELSE 'changed' END AS change,
         unnest([e.{", e.".join(_FIGURE_COLUMNS)}]) AS exported_value,
         unnest([c.{", c.".join(_FIGURE_COLUMNS)}]) AS corrected_value
  FROM (FROM f101_exported SEMI JOIN ({valid_headers_sql(tables.FORM_101_COPY)}) USING (file_name)) e
  FULL JOIN ({loaded_by_header_sql(tables.FORM_101_COPY)}) c
    USING (file_name, from_date, to_date, ledger_account))
WHERE exported_value IS DISTINCT FROM corrected_value
"""

RESTORED_LOG_SQL = "SELECT * REPLACE ({}) FROM load_log".format(
    ", ".join(
        f"CASE WHEN {name} NOT IN ('', 'NA', 'NULL', 'NaN') THEN {name} END AS {name}"
        for name in ("schema_name", "table_name", "stage_name", "description")
    )
)

BALANCES_FILLED_FOR_TWO_DAYS_SQL = f"""
WITH first_day AS MATERIALIZED ({FIRST_DAY_BALANCES_SQL})
FROM ({SEED_SQL}) WHERE on_date IS NULL OR on_date NOT IN (DATE '2018-01-01', DATE '2018-01-02')
UNION ALL FROM first_day
UNION ALL
SELECT a.account_rk, a.currency_rk, {next_balance_sql("y")}, DATE '2018-01-02', {next_balance_sql("y", "_rub")}
FROM (FROM md_account_d a WHERE {valid_on_sql("a", "DATE '2018-01-02'")}) a
LEFT JOIN first_day y USING (account_rk)
LEFT JOIN (FROM ({TURNOVER_SQL}) WHERE on_date = DATE '2018-01-02') t USING (account_rk)
"""

REPAIRED_HISTORY_SQL = """
WITH usable AS (
  FROM md_account_d WHERE account_rk IS NOT NULL AND data_actual_date <= data_actual_end_date
), pieces AS (
  SELECT account_rk, bound AS first_day,
         lead(bound) OVER (PARTITION BY account_rk ORDER BY bound) - 1 AS last_day
  FROM (SELECT DISTINCT account_rk, unnest([data_actual_date, data_actual_end_date + 1]) AS bound
        FROM usable)
), winners AS (
  SELECT p.*, account_number, char_type, currency_rk, currency_code
  FROM pieces p JOIN usable u
    ON u.account_rk = p.account_rk AND first_day BETWEEN data_actual_date AND data_actual_end_date
  QUALIFY row_number() OVER (
    PARTITION BY p.account_rk, first_day
    ORDER BY data_actual_date DESC, data_actual_end_date DESC, account_number NULLS LAST,
             char_type NULLS LAST, currency_rk NULLS LAST, currency_code NULLS LAST) = 1
)
SELECT account_rk, account_number, char_type, currency_rk, currency_code,
       min(first_day) AS data_actual_date, max(last_day) AS data_actual_end_date
FROM (
  SELECT *, last_day - (sum(last_day - first_day + 1) OVER (
    PARTITION BY account_rk, account_number, char_type, currency_rk, currency_code
    ORDER BY first_day))::INT AS run
  FROM winners)
GROUP BY account_rk, account_number, char_type, currency_rk, currency_code, run
"""

EXPORTED_DAY_TOTALS_SQL = f"""
SELECT on_date, count(*) AS row_count, count(*) - count(balance_out) AS null_balances,
       {money_sql("sum(balance_out_rub)")} AS balance_out_rub
FROM ({MONTH_BALANCES_SQL}) GROUP BY on_date
"""

SEED_DATE_BALANCES_SQL = "FROM ft_balance_f WHERE on_date = DATE '2017-12-31'"

OPENING_TOTALS_SQL = f"""
SELECT currency_rk, on_date, count(*) AS balances, {money_sql("sum(balance_out)")} AS balance_out
FROM ft_balance_f GROUP BY currency_rk, on_date
"""

ALL_POSTINGS_SQL = "FROM ft_posting_f"
COPIED_BALANCES_SQL = "FROM ft_balance_f"
WIDENED_BALANCES_SQL = (
    f"SELECT *, {money_sql('NULL')} AS balance_out_rub FROM ft_balance_f"
)
BALANCES_AT_PAR_SQL = "SELECT *, balance_out AS balance_out_rub FROM ft_balance_f"

REVALUED_SEED_SQL = f"""
SELECT * EXCLUDE (rate)
  REPLACE (if(rate IS NULL, balance_out_rub, {money_sql("balance_out * rate")}) AS balance_out_rub)
FROM (SELECT *, {effective_rate_sql("s.currency_rk", "DATE '2018-01-31'")} AS rate FROM ({SEED_SQL}) s)
"""

TURNOVER_WITHOUT_MONTH_END_SQL = (
    f"FROM ({TURNOVER_SQL}) WHERE on_date <> DATE '2018-01-31'"
)

TURNOVER_WITH_MONTH_END_REFILLED_SQL = f"""
FROM ({turnover_sql(POSTINGS_AT_CLOSE)}) WHERE on_date <> DATE '2018-01-31'
UNION ALL {MONTH_END_TURNOVER_SQL}
"""


def _new_log_rows_sql(fills_query: str) -> str:
    return f"""
    SELECT (SELECT coalesce(max(id), 0) FROM load_log) + row_number() OVER (ORDER BY turn, on_date)
             AS id, 'dm' AS schema_name, table_name, stage_name,
           'date of report - ' || on_date AS description
    FROM ({fills_query}) fills(turn, table_name, stage_name, on_date)
    """


_BACKFILLED_DAYS_SQL = """
SELECT DISTINCT 1, 'dm_account_turnover_f', 'load data for', oper_date
FROM ft_posting_f WHERE oper_date IS NOT NULL
"""

# The audit log after a backfill, excluding the timestamps, which differ between runs.
APPENDED_LOG_SQL = f"""
SELECT * EXCLUDE (start_stage, end_stage) FROM load_log UNION ALL {_new_log_rows_sql(_BACKFILLED_DAYS_SQL)}
"""

_JANUARY_CALENDAR_SQL = calendar_sql("2018-01-01", "2018-01-31")

MONTH_FILL_LOG_ROWS_SQL = _new_log_rows_sql(f"""
SELECT 1, 'dm_account_turnover_f', 'load data for', on_date FROM {_JANUARY_CALENDAR_SQL}
UNION ALL SELECT 2, 'dm_account_balance_f', 'load data', on_date FROM {_JANUARY_CALENDAR_SQL}
""")

UNDECLARED_ACCOUNT_COLUMNS_SQL = undeclared_summary_sql("account_csv", ";")
