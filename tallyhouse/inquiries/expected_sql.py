"""Reference DuckDB SQL for the diagnostic queries, used by tests to verify the Spark results."""

from tallyhouse import tables
from tallyhouse.marts.expected_sql import (
    CONSISTENT_CHART_SQL,
    CURRENCY_CLASS,
    DEBIT_SIGN,
    LEDGER_ACCOUNT,
    LEGS_SQL,
    MONTH_BALANCES_SQL,
    OPENING_SQL,
    REJECTED_ACCOUNTS_SQL,
    TURNOVER_SQL,
    calendar_sql,
    day_totals_sql,
    measure_sql,
    money_sql,
    classified_figures_sql,
    valid_on_sql,
)
from tallyhouse.plans.loads import STANDARD_LOADS
from tallyhouse.reports.expected_sql import LOGGED_FILLS_SQL, local_time_sql
from tallyhouse.sources.expected_sql import loaded_sql, split_lines_sql, value_sql

_MONTH_END = "DATE '2018-01-31'"
_IN_MONTH = f"BETWEEN DATE '2018-01-01' AND {_MONTH_END}"
_OVERLAPS_MONTH = (
    f"data_actual_date <= {_MONTH_END} AND data_actual_end_date >= DATE '2018-01-01'"
)
_NET_DEBIT = "(coalesce(debet_amount, 0) - coalesce(credit_amount, 0))"

POSTINGS_OF_MONTH_SQL = f"FROM ft_posting_f WHERE oper_date {_IN_MONTH}"
POSTINGS_OF_MONTH_END_SQL = f"FROM ft_posting_f WHERE oper_date = {_MONTH_END}"
LOCAL_ARRIVALS_SQL = (
    f"SELECT *, {local_time_sql('received_at')} AS received_local FROM ft_posting_f"
)

POSTINGS_PER_FILL_SQL = """
SELECT concat('date of report - ', oper_date) AS description, count(*) AS postings
FROM ft_posting_f GROUP BY oper_date
"""

DAILY_DEBITS_SQL = f"""
SELECT oper_date, debet_account_rk AS account_rk, {money_sql("sum(debet_amount)")} AS debet_amount
FROM ft_posting_f GROUP BY ALL
"""

SIDE_TOTALS_SQL = f"""
SELECT oper_date, side, account_rk, {money_sql("sum(amount)")} AS amount FROM ({LEGS_SQL}) GROUP BY ALL
"""

DAILY_TOTALS_SQL = day_totals_sql()

NET_DEBITS_SQL = f"""
SELECT on_date, account_rk, {money_sql(_NET_DEBIT)} AS net_debit FROM ({DAILY_TOTALS_SQL})
"""

TOTALS_WITH_CURRENCY_SQL = f"""
SELECT DISTINCT t.*, currency_rk FROM ({DAILY_TOTALS_SQL}) t
LEFT JOIN md_account_d a ON a.account_rk = t.account_rk AND {valid_on_sql("a", "on_date")}
"""

TOTALS_WITH_RATE_SQL = f"""
SELECT DISTINCT t.*, reduced_cource AS rate FROM ({TOTALS_WITH_CURRENCY_SQL}) t
LEFT JOIN md_exchange_rate_d r ON r.currency_rk = t.currency_rk AND {valid_on_sql("r", "on_date")}
"""

CONVERTED_DEBITS_SQL = f"""
SELECT DISTINCT * EXCLUDE (credit_amount) REPLACE (coalesce(rate, 1)::DECIMAL(14, 8) AS rate),
       if(rate IS NULL, debet_amount, {money_sql("debet_amount * rate")}) AS debet_amount_rub
FROM ({TOTALS_WITH_RATE_SQL}) WHERE debet_amount IS NOT NULL
"""

ROUNDING_DIFFERENCES_SQL = f"""
SELECT on_date, currency_rk, {money_sql("sum(round(product, 8))")} AS debet_amount_rub,
       sum(round(product, 8) - product)::DECIMAL(38, 16) AS rounding
FROM (SELECT *, debet_amount * rate AS product FROM ({TOTALS_WITH_RATE_SQL}))
WHERE product IS NOT NULL GROUP BY ALL
"""

DISTINCT_VERSIONS_SQL = "SELECT DISTINCT * FROM md_account_d"
VERSIONS_AT_MONTH_END_SQL = f"FROM md_account_d a WHERE {valid_on_sql('a', _MONTH_END)}"
VERSIONS_IN_MONTH_SQL = f"FROM md_account_d WHERE {_OVERLAPS_MONTH}"

OPEN_DAYS_SQL = f"""
SELECT DISTINCT account_rk, on_date
FROM md_account_d a JOIN {calendar_sql("2018-01-01", "2018-01-31")} ON {valid_on_sql("a", "on_date")}
"""

VERSION_BOUNDARY_DAYS_SQL = """
SELECT account_rk, data_actual_date - 1 AS day_before, data_actual_date, data_actual_end_date,
       data_actual_end_date + 1 AS day_after
FROM md_account_d
"""

CLASSIFIED_VERSIONS_SQL = f"""
SELECT *, {CURRENCY_CLASS} AS currency_class FROM md_account_d WHERE currency_code IS NOT NULL
"""

VERSION_LEDGER_ACCOUNTS_SQL = f"""
SELECT account_rk, account_number, {LEDGER_ACCOUNT} AS ledger_account FROM md_account_d
"""

VERSIONS_IN_CHART_SQL = f"""
SELECT ledger_account, account_rk, account_number, chapter, characteristic
FROM ({VERSION_LEDGER_ACCOUNTS_SQL}) JOIN ({CONSISTENT_CHART_SQL}) USING (ledger_account)
"""

VERSIONS_PER_LINE_SQL = f"""
SELECT ledger_account, on_date AS from_date, last_day(on_date) AS to_date,
       count(account_rk) AS versions, count(DISTINCT account_rk) AS accounts,
       chapter, characteristic
FROM md_account_d JOIN ({CONSISTENT_CHART_SQL}) ON ledger_account = {LEDGER_ACCOUNT}
JOIN {calendar_sql("2018-01-01", "2018-03-31")}
  ON data_actual_date <= last_day(on_date) AND data_actual_end_date >= on_date
WHERE day(on_date) = 1 GROUP BY ALL
"""

NUMBERED_OPENING_BALANCES_SQL = """
SELECT row_number() OVER (ORDER BY on_date DESC NULLS FIRST, account_rk NULLS LAST,
                          currency_rk NULLS LAST, balance_out NULLS LAST) AS position, *
FROM ft_balance_f
"""

VERSIONS_WITH_OPENING_SQL = f"""
FROM md_account_d a JOIN (
  SELECT account_rk, count(*) AS balance_rows, {money_sql("sum(balance_out)")} AS balance_out
  FROM ft_balance_f WHERE on_date = DATE '2017-12-31' GROUP BY account_rk
) USING (account_rk)
WHERE {valid_on_sql("a", "DATE '2017-12-31'")}
"""

VERSIONS_WITH_TURNOVER_SQL = f"""
SELECT account_rk, char_type, credit_amount, debet_amount FROM ({VERSIONS_AT_MONTH_END_SQL})
LEFT JOIN (FROM ({DAILY_TOTALS_SQL}) WHERE on_date = {_MONTH_END}) USING (account_rk)
"""

DAY_MOVEMENTS_SQL = f"""
SELECT *, {money_sql(f"({DEBIT_SIGN}) * {_NET_DEBIT}")} AS movement FROM ({VERSIONS_WITH_TURNOVER_SQL})
"""

CUMULATIVE_NET_DEBITS_SQL = f"""
SELECT *, {money_sql("sum(net_debit) OVER (PARTITION BY account_rk ORDER BY on_date)")}
  AS net_debit_to_date
FROM ({NET_DEBITS_SQL})
"""

TURNOVER_WITH_PREVIOUS_BALANCE_SQL = f"""
SELECT t.*, balance_out AS balance_in FROM ({DAILY_TOTALS_SQL}) t
LEFT JOIN (
  FROM ({MONTH_BALANCES_SQL})
  UNION FROM ({OPENING_SQL}) ANTI JOIN ({REJECTED_ACCOUNTS_SQL}) USING (account_rk)
) b ON b.account_rk = t.account_rk AND b.on_date = t.on_date - 1
WHERE t.on_date {_IN_MONTH}
"""

_MAPPED_FIGURES_SQL = classified_figures_sql(["2018-02-01"], MONTH_BALANCES_SQL)


def _sum_figures_sql(group_by: str, *figures: str) -> str:
    measures = (
        measure_sql(name)
        for name in tables.FORM_101_MEASURES
        if name.startswith(figures)
    )
    return f"""
    SELECT {group_by}, {", ".join(measures)} FROM ({_MAPPED_FIGURES_SQL}) WHERE figure IN {list(figures)} GROUP BY ALL
    """


_REPORT_LINE_KEYS = "ledger_account, chapter, characteristic"
OPENING_SECTION_SQL = _sum_figures_sql(_REPORT_LINE_KEYS, "balance_in")
TURNOVER_SECTION_SQL = _sum_figures_sql(_REPORT_LINE_KEYS, "turn_deb", "turn_cre")
CLOSING_SECTION_SQL = _sum_figures_sql(_REPORT_LINE_KEYS, "balance_out")
OPENING_BY_CURRENCY_CLASS_SQL = _sum_figures_sql("characteristic", "balance_in")

OPENING_BY_CHAPTER_SQL = f"""
SELECT chapter, characteristic, balance_in_total
FROM ({_sum_figures_sql("chapter, characteristic", "balance_in")})
"""

FULL_CHART_REPORT_SQL = f"""
FROM ({CONSISTENT_CHART_SQL})
LEFT JOIN ({_sum_figures_sql("ledger_account", *tables.FORM_101_FIGURES)}) USING (ledger_account)
"""

_OPENING_FORM_COLUMNS = (
    name if name.startswith("balance_in") else f"{money_sql('NULL')} AS {name}"
    for name in tables.FORM_101.columns[5:]
)

OPENING_FORM_SQL = f"""
SELECT DATE '2018-01-01' AS from_date, {_MONTH_END} AS to_date,
       chapter, ledger_account, characteristic, {", ".join(_OPENING_FORM_COLUMNS)}
FROM ({OPENING_SECTION_SQL})
"""

TURNOVER_BY_LEDGER_ACCOUNT_SQL = f"""
SELECT {LEDGER_ACCOUNT} AS ledger_account, {money_sql("sum(debet_amount_rub)")} AS turn_deb_total,
       {money_sql("sum(credit_amount_rub)")} AS turn_cre_total
FROM ({TURNOVER_SQL}) JOIN md_account_d USING (account_rk)
WHERE on_date {_IN_MONTH} AND {_OVERLAPS_MONTH} GROUP BY ALL
"""

LOGGED_FILL_DATES_SQL = f"SELECT id, table_name, on_date FROM ({LOGGED_FILLS_SQL})"

LOGGED_REPORT_PERIODS_SQL = f"""
SELECT id, on_date AS report_date, (on_date - INTERVAL 1 MONTH)::DATE - 1 AS opening_date,
       opening_date + 1 AS from_date, on_date - 1 AS to_date
FROM ({LOGGED_FILLS_SQL}) WHERE table_name = 'dm_f101_round_f'
"""

FILE_TOTALS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, file_name, count(*) AS row_count,
           {money_sql(f"sum({amount_column})")} AS amount
    FROM ({loaded_sql(table, "file_name")}) GROUP BY file_name
    """
    for table, amount_column in (
        (tables.RAW_POSTINGS, "debet_amount"),
        (tables.OPENING_BALANCES, "balance_out"),
    )
)

DECODED_FILE_LINES_SQL = " UNION ALL ".join(
    f"SELECT '{load.table.name}' AS table_name, text FROM ({split_lines_sql(load.table)})"
    for load in STANDARD_LOADS
)

DATE_FORMAT_COUNTS_SQL = f"""
SELECT *, {value_sql("spelling", "date")} AS oper_date
FROM (SELECT trim(fields[1], ' ') AS spelling, count(*) AS lines
      FROM ({split_lines_sql(tables.POSTINGS)}) WHERE line_no > 1 GROUP BY ALL)
"""
