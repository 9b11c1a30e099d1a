"""DuckDB SQL reference implementations of the ledger calculations, used to test the Spark results.

The queries are deliberately naive: a recursive CTE over days for balances, and fan-out joins for
the report.
"""

from __future__ import annotations

from tallyhouse.tables import FORM_101_MEASURES

LEDGER_ACCOUNT = "CASE WHEN regexp_matches(account_number, '^[0-9]{5}') THEN account_number[1:5]::INT END"
CURRENCY_CLASS = "CASE WHEN currency_code IN (643, 810) THEN 'rub' WHEN currency_code IS NOT NULL THEN 'val' END"
DEBIT_SIGN = "CASE char_type WHEN 'А' THEN 1 WHEN 'П' THEN -1 END"
RECEIVED_DATE = "make_timestamp(epoch_us(received_at))::DATE"
POSTINGS_AT_CLOSE = f"(FROM ft_posting_f WHERE {RECEIVED_DATE} < DATE '2018-02-01')"


def money_sql(amount: str) -> str:
    return f"CAST({amount} AS DECIMAL(23, 8))"


def valid_on_sql(table_alias: str, day: str) -> str:
    return f"{day} BETWEEN {table_alias}.data_actual_date AND {table_alias}.data_actual_end_date"


def calendar_sql(first: str, last: str) -> str:
    return f"""(SELECT unnest(generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 DAY))::DATE
                       AS on_date)"""


LEGS_SQL = """
SELECT oper_date, received_at, 'db' AS side, debet_account_rk AS account_rk,
       credit_account_rk AS counter_account_rk, debet_amount AS amount
FROM ft_posting_f
UNION ALL
SELECT oper_date, received_at, 'cr', credit_account_rk, debet_account_rk, credit_amount
FROM ft_posting_f
"""


def effective_rate_sql(currency: str, day: str) -> str:
    return f"""(SELECT r.reduced_cource FROM md_exchange_rate_d r
                WHERE r.currency_rk = {currency} AND r.reduced_cource IS NOT NULL
                  AND {valid_on_sql("r", day)}
                ORDER BY r.data_actual_date DESC, r.reduced_cource DESC LIMIT 1)"""


ACCOUNT_DAYS_SQL = f"""
SELECT *, {effective_rate_sql("w.currency_rk", "w.oper_date")} AS rate
FROM (
  SELECT d.account_rk, d.oper_date, {LEDGER_ACCOUNT} AS ledger_account, a.currency_rk
  FROM (SELECT DISTINCT account_rk, oper_date FROM ({LEGS_SQL})) d
  JOIN md_account_d a ON a.account_rk = d.account_rk AND {valid_on_sql("a", "d.oper_date")}
  QUALIFY row_number() OVER (
    PARTITION BY d.account_rk, d.oper_date
    ORDER BY data_actual_date DESC, account_number NULLS LAST, currency_rk NULLS LAST) = 1
) w
"""

VALUED_LEGS_SQL = f"""
SELECT l.*, ledger_account, currency_rk, coalesce(rate, 1)::DECIMAL(14, 8) AS rate,
       {money_sql("amount * coalesce(rate, 1)::DECIMAL(14, 8)")} AS amount_rub
FROM ({LEGS_SQL}) l LEFT JOIN ({ACCOUNT_DAYS_SQL}) USING (account_rk, oper_date)
"""

VALUED_POSTINGS_SQL = f"""
WITH account_days AS ({ACCOUNT_DAYS_SQL})
SELECT p.*, d.ledger_account AS debet_ledger, c.ledger_account AS credit_ledger,
       {money_sql("debet_amount * coalesce(d.rate, 1)::DECIMAL(14, 8)")} AS debet_amount_rub,
       {money_sql("credit_amount * coalesce(c.rate, 1)::DECIMAL(14, 8)")} AS credit_amount_rub
FROM ft_posting_f p
LEFT JOIN account_days d ON d.account_rk = p.debet_account_rk AND d.oper_date = p.oper_date
LEFT JOIN account_days c ON c.account_rk = p.credit_account_rk AND c.oper_date = p.oper_date
"""


def day_totals_sql(postings: str = "ft_posting_f") -> str:
    def side_totals_sql(side: str) -> str:
        return f"""(SELECT oper_date, {side}_account_rk AS account_rk,
                           sum({side}_amount) FILTER ({side}_account_rk IS NOT NULL) AS amount
                    FROM {postings} WHERE oper_date IS NOT NULL GROUP BY ALL)"""

    return f"""
    SELECT coalesce(c.oper_date, d.oper_date) AS on_date,
           coalesce(c.account_rk, d.account_rk) AS account_rk,
           {money_sql("c.amount")} AS credit_amount, {money_sql("d.amount")} AS debet_amount
    FROM {side_totals_sql("credit")} c FULL JOIN {side_totals_sql("debet")} d
      ON c.oper_date = d.oper_date AND c.account_rk IS NOT DISTINCT FROM d.account_rk
    """


def turnover_sql(
    postings: str = "ft_posting_f", rates: str = "md_exchange_rate_d"
) -> str:
    rate = "coalesce(reduced_cource, 1)::DECIMAL(14, 8)"
    return f"""
    SELECT DISTINCT on_date, t.account_rk,
           credit_amount, {money_sql(f"credit_amount * {rate}")} AS credit_amount_rub,
           debet_amount, {money_sql(f"debet_amount * {rate}")} AS debet_amount_rub
    FROM ({day_totals_sql(postings)}) t
    LEFT JOIN md_account_d a ON a.account_rk = t.account_rk AND {valid_on_sql("a", "on_date")}
    LEFT JOIN {rates} r ON r.currency_rk = a.currency_rk AND {valid_on_sql("r", "on_date")}
    """


TURNOVER_SQL = turnover_sql()

THREE_DAYS_TURNOVER_SQL = f"""
FROM ({TURNOVER_SQL}) WHERE on_date IN (DATE '2018-01-07', DATE '2018-01-09', DATE '2018-01-31')
"""

SEED_SQL = f"""
SELECT b.*, CASE WHEN r.currency_rk IS NULL THEN balance_out
                 ELSE {money_sql("balance_out * reduced_cource")} END AS balance_out_rub
FROM ft_balance_f b
LEFT JOIN (
  FROM md_exchange_rate_d r WHERE {valid_on_sql("r", "DATE '2017-12-31'")}
  QUALIFY row_number() OVER (
    PARTITION BY currency_rk ORDER BY data_actual_date DESC, reduced_cource DESC NULLS LAST) = 1
) r ON r.currency_rk = b.currency_rk
"""

OPENING_SQL = f"FROM ({SEED_SQL}) WHERE on_date = DATE '2017-12-31'"


def next_balance_sql(previous_alias: str, suffix: str = "") -> str:
    """Build SQL adding turnover row `t`, signed by `char_type`, to the `previous_alias` balance."""
    net_debit = (
        f"coalesce(t.debet_amount{suffix}, 0) - coalesce(t.credit_amount{suffix}, 0)"
    )
    return money_sql(
        f"coalesce({previous_alias}.balance_out{suffix}, 0) + ({DEBIT_SIGN}) * ({net_debit})"
    )


def version_days_sql(first: str, last: str) -> str:
    return f"""
    SELECT DISTINCT a.*, on_date
    FROM md_account_d a JOIN {calendar_sql(first, last)} ON {valid_on_sql("a", "on_date")}
    WHERE account_rk IS NOT NULL
    """


def rejected_sql(
    last: str,
    turnover: str = TURNOVER_SQL,
    first: str = "2018-01-01",
    opening: str = OPENING_SQL,
) -> str:
    return f"""
    SELECT DISTINCT account_rk, reason FROM (
      SELECT account_rk, on_date, 'overlapping_versions' FROM ({version_days_sql(first, last)})
      UNION ALL
      SELECT account_rk, on_date, 'conflicting_seeds' FROM (SELECT DISTINCT * FROM ({opening}))
      UNION ALL
      SELECT account_rk, on_date, 'ambiguous_turnover' FROM ({turnover})
      WHERE on_date BETWEEN DATE '{first}' AND DATE '{last}'
    ) inputs(account_rk, on_date, reason)
    WHERE account_rk IS NOT NULL GROUP BY account_rk, on_date, reason HAVING count(*) > 1
    """


def balances_sql(
    last: str,
    turnover: str = TURNOVER_SQL,
    first: str = "2018-01-01",
    opening: str = OPENING_SQL,
) -> str:
    """Build a query that computes the balance mart day by day from `first` to `last`."""
    return f"""
    WITH RECURSIVE
      movements AS MATERIALIZED ({turnover}),
      open_days AS MATERIALIZED (
        FROM ({version_days_sql(first, last)})
        ANTI JOIN ({rejected_sql(last, "FROM movements", first, opening)}) USING (account_rk)),
      carried AS (
        SELECT DISTINCT account_rk, NULL::BIGINT AS currency_rk, balance_out,
               DATE '{first}' - 1 AS on_date, balance_out_rub, false AS is_open
        FROM (SELECT DISTINCT account_rk FROM open_days)
        LEFT JOIN ({opening}) USING (account_rk)
        UNION ALL
        SELECT y.account_rk, v.currency_rk, {next_balance_sql("y")}, y.on_date + 1, {next_balance_sql("y", "_rub")},
               v.account_rk IS NOT NULL
        FROM carried y
        LEFT JOIN open_days v ON v.account_rk = y.account_rk AND v.on_date = y.on_date + 1
        LEFT JOIN movements t ON t.account_rk = y.account_rk AND t.on_date = y.on_date + 1
        WHERE y.on_date < DATE '{last}')
    SELECT * EXCLUDE (is_open) FROM carried WHERE is_open
    """


MONTH_BALANCES_SQL = balances_sql("2018-01-31")
QUARTER_BALANCES_SQL = balances_sql("2018-03-31")
REJECTED_ACCOUNTS_SQL = rejected_sql("2018-01-31")


def measure_sql(measure: str) -> str:
    """Build the aggregate for one Form 101 measure from `figure`, `amount` and `currency_code`."""
    figure, currency_class = measure.rsplit("_", 1)
    currency_filter = (
        "true"
        if currency_class == "total"
        else f"{CURRENCY_CLASS} = '{currency_class}'"
    )
    return (
        money_sql(f"sum(amount) FILTER (figure = '{figure}' AND {currency_filter})")
        + f" AS {measure}"
    )


CONSISTENT_CHART_SQL = """
FROM (SELECT DISTINCT ledger_account, chapter, characteristic FROM md_ledger_account_s)
WHERE ledger_account IS NOT NULL QUALIFY count(*) OVER (PARTITION BY ledger_account) = 1
"""


def figures_sql(
    report_dates: list[str], balance_mart: str, turnover: str = TURNOVER_SQL
) -> str:
    """Build a query for each report period's balance and turnover amounts, labelled by `figure`."""
    return f"""
    WITH turned AS MATERIALIZED ({turnover}),
      held AS MATERIALIZED ({OPENING_SQL} UNION ALL FROM ({balance_mart})),
      periods AS (
        SELECT (d::DATE - INTERVAL 1 MONTH)::DATE AS from_date, d::DATE - 1 AS to_date
        FROM unnest({report_dates}) dates(d))
    SELECT p.*, account_rk, on_date, 'balance_in' AS figure, balance_out_rub AS amount
    FROM held JOIN periods p ON on_date = from_date - 1
    UNION ALL SELECT p.*, account_rk, on_date, 'balance_out', balance_out_rub
    FROM held JOIN periods p ON on_date = to_date
    UNION ALL SELECT p.*, account_rk, on_date, 'turn_deb', debet_amount_rub
    FROM turned JOIN periods p ON on_date BETWEEN from_date AND to_date
    UNION ALL SELECT p.*, account_rk, on_date, 'turn_cre', credit_amount_rub
    FROM turned JOIN periods p ON on_date BETWEEN from_date AND to_date
    """


def classified_figures_sql(
    report_dates: list[str], balance_mart: str, turnover: str = TURNOVER_SQL
) -> str:
    return f"""
    SELECT f.*, c.*, currency_code FROM ({figures_sql(report_dates, balance_mart, turnover)}) f
    JOIN md_account_d a ON a.account_rk = f.account_rk
     AND a.data_actual_date <= to_date AND a.data_actual_end_date >= from_date
    JOIN ({CONSISTENT_CHART_SQL}) c ON c.ledger_account = {LEDGER_ACCOUNT}
    """


def form_101_sql(
    report_dates: list[str], balance_mart: str, turnover: str = TURNOVER_SQL
) -> str:
    measures = (
        f"{measure_sql(name)}, {money_sql('NULL')} AS r_{name}"
        for name in FORM_101_MEASURES
    )
    return f"""
    SELECT from_date, to_date, chapter, ledger_account, characteristic, {", ".join(measures)}
    FROM ({classified_figures_sql(report_dates, balance_mart, turnover)})
    GROUP BY from_date, to_date, chapter, ledger_account, characteristic
    HAVING bool_or(figure = 'balance_in')
    """


FORM_101_SQL = form_101_sql(["2018-02-01"], MONTH_BALANCES_SQL)
QUARTER_FORM_101_SQL = form_101_sql(
    ["2018-02-01", "2018-03-01", "2018-04-01"], QUARTER_BALANCES_SQL
)
