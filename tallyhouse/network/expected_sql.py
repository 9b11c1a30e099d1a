"""DuckDB reference SQL for the network analyses, used by tests to verify the Spark results."""

from tallyhouse.marts.expected_sql import VALUED_POSTINGS_SQL

_PAIRS_SQL = """
SELECT debet_account_rk AS source, credit_account_rk AS target, count(*) AS postings
FROM ft_posting_f WHERE debet_account_rk <> credit_account_rk GROUP BY ALL
"""

RELATED_GROUPS_SQL = f"""
WITH RECURSIVE pairs AS ({_PAIRS_SQL}),
  mutual AS (SELECT source, target FROM pairs INTERSECT SELECT target, source FROM pairs),
  hubs AS (SELECT source FROM mutual GROUP BY source HAVING count(*) > 50),
  links AS MATERIALIZED (FROM mutual WHERE source NOT IN (FROM hubs) AND target NOT IN (FROM hubs)),
  labels(account_rk, group_id) USING KEY (account_rk) AS (
    SELECT DISTINCT source, source FROM links
    UNION ALL
    SELECT target, min(l.group_id)
    FROM labels l JOIN links ON source = l.account_rk
    JOIN recurring.labels known ON known.account_rk = target
    WHERE l.group_id < known.group_id GROUP BY target)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM labels
"""

FLOW_RANK_SQL = f"""
WITH RECURSIVE shares AS MATERIALIZED (
    SELECT *, postings / sum(postings) OVER (PARTITION BY source) AS share FROM ({_PAIRS_SQL})),
  nodes AS MATERIALIZED (
    SELECT *, account_rk NOT IN (SELECT source FROM shares) AS silent, count(*) OVER () AS n
    FROM (SELECT source AS account_rk FROM shares UNION SELECT target FROM shares)),
  ranks AS (
    SELECT *, 0 AS step, 1 / n AS score FROM nodes
    UNION ALL
    SELECT account_rk, silent, n, step + 1,
           0.15::DOUBLE / n + 0.85 * (coalesce(received, 0) + sum(if(silent, score, 0)) OVER () / n)
    FROM ranks LEFT JOIN (
      SELECT target AS account_rk, sum(score * share) AS received
      FROM ranks JOIN shares ON source = account_rk GROUP BY target) USING (account_rk)
    WHERE step < 20)
SELECT account_rk, score FROM ranks WHERE step = 20
"""

CYCLES_SQL = """
WITH steps AS MATERIALIZED (
  SELECT oper_date, debet_account_rk AS source, credit_account_rk AS target, count(*) AS postings
  FROM ft_posting_f WHERE debet_account_rk <> credit_account_rk AND debet_amount > 0 GROUP BY ALL)
SELECT a.oper_date, a.source AS account_a, b.source AS account_b, c.source AS account_c,
       a.postings + b.postings + c.postings AS postings
FROM steps a
JOIN steps b ON b.oper_date = a.oper_date AND b.source = a.target
JOIN steps c ON c.oper_date = a.oper_date AND c.source = b.target AND c.target = a.source
WHERE a.source < b.source AND a.source < c.source
"""

FUNDS_TRACE_SQL = f"""
WITH RECURSIVE receipts AS MATERIALIZED (
    FROM ({VALUED_POSTINGS_SQL})
    WHERE debet_account_rk <> credit_account_rk AND oper_date IS NOT NULL AND credit_amount > 0),
  sources AS (
    SELECT credit_account_rk AS source_account_rk,
           first(oper_date ORDER BY credit_amount_rub DESC, oper_date) AS start_date
    FROM receipts GROUP BY credit_account_rk
    ORDER BY max(credit_amount_rub) DESC, credit_account_rk LIMIT 10),
  paths AS (
    SELECT *, source_account_rk AS account_rk, start_date AS reached_on, 0 AS hops FROM sources
    UNION
    SELECT source_account_rk, start_date, credit_account_rk, oper_date, hops + 1
    FROM paths JOIN receipts
      ON debet_account_rk = account_rk AND oper_date BETWEEN reached_on AND start_date + 7
    WHERE hops < 4)
SELECT source_account_rk, account_rk, start_date, min(hops) AS hops, min(reached_on) AS first_date
FROM paths WHERE account_rk <> source_account_rk GROUP BY ALL
"""
