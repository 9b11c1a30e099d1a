"""SQL scripts that load one day of a mart from its stored routine, for SQL-only users.

Each script takes a `:day` parameter and fails if it is null. Like the fill jobs, it overwrites
only that day's partition, even if the result is empty, and then writes an audit log entry.
`marts.routines.store_routines` must have been run first. Spark calls table functions by
unqualified name, so each script sets the current database to the marts database.
"""

from __future__ import annotations

from tallyhouse import tables
from tallyhouse.marts.routines import ACCOUNT_BALANCE, ACCOUNT_TURNOVER, Routine
from tallyhouse.tables import AUDIT_LOG, Table, quote_identifier
from tallyhouse.warehouse import audit
from tallyhouse.warehouse.store import Warehouse

# Dynamic partition overwrite skips partitions with no new rows, so drop an empty day explicitly.
_SCRIPT_TEMPLATE = """BEGIN
  DECLARE started TIMESTAMP DEFAULT current_timestamp();
  DECLARE given DATE DEFAULT coalesce(:day, raise_error('a fill needs a day'));
  USE {database};
  {refreshes}
  IF EXISTS (SELECT 1 FROM {rows_exist}) THEN
    INSERT OVERWRITE {mart} BY NAME SELECT * FROM {routine}(:day);
  ELSE
    ALTER TABLE {mart} DROP IF EXISTS PARTITION (on_date = :day);
  END IF;
  INSERT INTO {log} ({log_columns})
  SELECT coalesce(max(id), 0) + 1, '{table.schema_name}', '{table.name}', '{stage}',
         started, current_timestamp(), '{note}' || CAST(:day AS STRING)
  FROM {log};
END"""


def _build_fill_script(
    warehouse: Warehouse,
    routine: Routine,
    stage: str,
    exists_from: str,
    input_tables: list[Table],
) -> str:
    tables_to_refresh = map(warehouse.sql_name, [*input_tables, AUDIT_LOG])
    return _SCRIPT_TEMPLATE.format(
        refreshes="\n  ".join(f"REFRESH TABLE {name};" for name in tables_to_refresh),
        rows_exist=exists_from,
        mart=warehouse.sql_name(routine.result),
        database=quote_identifier(warehouse.prefix + routine.result.schema_name),
        routine=routine.name,
        log=warehouse.sql_name(AUDIT_LOG),
        log_columns=", ".join(AUDIT_LOG.columns),
        table=routine.result,
        stage=stage,
        note=audit.FILL_PREFIX,
    )


def build_turnover_script(warehouse: Warehouse) -> str:
    day_postings = f"{warehouse.sql_name(tables.POSTINGS)} WHERE oper_date = :day"
    inputs = [tables.POSTINGS, tables.ACCOUNTS, tables.RATES]
    return _build_fill_script(
        warehouse, ACCOUNT_TURNOVER, audit.LOAD_FOR_DAY, day_postings, inputs
    )


def build_balance_script(warehouse: Warehouse) -> str:
    validity_filter = ":day BETWEEN data_actual_date AND data_actual_end_date"
    open_accounts = f"{warehouse.sql_name(tables.ACCOUNTS)} WHERE {validity_filter}"
    inputs = [tables.ACCOUNTS, tables.TURNOVER, tables.BALANCES]
    return _build_fill_script(
        warehouse, ACCOUNT_BALANCE, audit.LOAD, open_accounts, inputs
    )
