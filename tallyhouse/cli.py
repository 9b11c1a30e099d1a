"""Run a warehouse job from the command line or from a scheduler."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.marts import routines
from tallyhouse.periods import DateRange
from tallyhouse.plans import accounts, close, exchange, fills, loads, refills, sql_fills
from tallyhouse.plans.restatement import restate_for_account_changes
from tallyhouse.sources.database import Database
from tallyhouse.sources.extracts import RecordLayout
from tallyhouse.sources.ledger import Ledger
from tallyhouse.streaming import alerts, ingest, totals
from tallyhouse.streaming.runs import catch_up, stream_table
from tallyhouse.tables import (
    ACCOUNT_CHANGES,
    MERGED_ACCOUNTS,
    POSTINGS,
    TURNOVER,
    Table,
    layout,
)
from tallyhouse.warehouse import audit
from tallyhouse.warehouse.store import Warehouse

_LOAD_SETTINGS = ("separator", "encoding", "stage", "description")
_MAX_DISPLAY_ROWS = 100
_CORRECTED_TABLE = Table("dm", "dm_f101_corrected_f", layout())
_RESTATED_TABLE = Table("dm", "dm_f101_restated_f", layout())

_VALUED_STREAMS = {
    "turnover": totals.maintain_turnover,
    "hourly": totals.maintain_hourly_turnover,
}
_POSTING_STREAMS = {
    "refill-queue": totals.maintain_refill_queue,
    "resends": alerts.detect_resends,
    "reversals": alerts.detect_reversals,
    "bursts": alerts.detect_bursts,
}
_STREAMS = ("posting-files", "accounts", *_VALUED_STREAMS, *_POSTING_STREAMS)


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _parse_table(text: str) -> Table:
    schema_name, name = text.split(".")
    return Table(schema_name, name, layout())


def _get_table_definition(table_ref: Table) -> Table:
    """Return a streaming sink table's definition, including its layout, or else `table_ref`."""
    sink_tables = {
        (table.schema_name, table.name): table for table in (TURNOVER, MERGED_ACCOUNTS)
    }
    return sink_tables.get((table_ref.schema_name, table_ref.name), table_ref)


def _read_properties(path: str) -> dict[str, str]:
    """Read connection properties from a file to keep passwords off the command line."""
    return dict(
        line.split("=", 1) for line in Path(path).read_text().splitlines() if line
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tallyhouse", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="the folder that holds the tables"
    )
    parser.add_argument(
        "--prefix", default="", help="goes before the catalog's database names"
    )
    parser.add_argument("--buckets", type=int, help="bucket new daily marts by account")
    parser.add_argument(
        "--snapshot", help="read the source tables from this Parquet folder"
    )
    jobs = parser.add_subparsers(dest="job", required=True, metavar="job")
    parse_date = date.fromisoformat

    job = jobs.add_parser("load", help="replace a table with a CSV file or folder")
    job.add_argument(
        "table",
        type=_parse_table,
        help="schema.table; an unknown one has types inferred",
    )
    job.add_argument("path")
    for setting in _LOAD_SETTINGS:
        job.add_argument(f"--{setting}")
    job.add_argument(
        "--by-header", action="store_true", help="match fields by their header names"
    )
    job.add_argument(
        "--further-columns", action="store_true", help="pass over unknown names"
    )
    job.add_argument(
        "--multiline", action="store_true", help="quoted fields may span lines"
    )

    jobs.add_parser("load-inbox", help="load all six source tables").add_argument(
        "inbox"
    )
    jobs.add_parser("seed", help="start the balance mart afresh").add_argument(
        "day", type=parse_date
    )

    job = jobs.add_parser(
        "fill-turnover", help="fill one day, a range, or all days with postings"
    )
    job.add_argument("days", type=parse_date, nargs="*")
    job = jobs.add_parser(
        "fill-balances", help="fill the balances of one day or a range"
    )
    job.add_argument("days", type=parse_date, nargs="+")
    job = jobs.add_parser(
        "fill-balance-day", help="fill one day's balances, rejecting no account"
    )
    job.add_argument("day", type=parse_date)
    job = jobs.add_parser(
        "fill-report", help="fill Form 101 for the month before each date"
    )
    job.add_argument("days", type=parse_date, nargs="+")
    job.add_argument(
        "--point-in-time", action="store_true", help="count each account once"
    )

    job = jobs.add_parser(
        "close", help="fill turnover, balances and Form 101 for a month"
    )
    job.add_argument("month", type=_parse_month, help="yyyy-MM")
    job.add_argument(
        "--resume", action="store_true", help="skip the stages that have finished"
    )

    jobs.add_parser("export", help="write Form 101 to a CSV file").add_argument("path")
    job = jobs.add_parser(
        "import", help="load an exported Form 101 into its copy table"
    )
    job.add_argument("path")
    job.add_argument(
        "--edited", action="store_true", help="accept figures changed by hand"
    )
    job = jobs.add_parser(
        "import-corrected", help="load returned forms and store the corrections"
    )
    job.add_argument("path")
    job.add_argument(
        "exported", help="Parquet: the rows that were sent out, with file_name"
    )

    job = jobs.add_parser(
        "run", help="load an inbox, close a month, export and import Form 101"
    )
    job.add_argument("inbox")
    job.add_argument("month", type=_parse_month, help="yyyy-MM")
    job.add_argument("path")

    job = jobs.add_parser(
        "export-balances", help="write a month's balances as CSV folders by day"
    )
    job.add_argument("month", type=_parse_month, help="yyyy-MM")
    job.add_argument("path")

    jdbc_parser = argparse.ArgumentParser(add_help=False)
    jdbc_parser.add_argument(
        "table", type=_parse_table, help="schema.table in the warehouse"
    )
    jdbc_parser.add_argument("--url", required=True, help="the JDBC address")
    jdbc_parser.add_argument(
        "--login", type=_read_properties, default={}, help="a file of key=value lines"
    )
    jdbc_parser.add_argument(
        "--connections", type=int, help="how many tasks may connect at a time"
    )
    job = jobs.add_parser(
        "publish", parents=[jdbc_parser], help="copy a table to a database"
    )
    job.add_argument("target")
    job = jobs.add_parser(
        "fetch", parents=[jdbc_parser], help="store a database query as a table"
    )
    job.add_argument("query")
    job.add_argument(
        "--split-by", help="an integer column by which readers share the work"
    )

    job = jobs.add_parser(
        "absorb-late", help="add a Parquet feed of postings to a closed month"
    )
    job.add_argument("month", type=_parse_month, help="yyyy-MM")
    job.add_argument("path")
    jobs.add_parser("reload-rates", help="load rates and refill turnover").add_argument(
        "path"
    )
    jobs.add_parser(
        "merge-accounts", help="merge a Parquet feed of changes"
    ).add_argument("path")
    job = jobs.add_parser(
        "restate", help="merge account changes and correct the closed months"
    )
    job.add_argument(
        "months", type=_parse_month, nargs=2, help="the first and the last, as yyyy-MM"
    )
    job.add_argument("path")
    jobs.add_parser(
        "store-routines", help="store the SQL routines and print the fill scripts"
    )

    job = jobs.add_parser(
        "stream", help="work off the files that have landed since the last run"
    )
    job.add_argument("stream", choices=_STREAMS)
    job.add_argument("landing")

    jobs.add_parser("compact-log", help="merge the audit log's small files")
    jobs.add_parser(
        "compact-postings", help="merge the batches of the streamed posting table"
    )
    job = jobs.add_parser(
        "settle", help="make a table that a stream keeps a plain table again"
    )
    job.add_argument("table", type=_parse_table)
    jobs.add_parser("truncate", help="remove a table's rows").add_argument(
        "table", type=_parse_table
    )
    jobs.add_parser("show", help="print a table's first rows").add_argument(
        "table", type=_parse_table
    )
    return parser


def _resolve_load_settings(options: argparse.Namespace) -> loads.LoadConfig:
    """Apply command-line overrides to the table's standard load config, or to a default one."""
    standard_configs = {
        (config.table.schema_name, config.table.name): config
        for config in loads.STANDARD_LOADS
    }
    config = standard_configs.get(
        (options.table.schema_name, options.table.name), loads.LoadConfig(options.table)
    )
    overrides = {name: getattr(options, name) for name in _LOAD_SETTINGS}
    overrides["layout"] = RecordLayout(
        options.by_header, options.further_columns, options.multiline
    )
    return replace(
        config,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _database(options: argparse.Namespace) -> Database:
    return Database(options.url, options.login, options.connections)


def _build_stream_writer(
    name: str, landing_dir: str, warehouse: Warehouse, ledger: Ledger
) -> DataStreamWriter:
    if name == "posting-files":
        return ingest.load_posting_files(warehouse, landing_dir)
    if name == "accounts":
        changes = stream_table(warehouse.spark, landing_dir, ACCOUNT_CHANGES)
        return ingest.merge_account_changes(warehouse, changes)
    postings = stream_table(warehouse.spark, landing_dir, POSTINGS)
    if name in _VALUED_STREAMS:
        return _VALUED_STREAMS[name](warehouse, ledger, postings)
    return _POSTING_STREAMS[name](warehouse, postings)


def _run_command(
    options: argparse.Namespace, warehouse: Warehouse, ledger: Ledger
) -> DataFrame | None:
    match options.job:
        case "load":
            counts = loads.load_table(
                warehouse, options.path, _resolve_load_settings(options)
            )
            return loads.record_file_counts(warehouse, counts)
        case "load-inbox":
            return loads.record_file_counts(
                warehouse, loads.load_inbox(warehouse, options.inbox)
            )
        case "seed":
            fills.create_balance_mart(warehouse, ledger, options.day)
        case "fill-turnover":
            date_range = DateRange.spanning(options.days) if options.days else None
            fills.fill_turnover(warehouse, ledger, date_range)
        case "fill-balances":
            fills.fill_balances(warehouse, ledger, DateRange.spanning(options.days))
        case "fill-balance-day":
            fills.fill_balance_day(warehouse, ledger, options.day)
        case "fill-report":
            point_in_time = options.point_in_time
            fills.fill_form_101(
                warehouse, ledger, options.days, point_in_time=point_in_time
            )
        case "close":
            close.run_month_close(
                warehouse, ledger, options.month, resume=options.resume
            )
            return close.compute_control_totals(warehouse, options.month).orderBy(
                "table_name", "on_date"
            )
        case "export":
            exchange.export_form_101(warehouse, options.path)
        case "import":
            exchange.reimport_form_101(
                warehouse, options.path, verify=not options.edited
            )
        case "import-corrected":
            exported = warehouse.spark.read.parquet(options.exported)
            corrected = exchange.import_corrected_forms(
                warehouse, options.path, exported
            )
            warehouse.replace(_CORRECTED_TABLE.with_columns_of(corrected), corrected)
            return warehouse.read(_CORRECTED_TABLE).groupBy("change").count()
        case "run":
            close.run_close_from_extracts(
                warehouse, options.inbox, options.month, options.path
            )
        case "export-balances":
            date_range = DateRange.month_of(options.month)
            return exchange.export_balances(
                warehouse, options.path, date_range
            ).orderBy("on_date")
        case "publish":
            df = warehouse.read(options.table)
            database = _database(options)
            table = options.table.with_columns_of(df)
            exchange.publish_table(warehouse, table, df, database, options.target)
        case "fetch":
            source = (_database(options), options.query)
            exchange.import_query(warehouse, *source, options.table, options.split_by)
        case "absorb-late":
            late_postings = warehouse.spark.read.schema(POSTINGS.schema).parquet(
                options.path
            )
            refills.apply_late_postings(
                warehouse, ledger, late_postings, DateRange.month_of(options.month)
            )
        case "reload-rates":
            return (
                refills.reload_rates(warehouse, ledger, options.path)
                .groupBy("change")
                .count()
            )
        case "merge-accounts":
            changes = warehouse.spark.read.schema(ACCOUNT_CHANGES.schema).parquet(
                options.path
            )
            accounts.merge_accounts(warehouse, changes)
        case "restate":
            changes = warehouse.spark.read.schema(ACCOUNT_CHANGES.schema).parquet(
                options.path
            )
            closed_period = DateRange(
                options.months[0], DateRange.month_of(options.months[1]).last
            )
            restated = restate_for_account_changes(
                warehouse, ledger, changes, closed_period
            )
            warehouse.replace(_RESTATED_TABLE.with_columns_of(restated), restated)
            return restated.groupBy("from_date").count().orderBy("from_date")
        case "store-routines":
            routines.store_routines(warehouse)
            print(sql_fills.build_turnover_script(warehouse))
            print(sql_fills.build_balance_script(warehouse))
        case "stream":
            catch_up(
                _build_stream_writer(options.stream, options.landing, warehouse, ledger)
            )
        case "compact-log":
            audit.compact(warehouse)
        case "compact-postings":
            ingest.compact_postings(warehouse)
        case "settle":
            warehouse.settle(_get_table_definition(options.table))
        case "truncate":
            warehouse.truncate(options.table)
        case "show":
            return warehouse.read(options.table).limit(_MAX_DISPLAY_ROWS)
    return None


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    # Use a Hive metastore instead of the in-memory catalog so tables persist across runs.
    builder = SparkSession.builder.appName(
        f"tallyhouse {options.job}"
    ).enableHiveSupport()
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    warehouse = Warehouse(spark, options.warehouse, options.prefix, options.buckets)
    if options.snapshot:
        ledger = Ledger.in_folder(spark, options.snapshot)
    else:
        ledger = Ledger.in_warehouse(warehouse)
    result = _run_command(options, warehouse, ledger)
    if result is not None:
        # Results are small summaries by table or by day; the details are stored in tables.
        result.show(result.count(), truncate=False)
