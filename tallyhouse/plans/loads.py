"""Jobs that load CSV extracts into the warehouse."""

from __future__ import annotations

import threading
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import files, tables
from tallyhouse.scratch import materialize, new_scratch_path, scratch_scope
from tallyhouse.session import run_concurrently
from tallyhouse.sources.extracts import RecordLayout, ParsedExtract, scan_lines
from tallyhouse.tables import BIGINT, BINARY, STRING, Table, layout
from tallyhouse.warehouse import audit
from tallyhouse.warehouse.store import Warehouse

REJECTED_LINES = Table(
    "quarantine",
    "extract_lines",
    layout(
        table_name=STRING,
        file_name=STRING,
        line_no=BIGINT,
        reason=STRING,
        column_name=STRING,
        line=BINARY,
    ),
    partition_by=("table_name",),
)

_COUNT_COLUMNS = ("data_lines", "loaded_rows", "rejected_lines")
LOADED_FILES = Table(
    "logs",
    "loaded_files",
    layout(
        table_name=STRING, file_name=STRING, **dict.fromkeys(_COUNT_COLUMNS, BIGINT)
    ),
    partition_by=("table_name",),
)

# Serialize writes to the quarantine table, which concurrent loads share.
_quarantine_lock = threading.Lock()


@dataclass(frozen=True)
class LoadConfig:
    """Settings for loading one table. The schema is inferred if the table declares no columns.

    With `keep_places`, each stored row also includes its source `file_name` and `line_no`.
    """

    table: Table
    separator: str = ";"
    encoding: str = "utf-8"
    stage: str = audit.FIRST_LOAD
    description: str = ""
    layout: RecordLayout = RecordLayout()
    keep_places: bool = False

    @classmethod
    def undeclared(
        cls, schema_name: str, name: str, separator: str = ";"
    ) -> LoadConfig:
        """Create a config that reads column names from headers and infers types from the data."""
        table = Table(schema_name, name, tables.layout())
        return cls(
            table, separator, layout=RecordLayout(by_header=True, multiline=True)
        )


POSTING_LOAD = LoadConfig(tables.RAW_POSTINGS, stage=audit.LOAD)
OPENING_BALANCE_LOAD = LoadConfig(tables.OPENING_BALANCES, separator=",")
ACCOUNT_LOAD = LoadConfig(tables.ACCOUNTS)
CURRENCY_LOAD = LoadConfig(tables.RAW_CURRENCIES, encoding="cp1252")
RATE_LOAD = LoadConfig(tables.RATES)
CHART_LOAD = LoadConfig(tables.CHART_OF_ACCOUNTS)
STANDARD_LOADS = (
    POSTING_LOAD,
    OPENING_BALANCE_LOAD,
    ACCOUNT_LOAD,
    CURRENCY_LOAD,
    RATE_LOAD,
    CHART_LOAD,
)


def read_extract(spark: SparkSession, path: str, config: LoadConfig) -> ParsedExtract:
    """Parse the file or folder at `path` without writing to the warehouse."""
    scanned = scan_lines(spark, path)
    return ParsedExtract.of(
        scanned, config.table.schema, config.separator, config.encoding, config.layout
    )


def load_table(warehouse: Warehouse, path: str, config: LoadConfig) -> DataFrame:
    """Overwrite a table's data and schema with the valid records at `path` and log the load.

    Invalid lines replace the table's entries in `REJECTED_LINES`. Returns the loaded and rejected
    line counts per file. If the extract has no files, or not even a header, raises an error and
    changes nothing.
    """
    table_name_col = F.lit(config.table.name).alias("table_name")
    spark = warehouse.spark
    counts_path = new_scratch_path(spark, "counts")

    def quarantine_lines(rejected: DataFrame) -> None:
        with _quarantine_lock:
            warehouse.replace_partitions(
                REJECTED_LINES, rejected, [(config.table.name,)]
            )

    with audit.log_stage(
        warehouse, config.table, config.stage, [config.description]
    ), scratch_scope(spark):
        extract = read_extract(spark, path, config)
        if extract.blocks.was_empty:
            raise FileNotFoundError(f"nothing was delivered at {path}")
        writes = [
            partial(
                materialize,
                extract.file_counts.select(table_name_col, "*"),
                counts_path,
            ),
            partial(quarantine_lines, extract.rejected.select(table_name_col, "*")),
        ]
        counts, _ = run_concurrently(spark, writes)
        records = extract.numbered_records if config.keep_places else extract.records
        warehouse.replace(replace(config.table, schema=records.schema), records)
    return counts


def record_file_counts(warehouse: Warehouse, counts: DataFrame) -> DataFrame:
    """Write each table's latest load counts to `LOADED_FILES` and return totals by table."""
    warehouse.replace_partitions(LOADED_FILES, counts)
    sum_exprs = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    return counts.groupBy("table_name").agg(F.count("*").alias("files"), *sum_exprs)


def load_inbox(
    warehouse: Warehouse, inbox: str, configs: Sequence[LoadConfig] = STANDARD_LOADS
) -> DataFrame:
    """Run the loads concurrently, each from `<table>.csv` or the folder `<table>` in `inbox`.

    The loads are independent: if one fails, the others finish before its error is raised.
    """
    spark = warehouse.spark

    def run_load(config: LoadConfig) -> DataFrame:
        folder = f"{inbox}/{config.table.name}"
        path = folder if files.exists(spark, folder) else f"{folder}.csv"
        return load_table(warehouse, path, config)

    counts = run_concurrently(spark, [partial(run_load, config) for config in configs])
    return reduce(DataFrame.unionByName, counts)
