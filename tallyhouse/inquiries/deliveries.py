"""Diagnostic queries for inspecting source files before they are loaded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import parse_date
from tallyhouse.functions.delimited import decode_line, split_fields
from tallyhouse.functions.money import total
from tallyhouse.plans import loads
from tallyhouse.session import configure
from tallyhouse.sources.archive import read_archived_lines, unpack_inbox
from tallyhouse.sources.extracts import scan_lines
from tallyhouse.tables import POSTINGS


def file_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum the parsed rows per posting and balance file, to reconcile with the sender."""
    load_columns = (
        (loads.POSTING_LOAD, "debet_amount"),
        (loads.OPENING_BALANCE_LOAD, "balance_out"),
    )
    inbox = unpack_inbox(
        configure(spark), data_dir, [load.table for load, _ in load_columns]
    )
    totals_dfs = (
        loads.read_extract(spark, f"{inbox}/{load.table.name}", load)
        .numbered_records.groupBy(
            F.lit(load.table.name).alias("table_name"), "file_name"
        )
        .agg(F.count("*").alias("row_count"), total(amount_column).alias("amount"))
        for load, amount_column in load_columns
    )
    return reduce(DataFrame.unionByName, totals_dfs)


def decoded_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each non-empty line of every source file. The text is null if decoding fails."""
    inbox = unpack_inbox(
        configure(spark), data_dir, [load.table for load in loads.STANDARD_LOADS]
    )
    decoded_dfs = (
        scan_lines(spark, f"{inbox}/{load.table.name}")
        .where(F.length("line") > 0)
        .select(
            F.lit(load.table.name).alias("table_name"),
            decode_line(F.col("line"), load.encoding).alias("text"),
        )
        for load in loads.STANDARD_LOADS
    )
    return reduce(DataFrame.unionByName, decoded_dfs)


def date_format_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw business date string in the posting files with its count and parsed date."""
    lines = read_archived_lines(configure(spark), data_dir, POSTINGS)
    raw_date = F.trim(
        F.get(split_fields(F.col("line"), loads.POSTING_LOAD.separator), 0)
    )
    return (
        lines.where((F.col("line_no") > 1) & (F.length("line") > 0))
        .groupBy(raw_date.alias("spelling"))
        .agg(F.count("*").alias("lines"))
        .withColumn("oper_date", parse_date(F.col("spelling")))
    )
