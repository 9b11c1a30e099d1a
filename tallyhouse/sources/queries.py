"""Predefined queries over a snapshot's archived source files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import tables
from tallyhouse.session import configure
from tallyhouse.sources.archive import ARCHIVES_BY_TABLE, read_archived_lines
from tallyhouse.sources.inference import profile_columns


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each file in the large extracts, ignoring declared schemas."""
    configure(spark)
    separators = (
        (tables.POSTINGS, ";"),
        (tables.OPENING_BALANCES, ","),
        (tables.ACCOUNTS, ";"),
    )
    profile_dfs = (
        profile_columns(read_archived_lines(spark, data_dir, table), separator).select(
            F.lit(ARCHIVES_BY_TABLE[table.name]).alias("source_table"), "*"
        )
        for table, separator in separators
    )
    return reduce(DataFrame.unionByName, profile_dfs)
