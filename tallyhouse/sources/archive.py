"""Unpack archived source files.

A ledger snapshot stores its source files as Parquet tables of `file_name`, `line_no` and `line`.
The load jobs read files, so these tables must first be converted back into files.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tallyhouse import files, tables
from tallyhouse.scratch import new_scratch_path
from tallyhouse.tables import Table

LINES_PER_PART = 100_000

# Each large extract has its own archive. Small extracts share one, as files named `<table>.csv`.
ARCHIVES_BY_TABLE = {
    tables.POSTINGS.name: "posting_csv",
    tables.OPENING_BALANCES.name: "balance_csv",
    tables.ACCOUNTS.name: "account_csv",
    tables.FORM_101_COPY.name: "f101_csv",
}
SHARED_ARCHIVE = "lookup_csv"


def read_archived_lines(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table's archived source lines. `line` holds the raw, undecoded bytes."""

    def read_archive(archive: str, line_type: DataType) -> DataFrame:
        schema = tables.layout(
            file_name=tables.STRING, line_no=tables.BIGINT, line=line_type
        )
        return spark.read.schema(schema).parquet(f"{data_dir}/{archive}.parquet")

    if table.name in ARCHIVES_BY_TABLE:
        return read_archive(ARCHIVES_BY_TABLE[table.name], tables.STRING)
    table_lines = read_archive(SHARED_ARCHIVE, tables.BINARY).where(
        F.col("file_name") == f"{table.name}.csv"
    )
    return table_lines.withColumn("line", F.col("line").cast("string"))


def unpack(
    lines: DataFrame,
    output_dir: str,
    by: Sequence[str] = (),
    part_lines: int = LINES_PER_PART,
) -> None:
    """Write the lines as text files, partitioned by the `by` columns.

    Each file is split into parts of `part_lines` lines, so no single task has to write a large file.
    Null and missing lines are written as empty lines to preserve line numbers.
    """
    partition_cols = [*by, "file_name", "first_line"]
    line_no = F.col("line_no")
    prev_line_no = F.lag(line_no).over(
        Window.partitionBy(*partition_cols).orderBy(line_no)
    )
    gap_size = (line_no - F.coalesce(prev_line_no + 1, "first_line")).cast("int")
    (
        lines.withColumn("first_line", line_no - F.pmod(line_no - 1, F.lit(part_lines)))
        .withColumn("text", F.concat_ws("", F.repeat(F.lit("\r\n"), gap_size), "line"))
        .sortWithinPartitions(*partition_cols, line_no)
        .select(*partition_cols, "text")
        .write.partitionBy(*partition_cols)
        .text(output_dir, lineSep="\r\n")
    )


def unpack_inbox(
    spark: SparkSession, data_dir: str, target_tables: Sequence[Table]
) -> str:
    """Unpack the tables' source files into a scratch directory with one subdirectory per table."""
    inbox = new_scratch_path(spark, "inbox")
    tagged_dfs = (
        read_archived_lines(spark, data_dir, table).withColumn(
            "target", F.lit(table.name)
        )
        for table in target_tables
    )
    unpack(reduce(DataFrame.unionByName, tagged_dfs), inbox, by=["target"])
    for table in target_tables:
        if files.exists(spark, f"{inbox}/target={table.name}"):
            files.move(spark, f"{inbox}/target={table.name}", f"{inbox}/{table.name}")
        else:
            files.make_folder(spark, f"{inbox}/{table.name}")
    return inbox
