"""CSV exports that round-trip to the same rows.

Files are comma-separated UTF-8 with a header. Dates use `yyyy-MM-dd`, amounts keep their full scale
without scientific notation, nulls are empty fields, and strings are quoted only when necessary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import files
from tallyhouse.functions.dates import format_timestamp
from tallyhouse.functions.delimited import null_if_missing
from tallyhouse.periods import DateRange, collect_distinct_dates
from tallyhouse.tables import STRING, Table, layout, quote_identifier

_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "mode": "FAILFAST",
    "enforceSchema": False,
    "recursiveFileLookup": True,
}
_RECORD_PATTERN = r'((?:[^"\n]++|"[^"]*+")*+)\n'


def _format_as_strings(df: DataFrame) -> DataFrame:
    """Format all values as strings, because the CSV writer would write a zero amount as `0E-8`."""

    def format_column(name: str, data_type: str) -> Column:
        value = F.col(quote_identifier(name))
        return (
            format_timestamp(value)
            if data_type == "timestamp"
            else value.cast("string")
        ).alias(name)

    return df.select(*(format_column(name, data_type) for name, data_type in df.dtypes))


def write_csv_file(df: DataFrame, path: str, sort_cols: Sequence[str]) -> None:
    """Atomically write a report as a single CSV file. Not suitable for detail tables."""
    with files.atomic_output_file(df.sparkSession, path) as staging_dir:
        sorted_df = df.repartition(1).sortWithinPartitions(*sort_cols)
        _format_as_strings(sorted_df).write.csv(staging_dir, **_WRITE_OPTIONS)


def write_csv_folder(df: DataFrame, output_dir: str) -> None:
    """Write a table of any size to a new directory, one file per task."""
    _format_as_strings(df).write.csv(output_dir, **_WRITE_OPTIONS)


def write_csv_by_day(
    df: DataFrame, output_dir: str, date_range: DateRange
) -> list[str]:
    """Write a `day=<on_date>` partition for each day in range that has rows, and return the paths.

    Existing partitions within `date_range` are overwritten. The rest of `output_dir` is untouched.
    """
    spark = df.sparkSession
    in_range_df = df.where(date_range.holds("on_date"))
    days_with_data = collect_distinct_dates(in_range_df, "on_date")
    formatted_df = _format_as_strings(in_range_df.hint("rebalance", "on_date"))
    writer = formatted_df.withColumn("day", F.col("on_date")).write.partitionBy("day")
    writer.option("partitionOverwriteMode", "dynamic").csv(
        output_dir, "overwrite", **_WRITE_OPTIONS
    )
    for day in set(date_range).difference(days_with_data):
        if files.exists(spark, f"{output_dir}/day={day}"):
            formatted_df.where(F.lit(False)).write.csv(
                f"{output_dir}/day={day}", "overwrite", **_WRITE_OPTIONS
            )
    return [f"{output_dir}/day={day}" for day in days_with_data]


def read_export(spark: SparkSession, paths: str | list[str], table: Table) -> DataFrame:
    """Read exported files with the table's schema, failing on an invalid header or value."""
    if not paths:
        return table.pad(spark.range(0).select())
    string_schema = layout(**dict.fromkeys(table.columns, STRING))
    raw_df = spark.read.csv(paths, string_schema, **_READ_OPTIONS)
    values = {
        name: null_if_missing(F.col(quote_identifier(name))) for name in table.columns
    }
    return table.conform(raw_df.withColumns(values))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each record of a `write_csv_file` report as `line`, preserving quoted line breaks."""
    file_df = spark.read.text(path, wholetext=True)
    return file_df.select(
        F.explode(F.regexp_extract_all("value", F.lit(_RECORD_PATTERN))).alias("line")
    )
