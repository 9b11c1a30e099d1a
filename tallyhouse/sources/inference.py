"""Schema inference for files without a declared schema.

Inference scans every line rather than a sample. Only bigint and double are recognised, so dates
and 20-digit account numbers are preserved as strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from tallyhouse.functions.delimited import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    split_fields,
    null_if_missing,
)
from tallyhouse.tables import quote_identifier

# Ordered from narrowest to widest. A column gets the widest type that any of its values needs.
_TYPES = (LongType(), DoubleType(), StringType())
_WHOLE, _FRACTIONAL, _TEXT = range(3)


def _type_rank(value: Column) -> Column:
    fits_64_bits = value.try_cast("decimal(38,0)").between(-(2**63), 2**63 - 1)
    return (
        F.when(value.rlike(INTEGER_PATTERN) & fits_64_bits, _WHOLE)
        .when(value.rlike(DECIMAL_PATTERN), _FRACTIONAL)
        .when(value.isNotNull(), _TEXT)
    )


def _explode_fields(lines_df: DataFrame, separator: str) -> DataFrame:
    """Explode parseable lines into one row per `field`, with `index` and `width` (field count)."""
    return (
        lines_df.where(F.length("line") > 0)
        .select(
            "file_name",
            "line_no",
            split_fields(F.col("line"), separator).alias("fields"),
        )
        .select(
            "file_name",
            "line_no",
            F.size("fields").alias("width"),
            F.posexplode_outer("fields").alias("index", "field"),
        )
        .where(F.col("index").isNotNull())
    )


def _explode_header_fields(lines_df: DataFrame, separator: str) -> DataFrame:
    return _explode_fields(lines_df.where(F.col("line_no") == 1), separator)


def _explode_data_fields(lines_df: DataFrame, separator: str) -> DataFrame:
    fields_df = _explode_fields(lines_df.where(F.col("line_no") != 1), separator)
    values_df = fields_df.withColumn("value", null_if_missing(F.trim("field")))
    return values_df.withColumn("type_rank", _type_rank(F.col("value")))


def profile_columns(lines_df: DataFrame, separator: str) -> DataFrame:
    """Return the `inferred_type`, `null_count` and `value_count` of each column in each file.

    Lines are pre-aggregated by field count. Those with more fields than the header are filtered
    out of the aggregates, so the raw lines are never joined or shuffled.
    """
    header_df = _explode_header_fields(lines_df, separator)
    header_widths_df = header_df.where(F.col("index") == 0).select(
        "file_name", F.col("width").alias("allowed")
    )
    widest_type = F.max("type_rank").alias("type_rank")
    column_stats_df = (
        _explode_data_fields(lines_df, separator)
        .groupBy("file_name", "width", "index")
        .agg(F.count("*").alias("lines"), F.count("value").alias("values"), widest_type)
        .join(header_widths_df, "file_name")
        .where(F.col("width") <= F.col("allowed"))
        .groupBy("file_name", "index")
        .agg(
            F.sum("lines").alias("lines"), F.sum("values").alias("values"), widest_type
        )
    )
    # Every line has a first field, so the maximum per-column line count is the file's line count.
    file_line_count = F.max("lines").over(Window.partitionBy("file_name"))
    type_names = F.array(*(F.lit(data_type.simpleString()) for data_type in _TYPES))
    return (
        header_df.join(column_stats_df, ["file_name", "index"], "left")
        .fillna({"lines": 0, "values": 0, "type_rank": _TEXT})
        .select(
            "file_name",
            (F.col("index") + 1).alias("position"),
            F.col("field").alias("column_name"),
            F.get(type_names, "type_rank").alias("inferred_type"),
            (file_line_count - F.col("values")).alias("null_count"),
            F.col("values").alias("value_count"),
        )
    )


def infer_types(df: DataFrame) -> StructType:
    """Infer the narrowest type for each string column of `df` in a single pass over all rows."""
    values = (null_if_missing(F.trim(quote_identifier(name))) for name in df.columns)
    ranks_df = df.agg(
        *(F.coalesce(F.max(_type_rank(value)), F.lit(_TEXT)) for value in values)
    )
    data_types = (_TYPES[rank] for rank in ranks_df.first())
    return StructType(list(map(StructField, df.columns, data_types)))


def summarize_columns(df: DataFrame) -> DataFrame:
    """Return a loaded table's control totals, one row per column, for the sender to reconcile.

    Each row has the column's type, null count and value count. Numeric columns also get
    `number_sum`, and string columns get `text_length` in code points. Both are null if the column
    has no values.
    """

    def build_summary(field: StructField) -> Column:
        column = F.col(quote_identifier(field.name))
        data_type = field.dataType
        null_value = F.lit(None)
        widened = (
            column.cast("decimal(38,0)")
            if isinstance(data_type, IntegralType)
            else column
        )
        number_sum = (
            F.sum(widened) if isinstance(data_type, NumericType) else null_value
        )
        text_length = (
            F.sum(F.length(column)) if isinstance(data_type, StringType) else null_value
        )
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(data_type.simpleString()).alias("inferred_type"),
            (F.count("*") - F.count(column)).alias("null_count"),
            F.count(column).alias("value_count"),
            number_sum.cast("double").alias("number_sum"),
            text_length.cast("bigint").alias("text_length"),
        )

    summaries_df = df.agg(F.array(*map(build_summary, df.schema)).alias("columns"))
    return summaries_df.select(F.inline("columns"))
