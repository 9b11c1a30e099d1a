"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, StructType, TimestampType
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse import Ledger

OPEN_END_DATE = "2050-12-31"


def _coerce_value(value, data_type):
    if value is None:
        return None
    if isinstance(data_type, DecimalType):
        return Decimal(str(value))
    if isinstance(data_type, DateType) and isinstance(value, str):
        return date.fromisoformat(value)
    if isinstance(data_type, TimestampType) and isinstance(value, str):
        return datetime.fromisoformat(value).replace(tzinfo=UTC)
    return value


def coerce_rows(schema, rows):
    """Coerce dates, timestamps and decimals to the schema's types, padding short rows with nulls."""
    padded = ([*row, *[None] * (len(schema) - len(row))] for row in rows)
    return [
        tuple(
            _coerce_value(value, field.dataType)
            for value, field in zip(row, schema, strict=True)
        )
        for row in padded
    ]


def make_arrow_table(schema, rows):
    records = [
        dict(zip(schema.fieldNames(), row, strict=True))
        for row in coerce_rows(schema, rows)
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(spark, table, rows):
    """Create a DataFrame using the schema from a `Table` or a DDL string."""
    schema = StructType.fromDDL(table) if isinstance(table, str) else table.schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_ledger(spark, **rows_by_table):
    """Create a `Ledger` from the given rows. Unspecified tables are empty."""
    return Ledger(lambda table: frame(spark, table, rows_by_table.get(table.name, [])))


def failing(df, column):
    """Return `df` with an injected error that fails any task evaluating `column`."""
    error_expr = F.when(F.spark_partition_id() >= 0, F.raise_error("planned failure"))
    return df.repartition(2).withColumn(column, error_expr.otherwise(F.col(column)))


def _normalize_value(value):
    if isinstance(value, datetime):
        return (
            value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)
        )
    return value


def _arrow_to_tuples(table):
    columns = [
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return list(zip(*columns, strict=True))


def collect_rows(df):
    return _arrow_to_tuples(df.toArrow())


def assert_multiset_equal(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats with a small tolerance."""
    unexpected_counts = Counter(actual) - Counter(expected)
    missing_counts = Counter(expected) - Counter(actual)

    def non_float_sort_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    unexpected = sorted(unexpected_counts.elements(), key=non_float_sort_key)
    missing = sorted(missing_counts.elements(), key=non_float_sort_key)
    assert len(unexpected) == len(missing) and all(
        all(map(values_match, left, right))
        for left, right in zip(unexpected, missing, strict=True)
    ), f"{len(unexpected)} unexpected: {unexpected[:3]}\n{len(missing)} missing: {missing[:3]}"


def assert_rows(df, expected):
    assert_multiset_equal(collect_rows(df), coerce_rows(df.schema, expected))


def run_sql(sql, snapshot):
    """Run DuckDB SQL with a snapshot's tables as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for file in Path(snapshot).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        return connection.sql(sql).to_arrow_table()


def collect_sql_rows(sql, snapshot):
    return _arrow_to_tuples(run_sql(sql, snapshot))


def assert_matches_sql(df, sql, snapshot):
    """Assert that `df` has the same column names, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(sql, snapshot)

    def get_dtypes(table):
        return [
            (field.name, str(field.type).partition("[")[0]) for field in table.schema
        ]

    assert get_dtypes(actual) == get_dtypes(
        expected
    ), f"{get_dtypes(actual)} != {get_dtypes(expected)}"
    assert_multiset_equal(_arrow_to_tuples(actual), _arrow_to_tuples(expected))


def get_physical_plan(df):
    """Return the physical plan as text. This is the final plan if `df` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )


def collect_plan_metrics(df, node_prefix, metric):
    """Execute `df` and return `metric` for each plan node whose name starts with `node_prefix`."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    values = []
    while stack:
        node = stack.pop()
        name, children = node.nodeName(), node.children()
        stack += (children.apply(index) for index in range(children.size()))
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        elif name.startswith(node_prefix):
            values.append(node.metrics().apply(metric).value())
    return values


def count_shuffled_rows(df):
    return sum(collect_plan_metrics(df, "Exchange", "shuffleRecordsWritten"))


def shuffle_rows_per_task(df):
    """Return the highest average rows per task of any shuffle, before AQE coalesces partitions."""
    row_counts = collect_plan_metrics(df, "Exchange", "shuffleRecordsWritten")
    partition_counts = collect_plan_metrics(df, "Exchange", "numPartitions")
    return max(
        num_rows / num_partitions
        for num_rows, num_partitions in zip(row_counts, partition_counts, strict=True)
    )


@contextmanager
def override_spark_conf(spark, overrides):
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
