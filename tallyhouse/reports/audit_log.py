"""Run history reports built on the audit log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    explode_date_range,
    format_local_time,
    micros_between,
    utc_date,
)
from tallyhouse.operators.ordering import (
    PRECEDING_FRAME,
    CUMULATIVE_FRAME,
    exact_percentiles,
)
from tallyhouse.tables import BALANCES, TURNOVER, Table
from tallyhouse.warehouse.audit import filter_fill_entries


def format_audit_log(log: DataFrame) -> DataFrame:
    """Format the audit log in the bank's local time and add each stage's duration."""
    return log.select(
        "id",
        F.concat_ws(".", "schema_name", "table_name").alias("target"),
        format_local_time("start_stage").alias("start_local"),
        format_local_time("end_stage").alias("end_local"),
        micros_between("start_stage", "end_stage").alias("duration_micros"),
        F.concat_ws("", "stage_name", F.lit(": "), "description").alias("label"),
    )


def summarize_stage_durations(log: DataFrame) -> DataFrame:
    """Compute run counts and duration percentiles per stage and month.

    Runs with a negative duration are counted but excluded from the percentiles.
    """
    group_cols = ["schema_name", "table_name", "stage_name", "month_start"]
    duration = micros_between("start_stage", "end_stage")
    runs = log.withColumns(
        {
            "month_start": F.trunc(utc_date("end_stage"), "month"),
            "micros": F.when(duration >= 0, duration),
        }
    )
    counts = runs.groupBy(*group_cols).agg(
        F.count("*").alias("runs"), F.count_if(duration < 0).alias("negative_runs")
    )
    percentiles = exact_percentiles(
        runs, group_cols, "micros", median_micros=50, p95_micros=95, max_micros=100
    )
    return counts.join(percentiles.drop("value_count"), group_cols, "left")


def compute_day_status(log: DataFrame) -> DataFrame:
    """Classify each date from the first to the last loaded date as missing, stale or current.

    A day's balances are stale if turnover for that day or an earlier one, or balances for an
    earlier day, were loaded after them.
    """

    def last_load_time(table: Table) -> Column:
        return F.max(F.when(F.col("table_name") == table.name, F.col("end_stage")))

    loads = filter_fill_entries(
        log.where(F.col("table_name").isin(TURNOVER.name, BALANCES.name))
    )
    bounds = loads.agg(F.min("on_date").alias("first"), F.max("on_date").alias("last"))
    calendar = bounds.select(explode_date_range("first", "last").alias("on_date"))
    daily_load_times = (
        loads.unionByName(calendar, allowMissingColumns=True)
        .groupBy("on_date")
        .agg(
            last_load_time(TURNOVER).alias("turnover_filled_at"),
            last_load_time(BALANCES).alias("balance_filled_at"),
        )
    )
    # An unpartitioned window is safe: there is one row per calendar day, regardless of log size.
    date_window = Window.orderBy("on_date")
    latest_upstream_load = F.greatest(
        F.max("turnover_filled_at").over(date_window.rowsBetween(*CUMULATIVE_FRAME)),
        F.max("balance_filled_at").over(date_window.rowsBetween(*PRECEDING_FRAME)),
    )
    status = (
        F.when(F.isnull("turnover_filled_at"), "no_turnover")
        .when(F.isnull("balance_filled_at"), "no_balance")
        .when(latest_upstream_load > F.col("balance_filled_at"), "stale")
        .otherwise("current")
    )
    return daily_load_times.withColumn("status", status)
