"""Reconciliation checks and summaries for Form 101."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.accounts import debit_sign, signed_movement
from tallyhouse.functions.dates import is_in_dates
from tallyhouse.functions.money import as_money, zero_if_null, total
from tallyhouse.tables import FORM_101_FIGURES, FORM_101_MEASURES


def reconcile_report(report: DataFrame) -> DataFrame:
    """Reconcile each row's opening balance and net turnover against its closing balance.

    `unclassified_out` is the closing balance of accounts without a currency code. Null measures
    are treated as 0.
    """
    movement = signed_movement(
        debit_sign("characteristic"), "turn_deb_total", "turn_cre_total"
    )
    expected = zero_if_null("balance_in_total") + movement
    reported = zero_if_null("balance_out_total")
    status = F.when(expected.isNull(), "unknown_type").when(reported == expected, "ok")
    unclassified = (
        reported - zero_if_null("balance_out_rub") - zero_if_null("balance_out_val")
    )
    return report.select(
        "ledger_account",
        "characteristic",
        as_money(expected).alias("expected_out"),
        as_money(reported).alias("reported_out"),
        as_money(reported - expected).alias("difference"),
        status.otherwise("break").alias("status"),
        as_money(unclassified).alias("unclassified_out"),
    )


def compare_month_over_month(
    reports: DataFrame, month_starts: Iterable[date]
) -> DataFrame:
    """Compare the report for each month in `month_starts` with the previous month's report.

    `carry_gap` is the month's opening balance minus the previous month's closing balance.
    """
    month = F.col("from_date")
    monthly = reports.where(
        (F.dayofmonth(month) == 1) & (F.col("to_date") == F.last_day(month))
    )
    is_current = F.col("months_back") == 0
    is_previous = F.col("months_back") == 1

    def sum_if(measure: str, condition: Column) -> Column:
        return zero_if_null(total(F.when(condition, F.col(measure))))

    presence = F.when(F.bool_and(is_current), "new").when(
        F.bool_and(is_previous), "gone"
    )
    previous_out = F.col("previous_out")
    change = (F.col("balance_out") - previous_out).cast("double")
    return (
        monthly.withColumn("months_back", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumn("from_date", F.add_months(month, F.col("months_back")))
        .where(is_in_dates("from_date", month_starts))
        .groupBy("from_date", "ledger_account")
        .agg(
            presence.otherwise("both").alias("presence"),
            sum_if("balance_out_total", is_previous).alias("previous_out"),
            sum_if("balance_in_total", is_current).alias("balance_in"),
            sum_if("balance_out_total", is_current).alias("balance_out"),
        )
        .withColumn("carry_gap", as_money(F.col("balance_in") - previous_out))
        .withColumn("growth", F.try_divide(change, F.abs(previous_out).cast("double")))
    )


def add_subtotals(report: DataFrame) -> DataFrame:
    """Add subtotals by first-order account and chapter, and totals for assets and liabilities."""
    hierarchy = ["characteristic", "chapter", "first_order_account", "ledger_account"]
    level = (
        F.when(F.grouping("chapter") == 1, "total")
        .when(F.grouping("first_order_account") == 1, "chapter")
        .when(F.grouping("ledger_account") == 1, "first_order")
        .otherwise("ledger")
    )
    measures = [f"{figure}_total" for figure in FORM_101_FIGURES]
    return (
        report.withColumn(
            "first_order_account", F.expr("CAST(ledger_account DIV 100 AS INT)")
        )
        .groupingSets([hierarchy[:depth] for depth in (4, 3, 2, 1)], *hierarchy)
        .agg(
            level.alias("level"),
            F.count("*").alias("report_rows"),
            *(total(measure).alias(measure) for measure in measures),
        )
        .select("level", *hierarchy, "report_rows", *measures)
    )


def diff_measures(old: DataFrame, new: DataFrame, join_keys: list[str]) -> DataFrame:
    """Return one row per key and `measure` where `old_value` and `new_value` differ.

    The comparison is null-safe and treats null as distinct from 0.
    """

    def unpivot_measures(report: DataFrame, value_col: str) -> DataFrame:
        return report.unpivot(join_keys, list(FORM_101_MEASURES), "measure", value_col)

    return (
        unpivot_measures(old, "old_value")
        .join(unpivot_measures(new, "new_value"), [*join_keys, "measure"], "full")
        .where(~F.equal_null("old_value", "new_value"))
        .withColumn(
            "difference",
            as_money(zero_if_null("new_value") - zero_if_null("old_value")),
        )
    )


def compute_restatement(filed: DataFrame, final: DataFrame) -> DataFrame:
    """Compare the filed and final reports for a single period using `diff_measures`."""
    column_mapping = {"old_value": "filed_value", "new_value": "final_value"}
    return diff_measures(filed, final, ["ledger_account"]).withColumnsRenamed(
        column_mapping
    )


def find_corrections(exported: DataFrame, returned: DataFrame) -> DataFrame:
    """Find measures that differ between the exported rows and the numbered lines of returned files.

    Rows are matched on file, period and ledger account. Differences are labelled 'changed' for
    matched rows, 'added' for rows only in `returned` and 'removed' for rows only in `exported`.
    Null is distinct from 0, and measures on the missing side are null.
    """
    join_keys = ["file_name", "from_date", "to_date", "ledger_account"]
    measures = [
        name for measure in FORM_101_MEASURES for name in (measure, f"r_{measure}")
    ]
    old_rows = exported.select(*join_keys, F.array(*measures).alias("exported"))
    new_rows = returned.select(
        *join_keys, "line_no", F.array(*measures).alias("corrected")
    )
    # Avoid a full outer join: Spark cannot split its skewed partitions when a line is heavily
    # duplicated.
    joined = new_rows.join(old_rows, join_keys, "left").unionByName(
        old_rows.join(new_rows.select(*join_keys).distinct(), join_keys, "left_anti"),
        allowMissingColumns=True,
    )
    change_type = F.when(F.isnull("exported"), "added").when(
        F.isnull("corrected"), "removed"
    )
    old_value = F.get("exported", "place")
    new_value = F.get("corrected", "place")
    return (
        joined.where(~F.equal_null("exported", "corrected"))
        .select("*", F.posexplode(F.lit(measures)).alias("place", "measure"))
        .where(~F.equal_null(old_value, new_value))
        .select(
            "file_name",
            "line_no",
            *join_keys[1:],
            "measure",
            change_type.otherwise("changed").alias("change"),
            old_value.alias("exported_value"),
            new_value.alias("corrected_value"),
            as_money(zero_if_null(new_value) - zero_if_null(old_value)).alias(
                "difference"
            ),
        )
    )
