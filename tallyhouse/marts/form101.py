"""Form 101, the monthly trial balance by ledger account. All its figures are in roubles."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.accounts import (
    currency_class,
    ledger_account,
    sum_by_currency_class,
)
from tallyhouse.functions.dates import date_lit, is_in_dates
from tallyhouse.functions.money import MONEY, multiply_by_count
from tallyhouse.functions.validity import VALID_FROM, overlaps
from tallyhouse.operators.lookup import Lookup
from tallyhouse.operators.sizing import aggregate_by_key
from tallyhouse.operators.spans import resolve_overlaps, span_contains, version_spans
from tallyhouse.periods import DateRange
from tallyhouse.tables import FORM_101, FORM_101_FIGURES

PERIOD = ("from_date", "to_date")


def report_periods(report_dates: Iterable[date]) -> list[DateRange]:
    periods = sorted({DateRange.reported_on(day) for day in report_dates})
    if not periods:
        raise ValueError("a report needs at least one report date")
    return periods


def snapshot_days(periods: Iterable[DateRange]) -> set[date]:
    """Return the opening and closing balance dates for the given periods."""
    return {day for period in periods for day in (period.day_before, period.last)}


def filter_report_inputs(
    balances: DataFrame, turnover: DataFrame, periods: Sequence[DateRange]
) -> tuple[DataFrame, DataFrame]:
    """Filter the balance and turnover marts to the dates that reports for these periods may read."""
    days = snapshot_days(periods)
    in_date_range = DateRange.spanning(days).holds("on_date")
    return balances.where(is_in_dates("on_date", days)), turnover.where(in_date_range)


def explode_by_period(
    rows: DataFrame,
    periods: Sequence[DateRange],
    in_period: Callable[[DateRange], Column],
) -> DataFrame:
    """Emit each row once per matching period, adding that period's `from_date` and `to_date`."""

    def period_bounds(period: DateRange) -> Column:
        from_date = date_lit(period.first)
        to_date = date_lit(period.last)
        return F.struct(from_date.alias("from_date"), to_date.alias("to_date"))

    in_any_period = F.lit(False)
    for period in periods:
        in_any_period |= in_period(period)
    candidates = F.array(
        *(F.when(in_period(period), period_bounds(period)) for period in periods)
    )
    return (
        rows.where(in_any_period)
        .select("*", F.inline(candidates))
        .dropna(subset=["from_date"])
    )


def versions_per_period(accounts: DataFrame, periods: Sequence[DateRange]) -> DataFrame:
    """Return the account versions that overlap each period."""
    return explode_by_period(
        accounts, periods, lambda period: overlaps(period.first, period.last)
    )


def form_101(
    balances: DataFrame,
    turnover: DataFrame,
    accounts: DataFrame,
    chart: DataFrame,
    periods: Sequence[DateRange],
    *,
    point_in_time: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Build the Form 101 report for each period in a single pass over each mart.

    The default, as-filed mode counts an account once per version that overlaps the period and
    includes only ledger accounts with an opening balance row. With `point_in_time`, each mart row
    counts once, under the version valid on its date, and no opening balance row is required.

    For large stored marts, `tasks` sets the parallelism of the per-account aggregation in as-filed
    mode; see `aggregate_by_key`.
    """
    if point_in_time:
        balances = balances.where(
            is_in_dates("on_date", snapshot_days(periods))
        ).distinct()
    rows = balance_figures(balances, periods).unionByName(
        turnover_figures(turnover, periods)
    )
    if point_in_time:
        report_lines = ledger_totals(
            join_point_in_time_version(rows, accounts, periods)
        )
    else:
        classified_rows = join_overlapping_versions(rows, accounts, periods, tasks)
        report_lines = ledger_totals(classified_rows).where("has_opening")
    return FORM_101.pad(report_lines.join(consistent_chart(chart), "ledger_account"))


def _select_figures(
    rows: DataFrame, has_opening: Column, **amounts: Column
) -> DataFrame:
    null_amount = F.lit(None).cast(MONEY)
    return rows.select(
        *PERIOD,
        "account_rk",
        "on_date",
        has_opening.alias("has_opening"),
        *(
            amounts.get(figure, null_amount).alias(figure)
            for figure in FORM_101_FIGURES
        ),
    )


def balance_figures(balances: DataFrame, periods: Sequence[DateRange]) -> DataFrame:
    """Map each period's opening and closing balances to the Form 101 figure columns."""
    rows = explode_by_period(
        balances, periods, lambda p: is_in_dates("on_date", snapshot_days([p]))
    )
    is_opening = F.col("on_date") < F.col("from_date")
    balance = F.col("balance_out_rub")
    return _select_figures(
        rows,
        is_opening,
        balance_in=F.when(is_opening, balance),
        balance_out=F.when(~is_opening, balance),
    )


def turnover_figures(turnover: DataFrame, periods: Sequence[DateRange]) -> DataFrame:
    """Map each period's debit and credit turnover to the Form 101 figure columns."""
    rows = explode_by_period(turnover, periods, lambda period: period.holds("on_date"))
    return _select_figures(
        rows,
        F.lit(False),
        turn_deb=F.col("debet_amount_rub"),
        turn_cre=F.col("credit_amount_rub"),
    )


def _account_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*PERIOD, "account_rk").agg(
        F.max("has_opening").alias("has_opening"),
        *(F.sum(figure).alias(figure) for figure in FORM_101_FIGURES),
    )


def _version_counts(versions: DataFrame) -> DataFrame:
    grouped = versions.groupBy(
        *PERIOD, "account_rk", "ledger_account", "currency_class"
    )
    return grouped.agg(F.sum("versions").alias("versions"))


def join_overlapping_versions(
    rows: DataFrame,
    accounts: DataFrame,
    periods: Sequence[DateRange],
    tasks: int | None = None,
) -> DataFrame:
    """Join figures to account versions, counting them once per version that overlaps the period.

    Both sides are pre-aggregated and the sums are multiplied by the version count, which avoids
    join fan-out between mart rows and versions.
    """
    # Spark preserves the requested task count only if both sides are partitioned by all join keys.
    join_keys = [*PERIOD, "account_rk"]
    versions = versions_per_period(accounts, periods).select(
        *join_keys, *_classification_columns(), F.lit(1).alias("versions")
    )
    account_totals = aggregate_by_key(
        rows.drop("on_date"), join_keys, _account_totals, tasks
    )
    version_counts = aggregate_by_key(versions, join_keys, _version_counts, tasks)
    return account_totals.join(version_counts, join_keys).withColumns(
        {
            figure: multiply_by_count(F.col(figure), F.col("versions"))
            for figure in FORM_101_FIGURES
        }
    )


def join_point_in_time_version(
    rows: DataFrame, accounts: DataFrame, periods: Sequence[DateRange]
) -> DataFrame:
    """Join each row to the single account version in effect on its date, after resolving overlaps."""
    spans = resolve_overlaps(
        version_spans(accounts, DateRange.spanning(snapshot_days(periods))),
        "account_rk",
        latest=[VALID_FROM],
        smallest=["account_number", "currency_code"],
    )
    version_lookup = Lookup.of(
        spans.select("account_rk", "from_date", "to_date", *_classification_columns())
    )
    with_period_struct = rows.withColumn("period", F.struct(*PERIOD)).drop(*PERIOD)
    joined = version_lookup.attach(
        with_period_struct, ["account_rk"], "inner", where=span_contains("on_date")
    )
    return joined.drop("from_date", "to_date").select("period.*", "*").drop("period")


def _classification_columns() -> list[Column]:
    return [
        ledger_account().alias("ledger_account"),
        currency_class().alias("currency_class"),
    ]


def ledger_totals(classified_rows: DataFrame) -> DataFrame:
    """Aggregate the twelve measures and the `has_opening` flag by period and ledger account."""
    currency_splits = (
        sum_by_currency_class(F.col(figure), figure) for figure in FORM_101_FIGURES
    )
    return classified_rows.groupBy(*PERIOD, "ledger_account").agg(
        F.max("has_opening").alias("has_opening"),
        *(measure for split in currency_splits for measure in split),
    )


def _aggregate_chart_entries(chart: DataFrame) -> DataFrame:
    entry = F.struct("chapter", "characteristic")
    return (
        chart.where(F.col("ledger_account").isNotNull())
        .groupBy("ledger_account")
        .agg(
            F.min(entry).alias("entry"), (F.min(entry) == F.max(entry)).alias("agreed")
        )
    )


def consistent_chart(chart: DataFrame) -> DataFrame:
    """Return one row per ledger account whose chart rows share the same chapter and characteristic."""
    return (
        _aggregate_chart_entries(chart)
        .where("agreed")
        .select("ledger_account", "entry.*")
    )


def conflicting_chart_rows(chart: DataFrame) -> DataFrame:
    """Return the chart rows for ledger accounts that `consistent_chart` excludes as conflicting."""
    return chart.join(
        _aggregate_chart_entries(chart).where(~F.col("agreed")),
        "ledger_account",
        "left_semi",
    )


def malformed_accounts(accounts: DataFrame, periods: Sequence[DateRange]) -> DataFrame:
    """Return, per period, the versions excluded because their account number yields no ledger account."""
    return versions_per_period(accounts.where(ledger_account().isNull()), periods)
