"""End-of-day balances.

A day's balance is the previous day's balance plus the day's signed turnover. Balances carry forward
only from the previous day, so an account starts from 0 when it opens, after a gap between its
versions and after a day with an unknown account type, on which its balance is null. Rouble balances
add each day's turnover at that day's rate and are never revalued.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.accounts import debit_sign, ledger_account, signed_movement
from tallyhouse.functions.dates import date_lit
from tallyhouse.functions.money import as_money, convert_currency, zero_if_null
from tallyhouse.functions.validity import VALID_FROM, VALID_TO, is_valid_on
from tallyhouse.marts.rates import seed_rates
from tallyhouse.operators.lookup import Lookup
from tallyhouse.operators.ordering import (
    PRECEDING_FRAME,
    CUMULATIVE_FRAME,
    UNBOUNDED_FRAME,
    repeat_rows,
)
from tallyhouse.operators.sizing import repartition_by_key, tasks_for_inputs
from tallyhouse.operators.spans import explode_days, version_spans
from tallyhouse.periods import ONE_DAY, DateRange
from tallyhouse.tables import ACCOUNT_ATTRIBUTES, BALANCES

# Account event types, in the order they are applied within a day.
_HELD_BACK, _OPENING, _VERSION, _TURNOVER = range(4)

# Column suffixes for amounts in the account currency and in roubles.
_UNIT_SUFFIXES = ("", "_rub")


def filter_by_date(mart: DataFrame, day: date) -> DataFrame:
    return mart.where(F.col("on_date") == date_lit(day))


def seed_balances(opening: DataFrame, rates: DataFrame, seed_date: date) -> DataFrame:
    """Value each opening balance in roubles at the `seed_date` rate, regardless of its own date.

    A currency with no rate row converts at 1, but a null rate gives a null rouble balance.
    """
    quoted_rates = seed_rates(rates, seed_date).withColumn("_quoted", F.lit(True))
    balance = F.col("balance_out")
    balance_rub = F.when(
        F.col("_quoted"), convert_currency(balance, F.col("rate"))
    ).otherwise(balance)
    return BALANCES.conform(
        opening.join(quoted_rates, "currency_rk", "left").withColumn(
            "balance_out_rub", balance_rub
        )
    )


def next_day_balances(
    accounts: DataFrame, balances: DataFrame, turnover: DataFrame, day: date
) -> DataFrame:
    """Compute one day's balances without validating or deduplicating the input.

    Duplicate versions, balances and turnover rows each produce an output row, and the fan-out
    compounds from day to day. `balance_spans` rejects such accounts instead.
    """
    # Count equivalent versions instead of joining each one, to keep few rows per account.
    version_groups = Lookup.of(
        accounts.where(is_valid_on(day))
        .groupBy("account_rk", "currency_rk", debit_sign().alias("sign"))
        .agg(F.count("*").alias("versions"))
        .join(filter_by_date(turnover, day), "account_rk", "left")
    )
    previous_balances = filter_by_date(balances, day - ONE_DAY).drop(
        "currency_rk", "on_date"
    )
    carried_forward = version_groups.attach(previous_balances, ["account_rk"], "inner")
    new_accounts = version_groups.rows.join(
        previous_balances.select("account_rk").distinct(), "account_rk", "left_anti"
    )
    balance_cols = {
        f"balance_out{suffix}": zero_if_null(f"balance_out{suffix}")
        + signed_movement(
            F.col("sign"), f"debet_amount{suffix}", f"credit_amount{suffix}"
        )
        for suffix in _UNIT_SUFFIXES
    }
    current_balances = (
        carried_forward.unionByName(new_accounts, allowMissingColumns=True)
        .withColumns({**balance_cols, "on_date": date_lit(day)})
        .select(*BALANCES.columns, "versions")
    )
    return BALANCES.conform(repeat_rows(current_balances, "versions"))


def balance_spans(
    accounts: DataFrame,
    balances: DataFrame,
    turnover: DataFrame,
    days: DateRange,
    buckets: int | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Return the spans from `build_validated_spans`, excluding rejected accounts."""
    return accepted_spans(
        build_validated_spans(accounts, balances, turnover, days, buckets, tasks=tasks)
    )


def estimate_span_tasks(
    accounts: DataFrame, balances: DataFrame, turnover: DataFrame, days: DateRange
) -> int | None:
    """Estimate the `tasks` needed to compute the spans for `days` from stored turnover."""
    opening_balances = filter_by_date(balances, days.day_before)
    return tasks_for_inputs(
        accounts, opening_balances, turnover.where(days.holds("on_date"))
    )


def accepted_spans(validated_spans: DataFrame) -> DataFrame:
    return validated_spans.where(F.isnull("reason")).drop("reason")


def drop_report_columns(spans: DataFrame) -> DataFrame:
    """Drop the report-only columns before the spans are staged for the mart."""
    return spans.drop("sign", "ledger_account", "debet_amount_rub", "credit_amount_rub")


def get_rejections(validated_spans: DataFrame) -> DataFrame:
    """Return one row per rejected account and `reason` from `build_validated_spans` output."""
    return (
        validated_spans.where(F.isnotnull("reason"))
        .select("account_rk", "reason")
        .distinct()
    )


def build_validated_spans(
    accounts: DataFrame,
    balances: DataFrame,
    turnover: DataFrame,
    days: DateRange,
    buckets: int | None = None,
    held_back: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Compute balance spans over `days`, starting from the previous day's `balances`.

    A span starts at each version and each day with turnover. It has the account's `sign`,
    `ledger_account` and `currency_rk`, both balances, and the rouble turnover of its first day.
    An account with an ambiguous balance, or in `held_back`, has only rows with a `reason`.

    Only days with events are shuffled, and there is no day-by-day iteration. If both marts are
    stored in the given number of `buckets`, only the versions are shuffled. Otherwise the inputs
    are repartitioned by account into `tasks` partitions, and turnover that is already partitioned
    that way is not reshuffled.
    """
    version = F.col("version")
    previous = F.col("previous_version")
    is_adjacent = F.datediff("on_date", previous["to_date"]) == 1
    both_types_known = previous["sign"].isNotNull() & version["sign"].isNotNull()
    continues_run = (F.col("event") == _TURNOVER) | (is_adjacent & both_types_known)
    history_window = _account_history_window()
    window_cols = {
        "run": F.sum(F.when(continues_run, 0).otherwise(1)).over(
            history_window.rowsBetween(*CUMULATIVE_FRAME)
        ),
        "faults": F.count("reason").over(history_window.rowsBetween(*UNBOUNDED_FRAME)),
    }
    run_window = (
        Window.partitionBy("account_rk", "run")
        .orderBy("on_date", "event")
        .rowsBetween(*CUMULATIVE_FRAME)
    )

    def running_balance(suffix: str) -> Column:
        movement = signed_movement(
            version["sign"], f"debet_amount{suffix}", f"credit_amount{suffix}"
        )
        running_total = F.sum(F.when(~is_rejected, movement)).over(run_window)
        return as_money(running_total).alias(f"balance_out{suffix}")

    is_rejected = F.isnotnull("reason")
    return (
        _build_balance_events(
            accounts, balances, turnover, days, buckets, held_back, tasks
        )
        .withColumns(window_cols)
        .where(
            is_rejected
            | ((F.col("faults") == 0) & (F.col("on_date") <= version["to_date"]))
        )
        .select(
            "account_rk",
            F.col("on_date").alias("from_date"),
            F.least(version["to_date"], F.date_sub("next_date", 1)).alias("to_date"),
            "version.sign",
            "version.ledger_account",
            "version.currency_rk",
            *map(running_balance, _UNIT_SUFFIXES),
            "debet_amount_rub",
            "credit_amount_rub",
            "reason",
        )
        .where(
            is_rejected
            | F.col("from_date").between(date_lit(days.first), F.col("to_date"))
        )
    )


def daily_balances(spans: DataFrame) -> DataFrame:
    """Explode `balance_spans` output into balance mart rows, one per account and day."""
    return BALANCES.conform(explode_days(spans))


def rejected_accounts(
    accounts: DataFrame,
    balances: DataFrame,
    turnover: DataFrame,
    days: DateRange,
    held_back: DataFrame | None = None,
) -> DataFrame:
    """Return each account and `reason` that `build_validated_spans` rejects, skipping balances."""
    return get_rejections(
        _build_balance_events(accounts, balances, turnover, days, None, held_back)
    )


def _account_history_window() -> WindowSpec:
    return Window.partitionBy("account_rk").orderBy("on_date", "event")


def _build_balance_events(
    accounts: DataFrame,
    balances: DataFrame,
    turnover: DataFrame,
    days: DateRange,
    buckets: int | None,
    held_back: DataFrame | None,
    tasks: int | None = None,
) -> DataFrame:
    """Union opening, version and turnover events; add the effective version and rejection reason.

    All three are aggregated by account and day, so even high-volume accounts have few events.
    """
    turnover_events = turnover.where(days.holds("on_date")).withColumn(
        "event", F.lit(_TURNOVER)
    )
    start_events = _version_start_events(accounts, days)
    if held_back is not None:
        event_cols = {"on_date": date_lit(days.day_before), "event": F.lit(_HELD_BACK)}
        held_back_events = (
            held_back.select("account_rk").distinct().withColumns(event_cols)
        )
        start_events = start_events.unionByName(
            held_back_events, allowMissingColumns=True
        )
    if buckets:
        start_events = start_events.repartition(buckets, "account_rk")
    event_dfs = [start_events, _opening_events(balances, days), turnover_events]
    if not buckets:
        event_dfs = [repartition_by_key(df, "account_rk", tasks) for df in event_dfs]
    events = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), event_dfs)

    history_window = _account_history_window()
    latest_version = F.last("version", ignorenulls=True)
    window_cols = {
        "version": latest_version.over(history_window.rowsBetween(*CUMULATIVE_FRAME)),
        "previous_version": latest_version.over(
            history_window.rowsBetween(*PRECEDING_FRAME)
        ),
        "next_date": F.lead("on_date").over(history_window),
    }
    event, day = F.col("event"), F.col("on_date")
    overlaps = F.col("ambiguous") | (day <= F.col("previous_version.to_date"))
    reason = (
        F.when(event == _HELD_BACK, "rejected_earlier")
        .when((event == _OPENING) & F.col("ambiguous"), "conflicting_seeds")
        .when((event == _VERSION) & overlaps, "overlapping_versions")
        .when((event == _TURNOVER) & (F.col("next_date") == day), "ambiguous_turnover")
    )
    keyed_events = events.where(F.col("account_rk").isNotNull())
    return keyed_events.withColumns(window_cols).withColumn("reason", reason)


def _version_struct(
    to_date: Column, sign: Column, ledger: Column, currency: Column
) -> Column:
    return F.struct(
        to_date.alias("to_date"),
        sign.alias("sign"),
        ledger.cast("int").alias("ledger_account"),
        currency.alias("currency_rk"),
    ).alias("version")


def _dedup_aggregates(*columns: str) -> list[Column]:
    """Return aggregates that pick one `row` per group and flag groups with conflicting rows."""
    row = F.struct(*columns)
    return [F.min(row).alias("row"), (F.min(row) != F.max(row)).alias("ambiguous")]


def _opening_events(balances: DataFrame, days: DateRange) -> DataFrame:
    """Model each opening balance as a debit to an asset version ending the day before the range."""
    opening_date = date_lit(days.day_before)
    return (
        filter_by_date(balances, days.day_before)
        .groupBy("account_rk")
        .agg(*_dedup_aggregates("currency_rk", "balance_out", "balance_out_rub"))
        .select(
            "account_rk",
            opening_date.alias("on_date"),
            F.lit(_OPENING).alias("event"),
            "ambiguous",
            _version_struct(
                opening_date, F.lit(1), F.lit(None), F.col("row.currency_rk")
            ),
            *(
                F.col(f"row.balance_out{suffix}").alias(f"debet_amount{suffix}")
                for suffix in _UNIT_SUFFIXES
            ),
        )
    )


def _version_start_events(accounts: DataFrame, days: DateRange) -> DataFrame:
    return (
        version_spans(accounts, days)
        .groupBy("account_rk", F.col("from_date").alias("on_date"))
        .agg(*_dedup_aggregates("to_date", VALID_FROM, VALID_TO, *ACCOUNT_ATTRIBUTES))
        .select(
            "account_rk",
            "on_date",
            F.lit(_VERSION).alias("event"),
            "ambiguous",
            _version_struct(
                F.col("row.to_date"),
                debit_sign("row.char_type"),
                ledger_account("row.account_number"),
                F.col("row.currency_rk"),
            ),
        )
    )
