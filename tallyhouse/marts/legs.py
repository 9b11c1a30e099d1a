"""Split postings into debit and credit legs and convert their amounts to roubles."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.accounts import CREDIT, DEBIT, ledger_account
from tallyhouse.functions.dates import utc_date
from tallyhouse.functions.money import RATE, as_money, convert_to_roubles
from tallyhouse.functions.validity import VALID_FROM
from tallyhouse.marts.rates import effective_rates
from tallyhouse.operators.lookup import Lookup
from tallyhouse.operators.spans import resolve_overlaps, span_contains, version_spans
from tallyhouse.periods import DateRange, collect_distinct_dates
from tallyhouse.scratch import materialize
from tallyhouse.sources.ledger import Ledger

_SIDE_COLUMNS = (
    "debet_account_rk",
    "debet_amount",
    "credit_account_rk",
    "credit_amount",
)


def posting_legs(postings: DataFrame) -> DataFrame:
    """Return two rows per posting, with `side`, `account_rk`, `counter_account_rk` and `amount`.

    The postings are scanned once, and columns the caller does not use are pruned.
    """

    def by_side(debit_col: str, credit_col: str) -> Column:
        return F.when(F.col("side") == DEBIT, F.col(debit_col)).otherwise(
            F.col(credit_col)
        )

    leg_cols = {
        "account_rk": by_side("debet_account_rk", "credit_account_rk"),
        "counter_account_rk": by_side("credit_account_rk", "debet_account_rk"),
        "amount": by_side("debet_amount", "credit_amount"),
    }
    sides = F.explode(F.array(F.lit(DEBIT), F.lit(CREDIT)))
    return postings.withColumn("side", sides).withColumns(leg_cols).drop(*_SIDE_COLUMNS)


def require_arrival_times(postings: DataFrame) -> None:
    """Raise ValueError if the `received_at` column is missing, as in postings loaded from CSV."""
    if "received_at" not in postings.columns:
        raise ValueError(
            "this analysis needs the column received_at, which a CSV delivery does not have;"
            " run it on a snapshot or on postings from a Parquet feed"
        )


def lag_days() -> Column:
    """Return the number of days from a posting's business date to its UTC arrival date."""
    return F.datediff(utc_date("received_at"), "oper_date")


def posting_date_range(postings: DataFrame) -> DateRange:
    return DateRange.spanning(collect_distinct_dates(postings, "oper_date"))


def account_timeline(accounts: DataFrame, days: DateRange | None = None) -> Lookup:
    """Build a lookup of each account's ledger account and currency over non-overlapping spans.

    Overlaps resolve to the latest version, with ties broken by the smallest number and currency.
    """
    resolved_spans = resolve_overlaps(
        version_spans(accounts, days),
        "account_rk",
        latest=[VALID_FROM],
        smallest=["account_number", "currency_rk"],
    )
    return Lookup.of(
        resolved_spans.withColumn("ledger_account", ledger_account()).drop(
            "account_number"
        )
    )


@dataclass(frozen=True)
class Valuation:
    """Enriches legs with ledger account, currency and rouble amount, preserving the row count.

    Conflicts in the accounts and rates are resolved before joining, so the postings pass through
    two lookups and need no shuffle to deduplicate them afterwards.
    """

    timeline: Lookup
    rates: DataFrame
    days: DateRange | None = None

    @classmethod
    def of(cls, ledger: Ledger, days: DateRange | None = None) -> Valuation:
        """Build a valuation for the postings in `days` (default: all, including undated ones)."""
        date_range = days or posting_date_range(ledger.postings)
        timeline = account_timeline(ledger.accounts, date_range)
        return cls(timeline, effective_rates(ledger.rates, date_range), days)

    def leg_counts(self, postings: DataFrame) -> DataFrame:
        """Count `legs` per `on_date`, `ledger_account` and `currency_rk`."""
        postings = self._of_own_days(postings)
        legs = posting_legs(postings).select(
            "account_rk", "oper_date", F.lit(1).alias("legs")
        )
        leg_count = F.sum("legs").alias("legs")
        if not self.timeline.is_small:
            # The lookup requires a shuffle, so pre-aggregate to one row per account and day.
            legs = materialize(legs.groupBy("account_rk", "oper_date").agg(leg_count))
        on_date = F.col("oper_date").alias("on_date")
        return (
            self._place(legs)
            .groupBy(on_date, "ledger_account", "currency_rk")
            .agg(leg_count)
        )

    def valued_legs(self, postings: DataFrame) -> DataFrame:
        """Return `posting_legs` with `ledger_account`, `currency_rk`, `rate` and `amount_rub`.

        The first two are null if no account version is valid. A missing rate defaults to 1.
        """
        return self._value(self._place(posting_legs(self._of_own_days(postings))))

    def valued_postings(
        self, postings: DataFrame, sides: Sequence[str] = ("debet", "credit")
    ) -> DataFrame:
        """Add `<side>_ledger` and `<side>_amount_rub` to the postings for each of `sides`."""
        valued = postings = self._of_own_days(postings)
        for side in sides:
            leg_cols = {
                "account_rk": F.col(f"{side}_account_rk"),
                "amount": F.col(f"{side}_amount"),
            }
            classified = self._place(
                valued.withColumns(leg_cols), sized_by=postings.withColumns(leg_cols)
            )
            valued = self._value(classified).select(
                *valued.columns,
                F.col("ledger_account").alias(f"{side}_ledger"),
                F.col("amount_rub").alias(f"{side}_amount_rub"),
            )
        return valued

    def postings_in_roubles(self, postings: DataFrame) -> DataFrame:
        """Return `valued_postings` without the ledger account columns.

        Only accounts whose currency has exchange rates are looked up. Postings with no such account
        on either side convert at a rate of 1 and need no shuffle.
        """
        sides = ("debet", "credit")
        quoted_currencies = self.rates.select("currency_rk").distinct()
        fx_accounts = Lookup.of(
            self.timeline.rows.join(quoted_currencies, "currency_rk", "left_semi")
        )

        def add_rouble_amounts(df: DataFrame) -> DataFrame:
            valued = replace(self, timeline=fx_accounts).valued_postings(df, sides)
            return valued.drop(*(f"{side}_ledger" for side in sides))

        def split_fx_candidates(
            df: DataFrame, join_key: str
        ) -> tuple[DataFrame, DataFrame]:
            return fx_accounts.select(F.col("account_rk").alias(join_key)).screen(
                df, [join_key]
            )

        if fx_accounts.is_small:
            return add_rouble_amounts(postings)
        debit_fx, remaining = split_fx_candidates(
            self._of_own_days(postings), "debet_account_rk"
        )
        credit_fx, remaining = split_fx_candidates(remaining, "credit_account_rk")
        par_amounts = {
            f"{side}_amount_rub": as_money(F.col(f"{side}_amount")) for side in sides
        }
        return add_rouble_amounts(debit_fx.union(credit_fx)).unionByName(
            remaining.withColumns(par_amounts)
        )

    def _of_own_days(self, postings: DataFrame) -> DataFrame:
        """Filter to `self.days`. Apply before any lookup for predicate pushdown in every plan."""
        return postings.where(self.days.holds("oper_date")) if self.days else postings

    def _place(self, legs: DataFrame, sized_by: DataFrame | None = None) -> DataFrame:
        in_span = span_contains("oper_date")
        classified = self.timeline.attach(
            legs, ["account_rk"], where=in_span, sized_by=sized_by
        )
        return classified.select(*legs.columns, "ledger_account", "currency_rk")

    def _value(self, legs: DataFrame) -> DataFrame:
        rates = self.rates.withColumnRenamed("on_date", "oper_date")
        return legs.join(rates, ["currency_rk", "oper_date"], "left").select(
            *legs.columns,
            F.coalesce("rate", F.lit(1).cast(RATE)).alias("rate"),
            convert_to_roubles(F.col("amount"), F.col("rate")).alias("amount_rub"),
        )
