"""Table maintenance operations, each run on a ledger snapshot in its own sandbox warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.defaults import MONTH, MONTHLY_REPORT_DATES, REPORT_DATE, SEED_DATE
from tallyhouse.functions.money import MONEY, convert_currency
from tallyhouse.marts import preview
from tallyhouse.marts.rates import effective_rates
from tallyhouse.periods import DateRange
from tallyhouse.plans import fills
from tallyhouse.plans.trial import create_sandbox
from tallyhouse.tables import BALANCES, FORM_101, POSTINGS, TURNOVER


def stored_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the date-partitioned postings table in SQL by its qualified name."""
    warehouse, _ = create_sandbox(spark, data_dir, POSTINGS)
    return spark.sql(
        f"SELECT {', '.join(POSTINGS.columns)} FROM {warehouse.sql_name(POSTINGS)}"
    )


def appended_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the postings known at period close, append later arrivals and return the table."""
    warehouse, ledger = create_sandbox(spark, data_dir)
    warehouse.replace(POSTINGS, ledger.as_known_before(REPORT_DATE).postings)
    warehouse.append(POSTINGS, ledger.postings_since(REPORT_DATE))
    return warehouse.read(POSTINGS)


def copied_opening_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balance mart after creating it as a copy of the opening balances."""
    warehouse, ledger = create_sandbox(spark, data_dir)
    fills.copy_opening_balances(warehouse, ledger)
    return warehouse.read(BALANCES)


def widened_opening_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the copied opening balances after adding the rouble column to the schema.

    No data files are rewritten, so the new column reads as null.
    """
    warehouse, ledger = create_sandbox(spark, data_dir)
    fills.copy_opening_balances(warehouse, ledger)
    warehouse.add_column(BALANCES, "balance_out_rub", MONEY)
    return warehouse.read(BALANCES)


def opening_balances_at_par(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seed balances after setting `balance_out_rub` to `balance_out` in every row."""
    warehouse, ledger = create_sandbox(spark, data_dir)
    fills.write_seed_balances(warehouse, ledger, SEED_DATE)
    warehouse.update(BALANCES, {"balance_out_rub": F.col("balance_out")})
    return warehouse.read(BALANCES)


def revalued_opening_balances(
    spark: SparkSession, data_dir: str, day: date = MONTH.last
) -> DataFrame:
    """Return the seed balances revalued at the exchange rates effective on `day`.

    Balances in currencies without a rate keep their existing rouble value.
    """
    warehouse, ledger = create_sandbox(spark, data_dir)
    fills.write_seed_balances(warehouse, ledger, SEED_DATE)
    rates = effective_rates(ledger.rates, DateRange.single(day)).drop("on_date")
    assignments = {
        "balance_out_rub": convert_currency(F.col("balance_out"), F.col("rate"))
    }
    warehouse.update_from(BALANCES, rates, ["currency_rk"], assignments)
    return warehouse.read(BALANCES)


def turnover_without_day(
    spark: SparkSession, data_dir: str, day: date = MONTH.last
) -> DataFrame:
    """Return the turnover mart after deleting the rows for `day`."""
    warehouse, ledger = create_sandbox(spark, data_dir)
    fills.fill_turnover(warehouse, ledger)
    warehouse.delete_where(TURNOVER, DateRange.single(day).holds("on_date"))
    return warehouse.read(TURNOVER)


def turnover_with_day_refilled(
    spark: SparkSession, data_dir: str, day: date = MONTH.last
) -> DataFrame:
    """Return the turnover mart as of period close, with `day` reloaded from all postings."""
    warehouse, ledger = create_sandbox(spark, data_dir)
    fills.fill_turnover(warehouse, ledger.as_known_before(REPORT_DATE))
    fills.fill_turnover(warehouse, ledger, [day])
    return warehouse.read(TURNOVER)


def report_after_truncation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report table after truncating a quarter's data and reloading its first period."""
    warehouse, ledger = create_sandbox(spark, data_dir)
    warehouse.replace(FORM_101, preview.report(ledger, MONTHLY_REPORT_DATES))
    warehouse.truncate(FORM_101)
    warehouse.append(FORM_101, preview.report(ledger, [REPORT_DATE]))
    return warehouse.read(FORM_101)
