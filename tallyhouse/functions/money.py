"""Exact money arithmetic.

Amounts are decimals, so a sum never depends on how its rows were partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(23, 8)
RATE = DecimalType(14, 8)


def as_money(amount: Column) -> Column:
    """Cast to `MONEY`, rounding half away from zero to eight decimals. Overflow is an error."""
    return amount.cast(MONEY.simpleString())


def zero_if_null(amount: Column | str) -> Column:
    return F.coalesce(amount, F.lit(0))


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts as `MONEY`, returning null if there are none."""
    return as_money(F.sum(amount))


def convert_currency(amount: Column, rate: Column) -> Column:
    """Multiply an amount by an exchange rate, rounding the product once.

    Both operands are downcast first. With a higher-precision operand, such as a raw sum, Spark
    would silently reduce the product's scale to six to fit the maximum decimal precision.
    """
    return as_money(as_money(amount) * rate.cast(RATE.simpleString()))


def convert_to_roubles(amount: Column, rate: Column) -> Column:
    """Apply `convert_currency`, treating the amount as already in roubles if the rate is null."""
    return F.coalesce(convert_currency(amount, rate), as_money(amount))


def multiply_by_count(amount: Column, count: Column) -> Column:
    """Multiply an amount by a row count, preserving all eight decimal places."""
    return as_money(amount) * count.cast("decimal(14,0)")
