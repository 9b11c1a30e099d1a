"""Column expressions for interpreting account numbers, types and currency codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.money import zero_if_null, total

# Account types. Both are Cyrillic letters; a Latin "A" is not an asset.
ASSET = "А"
LIABILITY = "П"

# Rouble currency codes.
ROUBLE_CODES = (643, 810)

# Labels for the two sides of a posting.
CREDIT = "cr"
DEBIT = "db"


def ledger_account(account_number: Column | str = "account_number") -> Column:
    """Parse the first five characters as an integer; null unless they are five ASCII digits."""
    has_valid_prefix = F.regexp_like(account_number, F.lit("^[0-9]{5}"))
    return F.when(has_valid_prefix, F.substring(account_number, 1, 5).try_cast("int"))


def debit_sign(char_type: str = "char_type") -> Column:
    """Return the sign of a debit's balance change: 1 for assets, -1 for liabilities, else null."""
    return F.when(F.col(char_type) == ASSET, 1).when(F.col(char_type) == LIABILITY, -1)


def signed_movement(sign: Column, debit: Column | str, credit: Column | str) -> Column:
    """Return the balance change for the given `debit_sign`.

    Null amounts count as 0. The result is null if the sign is null.
    """
    net_debit = zero_if_null(debit) - zero_if_null(credit)
    return F.when(sign == 1, net_debit).when(sign == -1, -net_debit)


def currency_class(currency_code: str = "currency_code") -> Column:
    """Return 'rub' for roubles, 'val' for foreign currency, or null if the code is null."""
    is_rouble = F.col(currency_code).isin(*ROUBLE_CODES)
    return F.when(is_rouble, "rub").when(~is_rouble, "val")


def sum_by_currency_class(amount: Column, prefix: str) -> list[Column]:
    """Sum `amount` by `currency_class`. The total also includes rows with a null class."""
    account_class = F.col("currency_class")
    return [
        total(F.when(account_class == "rub", amount)).alias(f"{prefix}_rub"),
        total(F.when(account_class == "val", amount)).alias(f"{prefix}_val"),
        total(amount).alias(f"{prefix}_total"),
    ]


def when_side(side: str, value: Column | str) -> Column:
    """Return `value` for legs on the given side, otherwise null."""
    return F.when(
        F.col("side") == side, F.col(value) if isinstance(value, str) else value
    )
