"""A bank-ledger warehouse on PySpark: loads, daily marts, Form 101 and data quality checks."""

from tallyhouse.periods import DateRange
from tallyhouse.sources.ledger import Ledger
from tallyhouse.warehouse.store import Warehouse

__all__ = ["DateRange", "Ledger", "Warehouse"]
