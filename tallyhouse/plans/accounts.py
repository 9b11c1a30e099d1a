"""Jobs that maintain the account dimension table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.marts import dimension
from tallyhouse.scratch import scratch_scope
from tallyhouse.tables import ACCOUNT_CHANGES, ACCOUNTS, MERGED_ACCOUNTS
from tallyhouse.warehouse import audit
from tallyhouse.warehouse.store import Warehouse

KEYLESS_CHANGES = ACCOUNT_CHANGES.named("quarantine", "account_changes")
REPAIRED_ACCOUNTS = ACCOUNTS.named("ds", "md_account_repaired_d")
UNUSABLE_VERSIONS = ACCOUNTS.named("quarantine", "account_versions")


def quarantine_keyless_changes(warehouse: Warehouse, changes: DataFrame) -> None:
    """Append changes without a version key to `KEYLESS_CHANGES`, skipping any already quarantined."""
    warehouse.create(KEYLESS_CHANGES)
    keyless = changes.where(~dimension.has_version_key())
    new_keyless = keyless.join(
        warehouse.read(KEYLESS_CHANGES), "change_id", "left_anti"
    )
    warehouse.append(KEYLESS_CHANGES, new_keyless)


def merge_accounts(warehouse: Warehouse, changes: DataFrame) -> None:
    """Upsert a change feed into the account dimension. The merge is idempotent."""
    descriptions = ["merge account changes"]
    with audit.log_stage(warehouse, ACCOUNTS, audit.LOAD, descriptions), scratch_scope(
        warehouse.spark
    ):
        quarantine_keyless_changes(warehouse, changes)
        merged = dimension.merge_changes(warehouse.read(ACCOUNTS), changes)
        warehouse.replace(MERGED_ACCOUNTS, merged)


def repair_accounts(warehouse: Warehouse, accounts: DataFrame) -> None:
    """Write the history with overlaps resolved to `REPAIRED_ACCOUNTS`, leaving the source unchanged."""
    with audit.log_stage(
        warehouse, REPAIRED_ACCOUNTS, audit.LOAD, ["repair account history"]
    ):
        warehouse.replace(
            UNUSABLE_VERSIONS, accounts.where(~dimension.is_usable_version())
        )
        warehouse.replace(REPAIRED_ACCOUNTS, dimension.repair_history(accounts))
