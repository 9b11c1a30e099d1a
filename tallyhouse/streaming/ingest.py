"""Streaming ingestion into the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse import tables
from tallyhouse.marts.dimension import VERSION_KEY, get_latest_changes
from tallyhouse.plans.accounts import quarantine_keyless_changes
from tallyhouse.plans.loads import POSTING_LOAD, REJECTED_LINES
from tallyhouse.sources.extracts import ParsedExtract, stream_lines
from tallyhouse.streaming.journal import MergeOnReadTable
from tallyhouse.streaming.runs import for_each_batch
from tallyhouse.tables import AUDIT_LOG, BIGINT, STRING
from tallyhouse.warehouse import audit
from tallyhouse.warehouse.store import Warehouse

STREAMED_POSTINGS = tables.RAW_POSTINGS.with_columns(
    file_name=STRING, line_no=BIGINT, batch_id=BIGINT
).partitioned("oper_date", "batch_id")

STREAMED_REJECTS = (
    REJECTED_LINES.named("quarantine", "streamed_lines")
    .with_columns(batch_id=BIGINT)
    .partitioned("batch_id")
)

STREAMED_ACCOUNTS = MergeOnReadTable(
    tables.MERGED_ACCOUNTS, tuple(VERSION_KEY), "versions[0].change_id"
)


def load_posting_files(warehouse: Warehouse, landing: str) -> DataStreamWriter:
    """Ingest posting files from the landing directory, appending each line exactly once.

    Each batch overwrites only its own partitions, so retries are idempotent.
    Postings from an earlier full load are rewritten once, as batch -1.
    """
    load_config = POSTING_LOAD

    def process_batch(lines_df: DataFrame, batch_id: int) -> None:
        description = f"stream batch {batch_id}"
        if _is_batch_logged(warehouse, description):
            return
        with audit.log_stage(
            warehouse, load_config.table, load_config.stage, [description]
        ):
            extract = ParsedExtract.of(
                lines_df,
                load_config.table.schema,
                load_config.separator,
                load_config.encoding,
            )
            metadata_columns = {
                "table_name": F.lit(load_config.table.name),
                "batch_id": F.lit(batch_id),
            }
            valid_df = extract.numbered_records
            warehouse.replace_partitions(
                STREAMED_REJECTS, extract.rejected.withColumns(metadata_columns)
            )
            warehouse.replace_partitions(
                STREAMED_POSTINGS, valid_df.withColumns(metadata_columns)
            )

    warehouse.create(STREAMED_POSTINGS)
    existing_df = warehouse.read(STREAMED_POSTINGS)
    if "batch_id" not in existing_df.columns:
        evolved_table = STREAMED_POSTINGS.with_columns_of(existing_df)
        warehouse.replace(
            evolved_table,
            evolved_table.pad(existing_df.withColumn("batch_id", F.lit(-1))),
        )
    return for_each_batch(
        warehouse,
        "posting_files",
        stream_lines(warehouse.spark, landing),
        process_batch,
    )


def _is_batch_logged(warehouse: Warehouse, description: str) -> bool:
    batch_filter = (F.col("table_name") == STREAMED_POSTINGS.name) & (
        F.col("description") == description
    )
    return (
        warehouse.exists(AUDIT_LOG)
        and not warehouse.read(AUDIT_LOG).where(batch_filter).isEmpty()
    )


def compact_postings(warehouse: Warehouse) -> None:
    """Compact each day's batches into batch -1 without changing any posting.

    Run only while the stream is stopped. The latest batch stays separate, as it may be replayed.
    """
    latest_batch_id = max(
        (int(batch_id) for _, batch_id in warehouse.partitions(STREAMED_POSTINGS)),
        default=-1,
    )
    existing_df = warehouse.read(STREAMED_POSTINGS)
    compacted_batch_id = F.when(
        F.col("batch_id") == latest_batch_id, latest_batch_id
    ).otherwise(-1)
    compacted_df = existing_df.withColumn("batch_id", compacted_batch_id)
    warehouse.replace(STREAMED_POSTINGS.with_columns_of(existing_df), compacted_df)


def merge_account_changes(warehouse: Warehouse, changes: DataFrame) -> DataStreamWriter:
    """Upsert a change stream into the account dimension. Older changes never overwrite newer ones.

    Each batch writes only its latest change per key, without reading or rewriting other versions.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        STREAMED_ACCOUNTS.take_over(warehouse, changed_before=F.isnotnull("change_id"))
        quarantine_keyless_changes(warehouse, batch_df)
        STREAMED_ACCOUNTS.record(warehouse, batch_id, get_latest_changes(batch_df))

    return for_each_batch(warehouse, "account_changes", changes, process_batch)
