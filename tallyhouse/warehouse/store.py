"""Table maintenance on the Parquet tables of Spark's catalog."""

from __future__ import annotations

import atexit
import json
import threading
import time
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tallyhouse import files
from tallyhouse.operators.compare import differences, join_null_safe
from tallyhouse.operators.lookup import Lookup
from tallyhouse.scratch import materialize, new_scratch_path
from tallyhouse.session import configure
from tallyhouse.tables import Table, quote_identifier

# A table's partition values in partition column order, as dates, numbers or strings.
Partition = tuple

# Set per table rather than per session, so callers can only overwrite partitions they write to.
_OVERWRITE_MODE = "partitionOverwriteMode"
# Marks the name of a staging table: a fully written new version that is not yet swapped in.
_STAGING_MARKER = "__next_"
# Below this average row count per file, a shuffle to compact the output is worth its cost.
_MIN_ROWS_PER_FILE = 10_000


def needs_repartition(table: Table, rows: DataFrame) -> bool:
    """Return whether materialized `rows` need repartitioning to avoid small files in `table`."""
    file_groups = rows.withColumn("_task", F.spark_partition_id()).groupBy(
        "_task", *table.partition_by
    )
    (rows_per_file,) = file_groups.count().agg(F.avg("count")).first()
    return (rows_per_file or 0) < _MIN_ROWS_PER_FILE


def _quote_sql_literal(value: object) -> str:
    if value is None:
        return "NULL"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_columns_as_strings(table: Table) -> list[Column]:
    return [F.col(name).cast("string").alias(name) for name in table.partition_by]


def _collect_partitions(table: Table, rows: DataFrame) -> list[Partition]:
    return list(
        map(
            tuple,
            rows.select(*_partition_columns_as_strings(table)).distinct().collect(),
        )
    )


def _build_partition_filter(table: Table, partitions: Sequence[Partition]) -> Column:
    """Build a filter for `partitions`, with per-column predicates for metastore pruning."""
    partition_literals = [
        F.lit(list(values)).cast("array<string>") for values in partitions
    ]
    condition = F.array(*_partition_columns_as_strings(table)).isin(partition_literals)
    for name, column_values in zip(table.partition_by, map(set, zip(*partitions))):
        data_type = table.schema[name].dataType.simpleString()
        in_values = F.col(name).isin(
            [F.lit(value).cast(data_type) for value in column_values - {None}]
        )
        condition &= (
            (in_values | F.isnull(name)) if None in column_values else in_values
        )
    return condition


def _find_changed_partitions(
    table: Table, old_df: DataFrame, new_df: DataFrame
) -> list[Partition]:
    """Return the partitions that differ, comparing row by row only where checksums match."""
    row_hash = F.xxhash64(*map(quote_identifier, old_df.columns))
    checksums_df = (
        old_df.unionByName(new_df)
        .groupBy(*_partition_columns_as_strings(table))
        .agg(F.bit_xor(row_hash))
    )
    checksums = {
        tuple(values): checksum for *values, checksum in checksums_df.collect()
    }
    changed_partitions = [values for values, checksum in checksums.items() if checksum]
    if unverified_partitions := [
        values for values, checksum in checksums.items() if not checksum
    ]:
        is_unverified = _build_partition_filter(table, unverified_partitions)
        changed_partitions += _collect_partitions(
            table, differences(old_df.where(is_unverified), new_df.where(is_unverified))
        )
    return changed_partitions


def _cluster_rows(rows: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
    """Range-partition and sort rows. The source partition ID breaks ties to split skewed keys."""
    return (
        rows.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*sort_columns, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*sort_columns)
    )


class Warehouse:
    """Managed tables under `root`, one catalog database per schema.

    `prefix` is prepended to database names so that several warehouses can share a catalog. A
    failed write leaves the table unchanged. Each table supports one writer at a time, and the
    instance caches the layout metadata of the tables it has written to.

    With `buckets`, new tables that declare a bucket column are stored in that many buckets.
    Operations keyed on that column then avoid a shuffle, at the cost of one file per bucket and
    partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "",
        buckets: int | None = None,
    ) -> None:
        self.spark = configure(spark)
        self.root = files.qualify_path(spark, root)
        self.prefix = prefix
        self._buckets = buckets
        self._own_schemas: set[str] = set()
        self._known_details: dict[str, dict] = {}
        self._successors: dict[str, Table] = {}
        self._catalog_turn = threading.RLock()

    @classmethod
    def temporary(cls, spark: SparkSession, buckets: int | None = None) -> Warehouse:
        """Create an empty warehouse in the shared scratch directory, which is deleted on exit."""
        prefix = f"trial_{uuid.uuid4().hex[:12]}_"
        warehouse = cls(spark, new_scratch_path(spark, "warehouse"), prefix, buckets)
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(warehouse._leave_metastore)
        return warehouse

    def sql_name(self, table: Table) -> str:
        return f"{self._database(table)}.{quote_identifier(table.name)}"

    def exists(self, table: Table) -> bool:
        return self._is_listed(self._newest_edition(table))

    def is_view(self, table: Table) -> bool:
        """Return whether the table is a view over changes written by a streaming job."""
        return self._is_listed_view(self._newest_edition(table))

    def buckets_of(self, table: Table) -> int | None:
        """Return the table's bucket count, or the count it would get if created now."""
        if not table.bucket_by:
            return None
        if not self.exists(table) or self._details(table).get("type") == "VIEW":
            return self._buckets
        return self._details(table).get("num_buckets")

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        self._complete_switch(table)
        if self.exists(table):
            return
        columns = ", ".join(
            f"{quote_identifier(f.name)} {f.dataType.simpleString()}"
            for f in table.schema
        )
        partition_columns = ", ".join(map(quote_identifier, table.partition_by))
        buckets = self.buckets_of(table)
        self.spark.sql(
            f"CREATE TABLE {self.sql_name(table)} ({columns})"
            f" USING parquet OPTIONS ({_OVERWRITE_MODE} 'dynamic')"
            + (f" PARTITIONED BY ({partition_columns})" if partition_columns else "")
            + (
                f" CLUSTERED BY ({table.bucket_by}) INTO {buckets} BUCKETS"
                if buckets
                else ""
            )
        )
        self._known_details[self.sql_name(table)] = {
            "partition_columns": table.partition_by,
            "num_buckets": buckets,
            "storage_properties": {_OVERWRITE_MODE: "dynamic"},
        }

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared columns in order, followed by any extra columns."""
        if not self.exists(table):
            raise LookupError(
                f"{table.schema_name}.{table.name} is not in the warehouse yet"
            )
        latest_name = self.sql_name(self._newest_edition(table))
        self.spark.catalog.refreshTable(latest_name)
        stored_df = self.spark.table(latest_name)
        positions = {name: index for index, name in enumerate(table.columns)}
        ordered_columns = sorted(
            stored_df.columns, key=lambda name: positions.get(name, len(positions))
        )
        return stored_df.selectExpr(*map(quote_identifier, ordered_columns))

    def replace(self, table: Table, rows: DataFrame, *, regroup: bool = True) -> None:
        """Replace the data and schema, dropping the old table only once the new one is complete.

        Each version is written to its own directory, so the swap only changes the catalog.
        See `replace_partitions` for `regroup`.
        """
        self._complete_switch(table)
        version = time.time_ns()
        staging_table = replace(table, name=f"{table.name}{_STAGING_MARKER}{version}")
        rows = self._in_even_files(table, table.conform(rows), regroup)
        location = f"{self.root}/{table.schema_name}/{table.name}.{version}"
        writer = rows.write.partitionBy(*table.partition_by).option("path", location)
        if buckets := self.buckets_of(table):
            writer = writer.bucketBy(buckets, table.bucket_by)
        # The staging table is registered in the catalog only after all its files are written.
        writer.option(_OVERWRITE_MODE, "dynamic").saveAsTable(
            self.sql_name(staging_table), "parquet"
        )
        self._successors[self.sql_name(table)] = staging_table
        self._switch(staging_table, table)

    def append(self, table: Table, rows: DataFrame, *, regroup: bool = True) -> None:
        """Append rows by column name, filling missing columns with null.

        New columns are added to the stored schema if declared in `table`, and raise an error
        otherwise. See `replace_partitions` for `regroup`.
        """
        self._make_writable(table)
        stored_columns = self.spark.table(self.sql_name(table)).columns
        new_columns = [name for name in rows.columns if name not in stored_columns]
        if undeclared_columns := [
            name for name in new_columns if name not in table.columns
        ]:
            raise ValueError(
                f"{self.sql_name(table)} has no place for the columns {undeclared_columns}"
            )
        for name in new_columns:
            self.add_column(table, name, table.schema[name].dataType)
        rows = self._in_stored_order(table, rows)
        self._in_even_files(table, rows, regroup).write.insertInto(self.sql_name(table))

    def replace_partitions(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Iterable[Partition] = (),
        *,
        regroup: bool = True,
    ) -> set[Partition]:
        """Overwrite the partitions present in `rows` and return their values as strings.

        Any of the listed `partitions` that receives no rows is dropped. All others are unchanged.
        `rows` may be derived from the table itself. Disable `regroup` to skip a shuffle when each
        task already holds enough rows per table partition to avoid small files.
        """
        self._make_writable(table)
        self._require_dynamic_overwrite(table)
        observation = Observation()
        partitions_metric = F.collect_set(
            F.struct(*_partition_columns_as_strings(table))
        ).alias("partitions")
        rows = self._in_stored_order(table, rows)
        observed_df = self._in_even_files(table, rows, regroup).observe(
            observation, partitions_metric
        )
        observed_df.write.insertInto(self.sql_name(table), overwrite=True)
        written = {tuple(partition) for partition in observation.get["partitions"]}
        requested = {
            tuple(None if v is None else str(v) for v in values)
            for values in partitions
        }
        self.drop_partitions(table, requested - written)
        return written

    def delete_where(self, table: Table, condition: Column) -> None:
        """Drop matching partitions without a rewrite. `condition` may use only partition columns."""
        self._make_writable(table)
        stored_table = table.partitioned(
            *self._details(table).get("partition_columns", ())
        )
        # The alias hides non-partition columns, so a condition that references them fails.
        partitions_df = (
            self.read(table).select(*stored_table.partition_by).alias("partitions")
        )
        matching_df = partitions_df.where(condition).select(
            *_partition_columns_as_strings(stored_table)
        )
        self.drop_partitions(stored_table, matching_df.distinct().collect())

    def upsert(self, table: Table, rows: DataFrame, keys: Sequence[str]) -> None:
        """Upsert `rows`, matching stored rows on the partition columns and `keys`.

        Only the partitions present in `rows` are read and rewritten.
        """
        self.create(table)
        rows = materialize(table.conform(rows))
        affected_df = self.read_partitions_of(table, rows)
        join_keys = [*table.partition_by, *keys]
        unchanged_df = join_null_safe(
            affected_df, rows.select(*join_keys).distinct(), join_keys, "left_anti"
        )
        self.replace_partitions(table, unchanged_df.unionByName(rows))

    def replace_rows(
        self, table: Table, rows: DataFrame, keys: Lookup, partition_filter: Column
    ) -> None:
        """Replace the stored rows that match both `keys` and `partition_filter` with `rows`.

        Only changed partitions are rewritten. Their remaining rows are copied by the tasks that
        read them, without a shuffle.
        """
        self._make_writable(table)
        rows = materialize(self._in_stored_order(table, rows))
        stored_df = self.read(table)
        changed_partitions = _find_changed_partitions(
            table, keys.matching(stored_df.where(partition_filter)), rows
        )
        if changed_partitions:
            needs_rewrite = _build_partition_filter(table, changed_partitions)
            unchanged_df = keys.attach(
                stored_df.where(needs_rewrite), keys.rows.columns, "left_anti"
            )
            replacement_df = rows.where(needs_rewrite).hint(
                "rebalance", *table.partition_by
            )
            self.replace_partitions(
                table,
                unchanged_df.unionByName(replacement_df),
                changed_partitions,
                regroup=False,
            )

    def read_partitions_of(self, table: Table, rows: DataFrame) -> DataFrame:
        """Read the table partitions present in `rows`."""
        return self.read(table).where(
            _build_partition_filter(table, _collect_partitions(table, rows))
        )

    def truncate(self, table: Table) -> None:
        """Remove all rows and keep the table definition."""
        self.settle(table)
        self.spark.sql(f"TRUNCATE TABLE {self.sql_name(table)}")

    def drop(self, table: Table) -> None:
        self._complete_switch(table)
        self._unlist(table)

    def replace_by_view(self, table: Table, query: str) -> None:
        """Replace the table with a view defined by a query over other tables."""
        self._complete_switch(table)
        staging_view = replace(
            table, name=f"{table.name}{_STAGING_MARKER}{time.time_ns()}"
        )
        properties_clause = f"TBLPROPERTIES (partition_by = {_quote_sql_literal(json.dumps(table.partition_by))})"
        self.spark.sql(
            f"CREATE VIEW {self.sql_name(staging_view)} {properties_clause} AS {query}"
        )
        self._successors[self.sql_name(table)] = staging_view
        self._switch(staging_view, table)

    def settle(self, table: Table) -> None:
        """Undo any `replace_by_view` by materializing the view as a writable table."""
        self._complete_switch(table)
        if not self.is_view(table):
            return
        partition_by = json.loads(
            self._details(table)["table_properties"]["partition_by"]
        )
        rows = self.read(table)
        self.replace(table.with_columns_of(rows).partitioned(*partition_by), rows)

    def add_column(self, table: Table, name: str, data_type: DataType) -> None:
        """Add a column without rewriting data. The column is null for existing rows."""
        self._complete_switch(table)
        self.spark.sql(
            f"ALTER TABLE {self.sql_name(table)} ADD COLUMNS ({quote_identifier(name)} {data_type.simpleString()})"
        )

    def update(self, table: Table, assignments: Mapping[str, Column]) -> None:
        """Apply the column assignments to every stored row."""
        stored_df = self.read(table)
        self.replace(
            replace(table, schema=stored_df.schema),
            stored_df.withColumns(dict(assignments)),
        )

    def update_from(
        self,
        table: Table,
        source_df: DataFrame,
        keys: Sequence[str],
        matched: Mapping[str, Column],
        unmatched: Mapping[str, Column] | None = None,
    ) -> None:
        """Update the stored rows that match `source_df`, which must be unique on `keys`.

        Other rows keep their values for the `matched` columns unless `unmatched` overrides them.
        Without `unmatched` or an update to a partition column, only partitions with a match are
        rewritten. Finding them scans just the keys, and their rows that cannot match are copied by
        the tasks that read them, without a shuffle.
        """
        changes = Lookup.of(
            source_df.dropna(subset=list(keys)).withColumn("_matched", F.lit(True))
        )
        key_counts_df = changes.rows.groupBy(*keys).agg(F.count("*").alias("_rows"))
        if (
            duplicate_key := key_counts_df.where(F.col("_rows") > 1)
            .select(*keys)
            .first()
        ):
            raise ValueError(
                f"the update has several rows for {duplicate_key.asDict()}"
            )
        defaults = {name: F.col(name) for name in matched} | dict(unmatched or {})
        assignments = {
            name: F.when(F.col("_matched"), value).otherwise(defaults[name])
            for name, value in matched.items()
        }

        def apply_updates(rows: DataFrame) -> DataFrame:
            return changes.attach(rows, keys).withColumns(assignments)

        stored_df = self.read(table)
        table = replace(table, schema=stored_df.schema)
        if (
            unmatched
            or set(matched) & set(table.partition_by)
            or not self._is_dynamic(table)
        ):
            self.replace(table, apply_updates(stored_df))
        else:
            affected_df = self.read_partitions_of(
                table, changes.select(*keys).matching(stored_df)
            )
            candidates_df, unchanged_df = changes.screen(affected_df, keys)
            updated_df = table.conform(apply_updates(candidates_df))
            if not changes.is_small:
                updated_df = updated_df.hint("rebalance", *table.partition_by)
            self.replace_partitions(
                table, unchanged_df.unionByName(updated_df), regroup=False
            )

    def partitions(self, table: Table) -> list[Partition]:
        """Return the table's partition values as strings, using only catalog metadata."""
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self.sql_name(table)}"
        ).collect()
        return [
            tuple(unquote(part.partition("=")[2]) for part in path.split("/"))
            for (path,) in partition_rows
        ]

    def drop_partitions(self, table: Table, partitions: Iterable[Partition]) -> None:
        def build_partition_clause(partition: Partition) -> str:
            pairs = zip(table.partition_by, partition, strict=True)
            values = ", ".join(
                f"{quote_identifier(name)} = {_quote_sql_literal(value)}"
                for name, value in pairs
            )
            return f"PARTITION ({values})"

        clauses = ", ".join(map(build_partition_clause, partitions))
        if clauses:
            self.spark.sql(
                f"ALTER TABLE {self.sql_name(table)} DROP IF EXISTS {clauses}"
            )

    def _database(self, table: Table) -> str:
        """Return the table's quoted database name, creating the database on first use.

        A database at a different location belongs to another warehouse and raises an error. The
        first use also records the staging tables of any `replace` with an unfinished swap.
        """
        name = quote_identifier(self.prefix + table.schema_name)
        with self._catalog_turn:
            if table.schema_name in self._own_schemas:
                return name
            location, staging_tables = f"{self.root}/{table.schema_name}", []
            if self.spark.catalog.databaseExists(name):
                actual_location = unquote(
                    self.spark.catalog.getDatabase(name).locationUri
                )
                if files.qualify_path(self.spark, actual_location) != location:
                    raise ValueError(
                        f"{name} belongs to the warehouse at {actual_location}; choose a prefix"
                    )
                staging_tables = self.spark.sql(
                    f"SHOW TABLES IN {name} LIKE '*{_STAGING_MARKER}*'"
                ).collect()
            else:
                self.spark.sql(
                    f"CREATE DATABASE {name} LOCATION {_quote_sql_literal(location)}"
                )
            self._own_schemas.add(table.schema_name)
            for staging_name in sorted(row.tableName for row in staging_tables):
                target_name = quote_identifier(
                    staging_name.rpartition(_STAGING_MARKER)[0]
                )
                self._successors[f"{name}.{target_name}"] = replace(
                    table, name=staging_name
                )
        return name

    def _leave_metastore(self) -> None:
        """Drop the databases of a `temporary` warehouse, unless the session was stopped first."""
        if SparkSession.getActiveSession():
            for schema_name in self._own_schemas:
                self.spark.sql(
                    f"DROP DATABASE {quote_identifier(self.prefix + schema_name)} CASCADE"
                )

    def _is_listed(self, table: Table) -> bool:
        return self.spark.catalog.tableExists(self.sql_name(table))

    def _is_listed_view(self, table: Table) -> bool:
        name = self.sql_name(table)
        return (
            self._is_listed(table)
            and self.spark.catalog.getTable(name).tableType == "VIEW"
        )

    def _unlist(self, table: Table) -> None:
        object_type = "VIEW" if self._is_listed_view(table) else "TABLE"
        self._known_details.pop(self.sql_name(table), None)
        self.spark.sql(f"DROP {object_type} IF EXISTS {self.sql_name(table)}")

    def _newest_edition(self, table: Table) -> Table:
        """Return the pending staging table if there is one, otherwise `table`.

        Readers use it without completing the swap, since its writer may still be running.
        """
        staging_table = self._successors.get(self.sql_name(table))
        return (
            staging_table if staging_table and self._is_listed(staging_table) else table
        )

    def _complete_switch(self, table: Table) -> None:
        if (staging_table := self._newest_edition(table)) is not table:
            self._switch(staging_table, table)

    def _switch(self, staging_table: Table, table: Table) -> None:
        """Swap in the staging table or view as `table`. Safe to retry after a crash."""
        target_name = self.sql_name(table)
        staging_name = self.sql_name(staging_table)
        staging_details = self._describe(staging_table)
        if staging_details["type"] == "VIEW":
            self._unlist(table)
            self.spark.sql(f"ALTER VIEW {staging_name} RENAME TO {target_name}")
        else:
            location = staging_details["location"]
            if (
                not self._is_listed(table)
                or self._describe(table).get("location") != location
            ):
                self._unlist(table)
                self.spark.sql(f"CREATE TABLE {target_name} LIKE {staging_name}")
                self.spark.sql(
                    f"ALTER TABLE {target_name} SET LOCATION {_quote_sql_literal(unquote(location))}"
                )
            if staging_details.get("partition_columns"):
                self.spark.sql(f"REPAIR TABLE {target_name}")
            # The staging table is external, so dropping it keeps its data files.
            self.spark.sql(f"DROP TABLE {staging_name}")
        del self._successors[target_name]

    def _make_writable(self, table: Table) -> None:
        self.create(table)
        if self._details(table).get("type") == "VIEW":
            self.settle(table)

    def _in_stored_order(self, table: Table, rows: DataFrame) -> DataFrame:
        """Align `rows` with the stored schema, because `insertInto` matches columns by position."""
        return replace(table, schema=self.spark.table(self.sql_name(table)).schema).pad(
            rows
        )

    def _is_dynamic(self, table: Table) -> bool:
        """Return whether the stored table is partitioned as declared and uses dynamic overwrite."""
        details = self._details(table)
        mode = details.get("storage_properties", {}).get(_OVERWRITE_MODE)
        partition_columns = tuple(details.get("partition_columns", ()))
        return mode == "dynamic" and partition_columns == table.partition_by != ()

    def _require_dynamic_overwrite(self, table: Table) -> None:
        if not self._is_dynamic(table):
            raise ValueError(
                f"{self.sql_name(table)} must be partitioned by {table.partition_by}"
                f" and have the option {_OVERWRITE_MODE} 'dynamic'"
            )

    def _details(self, table: Table) -> dict:
        latest_table = self._newest_edition(table)
        name = self.sql_name(latest_table)
        if name not in self._known_details:
            self._known_details[name] = self._describe(latest_table)
        return self._known_details[name]

    def _describe(self, table: Table) -> dict:
        details_df = self.spark.sql(f"DESCRIBE EXTENDED {self.sql_name(table)} AS JSON")
        return json.loads(details_df.first()[0])

    def _in_even_files(
        self, table: Table, rows: DataFrame, regroup: bool = True
    ) -> DataFrame:
        """Repartition by bucket, partition or cluster columns. Large partitions span many tasks."""
        if buckets := self.buckets_of(table):
            return rows.repartition(buckets, table.bucket_by)
        if regroup and table.partition_by:
            return rows.hint("rebalance", *table.partition_by)
        if sort_columns := [name for name in table.cluster_by if name in rows.columns]:
            return _cluster_rows(rows, sort_columns)
        return rows
