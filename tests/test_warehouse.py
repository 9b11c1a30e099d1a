"""Tests for warehouse table operations, the audit log and scratch storage."""

import os
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tallyhouse import Warehouse, scratch
from tallyhouse.operators.compare import differences
from tallyhouse.operators.lookup import Lookup
from tallyhouse.tables import AUDIT_LOG, BIGINT, DATE, STRING, Table, layout
from tallyhouse.warehouse import audit
from tests.support import assert_rows, failing, frame, collect_rows

DAILY_TABLE = Table(
    "dm", "days", layout(on_date=DATE, account_rk=BIGINT, note=STRING), ("on_date",)
)
ROWS = [
    ("2018-01-01", 1, "a"),
    ("2018-01-02", 2, "b"),
    ("2018-01-03", 3, "c"),
    (None, None, "d"),
]


@pytest.fixture
def stored(spark, warehouse):
    warehouse.replace(DAILY_TABLE, frame(spark, DAILY_TABLE, ROWS))
    return warehouse


def test_replace_changes_rows_and_schema(spark, stored):
    extended_table = DAILY_TABLE.with_columns(extra=BIGINT)
    stored.replace(
        extended_table,
        frame(spark, extended_table, [("2018-02-01", 1, "x", 7), (None, 2, "y", 8)]),
    )
    assert_rows(
        stored.read(DAILY_TABLE), [("2018-02-01", 1, "x", 7), (None, 2, "y", 8)]
    )


@pytest.mark.parametrize("write", ["replace", "replace_partitions", "append"])
def test_failed_write_leaves_table_unchanged(spark, stored, write):
    with pytest.raises(Exception, match="planned failure"):
        getattr(stored, write)(
            DAILY_TABLE, failing(frame(spark, DAILY_TABLE, ROWS), "note")
        )
    assert_rows(stored.read(DAILY_TABLE), ROWS)


def test_failed_initial_write_creates_no_table_and_can_be_retried(spark, warehouse):
    with pytest.raises(Exception, match="planned failure"):
        warehouse.replace(DAILY_TABLE, failing(frame(spark, DAILY_TABLE, ROWS), "note"))
    assert not warehouse.exists(DAILY_TABLE)
    warehouse.replace(DAILY_TABLE, frame(spark, DAILY_TABLE, ROWS))
    assert_rows(warehouse.read(DAILY_TABLE), ROWS)


def test_replace_recovers_from_failure_after_drop(spark, stored, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(stored, "_switch", None)
        stored.replace(DAILY_TABLE, frame(spark, DAILY_TABLE, ROWS[:1]))
    assert_rows(stored.read(DAILY_TABLE), ROWS[:1])


@pytest.mark.parametrize("step", ["CREATE TABLE", "SET LOCATION", "REPAIR TABLE"])
def test_replace_recovers_from_failure_during_switch(spark, stored, monkeypatch, step):
    original_sql = spark.sql

    def fail_at_step(statement):
        if step in statement:
            raise RuntimeError("planned failure")
        return original_sql(statement)

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="planned failure"
    ):
        patch.setattr(spark, "sql", fail_at_step)
        stored.replace(DAILY_TABLE, frame(spark, DAILY_TABLE, ROWS[:1]))
    reopened = Warehouse(spark, stored.root, stored.prefix)
    assert_rows(reopened.read(DAILY_TABLE), ROWS[:1])
    reopened.append(DAILY_TABLE, frame(spark, DAILY_TABLE, ROWS[1:2]))
    assert_rows(
        DAILY_TABLE.conform(spark.table(reopened.sql_name(DAILY_TABLE))), ROWS[:2]
    )


def test_replace_moves_no_files_and_deletes_previous_version(
    spark, stored, monkeypatch
):
    def list_data_files():
        return set(Path(stored.root.removeprefix("file:")).rglob("*.parquet"))

    old_files = list_data_files()
    original_switch = stored._switch
    new_files = set()

    def record_files_and_switch(*tables):
        new_files.update(list_data_files() - old_files)
        original_switch(*tables)

    monkeypatch.setattr(stored, "_switch", record_files_and_switch)
    stored.replace(DAILY_TABLE, frame(spark, DAILY_TABLE, ROWS[:2]))
    assert len(new_files) == 2 and list_data_files() == new_files


def test_append_adds_declared_columns_and_rejects_undeclared_columns(spark, stored):
    extended_table = DAILY_TABLE.with_columns(extra=BIGINT)
    row = ("2018-01-01", 9, "late", 7)
    with pytest.raises(ValueError, match="extra"):
        stored.append(DAILY_TABLE, frame(spark, extended_table, [row]))
    stored.append(extended_table, frame(spark, extended_table, [row]))
    assert_rows(stored.read(extended_table), [*ROWS, row])


def test_update_from_rejects_duplicate_keys(spark, stored):
    source_df = frame(spark, "account_rk bigint, text string", [(1, "x"), (1, "y")])
    with pytest.raises(ValueError, match="several rows"):
        stored.update_from(
            DAILY_TABLE, source_df, ["account_rk"], {"note": F.col("text")}
        )
    assert_rows(stored.read(DAILY_TABLE), ROWS)


def test_replace_partitions_clears_listed_partition_with_no_new_rows(stored):
    updated_df = (
        stored.read(DAILY_TABLE)
        .where("account_rk = 1")
        .withColumn("note", F.lit("new"))
    )
    stored.replace_partitions(
        DAILY_TABLE, updated_df, [(date(2018, 1, 1),), (date(2018, 1, 2),)]
    )
    assert_rows(stored.read(DAILY_TABLE), [("2018-01-01", 1, "new"), *ROWS[2:]])


def test_delete_where_accepts_only_partition_predicates(stored):
    stored.delete_where(
        DAILY_TABLE, F.expr("on_date IS NULL OR on_date > DATE '2018-01-02'")
    )
    with pytest.raises(AnalysisException):
        stored.delete_where(DAILY_TABLE, F.col("account_rk") == 1)
    assert_rows(stored.read(DAILY_TABLE), ROWS[:2])


def test_replace_partitions_rejects_table_without_dynamic_overwrite(spark, stored):
    foreign_table = DAILY_TABLE.named("dm", "foreign")
    frame(spark, DAILY_TABLE, ROWS).write.saveAsTable(
        stored.sql_name(foreign_table), partitionBy="on_date"
    )
    with pytest.raises(ValueError, match="dynamic"):
        stored.replace_partitions(foreign_table, frame(spark, DAILY_TABLE, ROWS[:1]))
    assert_rows(stored.read(foreign_table), ROWS)


def test_upsert_replaces_only_matching_keys(spark, stored):
    changes = [
        ("2018-01-01", 1, "new"),
        ("2018-01-02", 9, "more"),
        (None, None, "null"),
    ]
    stored.upsert(DAILY_TABLE, frame(spark, DAILY_TABLE, changes), ["account_rk"])
    assert_rows(stored.read(DAILY_TABLE), [*changes, *ROWS[1:3]])


def test_truncated_table_stays_readable_and_writable(spark, stored):
    stored.truncate(DAILY_TABLE)
    assert_rows(stored.read(DAILY_TABLE), [])
    stored.append(
        DAILY_TABLE,
        frame(spark, "note string, on_date date", [("by name", "2018-01-01")]),
    )
    assert_rows(stored.read(DAILY_TABLE), [("2018-01-01", None, "by name")])


def test_update_from_keeps_unmatched_rows_and_writes_matched_nulls(spark, stored):
    source_df = frame(
        spark, "account_rk bigint, text string", [(1, "x"), (2, None), (None, "y")]
    )
    stored.update_from(DAILY_TABLE, source_df, ["account_rk"], {"note": F.col("text")})
    assert_rows(
        stored.read(DAILY_TABLE),
        [("2018-01-01", 1, "x"), ("2018-01-02", 2, None), *ROWS[2:]],
    )


def get_rewritten_partitions(warehouse, write_fn):
    files_before = set(warehouse.read(DAILY_TABLE).inputFiles())
    write_fn()
    changed_files = files_before ^ set(warehouse.read(DAILY_TABLE).inputFiles())
    return {Path(file).parent.name.removeprefix("on_date=") for file in changed_files}


@pytest.mark.parametrize("large", [False, True])
def test_update_from_rewrites_only_matching_partitions(spark, stored, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    stored.append(
        DAILY_TABLE, frame(spark, DAILY_TABLE, [("2018-01-02", 5, "e"), (None, 6, "f")])
    )

    def make_update_fn(*account_keys):
        source_df = frame(
            spark,
            "account_rk bigint, text string",
            [(key, "x") for key in account_keys],
        )
        return lambda: stored.update_from(
            DAILY_TABLE, source_df, ["account_rk"], {"note": F.col("text")}
        )

    assert get_rewritten_partitions(stored, make_update_fn(9)) == set()
    assert get_rewritten_partitions(stored, make_update_fn(2, 6, 9)) == {
        "2018-01-02",
        "__HIVE_DEFAULT_PARTITION__",
    }
    rewritten_rows = [("2018-01-02", 2, "x"), ("2018-01-02", 5, "e"), (None, 6, "x")]
    assert_rows(stored.read(DAILY_TABLE), [ROWS[0], *rewritten_rows, *ROWS[2:]])


def test_update_from_moves_rows_across_partitions_and_changes_nothing_on_failure(
    spark, stored
):
    source_df = frame(spark, "account_rk bigint, day date", [(1, "2018-01-02")])
    with pytest.raises(Exception, match="planned failure"):
        stored.update_from(
            DAILY_TABLE,
            source_df,
            ["account_rk"],
            {"note": F.raise_error("planned failure")},
        )
    stored.update_from(
        DAILY_TABLE, source_df, ["account_rk"], {"on_date": F.col("day")}
    )
    assert_rows(stored.read(DAILY_TABLE), [("2018-01-02", 1, "a"), *ROWS[1:]])


def test_replace_rows_rewrites_only_changed_partitions(spark, stored):
    keys = Lookup.of(frame(spark, "account_rk bigint", [(1,), (2,), (3,), (7,)]))
    rows = [ROWS[0], ("2017-12-31", 7, "new")]
    partition_filter = F.expr("on_date < DATE '2018-01-03'")
    write_fn = partial(
        stored.replace_rows,
        DAILY_TABLE,
        frame(spark, DAILY_TABLE, rows),
        keys,
        partition_filter,
    )
    assert get_rewritten_partitions(stored, write_fn) == {"2017-12-31", "2018-01-02"}
    assert_rows(stored.read(DAILY_TABLE), [*rows, *ROWS[2:]])


def test_replace_rows_compares_rows_only_when_checksums_match(
    spark, stored, monkeypatch
):
    compared_keys = []

    def spy_differences(old_df, new_df):
        compared_keys.extend(row.account_rk for row in new_df.collect())
        return differences(old_df, new_df)

    monkeypatch.setattr("tallyhouse.warehouse.store.differences", spy_differences)
    keys = Lookup.of(frame(spark, "account_rk bigint", [(7,), (8,)]))
    # Two identical rows cancel out, leaving the partition checksum unchanged.
    rows = [
        ("2018-01-01", 7, "twice"),
        ("2018-01-01", 7, "twice"),
        ("2018-01-02", 8, "once"),
    ]
    stored.replace_rows(DAILY_TABLE, frame(spark, DAILY_TABLE, rows), keys, F.lit(True))
    assert compared_keys == [7, 7]
    assert_rows(stored.read(DAILY_TABLE), [*ROWS, *rows])


def test_warehouse_with_different_root_cannot_modify_tables(spark, stored, tmp_path):
    with pytest.raises(ValueError, match="belongs to the warehouse"):
        Warehouse(spark, str(tmp_path), stored.prefix).truncate(DAILY_TABLE)
    assert_rows(Warehouse(spark, stored.root, stored.prefix).read(DAILY_TABLE), ROWS)


def test_root_path_supports_spaces_and_quotes(spark, warehouse, tmp_path):
    custom_warehouse = Warehouse(
        spark, str(tmp_path / "the bank's тест"), warehouse.prefix
    )
    custom_warehouse.replace(DAILY_TABLE, frame(spark, DAILY_TABLE, ROWS))
    assert_rows(custom_warehouse.read(DAILY_TABLE), ROWS)


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(LookupError, match="dm.days"):
        warehouse.read(DAILY_TABLE)


def test_audit_log_continues_from_max_id_and_preserves_text(spark, warehouse):
    warehouse.replace(AUDIT_LOG, frame(spark, AUDIT_LOG, [(41,), (7,)]))
    note = 'it\'s "quoted"\nand\\broken'
    with audit.log_stage(warehouse, DAILY_TABLE, "stage", [note, ""]):
        pass
    new_entries_df = warehouse.read(AUDIT_LOG).where("start_stage <= end_stage")
    assert_rows(
        new_entries_df.drop("start_stage", "end_stage"),
        [(42, "dm", "days", "stage", note), (43, "dm", "days", "stage", "")],
    )


def test_audit_log_ids_are_sequential_across_writers(spark, warehouse):
    for writer in (
        warehouse,
        Warehouse(spark, warehouse.root, warehouse.prefix),
        warehouse,
    ):
        with audit.log_stage(writer, DAILY_TABLE, "stage"):
            pass
    assert_rows(warehouse.read(AUDIT_LOG).select("id"), [(1,), (2,), (3,)])


def test_audit_log_compaction_preserves_rows(warehouse):
    for stage in "abc":
        with audit.log_stage(warehouse, DAILY_TABLE, stage):
            pass
    rows_before = collect_rows(warehouse.read(AUDIT_LOG))
    audit.compact(warehouse)
    assert_rows(warehouse.read(AUDIT_LOG), rows_before)
    assert len(warehouse.read(AUDIT_LOG).inputFiles()) == 1


def test_failed_stage_logs_nothing(warehouse):
    with pytest.raises(RuntimeError), audit.log_stage(warehouse, DAILY_TABLE, "stage"):
        raise RuntimeError
    assert audit.get_last_id(warehouse) == 0


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_scoped_files(spark):
    def get_local_path(df):
        return os.path.normpath(df.inputFiles()[0].removeprefix("file:"))

    unscoped_path = get_local_path(scratch.materialize(spark.range(3)))
    with scratch.scratch_scope(spark):
        scoped_path = get_local_path(scratch.materialize(spark.range(3)))
        assert os.path.exists(scoped_path)
    assert unscoped_path.startswith(
        os.path.normpath(scratch.get_checkpoint_dir(spark).removeprefix("file:"))
    )
    assert os.path.exists(unscoped_path) and not os.path.exists(scoped_path)


def test_materialized_steps_retain_at_most_two_results(spark):
    written_paths = []

    def increment_ids(df):
        assert sum(map(os.path.exists, written_paths)) <= 1
        materialized_df = scratch.materialize(df.selectExpr("id + 1 AS id"))
        written_paths.append(materialized_df.inputFiles()[0].removeprefix("file:"))
        return materialized_df

    assert_rows(
        scratch.apply_materialized_steps(spark.range(1), [increment_ids] * 4), [(4,)]
    )
    assert list(map(os.path.exists, written_paths)) == [False, False, False, True]
