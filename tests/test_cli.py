"""Tests for the command-line interface."""

import pytest

from tallyhouse import Warehouse, cli, tables
from tallyhouse.marts.balances import filter_by_date
from tallyhouse.plans.loads import LOADED_FILES
from tallyhouse.tables import BALANCES, FORM_101_COPY, TURNOVER
from tallyhouse.warehouse import audit
from tests import small_bank
from tests.small_bank import JANUARY, REPORT_COLUMNS
from tests.support import assert_rows, frame


@pytest.fixture
def run(warehouse):
    def run_job(*args):
        cli.main(["--warehouse", warehouse.root, "--prefix", warehouse.prefix, *args])

    return run_job


def test_pipeline_builds_report_step_by_step_or_end_to_end(run, warehouse, tmp_path):
    inbox = small_bank.write_inbox(tmp_path)
    export_path = str(tmp_path / "out" / "f101.csv")
    run("load-inbox", inbox)
    run(
        "load", "ds.ft_balance_f", f"{inbox}/ft_balance_f.csv", "--description", "again"
    )
    run("seed", "2017-12-31")
    run("fill-turnover")
    run("fill-balances", "2018-01-01", "2018-01-30")
    run("fill-balance-day", "2018-01-31")
    run("fill-report", "2018-02-01")
    run("export", export_path)
    run("import", export_path)
    assert_rows(
        warehouse.read(FORM_101_COPY).select(*REPORT_COLUMNS), small_bank.REPORT
    )

    run("truncate", "dm.dm_f101_round_f_v2")
    assert warehouse.read(FORM_101_COPY).isEmpty()

    last_id = audit.get_last_id(warehouse)
    run("run", inbox, "2018-01", export_path)
    assert audit.get_last_id(warehouse) - last_id == 6 + 63 + 2
    assert_rows(
        warehouse.read(FORM_101_COPY).select(*REPORT_COLUMNS), small_bank.REPORT
    )
    assert_rows(
        filter_by_date(warehouse.read(BALANCES), JANUARY.last),
        small_bank.CLOSING_BALANCES,
    )


def test_load_records_row_counts_for_every_file(run, warehouse, tmp_path, capsys):
    for file_index in range(130):
        (tmp_path / f"{file_index}.csv").write_text(f"header\n{file_index}\n")
    run("load", "ds.md_exchange_rate_d", str(tmp_path))
    expected_counts = [
        ("md_exchange_rate_d", f"{file_index}.csv", 1, 1, 0)
        for file_index in range(130)
    ]
    assert_rows(warehouse.read(LOADED_FILES), expected_counts)
    assert "|md_exchange_rate_d|130|130|130|0|" in capsys.readouterr().out.replace(
        " ", ""
    )


def test_each_stream_run_processes_only_new_files(spark, run, warehouse, tmp_path):
    run("load-inbox", small_bank.write_inbox(tmp_path))
    landing_dir = str(tmp_path / "landing")
    for batch in (small_bank.POSTINGS[:1], small_bank.POSTINGS[1:6]):
        frame(spark, tables.POSTINGS, batch).write.parquet(landing_dir, "append")
        run("stream", "turnover", landing_dir)
    assert_rows(warehouse.read(TURNOVER), small_bank.TURNOVER)


def test_closed_month_accepts_streamed_postings_and_can_be_reclosed(
    spark, run, warehouse, tmp_path
):
    run("run", small_bank.write_inbox(tmp_path), "2018-01", str(tmp_path / "f101.csv"))
    late_df = frame(
        spark, tables.POSTINGS, [("2018-01-31", 1, 9, 1000, 1000, "2018-02-05")]
    )
    late_df.write.parquet(str(tmp_path / "landing"))
    run("stream", "turnover", str(tmp_path / "landing"))
    last_day_rows = [
        ("2018-01-31", 1, 1007, 1007),
        ("2018-01-31", 9, None, None, 1007, 1007),
    ]
    assert_rows(warehouse.read(TURNOVER), [*small_bank.TURNOVER[:7], *last_day_rows])

    warehouse.append(tables.POSTINGS, late_df)
    run("close", "2018-01")
    run("settle", "dm.dm_account_turnover_f")
    reopened = Warehouse(spark, warehouse.root, warehouse.prefix)
    assert not reopened.is_view(TURNOVER)
    assert_rows(reopened.read(TURNOVER), [*small_bank.TURNOVER[:7], *last_day_rows])
    closing_df = filter_by_date(reopened.read(BALANCES), JANUARY.last).where(
        "account_rk = 1"
    )
    assert_rows(closing_df.select("balance_out"), [(77.8,)])


def test_loads_unknown_table_by_header_from_multiline_csv(run, warehouse, tmp_path):
    (tmp_path / "a.csv").write_text('id;note\n1;"two\nlines"\n')
    (tmp_path / "b.csv").write_text("note;id\nshort;2\n")
    run("load", "ds.unknown", str(tmp_path), "--by-header", "--multiline")
    loaded_df = warehouse.read(tables.Table("ds", "unknown", tables.layout()))
    assert_rows(loaded_df, [(1, "two\nlines"), (2, "short")])


def test_export_includes_late_postings(spark, run, tmp_path, capsys):
    run("run", small_bank.write_inbox(tmp_path), "2018-01", str(tmp_path / "f101.csv"))
    late_df = frame(
        spark, tables.POSTINGS, [("2018-01-31", 3, 1, 1000, 1000, "2018-02-05")]
    )
    late_df.write.parquet(str(tmp_path / "late"))
    run("absorb-late", "2018-01", str(tmp_path / "late"))
    run("export-balances", "2018-01", str(tmp_path / "balances"))
    assert "|2018-01-31|4|0|4656.00000000|" in capsys.readouterr().out.replace(" ", "")


def test_malformed_date_is_rejected_before_job_runs(run):
    with pytest.raises(SystemExit):
        run("close", "January")
