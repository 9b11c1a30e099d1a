"""Test each report, control and network query against its reference SQL on a snapshot."""

import pytest

from tallyhouse.controls import expected_sql as control_sql
from tallyhouse.controls import queries as controls
from tallyhouse.network import expected_sql as network_sql
from tallyhouse.network import queries as network
from tallyhouse.reports import expected_sql as report_sql
from tallyhouse.reports import queries as reports
from tests.support import (
    assert_matches_sql,
    assert_multiset_equal,
    collect_rows,
    override_spark_conf,
)

EXPECTED = {
    reports.form_101_reconciliation: report_sql.RECONCILIATION_SQL,
    reports.form_101_rollup: report_sql.SUBTOTALS_SQL,
    reports.form_101_month_over_month: report_sql.MONTH_OVER_MONTH_SQL,
    reports.form_101_restatement: report_sql.RESTATEMENT_SQL,
    reports.ledger_top_accounts: report_sql.TOP_ACCOUNTS_SQL,
    reports.daily_trial_balance: report_sql.TRIAL_BALANCE_SQL,
    reports.fx_revaluation: report_sql.REVALUATION_SQL,
    reports.currency_position: report_sql.CURRENCY_POSITIONS_SQL,
    reports.average_daily_balance: report_sql.MONTHLY_AVERAGES_SQL,
    reports.balance_intervals: report_sql.BALANCE_INTERVALS_SQL,
    reports.negative_balance_spells: report_sql.NEGATIVE_BALANCE_PERIODS_SQL,
    reports.dropped_balances: report_sql.DROPPED_BALANCES_SQL,
    reports.account_statement: report_sql.STATEMENTS_SQL,
    reports.turnover_listing: report_sql.NUMBERED_TURNOVER_SQL,
    reports.accounts_valid_on_date: report_sql.OPEN_ACCOUNTS_SQL,
    reports.ledger_correspondence: report_sql.CORRESPONDENCE_SQL,
    reports.audit_log_listing: report_sql.LOG_LISTING_SQL,
    reports.audit_stage_durations: report_sql.STAGE_DURATIONS_SQL,
    reports.audit_stale_days: report_sql.DAY_STATUS_SQL,
    controls.double_entry_check: control_sql.DOUBLE_ENTRY_SQL,
    controls.duplicate_postings: control_sql.DUPLICATE_POSTINGS_SQL,
    controls.orphan_postings: control_sql.ORPHAN_LEGS_SQL,
    controls.posting_lateness: control_sql.LATENESS_SQL,
    controls.posting_amount_outliers: control_sql.AMOUNT_OUTLIERS_SQL,
    controls.dormant_accounts: control_sql.DORMANT_ACCOUNTS_SQL,
    controls.account_version_conflicts: control_sql.VERSION_CONFLICTS_SQL,
    controls.account_chart_mismatches: control_sql.CHART_MISMATCHES_SQL,
    controls.rate_coverage: control_sql.RATE_COVERAGE_ISSUES_SQL,
    controls.turnover_drift: control_sql.TURNOVER_DRIFT_SQL,
    controls.form_101_break_causes: control_sql.BREAK_CAUSES_SQL,
    network.related_account_groups: network_sql.RELATED_GROUPS_SQL,
    network.account_flow_rank: network_sql.FLOW_RANK_SQL,
    network.circular_postings: network_sql.CYCLES_SQL,
    network.funds_trace: network_sql.FUNDS_TRACE_SQL,
}


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_reference_sql(spark, snapshot, query):
    assert_matches_sql(query(spark, snapshot), EXPECTED[query], snapshot)


@pytest.mark.parametrize("zone", ["Asia/Kathmandu", "Europe/Berlin"])
@pytest.mark.parametrize(
    "query", [reports.audit_log_listing, controls.posting_lateness]
)
def test_results_are_independent_of_session_time_zone(
    spark, hostile_snapshot, query, zone
):
    with override_spark_conf(spark, {"spark.sql.session.timeZone": zone}):
        assert_matches_sql(
            query(spark, hostile_snapshot), EXPECTED[query], hostile_snapshot
        )


def test_break_causes_sum_to_reconciliation_difference(spark, hostile_snapshot):
    causes_df = controls.form_101_break_causes(spark, hostile_snapshot)
    cause_totals_df = (
        causes_df.groupBy("ledger_account")
        .sum("difference")
        .toDF("ledger_account", "sum")
    )
    breaks_df = reports.form_101_reconciliation(spark, hostile_snapshot).where(
        "status = 'break'"
    )
    assert not breaks_df.isEmpty()
    assert_multiset_equal(
        collect_rows(cause_totals_df.where("sum <> 0")),
        collect_rows(breaks_df.select("ledger_account", "difference")),
    )
