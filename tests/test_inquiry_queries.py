"""Compare each inquiry's result on a snapshot with its reference SQL."""

import pytest

from tallyhouse.inquiries import (
    accounts,
    balances,
    deliveries,
    expected_sql,
    postings,
    report,
)
from tallyhouse.marts.expected_sql import LEGS_SQL, QUARTER_BALANCES_SQL
from tests.support import assert_matches_sql

EXPECTED = {
    postings.postings_of_period: expected_sql.POSTINGS_OF_MONTH_SQL,
    postings.postings_of_day: expected_sql.POSTINGS_OF_MONTH_END_SQL,
    postings.postings_in_local_time: expected_sql.LOCAL_ARRIVALS_SQL,
    postings.postings_per_fill: expected_sql.POSTINGS_PER_FILL_SQL,
    postings.legs: LEGS_SQL,
    postings.daily_debits: expected_sql.DAILY_DEBITS_SQL,
    postings.daily_side_totals: expected_sql.SIDE_TOTALS_SQL,
    postings.daily_totals: expected_sql.DAILY_TOTALS_SQL,
    postings.daily_net_debits: expected_sql.NET_DEBITS_SQL,
    postings.daily_totals_with_currency: expected_sql.TOTALS_WITH_CURRENCY_SQL,
    postings.daily_totals_with_rate: expected_sql.TOTALS_WITH_RATE_SQL,
    postings.converted_debits: expected_sql.CONVERTED_DEBITS_SQL,
    postings.rounding_differences: expected_sql.ROUNDING_DIFFERENCES_SQL,
    accounts.distinct_versions: expected_sql.DISTINCT_VERSIONS_SQL,
    accounts.versions_on_day: expected_sql.VERSIONS_AT_MONTH_END_SQL,
    accounts.versions_in_period: expected_sql.VERSIONS_IN_MONTH_SQL,
    accounts.open_days: expected_sql.OPEN_DAYS_SQL,
    accounts.version_boundary_days: expected_sql.VERSION_BOUNDARY_DAYS_SQL,
    accounts.classified_versions: expected_sql.CLASSIFIED_VERSIONS_SQL,
    accounts.versions_with_ledger_account: expected_sql.VERSION_LEDGER_ACCOUNTS_SQL,
    accounts.versions_in_chart: expected_sql.VERSIONS_IN_CHART_SQL,
    accounts.versions_per_report_line: expected_sql.VERSIONS_PER_LINE_SQL,
    balances.numbered_opening_balances: expected_sql.NUMBERED_OPENING_BALANCES_SQL,
    balances.versions_with_opening_balance: expected_sql.VERSIONS_WITH_OPENING_SQL,
    balances.versions_with_turnover: expected_sql.VERSIONS_WITH_TURNOVER_SQL,
    balances.day_movements: expected_sql.DAY_MOVEMENTS_SQL,
    balances.cumulative_net_debits: expected_sql.CUMULATIVE_NET_DEBITS_SQL,
    balances.quarter_balances: QUARTER_BALANCES_SQL,
    balances.turnover_with_previous_balance: expected_sql.TURNOVER_WITH_PREVIOUS_BALANCE_SQL,
    report.opening_section: expected_sql.OPENING_SECTION_SQL,
    report.turnover_section: expected_sql.TURNOVER_SECTION_SQL,
    report.closing_section: expected_sql.CLOSING_SECTION_SQL,
    report.full_chart_report: expected_sql.FULL_CHART_REPORT_SQL,
    report.opening_form: expected_sql.OPENING_FORM_SQL,
    report.opening_by_chapter: expected_sql.OPENING_BY_CHAPTER_SQL,
    report.opening_by_currency_class: expected_sql.OPENING_BY_CURRENCY_CLASS_SQL,
    report.turnover_by_ledger_account: expected_sql.TURNOVER_BY_LEDGER_ACCOUNT_SQL,
    report.logged_fill_dates: expected_sql.LOGGED_FILL_DATES_SQL,
    report.logged_report_periods: expected_sql.LOGGED_REPORT_PERIODS_SQL,
    deliveries.file_totals: expected_sql.FILE_TOTALS_SQL,
    deliveries.decoded_file_lines: expected_sql.DECODED_FILE_LINES_SQL,
    deliveries.date_format_counts: expected_sql.DATE_FORMAT_COUNTS_SQL,
}


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_reference_sql(spark, snapshot, query):
    assert_matches_sql(query(spark, snapshot), EXPECTED[query], snapshot)
