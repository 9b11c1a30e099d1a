"""Evaluate the models against held-out postings and simple baselines."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse import DateRange, Ledger
from tallyhouse.defaults import LAST_MONTH, QUARTER
from tallyhouse.marts.legs import Valuation
from tallyhouse.models import (
    anomalies,
    dormancy,
    queries,
    segments,
    suggestions,
    volume,
)
from tallyhouse.models.expected_sql import (
    DAILY_LEG_COUNTS_SQL,
    DORMANCY_OUTCOMES_SQL,
    USAGE_PROFILES_SQL,
)
from tallyhouse.tables import POSTINGS
from tests import small_bank
from tests.support import (
    assert_matches_sql,
    assert_rows,
    assert_multiset_equal,
    frame,
    collect_rows,
    collect_sql_rows,
)

FEBRUARY = DateRange.month_of(LAST_MONTH.day_before)
BEFORE_MARCH = "oper_date < DATE '2018-03-01'"


@pytest.fixture
def ledger(spark, snapshot):
    return Ledger.in_folder(spark, snapshot)


def area_under_curve(scores, labels):
    num_positives = sum(labels)
    ranks = pd.Series(scores).rank()
    u_statistic = ranks[list(labels)].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (len(labels) - num_positives))


def test_forecast_beats_daily_mean_without_data_leakage(spark, snapshot, ledger):
    forecast_df = queries.ledger_volume_forecast(spark, snapshot)
    assert_matches_sql(
        forecast_df.drop("forecast_legs"), DAILY_LEG_COUNTS_SQL, snapshot
    )
    actual, baseline, predicted = np.array(
        [row[2:] for row in collect_rows(forecast_df)]
    ).T
    assert predicted.min() >= 0
    assert np.abs(predicted - actual).sum() <= 0.9 * np.abs(baseline - actual).sum()

    leg_counts_df = Valuation.of(ledger).leg_counts(ledger.postings.where(BEFORE_MARCH))
    train_only_df = volume.forecast_legs(
        leg_counts_df, DateRange(QUARTER.first, FEBRUARY.last), LAST_MONTH
    )
    assert set(collect_rows(train_only_df.drop("actual_legs"))) == set(
        collect_rows(forecast_df.drop("actual_legs"))
    )


def test_forecast_learns_weekly_and_month_end_seasonality_but_ignores_holidays(spark):
    def expected_leg_count(day):
        base_count = 30 if day.weekday() >= 5 else 300
        return 2 * base_count if day == DateRange.month_of(day).last else base_count

    train_period = DateRange(QUARTER.first, FEBRUARY.last)
    counts = [(day, 30102, expected_leg_count(day)) for day in list(train_period)[8:]]
    counts += [
        (None, 30102, 9000),
        ("2018-02-01", None, 9000),
        ("2018-03-05", 40702, 9000),
    ]
    leg_counts_df = frame(
        spark, "on_date date, ledger_account int, legs bigint", counts
    )
    forecast_df = volume.forecast_legs(leg_counts_df, train_period, LAST_MONTH).drop(
        "baseline_legs"
    )
    assert_rows(
        forecast_df,
        [(30102, day, 0, float(expected_leg_count(day))) for day in LAST_MONTH],
    )


def test_dormancy_is_predicted_without_data_leakage(spark, snapshot, ledger):
    risks_df = queries.account_dormancy_model(spark, snapshot)
    assert_matches_sql(risks_df.drop("probability"), DORMANCY_OUTCOMES_SQL, snapshot)
    *_, labels, probabilities = zip(*collect_rows(risks_df), strict=True)
    assert 0 <= min(probabilities) and max(probabilities) <= 1
    assert area_under_curve(probabilities, labels) >= 0.75

    train_only_df = dormancy.predict_dormancy(
        ledger.postings.where(BEFORE_MARCH).repartition(3), FEBRUARY
    )
    assert set(collect_rows(train_only_df.drop("went_silent"))) == set(
        collect_rows(risks_df.drop("went_silent"))
    )


def test_account_active_only_early_in_month_has_high_dormancy_risk(spark):
    active_rows = [
        (day, account, None) for account in range(10) for day in list(QUARTER)[:59:3]
    ]
    dormant_rows = [("2018-01-03", None, account) for account in range(10, 20)]
    postings_df = frame(
        spark,
        POSTINGS,
        [*active_rows, *dormant_rows, ("2018-02-02", 99, 99), (None, 98, 98)],
    )
    risks = dict(
        collect_rows(
            dormancy.predict_dormancy(postings_df, FEBRUARY)[
                "account_rk", "probability"
            ]
        )
    )
    assert risks.pop(99) > 0.9
    assert set(risks) == set(range(10)) and max(risks.values()) < 0.1


def test_dormancy_falls_back_to_the_base_rate(spark):
    postings_df = frame(
        spark, POSTINGS, [("2018-01-09", 1, 2), ("2018-02-09", 1, 2), (None, 3, None)]
    )
    assert_rows(
        dormancy.predict_dormancy(postings_df, FEBRUARY),
        [(1, 1, True, 0.25), (2, 1, True, 0.25)],
    )


def test_segments_have_low_inertia_and_match_nearest_centroids(spark, snapshot):
    result = queries.account_segments(spark, snapshot)
    assert_matches_sql(result.drop("segment"), USAGE_PROFILES_SQL, snapshot)
    legs, counterparties, debits, weekends, labels = np.array(
        [row[1:] for row in collect_rows(result)]
    ).T
    features = np.column_stack(
        [np.log(legs), np.log1p(counterparties), debits, weekends]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(6)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        distances[np.arange(len(features)), labels.astype(int)].sum()
        <= 0.5 * (features**2).sum()
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95


@pytest.mark.parametrize(("second", "kinds"), [((2, 1), 1), ((3, 4), 2)])
def test_accounts_with_identical_features_share_a_segment(spark, second, kinds):
    postings_df = frame(
        spark, POSTINGS, [("2018-01-09", 1, 2), ("2018-01-09", *second)]
    )
    assert (
        segments.segment_accounts(postings_df).select("segment").distinct().count()
        == kinds
    )


def test_suggestions_beat_popularity_baseline(spark, snapshot):
    pairs_sql = "SELECT debet_account_rk, credit_account_rk FROM ft_posting_f"
    pairs_sql += " WHERE debet_account_rk <> credit_account_rk AND "
    train_pairs = collect_sql_rows(pairs_sql + BEFORE_MARCH, snapshot)
    credit_counts = Counter(credit for _, credit in train_pairs)
    suggested = defaultdict(dict)
    for debit, rank, credit in collect_rows(
        queries.counter_account_suggestions(spark, snapshot)
    ):
        suggested[debit][credit] = rank
    assert set(suggested) == {debit for debit, _ in train_pairs}
    for debit, credit_ranks in suggested.items():
        assert sorted(credit_ranks.values()) == [1, 2, 3]
        assert debit not in credit_ranks and all(
            credit in credit_counts for credit in credit_ranks
        )

    march_pairs = collect_sql_rows(
        pairs_sql + "strftime(oper_date, '%Y-%m') = '2018-03'", snapshot
    )
    holdout_pairs = [
        (debit, credit) for debit, credit in march_pairs if debit in suggested
    ]
    popular_accounts = {credit for credit, _ in credit_counts.most_common(3)}
    hits = sum(credit in suggested[debit] for debit, credit in holdout_pairs)
    assert hits >= 2 * sum(credit in popular_accounts for _, credit in holdout_pairs)


def test_suggestions_are_limited_to_known_accounts(spark):
    rows = [
        ("2018-01-09", 1, 2),
        ("2018-01-09", 2, 3),
        ("2018-03-01", 4, 2),
        ("2018-01-09", 5, 5),
    ]
    result = suggestions.suggest_credit_accounts(
        frame(spark, POSTINGS, rows), LAST_MONTH.first
    )
    assert_rows(result, [(2, 1, 1), (3, 1, 2), (3, 2, 1)])


def test_injected_anomalies_score_highest_with_expected_reason(spark):
    normal_rows = [
        ("2018-01-09", 3, 1, n, n, "2018-01-09 10:00") for n in range(90, 120)
    ] * 10
    # Synthetic anomalies, each an outlier on exactly one feature.
    anomaly_by_reason = {
        "amount": ("2018-01-09", 3, 1, 10**9, 10**9, "2018-01-09 10:00"),
        "pair": ("2018-01-10", 5, 1, 100, 100, "2018-01-10 10:00"),
        "imbalance": ("2018-01-09", 3, 1, 1, 100, "2018-01-09 10:00"),
        "timing": ("2018-01-09", 3, 1, 100, 100, "2018-02-20 03:00"),
    }
    ledger = small_bank.ledger(spark, [*normal_rows, *anomaly_by_reason.values()])
    scored_df = anomalies.score_postings(
        Valuation.of(ledger).valued_postings(ledger.postings)
    )
    top_df = (
        scored_df.orderBy(F.desc("anomaly_score"))
        .limit(4)
        .select("main_reason", *POSTINGS.columns)
    )
    assert_rows(
        top_df, [(reason, *posting) for reason, posting in anomaly_by_reason.items()]
    )


def test_corrupted_postings_score_higher_than_clean_postings(ledger):
    # Inject synthetic data entry errors: about 1% of postings are inflated or arrive very late.
    bucket = F.pmod(F.xxhash64(*POSTINGS.columns), F.lit(200))
    multiplier = F.when(bucket == 0, 10_000).otherwise(1)
    delay_days = F.when(bucket == 1, 45).otherwise(0)
    postings_df = ledger.postings.withColumns(
        {
            "corrupted": bucket < 2,
            "debet_amount": F.col("debet_amount") * multiplier,
            "credit_amount": F.col("credit_amount") * multiplier,
            "received_at": F.timestamp_add("DAY", delay_days, "received_at"),
        }
    )
    scored_df = anomalies.score_postings(
        Valuation.of(ledger).valued_postings(postings_df)
    )
    assert (
        area_under_curve(*zip(*collect_rows(scored_df["anomaly_score", "corrupted"])))
        > 0.9
    )


def test_every_posting_gets_a_finite_score(spark, hostile_snapshot):
    scored_df = queries.posting_anomaly_scores(spark, hostile_snapshot)
    finite_df = scored_df.where("anomaly_score BETWEEN 0 AND 1000").select(
        *POSTINGS.columns
    )
    assert_multiset_equal(
        collect_rows(finite_df), collect_sql_rows("FROM ft_posting_f", hostile_snapshot)
    )
