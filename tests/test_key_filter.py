"""Test that Bloom prefiltering for large lookups reduces shuffle without changing results."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.bloom import MAX_FILTER_BYTES, BloomFilter, prefilter_by_keys
from tallyhouse.operators.lookup import MAX_BROADCAST_BYTES, Lookup
from tallyhouse.scratch import materialize
from tallyhouse.tables import BIGINT, Table, layout
from tests.support import (
    assert_multiset_equal,
    collect_plan_metrics,
    collect_rows,
    override_spark_conf,
    count_shuffled_rows,
)

pytestmark = pytest.mark.usefixtures("as_if_large")

NUM_FACT_ROWS = 60_000


def make_fact_and_lookup_dfs(spark):
    """Build join inputs: a third of the facts share an unmatched key, some keys are null, and 1% match."""
    facts_df = spark.range(0, NUM_FACT_ROWS, 1, 4).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 1000 > 0 THEN id END AS account",
        "CAST(id % 2 AS STRING) AS side",
        "id AS amount",
    )
    lookup_df = spark.range(0, NUM_FACT_ROWS, 50).selectExpr(
        "nullif(id, 50) AS account", "'0' AS side", "id % 7 AS grade"
    )
    return facts_df, lookup_df


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_lookup_matches_plain_join_and_shuffles_few_unmatched_facts(spark, how):
    facts_df, lookup_df = make_fact_and_lookup_dfs(spark)
    join_keys = ["account", "side"]
    joined_df = Lookup.of(lookup_df).attach(facts_df, join_keys, how)
    assert_multiset_equal(
        collect_rows(joined_df), collect_rows(facts_df.join(lookup_df, join_keys, how))
    )
    required_row_count = (
        lookup_df.count() + facts_df.join(lookup_df, join_keys, "left_semi").count()
    )
    assert (
        required_row_count - 2
        <= count_shuffled_rows(joined_df)
        <= required_row_count + NUM_FACT_ROWS // 200
    )


def test_join_keys_match_across_types(spark):
    facts_df, lookup_df = make_fact_and_lookup_dfs(spark)
    int_keys_df = lookup_df.selectExpr("CAST(account AS INT) AS account")
    joined_df = Lookup.of(int_keys_df).attach(facts_df, ["account"], "left_semi")
    assert_multiset_equal(
        collect_rows(joined_df),
        collect_rows(facts_df.join(lookup_df, "account", "left_semi")),
    )


def test_bloom_filter_respects_size_limit_or_is_skipped(spark):
    keys_df = spark.range(20_000)
    absent_keys_df = spark.range(20_000, 40_000)
    with override_spark_conf(spark, {MAX_FILTER_BYTES: "32000"}):
        capped_filter = BloomFilter.of(keys_df, 20_000)
        assert BloomFilter.of(keys_df, 200_000) is None
    assert capped_filter.words.count() * 8 * len(capped_filter.words.columns) <= 32_000
    assert capped_filter.failing(keys_df, ["id"]).count() == 0
    assert 0 < capped_filter.passing(absent_keys_df, ["id"]).count() < 0.05 * 20_000


def test_empty_bloom_filter_rejects_all_rows(spark):
    assert (
        BloomFilter.of(spark.range(0), 0).passing(spark.range(9), ["id"]).count() == 0
    )


def test_screen_has_few_false_positives_and_no_false_negatives(spark):
    facts_df, lookup_df = make_fact_and_lookup_dfs(spark)
    join_keys = ["account", "side"]
    candidates_df, unmatched_df = Lookup.of(lookup_df).screen(facts_df, join_keys)
    assert_multiset_equal(
        collect_rows(candidates_df.union(unmatched_df)), collect_rows(facts_df)
    )
    assert unmatched_df.join(lookup_df, join_keys, "left_semi").count() == 0
    assert (
        candidates_df.join(lookup_df, join_keys, "left_anti").count()
        <= NUM_FACT_ROWS // 200
    )


def test_screen_with_broadcast_lookup_scans_facts_once(spark):
    facts_df, lookup_df = make_fact_and_lookup_dfs(spark)
    with override_spark_conf(spark, {MAX_BROADCAST_BYTES: "1000000"}):
        candidates_df, unmatched_df = Lookup.of(lookup_df).screen(facts_df, ["account"])
    assert collect_plan_metrics(
        candidates_df.union(unmatched_df), "Range", "numOutputRows"
    ) == [NUM_FACT_ROWS]


def test_large_update_shuffles_few_unchanged_rows(spark, warehouse, monkeypatch):
    table = Table(
        "dm", "amounts", layout(id=BIGINT, amount=BIGINT, day=BIGINT), ("day",)
    )
    target_df = spark.range(NUM_FACT_ROWS).selectExpr(
        "nullif(id, 3) AS id", "id AS amount", "id % 3 AS day"
    )
    source_df = spark.range(0, NUM_FACT_ROWS, 150).selectExpr("id", "-id AS corrected")
    warehouse.replace(table, target_df)
    original_replace_partitions = warehouse.replace_partitions
    shuffled_counts = []

    def spy_replace_partitions(table, df, **options):
        shuffled_counts.append(count_shuffled_rows(df))
        return original_replace_partitions(table, df, **options)

    monkeypatch.setattr(warehouse, "replace_partitions", spy_replace_partitions)
    warehouse.update_from(table, source_df, ["id"], {"amount": F.col("corrected")})
    expected_df = target_df.selectExpr("id", "if(id % 150 = 0, -id, amount)", "day")
    assert_multiset_equal(
        collect_rows(warehouse.read(table)), collect_rows(expected_df)
    )
    assert 0 < sum(shuffled_counts) <= 3 * source_df.count() + NUM_FACT_ROWS // 200


@pytest.mark.parametrize(
    "key", ["id", f"id * 7919 % {NUM_FACT_ROWS}"], ids=["ordered", "scattered"]
)
def test_prefilter_splits_oversized_key_set_into_passes_without_rescanning(
    spark, monkeypatch, key
):
    input_df = materialize(
        spark.range(0, NUM_FACT_ROWS, 1, 30).selectExpr(
            f"{key} AS id", "id % 7 AS amount"
        )
    )
    original_passing = BloomFilter.passing
    scanned_counts = []
    shuffled_counts = []

    def spy_passing(bloom_filter, df, keys):
        filtered_df = original_passing(bloom_filter, df, keys)
        scanned_counts.append(sum(collect_plan_metrics(df, "Scan", "numOutputRows")))
        shuffled_counts.append(count_shuffled_rows(filtered_df))
        return filtered_df

    monkeypatch.setattr(BloomFilter, "passing", spy_passing)
    with override_spark_conf(spark, {MAX_FILTER_BYTES: "4000"}):
        assert (
            BloomFilter.of(spark.range(0, NUM_FACT_ROWS, 10), NUM_FACT_ROWS // 10)
            is None
        )
        result_rows = collect_rows(
            prefilter_by_keys(input_df, spark.range(0, NUM_FACT_ROWS, 10))
        )
    assert_multiset_equal(
        [row for row in result_rows if row[0] % 10 == 0],
        collect_rows(input_df.where("id % 10 = 0")),
    )
    assert len(result_rows) < NUM_FACT_ROWS // 10 + NUM_FACT_ROWS // 200
    assert shuffled_counts == [0] * 5 and sum(scanned_counts) == NUM_FACT_ROWS


@pytest.mark.parametrize("merged", [False, True])
def test_prefilter_materializes_only_rows_without_source_file(
    spark, tmp_path, monkeypatch, merged
):
    input_dir = str(tmp_path / "odd name 100%")
    duplicates_df = spark.range(0, 6000, 1, 3).selectExpr(
        "id % 2000 AS id", "id % 2 AS side"
    )
    duplicates_df.withColumn("_metadata", F.lit("clutter")).write.parquet(
        input_dir, partitionBy="side"
    )
    input_df = (
        spark.read.parquet(input_dir)
        .repartition(2)
        .where("id > 5")
        .withColumn("more", F.lit(1))
    )
    input_df = input_df.distinct() if merged else input_df
    original_passing = BloomFilter.passing
    reads_source_files = set()

    def spy_passing(bloom_filter, df, keys):
        reads_source_files.add(set(df.inputFiles()) == set(input_df.inputFiles()))
        return original_passing(bloom_filter, df, keys)

    monkeypatch.setattr(BloomFilter, "passing", spy_passing)
    with override_spark_conf(spark, {MAX_FILTER_BYTES: "4000"}):
        result_df = prefilter_by_keys(input_df, spark.range(0, 2000, 3))
    assert result_df.columns == input_df.columns and reads_source_files == {not merged}
    assert_multiset_equal(
        collect_rows(result_df.where("id % 3 = 0")),
        collect_rows(input_df.where("id % 3 = 0")),
    )


@pytest.mark.parametrize("kind", ["BIGINT", "STRING"])
def test_prefilter_keeps_null_skewed_and_differently_typed_keys(spark, kind):
    facts_df = make_fact_and_lookup_dfs(spark)[0].selectExpr(
        f"CAST(account AS {kind}) AS account", "amount"
    )
    predicate = "account IS NULL OR CAST(account AS INT) % 20 IN (0, -1)"
    keys_df = facts_df.where(predicate).selectExpr("CAST(account AS INT) AS account")
    with override_spark_conf(spark, {MAX_FILTER_BYTES: "4000"}):
        assert_multiset_equal(
            collect_rows(prefilter_by_keys(facts_df, keys_df).where(predicate)),
            collect_rows(facts_df.where(predicate)),
        )


def test_prefilter_with_empty_or_null_only_keys(spark):
    input_df = spark.range(3).selectExpr("nullif(id, 1) AS id")
    assert collect_rows(prefilter_by_keys(input_df, spark.range(0))) == []
    assert collect_rows(prefilter_by_keys(input_df, input_df.where("id IS NULL"))) == [
        (None,)
    ]
    with override_spark_conf(spark, {MAX_FILTER_BYTES: "0"}), pytest.raises(
        ValueError, match="no room"
    ):
        prefilter_by_keys(input_df, input_df)
