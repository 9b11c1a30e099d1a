"""Test the generic operators against brute-force implementations on skewed data."""

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import graph, ordering, spans
from tallyhouse.operators.compare import differences
from tallyhouse.operators.lookup import MAX_BROADCAST_BYTES, Lookup
from tallyhouse.operators.ordering import (
    PRECEDING_FRAME,
    UNBOUNDED_FRAME,
    RunningAggregate,
)
from tests.support import assert_rows, frame, collect_rows, override_spark_conf

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def invent():
    return random.Random(7)


def largest_task_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, invent, how):
    keys = [invent.choice([1, 1, 1, None, invent.randrange(30)]) for _ in range(600)]
    facts_df = frame(spark, "key int", [(key,) for key in keys])
    lookup_df = frame(
        spark, "key int, value int", [(1, -1), (None, 0), *((k, k) for k in range(20))]
    )
    joined_df = Lookup.of(lookup_df).attach(facts_df, ["key"], how)
    assert_rows(joined_df, collect_rows(facts_df.join(lookup_df, "key", how)))


def test_lookup_distributes_duplicate_rows_across_partitions(spark):
    facts_df = spark.range(4000, numPartitions=40).select(
        F.sign(F.col("id") + 1).alias("key")
    )
    joined_df = Lookup.of(frame(spark, "key double", [(1.0,)])).attach(
        facts_df, ["key"]
    )
    assert largest_task_share(joined_df) < 0.3


def test_lookup_size_estimate_includes_string_length(spark):
    with override_spark_conf(spark, {MAX_BROADCAST_BYTES: "1000"}):
        assert Lookup.of(frame(spark, "text string", [("short",)])).is_small
        assert not Lookup.of(frame(spark, "text string", [("x" * 1000,)])).is_small


def test_running_aggregates_preserve_decimal_precision_across_partitions(spark, invent):
    rows = [
        (
            invent.choice([1, 1, 1, 2, None]),
            position,
            invent.choice([None, Decimal(position).scaleb(-8)]),
        )
        for position in range(500)
    ]
    expected = []
    for key, position, value in rows:
        group = [row for row in rows if row[0] == key]
        running_values = [
            row[2] for row in group if row[1] <= position and row[2] is not None
        ]
        preceding_values = [
            row[2] for row in group if row[1] < position and row[2] is not None
        ]
        total = sum(running_values) if running_values else None
        expected.append(
            (
                key,
                position,
                value,
                total,
                max(preceding_values, default=None),
                len(group),
            )
        )
    result = ordering.with_running_aggregates(
        frame(
            spark,
            "key int, place int, value decimal(23,8)",
            invent.sample(rows, len(rows)),
        ),
        ["key"],
        ["place"],
        total=RunningAggregate(F.sum, "value"),
        peak=RunningAggregate(F.max, "value", PRECEDING_FRAME),
        size=RunningAggregate(F.sum, F.lit(1), UNBOUNDED_FRAME),
    )
    assert_rows(result, expected)


def test_duplicate_rows_are_numbered_across_multiple_partitions(spark):
    duplicates_df = spark.range(4000, numPartitions=40).select(
        F.lit(1).alias("key"), F.lit(2).alias("at")
    )
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": "32"}):
        numbered_df = ordering.with_running_aggregates(
            duplicates_df, ["key"], ["at"], line=RunningAggregate(F.sum, F.lit(1))
        )
        assert_rows(numbered_df.select("line"), [(line,) for line in range(1, 4001)])
        assert largest_task_share(numbered_df.where("line > 0")) < 0.3


def test_rows_are_numbered_in_order(spark, invent):
    values = [invent.choice([5, None, invent.randrange(100)]) for _ in range(400)]
    df = frame(spark, "value int", [(value,) for value in values])
    sorted_values = sorted(
        values, key=lambda value: math.inf if value is None else value, reverse=True
    )
    numbered_df = ordering.number_rows(df, [F.desc_nulls_first("value")], "position")
    assert_rows(numbered_df, enumerate(sorted_values, start=1))


def test_percentiles_are_exact(spark, invent):
    groups = {
        key: [invent.randrange(50) for _ in range(key)] for key in (1, 2, 20, 100, 301)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    result = ordering.exact_percentiles(
        frame(spark, "key int, value int", rows), ["key"], "value", median=50, high=95
    )
    expected = [
        (
            size,
            size,
            *(
                sorted(values)[math.ceil(size * percent / 100) - 1]
                for percent in (50, 95)
            ),
        )
        for size, values in groups.items()
    ]
    assert_rows(result, expected)


def test_rows_are_repeated(spark):
    counts = {"none": 0, "one": 1, "chunk": 20, "more": 21, "many": 999}
    df = frame(
        spark, "name string, copies bigint", [*counts.items(), ("unknown", None)]
    )
    assert_rows(
        ordering.repeat_rows(df, "copies"), [(n,) for n in Counter(counts).elements()]
    )


def test_overlapping_spans_resolve_to_highest_priority_span_per_day(spark, invent):
    def date_from_offset(offset):
        return date(1969, 10, 1) + timedelta(days=offset)

    rows = []
    for _ in range(300):
        start = invent.randrange(200)
        length = invent.choice([0, 1, 7, 31, invent.randrange(130)])
        key = invent.choice([0, invent.randrange(60)])
        tag = invent.choice("abc") * invent.randrange(3)
        rows.append(
            (
                key,
                date_from_offset(start),
                date_from_offset(start + length),
                tag or None,
            )
        )
    candidates = defaultdict(list)
    for key, from_date, to_date, tag in rows:
        for offset in range((to_date - from_date).days + 1):
            candidates[key, from_date + timedelta(days=offset)].append(
                (offset, tag is None, tag or "")
            )
    resolved_df = spans.resolve_overlaps(
        frame(spark, "key int, from_date date, to_date date, tag string", rows),
        "key",
        latest=["from_date"],
        smallest=["tag"],
    )
    expected = [
        (*key_and_date, min(sort_keys)[2] or None)
        for key_and_date, sort_keys in candidates.items()
    ]
    assert_rows(
        spans.explode_days(resolved_df).select("key", "on_date", "tag"), expected
    )


def test_differences_count_duplicates_and_are_null_safe(spark):
    old_df = frame(spark, "value int", [(None,), (1,), (1,), (1,), (2,)])
    new_df = frame(spark, "value int", [(None,), (1,), (3,), (2,)])
    assert_rows(differences(old_df, new_df), [("removed", 1, 2), ("added", 3, 1)])


def test_connected_components_on_long_chain_and_star(spark):
    chain = list(itertools.pairwise(range(120)))
    star = [(500, leaf) for leaf in range(501, 560)]
    edges_df = frame(spark, "source bigint, target bigint", [*chain, *star, (-2, -1)])
    members = defaultdict(set)
    for node, component in collect_rows(graph.connected_components(edges_df)):
        members[component].add(node)
    assert sorted(members.values(), key=min) == [
        {-2, -1},
        set(range(120)),
        set(range(500, 560)),
    ]


@pytest.fixture
def weights(invent):
    edges = {
        (invent.choice([0, invent.randrange(45)]), invent.randrange(50))
        for _ in range(500)
    }
    edges |= {(node, 0) for node in range(40)}
    return {
        edge: invent.randrange(1, 9) for edge in sorted(edges) if edge[0] != edge[1]
    }


def make_edges_df(spark, weights):
    rows = [(*edge, weight) for edge, weight in weights.items()]
    return frame(spark, "source bigint, target bigint, weight bigint", rows)


def test_page_rank_with_hub_and_dangling_nodes(spark, weights):
    nodes = {node for edge in weights for node in edge}
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(3):
        dangling_mass = sum(scores[node] for node in nodes - set(out_weights))
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    assert_rows(graph.page_rank(make_edges_df(spark, weights), 3, 0.85), scores.items())


def test_each_directed_triangle_is_found_once(spark, weights):
    def get_cycle_edges(*nodes):
        return frozenset(itertools.pairwise([*nodes, nodes[0]]))

    cycles = {get_cycle_edges(*nodes) for nodes in itertools.permutations(range(50), 3)}
    expected = {
        cycle: sum(map(weights.get, cycle))
        for cycle in cycles
        if cycle <= weights.keys()
    }
    triangles = collect_rows(graph.directed_triangles(make_edges_df(spark, weights)))
    assert len(triangles) == len(expected) > 100
    assert {get_cycle_edges(*nodes): weight for *nodes, weight in triangles} == expected
