"""Money flow analyses. Each posting is a directed edge from its debit to its credit account."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import explode_date_range, is_in_dates
from tallyhouse.marts.legs import Valuation
from tallyhouse.operators import graph
from tallyhouse.operators.lookup import Lookup
from tallyhouse.periods import collect_distinct_dates
from tallyhouse.scratch import materialize


def transfers(postings: DataFrame) -> DataFrame:
    """Return postings between two different non-null accounts, adding `source` and `target`."""
    endpoints = {
        "source": F.col("debet_account_rk"),
        "target": F.col("credit_account_rk"),
    }
    return postings.withColumns(endpoints).where(F.col("source") != F.col("target"))


def _build_weighted_edges(postings: DataFrame, *group_cols: str) -> DataFrame:
    pairs = transfers(postings).groupBy(*group_cols, "source", "target")
    return pairs.agg(F.count("*").alias("weight"))


def find_related_groups(postings: DataFrame, max_degree: int = 50) -> DataFrame:
    """Find connected components of accounts linked by transfers in both directions.

    An account with more than `max_degree` such counterparties is treated as one of the bank's own
    hubs. Hubs and their edges are excluded, since they would merge all groups into one.
    """
    source, target = F.col("source"), F.col("target")
    edges = materialize(
        transfers(postings)
        .groupBy(
            F.least(source, target).alias("low"),
            F.greatest(source, target).alias("high"),
        )
        .agg((F.bool_or(source < target) & F.bool_or(source > target)).alias("mutual"))
        .where("mutual")
        .select(F.col("low").alias("source"), F.col("high").alias("target"))
    )
    hubs = Lookup.of(graph.degrees(edges).where(F.col("degree") > max_degree))
    for endpoint in ("source", "target"):
        edges = hubs.select(F.col("node").alias(endpoint)).attach(
            edges, [endpoint], "left_anti"
        )

    members = graph.connected_components(edges)
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    joined = Lookup.of(groups).attach(members, ["component"], "inner")
    return joined.select(F.col("node").alias("account_rk"), "group_id", "group_size")


def flow_rank(
    postings: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each account's PageRank, weighting edges by posting count. The scores sum to 1."""
    ranked = graph.page_rank(_build_weighted_edges(postings), iterations, damping)
    return ranked.withColumnRenamed("node", "account_rk")


def find_transfer_cycles(postings: DataFrame) -> DataFrame:
    """Find same-day transfer cycles of three accounts, rotated to start at the smallest key."""
    valid = postings.where(F.col("oper_date").isNotNull() & (F.col("debet_amount") > 0))
    cycles = graph.directed_triangles(
        _build_weighted_edges(valid, "oper_date"), ["oper_date"]
    )
    nodes = ["first", "second", "third"]
    aliases = ["account_a", "account_b", "account_c"]
    rotations = (
        F.struct(
            *(
                F.col(nodes[(start + i) % 3]).alias(name)
                for i, name in enumerate(aliases)
            )
        )
        for start in range(3)
    )
    return cycles.withColumn("circle", F.least(*rotations)).select(
        "oper_date", "circle.*", F.col("weight").alias("postings")
    )


def _receipts(postings: DataFrame) -> DataFrame:
    return transfers(postings).where(
        F.isnotnull("oper_date") & (F.col("credit_amount") > 0)
    )


def largest_receipts(
    postings: DataFrame, valuation: Valuation, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` accounts by largest single credit in roubles, with that credit's date."""
    largest = F.min(
        F.struct((-F.col("credit_amount_rub")).alias("smallness"), "oper_date")
    )
    return (
        valuation.valued_postings(_receipts(postings), sides=["credit"])
        .groupBy(F.col("target").alias("source_account_rk"))
        .agg(largest.alias("best"))
        .orderBy("best.smallness", "source_account_rk")
        .limit(top_n)
        .select("source_account_rk", F.col("best.oper_date").alias("start_date"))
    )


def trace_funds(
    postings: DataFrame, origins: DataFrame, max_hops: int = 4, max_days: int = 7
) -> DataFrame:
    """Find the accounts reachable from each `source_account_rk` and `start_date` in `origins`.

    Posting dates along a path must be non-decreasing and within `max_days` after the start. Later
    hops depend only on the earliest arrival at an account, so paths are never enumerated.
    """
    origin_keys = ["source_account_rk", "start_date"]
    initial_cols = {
        "source": F.col("source_account_rk"),
        "reached_on": F.col("start_date"),
    }
    frontier = Lookup.of(origins.withColumns(initial_cols))
    end_date = F.date_add("start_date", max_days)
    window_dates = frontier.rows.select(
        explode_date_range("start_date", end_date).alias("day")
    )
    edges = materialize(
        _receipts(postings)
        .where(is_in_dates("oper_date", collect_distinct_dates(window_dates, "day")))
        .select("source", "target", "oper_date")
        .distinct()
    )

    in_window = F.col("oper_date").between(F.col("reached_on"), end_date)
    arrivals = []
    for hops in range(1, max_hops + 1):
        frontier = Lookup.of(
            frontier.attach(edges, ["source"], "inner", where=in_window)
            .where(F.col("target") != F.col("source_account_rk"))
            .groupBy(*origin_keys, F.col("target").alias("source"))
            .agg(F.min("oper_date").alias("reached_on"))
        )
        arrivals.append(frontier.rows.withColumn("hops", F.lit(hops)))
    return (
        reduce(DataFrame.unionByName, arrivals)
        .groupBy("source_account_rk", F.col("source").alias("account_rk"), "start_date")
        .agg(F.min("hops").alias("hops"), F.min("reached_on").alias("first_date"))
    )
