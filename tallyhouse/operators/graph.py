"""Graph algorithms on a `source`/`target` edge table that is skewed by a few hub nodes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import Lookup, rows_per_task
from tallyhouse.scratch import (
    apply_materialized_steps,
    materialize,
    materialize_with_metrics,
)

_ENDPOINT_COLUMNS = ("source", "target")


def degrees(edges: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return each `node` with its total `degree` and its out-degree as `outgoing`."""
    nodes = edges.select(
        *group_cols, F.posexplode(F.array(*_ENDPOINT_COLUMNS)).alias("end", "node")
    )
    return nodes.groupBy(*group_cols, "node").agg(
        F.count("*").alias("degree"), F.count_if(F.col("end") == 0).alias("outgoing")
    )


def _join_endpoint_values(
    edges: DataFrame, nodes: Lookup, value_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Join a node attribute to each edge as `source_<value_col>` and `target_<value_col>`."""
    joined = edges
    for endpoint in _ENDPOINT_COLUMNS:
        endpoint_value = F.col(value_col).alias(f"{endpoint}_{value_col}")
        lookup = nodes.select(
            *group_cols, F.col("node").alias(endpoint), endpoint_value
        )
        joined = lookup.attach(joined, [*group_cols, endpoint], "inner", sized_by=edges)
    return joined


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of an undirected graph with its connected `component`.

    Each iteration draws a new random node order, maps every node to the first of itself and its
    neighbours, and contracts the graph to these representatives. This removes a constant fraction
    of nodes on average, so even a long chain takes O(log n) iterations. See Bögeholz, Brand and
    Todor, "In-database connected component analysis" (2020).
    """
    mappings: list[Lookup] = []
    while True:
        edges, metrics = materialize_with_metrics(edges, edges=F.count("*"))
        if mappings and metrics["edges"] == 0:
            break
        mappings.append(Lookup.of(_choose_representatives(edges, seed=len(mappings))))
        low, high = (
            func("source_leader", "target_leader") for func in (F.least, F.greatest)
        )
        edges = (
            _join_endpoint_values(edges, mappings[-1], "leader")
            .where(low != high)
            .select(low.alias("source"), high.alias("target"))
            .distinct()
        )

    # Propagate the final representatives from the most contracted graph back to the original nodes.
    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.select(
            F.col("node").alias("leader"), F.col("leader").alias("final")
        )
        resolved = final_labels.attach(mapping.rows, ["leader"])
        labels = Lookup.of(
            resolved.select("node", F.coalesce("final", "leader").alias("leader"))
        )
    return labels.rows.withColumnRenamed("leader", "component")


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node: Column | str) -> Column:
        return F.xxhash64(F.lit(seed), node)

    candidate = F.when(
        hash_node("source") < hash_node("target"), F.col("source")
    ).otherwise(F.col("target"))
    return (
        edges.select(
            F.explode(F.array(*_ENDPOINT_COLUMNS)).alias("node"),
            candidate.alias("candidate"),
        )
        .groupBy("node")
        .agg(F.min_by("candidate", hash_node("candidate")).alias("leader"))
    )


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute a PageRank `score` per `node` in a fixed number of iterations, using edge `weight`.

    A dangling node's score is distributed evenly over all nodes. Edges are partitioned once and
    cached, with a hub's edges salted into several slices; each iteration shuffles only the scores.
    """
    edges = materialize(edges)
    capacity = rows_per_task(edges.sparkSession)
    endpoints = F.stack(F.lit(2), "source", "weight", "target", F.lit(None)).alias(
        "node", "weight"
    )
    nodes = Lookup.of(
        edges.select(endpoints)
        .groupBy("node")
        .agg(
            F.sum("weight").alias("sent"),
            F.ceil(F.count("weight") / capacity).alias("slices"),
        )
    )
    node_count = max(nodes.rows.count(), 1)
    transitions = (
        nodes.attach(edges.withColumnRenamed("source", "node"), ["node"], "inner")
        .select(
            "node",
            F.pmod(F.xxhash64("target"), "slices").alias("slice"),
            "target",
            (F.col("weight") / F.col("sent")).alias("share"),
        )
        .repartition("node", "slice")
        .persist()
    )

    zero_contributions = nodes.rows.select(
        "node", "slices", F.lit(0.0).alias("received")
    )
    exploded_salts = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))

    def update_scores(scores: DataFrame) -> DataFrame:
        sources = scores.where(F.col("slices") > 0).withColumn("slice", exploded_salts)
        contributions = transitions.join(
            sources.hint("shuffle_hash"), ["node", "slice"]
        ).select(
            F.col("target").alias("node"),
            (F.col("score") * F.col("share")).alias("received"),
        )
        totals, metrics = materialize_with_metrics(
            contributions.unionByName(zero_contributions, allowMissingColumns=True)
            .groupBy("node")
            .agg(F.max("slices").alias("slices"), F.sum("received").alias("received")),
            passed_on=F.sum("received"),
        )
        # The scores sum to 1, so any mass not propagated along an edge is distributed evenly.
        base_score = (1 - damping * (metrics["passed_on"] or 0.0)) / node_count
        return totals.withColumn("score", damping * F.col("received") + base_score)

    try:
        initial = zero_contributions.withColumn("score", F.lit(1 / node_count))
        return apply_materialized_steps(initial, [update_scores] * iterations).select(
            "node", "score"
        )
    finally:
        transitions.unpersist()


def directed_triangles(edges: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return each cycle `first` -> `second` -> `third` -> `first` once, with its total `weight`.

    Edges must be distinct and have no self-loops; `group_cols` splits them into independent graphs.

    Nodes are ranked by degree, and adjacency lists hold only higher-ranked neighbours. With m edges
    no list is longer than sqrt(2m), and a hub's is nearly empty. A cycle is found by intersecting
    the lists on the edge between its two lower-ranked nodes. Open paths are never generated.
    """
    edges = materialize(edges)
    # Source and sink nodes cannot be on a cycle, so their edges are dropped here.
    candidates = degrees(edges, group_cols).where(
        F.col("outgoing").between(1, F.col("degree") - 1)
    )
    target_ranks_higher = F.struct("source_degree", "source") < F.struct(
        "target_degree", "target"
    )
    ranked = materialize(
        _join_endpoint_values(
            edges, Lookup.of(candidates.drop("outgoing")), "degree", group_cols
        ).select(*edges.columns, target_ranks_higher.alias("rises"))
    )
    ascending = F.col("rises")

    def weight_map(neighbour: str, condition: Column) -> Column:
        return F.map_from_entries(
            F.collect_list(F.when(condition, F.struct(neighbour, "weight")))
        )

    lower_endpoint = F.when(ascending, F.col("source")).otherwise(F.col("target"))
    adjacency = Lookup.of(
        ranked.groupBy(*group_cols, lower_endpoint.alias("node")).agg(
            weight_map("target", ascending).alias("onward"),
            weight_map("source", ~ascending).alias("back"),
        )
    )
    joined = ranked
    for endpoint, map_col in (("target", "onward"), ("source", "back")):
        lookup = adjacency.select(*group_cols, F.col("node").alias(endpoint), map_col)
        joined = lookup.attach(
            joined,
            [*group_cols, endpoint],
            "inner",
            where=F.size(map_col) > 0,
            sized_by=ranked,
        )
    third = F.col("third")
    common_neighbours = F.array_intersect(F.map_keys("onward"), F.map_keys("back"))
    return joined.withColumn("third", F.explode(common_neighbours)).select(
        *group_cols,
        F.col("source").alias("first"),
        F.col("target").alias("second"),
        third,
        (F.col("weight") + F.col("onward")[third] + F.col("back")[third]).alias(
            "weight"
        ),
    )
