"""An exact Jaccard self-join on word shingles, using partition-based filtering.

Shingles are hashed into a number of segments that depends on the size band. By the pigeonhole
principle, sets that differ in at most H shingles must agree on one of any H + 1 segments. A segment
counts twice if its one-deletion neighbourhood is also probed, and each set allocates its H + 1
probe steps to the cheapest posting lists. See Deng, Li, Wen and Feng, "An efficient partition based
method for exact set similarity joins" (2015).

Each stage prunes the input of the next without introducing false negatives:

1. Filter out documents with H + 1 unique segments, which cannot match. This is most of a corpus.
2. Deduplicate identical texts, keeping the smallest id.
3. Verify each text against its anchor, the most representative text with which it shares segments.
   Texts that match an anchor form its matched block (`close` is true) and need no pairwise
   comparison. The others form its unmatched block.
4. Filter out texts with H + 1 segments that occur only in their matched block, since they cannot
   match outside it.
5. Use each text's unique shingles to bound the size of its matches (`reach`). A heavily edited
   copy is then compared with few or none of the other copies.
6. Index the rest with their one-deletion neighbourhoods. Posting lists hold blocks rather than
   texts, so a large group of near duplicates is one entry. Each text (the probe side, `visitors`)
   is verified against the members of its candidate blocks (the build side, `hosts`) within its
   size bound, in tiles of bounded size. Large blocks are verified in rounds, skipping pairs that
   earlier rounds have already connected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    lengths_to_offsets,
    lengths_to_row_indices,
    slice_by_bytes,
)
from tallyhouse.llm.corpus import (
    deduplicate_by_id,
    set_default_arrow_batch_size,
    exclude_ids,
)
from tallyhouse.llm.shingles import (
    JaccardThreshold,
    label_bipartite_components,
    hash_shingle_sets,
    links_between,
    segment_signatures,
)
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.lookup import Lookup
from tallyhouse.scratch import materialize, materialize_with_cleanup
from tallyhouse.session import configure, get_shuffle_partitions

_SLICE_BYTES = 2 << 20
# Approximate maximum number of texts per tile side. Each side holds about `tile_shingles` shingles.
_TILE_TEXTS = 500
_FAMILY_KEYS = ["close", "anchor"]
# A block's build side is split into two groups: its core (known to be connected) and the rest.
_GROUP_KEYS = [*_FAMILY_KEYS, "core"]
_TILE_KEYS = [*_GROUP_KEYS, "visitor_part", "host_part"]
# Build-side texts verified in a large block's first round, and the growth factor per round.
_FIRST_HOSTS, _ROUND_GROWTH = 32, 8


def _compute_signatures(
    texts: DataFrame, similarity: JaccardThreshold, neighbours: bool
) -> DataFrame:
    """Replace `text` with one row per band: set `size`, probe budget (`steps`) and `signatures`.

    Without `neighbours`, only non-empty segments get a signature. With it, the signatures of all
    segments are followed by their one-deletion variants, and `segments` holds the segment index of
    each signature.
    """

    def generate_band_rows(row_index: int, hashes: np.ndarray) -> Iterator[tuple]:
        for band in similarity.bands(len(hashes)):
            signatures, sizes = segment_signatures(
                hashes, band, similarity.segment_count(band)
            )
            if neighbours:
                segment_ids = np.concatenate(
                    (np.arange(len(sizes)), lengths_to_row_indices(sizes))
                )
                signatures = np.concatenate(
                    (signatures, signatures.repeat(sizes) - hashes)
                )
            else:
                segment_ids = sizes[:0]
                signatures = signatures[sizes > 0]
            steps = similarity.max_difference(len(hashes), band) + 1
            yield row_index, len(hashes), band, steps, signatures.view(
                np.int64
            ), segment_ids

    def to_list_array(arrays: tuple[np.ndarray, ...]) -> pa.Array:
        return pa.ListArray.from_arrays(
            lengths_to_offsets([*map(len, arrays)]), np.concatenate(arrays)
        )

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], _SLICE_BYTES):
                shingle_sets = enumerate(
                    hash_shingle_sets(batch["text"][chunk], similarity.width)
                )
                if band_rows := [
                    row
                    for indexed_set in shingle_sets
                    for row in generate_band_rows(*indexed_set)
                ]:
                    row_indices, *scalar_columns, signatures, segment_ids = zip(
                        *band_rows
                    )
                    passthrough = (
                        batch[chunk]
                        .drop_columns("text")
                        .take(list(row_indices))
                        .columns
                    )
                    columns = [
                        *passthrough,
                        *map(pa.array, scalar_columns),
                        to_list_array(signatures),
                        to_list_array(segment_ids),
                    ]
                    yield pa.record_batch(columns, names=list(schema))
        pa.default_memory_pool().release_unused()

    schema = dict(texts.drop("text").dtypes) | dict.fromkeys(
        ("size", "band", "steps"), "long"
    )
    schema |= dict.fromkeys(("signatures", "segments"), "array<long>")
    return texts.mapInArrow(
        compute_batch_signatures,
        ", ".join(f"{name} {dtype}" for name, dtype in schema.items()),
    )


def _size_band(size: Column) -> Column:
    return F.length(F.bin(size))


def _filter_own_band(signatures: DataFrame) -> DataFrame:
    """Keep one row per text: the one for its own size band."""
    return signatures.where(F.col("band") == _size_band(F.col("size")))


def _prefilter_documents(
    documents: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """Count unique segments per document (`private`) and flag those that cannot match (`alone`).

    Documents with no unique segments are omitted.
    """
    # This is the largest shuffle of the join, so pack size, steps and band into a single long.
    packed = F.shiftleft("size", 37) + F.shiftleft("steps", 6) + F.col("band")
    size = F.shiftrightunsigned("view", 37).alias("size")
    steps = F.shiftright("view", 6).bitwiseAND(2**31 - 1)
    pruned_band_count = F.count_if(F.col("count") >= steps)
    band_count = (
        _size_band(F.col("size"))
        - _size_band(F.ceil(F.col("size") * similarity.percent / 100))
        + 1
    )
    return (
        _compute_signatures(documents, similarity, neighbours=False)
        .select(
            "doc_id", packed.alias("view"), F.explode("signatures").alias("signature")
        )
        .groupBy("signature")
        .agg(
            F.count("*").alias("holders"),
            *(F.min(c).alias(c) for c in ("doc_id", "view")),
        )
        .where(F.col("holders") == 1)
        .groupBy("doc_id", "view")
        .count()
        .groupBy("doc_id", size)
        .agg(F.sum("count").alias("private"), pruned_band_count.alias("proven_bands"))
        .withColumn("alone", F.col("proven_bands") == band_count)
    )


def _assign_anchors(postings: DataFrame) -> DataFrame:
    """Assign an `anchor` to each text that shares a signature with another.

    Each shared signature is represented by the text with the lowest outlier score (`oddness`). A
    text's anchor is the most frequent representative among its signatures.
    """
    representatives = (
        postings.groupBy("signature")
        .agg(
            F.min_by("doc_id", "oddness").alias("anchor"), F.count("*").alias("holders")
        )
        .where(F.col("holders") > 1)
    )
    return (
        postings.join(representatives, "signature")
        .groupBy("doc_id", "anchor")
        .count()
        .groupBy("doc_id")
        .agg(F.max_by("anchor", F.struct("count", "anchor")).alias("anchor"))
    )


def _partition_into_tiles(
    visitors: DataFrame, hosts: DataFrame, tile: int
) -> DataFrame:
    """Split both sides of each block into partitions of about `tile` shingles and pair them.

    The build side is ordered by ascending `size` and the probe side by descending `reach`. A text's
    candidates are then a prefix of the other side, so it is replicated only to those partitions.
    """
    is_probe, load = F.col("visits"), F.col("load")
    both_sides = visitors.withColumns(
        {"visits": F.lit(True), "level": F.col("reach")}
    ).unionByName(hosts.withColumns({"visits": F.lit(False), "level": F.col("size")}))

    def cumulative_load(
        side_filter: Column, sort_order: Callable[[str], Column]
    ) -> Column:
        # The window stays small: a block has one row per size, regardless of its text count.
        level_window = Window.partitionBy(*_GROUP_KEYS).orderBy(
            sort_order("level"), sort_order("visits")
        )
        return F.sum(F.when(side_filter, load)).over(level_window)

    def assign_partitions(is_own_side: Column, end_col: str) -> Column:
        last_offset = F.col(end_col) - 1
        own_partition = F.array(
            F.floor((last_offset - F.pmod(F.xxhash64("doc_id"), load)) / tile)
        )
        prefix_partitions = F.sequence(F.lit(0), F.floor(last_offset / tile))
        return F.explode(
            F.when(is_own_side, own_partition).otherwise(prefix_partitions)
        )

    offsets = (
        both_sides.groupBy(*_GROUP_KEYS, "level", "visits")
        .agg(F.sum(F.greatest("size", F.lit(tile // _TILE_TEXTS))).alias("load"))
        .withColumns(
            {
                "visitors_end": cumulative_load(is_probe, F.desc),
                "hosts_end": cumulative_load(~is_probe, F.asc),
            }
        )
    )
    return (
        Lookup.of(offsets.dropna())
        .attach(both_sides, [*_GROUP_KEYS, "level", "visits"], "inner")
        .withColumn("visitor_part", assign_partitions(is_probe, "visitors_end"))
        .withColumn("host_part", assign_partitions(~is_probe, "hosts_end"))
        .select(*_TILE_KEYS, "visits", "doc_id")
    )


def _verify_candidates(
    visitors: DataFrame,
    hosts: DataFrame,
    texts: DataFrame,
    similarity: JaccardThreshold,
    tile: int,
) -> DataFrame:
    """Compare the probe and build sides of each group. Both have `doc_id`, `size` and `reach`.

    Each tile emits edges from `source` to `target` that connect its matching texts, at most one
    per text.
    """

    def verify_tile(table: pa.Table) -> pa.Table:
        table = table.sort_by("visits")
        ids = table["doc_id"].to_numpy()
        build_count = len(table) - table["visits"].to_numpy().sum()
        matches = links_between(table["text"].combine_chunks(), build_count, similarity)
        targets = ids[label_bipartite_components(matches)]
        return pa.table(
            {"source": ids[ids != targets], "target": targets[ids != targets]}
        )

    return (
        _partition_into_tiles(visitors, hosts, tile)
        .join(texts.select("doc_id", "text"), "doc_id")
        .repartition(get_shuffle_partitions(texts.sparkSession), *_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        .applyInArrow(verify_tile, "source long, target long")
    )


def _with_component(
    rows: DataFrame, components: Lookup, node_col: str, name: str
) -> DataFrame:
    """Set column `name` to the component of `node_col`. Isolated nodes use their own id."""
    labels = components.select(
        F.col("node").alias(node_col), F.col("component").alias("label")
    )
    return (
        labels.attach(rows, [node_col])
        .withColumn(name, F.coalesce("label", node_col))
        .drop("label")
    )


def _merged(components: Lookup, edges: DataFrame) -> Lookup:
    """Merge new edges into the components, first contracting each existing component to a node."""
    for endpoint in ("source", "target"):
        edges = _with_component(edges, components, endpoint, endpoint)
    merged = Lookup.of(connected_components(edges.where("source <> target").distinct()))
    relabelled = _with_component(components.rows, merged, "component", "component")
    return Lookup.of(
        relabelled.union(components.attach(merged.rows, ["node"], "left_anti"))
    )


def _filter_unconnected(
    visitors: DataFrame, hosts: DataFrame, components: Lookup
) -> tuple[DataFrame, DataFrame]:
    """Add the `core` join key to both sides so that pairs within a block's core are skipped.

    The core is the most frequent component on the block's build side.
    """
    visitors, hosts = (
        _with_component(side, components, "doc_id", "component")
        for side in (visitors, hosts)
    )
    core_components = Lookup.of(
        hosts.groupBy(*_FAMILY_KEYS, "component")
        .count()
        .groupBy(*_FAMILY_KEYS)
        .agg(F.max_by("component", "count").alias("commonest"))
    )
    in_core = F.col("component") == F.col("commonest")
    groups_to_probe = F.explode(
        F.when(in_core, F.lit([False])).otherwise(F.lit([False, True]))
    )
    return (
        materialize(
            core_components.attach(visitors, _FAMILY_KEYS, "inner").withColumn(
                "core", groups_to_probe
            )
        ),
        materialize(
            core_components.attach(hosts, _FAMILY_KEYS, "inner").withColumn(
                "core", in_core
            )
        ),
    )


def _count_join_sides(
    visitors: DataFrame, hosts: DataFrame, keys: list[str]
) -> DataFrame:
    def count_by_key(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.count("*").cast("double").alias(name))

    return count_by_key(visitors, "visitors").join(count_by_key(hosts, "hosts"), keys)


def _verify_in_rounds(
    visitors: DataFrame,
    hosts: DataFrame,
    edges: DataFrame,
    texts: DataFrame,
    similarity: JaccardThreshold,
    tile: int,
) -> DataFrame:
    """Verify candidates in rounds and return the components formed by `edges` and new matches."""
    pair_count = F.col("visitors") * F.col("hosts")
    position = F.col("turn")
    is_large_block = F.least("hosts", "visitors") > 2 * _FIRST_HOSTS
    large_blocks = Lookup.of(
        _count_join_sides(visitors, hosts, _FAMILY_KEYS).where(is_large_block)
    )
    hashed_position = F.zeroifnull(
        F.pmod(F.hash("doc_id"), F.col("hosts").cast("long"))
    )
    hosts = large_blocks.attach(hosts, _FAMILY_KEYS).select(
        *hosts.columns, hashed_position.alias("turn")
    )
    verify = partial(_verify_candidates, texts=texts, similarity=similarity, tile=tile)

    cutoff = _FIRST_HOSTS
    sides = (visitors, hosts.where(position < cutoff).drop("turn"))
    edges = edges.union(
        verify(*(side.withColumn("core", F.lit(False)) for side in sides))
    )
    if large_blocks.was_empty:
        return connected_components(edges)
    components = Lookup.of(connected_components(edges))
    max_build_count, total_probe_count = large_blocks.rows.agg(
        F.max("hosts"), F.sum("visitors")
    ).first()
    while cutoff < max_build_count:
        pending_probe, pending_build = _filter_unconnected(
            visitors, hosts.where(position >= cutoff), components
        )
        (remaining_pairs,) = (
            _count_join_sides(pending_probe, pending_build, _GROUP_KEYS)
            .agg(F.sum(pair_count))
            .first()
        )
        if not remaining_pairs:
            break
        # Finish in one round once the remaining pairs cost no more than all previous rounds.
        cutoff = (
            max_build_count
            if remaining_pairs <= total_probe_count * cutoff
            else cutoff * _ROUND_GROWTH
        )
        new_edges = materialize(
            verify(pending_probe, pending_build.where(position < cutoff).drop("turn"))
        )
        if not new_edges.isEmpty():
            components = _merged(components, new_edges)
    return components.rows


def _with_max_match_size(
    members: DataFrame, texts: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """Keep the members that could match another and add the maximum size of a match as `reach`.

    A match requires (100 + percent) * overlap >= percent * (size + other size), and a shingle that
    is unique to one member never contributes to the overlap.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], _SLICE_BYTES):
                shingle_sets = list(
                    hash_shingle_sets(batch["text"][chunk], similarity.width)
                )
                doc_ids = batch["doc_id"][chunk].take(
                    lengths_to_row_indices([*map(len, shingle_sets)])
                )
                shingles = np.concatenate(shingle_sets).view(np.int64)
                yield pa.record_batch({"doc_id": doc_ids, "shingle": shingles})

    unique_shingle_counts = (
        texts.join(members, "doc_id", "left_semi")
        .select("doc_id", "text")
        .mapInArrow(explode_shingles, "doc_id long, shingle long")
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
        .where(F.col("holders") == 1)
        .groupBy("doc_id")
        .count()
    )
    size, percent = F.col("size"), similarity.percent
    max_overlap = size - F.zeroifnull("count")
    return (
        members.join(unique_shingle_counts, "doc_id", "left")
        .where(100 * max_overlap >= percent * size)
        .withColumn("reach", F.floor(max_overlap * (100 + percent) / percent) - size)
        .drop("count")
    )


def _find_unresolved_texts(members: DataFrame) -> DataFrame:
    """Find texts that, in some band, share enough signatures to match outside their component."""
    slack = (F.size("signatures") - F.col("steps")).alias("spare")
    postings = members.select(
        "doc_id", "band", "circle", slack, F.explode("signatures").alias("signature")
    )
    cross_component_signatures = (
        postings.groupBy("signature")
        .agg((F.min("circle") < F.max("circle")).alias("mixed"))
        .where("mixed")
    )
    exceeding_slack = (
        postings.join(cross_component_signatures, "signature")
        .groupBy("doc_id", "band", "spare")
        .count()
        .where(F.col("count") > F.col("spare"))
    )
    return (
        exceeding_slack.select("doc_id")
        .union(members.where(slack < 0).select("doc_id"))
        .distinct()
    )


def _allocate_probes(signatures: DataFrame, percent: int) -> DataFrame:
    """Return the candidate blocks found by each text's `steps` cheapest index probes.

    The first step in a segment finds identical subsets. The second finds those with one shingle
    more or fewer. A posting list costs one per block, plus a logarithmic term for the number of
    texts in an unmatched block.
    """
    entries = signatures.select(
        *(
            name
            for name in signatures.columns
            if name not in ("signatures", "segments")
        ),
        F.posexplode(F.arrays_zip("signatures", "segments")).alias("place", "entry"),
    ).withColumn("segment", F.col("entry.segments"))
    is_full_segment = F.col("place") == F.col("segment")
    # One-deletion variants are indexed under the bitwise complement of their signature.
    exact_key = F.col("entry.signatures")
    deletion_key = F.bitwise_not("entry.signatures")
    index_key = F.when(is_full_segment, exact_key).otherwise(deletion_key).alias("key")
    inverted_index = materialize(
        entries.groupBy(index_key, *_FAMILY_KEYS).agg(
            F.when(F.col("close"), 1).otherwise(F.count("*")).alias("circles"),
            F.max("size").alias("largest"),
        )
    )
    costs = inverted_index.groupBy("key").agg(
        F.sum(F.length(F.bin("circles"))).alias("cost")
    )

    is_first_step = F.col("first")
    cost = F.col("cost")
    probe_keys = F.when(is_full_segment, F.array(exact_key, deletion_key)).otherwise(
        F.array(exact_key)
    )
    probes = (
        entries.withColumn("key", F.explode(probe_keys))
        .withColumn("first", is_full_segment & (F.col("key") == exact_key))
        .select("doc_id", "band", "segment", "key", "first")
        .join(costs, "key")
        # The first step always yields a self-match, so exclude it from the cost.
        .withColumn("cost", cost - is_first_step.cast("long"))
    )
    first_cost, second_cost = (
        F.sum(F.when(in_step, cost).otherwise(0))
        for in_step in (is_first_step, ~is_first_step)
    )

    def build_option(step_cost: Column, step: int, in_step: Column) -> Column:
        matched_keys = F.collect_list(F.when(in_step & (cost > 0), F.col("key")))
        return F.struct(
            step_cost.alias("price"),
            F.lit(step).alias("step"),
            matched_keys.alias("keys"),
        )

    # The second step costs at least as much as the first, so it is never selected before it.
    options = F.array(
        build_option(first_cost, 1, is_first_step),
        build_option(F.greatest(first_cost, second_cost), 2, ~is_first_step),
    )
    cost_window = Window.partitionBy("doc_id", "band").orderBy(
        "price", "step", "segment"
    )
    block_key = F.struct(*_FAMILY_KEYS).alias("own_family")
    selected_probes = (
        probes.repartition("doc_id", "band")
        .groupBy("doc_id", "band", "segment")
        .agg(options.alias("options"))
        .select("doc_id", "band", "segment", F.inline("options"))
        .withColumn("rank", F.row_number().over(cost_window))
        .join(
            signatures.select("doc_id", "band", "size", "steps", block_key),
            ["doc_id", "band"],
        )
        .where(F.col("rank") <= F.col("steps"))
        .select("doc_id", "size", "own_family", "rank", F.explode("keys").alias("key"))
    )
    # Candidate pairs are symmetric, so probe only from the block with the smaller key.
    probe_block = F.col("own_family")
    build_block = F.struct(*_FAMILY_KEYS)
    # The budget covers the largest possible match. Smaller candidates need only the earlier steps.
    scaled_max_difference = (F.col("size") + F.col("largest")) * (100 - percent)
    return (
        selected_probes.join(inverted_index, "key")
        .where((F.col("rank") - 1) * (100 + percent) <= scaled_max_difference)
        .where(
            (probe_block < build_block)
            | ((probe_block == build_block) & ~F.col("close"))
        )
        .select("doc_id", "size", *_FAMILY_KEYS)
        .distinct()
    )


def _find_connected_components(
    texts: DataFrame, signatures: DataFrame, similarity: JaccardThreshold, tile: int
) -> DataFrame:
    """Return the connected `component` of each text (`node`) that has at least one match."""
    spark = texts.sparkSession
    outlier_score = (F.col("oddness") / F.col("size")).alias("oddness")
    postings = signatures.select(
        "doc_id", outlier_score, F.explode("signatures").alias("signature")
    )
    with_anchors = materialize(
        _filter_own_band(signatures)
        .select("doc_id", "size")
        .join(_assign_anchors(postings), "doc_id", "left")
        .withColumn("anchor", F.coalesce("anchor", "doc_id"))
        .withColumns({"close": F.lit(True), "core": F.lit(False)})
        .withColumn("reach", F.floor(F.col("size") * 100 / similarity.percent))
    )
    anchor_probes = with_anchors.where(F.col("anchor") != F.col("doc_id"))
    anchor_candidates = with_anchors.withColumn("anchor", F.col("doc_id"))
    anchor_edges = materialize(
        _verify_candidates(anchor_probes, anchor_candidates, texts, similarity, tile)
    )

    matches_anchor = F.col("target").isNotNull() | (F.col("anchor") == F.col("doc_id"))
    blocks = (
        with_anchors.join(
            anchor_edges.withColumnRenamed("source", "doc_id"), "doc_id", "left"
        ).select("doc_id", "size", "anchor", matches_anchor.alias("close"))
        # `circle` is the component known so far: a matched block or a single unmatched text.
        .withColumn(
            "circle", F.when(F.col("close"), F.col("anchor")).otherwise(F.col("doc_id"))
        )
    )
    members = signatures.join(blocks.select("doc_id", "circle"), "doc_id")
    unresolved = materialize(
        blocks.drop("circle").join(_find_unresolved_texts(members), "doc_id")
    )
    candidates = materialize(_with_max_match_size(unresolved, texts, similarity))

    def find_candidate_blocks() -> DataFrame:
        candidate_texts = texts.join(candidates, "doc_id").select(
            "doc_id", *_FAMILY_KEYS, "text"
        )
        neighbour_signatures = materialize(
            _compute_signatures(candidate_texts, similarity, neighbours=True)
        )
        return _allocate_probes(neighbour_signatures, similarity.percent)

    probes = materialize_with_cleanup(spark, find_candidate_blocks).join(
        candidates.select("doc_id", "reach"), "doc_id"
    )
    return _verify_in_rounds(probes, candidates, anchor_edges, texts, similarity, tile)


def _build_clusters(
    documents: DataFrame, similarity: JaccardThreshold, tile: int
) -> DataFrame:
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    prefiltered = materialize(
        documents.select("doc_id")
        .join(_prefilter_documents(documents, similarity), "doc_id", "left")
        .fillna({"alone": False, "private": 0})
    )
    candidates = Lookup.of(
        prefiltered.where(~F.col("alone")).select("doc_id", "private")
    )
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")
    hashed_documents = materialize(
        candidates.attach(documents, ["doc_id"], "inner").select("*", digest)
    )

    # The most representative text has the fewest unique segments and the most exact duplicates.
    tie_break = 1 + F.pmod(F.xxhash64("digest"), F.lit(2**30)) / 2**45
    outlier_score = (F.min("private") + 1) * tie_break / F.count("*")
    texts = materialize(
        hashed_documents.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            outlier_score.alias("oddness"),
            F.first("text").alias("text"),
        )
    )
    signatures = materialize(_compute_signatures(texts, similarity, neighbours=False))
    components = _find_connected_components(texts, signatures, similarity, tile)
    min_ids = Lookup.of(
        components.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    labels = min_ids.attach(components, ["component"]).withColumnRenamed(
        "node", "doc_id"
    )
    clusters_by_digest = Lookup.of(
        _filter_own_band(signatures)
        .join(labels, "doc_id", "left")
        .select("digest", "size", F.coalesce("smallest", "doc_id").alias("smallest"))
    )
    clustered = clusters_by_digest.attach(
        hashed_documents.select("doc_id", "digest"), ["digest"]
    )
    return clustered.unionByName(
        prefiltered.where("alone"), allowMissingColumns=True
    ).select(
        "doc_id",
        F.coalesce("size", F.lit(0)).alias("n_shingles"),
        F.coalesce("smallest", "doc_id").alias("component_id"),
    )


def cluster_near_duplicates(
    documents: DataFrame,
    similarity: JaccardThreshold = JaccardThreshold(),
    tile_shingles: int = 500_000,
) -> DataFrame:
    """Return each `doc_id` with `n_shingles` and `component_id`, the smallest id in its cluster.

    Reads only the integer `doc_id` and the full `text`. A text that is null or has no words has no
    shingles and matches nothing, not even an identical text. The threshold is inclusive. Rows with
    a null id are dropped, and duplicate ids are resolved by keeping the greatest text. Empty input
    returns no rows. `tile_shingles` controls the amount of work per task and does not affect the
    result.
    """
    spark = configure(documents.sparkSession)
    set_default_arrow_batch_size(spark)
    documents = deduplicate_by_id(documents.select("doc_id", "text"), "doc_id", "text")
    return materialize_with_cleanup(
        spark, lambda: _build_clusters(documents, similarity, tile_shingles)
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: JaccardThreshold = JaccardThreshold()
) -> DataFrame:
    """Keep the lowest-id document of each `cluster_near_duplicates` cluster, with all columns."""
    documents = deduplicate_by_id(documents, "doc_id", "text")
    clusters = cluster_near_duplicates(documents, similarity)
    return exclude_ids(
        documents, clusters.where(F.col("doc_id") != F.col("component_id")), "doc_id"
    )
