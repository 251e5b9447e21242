"""Exact pairwise comparison within buckets of any size, and clustering of the resulting matches.

The similarity joins operate on *nodes*: distinct sets or vectors, each representing all rows with
that value. A large bucket of nodes is split into blocks, and each pair of blocks forms a *tile* that
one task compares as a matrix. A tile emits one row per matched node, never the individual pairs.

A *core* is a set of nodes within half the distance threshold of one point. By the triangle inequality
they all match each other, so their matches are counted without comparing them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulcro.llm.batches import (
    lengths_to_offsets,
    find_run_offsets,
    flatten_list_array,
    align_batches_to_groups,
)
from pulcro.llm.frames import unnest_rows, join_key_attributes
from pulcro.llm.workers import prepare_workers
from pulcro.operators.graph import connected_components
from pulcro.operators.lookup import join_lookup
from pulcro.session import materialize
from pulcro.settings import Setting

# Target block size: this many nodes, or this many set elements or vector components, whichever is reached first.
NODES_PER_BLOCK = Setting("spark.pulcro.nodesPerBlock", 2048)
_VALUES_PER_BLOCK = 1 << 20
_DENSE_CELLS = 1 << 22

TILE_SORT_COLUMNS = ("bucket", "tile", "side", "node")

# Takes a batch and returns a function that computes the boolean match matrix for two of its row ranges.
MatcherFactory = Callable[[pa.RecordBatch], Callable[[slice, slice], np.ndarray]]


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    sort_columns: Sequence[str],
    func: Callable[[pa.RecordBatch, list[slice]], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups. Groups must be bounded in size.

    Unlike ``applyInArrow``, this avoids a JVM-to-Python round trip per group.
    """
    prepare_workers(rows.sparkSession)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            func(batch, groups)
            for batch, groups in align_batches_to_groups(batches, keys)
        )

    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys, *sort_columns)
        .mapInArrow(map_partition, schema)
    )


def collapse_exact_duplicates(rows: DataFrame, *shared_columns: str) -> DataFrame:
    """Deduplicate rows into one ``node`` per non-null ``key``.

    Each node has its row count as ``n_rows``, its minimum ``identity`` as ``first``, and the ``shared_columns``.
    """
    deduplicated = (
        rows.where("key IS NOT NULL")
        .groupBy("key")
        .agg(
            F.min("identity").alias("first"),
            F.expr("count(*) AS n_rows"),
            *(F.first(name).alias(name) for name in shared_columns),
        )
    )
    return materialize(deduplicated.withColumn("node", F.monotonically_increasing_id()))


def find_shared_buckets(members: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the ``members`` (``bucket``, ``node``, ``size``) of multi-node buckets, with bucket statistics.

    Adds ``n_nodes``, ``n_blocks`` and ``name``, a fingerprint that is equal for buckets with the same members.
    """
    bucket_stats = members.groupBy("bucket").agg(
        F.expr("count(*) AS n_nodes"),
        _required_block_count(members.sparkSession),
        F.expr("bit_xor(xxhash64(node)) AS name"),
        *extra_aggs,
    )
    return join_lookup(
        members,
        bucket_stats.where("n_nodes > 1"),
        ["bucket"],
        weight="n_nodes",
        spread_by=["node"],
        how="inner",
    )


def buckets_per_node(shared_buckets: DataFrame) -> DataFrame:
    """Collect each ``node``'s ``buckets`` from :func:`find_shared_buckets`, merging buckets with the same members."""
    return shared_buckets.groupBy("node").agg(
        F.expr("collect_set(struct(name AS bucket, n_blocks)) AS buckets")
    )


def earlier_buckets() -> Column:
    """Select a node's ``buckets`` that sort before ``bucket``. A pair is counted only in its first shared bucket."""
    return F.expr("filter(buckets.bucket, other -> other < bucket) AS earlier")


def assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to every ``tile`` of its block. ``side`` is 0 in a single-block tile, else -1 or 1."""
    return _replicate_to_tiles(
        members.withColumns({"first_block": F.lit(0), "blocks_met": F.col("n_blocks")})
    )


def assign_tiles_with_cores(members: DataFrame) -> DataFrame:
    """Like :func:`assign_tiles`, for members with a ``size`` and a nullable ``core``.

    Each bucket's largest core is assigned to its last blocks, which are never compared with each other.
    """
    core_stats = members.groupBy("bucket", "core").agg(
        F.expr("count(*) AS n_nodes"), _required_block_count(members.sparkSession)
    )
    layout = core_stats.selectExpr(
        "*",
        "sum(n_blocks) OVER (PARTITION BY bucket ORDER BY core IS NOT NULL, n_nodes, core) - n_blocks AS first_block",
        "sum(n_blocks) OVER (PARTITION BY bucket) AS total",
    )
    is_last_core = "core IS NOT NULL AND first_block + n_blocks = total"
    layout = layout.withColumn(
        "blocks_met", F.expr(f"IF({is_last_core}, first_block, total)")
    ).drop("total")
    return _replicate_to_tiles(
        join_lookup(
            members, layout, ["bucket", "core"], weight="n_nodes", spread_by=["node"]
        ).drop("n_nodes")
    )


def assign_bipartite_tiles(members: DataFrame) -> DataFrame:
    """Like :func:`assign_tiles`, for members with a ``size`` and a ``side`` of -1 or 1. Pairs opposite sides only."""
    side_stats = members.groupBy("bucket", "side").agg(
        F.expr("count(*) AS n_nodes"), _required_block_count(members.sparkSession)
    )
    side_stats = side_stats.selectExpr(
        "*", "sum(n_blocks) OVER (PARTITION BY bucket) - n_blocks AS blocks_met"
    )
    joined = join_lookup(
        members, side_stats, ["bucket", "side"], weight="n_nodes", spread_by=["node"]
    )
    block_pairs = joined.where("blocks_met > 0").selectExpr(
        "*",
        "pmod(xxhash64(node), n_blocks) AS own",
        "explode(sequence(0L, blocks_met - 1)) AS other",
    )
    tile = F.expr(
        "IF(side < 0, shiftleft(own, 32) + other, shiftleft(other, 32) + own) AS tile"
    )
    return block_pairs.select(*members.columns, tile)


def build_core_edges(nodes: DataFrame) -> DataFrame:
    """Return the edges (``node``, ``n_links``, ``target``) for the matches guaranteed by a shared ``core``."""
    members = nodes.where("core IS NOT NULL").select("node", "n_rows", "core")
    core_stats = members.groupBy("core").agg(
        F.expr("count(*) AS n_nodes"),
        F.expr("sum(n_rows) AS core_rows"),
        F.expr("min(node) AS target"),
    )
    joined = join_lookup(
        members, core_stats, ["core"], weight="n_nodes", spread_by=["node"]
    )
    return joined.selectExpr("node", "core_rows - n_rows AS n_links", "target")


def compare_tiles(tiles: DataFrame, comparer: MatcherFactory) -> DataFrame:
    """Compare the two sides of every tile.

    Returns ``bucket``, ``tile``, ``side`` and ``node`` for each matched member, with ``n_links``, the sum
    of its neighbours' ``n_rows``, and ``target``, the first node of its connected component in the tile.
    If an ``earlier`` column is present, pairs that share one of those buckets are excluded.
    """

    def compare_batch(batch: pa.RecordBatch, groups: list[slice]) -> pa.RecordBatch:
        matcher = comparer(batch)
        sides = batch["side"].to_numpy()
        weights = batch["n_rows"].to_numpy()
        earlier = (
            flatten_list_array(batch["earlier"])
            if "earlier" in batch.schema.names
            else None
        )
        n_links = np.zeros(len(batch), np.int64)
        targets = np.arange(len(batch))
        for tile in groups:
            left, right = _split_tile_sides(tile, sides)
            if left.start == left.stop or right.start == right.stop:
                continue
            matches = matcher(left, right)
            if left == right:
                matches = np.triu(matches, 1)
            if matches.any() and earlier:
                matches &= compute_intersection_sizes(*earlier, left, right) == 0
            if matches.any():
                n_links[left] += matches @ weights[right]
                n_links[right] += weights[left] @ matches
                targets[tile] = tile.start + _find_tile_roots(
                    matches, right.start - left.start
                )
        has_match = n_links > 0
        summary = batch.select(TILE_SORT_COLUMNS).append_column(
            "n_links", pa.array(n_links)
        )
        return summary.append_column("target", batch["node"].take(targets)).filter(
            has_match
        )

    schema = "bucket bigint, tile bigint, side int, node bigint, n_links bigint, target bigint"
    return map_groups(
        tiles, TILE_SORT_COLUMNS[:2], TILE_SORT_COLUMNS[2:], compare_batch, schema
    )


def assign_clusters(
    rows: DataFrame, nodes: DataFrame, *edge_dfs: DataFrame
) -> DataFrame:
    """Return each row's ``identity``, its match count ``n_links``, and its cluster's minimum identity as ``leader``.

    ``nodes`` is the result of :func:`collapse_exact_duplicates` on these rows, and ``edge_dfs``
    come from :func:`compare_tiles` and :func:`build_core_edges`.
    """
    edges = materialize(
        reduce(
            DataFrame.union, (df.select("node", "n_links", "target") for df in edge_dfs)
        )
    )
    degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    matched_nodes = nodes.join(
        degrees.join(connected_components(edges), "node"), "node", "left"
    ).selectExpr(
        "node",
        "key",
        "n_rows",
        "first",
        "nvl(n_links, 0) + n_rows - 1 AS n_links",
        "nvl(root, node) AS root",
    )
    matched_nodes = materialize(matched_nodes.where("n_links > 0"))
    clusters = matched_nodes.groupBy("root").agg(
        F.min("first").alias("leader"), F.expr("count(*) AS n_nodes")
    )
    clustered = join_lookup(
        matched_nodes, clusters, ["root"], weight="n_nodes", spread_by=["node"]
    )
    joined = join_key_attributes(
        rows.select("identity", "key"),
        F.col("key"),
        clustered.select("key", "n_rows", "n_links", "leader"),
    )
    return unnest_rows(
        joined,
        n_links=F.expr("nvl(n_links, 0)"),
        leader=F.expr("nvl(leader, row.identity)"),
    ).drop("key")


def compute_intersection_sizes(
    values: np.ndarray, offsets: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Return the pairwise intersection sizes of the sets in ``left`` and ``right``.

    ``right`` must equal or directly follow ``left``. A set's intersection with itself is not computed.
    """
    bounds = offsets[left.start : right.stop + 1]
    n_sets = len(bounds) - 1
    n_left = left.stop - left.start
    right_offset = right.start - left.start
    elements = values[bounds[0] : bounds[-1]]
    order = elements.argsort()
    counts = np.diff(find_run_offsets(elements[order]))
    set_indices = np.repeat(np.arange(n_sets), np.diff(bounds))[
        order[np.repeat(counts > 1, counts)]
    ]
    counts = counts[counts > 1]
    starts = lengths_to_offsets(counts)
    chunk_size = max(1, _DENSE_CELLS // n_sets)
    intersections = np.zeros((n_left, n_sets - right_offset), np.int32)
    for low in range(0, len(counts), chunk_size):
        high = min(low + chunk_size, len(counts))
        incidence = np.zeros((n_sets, high - low), np.float32)
        incidence[
            set_indices[starts[low] : starts[high]],
            np.repeat(np.arange(high - low), counts[low:high]),
        ] = 1
        intersections += (incidence[:n_left] @ incidence[right_offset:].T).astype(
            np.int32
        )
    return intersections


def meets_jaccard_threshold(
    values: np.ndarray, offsets: np.ndarray, left: slice, right: slice, threshold: float
) -> np.ndarray:
    """Mark the pairs of non-empty sets from ``left`` and ``right`` with Jaccard similarity of at least ``threshold``."""
    left_sizes, right_sizes = (
        np.diff(offsets[side.start : side.stop + 1]).astype(np.int32)
        for side in (left, right)
    )
    intersections = compute_intersection_sizes(values, offsets, left, right)
    return (
        intersections / (left_sizes[:, None] + right_sizes - intersections) >= threshold
    )


def union_components(
    roots: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Merge the components in ``roots`` along edges (``first``, ``second``). Each root is its component's minimum."""
    while (roots_differ := roots[first] != roots[second]).any():
        first = roots[first[roots_differ]]
        second = roots[second[roots_differ]]
        np.minimum.at(roots, np.maximum(first, second), np.minimum(first, second))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _required_block_count(spark: SparkSession) -> Column:
    by_nodes = f"count(*) / {NODES_PER_BLOCK.of(spark)}"
    by_values = f"sum(size) / {_VALUES_PER_BLOCK}"
    return F.expr(
        f"least(count(*), ceil(greatest({by_nodes}, {by_values}))) AS n_blocks"
    )


def _replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Hash each member into one of ``n_blocks`` from ``first_block``, and pair it with the first ``blocks_met`` blocks."""
    block_pairs = members.where("blocks_met > 0").selectExpr(
        "*",
        "first_block + pmod(xxhash64(node), n_blocks) AS own",
        "explode(sequence(0L, blocks_met - 1)) AS other",
    )
    tiles = block_pairs.selectExpr(
        "*",
        "shiftleft(least(own, other), 32) + greatest(own, other) AS tile",
        "int(sign(own - other)) AS side",
    )
    return tiles.drop("own", "other", "n_blocks", "first_block", "blocks_met")


def _split_tile_sides(tile: slice, sides: np.ndarray) -> tuple[slice, slice]:
    if sides[tile.start] == 0:
        return tile, tile
    split_index = tile.start + int(np.searchsorted(sides[tile], 0))
    return slice(tile.start, split_index), slice(split_index, tile.stop)


def _find_tile_roots(matches: np.ndarray, right_offset: int) -> np.ndarray:
    """Find component roots by merging along one edge per row and column until no edge spans two components."""
    roots = np.arange(right_offset + matches.shape[1])
    while matches.any():
        rows = np.flatnonzero(matches.any(axis=1))
        columns = np.flatnonzero(matches.any(axis=0))
        roots = union_components(
            roots, rows, matches.argmax(axis=1)[rows] + right_offset
        )
        roots = union_components(
            roots, matches.argmax(axis=0)[columns], columns + right_offset
        )
        matches = matches & (roots[: len(matches), None] != roots[right_offset:])
    return roots
