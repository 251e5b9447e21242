"""Jaccard similarity self-join on word shingles using Chosen Path (Christiani, Pagh and Sivertsen, 2018).

Each set is represented by a MinHash signature. A run buckets all sets on a few randomly chosen
MinHash values, then recursively splits each bucket until it is small or its members are too
similar for another split to separate them. These leaf buckets are compared by brute force: first
by signature, then by exact Jaccard similarity for the candidates. Runs are added until the
false-negative probability, computed from the depths they reached, is low enough.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from pulcro.functions.columns import ColumnOrName, as_column
from pulcro.llm import tiles
from pulcro.llm.batches import (
    to_list_array,
    iter_indexed_slices,
    lengths_to_offsets,
    iter_slices,
    split,
    flatten_list_array,
)
from pulcro.llm.frames import build_row_identity, unnest_rows, join_key_attributes
from pulcro.llm.words import SLICE_BYTES, mix_hash_bits, build_shingle_sets
from pulcro.llm.workers import prepare_workers
from pulcro.operators.lookup import join_lookup, broadcast_if_small
from pulcro.session import materialize, materialize_result

_NUM_MINHASHES = 128
_DENSITY_SAMPLES = 32
_EXPECTED_DEPTH = 4
_ROWS_PER_COMPARISON = 64


@dataclass(frozen=True)
class JaccardJoin:
    """Configuration for the Jaccard similarity join.

    ``recall`` is the minimum probability of finding a pair exactly at the ``threshold``; it is much
    higher for more similar pairs. Splitting stops once a bucket has at most ``bucket_limit`` sets,
    or their mean similarity reaches ``dense_share * threshold``.
    """

    threshold: float = 0.8
    words: int = 5
    recall: float = 0.9999
    bucket_limit: int = 512
    dense_share: float = 0.8
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0.1 <= self.threshold <= 1
            and 0 < self.recall < 1
            and 0 < self.dense_share <= 1
        ):
            raise ValueError(
                "threshold must lie in [0.1, 1], recall in (0, 1) and dense_share in (0, 1]"
            )
        if min(self.words, self.bucket_limit) < 1 or self.least_agreement < 1:
            raise ValueError(
                "words and bucket_limit must be positive, and the recall within reach of the samples"
            )

    @cached_property
    def agreement_odds(self) -> np.ndarray:
        """Binomial distribution of the number of matching MinHash values for a pair at the threshold."""
        p = self.threshold
        return np.array(
            [
                math.comb(_NUM_MINHASHES, k) * p**k * (1 - p) ** (_NUM_MINHASHES - k)
                for k in range(_NUM_MINHASHES + 1)
            ]
        )

    @property
    def least_agreement(self) -> int:
        """Minimum matching MinHash values for an exact comparison. Uses 10% of the false-negative budget."""
        return int(
            np.searchsorted(self.agreement_odds.cumsum(), (1 - self.recall) / 10)
        )

    def recall_of(self, depths: Iterable[int]) -> float:
        """Return a lower bound on the combined recall of runs with the given maximum split depths."""
        match_rate = np.arange(_NUM_MINHASHES + 1) / _NUM_MINHASHES
        miss_prob = np.ones(_NUM_MINHASHES + 1)
        extra_branch_prob, n_branches = math.modf(1 / self.threshold)
        for depth in depths:
            collision_prob = 1.0
            for _ in range(depth):
                collision_prob = 1 - (1 - match_rate * collision_prob) ** n_branches * (
                    1 - extra_branch_prob * match_rate * collision_prob
                )
            miss_prob *= 1 - collision_prob
        miss_prob[: self.least_agreement] = 1
        return float(1 - self.agreement_odds @ miss_prob)


@materialize_result
def cluster_by_jaccard(
    docs: DataFrame,
    join: JaccardJoin = JaccardJoin(),
    *,
    text: ColumnOrName = "text",
    key: ColumnOrName = "doc_id",
) -> DataFrame:
    """Link rows whose word shingle sets meet the Jaccard threshold and cluster them into connected components.

    Returns one row per input row: ``doc_id``, ``class_id`` (the smallest id in its cluster), ``n_links``
    (the number of other rows it links to), ``kept`` (whether it is the cluster representative) and
    ``text_hash``. Every link is verified on the full texts. Words are lowercased and split on whitespace.

    A text with too few words forms a single shingle, so it links only to its duplicates. Null texts and
    texts without words have no links. Repeated rows are duplicates of each other. Rows with the same id
    but different texts are separate documents, distinguished by ``text_hash``. Null ids sort last.

    Exact duplicates are collapsed before comparison, so a group of them costs no more than one text.
    A dense group of near-duplicates forms a core, whose links are counted without pairwise comparison.
    Only members outside the core are compared with all others, in tiles.
    """
    texts_df = docs.select(
        _document_identity(key, text).alias("identity"), as_column(text).alias("text")
    )
    sketches_df = materialize(_compute_sketches(texts_df, join))
    sets_df = tiles.collapse_exact_duplicates(sketches_df, "size", "samples")
    edge_dfs = _compare_within_buckets(
        texts_df, sets_df, _build_leaf_buckets(sets_df, join), join
    )
    return tiles.assign_clusters(sketches_df, sets_df, *edge_dfs).selectExpr(
        "identity.id AS doc_id",
        "leader.id AS class_id",
        "n_links",
        "leader = identity AS kept",
        "identity.text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame,
    join: JaccardJoin = JaccardJoin(),
    *,
    text: ColumnOrName = "text",
    key: ColumnOrName = "doc_id",
) -> DataFrame:
    """Keep exactly one representative row per :func:`cluster_by_jaccard` cluster, even if that row is repeated."""
    linked_df = cluster_by_jaccard(docs, join, text=text, key=key).where("n_links > 0")
    join_key = build_row_identity("doc_id", F.col("text_hash")).alias("key")
    keep_flags_df = materialize(
        linked_df.groupBy(join_key, "kept").agg(F.expr("count(*) AS n_rows"))
    )
    flagged_df = join_key_attributes(docs, _document_identity(key, text), keep_flags_df)
    deduped_df = flagged_df.where("nvl(kept AND n_rows = 1, true)").select("row")
    if not keep_flags_df.where("kept AND n_rows > 1").isEmpty():
        duplicate_groups = flagged_df.where("kept AND n_rows > 1").groupBy("key")
        deduped_df = deduped_df.unionByName(
            duplicate_groups.agg(F.expr("min_by(row, string(row)) AS row")).select(
                "row"
            )
        )
    return unnest_rows(deduped_df)


def _document_identity(key: ColumnOrName, text: ColumnOrName) -> Column:
    return build_row_identity(key, F.xxhash64(as_column(text)).alias("text_hash"))


def _compute_sketches(texts_df: DataFrame, join: JaccardJoin) -> DataFrame:
    """Compute the ``size``, 128-bit digest (``key``) and MinHash signature (``samples``) of each row's shingle set."""
    prepare_workers(texts_df.sparkSession)
    multipliers = (
        mix_hash_bits(
            np.arange(1, _NUM_MINHASHES + 1, dtype=np.uint64)
            + np.uint64(join.seed * _NUM_MINHASHES)
        )
        | 1
    )

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in iter_indexed_slices(
                batch["text"], SLICE_BYTES, max_rows=4096
            ):
                shingles, offsets = build_shingle_sets(texts, join.words)
                sizes = np.diff(offsets)
                minhashes = [
                    np.minimum.reduceat(shingles * factor, offsets[:-1][sizes > 0])
                    for factor in multipliers
                ]
                signatures = mix_hash_bits(np.stack(minhashes, axis=1).ravel()).astype(
                    np.int32
                )
                digests = [
                    xxh3_128_digest(shingle_set) if len(shingle_set) else None
                    for shingle_set in split(shingles, offsets)
                ]
                yield pa.record_batch(
                    {
                        "identity": batch["identity"][row_slice],
                        "key": pa.array(digests, pa.binary()),
                        "size": sizes,
                        "samples": to_list_array(
                            signatures, lengths_to_offsets((sizes > 0) * _NUM_MINHASHES)
                        ),
                    }
                )

    identity_type = texts_df.schema["identity"].dataType.simpleString()
    return texts_df.mapInArrow(
        sketch_batches,
        f"identity {identity_type}, key binary, size bigint, samples array<int>",
    )


def _build_leaf_buckets(sets_df: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return the leaf buckets of all runs. Multiple runs are batched into the same Spark jobs."""
    leaf_dfs, depths = [], {}
    while join.recall_of(depths.values()) < join.recall:
        expected_depth = max([_EXPECTED_DEPTH, *depths.values()])
        n_new_runs = next(
            n
            for n in count(1)
            if join.recall_of([*depths.values(), *[expected_depth] * n]) >= join.recall
        )
        run_ids = list(range(len(depths), len(depths) + n_new_runs))
        roots = F.transform(
            F.lit(run_ids), lambda run: F.struct(run, F.xxhash64(run, F.lit(join.seed)))
        )
        frontier_df = sets_df.withColumn(
            "paths", roots.cast("array<struct<run: int, bucket: bigint>>")
        )
        depth = 1
        while True:
            depths |= dict.fromkeys(run_ids, depth)
            members_df = materialize(_split(frontier_df, join, may_be_dense=depth > 1))
            leaf_dfs.append(members_df.where("ended"))
            non_leaf_df = members_df.where("NOT ended")
            if not (run_ids := non_leaf_df.agg(F.collect_set("run")).first()[0]):
                break
            paths_df = materialize(
                non_leaf_df.groupBy("node").agg(
                    F.expr("collect_list(struct(run, bucket)) AS paths")
                )
            )
            frontier_df = materialize(
                frontier_df.select("node", "size", "samples").join(
                    broadcast_if_small(paths_df), "node"
                )
            )
            depth += 1
    return reduce(DataFrame.unionByName, leaf_dfs)


def _split(frontier_df: DataFrame, join: JaccardJoin, may_be_dense: bool) -> DataFrame:
    """Extend each path with the set's MinHash value at each chosen position, 1 / threshold positions on average."""
    n_branches = f"int({1 / join.threshold}D + pmod(xxhash64(bucket), 1024) / 1024)"
    branches_df = frontier_df.selectExpr(
        "node", "size", "samples", "inline(paths)"
    ).selectExpr("*", f"explode(sequence(1, {n_branches})) AS branch")
    minhash = f"samples[int(pmod(xxhash64(bucket, branch), {_NUM_MINHASHES}))]"
    members_df = branches_df.withColumn(
        "bucket", F.expr(f"xxhash64(bucket, branch, {minhash})")
    )

    # The squared mean of a MinHash value's lowest bit, mapped to -1 or 1, estimates the mean pairwise similarity.
    sum_of_squares = " + ".join(
        f"pow(avg((samples[{i}] & 1) * 2 - 1), 2)" for i in range(_DENSITY_SAMPLES)
    )
    density = F.expr(
        f"({sum_of_squares}) / {_DENSITY_SAMPLES}" if may_be_dense else "0D"
    ).alias("density")
    is_leaf = f"n_nodes <= {join.bucket_limit} OR density >= {join.dense_share * join.threshold} AS ended"
    shared_buckets_df = tiles.find_shared_buckets(
        members_df, density, F.min("node").alias("pivot")
    )
    return shared_buckets_df.selectExpr(
        "node", "run", "bucket", "name", "n_blocks", "pivot", is_leaf
    )


def _assign_cores(
    texts_df: DataFrame, nodes_df: DataFrame, leaves_df: DataFrame, join: JaccardJoin
) -> DataFrame:
    """Assign a ``core`` to each set within half the maximum distance of the lowest pivot of its multi-block buckets."""
    min_similarity = (1 + join.threshold) / 2

    @F.arrow_udf("boolean")
    def is_close(texts: pa.Array, pivots: pa.Array) -> pa.Array:
        pivots = pivots.dictionary_encode()
        pivot_sets = split(*build_shingle_sets(pivots.dictionary, join.words))
        shingle_sets = (
            shingles
            for chunk in iter_slices(texts, SLICE_BYTES)
            for shingles in split(*build_shingle_sets(chunk, join.words))
        )
        return pa.array(
            _jaccard(shingles, pivot_sets[i]) > min_similarity
            for shingles, i in zip(shingle_sets, pivots.indices.tolist())
        )

    pivots_df = (
        leaves_df.where("n_blocks > 1")
        .groupBy("node")
        .agg(F.min("pivot").alias("core"))
    )
    node_texts_df = materialize(
        _join_texts(texts_df, nodes_df.select("node", "first").join(pivots_df, "node"))
    )
    pivot_texts_df = (
        node_texts_df.groupBy("core")
        .count()
        .join(node_texts_df.selectExpr("node AS core", "text AS centre"), "core")
    )
    core_members_df = join_lookup(
        node_texts_df, pivot_texts_df, ["core"], weight="count", spread_by=["node"]
    ).where(is_close("text", "centre"))
    return materialize(
        nodes_df.join(core_members_df.select("node", "core"), "node", "left")
    )


def _compare_within_buckets(
    texts_df: DataFrame, sets_df: DataFrame, leaves_df: DataFrame, join: JaccardJoin
) -> Iterator[DataFrame]:
    """Yield the similarity edges within the leaf buckets. Only texts that pass the MinHash filter are shuffled."""
    min_matches = join.least_agreement

    def make_minhash_comparator(
        batch: pa.RecordBatch,
    ) -> Callable[[slice, slice], np.ndarray]:
        low_bytes = flatten_list_array(batch["low_bytes"])[0].reshape(
            -1, _NUM_MINHASHES
        )
        return (
            lambda left, right: _count_matching_columns(
                low_bytes[left], low_bytes[right]
            )
            >= min_matches
        )

    def make_exact_comparator(
        batch: pa.RecordBatch,
    ) -> Callable[[slice, slice], np.ndarray]:
        shingles, offsets = build_shingle_sets(batch["text"], join.words)
        return lambda left, right: tiles.meets_jaccard_threshold(
            shingles, offsets, left, right, join.threshold
        )

    low_bytes = F.expr(
        "transform(samples, sample -> tinyint((sample & 255) - 128)) AS low_bytes"
    )
    nodes_df = materialize(
        sets_df.select("node", "first", "n_rows", "size", low_bytes).join(
            tiles.buckets_per_node(leaves_df), "node"
        )
    )
    earlier_buckets = tiles.earlier_buckets()
    if not leaves_df.where("n_blocks > 1").count():
        tiled_df = tiles.assign_tiles(nodes_df.selectExpr("*", "inline(buckets)"))
    else:
        nodes_df = _assign_cores(texts_df, nodes_df, leaves_df, join)
        yield tiles.build_core_edges(nodes_df)
        members_df = nodes_df.selectExpr("*", "inline(buckets)")
        multi_block_df = tiles.assign_tiles_with_cores(
            members_df.where("n_blocks > 1").drop("n_blocks")
        )
        tiled_df = tiles.assign_tiles(members_df.where("n_blocks = 1")).unionByName(
            multi_block_df
        )
        # Treat a shared core as a bucket in which the pair has already been compared.
        earlier_buckets = F.array_compact(
            F.array_append(earlier_buckets, F.col("core"))
        ).alias("earlier")

    # Each cluster of candidates within a tile becomes its own tile.
    candidates_df = tiles.compare_tiles(
        tiled_df.select(
            *tiles.TILE_SORT_COLUMNS, "n_rows", "low_bytes", earlier_buckets
        ),
        make_minhash_comparator,
    )
    candidates_df = materialize(
        candidates_df.withColumn("tile", F.xxhash64("tile", "target")).select(
            *tiles.TILE_SORT_COLUMNS
        )
    )
    candidate_texts_df = _join_texts(
        texts_df,
        nodes_df.select("node", "first").join(candidates_df, "node", "left_semi"),
    )
    enriched_df = candidates_df.join(nodes_df, "node").join(candidate_texts_df, "node")
    yield tiles.compare_tiles(
        enriched_df.select(*tiles.TILE_SORT_COLUMNS, "n_rows", "text", earlier_buckets),
        make_exact_comparator,
    )


def _join_texts(texts_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Replace each node's ``first`` column with the ``text`` of the row it identifies."""
    lookup_df = broadcast_if_small(
        materialize(nodes_df.withColumnRenamed("first", "identity"))
    )
    return (
        texts_df.join(lookup_df, "identity").drop("identity").dropDuplicates(["node"])
    )


def _jaccard(left: np.ndarray, right: np.ndarray) -> float:
    intersection_size = len(np.intersect1d(left, right, assume_unique=True))
    return intersection_size / (len(left) + len(right) - intersection_size)


def _count_matching_columns(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the matching columns for every pair of rows from ``left`` and ``right``."""
    chunks = (
        left[start : start + _ROWS_PER_COMPARISON]
        for start in range(0, len(left), _ROWS_PER_COMPARISON)
    )
    match_masks = ((chunk[:, None] == right).view(np.uint64) for chunk in chunks)
    return np.concatenate(
        [np.bitwise_count(mask).sum(axis=2, dtype=np.uint8) for mask in match_masks]
    )
