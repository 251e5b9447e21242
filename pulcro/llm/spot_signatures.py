"""SpotSigs fingerprinting and matching (Theobald, Siddharth and Paepcke, 2008).

A spot signature is a common word, the anchor, with the chain of content words that follow it. Common
words are frequent in prose and rare in menus and banners, so the signatures capture the main content.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulcro.functions.columns import ColumnOrName, as_column, let
from pulcro.llm import tiles
from pulcro.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    iter_slices,
    flatten_list_array,
)
from pulcro.llm.frames import build_row_identity
from pulcro.llm.words import (
    SLICE_BYTES,
    extend_hashes,
    hash_strings,
    tokenize_and_hash,
    mix_hash_bits,
    sort_and_mark_distinct,
)
from pulcro.llm.workers import prepare_workers
from pulcro.operators.graph import connected_components
from pulcro.operators.lookup import join_lookup
from pulcro.session import materialize, materialize_result

# Articles, conjunctions and forms of the auxiliary verbs, in English, German, French and Spanish.
ANTECEDENTS = (
    "a an the and that this is are was were be been have has had do does did can will "
    "der die das den dem ein eine einen und dass ist sind war hat haben wird "
    "le la les un une des et que est sont été ont "
    "el los las una unos y es son fue ha han"
).split()

# Prepositions, pronouns and negations in the same languages. Chains skip these as well as the anchors.
STOP_WORDS = (
    "of to in on at by for from with as or it not "
    "von zu im mit auf für als auch nicht sich "
    "de du à au en dans par pour sur qui pas "
    "del al con por para se su no"
).split()

_PUNCTUATION = string.punctuation + "¡¿«»‘’‚“”„–—…·•"

# A bitmap has at least this many bits for each signature in which two matching fingerprints may differ.
_BITS_PER_DIFFERENCE = 4


@dataclass(frozen=True)
class SpotSignatureConfig:
    """Signature settings. A chain has ``chain_length`` content words, taking every ``distance``-th after the anchor."""

    anchors: tuple[str, ...] = tuple(ANTECEDENTS)
    fillers: tuple[str, ...] = tuple(STOP_WORDS)
    chain_length: int = 2
    distance: int = 1

    def __post_init__(self) -> None:
        if min(self.chain_length, self.distance) < 1:
            raise ValueError("chain_length and distance must be positive")

    def fingerprints(self, texts: pa.Array) -> pa.ListArray:
        """See :func:`spot_fingerprint`."""
        word_hashes, word_offsets = tokenize_and_hash(texts, _PUNCTUATION)
        text_ids = np.repeat(np.arange(len(texts)), np.diff(word_offsets))
        is_anchor = _is_in_word_list(word_hashes, self.anchors)
        is_content = ~(is_anchor | _is_in_word_list(word_hashes, self.fillers))
        is_anchor |= (np.bincount(text_ids[is_anchor], minlength=len(texts)) == 0)[
            text_ids
        ]

        content_hashes = np.append(word_hashes[is_content], np.uint64(0))
        content_text_ids = np.append(text_ids[is_content], -1)
        signatures = word_hashes[is_anchor]
        chain_starts = np.cumsum(is_content)[is_anchor]
        text_ids = text_ids[is_anchor]
        for step in range(1, self.chain_length + 1):
            indices = np.minimum(
                chain_starts - 1 + step * self.distance, len(content_hashes) - 1
            )
            signatures = extend_hashes(
                signatures,
                content_hashes[indices] * (content_text_ids[indices] == text_ids),
            )

        offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
        positions = np.arange(len(text_ids), dtype=np.uint64)
        occurrence = positions - np.maximum.accumulate(
            positions * sort_and_mark_distinct(signatures, offsets)
        )
        return to_list_array(
            mix_hash_bits(extend_hashes(signatures, occurrence)).view(np.int64), offsets
        )


def spot_fingerprint(
    text: ColumnOrName, config: SpotSignatureConfig = SpotSignatureConfig()
) -> Column:
    """Return the multiset of a whole text's spot signatures, as an array of hashes in canonical order.

    Each occurrence of a signature gets a distinct hash, so set operations on the array are multiset
    operations. Case and punctuation around words are ignored, and a chain stops at the end of the
    text. If a text has no anchors, every word is used as one so that it still gets a distinctive
    fingerprint. A text that is null or has no words gives an empty array.
    """
    prepare_workers()

    @F.arrow_udf("array<bigint>")
    def spot_signatures(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [config.fingerprints(chunk) for chunk in iter_slices(texts, SLICE_BYTES)]
        )

    return spot_signatures(as_column(text))


def length_partition(size: Column, threshold: float) -> Column:
    """Map a fingerprint size to a length partition, such that matches fall in the same or an adjacent partition."""
    return F.floor(F.log(F.greatest(size, F.lit(1))) / (math.log(1 / threshold) + 1e-6))


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the multiset Jaccard similarity of two fingerprints; 1 if both are empty, null if either is null."""
    left, right = as_column(left), as_column(right)
    total_size = F.size(left) + F.size(right)
    intersection_size = F.size(F.array_intersect(left, right))
    return F.when(total_size == 0, 1.0).otherwise(
        let(intersection_size, lambda n: n / (total_size - n))
    )


def is_match(left: ColumnOrName, right: ColumnOrName, threshold: float = 0.8) -> Column:
    """Return whether :func:`fingerprint_similarity` meets ``threshold``.

    The similarity is computed only if the length partitions allow a match.
    """
    left_partition, right_partition = (
        length_partition(F.size(as_column(side)), threshold) for side in (left, right)
    )
    return F.when(F.abs(right_partition - left_partition) > 1, False).otherwise(
        fingerprint_similarity(left, right) >= threshold
    )


@materialize_result
def match_fingerprints(
    fingerprinted: DataFrame,
    threshold: float = 0.8,
    *,
    fingerprint: ColumnOrName = "fingerprint",
    key: ColumnOrName = "doc_id",
) -> DataFrame:
    """Cluster rows whose fingerprint similarity meets ``threshold``. Pruning is exact: no match is missed.

    Returns one row per input row: ``doc_id``, ``class_id`` (the minimum id in its connected component)
    and ``n_links``. Null and empty fingerprints match nothing, duplicate rows match each other, and
    null ids sort last.

    Each length partition has an inverted index. Prefix filtering indexes only a fingerprint's rarest
    signatures, enough that the rest alone cannot produce a match. Posting lists are compared in tiles
    using only short bitmaps, and full fingerprints only within the components that the remaining
    candidates form. A dense cluster forms a core, whose edges are counted without pairwise comparison.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie in (0, 1]")
    signatures = as_column(fingerprint)
    size = F.size(signatures)
    digest = F.when(
        size > 0, F.struct(F.xxhash64(signatures), F.xxhash64(size, signatures))
    )
    rows = materialize(
        fingerprinted.select(build_row_identity(key), digest, signatures).toDF(
            "identity", "key", "signatures"
        )
    )
    signature_sets = tiles.collapse_exact_duplicates(rows, "signatures")

    def make_jaccard_matcher(
        batch: pa.RecordBatch,
    ) -> Callable[[slice, slice], np.ndarray]:
        values, offsets = flatten_list_array(batch["signatures"])
        return lambda left, right: tiles.meets_jaccard_threshold(
            values, offsets, left, right, threshold
        )

    nodes = materialize(_summarize_fingerprints(signature_sets, threshold))
    core_edges = tiles.build_core_edges(nodes)
    candidates = _find_candidate_edges(
        nodes, _build_inverted_index(signature_sets, threshold), threshold
    )
    components = connected_components(
        candidates.union(core_edges.select("node", "target"))
    ).toDF("node", "bucket")
    members = materialize(
        components.join(nodes.drop("bitmap"), "node").join(
            signature_sets.select("node", "signatures"), "node"
        )
    )
    tiled = tiles.assign_tiles_with_cores(members).withColumn(
        "earlier", F.expr("array_compact(array(core))")
    )
    clusters = tiles.assign_clusters(
        rows,
        signature_sets,
        tiles.compare_tiles(tiled, make_jaccard_matcher),
        core_edges,
    )
    return clusters.selectExpr(
        "identity.id AS doc_id", "leader.id AS class_id", "n_links"
    )


def _summarize_fingerprints(signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Compute each node's ``size``, ``bitmap`` (every signature toggles one bit) and ``core``, if any.

    Sets with the same minimum and maximum signature are likely near-duplicates. Those within half the
    allowed Jaccard distance of the group's pivot, its minimum node, form a core.
    """
    bits_per_signature = _BITS_PER_DIFFERENCE * 2 * (1 - threshold) / (1 + threshold)

    @F.arrow_udf("array<bigint>")
    def build_bitmap(signatures: pa.Array) -> pa.Array:
        values, offsets = flatten_list_array(signatures)
        sizes = np.diff(offsets)
        widths = 1 << np.ceil(
            np.log2(np.maximum(sizes * bits_per_signature / 64, 2))
        ).astype(np.int64)
        word_offsets = lengths_to_offsets(widths)
        hashes = mix_hash_bits(values.astype(np.uint64)).view(np.int64)
        words = np.zeros(word_offsets[-1], np.int64)
        word_indices = np.repeat(word_offsets[:-1], sizes) + (hashes >> 6) % np.repeat(
            widths, sizes
        )
        np.bitwise_xor.at(words, word_indices, 1 << (hashes & 63))
        return to_list_array(words, word_offsets)

    keyed = signature_sets.withColumn(
        "extremes", F.xxhash64(F.array_min("signatures"), F.array_max("signatures"))
    )
    group_stats = keyed.groupBy("extremes").agg(
        F.expr("count(*) AS n_alike"), F.min("node").alias("pivot")
    )
    pivots = group_stats.where("n_alike > 1").join(
        signature_sets.selectExpr("node AS pivot", "signatures AS centre"), "pivot"
    )
    core = F.when(
        fingerprint_similarity("signatures", "centre") > (1 + threshold) / 2,
        F.col("pivot"),
    )
    return join_lookup(
        keyed, pivots, ["extremes"], weight="n_alike", spread_by=["node"]
    ).select(
        "node",
        "n_rows",
        F.size("signatures").alias("size"),
        build_bitmap("signatures").alias("bitmap"),
        core.alias("core"),
    )


def _find_candidate_edges(
    nodes: DataFrame, postings: DataFrame, threshold: float
) -> DataFrame:
    """Return spanning edges for the pairs in each posting list that pass the size and bitmap filters.

    The Hamming distance of two bitmaps is a lower bound on the size of the sets' symmetric difference
    (Sandes et al., 2017).
    """
    max_diff_ratio = (1 - threshold) / (1 + threshold)

    def make_bitmap_matcher(
        batch: pa.RecordBatch,
    ) -> Callable[[slice, slice], np.ndarray]:
        (words, offsets), sizes = (
            flatten_list_array(batch["bitmap"]),
            batch["size"].to_numpy(),
        )

        def may_match(left: slice, right: slice) -> np.ndarray:
            folded = _fold_bitmaps(
                words.view(np.uint64), offsets[left.start : right.stop + 1]
            )
            size_diffs = np.abs(sizes[left, None] - sizes[right])
            hamming = np.zeros_like(size_diffs)
            for column in folded.T:
                hamming += np.bitwise_count(
                    column[: len(hamming), None] ^ column[right.start - left.start :]
                )
            return (
                np.maximum(hamming, size_diffs)
                <= max_diff_ratio * (sizes[left, None] + sizes[right]) + 1e-6
            )

        return may_match

    with_buckets = materialize(
        nodes.join(
            tiles.buckets_per_node(tiles.find_shared_buckets(materialize(postings))),
            "node",
        )
    )
    members = with_buckets.withColumn("bucket", F.explode("buckets.bucket")).drop(
        "buckets"
    )
    return tiles.compare_tiles(
        tiles.assign_tiles_with_cores(members), make_bitmap_matcher
    ).select("node", "target")


def _fold_bitmaps(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the bitmaps delimited by ``offsets`` as matrix rows, each XOR-folded to the narrowest width."""
    width = np.diff(offsets).min()
    return np.bitwise_xor.reduceat(
        words[offsets[0] : offsets[-1]].reshape(-1, width),
        (offsets[:-1] - offsets[0]) // width,
    )


def _build_inverted_index(signature_sets: DataFrame, threshold: float) -> DataFrame:
    exploded = signature_sets.selectExpr(
        "node", "size(signatures) AS size", "explode(signatures) AS signature"
    )
    frequencies = (
        exploded.groupBy("signature")
        .agg(F.expr("count(*) AS frequency"))
        .where("frequency > 1")
    )
    shared = join_lookup(
        exploded,
        frequencies,
        ["signature"],
        weight="frequency",
        spread_by=["node"],
        how="inner",
    )
    frequency_window = Window.partitionBy("node").orderBy(
        F.desc("frequency"), "signature"
    )
    rarest = shared.withColumn("place", F.row_number().over(frequency_window))
    rarest = rarest.where(F.col("place") >= F.col("size") * threshold - 1e-6)
    partition = length_partition(F.col("size"), threshold)
    postings = rarest.select(
        "node",
        "size",
        "signature",
        F.explode(F.array(partition, partition + 1)).alias("partition"),
    )
    return postings.select(
        "node", "size", F.xxhash64("partition", "signature").alias("bucket")
    )


def _is_in_word_list(word_hashes: np.ndarray, word_list: tuple[str, ...]) -> np.ndarray:
    list_hashes = hash_strings(
        pa.array([word.lower() for word in word_list], pa.string())
    )
    return pc.is_in(pa.array(word_hashes), pa.array(list_hashes)).to_numpy(
        zero_copy_only=False
    )
