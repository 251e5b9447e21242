"""Near-duplicate vector detection by sorted-neighbourhood search over random-hyperplane hashes (SimHash).

This follows Charikar (2002). Each pass sorts the vectors by a key of 64 sign bits and scans a bounded
sliding window. The verified pairs from all passes are merged into connected components. A large
component (``crowd`` in the schemas) may not fit in a window, so any vector that sorts next to one is
compared with all of its members. The edges within each component are then counted exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulcro.functions.columns import ColumnOrName, as_column, let
from pulcro.llm import tiles
from pulcro.llm.batches import to_list_array, flatten_list_array
from pulcro.llm.frames import build_row_identity
from pulcro.llm.workers import prepare_workers
from pulcro.operators.graph import connected_components
from pulcro.operators.lookup import join_lookup
from pulcro.session import materialize, materialize_result

_KEY_BITS = 64
_WINDOWS_PER_BLOCK = 128
_KEY_FILTER_RECALL = 0.995
_ROUNDING_MARGIN = 1e-9
_ANGLE_MARGIN = 1e-6
_SORT_COLUMNS = ("sweep", "space", "bits", "node")
_SORTED_KEY_SCHEMA = (
    "node bigint, space bigint, sweep int, bits bigint, slice int, place bigint"
)
_BLOCK_KEYS = ("sweep", "block", "space")


@dataclass(frozen=True)
class RandomProjectionSearch:
    """Configuration for the random projection search.

    Unless ``passes`` is set, the number of passes is chosen so that a pair at the ``threshold`` is found
    with probability ``recall``, averaged over the vectors of its label. The initial passes are enough
    for isotropic vectors. Their windows show which labels are fully or partly concentrated in a narrow
    cone, and those labels get additional passes.
    """

    threshold: float = 0.98
    window: int = 32
    recall: float = 0.9999
    passes: int | None = None
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1 and self.window > 0):
            raise ValueError(
                "threshold must lie in (0, 1], recall in (0, 1), and window must be positive"
            )

    @property
    def flip_chance(self) -> float:
        """The probability that a random hyperplane separates two vectors at the threshold."""
        return math.acos(self.threshold) / math.pi

    @property
    def most_flips(self) -> int:
        """The maximum Hamming distance between two neighbours' keys for them to be compared in a pass."""
        p = self.flip_chance
        pmf = (
            math.comb(_KEY_BITS, k) * p**k * (1 - p) ** (_KEY_BITS - k)
            for k in range(_KEY_BITS + 1)
        )
        return next(
            k for k, cdf in enumerate(accumulate(pmf)) if cdf >= _KEY_FILTER_RECALL
        )

    def passes_for(self, n_vectors: int) -> int:
        """Return ``passes`` if set, or else the estimated number of passes needed to reach ``recall``.

        Two vectors collide in a pass if they share a key prefix long enough to select half a window of vectors.
        """
        prefix_bits = math.log2(max(2 * n_vectors / self.window, 2))
        collision_prob = (1 - self.flip_chance) ** prefix_bits * _KEY_FILTER_RECALL
        return self.passes or math.ceil(
            math.log(1 - self.recall) / math.log(1 - collision_prob)
        )


@materialize_result
def find_near_duplicate_vectors(
    embeddings: DataFrame,
    search: RandomProjectionSearch = RandomProjectionSearch(),
    *,
    vector: ColumnOrName = "embedding",
    label: ColumnOrName = "label",
    key: ColumnOrName = "vec_id",
) -> DataFrame:
    """Cluster vectors with the same label whose double-precision cosine similarity meets the threshold.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows it matches),
    ``component_id`` (the minimum id in its connected component) and ``kept`` (whether that is its own id).

    A row has no matches if its label is null, or its vector is null, empty, zero, or contains a null
    or non-finite element. Vectors of different dimensions never match. Duplicate rows match each
    other. Null ids sort last. Pass a constant as ``label`` to compare all rows.

    Exact duplicates are collapsed first. The sorts shuffle only keys and are range-partitioned, so
    neither a skewed label nor a hot key ends up in a single task. A dense cluster forms a core, and only
    the vectors outside it are compared with the rest of their component, in tiles.
    """
    vector_col = as_column(vector)
    is_finite = F.forall(
        vector_col, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = (
        as_column(label).isNotNull()
        & is_finite
        & F.exists(vector_col, lambda x: x != 0)
    )
    space = F.xxhash64(as_column(label), F.size(vector_col))
    digest = F.when(
        is_valid,
        F.struct(
            F.xxhash64(space, vector_col), F.xxhash64(F.bitwise_not(space), vector_col)
        ),
    )
    rows = embeddings.select(build_row_identity(key), digest, space, vector_col).toDF(
        "identity", "key", "space", "vector"
    )
    points = tiles.collapse_exact_duplicates(rows, "space", "vector")
    components = _find_components(points, search)
    grouped = materialize(
        points.join(components, "node").selectExpr(
            "root AS bucket", "node", "n_rows", "vector"
        )
    )
    members = materialize(
        _assign_cores(grouped, search.threshold).withColumn("size", F.size("vector"))
    )
    make_matcher = partial(_make_cosine_matcher, threshold=search.threshold)
    tile_edges = tiles.compare_tiles(
        tiles.assign_tiles_with_cores(members).drop("core"), make_matcher
    )
    return tiles.assign_clusters(
        rows, points, tile_edges, tiles.build_core_edges(members)
    ).selectExpr(
        "identity.id AS vec_id",
        "n_links",
        "leader.id AS component_id",
        "leader = identity AS kept",
    )


def _find_components(points: DataFrame, search: RandomProjectionSearch) -> DataFrame:
    """Return ``node`` and ``root`` for the points connected by verified pairs. Passes run in batches."""
    space_counts = points.groupBy("space").agg(F.expr("count(*) AS n_points"))
    passes_per_batch = search.passes_for(
        space_counts.agg(F.max("n_points")).first()[0] or 0
    )
    filtered_keys = _sort_and_filter_keys(
        _compute_simhash_keys(points, range(passes_per_batch), search), search
    )
    components = connected_components(_verify_neighbours(points, filtered_keys, search))
    large_components = materialize(_find_large_components(components, search))
    pair_dfs = [_find_component_candidates(filtered_keys, large_components, search)]
    if not search.passes:
        required_passes = materialize(
            _estimate_required_passes(filtered_keys, large_components, search)
        )
        max_passes = required_passes.agg(F.max("passes")).first()[0] or 0
        for start in range(passes_per_batch, max_passes, passes_per_batch):
            pending_spaces = required_passes.where(F.col("passes") > start).join(
                space_counts, "space"
            )
            pending_points = join_lookup(
                points,
                pending_spaces,
                ["space"],
                weight="n_points",
                spread_by=["node"],
                how="inner",
            )
            pair_dfs.append(
                _find_additional_pairs(
                    pending_points,
                    large_components,
                    range(start, min(start + passes_per_batch, max_passes)),
                    search,
                )
            )

    pairs = materialize(reduce(DataFrame.union, pair_dfs).distinct())
    edges, candidates = (
        pairs.where(condition).drop("verified")
        for condition in ("verified", "NOT verified")
    )
    if not candidates.isEmpty():
        edges = materialize(
            edges.union(
                _verify_component_candidates(
                    points, large_components, candidates, search.threshold
                )
            )
        )
    return (
        components if edges.isEmpty() else connected_components(edges.union(components))
    )


@materialize_result
def _find_additional_pairs(
    points: DataFrame, crowds: DataFrame, sweeps: range, search: RandomProjectionSearch
) -> DataFrame:
    """Return the ``verified`` edges from the given passes, plus the pairs from :func:`_find_component_candidates`."""
    filtered_keys = _sort_and_filter_keys(
        _compute_simhash_keys(points, sweeps, search), search
    )
    edges = _verify_neighbours(points, filtered_keys, search).withColumn(
        "verified", F.lit(True)
    )
    return (
        edges
        if crowds.isEmpty()
        else edges.union(_find_component_candidates(filtered_keys, crowds, search))
    )


def _find_large_components(
    components: DataFrame, search: RandomProjectionSearch
) -> DataFrame:
    """Return each ``node`` in a component larger than half a window, with its root (``crowd``) and ``n_nodes``."""
    large_roots = (
        components.groupBy("root")
        .agg(F.expr("count(*) AS n_nodes"))
        .where(F.col("n_nodes") > search.window / 2)
    )
    members = join_lookup(
        components,
        large_roots,
        ["root"],
        weight="n_nodes",
        spread_by=["node"],
        how="inner",
    )
    return members.selectExpr("node", "root AS crowd", "n_nodes")


def _estimate_required_passes(
    filtered_keys: DataFrame, crowds: DataFrame, search: RandomProjectionSearch
) -> DataFrame:
    """Estimate the ``passes`` each ``space`` needs from the common key prefix of each window's endpoints.

    A pair collides if its common prefix is about two bits longer. A dense region is dense in every pass,
    so the average over windows uses the probability of missing in all passes, not of colliding in one.
    Windows within a single large component are excluded, because that component is compared as a whole.
    """
    windows = filtered_keys.where("far IS NOT NULL").join(crowds, "node", "left")
    windows = windows.join(
        crowds.selectExpr("node AS far", "crowd AS far_crowd"), "far", "left"
    )
    prefix_bits = (
        _KEY_BITS - F.length(F.bin(F.col("bits").bitwiseXOR(F.col("far_bits")))) + 2
    )
    counts = (
        windows.where("nvl(crowd <> far_crowd, true)")
        .groupBy("space", prefix_bits.alias("prefix"))
        .count()
    )
    miss_prob = 1 - F.pow(1 - search.flip_chance, "prefix") * _KEY_FILTER_RECALL
    histograms = counts.groupBy("space").agg(
        F.sort_array(F.collect_list(F.struct(miss_prob.alias("miss"), "count"))).alias(
            "bins"
        ),
        (F.sum("count") * (1 - search.recall)).alias("allowed"),
    )

    def bisect(lower_bound: Column, step: Column) -> Column:
        passes = lower_bound + step
        expected_misses = F.aggregate(
            "bins",
            F.lit(0.0),
            lambda acc, b: acc + b["count"] * F.pow(b["miss"], passes),
        )
        return F.when(expected_misses > F.col("allowed"), passes).otherwise(lower_bound)

    steps = F.expr("transform(sequence(61, 0), bit -> shiftleft(1L, bit))")
    return histograms.select(
        "space", (F.aggregate(steps, F.expr("0L"), bisect) + 1).alias("passes")
    )


def _find_component_candidates(
    filtered_keys: DataFrame, crowds: DataFrame, search: RandomProjectionSearch
) -> DataFrame:
    """Pair each ``node`` with every large component (``target``) that has a similar key in its window.

    The pairs are not yet ``verified``. Where two large components are adjacent, the root of the smaller
    one represents all of its members.
    """
    window = search.window
    max_hamming = search.most_flips

    def find_candidates(batch: pa.RecordBatch, groups: list[slice]) -> pa.RecordBatch:
        roots = batch["root"].to_numpy()
        sizes = batch["n_nodes"].to_numpy()
        root_pairs = [np.empty((0, 2), np.int64)]
        for pair in _iter_window_pairs(batch, groups, window, max_hamming):
            for src, dst in (pair, pair[::-1]):
                is_smaller = np.where(
                    sizes[src] == sizes[dst],
                    roots[src] < roots[dst],
                    sizes[src] < sizes[dst],
                )
                is_candidate = is_smaller & (sizes[dst] > 1)
                root_pairs.append(
                    np.column_stack(
                        [roots[src[is_candidate]], roots[dst[is_candidate]]]
                    )
                )
        return pa.record_batch(
            list(np.unique(np.concatenate(root_pairs), axis=0).T),
            names=["node", "target"],
        )

    blocks = _with_component_roots(
        _assign_overlapping_blocks(filtered_keys.where("wanted"), window), crowds
    )
    candidates = tiles.map_groups(
        blocks, _BLOCK_KEYS, ["position"], find_candidates, "node bigint, target bigint"
    )
    return candidates.withColumn("verified", F.lit(False))


def _with_component_roots(df: DataFrame, crowds: DataFrame) -> DataFrame:
    """Add the ``root`` and ``n_nodes`` of each node's large component. All other nodes are treated as singletons."""
    root_columns = {
        "root": F.expr("nvl(crowd, node)"),
        "n_nodes": F.expr("nvl(n_nodes, 1)"),
    }
    return df.join(crowds, "node", "left").withColumns(root_columns).drop("crowd")


def _verify_component_candidates(
    points: DataFrame, crowds: DataFrame, candidates: DataFrame, threshold: float
) -> DataFrame:
    """Return spanning edges for the matches between each large component and its candidate vectors.

    By the triangle inequality, a candidate can match only if its angle to the component's centroid is
    at most the component's angular radius plus the threshold angle.
    """
    nodes = _with_component_roots(points.select("node", "n_rows", "vector"), crowds)
    target_roots = candidates.groupBy(F.col("target").alias("node")).agg(
        F.expr("array(first(target)) AS buckets")
    )
    source_roots = candidates.groupBy("node").agg(
        F.expr("collect_set(target) AS buckets")
    )

    def assign_buckets(roots: DataFrame, side: int) -> DataFrame:
        lookup = _with_component_roots(roots, crowds).drop("node")
        members = join_lookup(
            nodes.drop("n_nodes"),
            lookup,
            ["root"],
            weight="n_nodes",
            spread_by=["node"],
            how="inner",
        )
        return members.selectExpr(
            "explode(buckets) AS bucket", f"{side} AS side", "node", "n_rows", "vector"
        )

    targets = materialize(assign_buckets(target_roots, -1))
    sources = assign_buckets(source_roots, 1)
    centroids = materialize(_compute_centroids(targets))
    angle = F.acos(_cosine_to_centroid())
    by_bucket = join_lookup(
        targets, centroids, ["bucket"], weight="n", spread_by=["node"], stored=True
    ).groupBy("bucket")
    bounding_balls = centroids.join(
        by_bucket.agg(F.max(angle).alias("radius")), "bucket"
    )
    in_range = angle <= F.col("radius") + math.acos(threshold) + _ANGLE_MARGIN
    nearby_sources = (
        join_lookup(sources, bounding_balls, ["bucket"], weight="n", spread_by=["node"])
        .where(in_range)
        .select(*targets.columns)
    )
    members = targets.union(materialize(nearby_sources)).withColumn(
        "size", F.size("vector")
    )
    tile_edges = tiles.compare_tiles(
        tiles.assign_bipartite_tiles(members),
        partial(_make_cosine_matcher, threshold=threshold),
    )
    return tile_edges.select("node", "target")


def _compute_simhash_keys(
    points: DataFrame, sweeps: range, search: RandomProjectionSearch
) -> DataFrame:
    """Compute each node's SimHash key (``bits``) for each of the given passes."""
    prepare_workers(points.sparkSession)
    n_passes = len(sweeps)

    @F.arrow_udf("array<bigint>")
    def simhash_keys(vectors: pa.Array) -> pa.Array:
        values, offsets = flatten_list_array(vectors)
        sizes = np.diff(offsets)
        keys = np.zeros((len(vectors), n_passes), np.int64)
        for size in np.unique(sizes).tolist():
            matrix = _normalize_rows(
                values[np.repeat(sizes == size, sizes)].reshape(-1, size)
            )
            for pass_index, planes in enumerate(
                _generate_hyperplanes(size, sweeps, search.seed)
            ):
                keys[sizes == size, pass_index] = np.packbits(
                    matrix @ planes > 0, axis=1
                ).view(">i8")[:, 0]
        return to_list_array(keys.ravel(), np.arange(len(vectors) + 1) * n_passes)

    keyed = materialize(
        points.select("node", "space", simhash_keys("vector").alias("keys"))
    )
    return keyed.selectExpr("node", "space", "posexplode(keys) AS (sweep, bits)")


def _sort_and_filter_keys(keys: DataFrame, search: RandomProjectionSearch) -> DataFrame:
    """Range-partition and sort the keys, keeping those with a similar key in their window as ``wanted``.

    Rows at either end of a batch are also flagged, since their windows cross the batch boundary. One row
    per window is also retained to record the window's other endpoint, as ``far`` and ``far_bits``.
    """
    window = search.window
    max_hamming = search.most_flips

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch["bits"].to_numpy().view(np.uint64)
            is_candidate = np.zeros(len(batch), bool)
            is_candidate[:window] = is_candidate[-window:] = True
            for shift in range(1, min(window + 1, len(batch))):
                is_similar = (
                    np.bitwise_count(bits[shift:] ^ bits[:-shift]) <= max_hamming
                )
                is_candidate[shift:] |= is_similar
                is_candidate[:-shift] |= is_similar
            ends = np.arange(len(batch)) + window
            is_sampled = (ends % window == 0) & (ends < len(batch))
            for name in ("sweep", "space"):
                values = batch[name].to_numpy()
                is_sampled &= values == values.take(ends, mode="clip")
            sampled_ends = pa.array(ends, mask=~is_sampled)
            new_columns = {
                "wanted": pa.array(is_candidate),
                "far": batch["node"].take(sampled_ends),
                "far_bits": batch["bits"].take(sampled_ends),
            }
            yield pa.record_batch(
                dict(zip(batch.schema.names, batch.columns)) | new_columns
            ).filter(is_candidate | is_sampled)

    sorted_keys = keys.repartitionByRange(*_SORT_COLUMNS).sortWithinPartitions(
        *_SORT_COLUMNS
    )
    indexed_keys = sorted_keys.withColumns(
        {"slice": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
    )
    return materialize(
        indexed_keys.mapInArrow(
            filter_batches,
            f"{_SORTED_KEY_SCHEMA}, wanted boolean, far bigint, far_bits bigint",
        )
    )


def _assign_overlapping_blocks(filtered_keys: DataFrame, window: int) -> DataFrame:
    """Compute each row's global sort ``position`` and assign it to blocks that overlap by one window."""
    # One row per partition. A partition's first and last rows are never filtered out.
    partitions = filtered_keys.groupBy("slice").agg(
        F.expr("min(place) AS first"), F.expr("max(place) - min(place) + 1 AS n")
    )
    offsets = partitions.selectExpr(
        "slice", "sum(n) OVER (ORDER BY slice) - n - first AS shift"
    )
    indexed_keys = filtered_keys.join(F.broadcast(offsets), "slice").selectExpr(
        *_SORT_COLUMNS, "place + shift AS position"
    )
    block_size = window * _WINDOWS_PER_BLOCK
    blocks_expr = f"sequence(greatest(position - {window}, 0) DIV {block_size}, position DIV {block_size})"
    return indexed_keys.withColumn("block", F.explode(F.expr(blocks_expr)))


def _verify_neighbours(
    points: DataFrame, filtered_keys: DataFrame, search: RandomProjectionSearch
) -> DataFrame:
    """Return spanning edges for the neighbours that meet the threshold. Vectors are joined only to ``wanted`` rows."""
    window = search.window
    max_hamming = search.most_flips

    def verify(batch: pa.RecordBatch, groups: list[slice]) -> pa.RecordBatch:
        values, offsets = flatten_list_array(batch["vector"])
        sizes = np.diff(offsets)
        roots = np.arange(len(batch))
        for size in np.unique(sizes).tolist():
            unit_vectors = _normalize_rows(
                values[np.repeat(sizes == size, sizes)].reshape(-1, size)
            )
            row_index = np.cumsum(sizes == size) - 1
            for left, right in _iter_window_pairs(batch, groups, window, max_hamming):
                left, right = left[sizes[left] == size], right[sizes[left] == size]
                is_match = (
                    np.vecdot(
                        unit_vectors[row_index[left]], unit_vectors[row_index[right]]
                    )
                    >= search.threshold
                )
                roots = tiles.union_components(roots, left[is_match], right[is_match])
        edges = pa.record_batch(
            {"node": batch["node"], "target": batch["node"].take(roots)}
        )
        return edges.filter(roots != np.arange(len(batch)))

    with_vectors = _assign_overlapping_blocks(
        filtered_keys.where("wanted"), window
    ).join(points.select("node", "vector"), "node")
    return tiles.map_groups(
        with_vectors, _BLOCK_KEYS, ["position"], verify, "node bigint, target bigint"
    )


def _make_cosine_matcher(
    batch: pa.RecordBatch, threshold: float
) -> Callable[[slice, slice], np.ndarray]:
    values, offsets = flatten_list_array(batch["vector"])

    def get_unit_vectors(rows: slice) -> np.ndarray:
        return _normalize_rows(
            values[offsets[rows.start] : offsets[rows.stop]].reshape(
                rows.stop - rows.start, -1
            )
        )

    return (
        lambda left, right: get_unit_vectors(left) @ get_unit_vectors(right).T
        >= threshold
    )


def _assign_cores(members: DataFrame, threshold: float) -> DataFrame:
    """Assign a ``core`` to the vectors within half the threshold angle of their component's centroid."""
    in_core = (
        _cosine_to_centroid() > math.cos(math.acos(threshold) / 2) + _ROUNDING_MARGIN
    )
    with_centroids = join_lookup(
        members, _compute_centroids(members), ["bucket"], weight="n", spread_by=["node"]
    )
    return with_centroids.select(
        *members.columns, F.when(in_core, F.col("bucket")).alias("core")
    )


def _compute_centroids(members: DataFrame) -> DataFrame:
    """Compute the mean direction (``centre``) of the ``n`` vectors in each ``bucket``."""
    by_dimension = members.select(
        "bucket", F.posexplode(_normalize_vector(F.col("vector")))
    ).groupBy("bucket", "pos")
    by_bucket = by_dimension.agg(
        F.expr("sum(col) AS x"), F.expr("count(*) AS n")
    ).groupBy("bucket", "n")
    return by_bucket.agg(F.expr("sort_array(collect_list(struct(pos, x))).x AS centre"))


def _cosine_to_centroid() -> Column:
    """Return the cosine similarity of ``vector`` and ``centre``, or -1 if the centroid is zero."""
    centroid = F.col("centre")
    cosine = F.try_divide(
        _dot(_normalize_vector(F.col("vector")), centroid),
        F.sqrt(_dot(centroid, centroid)),
    )
    return F.least(F.greatest(cosine, F.lit(-1.0)), F.lit(1.0))


def _normalize_vector(vector: Column) -> Column:
    def divide(values: Column, divisor: Column) -> Column:
        return let(divisor, lambda d: F.transform(values, lambda x: x / d))

    scaled = divide(vector, F.greatest(F.array_max(vector), -F.array_min(vector)))
    return let(scaled, lambda values: divide(values, F.sqrt(_dot(values, values))))


def _dot(left: Column, right: Column) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def _iter_window_pairs(
    batch: pa.RecordBatch, groups: list[slice], window: int, max_hamming: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs of rows in the same group and window that have similar keys, one row offset at a time."""
    group_ids = np.repeat(
        np.arange(len(groups)), [rows.stop - rows.start for rows in groups]
    )
    positions = batch["position"].to_numpy()
    bits = batch["bits"].to_numpy().view(np.uint64)
    for shift in range(1, min(window + 1, len(batch))):
        in_window = (group_ids[shift:] == group_ids[:-shift]) & (
            positions[shift:] - positions[:-shift] <= window
        )
        left = np.flatnonzero(
            in_window & (np.bitwise_count(bits[shift:] ^ bits[:-shift]) <= max_hamming)
        )
        yield left, left + shift


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    matrix = matrix.astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@lru_cache(maxsize=4)
def _generate_hyperplanes(size: int, sweeps: range, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, size, sweeps.start]).standard_normal(
        (len(sweeps), size, _KEY_BITS)
    )
