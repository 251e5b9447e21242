import math

import numpy as np

from pulcro.llm.projection_passes import (
    RandomProjectionSearch,
    find_near_duplicate_vectors,
)
from pulcro.llm.queries import embedding_duplicates
from pulcro.llm.tiles import NODES_PER_BLOCK
from tests.helpers import assert_rows, write_tables
from tests.llm.samples import brute_force_classes, make_df, with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>, label string"


def rotate_randomly(vector, cosine, rng):
    """Return a random unit vector with the given cosine similarity to the unit vector ``vector``."""
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= orthogonal @ vector * vector
    return cosine * vector + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def rotate_away_from_axis(vector, axis, cosine):
    """Rotate the unit vector ``vector`` directly away from ``axis`` by the angle with the given cosine."""
    orthogonal = vector @ axis * vector - axis
    return cosine * vector + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def assert_all_links_in_one_label(spark, vectors, search=RandomProjectionSearch()):
    normalized = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    n_links = np.concatenate(
        [
            (chunk @ normalized.T >= 0.98).sum(axis=1) - 1
            for chunk in np.array_split(normalized, 50)
        ]
    )
    rows = [(i, vector.tolist(), "a") for i, vector in enumerate(vectors)]
    result = find_near_duplicate_vectors(make_df(spark, rows, SCHEMA), search).select(
        "vec_id", "n_links"
    )
    actual = sum(row.n_links for row in result.collect()) // 2
    expected = int(n_links.sum()) // 2
    assert actual == expected
    assert_rows(result, enumerate(n_links.tolist()))


def test_synthetic_pairs_clusters_and_chains_match_brute_force(
    spark, small_dir, tmp_path, configure, many_partitions
):
    configure(NODES_PER_BLOCK.key, 100)
    rng = np.random.default_rng(3)
    base = rng.standard_normal((900, 64))
    vectors = list(base / np.linalg.norm(base, axis=1, keepdims=True))
    vectors += [
        rotate_randomly(vector, rng.uniform(0.975, 0.985), rng)
        for vector in vectors[:300]
    ]
    vectors += [rotate_randomly(vectors[0], 0.99, rng) for _ in range(300)] + [
        vectors[1]
    ] * 200
    vectors += [
        rotate_randomly(vectors[2], rng.uniform(0.985, 1), rng) for _ in range(400)
    ]
    for _ in range(15):
        vectors.append(rotate_randomly(vectors[-1], 0.985, rng))
    matrix = np.array(vectors, np.float32)[rng.permutation(len(vectors))]
    labels = (rng.random(len(matrix)) < 0.1).astype(int)
    rows = [
        {"vec_id": i, "embedding": vector.tolist(), "label": int(labels[i])}
        for i, vector in enumerate(matrix)
    ]

    normalized = matrix.astype(float) / np.linalg.norm(
        matrix.astype(float), axis=1, keepdims=True
    )
    adjacency = (
        (normalized @ normalized.T >= 0.98) & (labels[:, None] == labels)
    ).tolist()
    expected = brute_force_classes(
        [(i, i) for i in range(len(rows))], lambda i, j: adjacency[i][j]
    )
    assert (
        max(n_links for *_, n_links in expected) > 4 * RandomProjectionSearch().window
    )
    result = embedding_duplicates(
        spark, write_tables(tmp_path, small_dir, embeddings=rows)
    )
    assert_rows(
        result,
        [(vec_id, n_links, root, vec_id == root) for vec_id, root, n_links in expected],
    )


def test_windows_span_block_boundaries(spark, many_partitions):
    base = np.random.default_rng(5).standard_normal((400, 32))
    rows = [
        (2 * i + copy_index, (vector * (1 + copy_index)).tolist(), "a")
        for i, vector in enumerate(base)
        for copy_index in (0, 1)
    ]
    result = find_near_duplicate_vectors(
        make_df(spark, rows, SCHEMA), RandomProjectionSearch(window=1, passes=1)
    )
    assert_rows(
        result,
        [(vec_id, 1, vec_id - vec_id % 2, vec_id % 2 == 0) for vec_id in range(800)],
    )


def test_windows_span_batch_and_slice_boundaries(spark, configure, many_partitions):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    base = np.random.default_rng(6).standard_normal((600, 32))
    rows = [
        (i, vector.tolist(), "a") for i, vector in enumerate([*base, *base[:200] * 2])
    ]
    result = find_near_duplicate_vectors(
        make_df(spark, rows, SCHEMA), RandomProjectionSearch(window=1, passes=1)
    )
    assert_rows(
        result,
        [
            (vec_id, int(vec_id % 600 < 200), vec_id % 600, vec_id < 600)
            for vec_id in range(800)
        ],
    )


def test_finds_pairs_in_narrow_cone(spark):
    rng = np.random.default_rng(7)
    vectors = [rotate_randomly(np.full(64, 1 / 8), 0.96, rng) for _ in range(5000)]
    vectors += [rotate_randomly(vector, 0.9805, rng) for vector in vectors[:500]]
    normalized = np.array(vectors)
    n_links = ((normalized @ normalized.T >= 0.98).sum(axis=1) - 1).tolist()
    rows = [(i, vector.tolist(), "cone") for i, vector in enumerate(vectors)]
    rows += [
        (-1 - i, vector.tolist(), "spread")
        for i, vector in enumerate(rng.standard_normal((500, 64)))
    ]
    result = find_near_duplicate_vectors(make_df(spark, rows, SCHEMA)).where(
        "n_links > 0"
    )
    assert_rows(
        result.select("vec_id", "n_links"), [(i, n) for i, n in enumerate(n_links) if n]
    )


def test_finds_pairs_in_cone_sharing_label_with_random_vectors(spark):
    rng = np.random.default_rng(8)
    vectors = [rotate_randomly(np.full(64, 1 / 8), 0.96, rng) for _ in range(5000)]
    vectors += [rotate_randomly(vector, 0.9801, rng) for vector in vectors[:3000]]
    assert_all_links_in_one_label(spark, [*vectors, *rng.standard_normal((16_000, 64))])


def test_links_outlier_to_its_only_neighbor_in_dense_cluster(spark, configure):
    configure(NODES_PER_BLOCK.key, 500)
    rng = np.random.default_rng(9)
    axis = np.full(64, 1 / 8)
    cluster = [rotate_randomly(axis, 0.9995, rng) for _ in range(3000)]
    outliers = [rotate_away_from_axis(vector, axis, 0.9805) for vector in cluster[:40]]
    assert_all_links_in_one_label(
        spark, [*cluster, *outliers, *rng.standard_normal((3000, 64))]
    )


def test_finds_single_link_between_dense_clusters(spark, configure):
    configure(NODES_PER_BLOCK.key, 500)
    rng = np.random.default_rng(10)
    axis = np.full(64, 1 / 8)
    bridge_start = rotate_randomly(axis, 0.99999, rng)
    bridge_end = rotate_away_from_axis(bridge_start, axis, 0.98001)
    centroids = (axis, rotate_away_from_axis(bridge_end, axis, 0.99999))
    vectors = [
        rotate_randomly(centroid, 0.99999, rng)
        for centroid in centroids
        for _ in range(1500)
    ]
    assert_all_links_in_one_label(
        spark, [*vectors, bridge_start, bridge_end], RandomProjectionSearch(passes=4)
    )


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [
        (vec_id, vector, "a") for vec_id, vector in enumerate(invalid_vectors * 2)
    ] + [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], "b"),
        (23, [1.0, 2.0, 0.0], "a"),
        (24, [-1.0, -2.0], "a"),
        (30, [1.0, 2.0], "a"),
        (30, [1.0, 2.0], "a"),
        (31, [1e300, 2e300], "a"),
        (None, [1e-300, 2e-300], "a"),
    ]
    result = find_near_duplicate_vectors(
        with_conflicting_columns(
            make_df(spark, rows, SCHEMA), "vector", "space", "kept"
        )
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows[:-4]]
    assert_rows(
        result,
        singletons
        + [
            (30, 3, 30, True),
            (30, 3, 30, True),
            (31, 3, 30, False),
            (None, 3, 30, False),
        ],
    )


def test_empty_input(spark):
    assert find_near_duplicate_vectors(make_df(spark, [], SCHEMA)).collect() == []


def test_pass_count_grows_slowly_with_input_size():
    search = RandomProjectionSearch()
    assert (
        search.passes_for(0) < search.passes_for(10**4) < search.passes_for(10**10) < 64
    )
