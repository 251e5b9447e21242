import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from pulcro.llm import tiles
from pulcro.llm.batches import align_batches_to_groups
from pulcro.llm.chosen_path import JaccardJoin, drop_near_duplicates, cluster_by_jaccard
from pulcro.llm.queries import near_duplicate_documents
from pulcro.llm.words import build_shingle_sets
from pulcro.settings import BROADCAST_BYTES, ROWS_PER_SALT
from tests.helpers import assert_rows, load
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    brute_force_classes,
    make_df,
    make_documents_df,
    with_conflicting_columns,
)


@cache
def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def is_similar(first, second):
    overlap = len(shingles(first) & shingles(second))
    return overlap > 0 and 5 * overlap >= 4 * (
        len(shingles(first)) + len(shingles(second)) - overlap
    )


def words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def test_shingle_set_sizes_match_python_sets():
    _, offsets = build_shingle_sets(pa.array(EDGE_CASE_TEXTS), 5)
    assert np.diff(offsets).tolist() == [
        len(shingles(text)) for text in EDGE_CASE_TEXTS
    ]


def test_groups_are_reassembled_across_batches():
    batches = [
        pa.record_batch({"k": pa.array(keys, pa.int64())})
        for keys in ([1, 1], [], [1], [1, 2, 3], [3])
    ]
    groups = [
        batch[rows]["k"].to_pylist()
        for batch, slices in align_batches_to_groups(batches, ["k"])
        for rows in slices
    ]
    assert groups == [[1, 1, 1, 1], [2], [3, 3]]


def test_near_duplicate_documents_match_brute_force(spark, data_dir):
    expected = brute_force_classes(
        [(doc["doc_id"], doc["text"]) for doc in load(data_dir, "documents")],
        is_similar,
    )
    assert sum(n_links > 0 for *_, n_links in expected) > 100
    assert_rows(
        near_duplicate_documents(spark, data_dir),
        [(*row, row[0] == row[1]) for row in expected],
    )


def test_large_buckets_are_split_and_tiled_without_losing_links(spark, configure):
    for setting, value in {
        tiles.NODES_PER_BLOCK: 40,
        BROADCAST_BYTES: 0,
        ROWS_PER_SALT: 50,
    }.items():
        configure(setting.key, value)
    rng = random.Random(2)
    near_duplicates = [
        words(0, 90).replace(f" w{rng.randint(1, 88)} ", f" edit{n} ")
        for n in range(150)
    ]
    near_duplicates += [
        f"{words(0, 90)} {'tail ' * (n % 12)}end{n}" for n in range(300)
    ]
    shared_prefix_texts = [
        f"{words(1000, 1030)} {words(2000 + 50 * n, 2050 + 50 * n)}" for n in range(150)
    ]
    chain = [words(20_000 + 6 * n, 20_080 + 6 * n) for n in range(20)]
    extended = [text + " more" for text in shared_prefix_texts[:30]]
    texts = (
        near_duplicates + shared_prefix_texts + extended + chain + [words(0, 90)] * 150
    )
    rng.shuffle(texts)
    result = cluster_by_jaccard(
        make_documents_df(spark, texts), JaccardJoin(bucket_limit=40)
    )
    assert_rows(
        result.select("doc_id", "class_id", "n_links"),
        brute_force_classes(list(enumerate(texts)), is_similar),
    )


def test_dense_cluster_links_are_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    row_counts = []
    original_compare = tiles.compare_tiles
    monkeypatch.setattr(
        tiles,
        "compare_tiles",
        lambda df, comparator: row_counts.append(df.count())
        or original_compare(df, comparator),
    )
    cluster_df = spark.range(20_000).selectExpr(
        "id AS doc_id", f"'{words(0, 60)} end' || id AS text"
    )
    assert_rows(
        cluster_by_jaccard(cluster_df).select("class_id", "n_links").distinct(),
        [(0, 19_999)],
    )
    assert sum(row_counts) < 20_000


EDGE_CASE_ROWS = [
    (1, None),
    (2, None),
    (3, ""),
    (4, " \n"),
    (5, "too short"),
    (6, "TOO   short"),
    (7, "too short too"),
    (8, words(0, 24)),
    (9, words(0, 20)),
    (10, words(100, 124)),
    (11, words(100, 119)),
    (12, words(200, 230)),
    (12, words(200, 230)),
    (12, words(300, 330)),
    (None, words(300, 331)),
    (None, words(400, 430)),
    (13, words(1000, 101_000)),
    (14, words(3000, 101_000)),
    (15, f"{words(1000, 51_000)} {words(200_000, 250_000)}"),
]


def test_edge_case_rows_and_threshold_boundary(spark):
    docs = with_conflicting_columns(
        make_df(spark, EDGE_CASE_ROWS, "doc_id bigint, text string"),
        "class_id",
        "identity",
    )
    expected = brute_force_classes(EDGE_CASE_ROWS, is_similar)
    assert {(9, 8, 1), (11, 11, 0), (14, 13, 1), (15, 15, 0), (None, 12, 1)} <= set(
        expected
    )
    assert_rows(
        cluster_by_jaccard(docs).select("doc_id", "class_id", "n_links"), expected
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    docs = with_conflicting_columns(
        make_df(spark, EDGE_CASE_ROWS, "doc_id bigint, text string"), "kept"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id"),
        zip([1, 2, 3, 4, 5, 7, 8, 10, 11, 12, 12, None, 13, 15]),
    )


def test_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_deeper_runs_need_more_repetitions_to_reach_target_recall():
    join = JaccardJoin()
    assert join.recall_of([1]) == pytest.approx(0.84, abs=0.01)
    assert (
        join.recall_of([12] * 8)
        < join.recall_of([4] * 8)
        < join.recall
        < join.recall_of([1] * 8)
    )
    with pytest.raises(ValueError, match="recall"):
        JaccardJoin(recall=1)
