import random
import string
from collections import Counter
from functools import cache

import pyarrow as pa
import pytest

from pulcro.llm.spot_signatures import (
    ANTECEDENTS,
    STOP_WORDS,
    SpotSignatureConfig,
    is_match,
    fingerprint_similarity,
    match_fingerprints,
    spot_fingerprint,
)
from pulcro.llm.tiles import NODES_PER_BLOCK
from tests.helpers import assert_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    brute_force_classes,
    make_df,
    make_documents_df,
    with_conflicting_columns,
)

COMMON = {*ANTECEDENTS, *STOP_WORDS}


@cache
def signatures(text):
    words = [
        word
        for raw in (text or "").lower().split()
        if (word := raw.strip(string.punctuation))
    ]
    anchors = set(words) & set(ANTECEDENTS) or set(words)
    counts = Counter()
    chain = ()
    for word in reversed(words):
        counts[word, *chain] += word in anchors
        chain = chain if word in COMMON else (word, *chain[:1])
    return +counts


def jaccard(first, second):
    intersection_size = (signatures(first) & signatures(second)).total()
    union_size = (
        signatures(first).total() + signatures(second).total() - intersection_size
    )
    return intersection_size / union_size if union_size else 1.0


def test_fingerprints_ignore_boilerplate():
    prose = "At a rally to kick off a weeklong campaign for the South Carolina primary"
    with_boilerplate = f"Home | News | Sport\n{prose.upper()}!\nContact | Imprint"
    first, second, other = (
        SpotSignatureConfig()
        .fingerprints(pa.array([prose, with_boilerplate, prose.replace("kick", "see")]))
        .to_pylist()
    )
    assert first == second and len(first) == 3 and len(set(first) & set(other)) == 2


def test_chains_can_skip_words():
    config = SpotSignatureConfig(anchors=("The",), chain_length=1, distance=2)
    first, second, third = config.fingerprints(
        pa.array(["the red fox", "the old fox", "the red hen"])
    ).to_pylist()
    assert first == second != third


def test_similarity_matches_multiset_jaccard(spark, documents):
    texts = [doc["text"] for doc in documents] + EDGE_CASE_TEXTS
    pairs = [
        (text, text and text[: len(text) * (n % 10 + 1) // 10])
        for n, text in enumerate(texts)
    ]
    pairs += zip(texts, texts[1:])
    pairs_df = make_df(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    )
    fingerprints_df = pairs_df.select(
        "n", spot_fingerprint("a").alias("a"), spot_fingerprint("b").alias("b")
    )
    expected = [
        (n, jaccard(*pair), jaccard(*pair) >= 0.8) for n, pair in enumerate(pairs)
    ]
    assert_rows(
        fingerprints_df.select(
            "n", fingerprint_similarity("a", "b"), is_match("a", "b")
        ),
        expected,
    )


@pytest.mark.parametrize("threshold", [0.44, 0.8])
def test_fingerprint_clusters_match_brute_force(spark, documents, configure, threshold):
    configure(NODES_PER_BLOCK.key, 8)
    base_text = next(doc["text"] for doc in documents if 3000 < len(doc["text"]) < 6000)
    rows = [(doc["doc_id"], doc["text"]) for doc in documents[:120]]
    rows += [(1000 + size, base_text[:size]) for size in range(40, 3000, 50)]
    rows += [rows[0], (None, rows[1][1]), (5000, None), (5001, None), (5002, "")]
    docs = with_conflicting_columns(
        make_df(spark, rows, "doc_id bigint, text string"), "signatures"
    )
    result = match_fingerprints(
        docs.withColumn("fingerprint", spot_fingerprint("text")), threshold
    )
    assert_rows(
        result,
        brute_force_classes(
            rows, lambda a, b: signatures(a) and jaccard(a, b) >= threshold
        ),
    )


@pytest.mark.parametrize("threshold", [0.8, 1.0])
def test_dense_clusters_and_threshold_boundary(spark, configure, threshold):
    configure(NODES_PER_BLOCK.key, 40)
    rng, sets = random.Random(2), []
    for n_changed in [1] * 150 + [rng.randrange(2, 25) for _ in range(100)]:
        sets.append(
            {
                *rng.sample(range(150), 150 - n_changed),
                *rng.sample(range(200, 900), n_changed),
            }
        )
    # Add subsets at exactly 0.8 similarity and one element below, at sizes on both sides of a bitmap width boundary.
    for size in (5, 145, 160, 300, 4700):
        sets += [
            set(range(1000 * size, 1000 * size + subset_size))
            for subset_size in (size, size * 4 // 5, size * 4 // 5 - 1)
        ]
    rows = list(enumerate([*sets, sets[0]]))
    fingerprints_df = make_df(
        spark,
        [(doc_id, sorted(elements)) for doc_id, elements in rows],
        "doc_id bigint, fingerprint array<bigint>",
    )
    expected = brute_force_classes(
        rows, lambda a, b: len(a & b) / len(a | b) >= threshold
    )
    assert_rows(match_fingerprints(fingerprints_df, threshold), expected)


def test_empty_input(spark):
    assert (
        match_fingerprints(
            make_documents_df(spark, []), fingerprint=spot_fingerprint("text")
        ).collect()
        == []
    )
