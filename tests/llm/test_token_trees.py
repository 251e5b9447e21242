import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pulcro.functions.arrow import get_utf8_buffers
from pulcro.llm.batches import split
from pulcro.llm.byte_bpe import load_byte_bpe
from pulcro.llm.token_trees import apply_edits, build_token_trees
from pulcro.session import materialize
from tests.helpers import assert_rows, get_physical_plan
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_df,
    make_documents_df,
    with_conflicting_columns,
)

EDITS_SCHEMA = "doc_id bigint, start bigint, length bigint, replacement string"
REPLACEMENT_TEXTS = [
    "",
    "",
    " ",
    "  ",
    "\n",
    "'s",
    "ing",
    " é😀",
    "  ",
    "<|endoftext|>",
    " many new words" * 30,
]


def apply_text_edits(text, edits):
    parts, cursor = [], 0
    for start, length, replacement in sorted(edits):
        parts += [text[cursor:start], replacement]
        cursor = max(cursor, start + length)
    return "".join(parts) + text[cursor:]


def test_encoding_distinct_words_equals_encoding_whole_texts(tokenizer_dir, byte_ids):
    encoder = load_byte_bpe((tokenizer_dir / "byte_bpe_50k.json").read_bytes())

    @settings(deadline=None, max_examples=300)
    @given(st.lists(st.text("  \n\t\x0b\x1c\x85     　ast'1.é€😀"), min_size=1))
    def assert_matches_reference(texts):
        encoded = encoder.encode(*get_utf8_buffers(pa.array(texts)))
        assert [
            ids.tolist() for ids in split(encoded.ids, encoded.text_tokens)
        ] == list(map(byte_ids, texts))

    assert_matches_reference()


def test_rejects_non_byte_level_tokenizers(tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        load_byte_bpe((tokenizer_dir / "word_bpe_49k.json").read_bytes())


def test_token_counts_for_edge_case_texts(spark, byte_ids):
    trees = build_token_trees(
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_TEXTS), "n_tokens")
    )
    assert_rows(
        trees.select("doc_id", "n_tokens"),
        [(i, len(byte_ids(text))) for i, text in enumerate(EDGE_CASE_TEXTS)],
    )
    assert "Exchange" not in get_physical_plan(trees)


def test_incremental_edits_match_full_retokenization(spark, documents, byte_ids):
    rng = random.Random(4)
    texts = [doc["text"] for doc in documents] + EDGE_CASE_TEXTS[1:-1] * 10
    trees = build_token_trees(with_conflicting_columns(make_documents_df(spark, texts)))
    for _ in range(3):
        edits = []
        for doc_id, text in enumerate(texts):
            starts = {0, len(text), *(rng.randint(0, len(text)) for _ in range(30))}
            sampled_starts = rng.sample(sorted(starts), rng.randint(0, len(starts)))
            doc_edits = [
                (
                    start,
                    rng.choice([0, 0, 1, 1, 2, 7, 300]),
                    rng.choice(REPLACEMENT_TEXTS),
                )
                for start in sampled_starts
            ]
            texts[doc_id] = apply_text_edits(text, doc_edits)
            edits += [(doc_id, *edit) for edit in doc_edits]
        trees = materialize(
            apply_edits(
                trees, with_conflicting_columns(make_df(spark, edits, EDITS_SCHEMA))
            )
        )
        expected = [
            (doc_id, text, len(byte_ids(text))) for doc_id, text in enumerate(texts)
        ]
        assert_rows(trees.select("doc_id", "text", "n_tokens"), expected)


def test_small_edit_to_long_text_reencodes_only_a_short_span(spark, byte_ids):
    text = EDGE_CASE_TEXTS[-1]
    edits = make_df(spark, [(0, 300_000, 5, "short")], EDITS_SCHEMA)
    row = apply_edits(
        build_token_trees(make_documents_df(spark, [text])), edits
    ).first()
    assert (
        row.n_tokens
        == len(byte_ids(row.text))
        == len(byte_ids(text)) + row.token_change
    )
    assert 0 < row.n_reencoded < 300


def test_edge_case_edits(spark):
    docs = [
        (1, None),
        (2, "one two"),
        (2, "one"),
        (3, "abc"),
        (4, "abcdef"),
        (5, None),
        (None, "nameless"),
    ]
    edits = [
        (1, 0, None, "new"),
        (2, 4, 99, None),
        (3, 1, 1, "x"),
        (3, 1, 1, "y"),
        (3, 1, 1, "y"),
        (3, 1, -4, "z"),
        (3, 4, 0, "beyond the end"),
        (3, -1, 1, "before the start"),
        (3, None, 1, "nowhere"),
        (4, 1, 3, "-"),
        (4, 2, 1, "+"),
        (None, 0, 1, "nobody's"),
        (9, 0, 1, "unknown"),
    ]
    trees = build_token_trees(make_df(spark, docs, "doc_id bigint, text string"))
    result = apply_edits(trees, make_df(spark, edits, EDITS_SCHEMA))
    expected = [
        (1, "new"),
        (2, "one "),
        (2, "one"),
        (3, "ayc"),
        (4, "a-+ef"),
        (5, None),
        (None, "nameless"),
    ]
    assert_rows(result.select("doc_id", "text"), expected)
    assert_rows(
        apply_edits(trees, make_df(spark, [], EDITS_SCHEMA)).select(
            "token_change", "n_reencoded"
        ),
        [(0, 0)] * 7,
    )
    assert (
        apply_edits(trees.limit(0), make_df(spark, edits, EDITS_SCHEMA)).collect() == []
    )
