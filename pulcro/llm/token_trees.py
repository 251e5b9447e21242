"""Incremental token counts, updated after edits without re-encoding the whole document.

A document is split into leaves of a few words at guaranteed pre-token boundaries, so its
token count is the sum over its leaves. Two sum trees, of characters and of tokens, are stored as
arrays in heap order: node 1 is the root, and node ``i`` has the children ``2i`` and ``2i + 1``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulcro.functions.arrow import get_utf8_buffers
from pulcro.functions.columns import as_column
from pulcro.llm.batches import (
    to_list_array,
    iter_indexed_slices,
    lengths_to_offsets,
    iter_slices,
    split,
    flatten_list_array,
)
from pulcro.llm.byte_bpe import DEFAULT_FILE, SLICE_BYTES, load_byte_bpe
from pulcro.llm.frames import unnest_rows, join_key_attributes, nest_rows
from pulcro.llm.vocabularies import WordEncoder, broadcast_vocabulary
from pulcro.operators.lookup import join_lookup

_WORDS_PER_LEAF = 16
_TREE_SCHEMA = "struct<chars: array<int>, tokens: array<int>>"


def build_token_trees(
    docs: DataFrame, tokenizer_path: str | None = None, *, text: str = "text"
) -> DataFrame:
    """Add each document's ``n_tokens`` and the ``token_tree`` that :func:`apply_edits` keeps up to date.

    Null and empty texts have no tokens. Each row is tokenized in full and independently, without a shuffle.
    """
    vocabulary = broadcast_vocabulary(tokenizer_path, DEFAULT_FILE)

    @F.arrow_udf(_TREE_SCHEMA)
    def build_trees(texts: pa.Array) -> pa.Array:
        return _trees_to_struct_array(
            [
                build_sum_tree(leaves)
                for leaves in _build_leaves(load_byte_bpe(vocabulary.value), texts)
            ]
        )

    with_trees = nest_rows(docs, tree=build_trees(as_column(text)))
    return unnest_rows(
        with_trees, n_tokens=F.expr("bigint(tree.tokens[1])"), token_tree=F.col("tree")
    )


def apply_edits(
    trees: DataFrame,
    edits: DataFrame,
    tokenizer_path: str | None = None,
    *,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Apply one patch to the result of :func:`build_token_trees`, or of an earlier call with the same tokenizer.

    ``edits`` has ``key``, ``start``, ``length`` and ``replacement``: each edit replaces ``length`` code
    points at ``start``. As in a diff, all positions refer to the text before the patch. The text,
    ``n_tokens`` and ``token_tree`` are updated; ``token_change`` and ``n_reencoded``, the number of
    characters re-encoded, are added. Only leaves that overlap an edit or its two neighbouring
    characters are re-encoded, and documents without edits are never sent to Python.

    An edit is ignored if its key is null or unmatched, or its start is null or out of range. A null or
    negative length is treated as 0, and a null replacement or edited null text as empty. Edits with the
    same start are deduplicated by greatest length, then greatest replacement, so a document retains at
    most one edit per character regardless of input size. Overlapping deletions are applied once. Rows
    that share a key all receive its edits.
    """
    vocabulary = broadcast_vocabulary(tokenizer_path, DEFAULT_FILE)

    @F.arrow_udf(f"struct<text: string, tree: {_TREE_SCHEMA}, n_reencoded: bigint>")
    def patch_trees(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, sum_trees, patches in batches:
            for row_slice, chunk in iter_indexed_slices(texts, SLICE_BYTES):
                yield _apply_patches(
                    load_byte_bpe(vocabulary.value),
                    chunk,
                    sum_trees[row_slice],
                    patches[row_slice],
                )

    joined = join_key_attributes(
        trees, as_column(key), _collect_patches(trees, edits, text, key)
    )
    old_text = F.col("row")[text]
    old_tree = F.col("row.token_tree")
    has_edits = F.col("edits").isNotNull()
    patched = joined.withColumn(
        "new",
        patch_trees(F.when(has_edits, old_text), F.when(has_edits, old_tree), "edits"),
    )
    tree = F.when(has_edits, F.col("new.tree")).otherwise(old_tree)
    return unnest_rows(
        patched,
        **{text: F.when(has_edits, F.col("new.text")).otherwise(old_text)},
        n_tokens=tree["tokens"][1].cast("bigint"),
        token_tree=tree,
        token_change=(tree["tokens"][1] - old_tree["tokens"][1]).cast("bigint"),
        n_reencoded=F.col("new.n_reencoded"),
    )


def _collect_patches(
    trees: DataFrame, edits: DataFrame, text: str, key: str
) -> DataFrame:
    """Collect the valid, deduplicated edits into one sorted array per key."""
    change = F.expr(
        "struct(greatest(bigint(length), 0L) AS length, nvl(replacement, '') AS replacement)"
    )
    changes = (
        edits.select(
            as_column(key).alias("key"),
            F.col("start").cast("bigint"),
            change.alias("change"),
        )
        .where("start >= 0")
        .groupBy("key", "start")
        .agg(F.max("change").alias("change"))
    )
    key_stats = (
        trees.select(
            as_column(key).alias("key"), F.length(as_column(text)).alias("n_chars")
        )
        .groupBy("key")
        .agg(F.expr("nvl(max(n_chars), 0) AS n_chars"), F.expr("count(*) AS n_rows"))
        .join(changes.groupBy("key").agg(F.expr("count(*) AS n_edits")), "key")
    )
    joined = join_lookup(
        changes, key_stats, ["key"], weight="n_edits", spread_by=["start"], how="inner"
    )
    valid_edits = joined.where("start <= n_chars")
    return valid_edits.groupBy("key", "n_rows").agg(
        F.expr("sort_array(collect_list(struct(start, change.*))) AS edits")
    )


def build_sum_tree(leaves: np.ndarray) -> np.ndarray:
    """Build a sum tree over rows of (characters, tokens), padded with empty leaves to a power of two."""
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    tree = np.zeros((2 * width, 2), np.int32)
    tree[width : width + len(leaves)] = leaves
    while width > 1:
        tree[width // 2 : width] = (
            tree[width : 2 * width : 2] + tree[width + 1 : 2 * width : 2]
        )
        width //= 2
    return tree


@dataclass
class _Region:
    """Contiguous leaves to re-encode, with their node range, character range and edits."""

    first: int
    last: int
    start: int
    stop: int
    edits: list[tuple[int, int, str]] = field(default_factory=list)

    def edited(self, text: str) -> str:
        parts, cursor = [], self.start
        for start, stop, replacement in self.edits:
            parts += [text[cursor:start], replacement]
            cursor = max(cursor, stop)
        return "".join(parts) + text[cursor : self.stop]


def _apply_patches(
    encoder: WordEncoder, texts: pa.Array, sum_trees: pa.StructArray, patches: pa.Array
) -> pa.StructArray:
    (char_counts, offsets), (token_counts, _) = map(
        flatten_list_array, sum_trees.flatten()
    )
    trees = split(np.stack([char_counts, token_counts], axis=1), offsets)
    old_texts = texts.to_pylist()
    regions_per_doc = [
        _find_affected_regions(tree, edits or [])
        for tree, edits in zip(trees, patches.to_pylist())
    ]
    region_texts = [
        region.edited(text)
        for text, regions in zip(old_texts, regions_per_doc)
        for region in regions
    ]
    encoded_regions = zip(
        region_texts, _build_leaves(encoder, pa.array(region_texts, pa.large_string()))
    )

    new_texts, new_trees, n_reencoded = [], [], []
    for text, tree, regions in zip(old_texts, trees, regions_per_doc):
        parts, cursor, new_leaves = [], 0, []
        for region, (new_text, leaves) in zip(regions, encoded_regions):
            parts += [text[cursor : region.start], new_text]
            cursor = region.stop
            new_leaves.append(leaves)
        new_texts.append("".join(parts) + text[cursor:])
        new_trees.append(_replace_leaves(tree, regions, new_leaves))
        n_reencoded.append(sum(map(len, parts[1::2])))
    columns = [
        pa.array(new_texts, pa.string()),
        _trees_to_struct_array(new_trees),
        pa.array(n_reencoded, pa.int64()),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "tree", "n_reencoded"])


def _find_affected_regions(tree: np.ndarray, edits: list[dict]) -> list[_Region]:
    """Find the regions to re-encode.

    A word boundary depends on its adjacent characters, so each edit is widened by one on both sides.
    """
    regions: list[_Region] = []
    char_counts = tree[:, 0].tolist()
    for edit in edits:
        start = edit["start"]
        stop = min(edit["start"] + edit["length"], char_counts[1])
        if start > char_counts[1]:
            break
        first_leaf, region_start = _find_leaf(char_counts, max(start - 1, 0))
        last_leaf, last_start = _find_leaf(
            char_counts, max(min(stop, char_counts[1] - 1), 0)
        )
        if not regions or first_leaf > regions[-1].last:
            regions.append(_Region(first_leaf, last_leaf, region_start, 0))
        region = regions[-1]
        region.last, region.stop = max(region.last, last_leaf), max(
            region.stop, last_start + char_counts[last_leaf]
        )
        region.edits.append((start, stop, edit["replacement"]))
    return regions


def _find_leaf(char_counts: list[int], position: int) -> tuple[int, int]:
    """Return the leaf containing the character at ``position``, and that leaf's start offset."""
    node, offset = 1, 0
    while 2 * node < len(char_counts):
        node *= 2
        if position >= offset + char_counts[node]:
            node, offset = node + 1, offset + char_counts[node]
    return node, offset


def _replace_leaves(
    tree: np.ndarray, regions: list[_Region], new_leaves: list[np.ndarray]
) -> np.ndarray:
    """Update the regions' leaves and their ancestors in place, or rebuild the tree if a region needs more leaves."""
    if any(
        len(leaves) > region.last - region.first + 1
        for region, leaves in zip(regions, new_leaves)
    ):
        parts, cursor = [], len(tree) // 2
        for region, leaves in zip(regions, new_leaves):
            parts += [tree[cursor : region.first], leaves]
            cursor = region.last + 1
        leaves = np.concatenate([*parts, tree[cursor:]])
        return build_sum_tree(leaves[leaves[:, 0] > 0])
    for region, leaves in zip(regions, new_leaves):
        low, high = region.first, region.last + 1
        tree[low:high] = 0
        tree[low : low + len(leaves)] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            tree[low:high] = (
                tree[2 * low : 2 * high : 2] + tree[2 * low + 1 : 2 * high : 2]
            )
    return tree


def _build_leaves(encoder: WordEncoder, texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield each text's per-leaf character and token counts. A short final leaf is merged into the previous one."""
    for chunk in iter_slices(texts, SLICE_BYTES):
        data, offsets = get_utf8_buffers(chunk)
        words = encoder.encode(data, offsets)
        n_words = np.diff(words.text_words)
        n_leaves = np.maximum(n_words // _WORDS_PER_LEAF, n_words > 0)
        leaf_offsets = lengths_to_offsets(n_leaves)
        shifts = np.repeat(
            words.text_words[:-1] - leaf_offsets[:-1] * _WORDS_PER_LEAF, n_leaves
        )
        bounds = np.append(
            shifts + np.arange(leaf_offsets[-1]) * _WORDS_PER_LEAF, words.text_words[-1]
        )
        byte_offsets = words.word_bytes[bounds]
        char_offsets = byte_offsets - np.searchsorted(
            np.flatnonzero(data & 0xC0 == 0x80), byte_offsets
        )
        yield from split(
            np.stack(
                [np.diff(char_offsets), np.diff(words.word_tokens[bounds])], axis=1
            ),
            leaf_offsets,
        )


def _trees_to_struct_array(trees: list[np.ndarray]) -> pa.StructArray:
    nodes = np.concatenate(trees)
    offsets = lengths_to_offsets([len(tree) for tree in trees])
    return pa.StructArray.from_arrays(
        [to_list_array(sums.copy(), offsets) for sums in nodes.T], ["chars", "tokens"]
    )
