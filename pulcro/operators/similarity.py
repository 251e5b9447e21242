"""An exact similarity join for Levenshtein distance at most 2, using blocking to avoid a cross join.

Each target is split into eight blocks. Two edits affect at most two of them, so the other six appear
unchanged in any matching text. Both sides generate blocking keys by omitting two blocks and hashing
the remaining three quarters, and only pairs that share a key are compared. The number of keys per
text is fixed, regardless of its length.

When many targets share a key, such as names with a long common prefix, the edits can only be in the
omitted blocks. That quarter is then split recursively until no hot keys remain.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulcro.operators.lookup import join_lookup, broadcast_if_small
from pulcro.session import checkpoint

MAX_DISTANCE = 2
_NUM_BLOCKS = 8
_HOT_KEY_THRESHOLD = 16


def find_similar_pairs(
    texts: DataFrame, targets: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return all ``text`` and ``target`` pairs with edit ``distance`` at most 2, measured in code points.

    Both inputs must be deduplicated. Pairs must match on ``scope``; other columns pass through.
    """
    candidates = generate_candidate_pairs(texts, targets, scope).distinct()
    return candidates.withColumn(
        "distance", F.levenshtein("text", "target", MAX_DISTANCE)
    ).where("distance >= 0")


def generate_candidate_pairs(
    texts: DataFrame, targets: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the candidate pairs, with one row per shared blocking key."""
    block_pairs = list(combinations(range(_NUM_BLOCKS), 2))
    target_gaps = [(first, second, 0, 0) for first, second in block_pairs]
    # Possible length changes of each omitted block in the text. Adjacent blocks form one gap, which
    # also covers two edits within one block; non-adjacent blocks allow one edit each.
    text_gaps = [
        (first, first + 1, 0, delta)
        for first in range(_NUM_BLOCKS - 1)
        for delta in range(-2, 3)
    ]
    non_adjacent = [
        (first, second) for first, second in block_pairs if second > first + 1
    ]
    text_gaps += [
        (*blocks, *deltas)
        for blocks in non_adjacent
        for deltas in product((-1, 0, 1), repeat=2)
    ]

    candidates = []
    initial_key = F.xxhash64(F.lit(0), *scope)
    texts = texts.withColumns({"_key": initial_key, "_rest": F.col("text")})
    targets = targets.withColumns({"_key": initial_key, "_rest": F.col("target")})
    while True:
        probes, index = _generate_blocking_keys(
            texts, text_gaps
        ), _generate_blocking_keys(targets, target_gaps)
        key_counts = (
            index.where(f"length(_rest) > {MAX_DISTANCE}")
            .groupBy("_key")
            .agg(F.expr("count(*) AS _crowd"))
        )
        hot_keys = checkpoint(key_counts.where(f"_crowd > {_HOT_KEY_THRESHOLD}"))
        is_last_pass = hot_keys.isEmpty()
        cold_index = (
            index if is_last_pass else _join_hot_keys(index, hot_keys, "left_anti")
        )
        candidates.append(
            probes.drop("_rest").join(
                broadcast_if_small(cold_index.drop("_rest")), [*scope, "_key"]
            )
        )
        if is_last_pass:
            return reduce(DataFrame.unionByName, candidates).drop("_key")
        texts, targets = (
            checkpoint(_join_hot_keys(df, hot_keys, "left_semi").distinct())
            for df in (probes, index)
        )


def _join_hot_keys(df: DataFrame, hot_keys: DataFrame, how: str) -> DataFrame:
    return join_lookup(
        df,
        hot_keys,
        ["_key"],
        weight="_crowd",
        spread_by=["_rest"],
        how=how,
        stored=True,
    )


def _generate_blocking_keys(
    df: DataFrame, gaps: Sequence[tuple[int, int, int, int]]
) -> DataFrame:
    """Emit one row per way of omitting two blocks from ``_rest``; those blocks become the new ``_rest``.

    ``_key`` is rehashed with the target's length and the remaining blocks.
    """
    target_length = "(_length - _grown_a - _grown_b)"

    def offset(block: str) -> str:
        return f"CAST({block} * {target_length} div {_NUM_BLOCKS} AS INT)"

    head = f"left(_rest, {offset('_a')})"
    middle = f"substr(_rest, {offset('(_a + 1)')} + _grown_a + 1, {offset('_b')} - {offset('(_a + 1)')})"
    tail = f"substr(_rest, {offset('(_b + 1)')} + _grown_a + _grown_b + 1)"
    gap_columns = F.expr(f"inline(array({', '.join(map(str, gaps))}))").alias(
        "_a", "_b", "_grown_a", "_grown_b"
    )
    exploded = (
        df.withColumn("_length", F.length("_rest").cast("bigint"))
        .select("*", gap_columns)
        .where(f"{target_length} >= 0")
    )
    first_block = f"substr(_rest, {offset('_a')} + 1, {offset('(_a + 1)')} - {offset('_a')} + _grown_a)"
    second_block = f"substr(_rest, {offset('_b')} + _grown_a + 1, {offset('(_b + 1)')} - {offset('_b')} + _grown_b)"
    merged_blocks = f"substr(_rest, {offset('_a')} + 1, {offset('(_b + 1)')} - {offset('_a')} + _grown_b)"
    updates = {
        "_key": F.expr(
            f"xxhash64(_key, {target_length}, _a, _b, {head}, {middle}, {tail})"
        ),
        "_rest": F.expr(
            f"IF(_b = _a + 1, {merged_blocks}, {first_block} || {second_block})"
        ),
    }
    return exploded.withColumns(updates).select(*df.columns)
