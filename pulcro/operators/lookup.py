"""Skew-tolerant joins against per-key lookup tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from pulcro.functions.columns import quote_identifier
from pulcro.session import checkpoint
from pulcro.settings import BROADCAST_BYTES, ROWS_PER_SALT

# Any group outside the largest 100,000 holds under 0.001% of the rows and does not need salting.
_MAX_SALTED_GROUPS = 100_000


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    weight: str,
    spread_by: Sequence[str],
    how: str = "left",
    stored: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup``, which has one row per key, using null-safe equality.

    Replaces a window aggregate, which would process an entire group in one task.
    A small ``lookup`` is broadcast. Otherwise a shuffle join is used and skewed keys are salted:
    ``weight`` is the ``lookup`` column with each key's row count, and ``spread_by`` lists columns
    of ``df`` that vary within a key. The salt is deterministic, so task retries are safe.
    ``lookup`` is read several times, so it is checkpointed unless ``stored`` marks it as already materialized.
    """
    lookup = lookup if stored else checkpoint(lookup)
    if fits_broadcast(lookup):
        return join_null_safe(df, F.broadcast(lookup), keys, how)

    key_hash = F.xxhash64(*map(quote_identifier, keys))
    n_salts = F.ceil(F.col(weight) / ROWS_PER_SALT.of(df.sparkSession))
    skewed_keys = checkpoint(
        lookup.where(n_salts > 1)
        .groupBy(key_hash.alias("_group"))
        .agg(F.max(n_salts).alias("_salts"))
        .orderBy(F.desc("_salts"), "_group")
        .limit(_MAX_SALTED_GROUPS)
    )

    def add_salt_count(side: DataFrame) -> DataFrame:
        joined = side.withColumn("_group", key_hash).join(
            F.broadcast(skewed_keys), "_group", "left"
        )
        return joined.withColumn("_salts", F.expr("coalesce(_salts, 1)")).drop("_group")

    df = add_salt_count(df).withColumn(
        "_salt", F.pmod(F.xxhash64(*map(quote_identifier, spread_by)), "_salts")
    )
    lookup = add_salt_count(lookup).withColumn(
        "_salt", F.expr("explode(sequence(0, _salts - 1))")
    )
    return join_null_safe(
        df, lookup.drop("_salts").hint("merge"), [*keys, "_salt"], how
    ).drop("_salt", "_salts")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join, keeping only the left side's key columns."""
    key_aliases = {key: f"_twin_{i}" for i, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quote_identifier(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(key_aliases), F.expr(condition), how
    ).drop(*key_aliases.values())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within ``spark.pulcro.broadcastBytes``. Triggers a Spark job."""
    size_exprs = [str(16 * (len(df.columns) + 1))]
    for column in df.schema:
        if isinstance(
            column.dataType, (StringType, BinaryType, StructType, ArrayType, MapType)
        ):
            size_exprs.append(
                f"coalesce(octet_length(CAST({quote_identifier(column.name)} AS STRING)), 0L)"
            )
    size_bytes = df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]
    return size_bytes <= BROADCAST_BYTES.of(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` passes :func:`fits_broadcast`, or a sort-merge join hint otherwise."""
    return df.hint("broadcast" if fits_broadcast(df) else "merge")
