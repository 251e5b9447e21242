"""Token counts and their cost for a list of language models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulcro.functions.columns import ColumnOrName, as_column
from pulcro.functions.tokens import Vocabulary, token_counts
from pulcro.operators.lookup import broadcast_if_small
from pulcro.session import create_literal_df

# The first entry is the fallback for models with an unknown vocabulary.
BUNDLED_VOCABULARIES = (Vocabulary("byte_bpe_50k"), Vocabulary("byte_bpe_multi_50k"))


@dataclass(frozen=True)
class PriceList:
    """Language models with their input prices, and the distinct vocabularies they use.

    Text is tokenized once per vocabulary, not once per model. The counts stay in one array column
    through joins and aggregations, and are expanded to one row per model only at the end.
    """

    models: DataFrame
    vocabularies: tuple[Vocabulary, ...]

    @classmethod
    def of(
        cls,
        prices: DataFrame,
        known_vocabularies: Sequence[Vocabulary] = BUNDLED_VOCABULARIES,
    ) -> PriceList:
        """Build a price list from a table of ``model_name``, ``vocabulary`` and ``input_usd_per_1k``."""
        names = [vocabulary.name for vocabulary in known_vocabularies]
        resolved = F.when(
            F.col("vocabulary").isin(names), F.col("vocabulary")
        ).otherwise(names[0])
        used_names = prices.agg(F.collect_set(resolved)).first()[0] or names[:1]
        vocabularies = tuple(
            vocabulary
            for vocabulary in known_vocabularies
            if vocabulary.name in used_names
        )
        vocabulary_index = (
            F.array_position(
                F.lit([vocabulary.name for vocabulary in vocabularies]), resolved
            )
            - 1
        )
        models = prices.select(
            "model_name",
            "input_usd_per_1k",
            vocabulary_index.cast("int").alias("vocabulary_no"),
        )
        return cls(broadcast_if_small(models), vocabularies)

    def count(self, *texts: ColumnOrName) -> Column:
        """Count the tokens in a row's ``texts``, returning an array with one count per vocabulary."""
        return token_counts(texts, self.vocabularies)

    def total(self, counts_col: str, weight: str = "1") -> Column:
        """Aggregate count arrays by element-wise sum, weighting each row by the SQL expression ``weight``."""
        return self._per_element(f"sum({counts_col}[{{}}] * ({weight}))")

    def greatest(self, counts_col: str) -> Column:
        """Aggregate count arrays by element-wise maximum; duplicates of one row yield that row's counts."""
        return self._per_element(f"max({counts_col}[{{}}])")

    def per_vocabulary(self, df: DataFrame, *counts_cols: str) -> DataFrame:
        """Explode to one row per ``vocabulary_no``, replacing each count array with its element, or 0 if null."""
        exploded = df.withColumn(
            "vocabulary_no", F.explode(F.lit(list(range(len(self.vocabularies)))))
        )
        return exploded.withColumns(
            {
                name: F.expr(f"coalesce({name}[vocabulary_no], 0)")
                for name in counts_cols
            }
        )

    def with_models(self, df: DataFrame) -> DataFrame:
        """Expand per-vocabulary rows to per-model rows, adding ``model_name`` and ``input_usd_per_1k``."""
        return df.join(self.models, "vocabulary_no").drop("vocabulary_no")

    def per_model(self, df: DataFrame, *counts_cols: str) -> DataFrame:
        """Apply :meth:`per_vocabulary` followed by :meth:`with_models`."""
        return self.with_models(self.per_vocabulary(df, *counts_cols))

    def _per_element(self, template: str) -> Column:
        return F.expr(
            f"array({', '.join(template.format(i) for i in range(len(self.vocabularies)))})"
        )


def resolve_models(
    prices: DataFrame,
    names: Sequence[str],
    known_vocabularies: Sequence[Vocabulary] = BUNDLED_VOCABULARIES,
) -> DataFrame:
    """Build a price table for the given model names, each with its ``matched_model`` in ``prices``.

    A name such as ``alto-2025-06`` uses the vocabulary of its longest exact or hyphen-delimited prefix
    match, falling back to the first of ``known_vocabularies``. Only an exact match supplies a price.
    """
    prefixes = [
        (name, name[:i])
        for name in names
        for i, character in enumerate(f"{name}-")
        if character == "-"
    ]
    requested = create_literal_df(
        prices.sparkSession,
        name=[name for name, _ in prefixes],
        stem=[prefix for _, prefix in prefixes],
    )
    matches = requested.join(prices, F.expr("stem = model_name"), "left").groupBy(
        "name"
    )
    vocabulary = F.expr("max_by(vocabulary, model_name)")
    is_known = vocabulary.isin([entry.name for entry in known_vocabularies])
    return matches.agg(
        F.max("model_name").alias("matched_model"),
        F.when(is_known, vocabulary)
        .otherwise(known_vocabularies[0].name)
        .alias("vocabulary"),
        F.expr(
            "max(input_usd_per_1k) FILTER (WHERE name = model_name) AS input_usd_per_1k"
        ),
    ).withColumnRenamed("name", "model_name")


def input_cost(
    tokens: ColumnOrName, usd_per_1k: ColumnOrName = "input_usd_per_1k"
) -> Column:
    """Return the unrounded cost in USD, or 0 for a model without a price."""
    return F.coalesce(as_column(tokens) / 1000.0 * as_column(usd_per_1k), F.lit(0.0))


def billed_cost(
    tokens: ColumnOrName, usd_per_1k: ColumnOrName = "input_usd_per_1k"
) -> Column:
    """Return :func:`input_cost` rounded to the nearest cent.

    ``format_number`` rounds the exact binary value. ``round`` and ``bround`` use its shortest decimal
    representation, so they would bill 0.015, which is stored as slightly less, as 0.02.
    """
    cost = input_cost(tokens, usd_per_1k)
    return F.coalesce(
        F.replace(F.format_number(cost, 2), F.lit(",")).try_cast("double"), cost
    )
