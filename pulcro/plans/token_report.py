"""Token counts and cost estimates for sending workbooks or notes to language models."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulcro.functions.tokens import NULL_TEXT, Vocabulary
from pulcro.operators.duplicates import first_per_key
from pulcro.operators.pricing import (
    BUNDLED_VOCABULARIES,
    PriceList,
    billed_cost,
    resolve_models,
)
from pulcro.session import checkpoint, create_literal_df
from pulcro.sources.listing import WORKBOOK_FILE_PATTERN, list_files, basename
from pulcro.sources.scan import scan_cells

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WorkbookCosts:
    """``costs`` has ``archivo``, then ``tokens_<model>`` and ``costo_<model>``; ``unreadable`` lists read errors."""

    costs: DataFrame
    unreadable: DataFrame


def price_workbooks(
    spark: SparkSession,
    folder: str,
    prices: DataFrame,
    models: Sequence[str],
    *,
    files: DataFrame | None = None,
    vocabularies: Sequence[Vocabulary] = BUNDLED_VOCABULARIES,
) -> WorkbookCosts:
    """Compute token counts and costs across all sheets of each workbook directly in ``folder``.

    The folder is read from the file system, or from the ``files`` table. Unreadable workbooks stay in the
    report with no tokens. A model missing from ``prices`` uses the first vocabulary and has zero cost.
    """
    models_df = create_literal_df(spark, model_name=models)
    price_list = PriceList.of(
        models_df.join(prices, "model_name", "left"), vocabularies
    )

    cells = scan_cells(
        list_files(spark, [folder], files, WORKBOOK_FILE_PATTERN)
    ).data_and_files()
    token_counts = cells.select(
        "file_path", "row_no", "problem", price_list.count("cell_text").alias("tokens")
    )
    totals = checkpoint(
        token_counts.groupBy("file_path").agg(
            price_list.total("tokens", weight="int(row_no > 0)").alias("tokens"),
            F.max("problem").alias("reason"),
        )
    )
    if totals.isEmpty():
        log.warning("%s holds no workbook", folder)

    per_model = price_list.per_model(totals, "tokens").withColumn(
        "cost", billed_cost("tokens")
    )
    pivoted = (
        per_model.groupBy(basename("file_path"))
        .pivot("model_name", list(models))
        .agg(F.max("tokens"), F.max("cost"))
    )
    costs = pivoted.toDF(
        "archivo",
        *(f"{measure}_{model}" for model in models for measure in ("tokens", "costo")),
    )
    return WorkbookCosts(
        costs, totals.where("reason IS NOT NULL").select("file_path", "reason")
    )


def count_tokens_per_note(
    notes: DataFrame, price_list: PriceList, *passthrough_columns: str
) -> DataFrame:
    """Return one row per ``note_id`` with ``passthrough_columns`` and the body's token counts as ``n_tokens``.

    Tokens are counted first, so deduplicating redelivered notes shuffles counts instead of text.
    """
    token_counts = notes.select(
        "note_id", *passthrough_columns, price_list.count("body").alias("n_tokens")
    )
    return token_counts.groupBy("note_id", *passthrough_columns).agg(
        price_list.greatest("n_tokens").alias("n_tokens")
    )


def estimate_note_tokens(
    notes: DataFrame, price_list: PriceList, sample_size: int = 5000
) -> DataFrame:
    """Return one row with ``n_notes``, ``n_sampled`` and ``est_tokens``, the estimated total per vocabulary.

    Uses priority sampling (Duffield, Lund and Thorup, 2007) by length in bytes: long notes, which
    hold much of the text, are always tokenized, and sampled short notes are weighted to represent the
    rest. The sample's tokens per byte are applied to the exact total length. Priorities are derived from a
    hash of the id, so the result is deterministic. It is exact for up to ``sample_size`` notes.
    """
    note_sizes = notes.selectExpr(
        "note_id", f"octet_length(nvl(body, '{NULL_TEXT}')) AS size"
    ).distinct()
    priorities = note_sizes.withColumn(
        "priority",
        F.expr("size / (shiftrightunsigned(xxhash64(note_id), 11) + 1) * pow(2, 53)"),
    )
    sampled_ids = checkpoint(
        priorities.orderBy(F.desc("priority"), "note_id").limit(sample_size)
    )
    n_notes, total_size = note_sizes.selectExpr(
        "count(*)", "coalesce(sum(size), 0)"
    ).first()
    threshold = (
        sampled_ids.agg(F.min("priority")).first()[0] if n_notes > sample_size else 0.0
    )

    sample = first_per_key(
        notes.select("note_id", "body").join(F.broadcast(sampled_ids), "note_id"),
        ["note_id"],
        ["size"],
    )
    sample_weight = F.greatest(F.lit(1.0), F.try_divide(F.lit(threshold), "size"))
    token_counts = sample.select(
        "size", sample_weight.alias("weight"), price_list.count("body").alias("tokens")
    )
    totals = token_counts.agg(
        F.expr("count(*) AS n_sampled"),
        F.expr("sum(size * weight) AS size"),
        price_list.total("tokens", "weight").alias("tokens"),
    )
    estimate_sql = f"transform(tokens, counted -> bigint(rint(try_divide(counted, size) * {total_size}L)))"
    return totals.selectExpr(
        f"{n_notes}L AS n_notes", "n_sampled", f"{estimate_sql} AS est_tokens"
    )


def estimate_model_costs(
    sources: Mapping[str, DataFrame], prices: DataFrame, model_names: Sequence[str]
) -> DataFrame:
    """Estimate the per-model cost of all cells of each text table in ``sources``; see :func:`resolve_models`."""
    models = checkpoint(resolve_models(prices, model_names))
    price_list = PriceList.of(models)

    def aggregate_source(name: str, cells: DataFrame) -> DataFrame:
        token_counts = cells.select(price_list.count(*cells.columns).alias("n_tokens"))
        n_cells = F.expr(f"count(*) * {len(cells.columns)} AS n_cells")
        return token_counts.agg(
            F.lit(name).alias("source_name"),
            n_cells,
            price_list.total("n_tokens").alias("n_tokens"),
        )

    per_model = price_list.per_model(
        reduce(DataFrame.union, starmap(aggregate_source, sources.items())), "n_tokens"
    )
    return per_model.join(models.drop("input_usd_per_1k"), "model_name").select(
        F.col("model_name").alias("requested_name"),
        *("source_name", "matched_model", "vocabulary", "n_cells", "n_tokens"),
        billed_cost("n_tokens").alias("cost_usd"),
    )
