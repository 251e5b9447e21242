"""Corpus pipeline that filters documents by language, deduplicates, redacts and packs them into training sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulcro.llm import stages

STAGES = [
    ("language_id", stages.filter_by_language_score),
    ("jaccard_join", stages.deduplicate_documents),
    ("secret_scan", stages.redact_secrets),
    ("best_fit_packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply :data:`STAGES` to the documents in ``sf_dir`` and return the packed chunks."""
    return stages.run_stages(spark, sf_dir, STAGES)
