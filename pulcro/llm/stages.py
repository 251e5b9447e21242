"""Pipeline stages that turn raw documents into packed training sequences.

Each takes ``(spark, docs, data_dir)`` and uses only ``docs``. All but the last return the columns
of the documents table; other input columns are dropped. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulcro.llm.chosen_path import drop_near_duplicates
from pulcro.llm.credentials import redact, scan_secrets
from pulcro.llm.language import UNDETERMINED, fit_language_model, identify_language
from pulcro.llm.packing import chunk_documents, pack_chunks
from pulcro.llm.tables import DOCUMENT_COLUMNS, read_corpus
from pulcro.session import ensure_min_partitions, materialize_result

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

MIN_LANGUAGE_SCORE = 0.5


def filter_by_language_score(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the documents whose predicted language is more probable than all others combined.

    The model is trained on the labelled documents. Texts that are null or have no letters are dropped.
    A null ``lang`` is filled in with the prediction. If there are no labels to train on, every text
    that contains a letter is kept.
    """
    docs = ensure_min_partitions(docs.select(*DOCUMENT_COLUMNS))
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    is_confident = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") > MIN_LANGUAGE_SCORE
    )
    identified = identify_language(docs, model).where(is_confident)
    return identified.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop exact and near-duplicates, keeping the minimum id per cluster. Texts without words are always kept."""
    return drop_near_duplicates(ensure_min_partitions(docs.select(*DOCUMENT_COLUMNS)))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each detected secret with a placeholder and update ``n_chars``. Rows without secrets are unchanged."""
    redacted = scan_secrets(docs.select(*DOCUMENT_COLUMNS)).withColumn(
        "text", redact("text", "secrets")
    )
    n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document chunk, with its sequence and offset. A null text is packed as an empty string."""
    return pack_chunks(
        chunk_documents(ensure_min_partitions(docs.select("doc_id", "text")))
    )


def run_stages(
    spark: SparkSession, data_dir: str, stages: Iterable[tuple[str, Stage]]
) -> DataFrame:
    """Apply the stages to the documents table.

    Each result is written as Parquet to the shared directory and read back. The stage's intermediate
    tables are then deleted.
    """
    docs = read_corpus(spark, data_dir)
    for _, stage in stages:
        docs = materialize_result(stage)(spark, docs, data_dir)
    return docs
