"""Queries that train models on older data and apply them to the remaining rows.

Each fitted model is saved as ``model`` in the output directory, and its evaluation metric on the
holdout set as ``score``.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulcro.functions import empty_to_null, hours_between, token_counts
from pulcro.models.resolution import (
    FEATURE_COLUMNS,
    fit_resolution_model,
    predict_hours,
)
from pulcro.models.subjects import (
    CategoryModel,
    cluster_subjects,
    find_stop_words,
    fit_category_model,
    predict_category,
)
from pulcro.models.tokens import fit_token_estimator, predict_tokens
from pulcro.operators.duplicates import first_per_key
from pulcro.operators.lookup import join_lookup
from pulcro.operators.pricing import BUNDLED_VOCABULARIES
from pulcro.plans.tickets import get_current_tickets
from pulcro.session import checkpoint, new_staging_path
from pulcro.sinks.tables import write_report
from pulcro.sources.tables import read_table

# Rows before this timestamp are used for training; the rest are held out.
_TRAIN_CUTOFF = "TIMESTAMP_NTZ '2025-07-01'"


def learn_token_estimator(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the token estimator and return actual and predicted token counts for the holdout notes."""
    raw_notes = read_table(spark, data_dir, "ticket_notes").where("body IS NOT NULL")
    notes = first_per_key(raw_notes, ["note_id"], ["note_id"])
    actual_tokens = token_counts(["body"], BUNDLED_VOCABULARIES[:1])[0]
    labelled = notes.withColumn("n_tokens", actual_tokens)
    training, holdout = _split(
        labelled, f"posted_at < {_TRAIN_CUTOFF}", "note_id", "body", "n_tokens"
    )
    if training.isEmpty():
        return training.selectExpr(
            "note_id", "n_tokens", "double(NULL) AS predicted_tokens"
        )
    model = fit_token_estimator(training)
    predictions = predict_tokens(model, holdout).drop("body")
    return _save_model_and_metrics(
        model,
        predictions,
        "avg(abs(predicted_tokens - n_tokens)) AS mean_absolute_error",
        output_dir,
    )


def predict_ticket_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the main category from the subject for holdout and uncategorized tickets."""
    tickets = get_current_tickets(
        read_table(spark, data_dir, "ticket_rows"), ["asunto", "categoria_principal"]
    )
    labelled = tickets.withColumn(
        "known_category", empty_to_null("categoria_principal")
    )
    train_condition = f"known_category IS NOT NULL AND exported_at < {_TRAIN_CUTOFF}"
    training, holdout = _split(
        labelled, train_condition, "id", "known_category", "asunto"
    )
    model = fit_category_model(training)
    if model is None:
        return holdout.selectExpr(
            "id", "known_category", "string(NULL) AS predicted_category"
        )
    predictions = predict_category(model, holdout).drop("asunto")
    return _save_model_and_metrics(
        model,
        predictions,
        "avg(int(predicted_category = known_category)) AS accuracy",
        output_dir,
    )


def predict_resolution_time(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict resolution hours for holdout tickets and tickets without a valid resolution date."""
    fields = [*FEATURE_COLUMNS, "asunto", "fecha_creacion", "fecha_solucion"]
    tickets = get_current_tickets(
        read_table(spark, data_dir, "ticket_rows"), fields, timestamps=True
    )
    labelled = tickets.withColumn(
        "known_hours", hours_between("fecha_creacion", "fecha_solucion")
    )
    train_condition = f"known_hours IS NOT NULL AND exported_at < {_TRAIN_CUTOFF}"
    training, holdout = _split(
        labelled, train_condition, "id", "known_hours", "asunto", *FEATURE_COLUMNS
    )
    model = fit_resolution_model(training)
    if model is None:
        return holdout.selectExpr(
            "id", "known_hours", "double(NULL) AS predicted_hours"
        )
    predictions = predict_hours(model, holdout).select(
        "id", "known_hours", "predicted_hours"
    )
    metric_expr = (
        "avg(abs(log1p(predicted_hours) - log1p(known_hours))) AS mean_log_error"
    )
    return _save_model_and_metrics(model, predictions, metric_expr, output_dir)


def cluster_ticket_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster uncategorized tickets by subject and return each with its cluster's number, name and size."""
    tickets = get_current_tickets(
        read_table(spark, data_dir, "ticket_rows"), ["asunto", "categoria_principal"]
    )
    labelled = tickets.withColumn(
        "known_category", empty_to_null("categoria_principal")
    )
    categorized, uncategorized = _split(
        labelled, "known_category IS NOT NULL", "id", "asunto", "known_category"
    )
    clustered = checkpoint(
        cluster_subjects(
            uncategorized.select("id", "asunto"), find_stop_words(categorized)
        )
    )
    cluster_sizes = (
        clustered.where("cluster_no IS NOT NULL")
        .groupBy("cluster_no")
        .agg(F.expr("count(*) AS cluster_size"))
    )
    with_sizes = join_lookup(
        clustered,
        cluster_sizes,
        ["cluster_no"],
        weight="cluster_size",
        spread_by=["id"],
    )
    return with_sizes.select(*clustered.columns, "cluster_size")


def _split(
    df: DataFrame, train_condition: str, *columns: str
) -> tuple[DataFrame, DataFrame]:
    """Split into training and holdout sets, checkpointing first because fitting makes several passes."""
    flagged = checkpoint(
        df.selectExpr(*columns, f"nvl({train_condition}, false) AS training")
    )
    return flagged.where("training").drop("training"), flagged.where(
        "NOT training"
    ).drop("training")


def _save_model_and_metrics(
    model: PipelineModel | CategoryModel,
    predictions: DataFrame,
    metric_expr: str,
    output_dir: str | None,
) -> DataFrame:
    output_dir = output_dir or new_staging_path(predictions.sparkSession, "model")
    model.save(f"{output_dir}/model")
    predictions = checkpoint(predictions)
    write_report(predictions.selectExpr(metric_expr), output_dir, "score")
    return predictions
