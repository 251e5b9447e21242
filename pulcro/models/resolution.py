"""Predict ticket resolution time from the features available when the ticket is created."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulcro.models.subjects import tokenize_subject

FEATURE_COLUMNS = (
    "mesa_de_ayuda",
    "prioridad",
    "origen",
    "tipo",
    "categoria_principal",
    "subcategoria",
    "accion",
)

# Regularization pseudo-count: each feature is fitted as if it also had this many tickets with zero effect.
_PRIOR_TICKETS = 4


def fit_resolution_model(
    tickets: DataFrame, n_features: int = 1 << 17
) -> PipelineModel | None:
    """Fit ridge regression to ``ln(1 + known_hours)``, or return ``None`` if ``tickets`` is empty.

    Values of :data:`FEATURE_COLUMNS` and words of ``asunto`` are hashed into ``n_features`` binary features.
    The log scale makes feature effects multiplicative and keeps a few very slow tickets from dominating.
    """
    training_df = _with_feature_terms(tickets).withColumn(
        "label", F.log1p("known_hours")
    )
    n_tickets, label_stddev = training_df.selectExpr(
        "count(*)", "stddev_pop(label)"
    ).first()
    if not n_tickets:
        return None
    # Spark divides the penalty by the label's standard deviation, and weighs it against the mean error.
    reg_param = _PRIOR_TICKETS * label_stddev / n_tickets
    stages = [
        HashingTF(
            inputCol="traits", outputCol="features", numFeatures=n_features, binary=True
        ),
        LinearRegression(
            regParam=reg_param,
            standardization=False,
            solver="l-bfgs",
            maxIter=60,
            tol=1e-4,
        ),
    ]
    return Pipeline(stages=stages).fit(training_df)


def predict_hours(model: PipelineModel, tickets: DataFrame) -> DataFrame:
    """Add ``predicted_hours``, clamped to be finite and non-negative."""
    predictions = model.transform(_with_feature_terms(tickets))
    return predictions.select(
        *tickets.columns,
        F.expr("expm1(least(greatest(prediction, 0D), 20D)) AS predicted_hours"),
    )


def _with_feature_terms(tickets: DataFrame) -> DataFrame:
    categorical_terms = F.array(
        *(F.expr(f"concat_ws('=', '@{name}', {name})") for name in FEATURE_COLUMNS)
    )
    return tickets.withColumn(
        "traits", F.array_union(categorical_terms, tokenize_subject())
    )
