"""Estimate token counts from byte counts, so that text can be priced without a tokenizer vocabulary."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulcro.functions.arrow import get_utf8_buffers
from pulcro.session import ship_package

# BPE produces about one token per word, number or symbol, and more for long, capitalized or accented
# words. The features are therefore the byte count and the number of contiguous runs per UTF-8 byte class.
_BYTE_CLASSES = {
    "control": [*range(0x20), 0x7F],
    "space": b" ",
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "symbol": string.punctuation.encode(),
    "other": range(0x80, 0x100),
}
_FEATURES = [
    f"{byte_class}_{metric}"
    for metric in ("bytes", "runs")
    for byte_class in _BYTE_CLASSES
]
_BYTE_CLASS_LOOKUP = np.array(
    [
        [byte in members for members in _BYTE_CLASSES.values()].index(True)
        for byte in range(256)
    ],
    np.int8,
)


def fit_token_estimator(texts: DataFrame) -> PipelineModel:
    """Fit a linear regression that predicts ``n_tokens`` from ``body``.

    Errors grow with text length, so rows are weighted by inverse length. This prevents a few long texts,
    such as pasted logs, from dominating the fit, and makes the training residuals sum to zero.
    """
    regression = LinearRegression(
        labelCol="n_tokens", weightCol="weight", fitIntercept=False, solver="normal"
    )
    weighted = _with_features(texts).withColumn(
        "weight", F.expr("1 / greatest(octet_length(body), 1)")
    )
    return Pipeline(
        stages=[VectorAssembler(inputCols=_FEATURES, outputCol="features"), regression]
    ).fit(weighted)


def predict_tokens(model: PipelineModel, texts: DataFrame) -> DataFrame:
    """Add a non-negative ``predicted_tokens`` column. Expects a non-null ``body``."""
    predictions = model.transform(_with_features(texts))
    return predictions.select(
        *texts.columns,
        F.expr("greatest(nanvl(prediction, 0D), 0D) AS predicted_tokens"),
    )


def _with_features(texts: DataFrame) -> DataFrame:
    ship_package(texts.sparkSession)
    count_bytes = F.arrow_udf(
        _count_bytes, ", ".join(f"{name} bigint" for name in _FEATURES)
    )
    return texts.withColumn("counts", count_bytes("body")).select(
        *texts.columns, "counts.*"
    )


def _count_bytes(texts: pa.Array) -> pa.Array:
    content, offsets = get_utf8_buffers(texts)
    shape = (len(texts), len(_BYTE_CLASSES))
    bin_ids = (
        np.repeat(np.arange(len(texts)) * len(_BYTE_CLASSES), np.diff(offsets))
        + _BYTE_CLASS_LOOKUP[content]
    )
    run_bin_ids = bin_ids[np.diff(bin_ids, prepend=-1) != 0]
    histograms = (
        np.bincount(ids, minlength=np.prod(shape)).reshape(shape)
        for ids in (bin_ids, run_bin_ids)
    )
    return pa.StructArray.from_arrays(
        [column for histogram in histograms for column in histogram.T], _FEATURES
    )
