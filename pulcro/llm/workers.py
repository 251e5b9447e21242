"""Configure a session's Python workers to process full documents."""

from __future__ import annotations

from pyspark.sql import SparkSession

from pulcro.session import ship_package

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 6 << 20


def prepare_workers(spark: SparkSession | None = None) -> None:
    """Ship the package to the executors and cap the Arrow batch size, unless the session already sets it.

    Spark's default suits short rows. Batches of documents would reach 64 MB, and both the JVM and
    the worker hold several off-heap copies of each.
    """
    spark = spark or SparkSession.active()
    ship_package(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
