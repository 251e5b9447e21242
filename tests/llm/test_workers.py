import pyarrow as pa
from pyspark.sql import functions as F

from pulcro.llm.workers import prepare_workers


def measure_max_batch_sizes(session):
    """Return the maximum number of 100 kB rows per batch passed to an Arrow UDF and to ``mapInArrow``."""

    def count_batch_rows(batches):
        return (pa.record_batch({"n": [len(batch)]}) for batch in batches)

    prepare_workers(session)
    texts_df = session.range(400, numPartitions=1).selectExpr(
        "rpad(string(id), 100000) AS text"
    )
    batch_size_udf = F.arrow_udf(
        lambda column: pa.repeat(len(column), len(column)), "bigint"
    )
    size_dfs = texts_df.select(batch_size_udf("text").alias("n")), texts_df.mapInArrow(
        count_batch_rows, "n bigint"
    )
    return [df.agg(F.max("n")).first()[0] for df in size_dfs]


def test_arrow_batches_are_small_unless_overridden_by_session_config(spark):
    assert max(measure_max_batch_sizes(spark.newSession())) < 70
    configured_session = spark.newSession()
    configured_session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "20m")
    assert min(measure_max_batch_sizes(configured_session)) > 200
