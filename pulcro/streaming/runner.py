"""Streaming sources and helpers for starting resumable queries."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from pulcro.hadoop import escape_glob
from pulcro.session import is_local_mode
from pulcro.sinks.journal import Journal

# State grows with the number of keys, so store it on disk in RocksDB and checkpoint only the changelog.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_COMPACT_AT_DEPTH = 50
_TABLE_NAME = "rows"

_start_lock = threading.Lock()


def stream_table(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory or single file as a stream with an explicit schema."""
    return _create_stream_reader(spark, schema, files_per_batch).parquet(_as_glob(path))


def stream_folder(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``file_path``, ``location`` and ``size_bytes`` of files as they arrive in ``folder``."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    files_df = (
        _create_stream_reader(spark, schema, files_per_batch)
        .format("binaryFile")
        .load(_as_glob(folder))
    )
    return files_df.selectExpr(
        "path AS file_path", "path AS location", "length AS size_bytes"
    )


def start(
    spark: SparkSession, writer: DataStreamWriter, folder: str, every: str | None
) -> StreamingQuery:
    """Start a query with trigger interval ``every``. If it is unset, process the available data and stop."""
    writer = writer.option("checkpointLocation", f"{folder}/checkpoint")
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    defaults = dict(_STATE_DEFAULTS)
    if is_local_mode(spark):
        # Each partition has its own state store, and streaming queries never coalesce small partitions.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    # A query copies the session config on start, so the defaults are only needed during this call.
    with _start_lock, _temporary_conf_defaults(spark, defaults):
        return writer.start()


def start_upserts(
    agg_df: DataFrame, keys: Sequence[str], folder: str, every: str | None
) -> StreamingQuery:
    """Materialize the streaming aggregate ``agg_df`` as a table by upserting each batch's changed rows."""

    def upsert(changes_df: DataFrame, batch_id: int) -> None:
        journal = Journal(changes_df.sparkSession, f"{folder}/table")
        if batch_id < journal.next_number():
            # A replayed batch is already in the table, but must still run for its state to be saved.
            changes_df.write.format("noop").mode("overwrite").save()
        _commit(journal, batch_id, changes_df, keys)

    return start(
        agg_df.sparkSession,
        agg_df.writeStream.outputMode("update").foreachBatch(upsert),
        folder,
        every,
    )


def start_running_sums(
    rows: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    folder: str,
    every: str | None,
) -> StreamingQuery:
    """Maintain a table of running totals by ``keys``, adding the counts ``aggregate_fn`` computes per batch.

    Unlike a streaming aggregate, ``aggregate_fn`` may chain aggregations. The table is the only state.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        journal = Journal(batch_df.sparkSession, f"{folder}/table")
        if batch_id < journal.next_number():
            return
        batch_sums_df = aggregate_fn(batch_df)
        sums_df = batch_sums_df.withColumn("_new", F.lit(True))
        if journal.next_number():
            sums_df = sums_df.unionByName(
                journal.current(_TABLE_NAME, keys).withColumn("_new", F.lit(False))
            )
        sum_exprs = (
            F.sum(name).alias(name)
            for name in batch_sums_df.columns
            if name not in keys
        )
        changes_df = (
            sums_df.groupBy(*keys)
            .agg(*sum_exprs, F.expr("any(_new) AS _new"))
            .where("_new")
        )
        _commit(journal, batch_id, changes_df.drop("_new"), keys)

    return start(
        rows.sparkSession, rows.writeStream.foreachBatch(merge_batch), folder, every
    )


def read_upserts(spark: SparkSession, folder: str, keys: Sequence[str]) -> DataFrame:
    """Read the table that :func:`start_upserts` or :func:`start_running_sums` maintains in ``folder``."""
    return Journal(spark, f"{folder}/table").current(_TABLE_NAME, keys)


def _commit(
    journal: Journal, batch_id: int, changes_df: DataFrame, keys: Sequence[str]
) -> None:
    journal.commit(batch_id, **{_TABLE_NAME: changes_df})
    if journal.depth() >= _COMPACT_AT_DEPTH:
        journal.compact(**{_TABLE_NAME: keys})


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _create_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    # By default Spark skips files more than a week older than the newest one it has seen.
    reader = spark.readStream.schema(schema).option("maxFileAge", "365000d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def _as_glob(path: str) -> str:
    """Return a glob that matches only ``path``. Streaming sources accept a single file only in this form."""
    parent_dir, separator, name = escape_glob(str(path).rstrip("/")).rpartition("/")
    return f"{parent_dir}{separator}{{{name}}}"
