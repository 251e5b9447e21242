"""Spark session setup, the shared staging directory, and lineage truncation via checkpoints or Parquet."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulcro.hadoop import HadoopFileSystem

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single cleaning job generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile larger methods, and date parsing on wide rows can exceed this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording a Python call site for every column operation costs more than query planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_ship_lock = threading.Lock()
_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's recommended settings. Any other session also works."""
    builder = SparkSession.builder.appName("pulcro").config(
        map=_SESSION_DEFAULTS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_staging_dir(spark: SparkSession) -> str:
    """Return this application's staging directory under ``spark.checkpoint.dir``, shared by all executors.

    The setting is optional only in local mode, where it defaults to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="pulcro-"))
    return sc.getCheckpointDir()


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the staging directory."""
    return f"{get_staging_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the staging directory so the result survives executor loss."""
    get_staging_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Truncate lineage like :func:`checkpoint`, but by writing ``rows`` to Parquet and reading them back.

    Writing is slower, but reads benefit from column and partition pruning, and the planner sees the
    actual size instead of an estimate that compounds with every iteration of a loop.
    """
    return _materialize(rows, partition_by, _cleanup_stack.get())


@contextmanager
def temporary_materializations() -> Iterator[None]:
    """On exit, delete the data this thread materialized inside the block, even if an exception is raised."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup_stack))
        yield


def materialize_result[**P](job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate ``job`` to materialize its result and delete its intermediate materializations."""

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        outer_cleanup_stack = _cleanup_stack.get()
        with temporary_materializations():
            return _materialize(job(*args, **kwargs), (), outer_cleanup_stack)

    return wrapper


def _materialize(
    rows: DataFrame, partition_by: Sequence[str], cleanup_stack: ExitStack | None
) -> DataFrame:
    spark = rows.sparkSession
    path = new_staging_path(spark, "stash")
    # The write fails if the directory exists, so cleanup only ever deletes a directory created here.
    rows.write.partitionBy(*partition_by).parquet(path)
    if cleanup_stack is not None:
        cleanup_stack.callback(HadoopFileSystem(spark).remove, path)
    return spark.read.schema(rows.schema).parquet(path)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few splits to one partition per core. Larger scans are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() * 2 > parallelism:
        return df
    return df.repartition(parallelism)


def create_literal_df(spark: SparkSession, **columns: Iterable[str]) -> DataFrame:
    """Create a small DataFrame from columns of strings. Unlike ``createDataFrame``, it needs no Python worker."""
    arrays = (
        F.lit(list(values)).cast("array<string>").alias(name)
        for name, values in columns.items()
    )
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(F.arrays_zip(*arrays)))
        .toDF(*columns)
    )


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable in Python workers, whether or not it is installed there."""
    spark = spark or SparkSession.active()
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        package_dir = Path(__file__).parent
        if package_dir.is_dir():
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w") as archive:
                for module in sorted(package_dir.rglob("*.py")):
                    archive.writestr(
                        module.relative_to(package_dir.parent).as_posix(),
                        module.read_bytes(),
                    )
            path = new_staging_path(spark, package_dir.name) + ".zip"
            HadoopFileSystem(spark).create(path, buffer.getvalue())
            spark.sparkContext.addPyFile(path)
        _shipped_contexts.add(spark.sparkContext)
