"""Append-only Parquet tables with numbered, atomic commits.

Each commit writes a data directory followed by a marker file. Readers only see directories that have
a marker, so an interrupted job leaves the tables unchanged. Repeating a commit number is a no-op.
Commits are incremental, and nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pulcro.hadoop import HadoopFileSystem, escape_glob
from pulcro.operators.duplicates import first_per_key

_CHANGES, _SNAPSHOT = "changes", "snapshot"


class Journal:
    """Named tables under ``path`` that are committed together. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self._files = HadoopFileSystem(spark)

    def next_number(self) -> int:
        """Return the next commit number, or 0 if there are no commits."""
        latest_commit = next(self._commits(), None)
        return int(latest_commit.partition("-")[0]) + 1 if latest_commit else 0

    def depth(self) -> int:
        """Return the number of commits a reader has to merge."""
        return len(list(self._commits()))

    def commit(self, number: int, **tables: DataFrame) -> None:
        """Atomically append rows to each table, unless ``number`` has already been committed."""
        if number >= self.next_number():
            self._write(number, _CHANGES, tables)

    def rows(self, table: str) -> DataFrame:
        """Return all rows committed to ``table``."""
        return self._scan(table).drop("_commit")

    def current(
        self, table: str, keys: Sequence[str], order_by: Sequence[Column] = ()
    ) -> DataFrame:
        """Return the first row per key by ``order_by``, then latest commit. Keys must be unique within a commit."""
        df = self._scan(table)
        return (
            first_per_key(df, keys, [*order_by, F.desc("_commit")])
            if self.depth() > 1
            else df
        ).drop("_commit")

    def compact(self, **keys: Sequence[str]) -> None:
        """Compact all commits into one snapshot, deduplicating the tables in ``keys`` to their current rows."""
        self.snapshot(
            **{
                t: self.current(t, keys[t]) if t in keys else self.rows(t)
                for t in self._schemas()
            }
        )

    def snapshot(self, **tables: DataFrame) -> None:
        """Write a snapshot that supersedes all existing commits, without advancing the commit number."""
        self._write(self.next_number() - 1, _SNAPSHOT, tables)

    def replace(self, **tables: DataFrame) -> None:
        """Atomically replace all existing tables with ``tables`` in a new commit."""
        self._write(self.next_number(), _SNAPSHOT, tables)

    def _write(
        self, number: int, commit_type: str, tables: dict[str, DataFrame]
    ) -> None:
        name = f"{number:012d}-{commit_type}-{uuid.uuid4().hex}"
        versioned_dfs = {
            table: df.withColumn("_commit", F.expr(f"{number}L"))
            for table, df in tables.items()
        }
        tagged_dfs = (
            df.withColumn("table", F.lit(table)) for table, df in versioned_dfs.items()
        )
        combined_df = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            tagged_dfs,
        )
        combined_df.write.partitionBy("table").parquet(f"{self.path}/data/{name}")
        schemas = {table: df.schema.jsonValue() for table, df in versioned_dfs.items()}
        self._files.create(f"{self.path}/commits/{name}", json.dumps(schemas).encode())

    def _scan(self, table: str) -> DataFrame:
        schema = StructType.fromJson(self._schemas()[table])
        paths = [f"{self.path}/data/{name}/table={table}" for name in self._commits()]
        existing_paths = [
            escape_glob(path) for path in paths if self._files.exists(path)
        ]
        return (
            self.spark.read.schema(schema).parquet(*existing_paths)
            if existing_paths
            else self.spark.createDataFrame([], schema)
        )

    def _schemas(self) -> dict[str, dict]:
        latest_commit = next(self._commits(), None)
        if latest_commit is None:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        return json.loads(self._files.read(f"{self.path}/commits/{latest_commit}"))

    def _commits(self) -> Iterator[str]:
        """Yield commit names, newest first, up to and including the latest snapshot."""
        for name in self._files.names(f"{self.path}/commits"):
            if name[0].isdigit():
                yield name
                if _SNAPSHOT in name:
                    return
