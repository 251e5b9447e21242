"""A Parquet table that atomically replaces all rows for a key, such as an export or a file."""

from __future__ import annotations

import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulcro.hadoop import escape_glob
from pulcro.operators.lookup import join_lookup
from pulcro.sinks.journal import Journal

_MANIFEST = "manifest"
_COMPACT_AT_DEPTH = 20


class GroupedTable:
    """A versioned table at ``path``, grouped by the ``key`` column. Concurrent writers are not supported.

    Each write adds a new version directory, which becomes visible when the manifest is committed. The
    manifest maps each key to its current version and files. Data files are never rewritten or deleted,
    so write cost depends only on the new rows, and an interrupted write leaves the table unchanged.
    """

    def __init__(self, spark: SparkSession, path: str, key: str) -> None:
        self.spark, self.path, self.key = spark, path, key
        self._journal = Journal(spark, f"{path}/{_MANIFEST}")

    def replace(self, rows: DataFrame, emptied: DataFrame | None = None) -> None:
        """Replace all existing rows whose key appears in ``rows`` or ``emptied`` with ``rows``.

        The input is written without repartitioning or sorting, so it should already be clustered by key.
        """
        version = f"v{uuid.uuid4().hex}"
        rows.write.parquet(self._folder(version))
        written_df = self.spark.read.schema(rows.schema).parquet(
            escape_glob(self._folder(version))
        )
        key_files_df = written_df.select(
            F.col(self.key).alias("key"), F.col("_metadata.file_name").alias("file")
        )
        if emptied is not None:
            key_files_df = key_files_df.unionByName(
                emptied.select(F.col(self.key).alias("key")), allowMissingColumns=True
            )
        entries_df = key_files_df.groupBy("key").agg(
            F.expr("count(file) AS n_rows"), F.expr("collect_set(file) AS files")
        )
        version_cols = {
            "version": F.lit(version),
            "version_rows": F.lit(written_df.count()).cast("bigint"),
        }
        self._journal.commit(
            self._journal.next_number(),
            **{_MANIFEST: entries_df.withColumns(version_cols)},
        )
        if self._journal.depth() >= _COMPACT_AT_DEPTH:
            self._journal.compact(**{_MANIFEST: ["key"]})

    def read(self) -> DataFrame:
        """Return the current rows. Only partially superseded versions are joined with the manifest."""
        manifest = self._manifest()
        # Collects at most one row per write.
        is_fully_live = dict(
            manifest.groupBy("version")
            .agg(F.expr("sum(n_rows) = max(version_rows)"))
            .collect()
        )
        df = self._scan(
            [version for version in is_fully_live if is_fully_live[version]]
        )
        if partial_versions := [
            version for version in is_fully_live if not is_fully_live[version]
        ]:
            live_entries = manifest.where(F.col("version").isin(partial_versions))
            live_entries = live_entries.select("key", "version", "n_rows").toDF(
                self.key, "_version", "_rows"
            )
            partial_df = self._scan(partial_versions)
            live_df = join_lookup(
                partial_df,
                live_entries,
                [self.key, "_version"],
                weight="_rows",
                spread_by=["_index"],
                how="inner",
            )
            df = df.unionByName(live_df.drop("_rows"))
        return df.drop("_version", "_index")

    def read_group(self, value: Any) -> DataFrame:
        """Return the current rows for one key, scanning only the files that contain them."""
        entry = self._manifest().where(F.col("key").eqNullSafe(value)).first()
        files = [f"{entry.version}/{name}" for name in entry.files] if entry else []
        return (
            self._scan(files)
            .where(F.col(self.key).eqNullSafe(value))
            .drop("_version", "_index")
        )

    def _manifest(self) -> DataFrame:
        return self._journal.current(_MANIFEST, ["key"])

    def _scan(self, versions: list[str]) -> DataFrame:
        root = f"{self.path}/rows"
        paths = [self._folder(version) for version in versions] or [root]
        df = self.spark.read.option("basePath", root).parquet(*map(escape_glob, paths))
        return df.withColumn("_index", F.col("_metadata.row_index")).where(
            F.lit(bool(versions))
        )

    def _folder(self, version: str) -> str:
        return f"{self.path}/rows/_version={version}"
