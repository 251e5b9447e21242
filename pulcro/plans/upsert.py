"""Incrementally upsert exports into a table holding the current version of every ticket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulcro.operators.duplicates import first_per_key
from pulcro.operators.lookup import join_lookup
from pulcro.plans.tickets import (
    FIELDS,
    RAW_COLUMNS,
    ROW,
    SCOPE,
    enforce_status,
    newest_first,
    missing_id_group_key,
    build_ticket_mapping,
)
from pulcro.session import checkpoint, materialize, temporary_materializations
from pulcro.sinks.journal import Journal

_UNLISTED_BATCH = 2**31 - 1
_COMPACT_AT_DEPTH = 16


class CurrentTickets:
    """A merge-on-read table of current tickets, stored at ``path``.

    Each batch writes its latest rows as one commit, without reading the stored tickets. Reads
    resolve the latest version across commits, which are compacted into one whenever there are 16.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.journal = Journal(spark, path)

    def read(self) -> DataFrame:
        """Return one row per ticket id, with the standard fields and their source export and row number."""
        latest_df = self.journal.current("tickets", ["id"], newest_first())
        return latest_df.select(*FIELDS, "export_id", "row_no", "exported_at")

    def without_id(self) -> DataFrame:
        """Return the rows stored separately because they have no id."""
        return self.journal.current("without_id", [*SCOPE, ROW])

    def compact(self) -> None:
        """Compact the existing commits into one snapshot, so reads become a plain scan."""
        self.journal.snapshot(
            tickets=self.read(),
            without_id=self.without_id(),
            exports=self.journal.rows("exports"),
        )

    def merge(self, rows: DataFrame, register: DataFrame) -> None:
        """Upsert the unprocessed exports in ``rows``, batched by the quarter they were received in.

        ``register`` provides each export's ``received_at``; unregistered exports are merged last. Merged
        exports are recorded in the same commit as their tickets, so after an interruption the next call
        resumes from the first uncommitted batch. An export counts as processed only if a
        digest of its rows matches, so partial and corrected deliveries are supported.
        """
        pending = checkpoint(self._pending_exports(rows, register))
        # Safe to collect: there are at most four batch ids per calendar year.
        batch_ids = sorted(pending.agg(F.collect_set("batch")).first()[0])
        if not batch_ids and self.journal.next_number():
            return

        batched_df = join_lookup(
            rows, pending, SCOPE, weight="n_rows", spread_by=[ROW], how="inner"
        ).drop("n_rows")
        mapping = (
            build_ticket_mapping(batched_df)
            .derive("id")
            .apply(DataFrame.withColumn, "alone", missing_id_group_key())
        )
        latest_df = (
            mapping.apply(first_per_key, ["batch", "id", "alone"], newest_first())
            .finish()
            .drop("alone")
        )
        with temporary_materializations():
            updates = materialize(enforce_status(latest_df), "batch")
            for batch_id in batch_ids or [_UNLISTED_BATCH]:
                batch_filter = f"batch = {batch_id}"
                self._merge_batch(
                    updates.where(batch_filter).drop("batch"),
                    pending.where(batch_filter).drop("batch"),
                )

    def _pending_exports(self, rows: DataFrame, register: DataFrame) -> DataFrame:
        hash_args = ", ".join(
            f"{name}, {name} IS NULL" for name in (ROW, "exported_at", *RAW_COLUMNS)
        )
        digest = F.expr(f"sum(CAST(xxhash64({hash_args}) AS decimal(28, 0))) AS digest")
        exports = rows.groupBy(*SCOPE).agg(F.expr("count(*) AS n_rows"), digest)
        if self.journal.next_number():
            exports = exports.join(
                self.journal.rows("exports"), [*SCOPE, "n_rows", "digest"], "left_anti"
            )
        export_batches = register.selectExpr(
            *SCOPE, "year(received_at) * 4 + quarter(received_at) AS batch"
        )
        return exports.join(export_batches, list(SCOPE), "left").fillna(
            {"batch": _UNLISTED_BATCH}
        )

    def _merge_batch(self, updates: DataFrame, exports: DataFrame) -> None:
        tickets = updates.where("id <> ''")
        without_id = updates.where("id IS NULL OR id = ''")
        self.journal.commit(
            self.journal.next_number(),
            tickets=tickets,
            without_id=without_id,
            exports=exports,
        )
        if self.journal.depth() >= _COMPACT_AT_DEPTH:
            self.compact()
