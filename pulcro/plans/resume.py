"""Resumable folder cleaning."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from pulcro.operators.lookup import broadcast_if_small
from pulcro.plans.folder import (
    parse_and_validate_spec,
    reserve_output_paths,
    clean_listing,
    list_inputs,
)
from pulcro.plans.spec import Spec
from pulcro.session import checkpoint
from pulcro.sinks.journal import Journal

_RUN_LOG_SCHEMA = """file_path string, run_no int, outcome string, rows_read bigint, rows_written bigint,
    reason string, output_path string"""


def resume_folder(
    spark: SparkSession,
    spec: Spec | Mapping[str, Any] | str,
    record_path: str,
    *,
    files: DataFrame | None = None,
    output_root: str | None = None,
    modified_before: datetime | None = None,
    files_per_commit: int = 100_000,
) -> DataFrame:
    """Clean the inputs of ``spec`` not yet in the run log at ``record_path``, and return the log.

    Files are committed in batches of about ``files_per_commit``, and only after their outputs are
    complete. An interruption therefore loses at most one batch, and a restart never overwrites a committed
    file's output. Unreadable files count as processed. ``modified_before`` defers newer files to a later run.
    """
    spec = parse_and_validate_spec(spark, spec)
    listing = list_inputs(spark, spec, files, output_root)
    journal = Journal(spark, record_path)

    pending_files, run_no = listing.files, 1
    if journal.next_number():
        processed_files = journal.rows("files")
        pending_files = pending_files.join(processed_files, "file_path", "left_anti")
        run_no += processed_files.selectExpr("coalesce(max(run_no), 0)").first()[0]

    # Reserve output paths for all pending files, so the paths do not depend on where a run stops.
    outputs = reserve_output_paths(pending_files, spec.output, output_root)
    if modified_before is not None:
        eligible_files = listing.files.where(
            f"modified_at < TIMESTAMP_NTZ '{modified_before.isoformat()}'"
        )
        outputs = outputs.join(eligible_files, "file_path", "left_semi")
    outputs = checkpoint(outputs)

    n_batches = math.ceil(outputs.count() / files_per_commit)
    for batch_id in range(n_batches):
        batch_outputs = outputs.where(
            f"pmod(xxhash64(file_path), {n_batches}) = {batch_id}"
        )
        batch_inputs = listing.files.join(
            broadcast_if_small(batch_outputs.select("file_path")),
            "file_path",
            "left_semi",
        )
        run = clean_listing(
            replace(listing, files=batch_inputs, missing=()),
            spec,
            output_root,
            batch_outputs,
        )
        log_entries = run.report.selectExpr(
            "file_path",
            f"{run_no} AS run_no",
            "IF(outcome = 'written', 'cleaned', outcome) AS outcome",
            "rows_read",
            "rows_written",
            "reason",
            "output_path",
        )
        journal.commit(journal.next_number(), files=log_entries)
    return (
        journal.rows("files")
        if journal.next_number()
        else spark.createDataFrame([], _RUN_LOG_SCHEMA)
    )
