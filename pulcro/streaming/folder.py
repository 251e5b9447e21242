"""Streaming job that cleans each export as it arrives in the landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulcro.plans.cleaning import clean, output_column_names
from pulcro.plans.spec import Rules
from pulcro.sinks.journal import Journal
from pulcro.sources.listing import EXPORT_FILE_PATTERN, Listing
from pulcro.sources.scan import scan_rows
from pulcro.streaming.runner import start


def start_folder_cleaning(
    files: DataFrame, rules: Rules, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append the cleaned rows of each export in the stream ``files`` to a table in ``folder``.

    ``files`` is a streaming table of files or the output of ``stream_folder``. Each file arrives complete
    and is cleaned independently, so the job is stateless. Its rows, or the reason it is unreadable,
    are committed under the batch ID, which makes batch replays idempotent.
    """
    rules.check(files.sparkSession)

    def clean_batch(batch_df: DataFrame, batch_id: int) -> None:
        journal = Journal(batch_df.sparkSession, f"{folder}/table")
        if batch_id < journal.next_number():
            return
        listing = (
            Listing.of_locations(batch_df)
            if "location" in batch_df.columns
            else Listing.of_table(batch_df)
        )
        scan = scan_rows(listing, rules.sources()).checkpoint()
        cleaned_df = clean(
            scan.data(),
            rules.by_position(),
            scope=["file_path"],
            row="row_no",
            position="out_pos",
        )
        output_df = cleaned_df.toDF(
            "file_path", "row_no", "out_pos", *output_column_names(rules)
        )
        journal.commit(batch_id, cleaned=output_df, unreadable=scan.unreadable())

    exports_df = files.where(F.col("file_path").rlike(EXPORT_FILE_PATTERN))
    return start(
        files.sparkSession,
        exports_df.writeStream.foreachBatch(clean_batch),
        folder,
        interval,
    )


def read_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """Read the cleaned rows committed so far, with ``file_path``, ``row_no`` and ``out_pos``."""
    return Journal(spark, f"{folder}/table").rows("cleaned")


def read_unreadable(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``file_path`` and ``reason`` of each unreadable file recorded so far."""
    return Journal(spark, f"{folder}/table").rows("unreadable")
