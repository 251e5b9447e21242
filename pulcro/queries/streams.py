"""Streaming jobs that process all available data in their source table and then stop.

When rerun with the same ``output_dir``, a job resumes and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulcro.plans.tickets import STANDARD_RULES
from pulcro.queries.files import DROP_FOLDER
from pulcro.queries.tokens import load_price_list
from pulcro.session import new_staging_path
from pulcro.sources.listing import EXPORT_FILE_PATTERN, is_in_folders
from pulcro.sources.tables import SCHEMAS, read_table, table_path
from pulcro.streaming import folder, notes, tickets
from pulcro.streaming.runner import read_upserts, stream_table


def stream_clean_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally clean the exports in the drop folder and return all cleaned rows."""
    output_dir = output_dir or new_staging_path(spark, "stream")
    export_files = _stream(spark, data_dir, "source_files").where(
        is_in_folders([DROP_FOLDER], EXPORT_FILE_PATTERN)
    )
    folder.start_folder_cleaning(
        export_files, STANDARD_RULES, output_dir
    ).awaitTermination()
    return folder.read_cleaned(spark, output_dir)


def stream_current_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the latest cleaned status of each ticket, even if its rows arrive out of order."""
    output_dir = output_dir or new_staging_path(spark, "stream")
    tickets.start_current_status(
        _stream(spark, data_dir, "ticket_rows"), output_dir
    ).awaitTermination()
    return read_upserts(spark, output_dir, tickets.STATUS_KEY)


def stream_quality_by_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate data quality metrics for incoming rows by site and export day."""
    output_dir = output_dir or new_staging_path(spark, "stream")
    exports = read_table(spark, data_dir, "ticket_exports")
    tickets.start_quality_by_day(
        _stream(spark, data_dir, "ticket_rows"), exports, output_dir
    ).awaitTermination()
    return read_upserts(spark, output_dir, tickets.QUALITY_KEY)


def stream_clean_notes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean, deduplicate and store the stream of notes."""
    output_dir = output_dir or new_staging_path(spark, "stream")
    notes.start_clean_notes(
        _stream(spark, data_dir, "ticket_notes"), output_dir
    ).awaitTermination()
    return notes.read_clean_notes(spark, output_dir)


def stream_token_spend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the running daily token cost per model for the stream of notes."""
    output_dir = output_dir or new_staging_path(spark, "stream")
    prices = load_price_list(spark, data_dir)
    notes.start_token_spend(
        _stream(spark, data_dir, "ticket_notes"), prices, output_dir
    ).awaitTermination()
    return read_upserts(spark, output_dir, notes.SPEND_KEY)


def _stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return stream_table(spark, table_path(data_dir, table_name), SCHEMAS[table_name])
