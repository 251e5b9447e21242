"""Queries that clean and deduplicate the loaded exports in ``ticket_rows``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulcro.operators.duplicates import (
    DUPLICATE_FLAG,
    greatest_per_key,
    keep_first,
    mark_duplicates,
    merge_fields,
)
from pulcro.plans.dossiers import build_dossiers, decode_mails, get_latest_time_entries
from pulcro.plans.notes import clean_notes, deduplicate_notes
from pulcro.plans.tickets import (
    FIELDS,
    ROW,
    VERSION_COLUMNS,
    clean_exports,
    get_current_tickets,
    drop_missing_ids,
    missing_id_group_key,
    store_exports,
    build_ticket_mapping,
    validate_exports,
)
from pulcro.plans.upsert import CurrentTickets
from pulcro.session import new_staging_path
from pulcro.sinks.journal import Journal
from pulcro.sinks.tables import write_table
from pulcro.sources.tables import read_table_repartitioned, read_table


def map_ticket_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw row to the 14 standard fields."""
    return (
        build_ticket_mapping(read_table_repartitioned(spark, data_dir, "ticket_rows"))
        .finish()
        .select("export_id", ROW, *FIELDS)
    )


def clean_tickets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    legacy: bool = False,
) -> DataFrame:
    """Run standard cleaning: keep the latest row per ticket and export, enforce a valid status and write in order."""
    cleaned = clean_exports(read_table(spark, data_dir, "ticket_rows"), legacy=legacy)
    return store_exports(
        cleaned, f"{output_dir or new_staging_path(spark, 'clean')}/tickets"
    )


def clean_tickets_legacy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run :func:`clean_tickets` for legacy consumers: desk names keep the whitespace left by removing the level."""
    return clean_tickets(spark, data_dir, output_dir, legacy=True)


def clean_tickets_validated(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write typed, deduplicated tickets, quarantine rows with unparseable dates and return both."""
    output_dir = output_dir or new_staging_path(spark, "validated")
    validated = validate_exports(
        read_table_repartitioned(spark, data_dir, "ticket_rows")
    )
    valid_df = write_table(validated.kept, output_dir, "tickets").withColumn(
        "outcome", F.lit("kept")
    )
    quarantined_df = write_table(
        validated.quarantined, output_dir, "quarantine"
    ).withColumn("outcome", F.lit("quarantined"))
    return valid_df.unionByName(quarantined_df, allowMissingColumns=True).select(
        "export_id", ROW, "outcome", "bad_fields", *FIELDS
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate tickets within each export, keeping the first row."""
    mapping = build_ticket_mapping(read_table(spark, data_dir, "ticket_rows")).derive(
        "id"
    )
    return (
        mapping.apply(keep_first, ["export_id", "id"], ROW)
        .finish()
        .select("export_id", ROW, *FIELDS)
    )


def dedup_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows, flagging those after a ticket's first row in each export as duplicates."""
    mapping = build_ticket_mapping(
        read_table_repartitioned(spark, data_dir, "ticket_rows")
    ).derive("id")
    marked = mapping.apply(mark_duplicates, ["export_id", "id"], ROW).finish()
    return marked.select("export_id", ROW, *FIELDS, DUPLICATE_FLAG)


def dedup_across_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row per ticket across exports. Null dates rank last, and all rows without an id are kept."""
    mapping = build_ticket_mapping(read_table(spark, data_dir, "ticket_rows")).derive(
        "id", "fecha_creacion"
    )
    latest = mapping.apply(
        greatest_per_key,
        ["id", missing_id_group_key()],
        F.struct("fecha_creacion", *VERSION_COLUMNS),
        F.expr("count(*) AS n_rows"),
        F.expr("count(DISTINCT export_id) AS n_exports"),
    )
    return latest.finish().select("export_id", ROW, *FIELDS, "n_rows", "n_exports")


def merge_duplicate_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicates into one record per ticket, filling missing values in the latest row from older rows."""
    tickets = drop_missing_ids(
        build_ticket_mapping(read_table_repartitioned(spark, data_dir, "ticket_rows"))
    ).finish()
    merged = merge_fields(
        tickets, "id", [name for name in FIELDS if name != "id"], VERSION_COLUMNS
    )
    return merged.select(*FIELDS, "n_rows", "n_recovered")


def upsert_current_tickets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the exports into the current tickets table in arrival order."""
    table = CurrentTickets(
        spark, f"{output_dir or new_staging_path(spark, 'upsert')}/current_tickets"
    )
    table.merge(
        read_table(spark, data_dir, "ticket_rows"),
        read_table(spark, data_dir, "ticket_exports"),
    )
    return table.read()


def build_ticket_dossiers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write current tickets with aggregated notes, emails and time entries, storing unmatched records separately."""
    dossiers = build_dossiers(
        get_current_tickets(read_table(spark, data_dir, "ticket_rows")),
        clean_notes(deduplicate_notes(read_table(spark, data_dir, "ticket_notes"))),
        decode_mails(read_table(spark, data_dir, "mail_bodies")),
        get_latest_time_entries(read_table(spark, data_dir, "work_logs")),
    )
    journal = Journal(
        spark, f"{output_dir or new_staging_path(spark, 'dossiers')}/dossiers"
    )
    journal.replace(
        tickets=dossiers.tickets,
        **{f"unmatched_{source}": df for source, df in dossiers.unmatched.items()},
    )
    return journal.rows("tickets")
