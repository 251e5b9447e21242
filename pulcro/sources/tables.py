"""Schemas and readers for the help-desk tables, stored in one directory as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulcro.hadoop import escape_glob
from pulcro.session import ensure_min_partitions

SCHEMAS = {
    # Raw ticket export rows, with values as uncleaned strings.
    "ticket_rows": """export_id bigint, row_no bigint, exported_at timestamp_ntz, id string, mesa_de_ayuda string,
        prioridad string, origen string, estado string, tipo string, fecha_de_creacion string,
        fecha_de_cierre string, asunto string, fecha_de_solucion string, categoria string""",
    # Metadata for each ticket export.
    "ticket_exports": "export_id bigint, file_name string, site string, received_at timestamp_ntz",
    # A snapshot of the landing directory, one row per file.
    "source_files": "file_path string, modified_at timestamp_ntz, file_bytes binary",
    # Ticket comments, from a feed that may deliver duplicates.
    "ticket_notes": "note_id bigint, ticket_id string, posted_at timestamp_ntz, author string, body string",
    # Manually entered time entries and their corrections.
    "work_logs": """row_id bigint, log_id bigint, ticket_id string, edited_at timestamp_ntz, minutes_text string,
        amount_text string, duration_text string, visit_text string, warranty_text string, asset_no double""",
    # Email bodies as undecoded bytes.
    "mail_bodies": "mail_id bigint, ticket_id string, charset_name string, payload binary",
    # Raw date strings exported from partner systems.
    "partner_dates": """export_id bigint, row_no bigint, exported_at timestamp_ntz, day_first boolean,
        fecha_de_creacion string, fecha_de_cierre string, fecha_de_solucion string""",
    # Small, manually maintained reference tables.
    "allowed_lists": "field_name string, allowed_value string",
    "model_prices": "model_name string, vocabulary string, input_usd_per_1k double, output_usd_per_1k double",
    "cleaning_specs": "spec_name string, spec_yaml string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name``, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(table_path(data_dir, name))
    )


def read_table_repartitioned(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with enough partitions for expensive per-row work to use all cores, even on small input."""
    return ensure_min_partitions(read_table(spark, data_dir, name))
