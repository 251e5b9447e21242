"""Jobs that read the drop folder (the ``source_files`` table) or write files."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulcro.functions.charsets import decode_bytes
from pulcro.hadoop import HadoopFileSystem
from pulcro.operators.duplicates import find_duplicate_keys
from pulcro.operators.lookup import join_lookup
from pulcro.plans.folder import clean_folder
from pulcro.plans.ingest import detect_header_drift, infer_schemas, ingest
from pulcro.plans.resume import resume_folder
from pulcro.plans.spec import Output, Spec
from pulcro.plans.spec_table import run_specs, preview_specs
from pulcro.plans.tickets import HEADERS, RAW_COLUMNS, STANDARD_RULES
from pulcro.session import checkpoint, new_staging_path
from pulcro.sinks.files import write_files
from pulcro.sinks.formats import XlsxFormat
from pulcro.sinks.tables import read_csv_table, write_csv_table, write_report
from pulcro.sources.listing import (
    DELIMITED_FILE_PATTERN,
    WORKBOOK_FILE_PATTERN,
    Listing,
    list_files,
)
from pulcro.sources.scan import scan_cells
from pulcro.sources.tables import read_table

DROP_FOLDER = "entrada"
INPUT_LIST = (DROP_FOLDER, "entrada/archivo", "entrada/ajustes.txt", "carpeta_perdida")

# The longest file name that file systems allow.
_MAX_NAME_BYTES = 255


def list_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files that a run over :data:`INPUT_LIST` would read, plus any missing input paths."""
    listing = _list_inputs(spark, data_dir)
    missing = listing.missing_entries().selectExpr(
        "file_path", "file_path AS input_entry", "'missing' AS file_kind"
    )
    found = listing.files.select("file_path", "input_entry", "file_kind", "size_bytes")
    return found.unionByName(missing, allowMissingColumns=True)


def copied_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-empty files that are byte-identical to an older one and would be cleaned and billed twice."""
    files = read_table(spark, data_dir, "source_files").selectExpr(
        "file_path",
        "modified_at",
        "bigint(length(file_bytes)) AS size_bytes",
        "sha2(file_bytes, 256) AS digest",
    )
    digests = checkpoint(files.where("size_bytes > 0"))
    oldest_path = F.expr(
        "min(struct(modified_at, file_path)).file_path AS original_path"
    )
    originals = find_duplicate_keys(digests, ["digest"], oldest_path)
    joined_df = join_lookup(
        digests,
        originals,
        ["digest"],
        weight="_copies",
        spread_by=["file_path"],
        how="inner",
    )
    return joined_df.where("file_path <> original_path").select(
        "file_path", "original_path", "size_bytes"
    )


def scan_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the cells of all delimited files, regardless of delimiter, and report unreadable files."""
    return _scan_all(spark, data_dir, DELIMITED_FILE_PATTERN, output_dir).drop(
        "sheet_no", "sheet_name"
    )


def scan_workbook_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the cells of all sheets of all workbooks as strings, and report unreadable files."""
    return _scan_all(spark, data_dir, WORKBOOK_FILE_PATTERN, output_dir)


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per input file, the header mismatches that would silently produce null columns."""
    return detect_header_drift(_list_inputs(spark, data_dir), list(HEADERS.values()))


def infer_file_schemas(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer the column types of every file, along with each header's most common type across files."""
    files = read_table(spark, data_dir, "source_files")
    tabular_files = files.where(
        F.col("file_path").rlike(f"{DELIMITED_FILE_PATTERN}|{WORKBOOK_FILE_PATTERN}")
    )
    column_types, skipped = infer_schemas(Listing.of_table(tabular_files))
    write_report(
        skipped, output_dir or new_staging_path(spark, "schemas"), "unreadable_files"
    )
    return column_types


def ingest_folder_to_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all input files, uncleaned, into one table with the 11 raw ticket columns."""
    output_dir = output_dir or new_staging_path(spark, "ingest")
    table, skipped = ingest(
        _list_inputs(spark, data_dir), HEADERS, f"{output_dir}/raw_tickets"
    )
    write_report(skipped, output_dir, "skipped_inputs")
    return table


def clean_folder_to_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean each export in the drop folder into its own workbook and return the written rows."""
    return _clean_into_files(
        spark,
        data_dir,
        Spec((DROP_FOLDER,), STANDARD_RULES, Output("cleaned")),
        output_dir,
    )


def clean_folder_to_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean each input into its own semicolon-separated file and return the written rows."""
    return _clean_into_files(spark, data_dir, _csv_spec(), output_dir)


def clean_folder_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = datetime(2025, 1, 1),
) -> DataFrame:
    """Clean the files modified before ``cutoff``, resume with the rest, and return the log of both runs."""
    output_dir = output_dir or new_staging_path(spark, "resume")
    files = read_table(spark, data_dir, "source_files")
    run = partial(
        resume_folder,
        spark,
        _csv_spec(),
        f"{output_dir}/record",
        files=files,
        output_root=output_dir,
    )
    run(modified_before=cutoff)
    return run().select("file_path", "run_no", "outcome", "rows_read", "rows_written")


def clean_by_spec(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run every valid spec in ``cleaning_specs`` and return all cleaned values, one row per field."""
    output_dir = output_dir or new_staging_path(spark, "specs")
    specs, files = (
        read_table(spark, data_dir, name) for name in ("cleaning_specs", "source_files")
    )
    runs = run_specs(specs, files=files, output_root=f"{output_dir}/cleaned")
    write_report(runs.report(), output_dir, "report")
    return runs.values()


def dry_run_specs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the values that each step of every valid spec would change or lose. Only a report is written."""
    specs, files = (
        read_table(spark, data_dir, name) for name in ("cleaning_specs", "source_files")
    )
    effects, report = preview_specs(specs, files=files)
    write_report(
        report, output_dir or new_staging_path(spark, "specs"), "dry_run_report"
    )
    return effects


def export_notes_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all notes as semicolon-separated files and return the records read back from them."""
    notes = read_table(spark, data_dir, "ticket_notes").select(
        "note_id", "ticket_id", "posted_at", "author", "body"
    )
    path = write_csv_table(
        notes, output_dir or new_staging_path(spark, "export"), "notes"
    )
    return read_csv_table(
        spark,
        path,
        "note_id bigint, ticket_id string, posted_at string, author string, body string",
    )


def export_ticket_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    xlsx_format: XlsxFormat = XlsxFormat(),
) -> DataFrame:
    """Write each export, uncleaned, as ``<export_id>_<stem>.xlsx`` and return per-workbook write statistics."""
    folder = HadoopFileSystem(spark).qualified(
        output_dir or new_staging_path(spark, "workbooks")
    )
    ticket_rows = read_table(spark, data_dir, "ticket_rows").select(
        "export_id", "row_no", *RAW_COLUMNS
    )
    export_metadata = read_table(spark, data_dir, "ticket_exports").select(
        "export_id", "file_name"
    )
    exports = (
        ticket_rows.groupBy("export_id")
        .agg(F.expr("count(*) AS at_most"))
        .join(export_metadata, "export_id", "full")
    )

    stem = F.regexp_replace("file_name", r"\.[^.]*\z", "")
    suffix = f".{xlsx_format.extension}"
    output_stem = F.concat_ws(
        "_", "export_id", F.regexp_replace(stem, r"(?U)[^\w .()-]", "_")
    )
    path = F.concat(
        F.lit(f"{folder}/"),
        _truncate_utf8(output_stem, _MAX_NAME_BYTES - len(suffix)),
        F.lit(suffix),
    )
    outputs = exports.withColumn("output_path", path)
    columns = {name: name for name in RAW_COLUMNS}
    write_results = write_files(
        ticket_rows, outputs, "export_id", ["row_no"], columns, xlsx_format
    )
    return write_results.select(
        "export_id", "outcome", "filled_rows", "filled_cells", "n_chars"
    )


def _truncate_utf8(text: Column, max_bytes: int) -> Column:
    """Truncate ``text`` to at most ``max_bytes`` bytes of UTF-8 without splitting a character."""
    return decode_bytes(
        F.substring(text.cast("binary"), 1, max_bytes), F.lit("utf-8"), ["utf-8"]
    )


def _list_inputs(spark: SparkSession, data_dir: str) -> Listing:
    return list_files(spark, INPUT_LIST, read_table(spark, data_dir, "source_files"))


def _csv_spec() -> Spec:
    return Spec(INPUT_LIST, STANDARD_RULES, Output("cleaned", format="csv"))


def _scan_all(
    spark: SparkSession, data_dir: str, file_pattern: str, output_dir: str | None
) -> DataFrame:
    files = read_table(spark, data_dir, "source_files").where(
        F.col("file_path").rlike(file_pattern)
    )
    scan = scan_cells(Listing.of_table(files)).checkpoint()
    write_report(
        scan.unreadable(),
        output_dir or new_staging_path(spark, "scan"),
        "unreadable_files",
    )
    return scan.data()


def _clean_into_files(
    spark: SparkSession, data_dir: str, spec: Spec, output_dir: str | None
) -> DataFrame:
    output_dir = output_dir or new_staging_path(spark, "clean")
    run = clean_folder(
        spark,
        spec,
        files=read_table(spark, data_dir, "source_files"),
        output_root=output_dir,
    )
    write_report(run.report, output_dir, "report")
    return run.written_rows()
