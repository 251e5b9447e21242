"""Clean a set of files according to a spec in a single job, writing one output per input."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pulcro.functions.registry import BUILT_IN, Registry
from pulcro.functions.text import empty_to_null
from pulcro.hadoop import HadoopFileSystem
from pulcro.operators.duplicates import DUPLICATE_FLAG, first_per_key
from pulcro.operators.lookup import broadcast_if_small
from pulcro.plans.cleaning import clean, output_column_names
from pulcro.plans.spec import Output, Spec, parse_spec
from pulcro.session import checkpoint
from pulcro.settings import ROWS_PER_CSV
from pulcro.sinks.files import cell_types, write_files
from pulcro.sinks.formats import FileFormat, CsvFormat, XlsxFormat
from pulcro.sinks.journal import Journal
from pulcro.sources.listing import Listing, dirname, list_files, basename
from pulcro.sources.scan import Scan, scan_rows

log = logging.getLogger(__name__)

# Stripped from a path to keep it under the root: a URI scheme, colons, and empty, "." and ".." segments.
_UNSAFE_PATH_PATTERN = r"\A/\w+:(?=/)|:|/[.:]*(?=/|\z)"

_OWNERS_DIR = ".pulcro-owners"
_COMPACT_AT_DEPTH = 20


@dataclass(frozen=True)
class FolderRun:
    """The result of a completed run.

    ``report`` has one row per input: ``file_path``, ``outcome`` (written, unreadable, oversize or
    missing), ``reason``, ``rows_read``, ``rows_written`` and ``output_path``. ``cleaned`` holds the
    retained rows with ``file_path``, ``row_no`` and ``out_pos``, and ``columns`` maps each output
    header to its column in ``cleaned``.
    """

    report: DataFrame
    cleaned: DataFrame
    columns: Mapping[str, str]
    receipts: DataFrame
    file_format: FileFormat

    def written_rows(self) -> DataFrame:
        """Return the rows as written to the output files, with the input's ``file_path`` and ``out_pos``.

        They are derived by applying the format's limits to ``cleaned``, without re-reading the files.
        """

        def to_written_value(column: str) -> Column:
            is_text = isinstance(self.cleaned.schema[column].dataType, StringType)
            return (
                empty_to_null(self.file_format.fit_column(F.col(column)))
                if is_text
                else F.col(column)
            )

        oversize = broadcast_if_small(
            self.receipts.where("outcome <> 'written'").select("file_path")
        )
        fields = (
            to_written_value(column).alias(header)
            for header, column in self.columns.items()
        )
        return self.cleaned.join(oversize, "file_path", "left_anti").select(
            "file_path", "out_pos", *fields
        )


def clean_folder(
    spark: SparkSession,
    spec: Spec | Mapping[str, Any] | str,
    *,
    files: DataFrame | None = None,
    output_root: str | None = None,
    registry: Registry = BUILT_IN,
    legacy: bool = False,
    typed: bool = False,
) -> FolderRun:
    """Run a spec, given as YAML text, a dictionary or a :class:`Spec`. Raises ``SpecError`` if it is invalid.

    Inputs are read from the file system, or from the ``files`` table. Outputs are named after their
    input's stem and overwrite earlier ones. ``output_root``, which is required with ``files``, confines
    all outputs to that folder regardless of the spec. Missing entries and unreadable files are
    reported without failing the run. For ``legacy`` and ``typed`` see :class:`Rules`.
    """
    spec = parse_and_validate_spec(spark, spec, registry, legacy, typed)
    return clean_listing(
        list_inputs(spark, spec, files, output_root), spec, output_root
    )


def parse_and_validate_spec(
    spark: SparkSession,
    spec: Spec | Mapping[str, Any] | str,
    registry: Registry = BUILT_IN,
    legacy: bool = False,
    typed: bool = False,
) -> Spec:
    """Parse and validate a spec without reading any of its inputs."""
    spec = parse_spec(spec, registry)
    rules = spec.rules.legacy() if legacy else spec.rules
    rules = rules.typed() if typed else rules
    rules.check(spark)
    return replace(spec, rules=rules)


def list_inputs(
    spark: SparkSession, spec: Spec, files: DataFrame | None, output_root: str | None
) -> Listing:
    """List the input files of ``spec``, logging a warning for each missing entry."""
    if files is not None and output_root is None:
        raise ValueError("inputs from a table of files need an output_root")
    listing = list_files(spark, spec.input_files, files)
    for entry in listing.missing:
        log.warning("input not found: %s", entry)
    return listing


def clean_listing(
    listing: Listing,
    spec: Spec,
    output_root: str | None = None,
    outputs: DataFrame | None = None,
) -> FolderRun:
    """Clean and write the listed files. ``outputs`` can preassign their paths; see :func:`reserve_output_paths`."""
    scan = scan_rows(listing, spec.rules.sources()).checkpoint()
    rules = spec.rules.by_position()
    cleaned = clean(
        scan.data(), rules, scope=["file_path"], row="row_no", position="out_pos"
    )
    columns = dict(zip([*spec.rules.names, DUPLICATE_FLAG], output_column_names(rules)))

    if spec.output.format == XlsxFormat.extension:
        file_format = XlsxFormat(spec.output.sheet_name, cell_types(cleaned, columns))
    else:
        file_format = CsvFormat(ROWS_PER_CSV.of(cleaned.sparkSession))
    if outputs is None:
        outputs = reserve_output_paths(listing.files, spec.output, output_root)
    readable = (
        scan.files()
        .where("problem IS NULL")
        .selectExpr("file_path", "n_rows AS at_most")
    )
    write_results = write_files(
        cleaned,
        outputs.join(readable, "file_path"),
        "file_path",
        ["out_pos"],
        columns,
        file_format,
    )
    return FolderRun(
        _build_report(listing, scan, write_results),
        cleaned,
        columns,
        write_results,
        file_format,
    )


def reserve_output_paths(
    files: DataFrame, output: Output, output_root: str | None = None
) -> DataFrame:
    """Assign each ``file_path`` an ``output_path`` built from its stem, the suffix and the format's extension.

    A name is owned by the first input to reserve it, in this run or an earlier one, as recorded in a hidden
    journal in each output folder. On a collision, the other inputs get a hash of their own path
    appended. A rerun therefore overwrites an input's own output, but never another input's.
    """
    spark = files.sparkSession
    extension = (
        XlsxFormat.extension
        if output.format == XlsxFormat.extension
        else CsvFormat.extension
    )
    stem = F.regexp_replace(basename("file_path"), r"(?s)(?<=.)\.[^.]*\z", "")
    candidates = files.select(
        "file_path",
        "location",
        F.expr("nvl(location, file_path) AS owner"),
        _output_folder(spark, output, output_root).alias("folder"),
        F.concat(stem, F.lit(output.suffix.replace("/", "_"))).alias("base"),
    )
    # Compare names in lowercase because many file systems are case-insensitive.
    candidates = checkpoint(
        candidates.withColumn("name", F.expr(f"lower(base || '.{extension}')"))
    )
    # Safe to collect: there is at most one folder per spec entry.
    folders = candidates.agg(F.collect_set("folder")).first()[0]
    journals = {folder: Journal(spark, f"{folder}/{_OWNERS_DIR}") for folder in folders}

    reservations = [candidates.selectExpr("folder", "name", "owner", "true AS is_new")]
    for folder, journal in journals.items():
        if journal.next_number():
            reservations.append(
                journal.rows("owners").select(
                    F.lit(folder), "name", "owner", F.lit(False)
                )
            )
    if not output.suffix:
        reservations.append(
            candidates.select(
                dirname("location"),
                F.lower(basename("location")),
                F.lit(None),
                F.lit(False),
            )
        )
    owners = checkpoint(
        first_per_key(
            reduce(DataFrame.union, reservations),
            ["folder", "name"],
            ["is_new", "owner"],
        )
    )
    for folder, journal in journals.items():
        new_owners = owners.where(F.col("is_new") & (F.col("folder") == folder))
        journal.commit(journal.next_number(), owners=new_owners.select("name", "owner"))
        if journal.depth() >= _COMPACT_AT_DEPTH:
            journal.compact()

    hash_suffix = "IF(is_new IS NULL, '-' || left(sha2(owner, 256), 16), '')"
    resolved = candidates.join(owners, ["folder", "name", "owner"], "left")
    return resolved.selectExpr(
        "file_path",
        f"folder || '/' || base || {hash_suffix} || '.{extension}' AS output_path",
    )


def _output_folder(spark: SparkSession, output: Output, root: str | None) -> Column:
    qualify = HadoopFileSystem(spark).qualified
    if root is None:
        return (
            dirname("location")
            if output.dir is None
            else F.lit(qualify(output.dir or "."))
        )
    folder = dirname("file_path") if output.dir is None else F.lit(output.dir)
    return F.concat(
        F.lit(qualify(root)),
        F.regexp_replace(F.concat(F.lit("/"), folder), _UNSAFE_PATH_PATTERN, ""),
    )


def _build_report(listing: Listing, scan: Scan, write_results: DataFrame) -> DataFrame:
    written = write_results.selectExpr(
        "file_path", "outcome", "n_rows AS rows_written", "output_path"
    )
    missing = listing.missing_entries().selectExpr(
        "*", "'missing' AS outcome", "'no such file or folder' AS problem"
    )
    inputs = (
        scan.files()
        .join(written, "file_path", "left")
        .unionByName(missing, allowMissingColumns=True)
    )
    return inputs.selectExpr(
        "file_path",
        "coalesce(outcome, 'unreadable') AS outcome",
        "IF(outcome = 'oversize', 'more rows than a sheet can hold', problem) AS reason",
        "coalesce(n_rows, 0) AS rows_read",
        "coalesce(rows_written, 0) AS rows_written",
        "output_path",
    )
