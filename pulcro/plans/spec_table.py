"""Run a table of cleaning specs written by different teams."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from pulcro.functions.casts import to_text
from pulcro.functions.registry import BUILT_IN, Registry
from pulcro.plans.dry_run import EFFECTS_SCHEMA, dry_run
from pulcro.plans.folder import (
    FolderRun,
    parse_and_validate_spec,
    clean_listing,
    list_inputs,
)
from pulcro.plans.spec import Spec, SpecError
from pulcro.session import create_literal_df

log = logging.getLogger(__name__)

_VALUES_SCHEMA = "spec_name string, file_path string, row_no bigint, field_name string, field_value string"


@dataclass(frozen=True)
class SpecRuns:
    """Run results for valid specs and rejection reasons for invalid ones, both keyed by spec name."""

    spark: SparkSession
    runs: dict[str, FolderRun]
    rejected: dict[str, str]

    def report(self) -> DataFrame:
        """Return all run reports tagged with ``spec_name``, plus one row per rejected spec."""
        return _build_report(
            self.spark,
            {name: run.report for name, run in self.runs.items()},
            self.rejected,
        )

    def values(self) -> DataFrame:
        """Return the cleaned rows of all specs in long format: one row per field, with its value as a string."""
        dfs = [_unpivot_cleaned_values(name, run) for name, run in self.runs.items()]
        return (
            reduce(DataFrame.unionByName, dfs)
            if dfs
            else self.spark.createDataFrame([], _VALUES_SCHEMA)
        )


def run_specs(
    specs: DataFrame,
    *,
    files: DataFrame | None = None,
    output_root: str | None = None,
    registry: Registry = BUILT_IN,
    max_workers: int = 4,
) -> SpecRuns:
    """Validate each ``spec_yaml``, then run the valid specs as Spark jobs, up to ``max_workers`` concurrently.

    With an ``output_root``, each spec writes to a subfolder named after it, so specs cannot
    overwrite each other's outputs.
    """
    spark, (valid, rejected) = specs.sparkSession, _validate_specs(specs, registry)

    def run_spec(name: str, spec: Spec) -> FolderRun:
        spec_root = output_root and f"{output_root}/{_escape_folder_name(name)}"
        return clean_listing(
            list_inputs(spark, spec, files, spec_root), spec, spec_root
        )

    with ThreadPoolExecutor(max_workers) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(run_spec), name, spec)
            for name, spec in valid.items()
        }
    return SpecRuns(
        spark, {name: future.result() for name, future in futures.items()}, rejected
    )


def preview_specs(
    specs: DataFrame, *, files: DataFrame | None = None, registry: Registry = BUILT_IN
) -> tuple[DataFrame, DataFrame]:
    """Dry-run each valid spec; return the effects by ``spec_name`` and a report of rejected specs and skipped inputs."""
    spark, (valid, rejected) = specs.sparkSession, _validate_specs(specs, registry)
    runs = {name: dry_run(spark, spec, files=files) for name, spec in valid.items()}
    dfs = [
        run.effects.select(F.lit(name).alias("spec_name"), "*")
        for name, run in runs.items()
    ]
    effects = (
        reduce(DataFrame.union, dfs)
        if dfs
        else spark.createDataFrame([], f"spec_name string, {EFFECTS_SCHEMA}")
    )
    skipped = {
        name: run.skipped.withColumn("outcome", F.lit("skipped"))
        for name, run in runs.items()
    }
    return effects, _build_report(spark, skipped, rejected)


def _validate_specs(
    specs: DataFrame, registry: Registry
) -> tuple[dict[str, Spec], dict[str, str]]:
    valid, rejected = {}, {}
    for name, spec_yaml in specs.select("spec_name", "spec_yaml").toLocalIterator():
        try:
            valid[name] = parse_and_validate_spec(
                specs.sparkSession, spec_yaml, registry
            )
        except SpecError as error:
            rejected[name] = str(error)
            log.warning("spec %s is rejected: %s", name, error)
    return valid, rejected


def _build_report(
    spark: SparkSession, reports: dict[str, DataFrame], rejected: dict[str, str]
) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (
            report.withColumn("spec_name", F.lit(name))
            for name, report in reports.items()
        ),
        create_literal_df(
            spark, spec_name=rejected, reason=rejected.values()
        ).withColumn("outcome", F.lit("rejected")),
    )


def _escape_folder_name(spec_name: str) -> str:
    return (
        "".join(c if c.isalnum() or c in "-_" else f"+{ord(c):x}+" for c in spec_name)
        or "+"
    )


def _unpivot_cleaned_values(spec_name: str, run: FolderRun) -> DataFrame:
    map_args = []
    for header, column in run.columns.items():
        dtype = run.cleaned.schema[column].dataType
        map_args += [
            F.lit(header),
            (
                F.col(column).cast("string")
                if dtype == BooleanType()
                else to_text(column, dtype)
            ),
        ]
    values = F.explode(F.create_map(*map_args)).alias("field_name", "field_value")
    return run.cleaned.select(
        F.lit(spec_name).alias("spec_name"), "file_path", "row_no", values
    )
