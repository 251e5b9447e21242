"""Run a spec on all its inputs without writing output, and report what each step changes or sets to null."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulcro.functions.casts import to_text
from pulcro.functions.registry import BUILT_IN, Registry
from pulcro.operators.mapping import Field, map_fields
from pulcro.plans.folder import parse_and_validate_spec
from pulcro.plans.spec import Spec
from pulcro.sources.listing import list_files
from pulcro.sources.scan import scan_rows, skipped_inputs

EFFECTS_SCHEMA = """field_name string, step_no int, step_name string, n_rows bigint, n_filled bigint, n_empty bigint,
    n_lost bigint, n_changed bigint, top_lost string"""

_COUNT_CONDITIONS = {
    "n_rows": "is_row",
    "n_filled": "after IS NOT NULL",
    "n_empty": "after = ''",
    "n_lost": "before IS NOT NULL AND after IS NULL",
    "n_changed": "before <> after",
}


@dataclass(frozen=True)
class DryRun:
    """Per-step ``effects`` (see :data:`EFFECTS_SCHEMA`) and the ``file_path`` and ``reason`` of ``skipped`` inputs.

    Step 0 of a field is its source. ``n_lost`` counts the values that a step sets to null, and
    ``top_lost`` is the most frequent of them. ``n_changed`` counts those it converts to different text.
    """

    effects: DataFrame
    skipped: DataFrame


def dry_run(
    spark: SparkSession,
    spec: Spec | Mapping[str, Any] | str,
    *,
    files: DataFrame | None = None,
    registry: Registry = BUILT_IN,
) -> DryRun:
    """Apply the spec's transforms to all input rows, ignoring its quality rules and output settings."""
    spec = parse_and_validate_spec(spark, spec, registry)
    listing = list_files(spark, spec.input_files, files)
    scan = scan_rows(listing, spec.rules.sources()).checkpoint()
    effects = _compute_step_effects(
        scan.data(), spec.rules.names, spec.rules.by_position().fields
    )
    return DryRun(effects, skipped_inputs(listing, scan))


def _compute_step_effects(
    df: DataFrame, names: Sequence[str], fields: Sequence[Field]
) -> DataFrame:
    stages = [
        (name, field, n)
        for name, field in zip(names, fields)
        for n in range(len(field.steps) + 1)
    ]
    stage_fields = [
        Field(f"{field.name}_{n}", field.source, field.steps[:n])
        for _, field, n in stages
    ]
    values = map_fields(df, stage_fields, ["file_path"], "row_no")
    texts = values.select(
        *(
            to_text(f.name, values.schema[f.name].dataType).alias(f.name)
            for f in stage_fields
        )
    )

    def build_step_struct(name: str, field: Field, n: int) -> Column:
        return F.struct(
            F.lit(name).alias("field_name"),
            F.lit(n).alias("step_no"),
            F.lit(field.steps[n - 1].name if n else "source").alias("step_name"),
            F.col(f"{field.name}_{max(n - 1, 0)}").alias("before"),
            F.col(f"{field.name}_{n}").alias("after"),
        )

    # Add a placeholder row, excluded from the counts, so that every step is reported even for empty input.
    placeholder = df.sparkSession.range(1, numPartitions=1).selectExpr(
        "false AS is_row"
    )
    padded = texts.withColumn("is_row", F.lit(True)).unionByName(
        placeholder, allowMissingColumns=True
    )
    steps = padded.select(
        "is_row", F.inline(F.array(*(build_step_struct(*stage) for stage in stages)))
    )
    keys = ["field_name", "step_no", "step_name"]
    per_lost_value = steps.groupBy(
        *keys, F.expr("IF(after IS NULL, before, NULL) AS lost")
    ).agg(
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in _COUNT_CONDITIONS.items()
        )
    )
    top_lost = F.expr("min(struct(-n_lost, lost)).lost AS top_lost")
    return per_lost_value.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in _COUNT_CONDITIONS), top_lost
    )
