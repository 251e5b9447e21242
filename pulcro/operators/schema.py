"""Schema casts, null normalization and type mismatch detection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulcro.functions.columns import as_column, quote_identifier
from pulcro.functions.registry import BUILT_IN, Step, Transform
from pulcro.functions.text import empty_to_null, is_missing
from pulcro.operators.mapping import Field

CAST_STEPS = {
    "string": (
        BUILT_IN.step("cast_type", to="string"),
        Step("empty_to_null", Transform(empty_to_null)),
    ),
    "int": (BUILT_IN.step("cast_type", to="int"),),
    "float": (BUILT_IN.step("cast_type", to="float"),),
    "datetime": (BUILT_IN.step("to_datetime", format="mixed"),),
}


def with_declared_types(
    fields: Sequence[Field], schema: Mapping[str, str]
) -> tuple[Field, ...]:
    """Append a cast to the declared type to each field in ``schema``; empty strings become null."""
    if unknown_types := sorted(set(schema.values()) - set(CAST_STEPS)):
        raise ValueError(f"unknown types in schema: {unknown_types}")
    typed_fields = []
    for field in fields:
        if (
            schema.get(field.name) == "datetime"
            and field.steps
            and field.steps[-1].name == "to_isoformat"
        ):
            field = Field(field.name, field.source, field.steps[:-1])
        typed_fields.append(field.then(*CAST_STEPS.get(schema.get(field.name), ())))
    return tuple(typed_fields)


def missing_to_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace blanks and missing-value markers with null; ``n_nulled`` counts them per row."""
    flagged = df.withColumns(
        {f"_missing_{i}": is_missing(name) for i, name in enumerate(columns)}
    )
    null_exprs = {
        name: f"IF(_missing_{i}, NULL, {quote_identifier(name)}) AS {quote_identifier(name)}"
        for i, name in enumerate(columns)
    }
    n_nulled = " + ".join(
        ["0", *(f"IF(_missing_{i}, 1, 0)" for i in range(len(columns)))]
    )
    return flagged.selectExpr(
        *(null_exprs.get(name, quote_identifier(name)) for name in df.columns),
        f"{n_nulled} AS n_nulled",
    )


def find_type_mismatches(
    df: DataFrame,
    scope: Sequence[str],
    row_id_col: str,
    raw_sources: Mapping[str, tuple[str, Column]],
) -> DataFrame:
    """Count the input values and failed casts per scope and field, and report the first failure.

    ``raw_sources`` maps each typed column of ``df`` to its raw column and a predicate for "has a value".
    """
    flagged = df.withColumns(
        {
            f"_offers_{i}": has_value
            for i, (_, has_value) in enumerate(raw_sources.values())
        }
    )
    agg_exprs = []
    for i, (name, (raw_col, _)) in enumerate(raw_sources.items()):
        mismatch_filter = (
            f"FILTER (WHERE _offers_{i} AND {quote_identifier(name)} IS NULL)"
        )
        agg_exprs.append(F.expr(f"""struct(
                count_if(_offers_{i}) AS n_offered,
                count(*) {mismatch_filter} AS n_mismatched,
                min({quote_identifier(row_id_col)}) {mismatch_filter} AS first_row_no,
                min_by(CAST({quote_identifier(raw_col)} AS STRING), {quote_identifier(row_id_col)}) {mismatch_filter} AS first_raw_value
            ) AS {quote_identifier(name)}"""))
    keys = list(map(quote_identifier, scope))
    per_scope = flagged.groupBy(*keys).agg(*agg_exprs)
    per_field = per_scope.unpivot(
        keys, list(map(as_column, raw_sources)), "field_name", "_found"
    )
    return per_field.select(*keys, "field_name", "_found.*")
