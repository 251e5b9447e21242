"""Derive output fields from raw columns by applying chains of transforms."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache
from typing import Any

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

from pulcro.functions.columns import as_column, quote_identifier
from pulcro.functions.dates import date_layout
from pulcro.functions.registry import Step, Transform, make_date_layout_step
from pulcro.operators.lookup import join_lookup
from pulcro.session import checkpoint

# Prefixes of the temporary columns that hold source values and inferred date formats.
_RAW, _LAYOUT = "_raw_", "_layout_"
_FILE_ROW_COUNT = f"{_LAYOUT}rows"

_INFER_DATE_FORMAT = Step("date_layout", Transform(date_layout, "text"))


@dataclass(frozen=True)
class Field:
    """An output column derived by applying ``steps`` to the raw column ``source``. A missing source is read as null."""

    name: str
    source: str
    steps: tuple[Step, ...] = ()

    def then(self, *steps: Step) -> Field:
        """Return a copy of this field with ``steps`` appended."""
        return replace(self, steps=(*self.steps, *steps))


@dataclass(frozen=True)
class FieldMapping:
    """A partially applied mapping from raw columns to output fields.

    Fields are derived on demand, so a job can derive the key, deduplicate and sort, and then
    compute the other fields once, for the remaining rows only.
    """

    rows: DataFrame
    fields: tuple[Field, ...]
    derived: frozenset[str] = frozenset()
    file_facts: DataFrame | None = None

    @classmethod
    def start(
        cls,
        raw_df: DataFrame,
        fields: Sequence[Field],
        scope: Sequence[str] = (),
        order_col: str | None = None,
        keep: Sequence[str] = (),
    ) -> FieldMapping:
        """Bind ``fields`` to ``raw_df``, matching source columns by exact name.

        ``scope`` lists the columns that identify a file and ``order_col`` defines its row order. Both
        are used to infer missing date formats and are passed through along with the ``keep`` columns.
        """
        passthrough = [*scope, *([order_col] if order_col else []), *keep]
        names = [
            name.lower() for name in (*passthrough, *(field.name for field in fields))
        ]
        if len(set(names)) < len(names):
            raise ValueError(
                f"field names must differ from each other and from {passthrough}, ignoring case"
            )
        aliases = {
            source: f"{_RAW}{i}"
            for i, source in enumerate(dict.fromkeys(field.source for field in fields))
        }
        df = raw_df.selectExpr(
            *map(quote_identifier, passthrough),
            *(
                f"{_source_expr(raw_df, source)} AS {alias}"
                for source, alias in aliases.items()
            ),
        )
        mapping = cls(
            df, tuple(replace(field, source=aliases[field.source]) for field in fields)
        )
        while any(
            step.infers_date_layout for field in mapping.fields for step in field.steps
        ):
            if order_col is None:
                raise ValueError(
                    "dates without a format need a row order to find the first value"
                )
            mapping = mapping._bind_date_layouts(scope, order_col)
        return mapping

    def raw_column(self, name: str) -> str:
        """Return the name of the column in ``rows`` that holds the raw source of field ``name``."""
        return next(field.source for field in self.fields if field.name == name)

    def derive(self, *names: str, keep_raw: bool = False) -> FieldMapping:
        """Add the named fields to ``rows``. Source columns no longer needed are dropped unless ``keep_raw`` is set."""
        pending = [field for field in self.fields if field.name not in self.derived]
        requested = [field for field in pending if field.name in names]
        df = _apply_step_chains(self.rows, requested)
        if not keep_raw:
            df = df.drop(
                *{f.source for f in requested}
                - {f.source for f in pending if f not in requested}
            )
        return replace(self, rows=df, derived=self.derived | set(names))

    def apply(
        self, operator: Callable[..., DataFrame], *args: Any, **kwargs: Any
    ) -> FieldMapping:
        """Apply ``operator`` to ``rows``. The operator must preserve the existing columns."""
        return replace(self, rows=operator(self.rows, *args, **kwargs))

    def finish(self) -> DataFrame:
        """Derive the remaining fields and drop the raw columns. Fields come last, in declaration order."""
        names = [field.name for field in self.fields]
        passthrough = [
            c
            for c in self.rows.columns
            if c not in names and not c.startswith((_RAW, _LAYOUT))
        ]
        return self.derive(*names).rows.selectExpr(
            *map(quote_identifier, [*passthrough, *names])
        )

    def split_by_size(
        self, scope: Sequence[str], order_col: str, max_rows: int
    ) -> tuple[FieldMapping, FieldMapping | None]:
        """Split into files with at most ``max_rows`` rows and larger files (``None`` if there are none).

        Row counts are usually already available from date format inference.
        """
        with_stats = (
            self._with_file_facts([], scope, order_col)
            if self.file_facts is None
            else self
        )
        if (
            with_stats.file_facts.agg(F.max(_FILE_ROW_COUNT)).first()[0] or 0
        ) <= max_rows:
            return self, None
        is_large = F.col(_FILE_ROW_COUNT) > max_rows
        return with_stats.apply(DataFrame.where, ~is_large), with_stats.apply(
            DataFrame.where, is_large
        )

    def _bind_date_layouts(self, scope: Sequence[str], order_col: str) -> FieldMapping:
        """Infer a per-file format for each chain's next date step that lacks one, and join it to the rows."""
        date_fields, fields = [], []
        for field in self.fields:
            index = next(
                (i for i, step in enumerate(field.steps) if step.infers_date_layout),
                None,
            )
            if index is not None:
                before = field.steps[:index]
                format_col = f"{_LAYOUT}{index}_{field.name}"
                after = field.steps[index + 1 :]
                date_fields.append(Field(format_col, field.source, before))
                field = replace(
                    field, steps=(*before, make_date_layout_step(format_col), *after)
                )
            fields.append(field)
        return replace(
            self._with_file_facts(date_fields, scope, order_col), fields=tuple(fields)
        )

    def _with_file_facts(
        self, date_fields: Sequence[Field], scope: Sequence[str], order_col: str
    ) -> FieldMapping:
        df, keys = (
            (self.rows, scope)
            if scope
            else (self.rows.withColumn("_table", F.lit(0)), ["_table"])
        )
        file_stats = checkpoint(_compute_file_stats(df, date_fields, keys, order_col))
        df = join_lookup(
            df.drop(_FILE_ROW_COUNT),
            file_stats,
            keys,
            weight=_FILE_ROW_COUNT,
            spread_by=[order_col],
            stored=True,
        )
        return replace(self, rows=df.drop("_table"), file_facts=file_stats)


def map_fields(
    raw_df: DataFrame,
    fields: Sequence[Field],
    scope: Sequence[str] = (),
    order_col: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Derive all ``fields`` for every row of ``raw_df``; see :meth:`FieldMapping.start` for the arguments."""
    return FieldMapping.start(raw_df, fields, scope, order_col, keep).finish()


def validate_step_chains(spark: SparkSession, fields: Sequence[Field]) -> None:
    """Build and type-check every chain against string source columns, without triggering a Spark job."""
    sources = (
        f"string(NULL) AS {quote_identifier(source)}"
        for source in {field.source for field in fields}
    )
    _apply_step_chains(spark.range(0).selectExpr(*sources), fields)


def _compute_file_stats(
    df: DataFrame, date_fields: Sequence[Field], scope: Sequence[str], order_col: str
) -> DataFrame:
    """Per file, count rows and infer each date field's format from its first non-empty value, in one column-pruned scan."""
    aggregates = [F.expr(f"count(*) AS {_FILE_ROW_COUNT}")]
    for field in date_fields:
        text = f"CAST({quote_identifier(field.name)} AS STRING)"
        aggregates.append(
            F.expr(
                f"min_by({text}, {quote_identifier(order_col)}) FILTER (WHERE {text} <> '')"
            ).alias(field.name)
        )
    first_values = (
        _apply_step_chains(df, date_fields)
        .groupBy(*map(quote_identifier, scope))
        .agg(*aggregates)
    )
    return _apply_step_chains(
        first_values,
        [Field(field.name, field.name, (_INFER_DATE_FORMAT,)) for field in date_fields],
    )


def _source_expr(raw_df: DataFrame, source: str) -> str:
    if source not in raw_df.columns:
        return "CAST(NULL AS STRING)"
    if isinstance(raw_df.schema[source].dataType, (DoubleType, FloatType)):
        return (
            f"IF(isnan({quote_identifier(source)}), NULL, {quote_identifier(source)})"
        )
    return quote_identifier(source)


def _apply_step_chains(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Apply all fields' step chains together, using one projection per step.

    Each step then reads a named column of a known type. Nesting the expressions instead would
    duplicate the earlier steps wherever a later step references its input.
    """
    if copies := {
        field.name: as_column(field.source) for field in fields if not field.steps
    }:
        df = df.withColumns(copies)
    context = df.sparkSession.sparkContext
    for depth in range(max((len(field.steps) for field in fields), default=0)):
        expressions = {}
        for field in fields:
            if depth < len(field.steps):
                column = field.name if depth else field.source
                expressions[field.name] = _build_step_expression(
                    context, field.steps[depth], column, df.schema[column].dataType
                )
        df = df.withColumns(expressions)
    return df


@lru_cache(maxsize=1024)
def _build_step_expression(
    context: SparkContext, step: Step, column: str, dtype: DataType
) -> Column:
    """Build a step's expression. Cached per ``context`` to avoid repeating many JVM calls in every micro-batch."""
    return step.apply(as_column(column), dtype)
