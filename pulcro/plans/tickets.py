"""Standard cleaning for help-desk ticket exports that are already loaded into one table.

The input table has ``export_id``, ``row_no``, ``exported_at`` and the raw columns in :data:`HEADERS`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulcro.functions.registry import BUILT_IN
from pulcro.functions.text import empty_to_null, has_content
from pulcro.operators.allowed import enforce_allowed
from pulcro.operators.duplicates import first_per_key
from pulcro.operators.mapping import Field, FieldMapping
from pulcro.operators.schema import with_declared_types
from pulcro.plans.cleaning import clean, handle_duplicates
from pulcro.plans.spec import DuplicateRule, Rules
from pulcro.session import checkpoint
from pulcro.sinks.grouped import GroupedTable

# Maps each raw column of a loaded export to its header in the export files.
HEADERS = {
    "id": "ID",
    "mesa_de_ayuda": "Mesa de ayuda",
    "prioridad": "Prioridad",
    "origen": "Origen",
    "estado": "Estado",
    "tipo": "Tipo",
    "fecha_de_creacion": "Fecha de creación",
    "fecha_de_cierre": "Fecha de cierre",
    "asunto": "Asunto",
    "fecha_de_solucion": "Fecha de solución",
    "categoria": "Categoría",
}
RAW_COLUMNS = tuple(HEADERS)

# Maps each date field to its raw column.
DATE_COLUMNS = {
    "fecha_creacion": "fecha_de_creacion",
    "fecha_cierre": "fecha_de_cierre",
    "fecha_solucion": "fecha_de_solucion",
}

# The statuses that a cleaned ticket may have.
ALLOWED_STATUSES = ("abierto", "cerrado", "en espera", "otro")

# Sort key for the versions of a ticket; greater values are newer.
VERSION_COLUMNS = ("exported_at", "export_id", "row_no")

SCOPE, ROW = ("export_id",), "row_no"

_step = BUILT_IN.step
_NORMALIZE = _step("normalize_text")
_ISO_DATE = (_step("to_datetime"), _step("to_isoformat"))

# The 14 standard fields in output order, each with its source header and transforms.
_FIELDS = (
    Field(
        "mesa_de_ayuda",
        "Mesa de ayuda",
        (_NORMALIZE, _step("remove_pattern", pattern=r"nivel\s*[0-9]+")),
    ),
    Field(
        "nivel",
        "Mesa de ayuda",
        (_step("regex_extract", pattern=r"nivel\s*([0-9]+)", as_type="int"),),
    ),
    Field("prioridad", "Prioridad", (_NORMALIZE,)),
    Field("origen", "Origen", (_NORMALIZE,)),
    Field("estado", "Estado", (_NORMALIZE,)),
    Field("tipo", "Tipo", (_NORMALIZE,)),
    Field("fecha_creacion", "Fecha de creación", _ISO_DATE),
    Field("fecha_cierre", "Fecha de cierre", _ISO_DATE),
    Field("asunto", "Asunto", (_NORMALIZE,)),
    Field("fecha_solucion", "Fecha de solución", _ISO_DATE),
    Field("id", "ID", (_step("strip_leading_zeros"),)),
    Field("categoria_principal", "Categoría", (_step("split_by", index=1), _NORMALIZE)),
    Field("subcategoria", "Categoría", (_step("split_by", index=2), _NORMALIZE)),
    Field("accion", "Categoría", (_step("split_by_rest", start_index=3), _NORMALIZE)),
)
FIELDS = tuple(field.name for field in _FIELDS)

STANDARD_RULES = Rules(
    fields=_FIELDS,
    duplicates=DuplicateRule("id", "keep_latest", "fecha_creacion"),
    allowed_values={"estado": ALLOWED_STATUSES},
    schema=dict.fromkeys(FIELDS, "string")
    | {"nivel": "int"}
    | dict.fromkeys(DATE_COLUMNS, "datetime"),
)


def clean_exports(
    df: DataFrame, rules: Rules = STANDARD_RULES, legacy: bool = False
) -> DataFrame:
    """Clean each export independently and number its rows as ``out_pos``; see :meth:`Rules.legacy`."""
    return clean(
        _rename_to_headers(df),
        rules.legacy() if legacy else rules,
        scope=SCOPE,
        row=ROW,
        position="out_pos",
    )


def store_exports(cleaned_df: DataFrame, path: str) -> DataFrame:
    """Write cleaned exports to the table at ``path``, overwriting only those exports, and return the table."""
    table = GroupedTable(cleaned_df.sparkSession, path, "export_id")
    table.replace(cleaned_df)
    return table.read()


def read_export(spark: SparkSession, path: str, export_id: int) -> DataFrame:
    """Read one export written by :func:`store_exports`, in order, without scanning the others."""
    return (
        GroupedTable(spark, path, "export_id").read_group(export_id).orderBy("out_pos")
    )


def build_ticket_mapping(
    df: DataFrame, field_names: Sequence[str] = FIELDS, timestamps: bool = False
) -> FieldMapping:
    """Build a mapping for the named standard fields. Dates are strings unless ``timestamps`` is set."""
    fields = STANDARD_RULES.only(*field_names)
    if timestamps:
        fields = with_declared_types(fields, dict.fromkeys(DATE_COLUMNS, "datetime"))
    passthrough_columns = [
        name for name in df.columns if name not in (*SCOPE, ROW, *RAW_COLUMNS)
    ]
    return FieldMapping.start(
        _rename_to_headers(df), fields, SCOPE, ROW, passthrough_columns
    )


def get_deduplicated_tickets(
    df: DataFrame, field_names: Sequence[str] = FIELDS, timestamps: bool = False
) -> DataFrame:
    """Return cleaned tickets deduplicated per export, with at least the named fields and no ``out_pos``."""
    mapping = build_ticket_mapping(
        df, ["id", "fecha_creacion", *field_names], timestamps
    )
    return enforce_status(
        handle_duplicates(mapping, STANDARD_RULES.duplicates, SCOPE, ROW).finish()
    )


def get_current_tickets(
    df: DataFrame, field_names: Sequence[str] = FIELDS, timestamps: bool = False
) -> DataFrame:
    """Return the latest row per non-empty ticket id across all exports, with ``id`` and the named fields."""
    mapping = drop_missing_ids(
        build_ticket_mapping(df, ["id", *field_names], timestamps)
    )
    return enforce_status(mapping.apply(first_per_key, ["id"], newest_first()).finish())


def drop_missing_ids(mapping: FieldMapping) -> FieldMapping:
    """Derive ``id`` and drop rows without one. Those rows have already contributed to date format inference."""
    return mapping.apply(DataFrame.where, f"{mapping.raw_column('id')} <> ''").derive(
        "id"
    )


def newest_first() -> list[Column]:
    """Return the sort order that puts a ticket's latest row first."""
    return [F.desc(name) for name in VERSION_COLUMNS]


def missing_id_group_key() -> Column:
    """Return an extra grouping key that puts each row without an id in its own group."""
    return F.expr("IF(id <> '', NULL, struct(export_id, row_no))")


def enforce_status(tickets: DataFrame) -> DataFrame:
    """Replace any ``estado`` not in :data:`ALLOWED_STATUSES`."""
    return enforce_allowed(tickets, STANDARD_RULES.allowed_values)


@dataclass(frozen=True)
class ValidationResult:
    """Typed valid rows, and quarantined rows, which also have ``bad_fields`` and their ``raw`` values."""

    kept: DataFrame
    quarantined: DataFrame


def validate_exports(df: DataFrame) -> ValidationResult:
    """Clean and cast to the declared types, quarantining rows with a non-empty but unparseable date.

    Rows are quarantined before deduplication, so an invalid row never displaces a valid one.
    """
    rules = STANDARD_RULES.typed()
    with_raw = _rename_to_headers(df.withColumn("raw", F.struct(*RAW_COLUMNS)))
    mapping = FieldMapping.start(
        with_raw, rules.fields, SCOPE, ROW, keep=["raw"]
    ).derive(*DATE_COLUMNS)
    bad_fields = (
        F.when(F.isnull(name) & has_content(F.col(f"raw.{DATE_COLUMNS[name]}")), name)
        for name in sorted(DATE_COLUMNS)
    )
    flagged_mapping = (
        mapping.apply(
            DataFrame.withColumn,
            "bad_fields",
            empty_to_null(F.concat_ws(",", *bad_fields)),
        )
        .apply(DataFrame.withColumn, "raw", F.expr("IF(bad_fields IS NULL, NULL, raw)"))
        .apply(checkpoint)
    )

    valid_mapping = flagged_mapping.apply(
        lambda flagged_df: flagged_df.where("bad_fields IS NULL").drop(
            "bad_fields", "raw"
        )
    )
    valid_df = enforce_status(
        handle_duplicates(valid_mapping, rules.duplicates, SCOPE, ROW).finish()
    )
    return ValidationResult(
        valid_df,
        flagged_mapping.apply(DataFrame.where, "bad_fields IS NOT NULL").finish(),
    )


def _rename_to_headers(df: DataFrame) -> DataFrame:
    return df.toDF(*(HEADERS.get(name, name) for name in df.columns))
