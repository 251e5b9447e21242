"""Data quality reports on the raw exports and the effects of cleaning them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulcro.functions import (
    has_content,
    normalize_text,
    parse_mixed,
    strip_leading_zeros,
)
from pulcro.functions.patterns import to_java_regex
from pulcro.operators.allowed import (
    FALLBACK,
    get_restricted_fields,
    flag_disallowed_values,
    count_violations,
    build_violation_conditions,
)
from pulcro.operators.cells import (
    profile_columns,
    profile_spelling_variants,
    value_counts,
)
from pulcro.operators.duplicates import (
    count_duplicates,
    find_field_conflicts,
    greatest_per_key,
    find_duplicate_keys,
    find_duplicate_rows,
)
from pulcro.operators.lookup import join_lookup, broadcast_if_small
from pulcro.operators.schema import find_type_mismatches
from pulcro.operators.similarity import find_similar_pairs
from pulcro.plans.tickets import (
    DATE_COLUMNS,
    FIELDS,
    RAW_COLUMNS,
    ROW,
    SCOPE,
    STANDARD_RULES,
    drop_missing_ids,
    get_deduplicated_tickets,
    build_ticket_mapping,
)
from pulcro.session import checkpoint
from pulcro.sources.tables import read_table_repartitioned, read_table

# Fields that can be restricted by an allowlist.
ALLOWLIST_FIELDS = ("prioridad", "origen", "estado", "tipo")

DATE_RULES = {
    "solved_before_created": "fecha_solucion < fecha_creacion",
    "closed_before_created": "fecha_cierre < fecha_creacion",
    "closed_before_solved": "fecha_cierre < fecha_solucion",
    "created_after_export": "fecha_creacion > exported_at",
    "closed_without_date": "estado = 'cerrado' AND fecha_cierre IS NULL",
    "open_with_close_date": "estado IN ('abierto', 'en espera') AND fecha_cierre IS NOT NULL",
}

_TICKET_KEY = (*SCOPE, "id")

# Standard deduplication keeps the row with the highest value of this sort key.
_DEDUP_SORT_KEY = f"struct(fecha_creacion IS NULL, fecha_creacion, {ROW})"


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column as a starting point for writing a spec."""
    return profile_columns(
        read_table_repartitioned(spark, data_dir, "ticket_rows"), RAW_COLUMNS
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the raw spellings of each normalized value, including the most frequent one for display."""
    return profile_spelling_variants(
        read_table(spark, data_dir, "ticket_rows"), [*ALLOWLIST_FIELDS, "asunto"]
    )


def schema_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count type mismatches per export and typed field, with the first mismatch as an example."""
    typed_fields = ["nivel", *DATE_COLUMNS]
    raw_tickets = read_table_repartitioned(spark, data_dir, "ticket_rows")
    mapping = build_ticket_mapping(raw_tickets, typed_fields, timestamps=True).derive(
        *typed_fields, keep_raw=True
    )
    raw_cols = {name: mapping.raw_column(name) for name in typed_fields}
    cast_inputs = {
        name: (raw_cols[name], has_content(raw_cols[name])) for name in DATE_COLUMNS
    }
    cast_inputs["nivel"] = (
        raw_cols["nivel"],
        F.col(raw_cols["nivel"]).rlike(to_java_regex("nivel")),
    )
    return find_type_mismatches(mapping.rows, SCOPE, ROW, cast_inputs)


def export_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report standard cleaning metrics per export: input and output rows, duplicates and replaced statuses."""
    raw_tickets = read_table(spark, data_dir, "ticket_rows")
    mapping = build_ticket_mapping(
        raw_tickets, ["id", "fecha_creacion", "estado"], timestamps=True
    ).derive("id", "fecha_creacion")
    tickets = mapping.apply(
        greatest_per_key,
        _TICKET_KEY,
        F.expr(_DEDUP_SORT_KEY),
        F.expr("count(*) AS copies"),
    ).finish()
    is_invalid_status = build_violation_conditions(
        tickets, STANDARD_RULES.allowed_values
    )["estado"]
    metrics = tickets.groupBy(*SCOPE).agg(
        F.expr("sum(copies) AS rows_in"),
        F.expr("count(*) AS rows_out"),
        F.expr("sum(copies - 1) AS n_duplicates"),
        F.expr("sum(IF(id IS NULL, copies, 0)) AS n_null_ids"),
        F.count_if(is_invalid_status).alias("n_replaced"),
        F.expr("count_if(fecha_creacion IS NULL) AS n_undated"),
    )
    exports = read_table(spark, data_dir, "ticket_exports").select(
        "export_id", "file_name"
    )
    return exports.join(metrics, "export_id", "full").fillna(0)


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows by cleaned ID per export. Reads only two columns, so it is a cheap pre-cleaning check."""
    return count_duplicates(
        build_ticket_mapping(
            read_table(spark, data_dir, "ticket_rows"), ["id"]
        ).finish(),
        SCOPE,
        "id",
    )


def violation_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per export whose normalized status is not allowed, including duplicates."""
    statuses = build_ticket_mapping(
        read_table(spark, data_dir, "ticket_rows"), ["estado"]
    ).finish()
    return count_violations(statuses, STANDARD_RULES.allowed_values, SCOPE)


def date_layout_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid dates per export and field that are nulled because their format differs from the first value's."""
    raw_tickets = read_table_repartitioned(spark, data_dir, "ticket_rows")
    mapping = build_ticket_mapping(
        raw_tickets, list(DATE_COLUMNS), timestamps=True
    ).derive(*DATE_COLUMNS, keep_raw=True)
    raw_cols = {name: mapping.raw_column(name) for name in DATE_COLUMNS}
    cast_inputs = {
        name: (column, parse_mixed(column).isNotNull())
        for name, column in raw_cols.items()
    }
    losses = find_type_mismatches(mapping.rows, SCOPE, ROW, cast_inputs).where(
        "n_mismatched > 0"
    )
    return losses.withColumnsRenamed({"n_offered": "n_valid", "n_mismatched": "n_lost"})


def unmatched_ticket_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count references from notes, work logs and emails to cleaned ticket IDs that appear in no export.

    Notes are deduplicated, so a redelivered note counts once.
    """
    count_col_by_table = {
        "ticket_notes": "n_notes",
        "work_logs": "n_work_logs",
        "mail_bodies": "n_mails",
    }
    references = read_table(spark, data_dir, "ticket_rows").selectExpr(
        "id", "'n_exported' AS counter"
    )
    for table, count_col in count_col_by_table.items():
        df = read_table(spark, data_dir, table)
        df = (
            df.select("note_id", "ticket_id").distinct()
            if table == "ticket_notes"
            else df
        )
        references = references.union(df.select("ticket_id", F.lit(count_col)))
    count_exprs = (
        F.expr(f"count_if(counter = '{name}') AS {name}")
        for name in ("n_exported", *count_col_by_table.values())
    )
    counts_by_id = (
        references.where("id <> ''")
        .groupBy(strip_leading_zeros("id").alias("id"))
        .agg(*count_exprs)
    )
    return counts_by_id.where("n_exported = 0").drop("n_exported")


def enforce_allowed_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the allowlist fields, replace values rejected by ``allowed_lists`` and count replacements per row."""
    normalized = build_ticket_mapping(
        read_table_repartitioned(spark, data_dir, "ticket_rows"), ALLOWLIST_FIELDS
    ).finish()
    return flag_disallowed_values(
        normalized, read_table(spark, data_dir, "allowed_lists"), ALLOWLIST_FIELDS
    ).selectExpr(
        *SCOPE,
        ROW,
        *(
            f"IF({name}_rejected, '{FALLBACK}', {name}) AS {name}"
            for name in ALLOWLIST_FIELDS
        ),
        " + ".join(f"int({name}_rejected)" for name in ALLOWLIST_FIELDS)
        + " AS n_replaced",
    )


def rejected_values_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values rejected by ``allowed_lists``, with their frequency and the closest allowed match, if any."""
    allowlists = read_table(spark, data_dir, "allowed_lists")
    allowed_values = (
        allowlists.selectExpr("field_name", "allowed_value AS target")
        .dropna()
        .distinct()
    )
    raw_counts = value_counts(
        read_table(spark, data_dir, "ticket_rows"), ALLOWLIST_FIELDS, per=SCOPE
    )
    normalized_counts = (
        raw_counts.where(
            F.col("column_name").isin(
                get_restricted_fields(allowlists, ALLOWLIST_FIELDS)
            )
        )
        .where("value IS NOT NULL")
        .select(
            *SCOPE,
            "n_rows",
            F.expr("column_name AS field_name"),
            normalize_text("value").alias("text"),
        )
        .groupBy("field_name", "text")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("count(DISTINCT export_id) AS n_exports"),
        )
    )
    join_keys = ["field_name", "text"]
    rejected = checkpoint(normalized_counts).join(
        broadcast_if_small(allowed_values.toDF(*join_keys)), join_keys, "left_anti"
    )
    candidates = find_similar_pairs(
        rejected.select(*join_keys), allowed_values, ["field_name"]
    )
    suggestions = candidates.groupBy(*join_keys).agg(
        F.expr("min(struct(distance, target)).target AS suggestion")
    )
    return rejected.join(suggestions, join_keys, "left").withColumnRenamed(
        "text", "rejected_value"
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the conflicting fields of each ticket that is duplicated within an export."""
    mapping = drop_missing_ids(
        build_ticket_mapping(
            read_table_repartitioned(spark, data_dir, "ticket_rows"), timestamps=True
        )
    )
    duplicates = mapping.apply(find_duplicate_rows, _TICKET_KEY, ROW).finish()
    return find_field_conflicts(
        duplicates, _TICKET_KEY, [name for name in FIELDS if name != "id"]
    )


def dedup_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows that standard deduplication may drop incorrectly, each with the row kept instead.

    A dropped row is flagged if it has no ID, is superseded by an undated row, or ties with a row whose content differs.
    """

    def join_survivor(df: DataFrame) -> DataFrame:
        survivors = find_duplicate_keys(
            df, _TICKET_KEY, F.expr(f"max({_DEDUP_SORT_KEY}) AS kept")
        )
        return join_lookup(
            df, survivors, _TICKET_KEY, weight="_copies", spread_by=[ROW], how="inner"
        )

    mapping = build_ticket_mapping(
        read_table_repartitioned(spark, data_dir, "ticket_rows"), timestamps=True
    )
    with_reason = (
        mapping.derive("id", "fecha_creacion")
        .apply(join_survivor)
        .apply(
            DataFrame.withColumn,
            "reason",
            F.expr("""CASE WHEN nvl(id, '') = '' THEN 'no_id'
                       WHEN fecha_creacion <=> kept.fecha_creacion THEN 'tie'
                       WHEN kept.fecha_creacion IS NULL THEN 'undated_winner' END"""),
        )
    )
    content = F.expr(
        f"IF(reason = 'tie', struct({', '.join(FIELDS)}), NULL) AS content"
    )
    flagged = with_reason.apply(DataFrame.where, "reason IS NOT NULL").finish()
    kept_row_no = F.expr(f"kept.{ROW} AS kept_row_no")
    flagged = checkpoint(
        flagged.select(*_TICKET_KEY, ROW, "reason", "_copies", kept_row_no, content)
    )

    retained = flagged.where(f"{ROW} = kept_row_no").selectExpr(
        *_TICKET_KEY, "_copies", "content AS kept_content"
    )
    dropped = flagged.where(f"{ROW} <> kept_row_no").drop("_copies")
    joined = join_lookup(
        dropped, retained, _TICKET_KEY, weight="_copies", spread_by=[ROW]
    )
    losses = joined.where("reason <> 'tie' OR content <> kept_content")
    return losses.select(*SCOPE, ROW, "id", "reason", "kept_row_no")


def date_consistency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per cleaned ticket and violated rule in :data:`DATE_RULES`."""
    tickets = get_deduplicated_tickets(
        read_table(spark, data_dir, "ticket_rows"),
        ["estado", *DATE_COLUMNS],
        timestamps=True,
    )
    violation_exprs = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in DATE_RULES.items()
    )
    return tickets.selectExpr(
        *SCOPE, ROW, f"explode(array({violation_exprs})) AS rule_name", "id"
    ).dropna(subset="rule_name")
