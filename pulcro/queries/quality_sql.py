"""DuckDB SQL equivalents of the queries in :mod:`pulcro.queries.quality`."""

from pulcro.plans import tickets
from pulcro.queries.shared_sql import (
    IS_INVALID_STATUS,
    TICKETS_CTE,
    clean_id_sql,
    normalize_sql,
    strip_sql,
    make_timestamp_sql,
)

_ALLOWLIST_FIELDS = ("prioridad", "origen", "estado", "tipo")
_NON_KEY_FIELDS = sorted(name for name in tickets.FIELDS if name != "id")


def _unpivot_sql(table: str, columns: tuple[str, ...]) -> str:
    return " UNION ALL ".join(
        f"SELECT export_id, row_no, '{c}' AS name, {c} AS value FROM {table}"
        for c in columns
    )


COLUMN_PROFILES_SQL = f"""
WITH counts AS (
    SELECT name, value, {normalize_sql("value")} AS clean, count(*) AS n
    FROM ({_unpivot_sql("ticket_rows", tickets.RAW_COLUMNS)}) GROUP BY name, value
)
SELECT name AS column_name,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS n_null,
    coalesce(sum(n) FILTER ({strip_sql("value")} = ''), 0)::BIGINT AS n_blank,
    coalesce(sum(n) FILTER (clean <> value), 0)::BIGINT AS n_changed,
    count(value) AS n_distinct, count(DISTINCT clean) AS n_distinct_normalized, max(length(value))::INT AS max_chars,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_rows
FROM counts GROUP BY name"""

SPELLING_VARIANTS_SQL = f"""
WITH counts AS (
    SELECT name, value, count(*) AS n FROM ({_unpivot_sql("ticket_rows", (*_ALLOWLIST_FIELDS, "asunto"))})
    WHERE value IS NOT NULL GROUP BY ALL
)
SELECT name AS field_name, {normalize_sql("value")} AS clean_value, sum(n)::BIGINT AS n_rows, count(*) AS n_spellings,
    first(value ORDER BY n DESC, value) AS usual_spelling, max(n) AS usual_rows
FROM counts GROUP BY ALL"""

_DATE_CAST_INPUTS = " UNION ALL ".join(
    f"SELECT export_id, row_no, '{name}', {raw_col}, {strip_sql(raw_col)} <> '', {name} IS NULL FROM dated"
    for name, raw_col in tickets.DATE_COLUMNS.items()
)

TYPE_MISMATCHES_SQL = f"""{TICKETS_CTE}, offers AS (
    SELECT export_id, row_no, 'nivel' AS field_name, raw.mesa_de_ayuda AS value,
        raw.mesa_de_ayuda ILIKE '%nivel%' AS offered, nivel IS NULL AS lost
    FROM ticket_rows raw JOIN typed USING (export_id, row_no)
    UNION ALL {_DATE_CAST_INPUTS}
)
SELECT export_id, field_name,
    count(*) FILTER (offered) AS n_offered, count(*) FILTER (offered AND lost) AS n_mismatched,
    min(row_no) FILTER (offered AND lost) AS first_row_no,
    arg_min(value, row_no) FILTER (offered AND lost) AS first_raw_value
FROM offers GROUP BY ALL"""

EXPORT_QUALITY_SQL = f"""{TICKETS_CTE}, before AS (
    SELECT export_id, count(*) AS rows_in, count(*) - count(id) AS n_null_ids FROM mapped GROUP BY ALL
), after AS (
    SELECT export_id, count(*) AS rows_out, count(*) FILTER ({IS_INVALID_STATUS}) AS n_replaced,
        count(*) - count(fecha_creacion) AS n_undated
    FROM unenforced_survivors GROUP BY ALL
)
SELECT export_id, file_name, coalesce(rows_in, 0) AS rows_in, coalesce(rows_out, 0) AS rows_out,
    coalesce(rows_in - rows_out, 0) AS n_duplicates, coalesce(n_null_ids, 0) AS n_null_ids,
    coalesce(n_replaced, 0) AS n_replaced, coalesce(n_undated, 0) AS n_undated
FROM before JOIN after USING (export_id) FULL JOIN ticket_exports USING (export_id)"""

DUPLICATE_COUNTS_SQL = f"{TICKETS_CTE} SELECT export_id, count(*) - count(DISTINCT [id]) AS n_duplicates FROM typed GROUP BY 1"

VIOLATION_COUNTS_SQL = f"{TICKETS_CTE} SELECT export_id, count(*) FILTER ({IS_INVALID_STATUS}) AS n_replaced FROM typed GROUP BY 1"

_VALID_DATES = " UNION ALL ".join(
    f"""SELECT export_id, row_no, '{name}' AS field_name, {raw_col} AS value, {name} IS NULL AS lost
    FROM dated WHERE ({make_timestamp_sql(f"parts_{name}")}) IS NOT NULL"""
    for name, raw_col in tickets.DATE_COLUMNS.items()
)

DATE_FORMAT_LOSSES_SQL = f"""{TICKETS_CTE}
SELECT export_id, field_name, count(*) AS n_valid, count(*) FILTER (lost) AS n_lost,
    min(row_no) FILTER (lost) AS first_row_no, arg_min(value, row_no) FILTER (lost) AS first_raw_value
FROM ({_VALID_DATES}) GROUP BY ALL HAVING n_lost > 0"""

UNMATCHED_IDS_SQL = f"""
SELECT {clean_id_sql("ticket_id")} AS id, count(DISTINCT note_id) AS n_notes, count(row_id) AS n_work_logs,
    count(mail_id) AS n_mails
FROM (FROM ticket_notes UNION ALL BY NAME FROM work_logs UNION ALL BY NAME FROM mail_bodies)
WHERE id <> '' AND id NOT IN (SELECT {clean_id_sql("id")} FROM ticket_rows WHERE id IS NOT NULL)
GROUP BY ALL"""

_ALLOWLIST_CHECK_CTE = f"""{TICKETS_CTE}, judged AS (
    SELECT *, value IS NOT NULL AND name IN (SELECT field_name FROM allowed_lists)
        AND NOT EXISTS (FROM allowed_lists WHERE field_name = name AND allowed_value = value) AS rejected
    FROM ({_unpivot_sql("typed", _ALLOWLIST_FIELDS)})
)"""

ENFORCED_FIELDS_SQL = f"""{_ALLOWLIST_CHECK_CTE}
SELECT export_id, row_no,
    {", ".join(f"max(IF(rejected, 'otro', value)) FILTER (name = '{name}') AS {name}" for name in _ALLOWLIST_FIELDS)},
    (count(*) FILTER (rejected))::INT AS n_replaced
FROM judged GROUP BY ALL"""

REJECTED_VALUES_SQL = f"""{_ALLOWLIST_CHECK_CTE}
SELECT name AS field_name, value AS rejected_value, n_rows, n_exports,
    (SELECT first(allowed_value ORDER BY levenshtein(allowed_value, one_byte), allowed_value) FROM allowed_lists
     WHERE allowed_lists.field_name = name AND levenshtein(allowed_value, one_byte) <= 2) AS suggestion
FROM (
    -- levenshtein counts bytes; against ASCII entries, any one byte can stand for a wider character
    SELECT name, value, regexp_replace(value, '[^[:ascii:]]', '?', 'g') AS one_byte,
        count(*) AS n_rows, count(DISTINCT export_id) AS n_exports
    FROM judged WHERE rejected GROUP BY ALL
)"""

_CONFLICTING_FIELD_EXPRS = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in _NON_KEY_FIELDS
)

DUPLICATE_CONFLICTS_SQL = f"""{TICKETS_CTE}
SELECT export_id, id, count(*) AS n_rows, count(DISTINCT ({", ".join(_NON_KEY_FIELDS)})) AS n_versions,
    nullif(concat_ws(',', {_CONFLICTING_FIELD_EXPRS}), '') AS conflicting_fields
FROM mapped WHERE id <> '' GROUP BY export_id, id HAVING count(*) > 1"""

DEDUP_LOSS_AUDIT_SQL = f"""{TICKETS_CTE}
SELECT lost.export_id, lost.row_no, lost.id,
    CASE WHEN coalesce(lost.id, '') = '' THEN 'no_id'
         WHEN lost.fecha_creacion IS NOT NULL AND kept.fecha_creacion IS NULL THEN 'undated_winner'
         WHEN lost.fecha_creacion IS NOT DISTINCT FROM kept.fecha_creacion
            AND ({" OR ".join(f"lost.{name} IS DISTINCT FROM kept.{name}" for name in _NON_KEY_FIELDS)}) THEN 'tie'
    END AS reason,
    kept.row_no AS kept_row_no
FROM mapped lost JOIN unenforced_survivors kept
    ON lost.export_id = kept.export_id AND lost.id IS NOT DISTINCT FROM kept.id
WHERE lost.row_no <> kept.row_no AND reason IS NOT NULL"""

DATE_RULE_VIOLATIONS_SQL = f"""{TICKETS_CTE}
SELECT * FROM (
    SELECT export_id, row_no, unnest([
        CASE WHEN fecha_solucion < fecha_creacion THEN 'solved_before_created' END,
        CASE WHEN fecha_cierre < fecha_creacion THEN 'closed_before_created' END,
        CASE WHEN fecha_cierre < fecha_solucion THEN 'closed_before_solved' END,
        CASE WHEN fecha_creacion::TIMESTAMP > exported_at THEN 'created_after_export' END,
        CASE WHEN estado = 'cerrado' AND fecha_cierre IS NULL THEN 'closed_without_date' END,
        CASE WHEN estado IN ('abierto', 'en espera') AND fecha_cierre IS NOT NULL THEN 'open_with_close_date' END
    ]) AS rule_name, id
    FROM survivors
) WHERE rule_name IS NOT NULL"""
