"""DuckDB SQL equivalents of the queries in :mod:`pulcro.queries.tickets`."""

from pulcro.plans import tickets
from pulcro.queries.shared_sql import (
    ENFORCED_STATUS,
    FIELDS,
    LEGACY_DESK,
    NEWEST_FIRST,
    TICKETS_CTE,
    strip_sql,
)

_NON_KEY_FIELDS = [name for name in tickets.FIELDS if name != "id"]
_TEXT_FIELDS = [
    name for name in tickets.FIELDS if name not in ("nivel", *tickets.DATE_COLUMNS)
]
_INVALID_DATE_EXPRS = ", ".join(
    f"CASE WHEN {name} IS NULL AND {strip_sql(raw_col)} <> '' THEN '{name}' END"
    for name, raw_col in sorted(tickets.DATE_COLUMNS.items())
)

MAPPED_FIELDS_SQL = f"{TICKETS_CTE} SELECT export_id, row_no, {FIELDS} FROM mapped"

CLEANED_TICKETS_SQL = (
    f"{TICKETS_CTE} SELECT export_id, row_no, out_pos, {FIELDS} FROM survivors"
)

CLEANED_TICKETS_LEGACY_SQL = f"""{TICKETS_CTE}
SELECT export_id, row_no, out_pos, {FIELDS}
FROM (SELECT * EXCLUDE (mesa_de_ayuda) FROM survivors)
JOIN (SELECT export_id, row_no, {LEGACY_DESK} AS mesa_de_ayuda FROM ticket_rows) USING (export_id, row_no)"""

VALIDATED_TICKETS_SQL = f"""{TICKETS_CTE}, checked AS (
    SELECT * REPLACE ({", ".join(f"nullif({name}, '') AS {name}" for name in _TEXT_FIELDS)})
    FROM typed
    JOIN (SELECT export_id, row_no, nullif(concat_ws(',', {_INVALID_DATE_EXPRS}), '') AS bad_fields FROM dated)
    USING (export_id, row_no)
), kept AS (
    SELECT * REPLACE ({ENFORCED_STATUS}) FROM checked WHERE bad_fields IS NULL
    QUALIFY row_number() OVER (PARTITION BY export_id, id ORDER BY fecha_creacion DESC NULLS FIRST, row_no DESC) = 1
)
SELECT export_id, row_no, 'kept' AS outcome, bad_fields, {FIELDS} FROM kept
UNION ALL
SELECT export_id, row_no, 'quarantined', bad_fields, {FIELDS} FROM checked WHERE bad_fields IS NOT NULL"""

DEDUP_KEEP_FIRST_SQL = f"{MAPPED_FIELDS_SQL} QUALIFY row_no = min(row_no) OVER (PARTITION BY export_id, id)"

DEDUP_MARK_SQL = f"""{TICKETS_CTE}
SELECT export_id, row_no, {FIELDS}, row_no > min(row_no) OVER (PARTITION BY export_id, id) AS duplicado FROM mapped"""

DEDUP_ACROSS_EXPORTS_SQL = f"""{TICKETS_CTE}
SELECT export_id, row_no, {FIELDS}, count(*) OVER ticket AS n_rows, count(DISTINCT export_id) OVER ticket AS n_exports
FROM mapped WHERE id <> ''
WINDOW ticket AS (PARTITION BY id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fecha_creacion DESC NULLS LAST, {NEWEST_FIRST}) = 1
UNION ALL
SELECT export_id, row_no, {FIELDS}, 1, 1 FROM mapped WHERE id IS NULL OR id = ''"""

MERGED_FIELDS_SQL = f"""{TICKETS_CTE}, merged AS (
    SELECT id, count(*) AS n_rows,
        {", ".join(f"first({n} ORDER BY {NEWEST_FIRST}) FILTER ({n}::TEXT <> '') AS {n}" for n in _NON_KEY_FIELDS)},
        {", ".join(f"first(coalesce({n}::TEXT, '') = '' ORDER BY {NEWEST_FIRST}) AS lacks_{n}" for n in _NON_KEY_FIELDS)}
    FROM mapped WHERE id <> '' GROUP BY id
)
SELECT {FIELDS}, n_rows, {" + ".join(f"(lacks_{n} AND {n} IS NOT NULL)::INT" for n in _NON_KEY_FIELDS)} AS n_recovered
FROM merged"""

CURRENT_TICKETS_SQL = (
    f"{TICKETS_CTE} SELECT {FIELDS}, export_id, row_no, exported_at FROM latest"
)
