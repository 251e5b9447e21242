"""DuckDB SQL equivalents of the final results of :mod:`pulcro.queries.streams`."""

from pulcro.queries.shared_sql import (
    IS_INVALID_STATUS,
    TICKETS_CTE,
    clean_id_sql,
    date_parts_sql,
    normalize_sql,
    make_timestamp_sql,
)

CURRENT_STATUS_SQL = f"{TICKETS_CTE} SELECT id, estado, prioridad, mesa_de_ayuda, nivel, exported_at, n_rows FROM latest"

DAILY_QUALITY_SQL = f"""
SELECT site, exported_at::DATE AS export_day, count(*) AS n_rows, count(*) FILTER (id IS NULL OR id = '') AS n_no_id,
    count(*) FILTER ({IS_INVALID_STATUS}) AS n_bad_status, count(*) - count({make_timestamp_sql("parts")}) AS n_undated
FROM (SELECT * REPLACE ({normalize_sql("estado")} AS estado), {date_parts_sql("fecha_de_creacion")} AS parts FROM ticket_rows)
LEFT JOIN ticket_exports USING (export_id) GROUP BY ALL"""

CLEAN_NOTES_SQL = rf"""
SELECT DISTINCT note_id, {clean_id_sql("ticket_id")} AS id, posted_at,
    nullif({normalize_sql(r"regexp_replace(body, '\[ref:[0-9a-f]+\]', '', 'gi')")}, '') AS clean_body
FROM ticket_notes"""
