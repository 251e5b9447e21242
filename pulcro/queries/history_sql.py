"""DuckDB SQL equivalents of the queries in :mod:`pulcro.queries.history`."""

from pulcro.queries.shared_sql import FIELDS, NEWEST_FIRST, TICKETS_CTE

STATUS_HISTORY_SQL = f"""{TICKETS_CTE}, sightings AS (
    SELECT * FROM mapped WHERE id <> ''
    QUALIFY row_number() OVER (PARTITION BY id, exported_at ORDER BY {NEWEST_FIRST}) = 1
), changes AS (
    SELECT * FROM sightings
    QUALIFY (estado, mesa_de_ayuda, nivel)
        IS DISTINCT FROM lag((estado, mesa_de_ayuda, nivel)) OVER (PARTITION BY id ORDER BY exported_at)
)
SELECT id, row_number() OVER ticket AS version_no, estado, mesa_de_ayuda, nivel,
    exported_at AS valid_from, lead(exported_at) OVER ticket AS valid_to
FROM changes WINDOW ticket AS (PARTITION BY id ORDER BY exported_at)"""

CHANGES_PER_EXPORT_SQL = f"""{TICKETS_CTE}, compared AS (
    SELECT export_id, row_number() OVER ticket = 1 AS is_new,
        ({FIELDS}) IS NOT DISTINCT FROM lag(({FIELDS})) OVER ticket AS is_same,
        estado IS DISTINCT FROM lag(estado) OVER ticket AS moved
    FROM survivors WHERE id <> '' WINDOW ticket AS (PARTITION BY id ORDER BY exported_at, export_id)
)
SELECT export_id, count(*) FILTER (is_new) AS n_new, count(*) FILTER (NOT is_new AND NOT is_same) AS n_changed,
    count(*) FILTER (is_same) AS n_unchanged, count(*) FILTER (NOT is_new AND moved) AS n_status_changed
FROM compared GROUP BY ALL"""

REFILED_TICKETS_SQL = f"""{TICKETS_CTE}, linked AS (
    SELECT id, mesa_de_ayuda, asunto, fecha_creacion,
        CASE WHEN fecha_creacion::TIMESTAMP <= lag(fecha_creacion::TIMESTAMP) OVER topic + INTERVAL 24 HOUR
            THEN lag(id) OVER topic END AS previous_id
    FROM latest WHERE mesa_de_ayuda <> '' AND asunto <> '' AND fecha_creacion IS NOT NULL
    WINDOW topic AS (PARTITION BY mesa_de_ayuda, asunto ORDER BY fecha_creacion, id)
), numbered AS (
    SELECT *, count(*) FILTER (previous_id IS NULL)
        OVER (PARTITION BY mesa_de_ayuda, asunto ORDER BY fecha_creacion, id) AS series_no
    FROM linked
)
SELECT id, previous_id, max(id) FILTER (previous_id IS NULL) OVER series AS first_id,
    count(*) OVER series AS series_size
FROM numbered WINDOW series AS (PARTITION BY mesa_de_ayuda, asunto, series_no)
QUALIFY previous_id IS NOT NULL"""

CATEGORY_ROLLUP_SQL = f"""{TICKETS_CTE}
SELECT (3 - grouping(categoria_principal) - grouping(subcategoria) - grouping(accion))::INT AS path_depth,
    categoria_principal, subcategoria, accion, count(*) AS n_tickets, count(*) FILTER (estado = 'cerrado') AS n_closed,
    count(DISTINCT mesa_de_ayuda) AS n_desks
FROM latest GROUP BY ROLLUP (categoria_principal, subcategoria, accion) HAVING count(*) > 0"""

RESOLUTION_TIME_STATS_SQL = f"""{TICKETS_CTE}, timed AS (
    SELECT mesa_de_ayuda, prioridad, CASE WHEN fecha_solucion >= fecha_creacion
        THEN (epoch_us(fecha_solucion::TIMESTAMP) - epoch_us(fecha_creacion::TIMESTAMP)) / 3.6e9 END AS hours
    FROM latest
)
SELECT mesa_de_ayuda, prioridad, count(*) AS n_tickets, count(hours) AS n_timed, avg(hours) AS mean_hours,
    quantile_disc(hours, 0.5) AS median_hours, quantile_disc(hours, 0.9) AS p90_hours
FROM timed GROUP BY ALL"""

DAILY_BACKLOG_SQL = f"""{TICKETS_CTE}, usable AS (
    SELECT * FROM latest WHERE fecha_creacion IS NOT NULL AND (fecha_cierre IS NULL OR fecha_cierre >= fecha_creacion)
), moves AS (
    SELECT mesa_de_ayuda, fecha_creacion::DATE AS calendar_day, 1 AS change FROM usable
    UNION ALL
    SELECT mesa_de_ayuda, fecha_cierre::DATE, -1 FROM usable WHERE fecha_cierre IS NOT NULL
)
SELECT mesa_de_ayuda, calendar_day,
    count(*) FILTER (change = 1) AS n_created, count(*) FILTER (change = -1) AS n_closed,
    (sum(sum(change)) OVER (PARTITION BY mesa_de_ayuda ORDER BY calendar_day))::BIGINT AS backlog
FROM moves GROUP BY mesa_de_ayuda, calendar_day"""
