"""DuckDB SQL equivalents of the queries in :mod:`pulcro.queries.links`."""

from pulcro.queries.shared_sql import clean_id_sql

_LINKS_CTE = f"""
WITH RECURSIVE links AS (
    SELECT note_id, {clean_id_sql("ticket_id")} AS origin,
        {clean_id_sql("regexp_extract(body, '(?i)duplicado de #([0-9a-z-]+)', 1)")} AS named
    FROM ticket_notes WHERE origin <> '' AND named <> '' AND origin <> named
)"""

DUPLICATE_GROUPS_SQL = f"""{_LINKS_CTE}, edges AS (
    SELECT origin, named FROM links UNION SELECT named, origin FROM links
), reached(id, other) AS (
    SELECT origin, origin FROM edges
    UNION
    SELECT named, other FROM reached JOIN edges ON id = origin WHERE other < named
)
SELECT id, min(other) AS group_id, count(*) OVER (PARTITION BY min(other)) AS group_size FROM reached GROUP BY id"""

CHAIN_ROOTS_SQL = f"""{_LINKS_CTE}, followed AS (
    SELECT origin, arg_max(named, note_id) AS named FROM links GROUP BY origin
), resolved(id, master_id, n_hops) AS (
    SELECT origin, named, 1::BIGINT FROM followed WHERE named NOT IN (SELECT origin FROM followed)
    UNION ALL
    SELECT origin, master_id, n_hops + 1 FROM followed JOIN resolved ON named = id
)
SELECT origin AS id, master_id, n_hops, master_id IS NULL AS looping FROM followed LEFT JOIN resolved ON origin = id"""
