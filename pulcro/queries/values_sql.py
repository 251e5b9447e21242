"""DuckDB SQL equivalents of the queries in :mod:`pulcro.queries.values`."""

from pulcro.functions.text import NULL_MARKERS
from pulcro.plans.tickets import DATE_COLUMNS, RAW_COLUMNS
from pulcro.queries.shared_sql import (
    WHITESPACE_PATTERN,
    TICKETS_CTE,
    render_for_date_fields,
    normalize_sql,
    collapse_whitespace_sql,
    strip_sql,
    make_timestamp_sql,
)

NORMALIZED_NOTES_SQL = f"""
SELECT note_id, {normalize_sql("body")} AS normalized, strip_accents(lower(body)) AS spacing_kept,
    strip_accents({collapse_whitespace_sql("body")}) AS case_kept, lower({collapse_whitespace_sql("body")}) AS accents_kept,
    {strip_sql("body")} AS trimmed
FROM ticket_notes"""

NOTES_WITHOUT_MAIL_TAGS_SQL = rf"""
SELECT note_id, {collapse_whitespace_sql("gaps_kept")} AS cleaned, gaps_kept
FROM (SELECT note_id, regexp_replace(body, '\[ref:[0-9a-f]+\]', '', 'gi') AS gaps_kept FROM ticket_notes)"""

TAGS_AND_CODES_SQL = f"""
SELECT note_id,
    nullif(regexp_extract(body, '(?i)(pc|imp|tel)-([0-9]+)', 0), '') AS asset_tag,
    nullif(regexp_extract(body, '(?i)(pc|imp|tel)-([0-9]+)', 1), '') AS asset_kind,
    nullif(regexp_extract(body, '(?i)(pc|imp|tel)-([0-9]+)', 2), '') AS asset_digits,
    try_cast(regexp_extract(body, '(?i)error:?{WHITESPACE_PATTERN}*([0-9]+)', 1) AS BIGINT) AS error_code
FROM ticket_notes"""

CHARSET_RESTRICTED_NOTES_SQL = r"""
SELECT note_id,
    regexp_replace(body, '[^\x00-\x7f]', '', 'g') AS ascii_text,
    regexp_replace(body, '[^\x00-\xff]', '', 'g') AS latin1_text,
    regexp_replace(body, '[^\x00-\x7f\xa0-\xff€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ]', '', 'g') AS cp1252_text
FROM ticket_notes"""

CATEGORY_SEGMENTS_SQL = f"""{TICKETS_CTE}
SELECT export_id, row_no, path[1] AS root_segment, path[-1] AS leaf_segment, path[-2] AS parent_segment,
    CASE WHEN len(path) > 2 THEN array_to_string(path[3:], ' > ') END AS rest_path,
    coalesce(path[-2] || '|', '') || path[-1] AS last_two
FROM split"""

_IS_MISSING = {
    name: f"coalesce({strip_sql(name)} IN {('', *NULL_MARKERS)}, false)"
    for name in RAW_COLUMNS
}

MISSING_TO_NULL_SQL = f"""
SELECT export_id, row_no,
    {", ".join(f"CASE WHEN NOT {is_missing} THEN {name} END AS {name}" for name, is_missing in _IS_MISSING.items())},
    {" + ".join(f"{is_missing}::INT" for is_missing in _IS_MISSING.values())} AS n_nulled
FROM ticket_rows"""

INFERRED_DATES_SQL = f"{TICKETS_CTE} SELECT export_id, row_no, {render_for_date_fields('<name>')} FROM dated"

MIXED_DATES_SQL = f"{TICKETS_CTE} SELECT export_id, row_no, {render_for_date_fields(make_timestamp_sql('parts_<name>') + ' AS <name>')} FROM split"

_IS_DAY_FIRST = "try_cast(parts_<name>.a AS INT) > 12 OR (day_first AND try_cast(parts_<name>.b AS INT) <= 12)"

REPAIRED_DATES_SQL = f"""{TICKETS_CTE}, verdicts AS (
    SELECT export_id,
        count(*) FILTER (readable AND try_cast(parts.a AS INT) > 12)
            > count(*) FILTER (readable AND try_cast(parts.b AS INT) > 12) AS day_first
    FROM (
        SELECT *, ({make_timestamp_sql("parts")}) IS NOT NULL AS readable
        FROM (SELECT export_id, unnest([{render_for_date_fields("parts_<name>")}]) AS parts FROM split)
    )
    GROUP BY export_id
), repaired AS (
    SELECT *, {render_for_date_fields(make_timestamp_sql("parts_<name>", _IS_DAY_FIRST) + " AS new_<name>")}
    FROM dated JOIN verdicts USING (export_id)
)
SELECT export_id, row_no, {render_for_date_fields("new_<name> AS <name>")}, day_first,
    {" OR ".join(f"new_{name} IS DISTINCT FROM repaired.{name}" for name in DATE_COLUMNS)} AS changed
FROM repaired"""
