"""DuckDB reference queries for the jobs in :mod:`pulcro.queries.files` that can be expressed in SQL."""

from pulcro.plans.tickets import RAW_COLUMNS
from pulcro.queries.shared_sql import iso_text

INPUT_FILES_SQL = r"""
WITH entries AS (
    SELECT entry, entry IN (SELECT file_path FROM source_files) AS is_file,
        EXISTS (FROM source_files WHERE starts_with(file_path, entry || '/')) AS is_folder
    FROM (VALUES ('entrada'), ('entrada/archivo'), ('entrada/ajustes.txt'), ('carpeta_perdida')) list(entry)
)
SELECT file_path, entry AS input_entry, IF(regexp_matches(file_path, '(?i)\.xlsx?$'), 'workbook', 'csv') AS file_kind,
    octet_length(file_bytes) AS size_bytes
FROM source_files JOIN entries
    ON IF(is_file, file_path, regexp_extract(file_path, '(?s)^(.*)/[^/]*\.(csv|xlsx|xls)$', 1)) = entry
UNION ALL
SELECT entry, entry, 'missing', NULL FROM entries WHERE NOT is_file AND NOT is_folder"""

DUPLICATE_FILES_SQL = """
SELECT file_path, first(file_path) OVER (PARTITION BY file_bytes ORDER BY modified_at, file_path) AS original_path,
    octet_length(file_bytes) AS size_bytes
FROM source_files WHERE size_bytes > 0 QUALIFY file_path <> original_path"""

EXPORTED_NOTES_SQL = f"""
SELECT note_id, nullif(ticket_id, '') AS ticket_id, {iso_text("posted_at")} AS posted_at,
    nullif(author, '') AS author, nullif(body, '') AS body
FROM ticket_notes"""

WORKBOOK_CONTENTS_SQL = rf"""
WITH lengths AS (
    SELECT export_id, list_transform([{", ".join(RAW_COLUMNS)}], lambda cell: least(32767, length(
        regexp_replace(coalesce(cell, ''), '[^\t\n\r -\x{{fffd}}\x{{10000}}-\x{{10ffff}}]', '', 'g')))) AS chars
    FROM ticket_rows
), totals AS (
    SELECT export_id, count(chars) <= 1048575 AS fits, count(*) FILTER (list_sum(chars) > 0) AS filled_rows,
        coalesce(sum(len(list_filter(chars, lambda n: n > 0))), 0)::BIGINT AS filled_cells,
        coalesce(sum(list_sum(chars)), 0)::BIGINT AS n_chars
    FROM lengths FULL JOIN ticket_exports USING (export_id) GROUP BY export_id
)
SELECT export_id, IF(fits, 'written', 'oversize') AS outcome, IF(fits, filled_rows, NULL) AS filled_rows,
    IF(fits, filled_cells, NULL) AS filled_cells, IF(fits, n_chars, NULL) AS n_chars
FROM totals"""
