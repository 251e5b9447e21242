"""DuckDB SQL equivalents of the queries in :mod:`pulcro.queries.work_logs`."""

from pulcro.queries.shared_sql import clean_id_sql, iso_text, normalize_sql

_NUMBER_PATTERN = (
    r"'[ \t-\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t-\r]*'"
)
_DECIMAL = "try_cast(minutes_text AS DECIMAL(38, 18))"
_MINUTES = f"""CASE WHEN regexp_full_match(minutes_text, {_NUMBER_PATTERN}) AND {_DECIMAL} = trunc({_DECIMAL})
    THEN try_cast({_DECIMAL} AS BIGINT) END"""
_AMOUNT = f"""CASE WHEN regexp_full_match(amount_text, {_NUMBER_PATTERN}) AND isfinite(try_cast(amount_text AS DOUBLE))
    THEN try_cast(amount_text AS DOUBLE) END"""
_ASSET_TEXT = r"CASE WHEN NOT isnan(asset_no) THEN regexp_replace((asset_no + 0)::TEXT, '\.0$', '') END"

VALUES_AS_TEXT_SQL = f"""
SELECT row_id, log_id::TEXT AS log_text, {_ASSET_TEXT} AS asset_text, {iso_text("edited_at")} AS edited_text
FROM work_logs"""

INTEGER_MINUTES_SQL = f"SELECT row_id, {_MINUTES} AS n_minutes FROM work_logs"

AMOUNTS_SQL = f"SELECT row_id, {_AMOUNT} AS amount FROM work_logs"

FORMATTED_DATES_SQL = r"""
SELECT row_id,
    CASE WHEN regexp_full_match(visit_text, '\d\d?/\d\d?/\d{4} \d\d?:\d\d?') AND year(visit) BETWEEN 1678 AND 2261
        THEN visit END AS visit_at,
    CASE WHEN regexp_full_match(warranty_text, '\d\d?-[A-Za-z]{3}-\d\d')
        THEN try_strptime(warranty_text, '%d-%b-%y') END AS warranty_end
FROM (SELECT *, try_strptime(visit_text, '%d/%m/%Y %H:%M') AS visit FROM work_logs)"""

DURATION_MINUTES_SQL = rf"""
WITH durations AS (
    SELECT row_id, {normalize_sql("duration_text")} AS text FROM work_logs
), units AS (
    SELECT row_id, text <> '' AND regexp_full_match(text, '(\d{{1,6}} ?d ?)?(\d{{1,6}} ?h ?)?(\d{{1,6}} ?m)?') AS fits,
        {", ".join(rf"('0' || regexp_extract(text, '(\d{{1,6}}) ?{unit}', 1))::BIGINT AS {unit}" for unit in "dhm")}
    FROM durations
)
SELECT row_id, CASE WHEN fits THEN d * 1440 + h * 60 + m END AS calendar_minutes,
    CASE WHEN fits THEN d * 480 + h * 60 + m END AS working_minutes
FROM units"""

LATEST_ENTRIES_SQL = """
SELECT row_id, log_id, ticket_id, edited_at, minutes_text, amount_text,
    row_number() OVER (ORDER BY edited_at NULLS LAST, row_id) AS out_pos
FROM (
    SELECT * FROM work_logs
    QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY edited_at DESC NULLS FIRST, row_id DESC) = 1
)"""

TOTALS_PER_TICKET_SQL = f"""
WITH entries AS (
    SELECT *, {_MINUTES} AS minutes, {_AMOUNT} AS amount FROM work_logs
    QUALIFY log_id IS NULL
        OR row_number() OVER (PARTITION BY log_id ORDER BY edited_at DESC NULLS LAST, row_id DESC) = 1
)
SELECT {clean_id_sql("ticket_id")} AS id, count(*) AS n_entries, sum(minutes)::DECIMAL(38, 0) AS total_minutes,
    sum(amount) AS total_amount,
    count(*) FILTER (minutes_text IS NOT NULL AND minutes IS NULL OR amount_text IS NOT NULL AND amount IS NULL)
        AS n_unreadable
FROM entries GROUP BY ALL"""

_CELL_TEXTS = {
    "log_id": "log_id::TEXT",
    "ticket_id": "ticket_id",
    "edited_at": f"coalesce({iso_text('edited_at')}, 'NaT')",
    **{
        name: name
        for name in (
            "minutes_text",
            "amount_text",
            "duration_text",
            "visit_text",
            "warranty_text",
        )
    },
    "asset_no": _ASSET_TEXT,
}

TEXT_CELLS_SQL = " UNION ALL ".join(
    f"SELECT row_id, '{name}' AS column_name, {col_no} AS col_no, coalesce({text_expr}, 'nan') AS cell_text FROM work_logs"
    for col_no, (name, text_expr) in enumerate(_CELL_TEXTS.items(), 1)
)
