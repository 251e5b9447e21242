"""DuckDB SQL fragments shared by the other ``*_sql`` modules."""

from __future__ import annotations

from pulcro.plans import tickets

WHITESPACE_PATTERN = r"[\s\x0b\x1c-\x1f\x85\p{Z}]"
FIELDS = ", ".join(tickets.FIELDS)
NEWEST_FIRST = "exported_at DESC, export_id DESC, row_no DESC"
IS_INVALID_STATUS = "estado NOT IN ('abierto', 'cerrado', 'en espera', 'otro')"
ENFORCED_STATUS = f"CASE WHEN {IS_INVALID_STATUS} THEN 'otro' ELSE estado END AS estado"

_DATE_PATTERN = r"^(?:(\d{4})-(\d\d?)-(\d\d?)|(\d\d?)/(\d\d?)/(\d{4}))(?:[ T](\d\d?):(\d\d?)(?::(\d\d?)(?:\.(\d{1,6}))?)?)?$"


def strip_sql(expr: str) -> str:
    """Return SQL that strips leading and trailing whitespace from ``expr``."""
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def collapse_whitespace_sql(expr: str) -> str:
    """Return SQL that trims ``expr`` and collapses each run of whitespace to a single space."""
    return f"trim(regexp_replace({expr}, '{WHITESPACE_PATTERN}+', ' ', 'g'), ' ')"


def normalize_sql(expr: str) -> str:
    """Return SQL that trims and lowercases ``expr``, collapses whitespace and removes accents."""
    return f"strip_accents(lower({collapse_whitespace_sql(expr)}))"


def clean_id_sql(expr: str) -> str:
    """Return SQL that strips leading zeros from ``expr`` if it contains only digits."""
    return rf"regexp_replace({expr}, '^0*([0-9]+)$', '\1')"


def date_parts_sql(expr: str) -> str:
    """Return SQL that extracts the components of a numeric date string for :func:`make_timestamp_sql`."""
    return f"regexp_extract({expr}, '{_DATE_PATTERN}', ['y', 'm', 'd', 'a', 'b', 'c', 'h', 'mi', 's', 'f'])"


def make_timestamp_sql(parts: str, day_first: str | None = None) -> str:
    """Return SQL that builds a timestamp from the output of :func:`date_parts_sql`.

    By default, a slash-separated date is parsed day-first only if its first component exceeds 12.
    """
    day_first = day_first or f"try_cast({parts}.a AS INT) > 12"
    year = f"try_cast({parts}.y || {parts}.c AS INT)"
    month = (
        f"({parts}.m || CASE WHEN {day_first} THEN {parts}.b ELSE {parts}.a END)::INT"
    )
    day = f"({parts}.d || CASE WHEN {day_first} THEN {parts}.a ELSE {parts}.b END)::INT"
    hour, minute, second = (
        f"('0' || {parts}.{name})::BIGINT" for name in ("h", "mi", "s")
    )
    micros = f"(({hour} * 60 + {minute}) * 60 + {second}) * 1000000 + rpad({parts}.f, 6, '0')::BIGINT"
    return f"""CASE WHEN {year} BETWEEN 1678 AND 2261 AND {hour} < 24 AND {minute} < 60 AND {second} < 60
        THEN try(make_date({year}, {month}, {day})) + to_microseconds({micros}) END"""


def _infer_date_sql(name: str, raw_col: str) -> str:
    same_format = f"regexp_replace({raw_col}, '[0-9]', '', 'g') = regexp_replace(first_{name}, '[0-9]', '', 'g')"
    return f"""CASE WHEN ({make_timestamp_sql(f"first_parts_{name}")}) IS NULL THEN {make_timestamp_sql(f"parts_{name}")}
        WHEN {same_format} THEN {make_timestamp_sql(f"parts_{name}", f"try_cast(first_parts_{name}.a AS INT) > 12")} END"""


def iso_text(timestamp: str) -> str:
    """Return SQL that formats ``timestamp`` as a string, omitting fractional seconds when they are zero."""
    return f"replace(strftime({timestamp}, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')"


def render_for_date_fields(template: str) -> str:
    """Render ``template`` for each date field, substituting ``<name>`` and ``<raw>``, and join with commas."""
    return ", ".join(
        template.replace("<name>", name).replace("<raw>", raw_col)
        for name, raw_col in tickets.DATE_COLUMNS.items()
    )


LEGACY_DESK = f"regexp_replace({normalize_sql('mesa_de_ayuda')}, 'nivel{WHITESPACE_PATTERN}*[0-9]+', '', 'gi')"

# ``dated`` adds the inferred dates to the raw rows. ``typed`` and ``mapped`` hold the standard fields, with dates as
# timestamps and strings respectively. ``survivors`` is deduplicated per export and ``latest`` across all exports.
TICKETS_CTE = f"""
WITH firsts AS (
    SELECT *, {render_for_date_fields("arg_min(<raw>, row_no) FILTER (<raw> <> '') OVER (PARTITION BY export_id) AS first_<name>")}
    FROM ticket_rows
), split AS MATERIALIZED (
    SELECT *, {render_for_date_fields(f"{date_parts_sql('<raw>')} AS parts_<name>, {date_parts_sql('first_<name>')} AS first_parts_<name>")},
        list_transform(string_split(categoria, '>'), lambda part: {strip_sql("part")}) AS path
    FROM firsts
), dated AS (
    SELECT *, {", ".join(f"{_infer_date_sql(name, raw_col)} AS {name}" for name, raw_col in tickets.DATE_COLUMNS.items())} FROM split
), typed AS MATERIALIZED (
    SELECT export_id, row_no, exported_at,
        {collapse_whitespace_sql(LEGACY_DESK)} AS mesa_de_ayuda,
        try_cast(regexp_extract(mesa_de_ayuda, '(?i)nivel{WHITESPACE_PATTERN}*([0-9]+)', 1) AS BIGINT) AS nivel,
        {", ".join(f"{normalize_sql(name)} AS {name}" for name in ("prioridad", "origen", "estado", "tipo", "asunto"))},
        fecha_creacion, fecha_cierre, fecha_solucion,
        {clean_id_sql("id")} AS id,
        {normalize_sql("path[2]")} AS categoria_principal,
        {normalize_sql("path[3]")} AS subcategoria,
        CASE WHEN len(path) > 3 THEN {normalize_sql("array_to_string(path[4:], ' > ')")} END AS accion
    FROM dated
), mapped AS (
    SELECT * REPLACE ({render_for_date_fields(f"{iso_text('<name>')} AS <name>")}) FROM typed
), unenforced_survivors AS (
    SELECT * FROM mapped
    QUALIFY row_number() OVER (PARTITION BY export_id, id ORDER BY fecha_creacion DESC NULLS FIRST, row_no DESC) = 1
), survivors AS (
    SELECT * REPLACE ({ENFORCED_STATUS}),
        row_number() OVER (PARTITION BY export_id ORDER BY fecha_creacion NULLS LAST, row_no) AS out_pos
    FROM unenforced_survivors
), latest AS (
    SELECT * REPLACE ({ENFORCED_STATUS}), count(*) OVER (PARTITION BY id) AS n_rows FROM mapped WHERE id <> ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {NEWEST_FIRST}) = 1
)"""
