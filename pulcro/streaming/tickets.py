"""Streaming aggregations over raw ticket rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulcro.functions import normalize_text, parse_mixed
from pulcro.operators.duplicates import greatest_per_key
from pulcro.plans.tickets import (
    ALLOWED_STATUSES,
    VERSION_COLUMNS,
    enforce_status,
    drop_missing_ids,
    build_ticket_mapping,
)
from pulcro.streaming.runner import start_running_sums, start_upserts

STATUS_KEY = ("id",)
QUALITY_KEY = ("site", "export_day")

_STATUS_FIELDS = ("estado", "prioridad", "mesa_de_ayuda", "nivel")


def start_current_status(
    rows: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each ticket's latest status and row count in a table keyed by :data:`STATUS_KEY`.

    The latest row is chosen by version, not arrival order, so a stale row only increments the count.
    """
    mapping = drop_missing_ids(build_ticket_mapping(rows, ["id", *_STATUS_FIELDS]))
    latest_df = mapping.apply(
        greatest_per_key,
        STATUS_KEY,
        F.struct(*VERSION_COLUMNS),
        F.expr("count(*) AS n_rows"),
    ).finish()
    status_df = enforce_status(latest_df).select(
        "id", *_STATUS_FIELDS, "exported_at", "n_rows"
    )
    return start_upserts(status_df, STATUS_KEY, folder, interval)


def start_quality_by_day(
    rows: DataFrame, register: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Count rows, missing IDs, invalid statuses and unparseable dates in a table keyed by :data:`QUALITY_KEY`.

    ``register`` is a static lookup table of each export's ``site``. Late rows update their export day's counts.
    """
    return start_running_sums(
        rows, partial(quality_by_day, register=register), QUALITY_KEY, folder, interval
    )


def quality_by_day(rows: DataFrame, register: DataFrame) -> DataFrame:
    """Compute a batch's quality counts, pre-aggregating by export and day so large exports do not skew the join."""
    counts_df = rows.groupBy(
        "export_id", F.expr("date(exported_at) AS export_day")
    ).agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count_if(nvl(id, '') = '') AS n_no_id"),
        F.count_if(~normalize_text("estado").isin(*ALLOWED_STATUSES)).alias(
            "n_bad_status"
        ),
        F.count_if(parse_mixed("fecha_de_creacion").isNull()).alias("n_undated"),
    )
    with_site_df = counts_df.join(
        register.select("export_id", "site"), "export_id", "left"
    )
    return with_site_df.groupBy(*QUALITY_KEY).agg(
        *(F.sum(name).alias(name) for name in counts_df.columns[2:])
    )
