"""Queries for ticket change history across exports and help desk metrics on current tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulcro.functions import hours_between
from pulcro.operators.duplicates import first_per_key
from pulcro.operators.lookup import join_lookup, join_null_safe
from pulcro.operators.ordering import OrderedGroups
from pulcro.operators.quantiles import exact_percentiles
from pulcro.plans.tickets import (
    FIELDS,
    get_current_tickets,
    drop_missing_ids,
    newest_first,
    get_deduplicated_tickets,
    build_ticket_mapping,
)
from pulcro.session import checkpoint
from pulcro.sources.tables import read_table

CATEGORY_LEVELS = ("categoria_principal", "subcategoria", "accion")


def ticket_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each ticket's status, help desk and level."""
    tracked_cols = ["estado", "mesa_de_ayuda", "nivel"]
    mapping = drop_missing_ids(
        build_ticket_mapping(
            read_table(spark, data_dir, "ticket_rows"), ["id", *tracked_cols]
        )
    )
    snapshots = mapping.apply(
        first_per_key, ["id", "exported_at"], newest_first()
    ).finish()
    states = checkpoint(
        snapshots.select("id", "exported_at", F.struct(*tracked_cols).alias("state"))
    )
    versions = (
        OrderedGroups.of(states, ["id"], ["exported_at"])
        .with_neighbour("before", "state")
        .apply(lambda df: df.where("before IS DISTINCT FROM state").drop("before"))
        .checkpoint()
        .with_neighbour("valid_to", "exported_at", following=True)
        .with_position("version_no")
        .rows
    )
    return versions.selectExpr(
        "id", "version_no", "state.*", "exported_at AS valid_from", "valid_to"
    )


def export_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, changed and unchanged tickets in each cleaned export."""
    tickets = get_deduplicated_tickets(
        read_table(spark, data_dir, "ticket_rows")
    ).where("id <> ''")
    # Hash the fields to avoid shuffling their full text when sorting by ticket.
    fingerprint = F.struct(
        "estado", F.unhex(F.sha2(F.to_json(F.struct(*FIELDS)), 256)).alias("digest")
    )
    hashed = checkpoint(
        tickets.select("id", "exported_at", "export_id", fingerprint.alias("content"))
    )
    with_previous = (
        OrderedGroups.of(hashed, ["id"], ["exported_at", "export_id"])
        .with_neighbour("before", "content")
        .rows
    )
    return with_previous.groupBy("export_id").agg(
        F.expr("count_if(before IS NULL) AS n_new"),
        F.expr("count_if(before <> content) AS n_changed"),
        F.expr("count_if(before = content) AS n_unchanged"),
        F.expr(
            "count_if(before IS NOT NULL AND before.estado IS DISTINCT FROM content.estado) AS n_status_changed"
        ),
    )


def refiled_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickets refiled under a new ID within 24 hours of one with the same help desk and subject."""
    group_cols = ["mesa_de_ayuda", "asunto"]
    tickets = get_current_tickets(
        read_table(spark, data_dir, "ticket_rows"),
        [*group_cols, "fecha_creacion"],
        timestamps=True,
    )
    projected = checkpoint(tickets.select(*group_cols, "id", "fecha_creacion"))
    valid_tickets = projected.where(
        "mesa_de_ayuda <> '' AND asunto <> '' AND fecha_creacion IS NOT NULL"
    )
    previous_id = F.expr(
        "IF(fecha_creacion <= before.fecha_creacion + INTERVAL 24 HOURS, before.id, NULL)"
    )
    sessionized = (
        OrderedGroups.of(valid_tickets, group_cols, ["fecha_creacion", "id"])
        .with_neighbour("before", F.struct("id", "fecha_creacion"))
        .apply(DataFrame.withColumn, "previous_id", previous_id)
        .with_neighbour("first_id", F.expr("IF(previous_id IS NULL, id, NULL)"))
        .rows
    )
    refiled = checkpoint(
        sessionized.where("previous_id IS NOT NULL").select(
            "id", "previous_id", "first_id"
        )
    )
    series_sizes = refiled.groupBy("first_id").agg(
        F.expr("count(*) + 1 AS series_size")
    )
    with_sizes = join_lookup(
        refiled, series_sizes, ["first_id"], weight="series_size", spread_by=["id"]
    )
    return with_sizes.select("id", "previous_id", "first_id", "series_size")


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current tickets at every level of the category hierarchy."""
    tickets = get_current_tickets(
        read_table(spark, data_dir, "ticket_rows"),
        [*CATEGORY_LEVELS, "estado", "mesa_de_ayuda"],
    )
    # Pre-aggregate at the finest grain so the rollup does not expand every ticket into four rows.
    leaf_counts = tickets.groupBy(*CATEGORY_LEVELS, "mesa_de_ayuda").agg(
        F.expr("count(*) AS n_tickets"),
        F.expr("count_if(estado = 'cerrado') AS n_closed"),
    )
    rollup_counts = leaf_counts.rollup(*CATEGORY_LEVELS).agg(
        F.expr(f"{len(CATEGORY_LEVELS)} - bit_count(grouping_id()) AS path_depth"),
        F.expr("sum(n_tickets) AS n_tickets"),
        F.expr("sum(n_closed) AS n_closed"),
        F.expr("count(DISTINCT mesa_de_ayuda) AS n_desks"),
    )
    return rollup_counts.select(
        "path_depth", *CATEGORY_LEVELS, "n_tickets", "n_closed", "n_desks"
    )


def resolution_time_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, exact median and exact 90th percentile of resolution hours per help desk and priority."""
    group_cols = ["mesa_de_ayuda", "prioridad"]
    fields = [*group_cols, "fecha_creacion", "fecha_solucion"]
    tickets = get_current_tickets(
        read_table(spark, data_dir, "ticket_rows"), fields, timestamps=True
    )
    durations = checkpoint(
        tickets.select(
            *group_cols,
            "id",
            hours_between("fecha_creacion", "fecha_solucion").alias("hours"),
        )
    )
    means = durations.groupBy(*group_cols).agg(
        F.expr("count(*) AS n_tickets"),
        F.expr("count(hours) AS n_timed"),
        F.expr("avg(hours) AS mean_hours"),
    )
    percentiles = exact_percentiles(
        durations, group_cols, "hours", "id", {"median_hours": 50, "p90_hours": 90}
    )
    return join_null_safe(means, percentiles, group_cols, "left")


def daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily created and closed ticket counts and the running backlog for each help desk."""
    fields = ["mesa_de_ayuda", "fecha_creacion", "fecha_cierre"]
    tickets = get_current_tickets(
        read_table(spark, data_dir, "ticket_rows"), fields, timestamps=True
    )
    event_times = "IF(nvl(fecha_cierre, fecha_creacion) >= fecha_creacion, array(fecha_creacion, fecha_cierre), NULL)"
    events = tickets.selectExpr(
        "mesa_de_ayuda", f"posexplode({event_times}) AS (closes, moment)"
    ).dropna(subset="moment")
    daily_counts = events.groupBy(
        "mesa_de_ayuda", F.expr("date(moment) AS calendar_day")
    ).agg(F.expr("sum(1 - closes) AS n_created"), F.expr("sum(closes) AS n_closed"))
    # Each window partition has one row per calendar day, regardless of the desk's ticket volume.
    backlog = F.expr(
        "sum(n_created - n_closed) OVER (PARTITION BY mesa_de_ayuda ORDER BY calendar_day)"
    )
    return daily_counts.withColumn("backlog", backlog)
