"""Entity resolution queries for linked duplicate tickets and misspelled help desk names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulcro.operators.graph import connected_components, resolve_roots
from pulcro.operators.lookup import join_lookup
from pulcro.operators.mapping import map_fields
from pulcro.operators.similarity import find_similar_pairs
from pulcro.plans.notes import extract_duplicate_links
from pulcro.plans.tickets import HEADERS, STANDARD_RULES
from pulcro.session import checkpoint, ensure_min_partitions
from pulcro.sources.tables import read_table

# A name is treated as a typo only if a similar name is at least this many times as frequent.
_PARENT_FREQUENCY_RATIO = 5


def duplicate_ticket_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickets that notes mark as duplicates of each other, directly or transitively."""
    links = extract_duplicate_links(read_table(spark, data_dir, "ticket_notes"))
    components = connected_components(links).toDF("id", "group_id")
    group_sizes = components.groupBy("group_id").agg(F.expr("count(*) AS group_size"))
    with_sizes = join_lookup(
        components, group_sizes, ["group_id"], weight="group_size", spread_by=["id"]
    )
    return with_sizes.select("id", "group_id", "group_size")


def resolve_duplicate_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each ticket closed as a duplicate to its master ticket, flagging chains that end in a cycle."""
    links = extract_duplicate_links(read_table(spark, data_dir, "ticket_notes"))
    latest_links = links.groupBy("node").agg(
        F.max_by("target", "note_id").alias("target")
    )
    roots = resolve_roots(latest_links)
    return roots.selectExpr(
        "node AS id", "root AS master_id", "hops AS n_hops", "root IS NULL AS looping"
    )


def merge_desk_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each help desk name to its canonical name by following fuzzy matches to more frequent spellings."""
    raw_tickets = read_table(spark, data_dir, "ticket_rows")
    raw_names = raw_tickets.groupBy(
        F.col("mesa_de_ayuda").alias(HEADERS["mesa_de_ayuda"])
    ).count()
    cleaned = map_fields(
        raw_names, STANDARD_RULES.only("mesa_de_ayuda"), keep=["count"]
    )
    name_counts = cleaned.groupBy(F.expr("mesa_de_ayuda AS text")).agg(
        F.expr("sum(count) AS n_rows")
    )
    names = checkpoint(name_counts).where("text <> ''")

    frequent_names = names.where(f"n_rows >= {_PARENT_FREQUENCY_RATIO}").toDF(
        "target", "target_rows"
    )
    candidates = find_similar_pairs(ensure_min_partitions(names), frequent_names).where(
        f"target_rows >= {_PARENT_FREQUENCY_RATIO} * n_rows"
    )
    most_frequent_target = F.expr("min(struct(-target_rows, target)).target AS target")
    parents = candidates.groupBy(F.expr("text AS node")).agg(most_frequent_target)
    roots = resolve_roots(parents).withColumnRenamed("node", "text")

    merged = checkpoint(
        names.join(roots, "text", "left").selectExpr(
            "text AS mesa_de_ayuda",
            "n_rows",
            "nvl(root, text) AS canonical_name",
            "int(nvl(hops, 0)) AS n_hops",
        )
    )
    totals = merged.groupBy("canonical_name").agg(
        F.expr("sum(n_rows) AS canonical_rows"), F.expr("count(*) AS n_names")
    )
    with_totals = join_lookup(
        merged,
        totals,
        ["canonical_name"],
        weight="n_names",
        spread_by=["mesa_de_ayuda"],
    )
    return with_totals.select(*merged.columns, "canonical_rows")
