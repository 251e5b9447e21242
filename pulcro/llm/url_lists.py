"""Judging web captures by the block and allow lists as they stood at fetch time, in built-in operations only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulcro.functions.columns import ColumnOrName, as_column
from pulcro.llm.frames import unnest_rows, join_key_attributes
from pulcro.llm.urls import url_host, url_segments
from pulcro.operators.lookup import join_lookup
from pulcro.operators.ordering import OrderedGroups
from pulcro.session import materialize

_ENTRY_KEYS = ("list_name", "domain", "path")


def build_validity_intervals(changes: DataFrame) -> DataFrame:
    """Turn a log of list changes into the periods in which each entry was active.

    ``changes`` has ``list_name``, ``pattern`` (a domain, with or without a path), ``action`` (``add``
    or ``remove``) and ``changed_at``. Returns ``list_name``, ``domain``, ``path``, ``valid_from`` and
    ``valid_to``, which is exclusive and null while the entry is still active.

    Adding an active entry or removing an inactive one changes nothing, so repeated rows are harmless.
    If both happen at one moment, the removal wins. Rows with a null, another action or no domain are
    ignored.
    """
    pattern = F.regexp_replace("pattern", r"^\s*\*?\.", "")
    known = changes.where(F.col("action").isin("add", "remove")).select(
        "list_name",
        url_host(pattern).alias("domain"),
        F.array_join(url_segments(pattern), "/").alias("path"),
        "changed_at",
        F.expr("action = 'add' AS active"),
    )
    states = materialize(
        known.dropna()
        .groupBy(*_ENTRY_KEYS, "changed_at")
        .agg(F.bool_and("active").alias("active"))
    )
    turns = (
        OrderedGroups.of(states, _ENTRY_KEYS, ["changed_at"])
        .with_neighbour("was_active", "active")
        .with_neighbour(
            "valid_to", F.when(~F.col("active"), F.col("changed_at")), following=True
        )
    )
    openings = turns.rows.where("active AND NOT nvl(was_active, false)")
    return openings.select(
        *_ENTRY_KEYS, F.col("changed_at").alias("valid_from"), "valid_to"
    )


def flag_blocked_captures(
    captures: DataFrame,
    intervals: DataFrame,
    allow_lists: Sequence[str] = (),
    *,
    url: ColumnOrName = "url",
    fetched_at: ColumnOrName = "fetched_at",
) -> DataFrame:
    """Add ``blocked`` to every capture, with the ``list_name``, ``pattern`` and ``valid_from`` that decided it.

    ``intervals`` come from :func:`validity_intervals`. An entry covers its domain and all subdomains,
    and paths that start with its whole segments. Of the entries active at fetch time, the one with the
    longest path decides, then the longest domain, then an allowing one, then the last list by name.
    Every list blocks, except the ``allow_lists``. Percent escapes, backslashes and ``..`` are resolved
    on both sides first, so spelling an address in those ways does not get it past a list.

    A capture that no active entry covers, or whose URL or time is null, is not blocked and has no
    deciding entry. Repeated captures are judged once and all get the result.

    The as-of join merges captures and intervals into one timeline per entry, in range slices. So a
    much-fetched host is spread over tasks, and never paired with all periods of its history.
    """
    intervals = materialize(intervals)
    moment = as_column(fetched_at).cast(intervals.schema["valid_from"].dataType)
    key = F.struct(as_column(url).alias("url"), moment.alias("at"))
    fetches = (
        captures.groupBy(key.alias("key"))
        .agg(F.expr("count(*) AS n_rows"))
        .where("key.at IS NOT NULL")
    )

    period = F.struct("valid_from", "valid_to").alias("period")
    timeline = materialize(
        _join_matching_entries(fetches, intervals)
        .select(*_ENTRY_KEYS, "key.at", "key", "n_rows")
        .unionByName(
            intervals.select(*_ENTRY_KEYS, F.col("valid_from").alias("at"), period),
            allowMissingColumns=True,
        )
    )
    as_of = OrderedGroups.of(
        timeline, _ENTRY_KEYS, ["at", F.asc_nulls_first("key")]
    ).with_neighbour("latest", "period")
    active = as_of.rows.where(
        "key IS NOT NULL AND latest IS NOT NULL AND nvl(at < latest.valid_to, true)"
    )

    precedence = F.struct(
        F.length("path").alias("path_length"),
        F.length("domain").alias("domain_length"),
        F.col("list_name").isin(*allow_lists).alias("allows"),
        "list_name",
        F.expr("concat_ws('/', domain, nullif(path, '')) AS pattern"),
        "latest.valid_from",
    )
    verdicts = active.groupBy("key", "n_rows").agg(F.max(precedence).alias("entry"))
    return unnest_rows(
        join_key_attributes(captures, key, verdicts),
        blocked=F.expr("nvl(NOT entry.allows, false)"),
        list_name=F.col("entry.list_name"),
        pattern=F.col("entry.pattern"),
        valid_from=F.col("entry.valid_from"),
    )


def _join_matching_entries(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Each fetch once for every entry that ever covered it. Scopes deeper than any entry are not tried."""
    most_labels, most_segments = intervals.selectExpr(
        "nvl(max(size(split(domain, '[.]'))), 1)",
        "nvl(max(size(array_remove(split(path, '/'), ''))), 0)",
    ).first()
    parts = fetches.withColumns(
        {
            "labels": F.split(url_host(F.col("key.url")), "[.]"),
            "segments": url_segments(F.col("key.url")),
        }
    )
    domains = F.transform(
        _depth_range(1, "labels", most_labels),
        lambda n: F.array_join(F.slice("labels", -n, n), "."),
    )
    paths = F.transform(
        _depth_range(0, "segments", most_segments),
        lambda n: F.array_join(F.slice("segments", 1, n), "/"),
    )
    hosted = parts.where("labels IS NOT NULL")
    parsed = materialize(
        hosted.select("key", "n_rows", domains.alias("domains"), paths.alias("paths"))
    )
    scopes = parsed.selectExpr(
        "key", "n_rows", "explode(domains) AS domain", "explode(paths) AS path"
    )

    names = intervals.groupBy("domain", "path").agg(
        F.collect_set("list_name").alias("list_names")
    )
    listed = (
        scopes.groupBy("domain", "path")
        .agg(F.expr("count(*) AS n_fetches"))
        .join(names, ["domain", "path"])
    )
    found = join_lookup(
        scopes,
        listed,
        ["domain", "path"],
        weight="n_fetches",
        spread_by=["key"],
        how="inner",
    )
    return found.withColumn("list_name", F.explode("list_names"))


def _depth_range(least: int, parts: str, most: int) -> Column:
    return F.sequence(F.lit(least), F.least(F.size(parts), F.lit(most)))
