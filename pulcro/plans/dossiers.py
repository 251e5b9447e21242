"""Current tickets enriched with aggregates of their notes, emails and time entries."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulcro import functions as fn
from pulcro.operators.duplicates import keep_latest
from pulcro.operators.lookup import join_lookup
from pulcro.plans.tickets import FIELDS
from pulcro.session import materialize

# Charsets used by the mail gateway. The first is the default when an email declares none.
MAIL_CHARSETS = ("utf-16", "utf-8", "latin-1", "cp1252")

# Aggregations per child table; the first one of each must be its row count.
_AGGREGATIONS = {
    "notes": {
        "n_notes": "count(*)",
        "first_note_at": "min(posted_at)",
        "last_note": "max_by(clean_body, struct(posted_at, note_id)) FILTER (WHERE clean_body IS NOT NULL)",
    },
    "mails": {
        "n_mails": "count(*)",
        "last_mail": "max_by(text, mail_id) FILTER (WHERE text <> '')",
    },
    "entries": {
        "n_entries": "count(*)",
        "total_minutes": "sum(CAST(minutes AS DECIMAL(38, 0)))",
        "total_amount": "sum(amount)",
    },
}


def decode_mails(mails: DataFrame) -> DataFrame:
    """Return ``mail_id``, the cleaned ticket ``id``, the decoded ``body`` and its normalized ``text``."""
    body = fn.decode_bytes(
        "payload", F.coalesce("charset_name", F.lit(MAIL_CHARSETS[0])), MAIL_CHARSETS
    )
    decoded = mails.select(
        "mail_id", fn.strip_leading_zeros("ticket_id").alias("id"), body.alias("body")
    )
    return decoded.withColumn("text", fn.normalize_text("body"))


def get_latest_time_entries(time_logs: DataFrame) -> DataFrame:
    """Return each time entry's latest dated version, with the cleaned ticket ``id``, ``minutes`` and ``amount``."""
    latest = keep_latest(
        time_logs,
        ["log_id"],
        "edited_at",
        "row_id",
        nulls_win=False,
        null_keys_distinct=True,
    )
    numeric_columns = {
        "minutes": fn.to_int("minutes_text"),
        "amount": fn.to_float("amount_text"),
    }
    return latest.withColumns(
        {"id": fn.strip_leading_zeros("ticket_id"), **numeric_columns}
    )


@dataclass(frozen=True)
class Dossiers:
    """One row per ticket, plus each child table's ``unmatched`` rows, whose ticket id is missing or unknown."""

    tickets: DataFrame
    unmatched: dict[str, DataFrame]


def build_dossiers(
    tickets: DataFrame, notes: DataFrame, mails: DataFrame, time_entries: DataFrame
) -> Dossiers:
    """Join cleaned tickets to their child tables on ``id``, pre-aggregating each table to avoid hot keys."""
    child_tables = {"notes": notes, "mails": mails, "entries": time_entries}
    keyed_tables = {table: df.fillna({"id": ""}) for table, df in child_tables.items()}
    summaries = (
        keyed_tables[table]
        .groupBy("id")
        .agg(*(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()))
        for table, aggregates in _AGGREGATIONS.items()
    )
    flagged_tickets = tickets.select(*FIELDS, F.lit(True).alias("is_ticket"))
    joined = materialize(
        reduce(
            lambda left, right: left.join(right, "id", "full"),
            summaries,
            flagged_tickets,
        )
    )

    count_cols = {
        table: next(iter(aggregates)) for table, aggregates in _AGGREGATIONS.items()
    }
    unmatched = {}
    for table, count_col in count_cols.items():
        unmatched_ids = joined.where(f"is_ticket IS NULL AND {count_col} > 0").select(
            "id", count_col
        )
        df = keyed_tables[table]
        unmatched[table] = join_lookup(
            df,
            unmatched_ids,
            ["id"],
            weight=count_col,
            spread_by=df.columns[:1],
            how="left_semi",
        )
    agg_cols = [name for aggregates in _AGGREGATIONS.values() for name in aggregates]
    return Dossiers(
        joined.where("is_ticket")
        .fillna(0, list(count_cols.values()))
        .select(*FIELDS, *agg_cols),
        unmatched,
    )
