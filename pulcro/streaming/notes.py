"""Streaming jobs for the note feed, which may deliver duplicate and late notes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulcro.operators.pricing import PriceList, billed_cost
from pulcro.plans.notes import clean_notes
from pulcro.session import ship_package
from pulcro.streaming.runner import start, start_upserts

SPEND_KEY = ("posted_day", "model_name")

_CLEAN_NOTES_SCHEMA = (
    "note_id bigint, id string, posted_at timestamp_ntz, clean_body string"
)


def start_clean_notes(
    notes: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate notes, strip email tags, normalize the text and append the result to a table in ``folder``."""
    cleaned_df = clean_notes(
        deduplicate_notes(notes.select("note_id", "ticket_id", "posted_at", "body"))
    )
    writer = cleaned_df.writeStream.format("parquet").option("path", f"{folder}/table")
    return start(notes.sparkSession, writer, folder, interval)


def read_clean_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table written by :func:`start_clean_notes`."""
    return spark.read.schema(_CLEAN_NOTES_SCHEMA).parquet(f"{folder}/table")


def start_token_spend(
    notes: DataFrame, prices: PriceList, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain daily note counts, token counts and cost per model in a table keyed by :data:`SPEND_KEY`.

    Cost is recomputed from the token totals held in state, so rounding errors do not accumulate.
    """
    deduped_df = deduplicate_notes(notes.select("note_id", "posted_at", "body"))
    counts = deduped_df.select(
        F.expr("date(posted_at) AS posted_day"), prices.count("body").alias("n_tokens")
    )
    totals = counts.groupBy("posted_day").agg(
        F.expr("count(*) AS n_notes"), prices.total("n_tokens").alias("n_tokens")
    )
    spend_df = prices.per_model(totals, "n_tokens").withColumn(
        "cost_usd", billed_cost("n_tokens")
    )
    return start_upserts(
        spend_df.select(*SPEND_KEY, "n_notes", "n_tokens", "cost_usd"),
        SPEND_KEY,
        folder,
        interval,
    )


def deduplicate_notes(notes: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``note_id``.

    Streaming ``dropDuplicates`` shuffles all duplicates of a key to one task. Each Arrow batch is
    therefore deduplicated before the shuffle, to limit skew if a stuck feed keeps resending a note.
    """
    ship_package(notes.sparkSession)
    return notes.mapInArrow(_deduplicate_batches, notes.schema).dropDuplicates(
        ["note_id"]
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(np.unique(batch["note_id"], return_index=True)[1])
