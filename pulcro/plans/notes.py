"""Clean ticket notes and extract structured references from their text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulcro.functions import (
    empty_to_null,
    normalize_text,
    regex_extract,
    remove_pattern,
    strip_leading_zeros,
)
from pulcro.operators.duplicates import first_per_key

MAIL_TAG_PATTERN = r"\[ref:[0-9a-f]+\]"
ASSET_TAG_PATTERN = r"(pc|imp|tel)-([0-9]+)"
ERROR_CODE_PATTERN = r"error:?\s*([0-9]+)"
DUPLICATE_OF_PATTERN = r"duplicado de #([0-9a-z-]+)"


def deduplicate_notes(raw_notes: DataFrame) -> DataFrame:
    """Keep one row per ``note_id``, since the feed can deliver a note more than once."""
    return first_per_key(raw_notes, ["note_id"], ["note_id"])


def clean_notes(notes: DataFrame) -> DataFrame:
    """Return ``note_id``, the cleaned ticket ``id``, ``posted_at`` and a normalized, tag-free ``clean_body``."""
    return (
        notes.withColumn("body", remove_pattern("body", MAIL_TAG_PATTERN))
        .withColumn("body", normalize_text("body"))
        .withColumns(
            {
                "id": strip_leading_zeros("ticket_id"),
                "clean_body": empty_to_null("body"),
            }
        )
        .select("note_id", "id", "posted_at", "clean_body")
    )


def extract_duplicate_links(notes: DataFrame) -> DataFrame:
    """Return ``note_id``, ``node`` and ``target`` for each note that marks its ticket as a duplicate of another."""
    candidates = notes.where("ticket_id <> '' AND contains(body, ' #')")
    # The explode blocks predicate pushdown on the extracted id, which would otherwise repeat the extraction.
    extracted = candidates.withColumn(
        "named", F.explode(F.array(regex_extract("body", DUPLICATE_OF_PATTERN)))
    )
    links = extracted.select(
        "note_id",
        strip_leading_zeros("ticket_id").alias("node"),
        strip_leading_zeros("named").alias("target"),
    )
    return links.where("node <> target")
