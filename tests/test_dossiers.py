"""Tests for joining tickets with their notes, emails and time entries. All rows are synthetic."""

from datetime import datetime

import pytest

from pulcro.plans.tickets import FIELDS
from pulcro.queries.tickets import build_ticket_dossiers
from pulcro.queries.tokens import quote_models_by_name
from pulcro.sinks.journal import Journal
from tests.helpers import assert_rows, write_tables

EARLY = datetime(2025, 1, 1)
LATE = datetime(2025, 2, 1)
ROWS = [(1, 1, EARLY, "7"), (1, 2, EARLY, "8"), (1, 3, EARLY, "")]
NOTES = [
    (1, "007", EARLY, "Primero"),
    (2, "7", EARLY, " SEGUNDÓ [ref:1a]"),
    (2, "7", EARLY, " SEGUNDÓ [ref:1a]"),
    (3, "7", LATE, "[ref:2b]"),
    (4, "7", None, "sin fecha"),
    (5, "9", LATE, "de nadie"),
    (6, None, LATE, None),
]
MAILS = [
    (1, "07", "UTF-8", "Año".encode()),
    (2, "7", "utf-8", b" "),
    (3, "7", "unknown", b"x"),
    (4, "", None, b""),
]
LOGS = [
    (1, 1, "7", EARLY, "10", "1.5"),
    (2, 1, "7", LATE, "20", "x"),
    (3, None, "7", None, "5", "2"),
    (4, 2, "9"),
]
PRICES = [
    ("big", "byte_bpe_multi_50k", 100.0),
    ("big-v2", None, 10.0),
    ("free", "unheard of", None),
]


@pytest.fixture
def tables(data_dir, tmp_path):
    def to_dicts(rows, columns):
        return [dict(zip(columns.split(), row)) for row in rows]

    return write_tables(
        tmp_path / "tables",
        data_dir,
        ticket_rows=to_dicts(ROWS, "export_id row_no exported_at id"),
        ticket_notes=to_dicts(NOTES, "note_id ticket_id posted_at body"),
        mail_bodies=to_dicts(MAILS, "mail_id ticket_id charset_name payload"),
        work_logs=to_dicts(
            LOGS, "row_id log_id ticket_id edited_at minutes_text amount_text"
        ),
        model_prices=to_dicts(PRICES, "model_name vocabulary input_usd_per_1k"),
    )


def test_rerun_replaces_dossiers_and_stores_unmatched_rows_separately(
    spark, tables, tmp_path
):
    build_ticket_dossiers(spark, tables, str(tmp_path))
    dossiers_df = build_ticket_dossiers(spark, tables, str(tmp_path))
    assert tuple(dossiers_df.columns[:14]) == FIELDS
    assert_rows(
        dossiers_df.select("id", *dossiers_df.columns[14:]),
        [
            ("7", 4, EARLY, "segundo", 3, "ano", 2, 25, 2.0),
            ("8", 0, None, None, 0, None, 0, None, None),
        ],
    )
    journal = Journal(spark, f"{tmp_path}/dossiers")
    for kind, expected_ids in {"notes": [5, 6], "mails": [4], "entries": [4]}.items():
        assert (
            sorted(row[0] for row in journal.rows(f"unmatched_{kind}").collect())
            == expected_ids
        )
