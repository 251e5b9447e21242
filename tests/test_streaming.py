"""Streaming tests with out-of-order input, multiple micro-batches, restarts and batch replay."""

import os
import random

import pyarrow.parquet as pq
import pytest

from pulcro.plans.tickets import STANDARD_RULES
from pulcro.queries import streams, streams_sql
from pulcro.streaming import folder, runner
from tests.helpers import assert_matches_sql, assert_rows, collect_sorted_rows


def remove_last_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_commit = max((output_dir / "checkpoint/commits").glob("[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def run_with_restarts(spark, query, table, source_dir, tmp_path):
    """Feed randomly ordered rows as three files with decreasing mtimes, restarting the query for each file."""
    tables_dir = tmp_path / "tables [1]"
    output_dir = tmp_path / "output"
    (tables_dir / f"{table}.parquet").mkdir(parents=True)
    for static_table in ("ticket_exports", "model_prices"):
        pq.write_table(
            pq.read_table(f"{source_dir}/{static_table}.parquet"),
            tables_dir / f"{static_table}.parquet",
        )
    rows = pq.read_table(f"{source_dir}/{table}.parquet")
    shuffled_indices = random.Random(8).sample(range(len(rows)), len(rows))
    for batch_index in range(3):
        path = tables_dir / f"{table}.parquet" / f"{batch_index}.parquet"
        pq.write_table(rows.take(shuffled_indices[batch_index::3]), path)
        os.utime(path, (0, 1_700_000_000 - batch_index * 100 * 86400))
        result_df = query(spark, str(tables_dir), str(output_dir))
        if batch_index == 1:
            remove_last_commit(output_dir)
    return result_df


@pytest.mark.parametrize(
    ("query", "table", "sql"),
    [
        (streams.stream_current_status, "ticket_rows", streams_sql.CURRENT_STATUS_SQL),
        (streams.stream_quality_by_day, "ticket_rows", streams_sql.DAILY_QUALITY_SQL),
        (streams.stream_clean_notes, "ticket_notes", streams_sql.CLEAN_NOTES_SQL),
    ],
    ids=["status", "quality", "notes"],
)
def test_output_is_exactly_once_across_restarts(
    spark, data_root, tmp_path, monkeypatch, query, table, sql
):
    monkeypatch.setattr(runner, "_COMPACT_AT_DEPTH", 2)
    source_dir = data_root / "sf0.001"
    assert_matches_sql(
        run_with_restarts(spark, query, table, source_dir, tmp_path), sql, source_dir
    )


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (streams.stream_token_spend, "ticket_notes"),
        (streams.stream_clean_folder, "source_files"),
    ],
)
def test_incremental_runs_match_single_run(spark, data_root, tmp_path, query, table):
    source_dir = data_root / "sf0.001"
    assert_rows(
        run_with_restarts(spark, query, table, source_dir, tmp_path),
        collect_sorted_rows(query(spark, str(source_dir))),
    )


def test_folder_stream_processes_new_files(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    for new_files in (
        {"a 1%.csv": "ID\n01\n1\n", "notes.txt": "ID\n2\n"},
        {"b.csv": "ID\n1\n", "c.csv": 'ID\n"open'},
    ):
        for name, text in new_files.items():
            (input_dir / name).write_text(text)
        folder.start_folder_cleaning(
            runner.stream_folder(spark, str(input_dir)), STANDARD_RULES, output_dir
        ).awaitTermination()

    name = "substring_index(file_path, '/', -1)"
    cleaned_df = folder.read_cleaned(spark, output_dir)
    unreadable_df = folder.read_unreadable(spark, output_dir)
    assert_rows(
        cleaned_df.selectExpr(name, "row_no", "id"),
        [("a 1%.csv", 2, "1"), ("b.csv", 1, "1")],
    )
    assert_rows(
        unreadable_df.selectExpr(name, "reason"),
        [("c.csv", "the file ends inside quotes")],
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
