"""Tests for file and table sinks: exact output, overwrites and recovery from partial writes."""

import os
import random
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from pulcro import storage
from pulcro.hadoop import HadoopFileSystem
from pulcro.plans import upsert
from pulcro.plans.tickets import clean_exports, read_export, store_exports
from pulcro.plans.upsert import CurrentTickets
from pulcro.queries import files, tickets, tickets_sql
from pulcro.sinks import grouped
from pulcro.sinks.files import write_files
from pulcro.sinks.formats import CsvFormat, XlsxFormat
from pulcro.sinks.journal import Journal
from pulcro.sources.tables import read_table
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    collect_sorted_rows,
    write_tables,
)

# Synthetic text covering every character that the file formats treat specially.
rng = random.Random(7)
TEXT_FRAGMENTS = [*' ;"\\\r\n\t\x00\x0b<&é🔥#﻿￿', "\r\n", "NULL", "_x0041_", "]]>"]
EDGE_CASE_TEXTS = [
    None,
    *("".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(5))) for _ in range(3000)),
]


def make_outputs_df(spark, output_dir, n_keys):
    return spark.range(n_keys).selectExpr(
        "id AS key", f"'{output_dir}/' || id AS output_path", "1000 AS at_most"
    )


def test_oversize_export_does_not_block_other_exports(spark, data_dir, tmp_path):
    row_counts = {1: 4, 2: 3}
    rows = [
        {"export_id": export_id, "row_no": n, "id": "é" * n}
        for export_id in row_counts
        for n in range(row_counts[export_id])
    ]
    exports = [
        {"export_id": export_id, "file_name": "../same.csv"} for export_id in (1, 2, 3)
    ]
    tables_dir = write_tables(
        tmp_path / "tables", data_dir, ticket_rows=rows, ticket_exports=exports
    )
    report_df = files.export_ticket_workbooks(
        spark, tables_dir, str(tmp_path / "out"), XlsxFormat(max_rows=3)
    )
    assert_rows(
        report_df,
        [
            (1, "oversize", None, None, None),
            (2, "written", 2, 2, 3),
            (3, "written", 0, 0, 0),
        ],
    )
    assert sorted(path.name for path in (tmp_path / "out").iterdir()) == [
        "2_.._same.xlsx",
        "3_.._same.xlsx",
    ]


def test_file_names_are_truncated_only_above_file_system_limit(
    spark, data_dir, tmp_path
):
    exports = [
        {"export_id": 1, "file_name": "x" * 200 + ".csv"},
        {"export_id": 22, "file_name": "ñ" * 200},
    ]
    tables_dir = write_tables(
        tmp_path / "tables", data_dir, ticket_rows=[], ticket_exports=exports
    )
    files.export_ticket_workbooks(spark, tables_dir, str(tmp_path / "out"))
    assert sorted(path.stem for path in (tmp_path / "out").iterdir()) == [
        "1_" + "x" * 200,
        "22_" + "ñ" * 123,
    ]


def test_tasks_that_crash_mid_write_are_retried_cleanly(spark, tmp_path):
    class CrashOnceCsvFormat(CsvFormat):
        def write(self, stream, rendered):
            stream.write(next(rendered))
            if TaskContext.get().attemptNumber() == 0:
                os._exit(1)
            stream.writelines(rendered)

    df = spark.range(6).selectExpr("id % 2 AS key", "id")
    outputs_df = make_outputs_df(spark, tmp_path, 2)
    write_stats_df = write_files(
        df, outputs_df, "key", ["id"], {"id": "id"}, CrashOnceCsvFormat(10)
    )
    assert_rows(write_stats_df.select("key", "n_rows"), [(0, 3), (1, 3)])
    assert [path.read_text() for path in sorted(tmp_path.glob("[!.]*"))] == [
        "id\n0\n2\n4\n",
        "id\n1\n3\n5\n",
    ]


def test_write_files_raises_on_rows_without_output_path(spark, tmp_path):
    outputs_df = make_outputs_df(spark, tmp_path, 1)
    with pytest.raises(Exception, match="has rows but no output path"):
        write_files(
            spark.range(2).toDF("key"),
            outputs_df,
            "key",
            [],
            {"key": "key"},
            CsvFormat(10),
        )


def test_failed_atomic_write_preserves_existing_file(tmp_path):
    (tmp_path / "a").write_text("earlier")
    with pytest.raises(ConnectionError), storage.atomic_writer(
        f"file:{tmp_path}/a"
    ) as stream:
        stream.write(b"half")
        raise ConnectionError
    assert [path.read_text() for path in tmp_path.iterdir()] == ["earlier"]


def test_reprocessing_export_overwrites_only_its_rows(
    spark, data_dir, tmp_path, monkeypatch
):
    def clean_and_store(name, ids_by_export):
        rows = [
            {"export_id": e, "row_no": n, "id": value}
            for e in ids_by_export
            for n, value in enumerate(ids_by_export[e])
        ]
        raw_df = read_table(
            spark,
            write_tables(tmp_path / name, data_dir, ticket_rows=rows),
            "ticket_rows",
        )
        return store_exports(clean_exports(raw_df), str(tmp_path / "table")).select(
            "export_id", "id"
        )

    clean_and_store("first", {1: "abc", 2: "d", 5000: "e"})
    original_mtimes = {
        path: path.stat().st_mtime_ns
        for path in tmp_path.glob("table/rows/*/*.parquet")
    }
    assert_rows(
        clean_and_store("second", {1: "zy"}),
        [(1, "z"), (1, "y"), (2, "d"), (5000, "e")],
    )
    assert (
        original_mtimes
        and {path: path.stat().st_mtime_ns for path in original_mtimes}
        == original_mtimes
    )
    new_files = set(tmp_path.glob("table/rows/*/*.parquet")) - original_mtimes.keys()
    assert sum(pq.read_metadata(path).num_rows for path in new_files) == 2

    def raise_connection_error(*_):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(HadoopFileSystem, "create", raise_connection_error)
        clean_and_store("stopped", {1: "x", 2: "w"})
    monkeypatch.setattr(grouped, "_COMPACT_AT_DEPTH", 3)
    assert_rows(
        clean_and_store("third", {5000: "v"}),
        [(1, "z"), (1, "y"), (2, "d"), (5000, "v")],
    )

    export_df = read_export(spark, str(tmp_path / "table"), 1)
    assert [row.id for row in export_df.collect()] == ["z", "y"]
    assert len(export_df.inputFiles()) == 1 and "(export_id,1)" in get_physical_plan(
        export_df
    )
    assert read_export(spark, str(tmp_path / "table"), 3).collect() == []


def test_quarantined_rows_keep_raw_values_and_do_not_replace_valid_rows(
    spark, data_dir, tmp_path
):
    dates = ["2025-01-01", "pendiente"]
    rows = [
        {"export_id": 1, "row_no": n, "id": "7", "estado": "", "fecha_de_creacion": d}
        for n, d in enumerate(dates)
    ]
    tickets.clean_tickets_validated(
        spark,
        write_tables(tmp_path / "tables", data_dir, ticket_rows=rows),
        str(tmp_path),
    )
    valid_df, quarantined_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("tickets", "quarantine")
    )
    assert_rows(
        valid_df.select("fecha_creacion", "estado"), [(datetime(2025, 1, 1), None)]
    )
    assert_rows(
        quarantined_df.select("bad_fields", "raw.fecha_de_creacion"),
        [("fecha_creacion", "pendiente")],
    )


def test_journal_commits_are_atomic_and_idempotent(spark, tmp_path):
    def make_df(*pairs):
        return spark.createDataFrame(pairs, "key string, value long")

    journal = Journal(spark, str(tmp_path))
    journal.commit(0, state=make_df(("a", 1), (None, 1)), log=make_df())
    journal.commit(1, state=make_df((None, 2)), log=make_df(("x", 1)))
    journal.commit(1, state=make_df(("replayed", 9)), log=make_df(("x", 1)))
    with pytest.raises(Exception, match="lost executor"):
        journal.commit(
            2,
            state=make_df(("a", 3)),
            log=make_df(("x", 2)).where("raise_error('lost executor') IS NULL"),
        )

    for depth in (2, 1):
        assert (journal.next_number(), journal.depth()) == (2, depth)
        assert_rows(journal.current("state", ["key"]), [("a", 1), (None, 2)])
        assert_rows(journal.rows("log"), [("x", 1)])
        journal.compact(state=["key"])


def test_interrupted_merge_leaves_table_readable_and_resumes_on_restart(
    spark, data_root, tmp_path, monkeypatch
):
    source_dir = str(data_root / "sf0.001")
    rows_df, exports_df = (
        read_table(spark, source_dir, name)
        for name in ("ticket_rows", "ticket_exports")
    )
    table = CurrentTickets(spark, str(tmp_path))
    original_create = HadoopFileSystem.create

    def fail_on_third_commit_marker(fs, path, content):
        if "commits/000000000002" in path:
            raise ConnectionError
        original_create(fs, path, content)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(HadoopFileSystem, "create", fail_on_third_commit_marker)
        table.merge(rows_df, exports_df)
    commits_before_restart = set(tmp_path.glob("commits/[0-9]*"))
    count_before_restart = table.read().count()
    assert len(commits_before_restart) == 2

    table.merge(rows_df, exports_df)
    commits = set(tmp_path.glob("commits/[0-9]*"))
    assert (
        commits_before_restart < commits
        and 0 < count_before_restart < table.read().count()
    )
    assert collect_sorted_rows(
        table.journal.rows("exports").select("export_id")
    ) == collect_sorted_rows(rows_df.select("export_id").distinct())

    table.merge(rows_df, exports_df)
    assert set(tmp_path.glob("commits/[0-9]*")) == commits
    table.compact()
    assert_matches_sql(table.read(), tickets_sql.CURRENT_TICKETS_SQL, source_dir)
    assert table.without_id().count() == rows_df.where("id IS NULL OR id = ''").count()


def test_merge_applies_all_equal_sized_batches_of_one_export(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(upsert, "_COMPACT_AT_DEPTH", 3)
    rows = [{"export_id": 1, "row_no": n, "id": str(n % 6)} for n in range(8)]
    tables_dir = write_tables(
        tmp_path / "tables", data_dir, ticket_rows=rows, ticket_exports=[]
    )
    table = CurrentTickets(spark, str(tmp_path / "current"))
    for batch_index in (3, 1, 2, 0, 3):
        rows_df, exports_df = (
            read_table(spark, tables_dir, name)
            for name in ("ticket_rows", "ticket_exports")
        )
        table.merge(rows_df.where(f"row_no div 2 = {batch_index}"), exports_df)
    assert_rows(
        table.read().select("id", "row_no"), [(str(n % 6), n) for n in range(2, 8)]
    )
    assert (table.journal.next_number(), table.journal.depth()) == (4, 2)
