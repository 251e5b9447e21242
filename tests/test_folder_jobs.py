"""Tests for folder cleaning jobs on the filesystem: output naming, reruns, limits and restarts."""

import zipfile

import pytest

from pulcro.plans import resume
from pulcro.plans.folder import clean_folder
from pulcro.plans.ingest import detect_header_drift, ingest
from pulcro.plans.spec_table import run_specs, preview_specs
from pulcro.settings import ROWS_PER_CSV
from pulcro.sources.listing import list_files
from tests.helpers import assert_rows, collect_sorted_rows
from tests.workbooks import make_inline_row, workbook


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "in").mkdir()
    return tmp_path / "in"


def make_spec(input_dir, **output_options):
    return {
        "input_files": [str(input_dir)],
        "mappings": {
            "id": {"source": "ID", "transforms": [{"name": "strip_leading_zeros"}]}
        },
        "quality": {"duplicates": {"key": "id", "action": "drop"}},
        "output": {"dir": str(input_dir.parent / "out/new"), "format": "csv"}
        | output_options,
    }


def read_folder_contents(folder):
    return {path.name: path.read_bytes() for path in folder.glob("[!.]*")}


def test_writes_one_output_per_input_and_overwrites_on_rerun(spark, inbox, tmp_path):
    (inbox / "a.csv").write_text("ID\n01\n1\nNA\n")
    (inbox / "a.xlsx").write_bytes(
        workbook({"s": make_inline_row("ID") + make_inline_row("1")})
    )
    (inbox / "b.v2.csv").write_text("ID\n")
    (inbox / "broken.csv").write_text("")
    spec = make_spec(inbox) | {"input_files": [str(inbox), str(tmp_path / "lost")]}
    report_df = clean_folder(spark, spec).report

    outputs = read_folder_contents(tmp_path / "out/new")
    [suffixed_name] = [name for name in outputs if name.startswith("a_clean-")]
    assert outputs == {
        "a_clean.csv": b'id\n1\n""\n',
        suffixed_name: b"id\n1\n",
        "b.v2_clean.csv": b"id\n",
    }
    outcomes = [
        ("in/a.csv", "written", 3, 2),
        ("in/a.xlsx", "written", 1, 1),
        ("in/b.v2.csv", "written", 0, 0),
    ]
    outcomes += [("in/broken.csv", "unreadable", 0, 0), ("lost", "missing", 0, 0)]
    expected = [(f"{tmp_path}/{name}", *rest) for name, *rest in outcomes]
    assert_rows(
        report_df.select("file_path", "outcome", "rows_read", "rows_written"), expected
    )

    (inbox / "a.csv").write_text("ID\n5\n")
    clean_folder(spark, spec)
    assert read_folder_contents(tmp_path / "out/new") == outputs | {
        "a_clean.csv": b"id\n5\n"
    }


def test_empty_suffix_does_not_overwrite_input(spark, inbox):
    (inbox / "a.csv").write_text("ID\n01\n")
    clean_folder(spark, make_spec(inbox, dir=None, suffix=""))
    assert sorted(read_folder_contents(inbox).values()) == [b"ID\n01\n", b"id\n1\n"]


def test_deduplicated_rows_are_sorted_by_original_latest_by_value(
    spark, inbox, tmp_path
):
    (inbox / "a.csv").write_text("ID,At\n1,z\n2,a\n3,\n4,p\n")
    quality = {
        "duplicates": {"key": "id", "action": "keep_latest", "latest_by": "at"},
        "allowed_values": {"at": ["p"]},
    }
    mappings = {"id": {"source": "ID"}, "at": {"source": "At"}}
    clean_folder(spark, make_spec(inbox) | {"mappings": mappings, "quality": quality})
    assert read_folder_contents(tmp_path / "out/new") == {
        "a_clean.csv": b"id;at\n2;otro\n4;p\n1;otro\n3;\n"
    }


def test_large_output_is_rendered_in_chunks_and_written_as_one_file(
    spark, inbox, tmp_path, configure
):
    configure(ROWS_PER_CSV.key, 2)
    lines = "".join(f"{n}\n" for n in range(1, 26))
    (inbox / "a.csv").write_text(f"ID\n{lines}")
    (inbox / "b.csv").write_text("ID\n1\n")
    run = clean_folder(spark, make_spec(inbox))
    assert read_folder_contents(tmp_path / "out/new") == {
        "a_clean.csv": f"id\n{lines}".encode(),
        "b_clean.csv": b"id\n1\n",
    }
    assert_rows(
        run.written_rows().drop("file_path"),
        [(1, "1"), *((n, str(n)) for n in range(1, 26))],
    )
    assert_rows(run.report.select("rows_written"), [(25,), (1,)])

    (inbox / "a.csv").write_text("ID\n1\n")
    clean_folder(spark, make_spec(inbox))
    assert list(read_folder_contents(tmp_path / "out/new").values()) == [b"id\n1\n"] * 2


def test_output_names_are_stable_across_reruns_with_different_inputs(
    spark, inbox, tmp_path
):
    def run_job(**ids_by_folder):
        for folder, record_id in ids_by_folder.items():
            (inbox / folder).mkdir(exist_ok=True)
            (inbox / folder / "a.csv").write_text(f"ID\n{record_id}\n")
        clean_folder(
            spark,
            make_spec(inbox)
            | {"input_files": [str(inbox / folder) for folder in ids_by_folder]},
        )
        outputs = {
            name: content.split()[1]
            for name, content in read_folder_contents(tmp_path / "out/new").items()
        }
        return outputs.pop("a_clean.csv"), sorted(outputs.values())

    assert run_job(m="1", z="2") == (b"1", [b"2"])
    assert run_job(z="3", b="4") == (b"1", [b"3", b"4"])
    assert run_job(b="5", m="6") == (b"6", [b"3", b"5"])


def test_run_specs_prevents_output_path_traversal(spark, tmp_path):
    files_df = spark.createDataFrame(
        [("../in/a.csv", b"ID\n1\n")], "file_path string, file_bytes binary"
    )
    template = "{input_files: [../in], mappings: {id: {source: ID}}, output: {format: csv, %s}}"
    specs = [
        ("../up", template % "suffix: /../x"),
        ("root", template % "dir: 'file:///../../etc'"),
        ("bad", "{"),
    ]
    specs.append(
        (
            "mistyped",
            (template % "").replace(
                "ID}", "ID, transforms: [{name: split_by_rest, join_with: 5}]}"
            ),
        )
    )
    specs_df = spark.createDataFrame(specs, ["spec_name", "spec_yaml"])
    runs = run_specs(specs_df, files=files_df, output_root=f"{tmp_path}/out")
    output_paths = sorted(
        str(path.relative_to(tmp_path)) for path in tmp_path.rglob("*.csv")
    )
    assert output_paths == [
        "out/+2e++2e++2f+up/in/a_.._x.csv",
        "out/root/etc/a_clean.csv",
    ]
    assert list(runs.rejected) == ["bad", "mistyped"]


def test_dry_run_reports_step_metrics_without_writing(spark, inbox, tmp_path):
    (inbox / "a.csv").write_text("N\n 1\n02\nb\nb\na\n a\n \nNA\n")
    (inbox / "broken.csv").write_text("")
    template = "{input_files: [%s], output: {}, mappings: {n: {source: N, transforms: [{name: trim}, %s]}}}"
    specs = [
        ("counted", template % (inbox, "{name: cast_type, to: int}")),
        ("idle", template % (tmp_path / "lost", "{name: to_datetime}")),
        ("bad", template % (inbox, "{name: shout}")),
    ]
    metrics_df, report_df = preview_specs(
        spark.createDataFrame(specs, ["spec_name", "spec_yaml"])
    )
    assert_rows(
        metrics_df,
        [
            ("counted", "n", 0, "source", 8, 7, 0, 0, 0, None),
            ("counted", "n", 1, "trim", 8, 7, 1, 0, 3, None),
            ("counted", "n", 2, "cast_type", 8, 2, 0, 5, 1, "a"),
            *(
                ("idle", "n", n, name, 0, 0, 0, 0, 0, None)
                for n, name in enumerate(["source", "trim", "to_datetime"])
            ),
        ],
    )
    outcomes = dict(report_df.select("spec_name", "outcome").collect())
    assert outcomes == {"bad": "rejected", "counted": "skipped", "idle": "skipped"}
    assert len(list(inbox.iterdir())) == 2


def test_restart_resumes_without_rewriting_completed_outputs(
    spark, inbox, tmp_path, monkeypatch
):
    for name in "abcdef":
        (inbox / f"{name}.csv").write_text(f"ID\n{name}\n")
    output_dir = tmp_path / "out/new"
    clean_listing = resume.clean_listing
    batch_results = []

    def run_job():
        return resume.resume_folder(
            spark, make_spec(inbox), str(tmp_path / "record"), files_per_commit=3
        )

    def fail_on_second_batch(*args):
        if batch_results:
            raise ConnectionError
        batch_results.append(clean_listing(*args))
        return batch_results[0]

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(resume, "clean_listing", fail_on_second_batch)
        run_job()
    output_dir.mkdir(parents=True, exist_ok=True)
    completed_inodes = {path: path.stat().st_ino for path in output_dir.glob("[!.]*")}
    for name in "abcdef":
        if output_dir / f"{name}_clean.csv" not in completed_inodes:
            (output_dir / f"{name}_clean.csv").write_text("i")

    progress_rows = collect_sorted_rows(run_job())
    assert read_folder_contents(output_dir) == {
        f"{name}_clean.csv": f"id\n{name}\n".encode() for name in "abcdef"
    }
    assert {path: path.stat().st_ino for path in completed_inodes} == completed_inodes
    assert len(progress_rows) == 6 and collect_sorted_rows(run_job()) == progress_rows


def test_new_file_with_same_stem_does_not_overwrite_completed_output(spark, tmp_path):
    def run_job(path, content):
        files_df = spark.createDataFrame([(path, content)], ["file_path", "file_bytes"])
        spec = make_spec(tmp_path, dir="out") | {"input_files": ["old", "new"]}
        return resume.resume_folder(
            spark, spec, f"{tmp_path}/record", files=files_df, output_root=str(tmp_path)
        )

    run_job("old/a.csv", b"ID\n1\n")
    assert_rows(
        run_job("new/a.csv", b"ID\n2\n").select("file_path", "run_no"),
        [("old/a.csv", 1), ("new/a.csv", 2)],
    )
    outputs = read_folder_contents(tmp_path / "out")
    assert outputs.pop("a_clean.csv") == b"id\n1\n" and list(outputs.values()) == [
        b"id\n2\n"
    ]


def test_reingesting_file_replaces_its_rows(spark, inbox, tmp_path):
    def ingest_files(**contents_by_name):
        for name, content in contents_by_name.items():
            (inbox / name).write_text(content)
        listing = list_files(spark, [str(inbox / name) for name in contents_by_name])
        table_df, skipped_df = ingest(listing, {"id": "ID"}, str(tmp_path / "table"))
        return [
            value for (value,) in collect_sorted_rows(table_df.select("id"))
        ], skipped_df.count()

    assert ingest_files(a="ID\n1\n2", b="ID\n3", c="ID\n4", d="ID\n5") == (
        ["1", "2", "3", "4", "5"],
        0,
    )
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("table/**/*.parquet")
    }
    assert ingest_files(a="ID\n6", b="ID", c="") == (["4", "5", "6"], 1)
    assert ingest_files(e="ID\n7") == (["4", "5", "6", "7"], 0)
    assert {
        path: path.stat().st_mtime_ns for path in original_mtimes
    } == original_mtimes


def test_header_drift(spark, inbox):
    (inbox / "a.csv").write_text("ID,ID,,,CATEGORIA ,x,x,x\n1\n")
    (inbox / "b.xlsx").write_bytes(workbook({"empty": ""}))
    expected = [
        (True, 1, ["Categoría"], ["CATEGORIA ", "x"], ["CATEGORIA "], ["ID", "x"]),
        (True, 0, ["Categoría", "ID"], [], [], []),
    ]
    assert_rows(
        detect_header_drift(list_files(spark, [str(inbox)]), ["ID", "Categoría"]).drop(
            "file_path"
        ),
        expected,
    )
