"""Tests for listing and reading files. All malformed inputs are synthetic."""

import io
import random
import tracemalloc

import pytest
from pulcro.sources.delimited import DelimitedFile
from pulcro.sources.listing import list_files
from pulcro.sources.scan import scan_rows
from pulcro.sources.sheet import Sheet, UnreadableFile
from pulcro.sources.workbook import read_workbook
from tests.helpers import assert_rows
from tests.workbooks import make_inline_row, workbook


def make_multiline_csv(rng):
    cells = [
        "x",
        "",
        'a"b',
        '"q,\n"',
        '"\n\n\n""\n,"',
        '""',
        "é" * 20,
        '"' + "line\n" * 30 + '"',
    ]
    rows = (",".join(rng.choices(cells, k=rng.randint(1, 3))) for _ in range(25))
    return rng.choice(["\n", "\r\n"]).join(['a,b,"c\nd"', *rows]).encode()


def read_delimited(content):
    try:
        file = DelimitedFile(io.BytesIO(content))
        return [file.header, *file.records()]
    except UnreadableFile:
        return None


@pytest.mark.parametrize(
    ("content", "records"),
    [
        (b"\xef\xbb\xbfa;b\r\n1;2", [["a", "b"], ["1", "2"]]),
        (b"a;b,c\n1;2,3\n", [["a;b", "c"], ["1;2", "3"]]),
        (b'\na|b\n\n"x\r\n|""y"""| z \n""\n', [["a", "b"], ['x\r\n|"y"', " z "], [""]]),
        (b'a\tb\nx\ry\t5" disk\r\r\n', [["a", "b"], ["x\ry", '5" disk\r']]),
        (b"only", [["only"]]),
        (b"", None),
        (b"\xef\xbb\xbf\r\n\n", None),
        (b"a\n\xf1", None),
        (b'a\n"open\n', None),
        (b"a,b\n1,2,\n", None),
    ],
)
def test_delimited_files(content, records):
    assert read_delimited(content) == records


def test_delimited_reader_has_no_field_size_limit():
    assert len(read_delimited(b"a\n" + b"x" * (2**27 + 1))[1][0]) == 2**27 + 1


def test_workbook_cell_types():
    shared_strings = "<si><t> a&#13;b_x000A_</t></si><si><r><t>bo</t></r><r><t>ld</t></r><rPh><t>x</t></rPh></si>"
    cells = {
        '<c t="s"><v>0</v></c>': " a\rb\n",
        '<c t="s"><v>1</v></c>': "bold",
        "<c><v>1.2345678E7</v></c>": "12345678",
        "<c><v>-0</v></c>": "0",
        '<c s="3"><v>5E-4</v></c>': "0.0005",
        '<c s="1"><v>45487.99999999</v></c>': "2024-07-15 00:00:00",
        '<c s="2"><v>59</v></c>': "1900-02-28 00:00:00",
        '<c s="2"><v>1E20</v></c>': None,
        '<c t="d"><v>2025-07-25T13:15:00Z</v></c>': "2025-07-25 13:15:00",
        '<c t="b"><v>0</v></c>': "False",
        '<c t="str"><f>A1</f><v>stored</v></c>': "stored",
        '<c t="e"><v>#DIV/0!</v></c>': None,
    }
    [sheet] = read_workbook(
        io.BytesIO(
            workbook({"s": f'<row r="2">{"".join(cells)}</row>'}, shared_strings)
        )
    )
    assert sheet == Sheet("s", [None] * len(cells), [list(cells.values())])


def test_workbook_sparse_cells_tab_order_and_date_system():
    sparse_rows = (
        make_inline_row("h")
        + '<row r="4"><c r="C4" s="1"><v>0.5</v></c><c r="AA4" s="1"/></row><row r="9"/>'
    )
    sheets = read_workbook(
        io.BytesIO(
            workbook(
                {"z": sparse_rows, "empty": "", "a": make_inline_row("x")},
                date1904=True,
            )
        )
    )
    assert sheets == [
        Sheet("z", ["h", None, None], [[], [], [None, None, "1904-01-01 12:00:00"]]),
        Sheet("empty", [], []),
        Sheet("a", ["x"], []),
    ]


def test_large_workbook_is_streamed_with_bounded_memory(monkeypatch):
    monkeypatch.setattr("pulcro.sources.workbook._KEPT_BYTES", 0)
    unordered_rows = '<row r="4"><c><v>4</v></c></row><row r="2"><c><v>2</v></c></row>'
    stream = io.BytesIO(
        workbook(
            {"long": make_inline_row("x" * 1000) * 10_001, "shuffled": unordered_rows}
        )
    )
    tracemalloc.start()
    large_sheet, unordered_sheet = read_workbook(stream)
    n_rows = sum(1 for _ in large_sheet.records)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_rows == large_sheet.n_rows == 10_000 and peak_bytes < 2_000_000
    assert list(unordered_sheet.records) == [["2"], [], ["4"]]


@pytest.mark.parametrize(
    "content",
    [
        b"",
        b"\xd0\xcf\x11\xe0 old",
        workbook({"s": make_inline_row("x")})[:-30],
        workbook({"good": make_inline_row("x"), "bad": "<row>"}),
        workbook({"s": '<row><c t="s"><v>3</v></c></row>'}),
        workbook({"s": '<row r="9999999999"><c><v>1</v></c></row>'}),
    ],
    ids=[
        "empty",
        "binary",
        "cut off",
        "bad second sheet",
        "unknown string",
        "beyond the last row",
    ],
)
def test_malformed_workbooks_raise_unreadable_file(content):
    with pytest.raises(UnreadableFile):
        read_workbook(io.BytesIO(content), first_only=True)


def test_fuzzed_workbooks_raise_only_unreadable_file():
    rng = random.Random(6)
    valid_content = workbook({"s": make_inline_row("x") + make_inline_row("y")})
    for _ in range(3000):
        content = bytearray(valid_content)
        content[rng.randrange(-600, 100)] = rng.randrange(256)
        try:
            read_workbook(io.BufferedReader(io.BytesIO(content)))
        except UnreadableFile as exc:
            assert str(exc)


INPUT_FILES = {
    "in/a.csv": b"ID;x.y\n007;NA\n",
    "in/_b [1] 100%.csv": b"x.y,id,ID,ID\n1,2,3,4\n5\n",
    "in/empty.csv": b"",
    "in/c.xlsx": workbook(
        {
            "first": make_inline_row("ID") + make_inline_row("9"),
            "second": make_inline_row("ID") + make_inline_row("8"),
        }
    ),
    "in/upper.CSV": b"ID\n1\n",
    "in/named.txt": b"ID\nt\n",
    "in/deeper/d.csv": b"ID\n1\n",
    "nested/only/e.csv": b"ID\n1\n",
}


@pytest.mark.parametrize("source", ["table", "file system"])
def test_table_and_file_system_sources_return_same_results(spark, tmp_path, source):
    root, files_df = f"{tmp_path}/", None
    if source == "table":
        root, files_df = "", spark.createDataFrame(
            INPUT_FILES.items(), "file_path string, file_bytes binary"
        )
    for name, content in INPUT_FILES.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)

    listing = list_files(
        spark,
        [root + entry for entry in ("in/", "in/named.txt", "in/a.csv", "nested", "i")],
        files_df,
    )
    assert listing.missing == (f"{root}i",)
    entries = {
        "a.csv": "a.csv",
        "named.txt": "named.txt",
        "_b [1] 100%.csv": "",
        "empty.csv": "",
        "c.xlsx": "",
    }
    expected_files = [
        (f"{root}in/{name}", f"{root}in/{entry}", len(INPUT_FILES[f"in/{name}"]))
        for name, entry in entries.items()
    ]
    assert_rows(
        listing.files.select("file_path", "input_entry", "size_bytes"), expected_files
    )

    scan = scan_rows(listing, {"id": "ID", "x.y": "x.y"})
    expected_rows = [
        ("a.csv", 1, "007", None),
        ("c.xlsx", 1, "9", None),
        ("named.txt", 1, "t", None),
    ]
    expected_rows += [
        ("_b [1] 100%.csv", 1, "3", "1"),
        ("_b [1] 100%.csv", 2, None, "5"),
    ]
    assert_rows(
        scan.data(), [(f"{root}in/{name}", *rest) for name, *rest in expected_rows]
    )
    assert_rows(
        scan.unreadable(), [(f"{root}in/empty.csv", "the file holds no record")]
    )
