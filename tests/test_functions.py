"""Tests for column functions, using fixed examples and comparisons with Python's standard library on generated values."""

import math
import random
import re
import struct
import unicodedata
from datetime import datetime
from functools import partial

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from pulcro import functions as fn
from pulcro.plans.dossiers import MAIL_CHARSETS
from pulcro.plans.tickets import DATE_COLUMNS
from pulcro.queries.values import (
    decode_mail_bodies,
    parse_dates_iso8601,
    parse_free_form_dates,
)
from tests.helpers import assert_rows, evaluate, load, write_tables


def generate_strings(fragments, count=4000, max_fragments=8):
    """Return None followed by `count` random strings, generated with a fixed seed for reproducibility."""
    rng = random.Random(1)
    return [
        None,
        *(
            "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
            for _ in range(count)
        ),
    ]


def check(spark, expression, cases, dtype=pa.string()):
    assert dict(zip(cases, evaluate(spark, expression, list(cases), dtype))) == cases


def check_against_reference(spark, expression, reference_fn, values, dtype=pa.string()):
    check(
        spark,
        expression,
        {value: None if value is None else reference_fn(value) for value in values},
        dtype,
    )


def test_missing_values(spark):
    check(
        spark,
        fn.is_missing,
        {" N/A\xa0": True, "": True, "\t": True, "n/A": False, "-": False, None: None},
    )


PATTERNS = [
    r"(\d+)",
    r"a\s*(\S+)",
    r"(?P<w>\w)(?P=w)",
    r"(a)?b",
    r"(a*)b",
    r"\b(\w+)\Z",
    r"([^\W\d]{,2})1",
    r"(a{)|b$",
    r"([]\s&[]+)",
    r"(\B.)(?#remark)",
    r"(\x41\040?\U000000e9?)",
    r"(?x) ( a [ ] ) # tail",
    r"(?<=a)(.)",
    r"([^\S\n])",
]


def test_pattern_examples(spark):
    check(
        spark,
        lambda c: fn.remove_pattern(c, r"nivel\s*\d+"),
        {"a NIVEL 2 b": "a b", " x\ty ": "x y", "nivel3": ""},
    )
    check(
        spark,
        lambda c: fn.regex_extract(c, r"(?P<kind>pc)-\d", "kind"),
        {"un Pc-1": "Pc", "nada": None},
    )
    int_cases = {"A-001": 1, "A- +7 ": 7} | dict.fromkeys(
        ["A-9223372036854775808", "A-1.5", "A-x", "B", None]
    )
    check(spark, lambda c: fn.regex_extract(c, "-(.+)", as_type="int"), int_cases)


@pytest.mark.parametrize(
    ("pattern", "group"),
    [("(", 1), ("a", 1), ("(a)", "b"), ("(a)?(?(1)b)", 1), ("(?a)(x)", 1)],
)
def test_invalid_patterns_fail_fast(spark, pattern, group):
    with pytest.raises(ValueError):
        fn.regex_extract("value", pattern, group)


@pytest.mark.parametrize(
    ("delimiter", "index"),
    [(">", 0), (">", 2), (">", -1), (">", -3), (".|", 1), ("\\", -2)],
)
def test_path_segments(spark, delimiter, index):
    paths = generate_strings(["a", "B c", " ", "\xa0", ">", ">", ".|", "\\"], count=600)

    def split_path(path):
        return [part.strip() for part in path.split(delimiter)]

    def get_segment(path):
        return (
            split_path(path)[index]
            if -len(split_path(path)) <= index < len(split_path(path))
            else None
        )

    def join_remaining_segments(path):
        return "$1".join(split_path(path)[index:]) if split_path(path)[index:] else None

    check_against_reference(
        spark, lambda c: fn.split_by(c, delimiter, index), get_segment, paths
    )
    check_against_reference(
        spark,
        lambda c: fn.split_by_rest(c, delimiter, index, "$1"),
        join_remaining_segments,
        paths,
    )


def test_to_float(spark):
    invalid_cases = dict.fromkeys(
        [
            "1d",
            "12f",
            "0x1A",
            "NaN",
            "inf",
            "1e999",
            "1,5",
            "$2",
            "",
            ".",
            "\xa01",
            None,
        ]
    )
    check(
        spark,
        fn.to_float,
        {".75": 0.75, " -1.5E2\n": -150.0, "5.": 5.0, "1e-999": 0.0} | invalid_cases,
    )


def test_timestamp_to_text_ignores_session_time_zone(spark):
    dst_gap_time = datetime(2025, 3, 9, 2, 30)
    timestamps = [
        dst_gap_time,
        dst_gap_time.replace(microsecond=120000),
        datetime(1700, 1, 1, 0, 0, 7, 1),
        None,
    ]
    timestamps += [datetime(1800, 1, 1, 0, 0, 7)]
    check_against_reference(
        spark,
        lambda c: fn.to_text(c, TimestampNTZType()),
        str,
        timestamps,
        pa.timestamp("us"),
    )


@pytest.mark.parametrize(
    "layout",
    [
        "%Y-%m-%d %H:%M",
        "%d-%b-%y",
        "%Y%m%dT%H%M%S.%f",
        "%A, %B %d %Y (%I:%M %p)",
        "%j/%Y 100%%",
        "%H.%M",
    ],
)
def test_parse_with_format_matches_strptime(spark, layout):
    rng = random.Random(3)
    texts = [
        datetime.fromtimestamp(rng.uniform(0, 3e9)).strftime(layout) for _ in range(300)
    ]
    check_against_reference(
        spark,
        lambda c: fn.parse_with_format(c, layout),
        lambda text: datetime.strptime(text, layout),
        texts,
    )


def test_parse_with_format_is_strict(spark):
    cases = {
        "5-JAN-69": datetime(1969, 1, 5),
        "29-feb-68": datetime(2068, 2, 29),
        "29-Feb-69": None,
        None: None,
    }
    cases |= dict.fromkeys(["1-Ene-20", "1-Jan-20 ", "1-Jan-2020"])
    check(spark, lambda c: fn.parse_with_format(c, "%d-%b-%y"), cases)
    offset_cases = {
        "10:00+05:30": datetime(1900, 1, 1, 4, 30),
        "10:00-0100": datetime(1900, 1, 1, 11),
        "10:00": None,
    }
    check(
        spark,
        lambda c: fn.parse_with_format(c, "%H:%M%z"),
        offset_cases | {"10:00Z": datetime(1900, 1, 1, 10)},
    )
    for invalid_format in ("%Q", "%d %d", "plain", "%"):
        with pytest.raises(ValueError):
            fn.parse_with_format("value", invalid_format)


def test_parse_free_form(spark):
    cases = {
        "2025-07-25 13:15:00 ": datetime(2025, 7, 25, 13, 15),
        "2025-07-25T13:15:07.123456789+02:00": datetime(2025, 7, 25, 11, 15, 7, 123456),
        "2025-07-25T13:15Z": datetime(2025, 7, 25, 13, 15),
        "Miércoles, 12 de marzo de 2025 a las 3:05 p. m.": datetime(2025, 3, 12, 15, 5),
        "Fri, 25 Jul 2025 23:30:00 -0500": datetime(2025, 7, 26, 4, 30),
        "July 4th, 2024 12 AM": datetime(2024, 7, 4),
        "17-May-30": datetime(2030, 5, 17),
        "25.07.25 9:05 h": datetime(2025, 7, 25, 9, 5),
        "5-7-2025": datetime(2025, 5, 7),
        "2025/07/05": datetime(2025, 7, 5),
        "20250705": datetime(2025, 7, 5),
        "dic 2024": datetime(2024, 12, 1),
        "12 de marzo": datetime(2025, 3, 12),
        "Dec 24": datetime(2024, 12, 24),
        "45487.5": datetime(2024, 7, 14, 12),
    }
    unparseable = [
        "pendiente",
        "########",
        "",
        None,
        "30 de febrero de 2025",
        "1 may 2025 25:00",
    ]
    unparseable += ["123", "9" * 30, "1 2 3 4"]
    reference_time = F.lit("2025-06-01").cast("timestamp_ntz")
    check(
        spark,
        partial(fn.parse_free_form, written_at=reference_time),
        cases | dict.fromkeys(unparseable),
    )
    check(
        spark,
        partial(fn.parse_free_form, day_first=True),
        {"5-7-2025": datetime(2025, 7, 5), "12 de marzo": None},
    )


def test_parse_free_form_does_not_raise_on_random_input(spark):
    fragments = [
        "1",
        "12",
        "31",
        "2025",
        "99999999999",
        *" -/:.,+",
        "t",
        "pm",
        "de",
        "mar",
        "z",
        "\n",
        "٣",
        "60",
    ]
    assert (
        len(evaluate(spark, fn.parse_free_form, generate_strings(fragments, 20000, 10)))
        == 20001
    )


@pytest.mark.parametrize(
    "charset", ["ascii", "latin-1", "cp1252", "koi8-r", "shift_jis", "utf-16"]
)
def test_restrict_charset(spark, charset):
    texts = generate_strings([*"a \x00\x81ñ€œłй印🔥]^\\", "ñ"], count=300)
    restrict = partial(fn.restrict_charset, charset=charset)
    check_against_reference(
        spark,
        restrict,
        lambda text: text.encode(charset, "ignore").decode(charset),
        texts,
    )


def test_decode_bytes_drops_only_malformed_sequences(spark):
    # The malformed byte sequences are synthetic.
    cases = {
        "UTF-16": {
            b"a\x00\x00\xd8b\x00c": "ab",
            b"\xfe\xff\x00a\xff\xfd": "a�",
            b"\xff\xfe\xff\xfe": "﻿",
            b"": "",
        },
        "utf-8": {b"\xef\xbb\xbfa\xffb\xe2\x82": "﻿ab", None: None},
        "cp1252": {b"\x80\x81": "€"},
        "koi8-r": {b"a": None},
    }
    for charset, payloads in cases.items():
        check(
            spark,
            partial(fn.decode_bytes, charset=F.lit(charset), accepted=MAIL_CHARSETS),
            payloads,
            pa.binary(),
        )


@pytest.mark.parametrize(
    "charset", ["utf-16", "utf-16-be", "utf-8", "latin-1", "cp1252", "shift_jis"]
)
def test_decode_bytes_matches_python_on_random_bytes(spark, charset):
    rng = random.Random(9)
    byte_pool = b"\x00\x00a\n\x80\x81\x8f\x90\x9f\xa0\xbf\xc2\xd8\xdc\xe0\xed\xef\xf0\xf4\xfe\xff"
    payloads = [
        bytes(rng.choices(byte_pool, k=rng.randrange(12))) for _ in range(5000)
    ] + [b"a\x00\xc3\xa9" * 200_000]
    decode = partial(fn.decode_bytes, charset=F.lit(charset), accepted=[charset])
    check(
        spark,
        decode,
        {payload: payload.decode(charset, "ignore") for payload in payloads},
        pa.binary(),
    )


def test_parse_free_form_dates_infers_day_order_and_year_from_export(
    spark, data_dir, tmp_path
):
    dates_by_export = {
        1: ("25/07/2025", "05-07-2025 1:15 p. m.", "3 de diciembre"),
        2: ("Jul 25, 2025", "05-07-2025", "2025-07-25T13:15:00-06:00"),
        3: ("45863", "pendiente", None),
    }
    rows = [
        {
            "export_id": export_id,
            "row_no": 1,
            "exported_at": datetime(2025, 8, 1),
            **dict(zip(DATE_COLUMNS.values(), values)),
        }
        for export_id, values in dates_by_export.items()
    ]
    assert_rows(
        parse_free_form_dates(
            spark, write_tables(tmp_path, data_dir, ticket_rows=rows)
        ),
        [
            (
                1,
                1,
                datetime(2025, 7, 25),
                datetime(2025, 7, 5, 13, 15),
                datetime(2024, 12, 3),
            ),
            (
                2,
                1,
                datetime(2025, 7, 25),
                datetime(2025, 5, 7),
                datetime(2025, 7, 25, 19, 15),
            ),
            (3, 1, datetime(2025, 7, 25), None, None),
        ],
    )


def test_parse_dates_iso8601(spark, data_dir, tmp_path):
    cases = {
        "\t 2025": (2025, 1, 1),
        "2025.7": (2025, 7, 1),
        "20250725": (2025, 7, 25),
        "2025 7 5 3:4 ": (2025, 7, 5, 3, 4),
        "2025/07/25T13": (2025, 7, 25, 13),
        "20250725 131501.123456789+0530": (2025, 7, 25, 7, 45, 1, 123456),
        "2261-12-31T23:00:00 -06": (2262, 1, 1, 5),
        "2025-03-09T02:30Z\n": (2025, 3, 9, 2, 30),
    }
    invalid_dates = "202507,2025-07-25 ,2025-07/25,2025-07T13,2025-07-25T1,2025-07-25t13:15,2025-07-25T24,20250229,2025-W30"
    cases |= dict.fromkeys(
        [
            *invalid_dates.split(","),
            "2025-07-25Z",
            "2025-07-25T13:15+24",
            "20250725T1360",
            "1677",
            None,
        ]
    )
    rows = [
        {"export_id": 1, "row_no": n, "fecha_de_cierre": text}
        for n, text in enumerate(cases)
    ]
    tables_dir = write_tables(
        tmp_path, data_dir, ticket_rows=rows[:1], partner_dates=rows
    )
    expected = [
        (1, n, None, parts and datetime(*parts), None)
        for n, parts in enumerate(cases.values())
    ]
    expected_with_source = [
        ("ticket_rows", *expected[0]),
        *(("partner_dates", *row) for row in expected),
    ]
    assert_rows(parse_dates_iso8601(spark, tables_dir), expected_with_source)


def test_decode_mail_bodies(spark, data_dir):
    def decode_body(payload, charset):
        charset = "utf-16" if charset is None else charset.lower()
        return (
            payload.decode(charset, "ignore")
            if payload is not None and charset in MAIL_CHARSETS
            else None
        )

    mails = load(data_dir, "mail_bodies")
    expected = [
        (mail["mail_id"], decode_body(mail["payload"], mail["charset_name"]))
        for mail in mails
    ]
    assert_rows(decode_mail_bodies(spark, data_dir), expected)
