"""Tests for parsing specs and applying their cleaning rules to DataFrames."""

from datetime import datetime

import pytest
import yaml
from pyspark.sql import functions as F

from pulcro.functions.registry import BUILT_IN
from pulcro.operators.mapping import map_fields
from pulcro.plans.cleaning import clean
from pulcro.plans.folder import parse_and_validate_spec
from pulcro.plans.spec import Output, SpecError, parse_rules, parse_spec
from pulcro.plans.tickets import STANDARD_RULES
from tests.helpers import assert_rows, get_physical_plan

VALID_SPEC = {"input_files": ["in"], "output": {}, "mappings": {"a": {"source": "A"}}}


def make_spec_with_transform(**step):
    return VALID_SPEC | {"mappings": {"a": {"source": "A", "transforms": [step]}}}


def parse_yaml_rules(rules_yaml, registry=BUILT_IN):
    return parse_rules(yaml.safe_load(rules_yaml), registry)


def test_output_defaults():
    assert parse_spec(VALID_SPEC).output == Output(
        dir=None, format="xlsx", suffix="_clean", sheet_name="Sheet1"
    )


@pytest.mark.parametrize(
    "spec",
    [
        "mappings: [unclosed",
        "just text",
        "",
        VALID_SPEC | {"input_files": []},
        VALID_SPEC | {"output": None},
        VALID_SPEC | {"mappings": {}},
        VALID_SPEC | {"mappings": {"a": {}}},
        VALID_SPEC | {"quality": {"allowed_values": {"a": "not a list"}}},
        make_spec_with_transform(name="shout"),
        make_spec_with_transform(name="trim", loudly=True),
        make_spec_with_transform(name="trim", text="given twice"),
        make_spec_with_transform(name="remove_pattern"),
        make_spec_with_transform(name="remove_pattern", pattern="("),
        make_spec_with_transform(name="regex_extract", pattern="(a)", group=2),
        make_spec_with_transform(name="to_datetime", format="%Q"),
        make_spec_with_transform(name="split_by", index="first"),
        make_spec_with_transform(name="split_by_rest", join_with=5),
        make_spec_with_transform(name="normalize_text", lowercase="no"),
        make_spec_with_transform(name="remove_pattern", pattern="a{99999999999}"),
        VALID_SPEC | {"output": {"sheet_name": "a/b"}},
        VALID_SPEC | {"output": {"sheet_name": "x" * 32}},
    ],
)
def test_invalid_specs_are_rejected(spark, spec):
    with pytest.raises(SpecError):
        parse_and_validate_spec(spark, spec)


@pytest.mark.parametrize(
    "rule",
    [
        {"key": "b", "action": "drop"},
        {"key": "a", "action": "shred"},
        {"key": "a", "action": "keep_latest"},
    ],
)
def test_invalid_deduplication_rules_are_logged_and_ignored(rule, caplog):
    assert (
        parse_spec(VALID_SPEC | {"quality": {"duplicates": rule}}).rules.duplicates
        is None
    )
    assert "does nothing" in caplog.text


def test_transform_chains_resolve_source_columns_of_any_type_by_exact_name(spark):
    raw_df = spark.createDataFrame(
        [
            ("  Sala Ñ 12 ", 7.0, datetime(2025, 3, 9, 2, 30), "año".encode("utf-16")),
            (None, float("nan"), None, None),
        ],
        "`a.b` string, n double, at timestamp_ntz, bytes binary",
    )
    rules = parse_yaml_rules(r"""
        mappings:
          a.b: {source: a.b, transforms: [{name: normalize_text}, {name: remove_pattern, pattern: '\d+'}]}
          room:
            source: a.b
            transforms: [{name: regex_extract, pattern: '(\d+)', as_type: int}, {name: cast_type, to: float}]
          wrong_case: {source: A.B, transforms: [{name: trim}]}
          digits: {source: n, transforms: [{name: strip_leading_zeros}]}
          n: {source: n, transforms: [{name: cast_type, to: money}]}
          day: {source: at, transforms: [{name: to_datetime, format: '%Y'}, {name: to_isoformat}]}
          word: {source: bytes, transforms: [{name: reencode, to_enc: ascii}]}
    """)
    expected = [
        ("sala n", 12.0, None, "7", 7.0, "2025-03-09 02:30:00", "ao"),
        (None,) * 7,
    ]
    assert_rows(map_fields(raw_df, rules.fields), expected)


def test_custom_transforms_do_not_modify_built_in_registry(spark):
    registry = BUILT_IN.with_transform(
        "repeat", lambda value, *, times=2: F.repeat(value, times)
    )
    rules_yaml = "mappings: {out: {source: a, transforms: [{name: trim}, {name: repeat, times: 3}]}}"
    assert_rows(
        map_fields(
            spark.createDataFrame([(" ab ",)], ["a"]),
            parse_yaml_rules(rules_yaml, registry).fields,
        ),
        [("ababab",)],
    )
    with pytest.raises(SpecError, match="unknown transform"):
        parse_yaml_rules(rules_yaml)
    with pytest.raises(ValueError, match="twice"):
        registry.step("repeat", twice=True)
    with pytest.raises(ValueError, match="already registered"):
        registry.with_transform("trim", F.trim)


def test_date_format_is_inferred_from_first_date_in_each_file(spark):
    dates_by_file = {
        "month first": {
            "": None,
            "05/07/2025": (2025, 5, 7),
            "25/07/2025": None,
            "5/8/2025": (2025, 5, 8),
        },
        "day first": {"25/07/2025": (2025, 7, 25), "05/07/2025": (2025, 7, 5)}
        | {"7/25/2025": None, "1/1/2025 1:00": None},
        "iso": {
            "2025-1-1T1:00": (2025, 1, 1, 1),
            "2025-1-1 1:00": None,
            "2025-01-02T03:04": (2025, 1, 2, 3, 4),
        },
        "undecided": {
            " ": None,
            "25/07/2025": (2025, 7, 25),
            "05/07/2025": (2025, 5, 7),
            "2025-1-1": (2025, 1, 1),
        },
    }
    cases = [
        (file, row, *case)
        for file, dates in dates_by_file.items()
        for row, case in enumerate(dates.items())
    ]
    raw_df = spark.createDataFrame(
        [case[:3] for case in reversed(cases)], "file string, row long, text string"
    )
    rules = parse_yaml_rules(
        "mappings: {at: {source: text, transforms: [{name: to_datetime}]}}"
    )
    expected = [
        (file, row, parts and datetime(*parts)) for file, row, _, parts in cases
    ]
    assert_rows(clean(raw_df, rules, scope=["file"], row="row"), expected)
    assert_rows(
        clean(raw_df.where("file = 'iso'"), rules, row="row"),
        [e[1:] for e in expected if e[0] == "iso"],
    )


@pytest.mark.parametrize(
    ("settings", "dates"),
    [
        (
            "format: free-form, day_first: true",
            {"05-07-2025": (2025, 7, 5), "7/25/2025 1:15 PM": (2025, 7, 25, 13, 15)},
        ),
        ("day_first: true", {"05/07/2025": (2025, 7, 5), "2025-07-06": (2025, 7, 6)}),
        (
            "format: ISO8601",
            {
                "2025-07-25T13:15:00Z": (2025, 7, 25, 13, 15),
                "2025-07-25 13:15:01.1234567-06:00": (2025, 7, 25, 19, 15, 1, 123456),
                "20250725T1315": (2025, 7, 25, 13, 15),
                "2025-07": (2025, 7, 1),
                **dict.fromkeys(
                    [
                        "2025-02-30",
                        "2025-07-25T25:00",
                        "25/07/2025",
                        "0001-01-01",
                        "",
                        None,
                    ]
                ),
            },
        ),
    ],
)
def test_date_settings(spark, settings, dates):
    rules = parse_yaml_rules(
        "mappings: {at: {source: text, transforms: [{name: to_datetime, %s}]}}"
        % settings
    )
    parsed_df = map_fields(
        spark.createDataFrame(zip(dates), "text string"), rules.fields, keep=["text"]
    )
    assert_rows(
        parsed_df, [(text, parts and datetime(*parts)) for text, parts in dates.items()]
    )


@pytest.fixture
def export(spark):
    rows = [
        (
            "007",
            "Soporte Técnico Nivel 1",
            "Abierto",
            "2025-07-01 09:00:00",
            "TI > Redes",
        ),
        (
            "7",
            "REDES NIVEL2",
            "En revisión",
            "2025-07-02 09:00:00",
            "TI>Accesos > Contraseña > Restablecer>Vía portal",
        ),
        ("INC-08", "Atención", "CERRADO", "sin fecha", "TI>Impresión>"),
        ("INC-08", "Atención", "Abierto", "2025-07-03 09:00:00", "TI"),
        (None, "Mesa nivel 03 Bogotá", None, "2025-07-05 09:00:00", None),
        (None, None, "En Espera", "2025-07-04 09:00:00", "TI"),
    ]
    headers = ["row", "ID", "Mesa de ayuda", "Estado", "Fecha de creación", "Categoría"]
    return spark.createDataFrame(
        [(row, *values) for row, values in enumerate(rows)], headers
    )


def test_clean_with_standard_rules(export):
    cleaned_df = clean(export, STANDARD_RULES, row="row", position="at")
    assert_rows(
        cleaned_df.select(
            "at",
            "row",
            "id",
            "mesa_de_ayuda",
            "nivel",
            "estado",
            "fecha_creacion",
            "subcategoria",
            "accion",
        ),
        [
            (
                1,
                1,
                "7",
                "redes",
                2,
                "otro",
                "2025-07-02 09:00:00",
                "contrasena",
                "restablecer > via portal",
            ),
            (2, 4, None, "mesa bogota", 3, None, "2025-07-05 09:00:00", None, None),
            (3, 2, "INC-08", "atencion", None, "cerrado", None, "", None),
        ],
    )
    assert "Python" not in get_physical_plan(cleaned_df)


def test_legacy_rules_leave_extra_whitespace(export):
    help_desks_df = clean(export, STANDARD_RULES.legacy(), row="row").select(
        "mesa_de_ayuda"
    )
    assert_rows(help_desks_df, [("redes ",), ("mesa  bogota",), ("atencion",)])


def test_schema_and_null_handling_are_opt_in(spark):
    raw_df = spark.createDataFrame(
        [(1, "4.0", "2025-01-02", " N/A "), (2, "x", "x", "-")], ["row", "n", "d", "s"]
    )
    rules = parse_yaml_rules("""
        mappings: {n: {source: n}, d: {source: d}, s: {source: s}}
        schema: {n: int, d: datetime, s: string}
        quality: {null_handling: {fill_with_null: true}}
    """)
    assert_rows(clean(raw_df, rules, row="row"), raw_df.collect())
    assert_rows(
        clean(raw_df, rules.typed(), row="row"),
        [(1, 4, datetime(2025, 1, 2), None), (2, None, None, "-")],
    )
