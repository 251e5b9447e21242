"""Minimal examples of each transform and quality rule, referenced by name as in a spec."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pulcro import BUILT_IN, clean, parse_rules
from pulcro.operators.allowed import count_violations
from pulcro.operators.duplicates import count_duplicates
from tests.helpers import assert_rows, evaluate


@pytest.mark.parametrize(
    ("name", "params", "results"),
    [
        ("normalize_text", {}, {" Héllo  Wörld ": "hello world", "TeST": "test"}),
        (
            "remove_pattern",
            {"pattern": r"\d+"},
            {"abc123def": "abcdef", "XYZ456": "XYZ"},
        ),
        (
            "regex_extract",
            {"pattern": r"(\d+)"},
            {"foo123bar": "123", "no digits": None},
        ),
        (
            "regex_extract",
            {"pattern": r"(\d+)", "as_type": "int"},
            {"foo123bar": 123, "no digits": None},
        ),
        (
            "to_isoformat",
            {},
            {"2025-07-25 13:15": "2025-07-25 13:15:00", "invalid": None},
        ),
        ("trim", {}, {"  hello ": "hello"}),
        ("cast_type", {}, {"1": "1"}),
        ("cast_type", {"to": "int"}, {"1": 1}),
        ("cast_type", {"to": "float"}, {"1.5": 1.5}),
        (
            "strip_leading_zeros",
            {},
            {"00123": "123", "0456": "456", "abc": "abc", "0": "0"},
        ),
        ("split_by", {}, {"a>b>c>d": "a", "onlyone": "onlyone"}),
        ("split_by", {"index": 1}, {"a>b>c>d": "b", "onlyone": None}),
        ("split_by_rest", {}, {"a>b>c>d": "c > d", "onlyone": None}),
        (
            "split_by_rest",
            {"start_index": 1, "join_with": "|"},
            {"a>b>c>d": "b|c|d", "onlyone": None},
        ),
        ("reencode", {"to_enc": "ascii"}, {"año": "ao"}),
        ("reencode", {"to_enc": "no such set"}, {"año": "año"}),
    ],
)
def test_transforms(spark, name, params, results):
    step = BUILT_IN.step(name, **params)
    actual = evaluate(
        spark, lambda column: step.apply(F.col(column), StringType()), [*results, None]
    )
    assert actual == [*results.values(), None]


@pytest.fixture
def table(spark):
    return spark.createDataFrame(
        zip(range(6), [1, 1, 2, 3, 3, 3], range(10, 70, 10)), ["row", "key", "val"]
    )


def cleaned(df, **quality):
    rules = parse_rules(
        {
            "mappings": {"key": {"source": "key"}, "val": {"source": "val"}},
            "quality": quality,
        }
    )
    return clean(df, rules, row="row").drop("row")


@pytest.mark.parametrize(
    ("action", "rows"),
    [
        ("drop", [(1, 10), (2, 30), (3, 40)]),
        ("keep_latest", [(1, 20), (2, 30), (3, 60)]),
        (
            "mark",
            [
                (1, 10, False),
                (1, 20, True),
                (2, 30, False),
                (3, 40, False),
                (3, 50, True),
                (3, 60, True),
            ],
        ),
    ],
)
def test_duplicate_actions(table, action, rows):
    assert_rows(
        cleaned(table, duplicates={"key": "key", "action": action, "latest_by": "val"}),
        rows,
    )
    assert_rows(count_duplicates(table, [], "key"), [(3,)])


def test_allowed_values(table):
    assert_rows(
        cleaned(table, allowed_values={"key": [1, 3]}).where("key = 'otro'"),
        [("otro", 30)],
    )
    assert_rows(count_violations(table, {"key": [1, 3]}), [(1,)])
