import random
from datetime import datetime, timedelta

from pulcro.llm.url_lists import flag_blocked_captures, build_validity_intervals
from pulcro.llm.urls import url_host, url_segments
from pulcro.settings import BROADCAST_BYTES, ROWS_PER_SALT
from tests.helpers import assert_rows, evaluate, get_physical_plan
from tests.llm.samples import make_df, with_conflicting_columns

CHANGES_SCHEMA = (
    "list_name string, pattern string, action string, changed_at timestamp_ntz"
)
CAPTURES_SCHEMA = "n int, url string, fetched_at timestamp_ntz"


def day(offset):
    return datetime(2025, 1, 1) + timedelta(days=offset)


def test_url_host_extracts_normalized_host(spark):
    hosts = {
        "HTTPS://User:pw@WWW.Example.com.:8080/a?b#c": "www.example.com",
        " example.com/path": "example.com",
        "//example.com?x=a@other.test": "example.com",
        "http://good.test@evil.test/": "evil.test",
        r"http://evil.test\@good.test/": "evil.test",
        "http://%45vil%2etest/": "evil.test",
        "http://[::1]:80/": "[::1]",
        "/only/a/path": None,
        "": None,
        None: None,
    }
    assert evaluate(spark, url_host, list(hosts)) == list(hosts.values())


def test_url_segments_normalizes_paths(spark):
    paths = {
        "/a//b/?c/../d": ["a", "b"],
        "/docs/./old/../../admin": ["admin"],
        "/../../a/%2E%2e/b/...": ["b", "..."],
        "/a//../b": ["a", "b"],
        r"\a\b": ["a", "b"],
        "/%61dmin/caf%C3%A9/c++%20": ["admin", "café", "c++ "],
        "/a%2fb/100%/%zz%41/%E9/%61": ["a%2Fb", "100%", "%zzA", "%E9", "a"],
        "/a/.." * 20_000 + "/b": ["b"],
        "": [],
    }
    urls = [f"http://example.test{path}" for path in paths]
    assert evaluate(spark, url_segments, [*urls, None]) == [*paths.values(), None]


def test_builds_validity_intervals_from_change_log(spark):
    history = [
        ("remove", 0),
        ("add", 1),
        ("add", 1),
        ("add", 2),
        ("remove", 3),
        ("remove", 4),
        ("add", 5),
    ]
    history += [("remove", 5), ("add", 6)]
    changes = [("spam", "*.Bad.test", action, day(n)) for action, n in history] + [
        ("spam", "http://bad.test/a//b/", "add", day(0)),
        (None, "x.test", "add", day(0)),
        ("spam", None, "add", day(0)),
        ("spam", "x.test", None, day(0)),
        ("spam", "x.test", "rename", day(0)),
        ("spam", "x.test", "add", None),
    ]
    assert_rows(
        build_validity_intervals(
            with_conflicting_columns(
                make_df(spark, changes, CHANGES_SCHEMA), "domain", "active"
            )
        ),
        [
            ("spam", "bad.test", "", day(1), day(3)),
            ("spam", "bad.test", "", day(6), None),
            ("spam", "bad.test", "a/b", day(0), None),
        ],
    )


def test_boundaries_precedence_and_edge_case_captures(spark):
    changes = [
        ("spam", "bad.test", "add", day(1)),
        ("spam", "bad.test", "remove", day(5)),
        ("ok", "bad.test/docs", "add", day(2)),
        ("ok", "both.test", "add", day(0)),
        ("spam", "both.test", "add", day(0)),
    ]
    cases = [
        ("http://bad.test/", day(0), False, None),
        ("http://bad.test/", day(1), True, "bad.test"),
        ("http://bad.test/", day(1), True, "bad.test"),
        ("http://bad.test/", day(5), False, None),
        ("http://a.b.BAD.test:81/docs", day(1), True, "bad.test"),
        ("http://a.bad.test/docs/x?y", day(2), False, "bad.test/docs"),
        ("http://bad.test/docsx", day(2), True, "bad.test"),
        ("http://bad.test/docs/../shop", day(2), True, "bad.test"),
        ("http://b%61d.test/%64ocs", day(2), False, "bad.test/docs"),
        ("http://notbad.test/", day(2), False, None),
        ("http://both.test/", day(2), False, "both.test"),
        (
            "http://" + "a." * 50_000 + "bad.test" + "/b" * 50_000,
            day(2),
            True,
            "bad.test",
        ),
        ("http://bad.test/", None, False, None),
        (None, day(2), False, None),
        ("", day(2), False, None),
    ]
    captures = with_conflicting_columns(
        make_df(
            spark, [(n, *case[:2]) for n, case in enumerate(cases)], CAPTURES_SCHEMA
        ),
        "blocked",
        "at",
    )
    flagged_df = flag_blocked_captures(
        captures,
        build_validity_intervals(make_df(spark, changes, CHANGES_SCHEMA)),
        ["ok"],
    )
    assert_rows(flagged_df.select("url", "fetched_at", "blocked", "pattern"), cases)
    assert "Python" not in get_physical_plan(flagged_df)


def test_skewed_host_with_long_history_matches_change_log_replay(
    spark, configure, many_partitions
):
    configure(BROADCAST_BYTES.key, 0)
    configure(ROWS_PER_SALT.key, 100)
    rng = random.Random(5)
    hosts = ["hot.test"] * 4 + ["a.test", "b.test", "c.test"]
    changes = [
        ("spam", rng.choice(hosts), rng.choice(["add", "remove"]), day(n))
        for n in range(0, 400, 7)
    ]
    captures = [
        (n, f"http://{rng.choice(hosts)}/{n}", day(rng.randrange(-5, 410)))
        for n in range(2000)
    ]

    def is_blocked(url, fetched_at):
        actions = [
            action
            for _, host, action, changed_at in changes
            if f"//{host}/" in url and changed_at <= fetched_at
        ]
        return actions[-1:] == ["add"]

    flagged_df = flag_blocked_captures(
        make_df(spark, captures, CAPTURES_SCHEMA),
        build_validity_intervals(make_df(spark, changes, CHANGES_SCHEMA)),
    )
    assert_rows(
        flagged_df.select("n", "blocked"),
        [(n, is_blocked(url, fetched_at)) for n, url, fetched_at in captures],
    )


def test_empty_changes_and_empty_captures(spark):
    intervals = build_validity_intervals(make_df(spark, [], CHANGES_SCHEMA))
    captures = make_df(spark, [(1, "http://a.test/", day(0))], CAPTURES_SCHEMA)
    assert_rows(
        flag_blocked_captures(captures, intervals).select("n", "blocked", "list_name"),
        [(1, False, None)],
    )
    assert flag_blocked_captures(captures.limit(0), intervals).collect() == []
