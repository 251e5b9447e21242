"""Compare DataFrame operators with brute-force results on skewed data (one key has at least a third of the rows)."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from pulcro.operators import allowed, duplicates, graph, ordering
from pulcro.operators.cells import unpivot_to_text_cells
from pulcro.operators.lookup import join_lookup
from pulcro.operators.quantiles import exact_percentiles
from pulcro.operators.similarity import generate_candidate_pairs
from pulcro.settings import BROADCAST_BYTES, ROWS_PER_SALT
from tests.helpers import assert_rows, get_physical_plan, collect_sorted_rows

rng = random.Random(4)
SKEWED_ROWS = [
    (
        rng.choice(["hot", "hot", None, "", f"k{rng.randrange(300)}"]),
        row,
        rng.choice([None, *range(9)]),
    )
    for row in rng.sample(range(9000), 3000)
]


@pytest.fixture
def skewed(spark, many_partitions):
    return spark.createDataFrame(SKEWED_ROWS, "key string, row long, value long")


@pytest.fixture(params=["broadcast", "shuffle"])
def join_mode(request, configure):
    if request.param == "shuffle":
        configure(BROADCAST_BYTES.key, 0)
        configure(ROWS_PER_SALT.key, 20)
        configure("spark.sql.autoBroadcastJoinThreshold", -1)
    return request.param


def groups(sort_key=lambda row: row[1]):
    by_key = defaultdict(list)
    for row in sorted(SKEWED_ROWS, key=sort_key):
        by_key[row[0]].append(row)
    return by_key.values()


def nulls_last(row):
    return row[2] is None, row[2] or 0, row[1]


def max_partition_size(df):
    return max(
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    )


def test_join_lookup_spreads_hot_key_across_partitions(skewed, join_mode):
    joined_df = join_lookup(
        skewed,
        skewed.groupBy("key").count(),
        ["key"],
        weight="count",
        spread_by=["row"],
    )
    assert_rows(joined_df, [(*row, len(group)) for group in groups() for row in group])
    assert ("SortMergeJoin" in get_physical_plan(joined_df)) == (join_mode == "shuffle")
    assert max_partition_size(joined_df) < len(SKEWED_ROWS) / 4


def test_add_row_numbers(skewed, join_mode):
    order_by = duplicates.latest_record_order("value", "row")
    numbered_df = ordering.add_row_numbers(skewed, ["key"], order_by, "n")
    assert_rows(
        numbered_df,
        [(*row, n) for group in groups(nulls_last) for n, row in enumerate(group, 1)],
    )
    assert max_partition_size(numbered_df) < len(SKEWED_ROWS) / 4
    actual_order = [
        (row.key is not None, row.key or "", row.n) for row in numbered_df.collect()
    ]
    assert actual_order == sorted(actual_order)
    expected_global = [
        (*row, n) for n, row in enumerate(sorted(SKEWED_ROWS, key=nulls_last), 1)
    ]
    assert_rows(ordering.add_row_numbers(skewed, [], order_by, "n"), expected_global)


def test_neighbours_and_positions_span_partition_boundaries(skewed):
    result = (
        ordering.OrderedGroups.of(skewed, ["key"], ["row"])
        .apply(lambda df: df.where("row NOT BETWEEN 2000 AND 6500"))
        .with_neighbour("before", F.expr("IF(row % 500 < 3, row, NULL)"))
        .with_neighbour("after", "value", following=True)
        .with_position("n")
    )
    expected = []
    for group in groups():
        group = [row for row in group if not 2000 <= row[1] <= 6500]
        for i, row in enumerate(group):
            before = next((r[1] for r in reversed(group[:i]) if r[1] % 500 < 3), None)
            expected.append(
                (
                    row[1],
                    before,
                    next((r[2] for r in group[i + 1 :] if r[2] is not None), None),
                    i + 1,
                )
            )
    assert_rows(result.rows.select("row", "before", "after", "n"), expected)


def test_chained_windows_keep_partitions_balanced_and_sorted(skewed):
    ordered = (
        ordering.OrderedGroups.of(skewed, ["key"], ["row"])
        .with_neighbour("before", "value")
        .with_position("n")
    )
    rows = ordered.rows.select(
        F.spark_partition_id().alias("task"), "key", "row", "before", "n"
    ).collect()
    assert max(Counter(row.task for row in rows).values()) < len(SKEWED_ROWS) / 5
    actual_order = [(row.key is not None, row.key or "", row.n) for row in rows]
    assert actual_order == sorted(actual_order)


def test_exact_percentiles(skewed):
    expected = []
    for group in groups():
        if values := sorted(row[2] for row in group if row[2] is not None):
            expected.append(
                (
                    group[0][0],
                    *(
                        values[-(-len(values) * percentile // 100) - 1]
                        for percentile in (50, 90)
                    ),
                )
            )
    assert_rows(
        exact_percentiles(skewed, ["key"], "value", "row", {"p50": 50, "p90": 90}),
        expected,
    )


def test_duplicate_actions(skewed, join_mode):
    assert_rows(
        duplicates.keep_first(skewed, ["key"], "row"), [group[0] for group in groups()]
    )
    assert_rows(
        duplicates.keep_latest(skewed, ["key"], "value", "row"),
        [group[-1] for group in groups(nulls_last)],
    )
    expected_nulls_first = [
        group[-1]
        for group in groups(lambda row: (row[2] is not None, row[2] or 0, row[1]))
    ]
    assert_rows(
        duplicates.keep_latest(skewed, ["key"], "value", "row", nulls_win=False),
        expected_nulls_first,
    )
    expected_marked = [
        (*row, i > 0) for group in groups() for i, row in enumerate(group)
    ]
    assert_rows(duplicates.mark_duplicates(skewed, ["key"], "row"), expected_marked)
    assert_rows(
        duplicates.count_duplicates(skewed, [], "key"),
        [(len(SKEWED_ROWS) - len(groups()),)],
    )


def test_keep_first_partially_deduplicates_before_shuffle(skewed):
    after_shuffle, _, before_shuffle = get_physical_plan(
        duplicates.keep_first(skewed, ["key"], "row")
    ).partition("Exchange")
    assert (
        "WindowGroupLimit" in before_shuffle
        and "Exchange" not in after_shuffle + before_shuffle
    )


def test_allowed_values_match_only_compatible_types(spark):
    df = spark.createDataFrame(
        [
            ("a", 1, datetime(2025, 1, 1)),
            ("A", 2, datetime(2025, 1, 2)),
            ("1", None, None),
            (None, 3, None),
        ],
        "text string, number long, day timestamp_ntz",
    )
    allowed_values = {
        "text": ["a", 1, None],
        "number": [1.0, "2", 3],
        "day": [date(2025, 1, 1)],
        "absent": [],
    }
    expected = [
        ("a", "1", "2025-01-01 00:00:00"),
        ("otro", "otro", "otro"),
        ("otro", None, None),
        (None, "3", None),
    ]
    assert_rows(allowed.enforce_allowed(df, allowed_values), expected)
    assert_rows(allowed.count_violations(df, allowed_values), [(4,)])
    assert_rows(allowed.count_violations(df, {"text": []}), [(3,)])


def test_null_only_allowlist_rejects_all_non_null_values(spark, join_mode):
    df = spark.createDataFrame(
        [("x", "x", "x"), (None, "y", None)], "a string, b string, c string"
    )
    allowed_df = spark.createDataFrame(
        [("a", None), ("b", "x"), ("b", "x")], "field_name string, allowed_value string"
    )
    flagged_df = allowed.flag_disallowed_values(df, allowed_df, ["a", "b", "c"]).select(
        "b", "a_rejected", "b_rejected", "c_rejected"
    )
    assert_rows(flagged_df, [("x", True, False, False), ("y", False, True, False)])


def test_text_cells_are_never_null(spark):
    df = spark.createDataFrame(
        [(1, None, float("nan"), "")],
        "id long, `at.utc` timestamp_ntz, x double, s string",
    )
    assert_rows(
        unpivot_to_text_cells(df, ["id"]),
        [(1, "at.utc", 1, "NaT"), (1, "x", 2, "nan"), (1, "s", 3, "")],
    )


def test_resolve_roots_handles_chains_stars_and_cycles(spark):
    edges = {n: n + 1 for n in range(300)} | {n: 150 for n in range(1000, 1500)}
    edges |= {2000 + n: 2000 + (n + 1) % 16 for n in range(16)} | {
        3000: 3001,
        3001: 2003,
        4000: 4000,
    }

    def find_root(node):
        for hops in range(len(edges)):
            if node not in edges:
                return node, hops
            node = edges[node]
        return None, None

    edges_df = spark.createDataFrame(edges.items(), "node long, target long")
    assert_rows(
        graph.resolve_roots(edges_df), [(node, *find_root(node)) for node in edges]
    )


def test_connected_components(spark):
    path = rng.sample(range(1000), 120)
    edges = [
        *zip(path, path[1:]),
        *((n, 1999) for n in range(1000, 1200)),
        (5000, 5001),
        (5001, 5000),
        (6000, 6000),
    ]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2300, 2400)) for _ in range(150)
    ]
    component_by_node = {}
    for a, b in edges:
        if a != b:
            merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
            component_by_node |= dict.fromkeys(merged, merged)
    edges_df = spark.createDataFrame(edges, "node long, target long")
    assert_rows(
        graph.connected_components(edges_df),
        [(node, min(component)) for node, component in component_by_node.items()],
    )
    assert graph.connected_components(edges_df.limit(0)).isEmpty()


def test_candidate_pairs_stay_bounded_with_long_common_prefix(spark):
    names_df = spark.range(20_000).selectExpr(
        "'mesa de ayuda sucursal ' || right(conv(xxhash64(id), 10, 36), 7) AS text"
    )
    assert (
        generate_candidate_pairs(names_df, names_df.toDF("target")).count()
        < 100 * 20_000
    )


def test_merge_fields_and_conflicts(spark):
    df = spark.createDataFrame(
        [
            ("t", 1, "old", 5),
            ("t", 2, "", None),
            ("t", 3, "", 7),
            ("u", 1, None, 1),
            ("u", 2, None, 1),
        ],
        "key string, version long, a string, b long",
    )
    merged_df = duplicates.merge_fields(df, "key", ["a", "b"], ["version"])
    assert_rows(merged_df, [("t", "old", 7, 3, 1), ("u", None, 1, 2, 0)])
    conflicts_df = duplicates.find_field_conflicts(
        df.where("version > 1 OR key = 'u'"), ["key"], ["b", "a"]
    )
    assert collect_sorted_rows(conflicts_df) == [("t", 2, 2, "b"), ("u", 2, 1, None)]
