"""Physical plan tests for column pruning, predicate pushdown, shuffles and Python UDF usage."""

import re
from types import SimpleNamespace

import pytest

from pulcro.operators import graph
from pulcro.plans.tickets import get_current_tickets
from pulcro.queries import tickets, tickets_sql, tokens, values
from pulcro.session import get_staging_dir, ensure_min_partitions, materialize
from pulcro.settings import ROWS_PER_SALT
from pulcro.sources.listing import list_files
from pulcro.sources.tables import read_table
from pulcro.streaming.tickets import quality_by_day
from tests.helpers import assert_matches_sql, get_physical_plan


def get_shuffle_types(df):
    return re.findall(r" Exchange (\w+)", get_physical_plan(df))


def get_scanned_columns(df):
    return [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(df))
    ]


@pytest.fixture(autouse=True)
def full_plans(configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)


def test_clean_tickets_uses_one_shuffle_and_no_python_udfs(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(tickets, "store_exports", lambda cleaned, path: cleaned)
    cleaned_df = tickets.clean_tickets(spark, data_dir)
    assert get_shuffle_types(cleaned_df) == [
        "hashpartitioning"
    ] and "Python" not in get_physical_plan(cleaned_df)

    after_shuffle, _, before_shuffle = get_physical_plan(cleaned_df).partition(
        " Exchange hashpartitioning"
    )
    assert (
        "lower(" in after_shuffle
        and "lower(" not in before_shuffle
        and "FileScan" in before_shuffle
    )


def test_salting_splits_large_exports_without_changing_results(
    spark, data_dir, configure, many_partitions
):
    configure(ROWS_PER_SALT.key, 500)
    cleaned_df = tickets.clean_tickets(spark, data_dir)
    assert_matches_sql(cleaned_df, tickets_sql.CLEANED_TICKETS_SQL, data_dir)
    file_counts_df = (
        cleaned_df.selectExpr("export_id", "input_file_name()")
        .distinct()
        .groupBy("export_id")
        .count()
    )
    assert file_counts_df.selectExpr("median(count) = 1 AND max(count) > 2").first()[0]


def test_quality_by_day_aggregates_before_joining_exports(spark, data_dir, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_physical_plan(
        quality_by_day(
            *(
                read_table(spark, data_dir, name)
                for name in ("ticket_rows", "ticket_exports")
            )
        )
    )
    assert (
        re.search(r"(?s)SortMergeJoin.*partial_count.*ticket_rows", plan)
        and "Broadcast" not in plan
    )


def test_current_tickets_scans_only_required_columns(spark, data_dir):
    statuses_df = get_current_tickets(
        read_table(spark, data_dir, "ticket_rows"), ["estado"]
    )
    assert get_scanned_columns(statuses_df) == [
        ["export_id", "row_no", "exported_at", "id", "estado"]
    ]
    assert "Not(EqualTo(id,))" in get_physical_plan(statuses_df)


def test_list_files_prunes_content_column_and_pushes_down_path_filter(spark, data_dir):
    paths_df = list_files(
        spark, ["tiempos"], read_table(spark, data_dir, "source_files")
    ).files.select("file_path")
    assert get_scanned_columns(paths_df) == [
        ["file_path"]
    ] and "StringStartsWith(file_path,tiempos)" in get_physical_plan(paths_df)


@pytest.mark.parametrize(
    "query",
    [tokens.count_note_tokens, tokens.costliest_tickets, tokens.export_token_costs],
)
def test_text_is_tokenized_once_for_all_models(spark, data_dir, query):
    plan = get_physical_plan(query(spark, data_dir))
    assert (
        plan.count("ArrowEvalPython") == 1
        and "NestedLoop" not in plan
        and "Cartesian" not in plan
    )


@pytest.mark.parametrize(
    "query",
    [
        values.normalize_notes,
        values.restrict_note_charsets,
        values.decode_mail_bodies,
        values.parse_dates_mixed,
    ],
)
def test_transforms_use_no_python_udfs(spark, data_dir, query):
    assert "Python" not in get_physical_plan(query(spark, data_dir))


def test_ensure_min_partitions_skips_shuffle_with_enough_partitions(spark):
    assert (
        get_shuffle_types(
            ensure_min_partitions(
                spark.range(10, numPartitions=spark.sparkContext.defaultParallelism)
            )
        )
        == []
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_staging_dir_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_staging_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_aqe_applies_skew_join_to_high_degree_node(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 1000)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1000)
    star_df = spark.range(1, 20_000, numPartitions=8).selectExpr(
        "id AS node", "0L AS target"
    )
    paths_df = materialize(star_df.selectExpr("*", "1L AS hops", "false AS ended"))
    jumped_df = graph._jump_pointers(paths_df, paths_df.limit(0).unionByName(paths_df))
    assert len(jumped_df.collect()) == 19_999
    assert get_physical_plan(jumped_df).count("SortMergeJoin(skew=true)") == 3

    contracted_df = graph._contract_nodes(
        paths_df, "target", materialize(star_df.selectExpr("node", "target AS root"))
    )
    assert len(
        contracted_df.collect()
    ) == 19_999 and "SortMergeJoin(skew=true)" in get_physical_plan(contracted_df)
