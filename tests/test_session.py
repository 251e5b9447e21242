"""Tests for the lifecycle of materialized DataFrames in the staging directory."""

import pytest

from pulcro.hadoop import HadoopFileSystem
from pulcro.operators.graph import connected_components
from pulcro.session import (
    get_staging_dir,
    materialize,
    materialize_result,
    temporary_materializations,
)
from tests.helpers import assert_rows


def list_stashes(spark):
    return {
        name
        for name in HadoopFileSystem(spark).names(get_staging_dir(spark))
        if name.startswith("stash-")
    }


def test_job_cleans_up_intermediates_and_keeps_input_and_result(spark):
    edges_df = materialize(spark.range(40).selectExpr("id AS node", "id + 1 AS target"))
    before = list_stashes(spark)
    components_df = connected_components(links=edges_df)
    after = list_stashes(spark)
    assert before < after and len(after - before) == 1
    assert_rows(components_df, [(node, 0) for node in range(41)])


def test_nested_result_is_cleaned_up_when_outer_scope_exits(spark):
    before = list_stashes(spark)
    with temporary_materializations():
        assert materialize_result(materialize)(spark.range(3)).count() == 3
    assert list_stashes(spark) == before


def test_failed_job_cleans_up_without_affecting_later_materializations(spark):
    @materialize_result
    def failing_job():
        materialize(spark.range(3))
        raise KeyError

    before = list_stashes(spark)
    with pytest.raises(KeyError):
        failing_job()
    assert list_stashes(spark) == before
    assert materialize(spark.range(3)).count() == 3
