"""Approximate queries over the raw exports. Each makes a single pass and shuffles only fixed-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulcro.functions import (
    empty_to_null,
    normalize_text,
    remove_pattern,
    strip_leading_zeros,
)
from pulcro.session import checkpoint
from pulcro.sources.tables import read_table_repartitioned, read_table

# 2^15 registers give a standard error of 0.6%.
_HLL_LG_CONFIG_K = 15

# These sketch sizes keep the count error below 0.04% of the rows. A 0.15% reporting threshold therefore
# includes every subject with a frequency of at least 0.2% and none below 0.1%.
_COUNTERS, _KEPT_PER_SHARE = 24_000, 5_000
_MIN_REPORTED_FREQUENCY = 0.0015
_NUM_MERGE_TASKS = 1000


def approx_distinct_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct ticket counts by export month using HyperLogLog."""
    raw_tickets = read_table(spark, data_dir, "ticket_rows")
    monthly_sketches = raw_tickets.groupBy(
        F.expr("trunc(date(exported_at), 'month') AS month_start")
    ).agg(
        F.expr("count(*) AS n_rows"),
        F.hll_sketch_agg(
            empty_to_null(strip_leading_zeros("id")), _HLL_LG_CONFIG_K
        ).alias("ids"),
    )
    # The unpartitioned window processes only one sketch per month.
    return monthly_sketches.selectExpr(
        "month_start",
        "n_rows",
        "hll_sketch_estimate(ids) AS est_tickets",
        "hll_sketch_estimate(hll_union_agg(ids) OVER (ORDER BY month_start)) AS est_tickets_so_far",
    )


def approx_frequent_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subject templates (normalized, with digits removed) that occur in about 0.2% of rows or more."""
    subjects = read_table_repartitioned(spark, data_dir, "ticket_rows").select(
        normalize_text("asunto").alias("subject")
    )
    templates = subjects.select(remove_pattern("subject", "[0-9]+").alias("form"))
    # Merge in two stages so that no single task receives every partition's sketch.
    partial_top_k = checkpoint(
        templates.groupBy(F.spark_partition_id() % _NUM_MERGE_TASKS).agg(
            F.expr(
                f"approx_top_k(form, {_KEPT_PER_SHARE}, {_COUNTERS}) FILTER (WHERE form <> '') AS top"
            ),
            F.expr("count_if(form <> '') AS n_rows"),
        )
    )
    n_rows = partial_top_k.selectExpr("coalesce(sum(n_rows), 0)").first()[0]
    estimates = (
        partial_top_k.selectExpr("inline(top)")
        .groupBy("item")
        .sum("count")
        .toDF("subject_form", "est_rows")
    )
    return estimates.where(F.col("est_rows") >= _MIN_REPORTED_FREQUENCY * n_rows)
