"""Token counts and input costs for the language models in ``model_prices``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulcro.functions import strip_leading_zeros
from pulcro.operators.cells import value_counts_with_empty_columns
from pulcro.operators.pricing import PriceList, billed_cost, input_cost
from pulcro.plans.dossiers import decode_mails
from pulcro.plans.notes import clean_notes, deduplicate_notes
from pulcro.plans.tickets import (
    FIELDS,
    RAW_COLUMNS,
    get_current_tickets,
    get_deduplicated_tickets,
)
from pulcro.plans.token_report import (
    estimate_note_tokens,
    count_tokens_per_note,
    price_workbooks,
    estimate_model_costs,
)
from pulcro.queries.files import DROP_FOLDER
from pulcro.session import new_staging_path
from pulcro.sinks.tables import write_report
from pulcro.sources.tables import read_table_repartitioned, read_table

REPORTED_MODELS = ("alto", "medio", "ligero")
QUOTED_MODEL_NAMES = (
    "alto",
    "alto-2025-06",
    "altozano",
    "medio",
    "ligero",
    "ensayo-mini",
    "nuevo",
)


def load_price_list(spark: SparkSession, data_dir: str) -> PriceList:
    """Load the price list from ``model_prices``."""
    return PriceList.of(read_table(spark, data_dir, "model_prices"))


def workbook_token_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare token counts and costs across :data:`REPORTED_MODELS` for each workbook in the drop folder."""
    prices, files = (
        read_table(spark, data_dir, name) for name in ("model_prices", "source_files")
    )
    report = price_workbooks(spark, DROP_FOLDER, prices, REPORTED_MODELS, files=files)
    write_report(
        report.unreadable,
        output_dir or new_staging_path(spark, "tokens"),
        "unreadable_files",
    )
    return report.costs


def export_token_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the input cost of each raw export per model, tokenizing each cell separately."""
    prices = load_price_list(spark, data_dir)
    totals = _count_tokens_per_export(
        read_table_repartitioned(spark, data_dir, "ticket_rows"),
        RAW_COLUMNS,
        prices,
        "n_tokens",
    )
    exports = read_table(spark, data_dir, "ticket_exports").select(
        "export_id", "file_name"
    )
    priced = prices.per_model(exports.join(totals, "export_id", "full"), "n_tokens")
    return priced.select(
        "export_id",
        "model_name",
        "file_name",
        "n_tokens",
        billed_cost("n_tokens").alias("cost_usd"),
    )


def token_savings_from_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each export's tokens before and after standard cleaning and compute the cost savings."""
    prices = load_price_list(spark, data_dir)
    raw_df = read_table_repartitioned(spark, data_dir, "ticket_rows")
    cleaned_df = get_deduplicated_tickets(raw_df).withColumn(
        "nivel", F.expr("string(nivel)")
    )
    raw_counts = _count_tokens_per_export(raw_df, RAW_COLUMNS, prices, "raw_tokens")
    clean_counts = _count_tokens_per_export(cleaned_df, FIELDS, prices, "clean_tokens")
    priced = prices.per_model(
        raw_counts.join(clean_counts, "export_id"), "raw_tokens", "clean_tokens"
    )
    savings = input_cost(F.expr("raw_tokens - clean_tokens"))
    return priced.select(
        "export_id",
        "model_name",
        "raw_tokens",
        "clean_tokens",
        savings.alias("saved_usd"),
    )


def token_cost_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the input cost of each raw column, with token counts for its null and distinct values."""
    prices = load_price_list(spark, data_dir)
    value_counts = value_counts_with_empty_columns(
        read_table_repartitioned(spark, data_dir, "ticket_rows"), RAW_COLUMNS
    )
    weights = {
        "n_tokens": "n_rows",
        "null_tokens": "IF(value IS NULL, n_rows, 0)",
        "distinct_tokens": "IF(value IS NULL, 0, 1)",
    }
    token_counts = value_counts.withColumn("tokens", prices.count("value"))
    totals = token_counts.groupBy("column_name").agg(
        *(prices.total("tokens", w).alias(name) for name, w in weights.items())
    )
    priced = prices.per_model(totals, *weights)
    return priced.select(
        "model_name", "column_name", *weights, input_cost("n_tokens").alias("cost_usd")
    )


def count_note_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per note and model."""
    prices = load_price_list(spark, data_dir)
    notes = count_tokens_per_note(
        read_table_repartitioned(spark, data_dir, "ticket_notes"), prices
    )
    return prices.per_model(notes, "n_tokens").select(
        "note_id", "model_name", "n_tokens"
    )


def note_cost_by_desk_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate note costs by month and model, attributed to each ticket's current help desk."""
    prices = load_price_list(spark, data_dir)
    notes = count_tokens_per_note(
        read_table_repartitioned(spark, data_dir, "ticket_notes"),
        prices,
        "ticket_id",
        "posted_at",
    )
    total_tokens = prices.total("n_tokens").alias("n_tokens")
    # Pre-aggregate so the join gets one row per ticket and month, regardless of how many notes a ticket has.
    month = F.expr("trunc(date(posted_at), 'month') AS month_start")
    ticket_id = strip_leading_zeros("ticket_id").alias("id")
    per_ticket = notes.groupBy(ticket_id, month).agg(
        F.expr("count(*) AS n_notes"), total_tokens
    )

    desks = get_current_tickets(
        read_table(spark, data_dir, "ticket_rows"), ["mesa_de_ayuda"]
    )
    group_keys = ["mesa_de_ayuda", "month_start"]
    per_desk = (
        per_ticket.join(desks, "id", "left")
        .groupBy(*group_keys)
        .agg(F.expr("sum(n_notes) AS n_notes"), total_tokens)
    )
    priced = prices.per_model(per_desk, "n_tokens")
    return priced.select(
        *group_keys,
        "model_name",
        "n_notes",
        "n_tokens",
        billed_cost("n_tokens").alias("cost_usd"),
    )


def costliest_tickets(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """Return the ``top`` tickets per model by total note tokens, each with the id of its longest note."""
    prices = load_price_list(spark, data_dir)
    notes = count_tokens_per_note(
        read_table_repartitioned(spark, data_dir, "ticket_notes").where(
            "ticket_id <> ''"
        ),
        prices,
        "ticket_id",
    )
    token_counts = prices.per_vocabulary(
        notes.withColumn("id", strip_leading_zeros("ticket_id")), "n_tokens"
    )
    tickets = token_counts.groupBy("vocabulary_no", "id").agg(
        F.expr("count(*) AS n_notes"),
        F.expr("sum(n_tokens) AS n_tokens"),
        F.expr("min(struct(-n_tokens, note_id)).note_id AS longest_note_id"),
    )
    # Spark also applies the rank limit before the shuffle, so each task shuffles only its local top N tickets.
    rank = F.row_number().over(
        Window.partitionBy("vocabulary_no").orderBy(F.desc("n_tokens"), "id")
    )
    ranked = prices.with_models(
        tickets.withColumn("rank_no", rank).where(f"rank_no <= {top}")
    )
    cost = input_cost("n_tokens").alias("cost_usd")
    return ranked.select(
        "model_name", "rank_no", "id", "n_notes", "n_tokens", "longest_note_id", cost
    )


def approx_note_token_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of note token counts per model, with a rank error of at most 0.05%."""
    prices = load_price_list(spark, data_dir)
    notes = prices.per_vocabulary(
        count_tokens_per_note(
            read_table_repartitioned(spark, data_dir, "ticket_notes"), prices
        ),
        "n_tokens",
    )
    token_stats = notes.groupBy("vocabulary_no").agg(
        F.expr("count(*) AS n_notes"),
        F.expr("percentile_approx(n_tokens, array(0.5, 0.9, 0.99), 2000) AS p"),
        F.expr("max(n_tokens) AS max_tokens"),
    )
    return prices.with_models(token_stats).selectExpr(
        "model_name",
        "n_notes",
        "p[0] AS p50",
        "p[1] AS p90",
        "p[2] AS p99",
        "max_tokens",
    )


def estimate_token_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the input cost of all notes per model by tokenizing a sample of 5,000."""
    prices = load_price_list(spark, data_dir)
    priced = prices.per_model(
        estimate_note_tokens(read_table(spark, data_dir, "ticket_notes"), prices),
        "est_tokens",
    )
    cost = input_cost("est_tokens").alias("est_cost_usd")
    return priced.select("model_name", "n_notes", "n_sampled", "est_tokens", cost)


def quote_models_by_name(
    spark: SparkSession, data_dir: str, model_names: Sequence[str] = QUOTED_MODEL_NAMES
) -> DataFrame:
    """Estimate the input cost of all cleaned tickets, notes and emails for models specified only by name."""
    tickets = get_current_tickets(read_table(spark, data_dir, "ticket_rows"))
    sources = {
        "tickets": tickets.withColumn("nivel", F.expr("string(nivel)")).select(*FIELDS),
        "notes": clean_notes(
            deduplicate_notes(read_table(spark, data_dir, "ticket_notes"))
        ).select("clean_body"),
        "mails": decode_mails(read_table(spark, data_dir, "mail_bodies")).select(
            "text"
        ),
    }
    return estimate_model_costs(
        sources, read_table(spark, data_dir, "model_prices"), model_names
    )


def _count_tokens_per_export(
    df: DataFrame, columns: tuple[str, ...], prices: PriceList, output_col: str
) -> DataFrame:
    token_counts = df.select("export_id", prices.count(*columns).alias(output_col))
    return token_counts.groupBy("export_id").agg(
        prices.total(output_col).alias(output_col)
    )
