"""Queries that apply individual transforms to free text, category paths, dates and emails."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulcro import functions as fn
from pulcro.functions.dates import day_first_vote
from pulcro.operators.lookup import join_lookup
from pulcro.operators.schema import missing_to_null
from pulcro.plans.dossiers import decode_mails
from pulcro.plans.notes import ASSET_TAG_PATTERN, ERROR_CODE_PATTERN, MAIL_TAG_PATTERN
from pulcro.plans.tickets import (
    DATE_COLUMNS,
    RAW_COLUMNS,
    ROW,
    SCOPE,
    build_ticket_mapping,
)
from pulcro.sources.tables import read_table_repartitioned, read_table

_DATE_SELECT_EXPRS = [
    f"dates[{index}] AS {name}" for index, name in enumerate(DATE_COLUMNS)
]


def normalize_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each note fully normalized, with each of the three steps disabled in turn, and trimmed only."""
    return read_table_repartitioned(spark, data_dir, "ticket_notes").select(
        "note_id",
        fn.normalize_text("body").alias("normalized"),
        fn.normalize_text("body", trim=False).alias("spacing_kept"),
        fn.normalize_text("body", lowercase=False).alias("case_kept"),
        fn.normalize_text("body", strip_accents=False).alias("accents_kept"),
        fn.strip("body").alias("trimmed"),
    )


def remove_mail_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove ``[ref:...]`` tags from each note, returning the text with and without whitespace collapsed."""
    notes = read_table_repartitioned(spark, data_dir, "ticket_notes").withColumn(
        "gaps_kept", fn.delete_pattern("body", MAIL_TAG_PATTERN)
    )
    return notes.select(
        "note_id", fn.squeeze("gaps_kept").alias("cleaned"), "gaps_kept"
    )


def extract_tags_and_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first asset tag, its components and the first error code from each note."""
    notes = read_table_repartitioned(spark, data_dir, "ticket_notes")
    return notes.withColumn(
        "asset_tag", fn.regex_extract("body", ASSET_TAG_PATTERN, group=0)
    ).select(
        "note_id",
        "asset_tag",
        fn.regex_extract("asset_tag", ASSET_TAG_PATTERN).alias("asset_kind"),
        fn.regex_extract("asset_tag", ASSET_TAG_PATTERN, group=2).alias("asset_digits"),
        fn.regex_extract("body", ERROR_CODE_PATTERN, as_type="int").alias("error_code"),
    )


def restrict_note_charsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each note restricted to the ASCII, Latin-1 and Windows-1252 character sets."""
    return read_table_repartitioned(spark, data_dir, "ticket_notes").select(
        "note_id",
        fn.restrict_charset("body", "ascii").alias("ascii_text"),
        fn.restrict_charset("body", "latin-1").alias("latin1_text"),
        fn.restrict_charset("body", "cp1252").alias("cp1252_text"),
    )


def decode_mail_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each email body using its declared charset, dropping invalid byte sequences."""
    return decode_mails(read_table(spark, data_dir, "mail_bodies")).select(
        "mail_id", "body"
    )


def split_category_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each row's category path into segments and subpaths, indexed from either end."""
    return read_table_repartitioned(spark, data_dir, "ticket_rows").select(
        *SCOPE,
        ROW,
        fn.split_by("categoria").alias("root_segment"),
        fn.split_by("categoria", index=-1).alias("leaf_segment"),
        fn.split_by("categoria", index=-2).alias("parent_segment"),
        fn.split_by_rest("categoria").alias("rest_path"),
        fn.split_by_rest("categoria", start_index=-2, join_with="|").alias("last_two"),
    )


def fill_missing_with_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace blanks and null markers in the raw rows with nulls, and count the replacements per row."""
    return missing_to_null(
        read_table(spark, data_dir, "ticket_rows").select(*SCOPE, ROW, *RAW_COLUMNS),
        RAW_COLUMNS,
    )


def parse_dates_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the three date columns, inferring each column's format from its first value in the export."""
    dates = build_ticket_mapping(
        read_table_repartitioned(spark, data_dir, "ticket_rows"),
        list(DATE_COLUMNS),
        timestamps=True,
    ).finish()
    return dates.select(*SCOPE, ROW, *DATE_COLUMNS)


def parse_dates_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the three date columns, inferring the format of each value independently."""
    df = read_table_repartitioned(spark, data_dir, "ticket_rows")
    return df.select(
        *SCOPE,
        ROW,
        *(
            fn.parse_mixed(raw_col).alias(name)
            for name, raw_col in DATE_COLUMNS.items()
        ),
    )


def parse_dates_iso8601(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the three date columns of the ticket and partner rows as ISO 8601 and convert them to UTC."""

    def parse_table_dates(table_name: str) -> DataFrame:
        dates = F.transform(
            F.array(*DATE_COLUMNS.values()), lambda text: fn.parse_iso(text)
        )
        df = read_table_repartitioned(spark, data_dir, table_name).withColumns(
            {"table_name": F.lit(table_name), "dates": dates}
        )
        return df.selectExpr("table_name", *SCOPE, ROW, *_DATE_SELECT_EXPRS)

    return parse_table_dates("ticket_rows").union(parse_table_dates("partner_dates"))


def repair_day_first_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reparse the three date columns using each export's majority day/month order, flagging ``changed`` rows."""
    df = _with_day_first(read_table_repartitioned(spark, data_dir, "ticket_rows"))
    mapping = build_ticket_mapping(df, list(DATE_COLUMNS), timestamps=True)
    raw_dates = F.array(*map(mapping.raw_column, DATE_COLUMNS))
    repaired = F.transform(
        raw_dates, lambda text: fn.parse_mixed(text, F.col("day_first"))
    )
    comparison_df = mapping.derive(*DATE_COLUMNS, keep_raw=True).rows.withColumn(
        "dates", repaired
    )
    return comparison_df.selectExpr(
        *SCOPE,
        ROW,
        *_DATE_SELECT_EXPRS,
        "day_first",
        f"dates <> array({', '.join(DATE_COLUMNS)}) AS changed",
    )


def parse_free_form_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the three date columns as free-form text, taking day/month order and missing years from the export."""
    df = _with_day_first(read_table_repartitioned(spark, data_dir, "ticket_rows"))
    raw_dates = F.array(*DATE_COLUMNS.values())
    dates = F.transform(
        raw_dates,
        lambda text: fn.parse_free_form(text, F.col("day_first"), "exported_at"),
    )
    return df.withColumn("dates", dates).selectExpr(*SCOPE, ROW, *_DATE_SELECT_EXPRS)


def _with_day_first(df: DataFrame) -> DataFrame:
    votes = df.select(
        *SCOPE, sum(map(day_first_vote, DATE_COLUMNS.values())).alias("votes")
    )
    day_first_lookup = votes.groupBy(*SCOPE).agg(
        F.expr("sum(votes) > 0 AS day_first"), F.expr("count(*) AS n_rows")
    )
    return join_lookup(
        df, day_first_lookup, SCOPE, weight="n_rows", spread_by=[ROW]
    ).drop("n_rows")
