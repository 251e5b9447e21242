"""Command-line interface: ``pulcro clean SPEC`` and ``pulcro tokens FOLDER PRICES``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from pathlib import Path

import yaml
from pyspark.sql import DataFrame, SparkSession

from pulcro.functions.tokens import Vocabulary
from pulcro.plans.dry_run import dry_run
from pulcro.plans.folder import parse_and_validate_spec, clean_folder
from pulcro.plans.resume import resume_folder
from pulcro.plans.spec import SpecError, parse_spec
from pulcro.plans.token_report import price_workbooks
from pulcro.session import build_session, new_staging_path
from pulcro.sinks.tables import write_report

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, printing a preview of each report and writing it in full to the report folder."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("pulcro").setLevel(logging.INFO)
    try:
        options.command(options)
    except SpecError as error:
        parser.error(f"{options.spec}: {error}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pulcro")
    subparsers = parser.add_subparsers(required=True)

    clean_parser = subparsers.add_parser(
        "clean", help="clean the files that a spec names"
    )
    clean_parser.add_argument(
        "spec",
        type=Path,
        help="YAML file with input_files, mappings, quality and output",
    )
    clean_parser.add_argument(
        "--legacy",
        action="store_true",
        help="leave white space where remove_pattern deletes",
    )
    clean_parser.add_argument(
        "--typed", action="store_true", help="apply the spec's schema and null_handling"
    )
    clean_parser.add_argument(
        "--resume",
        metavar="FOLDER",
        help="record finished files here, and skip those recorded",
    )
    clean_parser.add_argument(
        "--dry-run",
        action="store_true",
        help="only show what each step would change or lose",
    )
    clean_parser.set_defaults(command=_clean)

    tokens_parser = subparsers.add_parser(
        "tokens", help="count and price the tokens of the workbooks in a folder"
    )
    tokens_parser.add_argument("folder")
    tokens_parser.add_argument(
        "prices",
        type=Path,
        help="YAML file with each model's vocabulary and input_usd_per_1k",
    )
    tokens_parser.add_argument(
        "--fallback",
        default="cl100k_base",
        help="vocabulary for unknown models that name none",
    )
    tokens_parser.set_defaults(command=_run_tokens_command)

    for subparser in (clean_parser, tokens_parser):
        subparser.add_argument(
            "--reports",
            metavar="FOLDER",
            help="default: a new folder under spark.checkpoint.dir",
        )
    return parser


def _clean(options: argparse.Namespace) -> None:
    parsed_spec = parse_spec(options.spec.read_text(encoding="utf-8"))
    spark = build_session()
    spec = parse_and_validate_spec(
        spark, parsed_spec, legacy=options.legacy, typed=options.typed
    )
    if options.dry_run:
        result = dry_run(spark, spec)
        _publish_reports(
            options,
            steps=result.effects.orderBy("field_name", "step_no"),
            skipped_inputs=result.skipped,
        )
        return
    report_df = (
        resume_folder(spark, spec, options.resume)
        if options.resume
        else clean_folder(spark, spec).report
    )
    write_report(
        report_df, options.reports or new_staging_path(spark, "reports"), "files"
    )
    report_df.groupBy("outcome").count().orderBy("outcome").show()
    report_df.where("reason IS NOT NULL").select("file_path", "reason").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _run_tokens_command(options: argparse.Namespace) -> None:
    model_configs = yaml.safe_load(options.prices.read_text(encoding="utf-8"))
    rows = [
        _build_price_row(name, config or {}, options.fallback)
        for name, config in model_configs.items()
    ]
    vocabularies = list(
        dict.fromkeys(Vocabulary(vocabulary) for _, vocabulary, _ in rows)
    )
    spark = build_session()
    prices_df = spark.createDataFrame(
        rows, "model_name string, vocabulary string, input_usd_per_1k double"
    )
    result = price_workbooks(
        spark, options.folder, prices_df, list(model_configs), vocabularies=vocabularies
    )
    _publish_reports(
        options,
        costs=result.costs.orderBy("archivo"),
        unreadable_files=result.unreadable,
    )


def _publish_reports(options: argparse.Namespace, **reports: DataFrame) -> None:
    folder = options.reports or new_staging_path(SparkSession.active(), "reports")
    for name, report_df in reports.items():
        write_report(report_df, folder, name)
        report_df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _build_price_row(
    model_name: str, config: dict, fallback: str
) -> tuple[str, str, float]:
    vocabulary = (
        config.get("vocabulary") or Vocabulary.for_model(model_name, fallback).name
    )
    return model_name, vocabulary, float(config.get("input_usd_per_1k") or 0)
