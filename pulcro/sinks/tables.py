"""Write tables using Spark's built-in writers."""

from __future__ import annotations

import logging
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pulcro.functions.casts import to_text
from pulcro.hadoop import HadoopFileSystem
from pulcro.sinks.formats import OUTPUT_DELIMITER

log = logging.getLogger(__name__)

# Escape quotes by doubling, treat backslashes literally, preserve whitespace, and write nulls as empty fields.
_CSV_OPTIONS = {
    "sep": OUTPUT_DELIMITER,
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv_table(df: DataFrame, output_dir: str, name: str) -> str:
    """Write ``df`` as semicolon-delimited CSV, preserving every character, and return the output path.

    Overwrites an existing table ``name`` in ``output_dir``. Fails before writing if that path holds unrelated files.
    """
    path = f"{output_dir}/{name}"
    for entry in HadoopFileSystem(df.sparkSession).names(path):
        if not entry.lstrip(".").startswith(("part-", "_SUCCESS", "_temporary")):
            raise FileExistsError(f"{path}/{entry} is not part of an earlier output")
    string_df = df.select(
        *(to_text(field.name, field.dataType).alias(field.name) for field in df.schema)
    )
    string_df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    return path


def read_csv_table(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a table written by :func:`write_csv_table`. Empty fields are read as null."""
    # charToEscapeQuoteEscaping defaults to NUL, which would make the reader drop NULs next to quotes.
    options = _CSV_OPTIONS | {
        "multiLine": True,
        "mode": "FAILFAST",
        "charToEscapeQuoteEscaping": '"',
    }
    return spark.read.schema(schema).options(**options).csv(path)


def write_table(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write ``df`` as a new Parquet table ``name`` in ``output_dir`` and read it back."""
    path = f"{output_dir}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_report(report: DataFrame, output_dir: str, name: str) -> None:
    """Write a report as JSON Lines to a new ``run`` partition and log its path."""
    path = f"{output_dir}/{name}/run={datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
    report.write.json(path)
    log.info("report written to %s", path)
