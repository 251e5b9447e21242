"""Helpers for comparing results and building small test inputs."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema


def collect_sorted_rows(df):
    """Collect a DataFrame as tuples of Python values, in a deterministic order."""
    table = df.toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows):
    """Sort rows by their non-float values first, so that floating-point error does not affect the order."""
    return sorted(
        map(tuple, rows),
        key=lambda row: (repr([v for v in row if not isinstance(v, float)]), repr(row)),
    )


def assert_rows(df, expected):
    """Assert that ``df`` contains exactly the ``expected`` rows, in any order and within float tolerance."""
    actual = collect_sorted_rows(df)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got!r:.900} != {wanted!r:.900}"
    assert len(actual) == len(expected)


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return got == wanted


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` has the columns and rows that ``sql`` returns in DuckDB for the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        expected = conn.sql(sql)
        assert df.columns == expected.columns
        assert_rows(df, expected.fetchall())


def evaluate(spark, expr_fn, values, dtype=pa.string()):
    """Apply ``expr_fn`` to a column of ``values`` and return the results in input order."""
    table = pa.table({"at": range(len(values)), "value": pa.array(values, dtype)})
    df = spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )
    results = df.repartition(2).select("at", expr_fn("value").alias("result")).toArrow()
    return results.sort_by("at")["result"].to_pylist()


def load(data_dir, name):
    """Load a Parquet table as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def write_tables(output_dir, reference_dir, **tables):
    """Write lists of dictionaries as tables, using the schemas in ``reference_dir``. Missing fields are null."""
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        schema = pq.read_schema(f"{reference_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
