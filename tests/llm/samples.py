"""Sample inputs for the corpus operators, and a brute-force reference for connected components."""

from itertools import combinations

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces  ",
    "\n\nline\r\n\tbreaks \n ",
    "it's they'll 'd 12345 678",
    "no  break  wide　 next\u0085 line  ogham  math",
    "日本語のテキスト 😀 ꙮ é ﬁ ① Ｆｕｌｌ",
    "▁ marks ▁▁ inside▁ ▁",
    "<|endoftext|> <s> </s> <unk> a<|endoftext|>b",
    "nul\x00 and \x1c controls\x7f �",
    "x" * 20_000,
    "a long text, again and again. " * 20_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row key salt node bucket size rank spans edits tree main guess n_rows _slice _group _salt".split()


def make_df(spark, rows, schema):
    """Create a DataFrame from tuples and a DDL schema."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


def make_documents_df(spark, texts):
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return make_df(spark, enumerate(texts), "doc_id bigint, text string")


def with_conflicting_columns(df, *extra_names):
    """Add columns to ``df`` whose names collide with the operators' internal columns."""
    return df.withColumns(
        {name: F.lit(name) for name in (*CONFLICTING_COLUMNS, "odd.name", *extra_names)}
    )


def brute_force_classes(rows, is_match):
    """Return (id, component id, degree) for each (id, value) row by comparing all pairs."""
    neighbors = [set() for _ in rows]
    for i, j in combinations(range(len(rows)), 2):
        if is_match(rows[i][1], rows[j][1]):
            neighbors[i].add(j)
            neighbors[j].add(i)

    def find_component_id(start):
        visited, frontier = {start}, {start}
        while frontier:
            frontier = set().union(*(neighbors[i] for i in frontier)) - visited
            visited |= frontier
        return min(
            (rows[i][0] for i in visited if rows[i][0] is not None), default=None
        )

    return [
        (row_id, find_component_id(i), len(neighbors[i]))
        for i, (row_id, _) in enumerate(rows)
    ]
