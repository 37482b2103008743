"""Test corpus builders and brute-force reference implementations for the corpus operators."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clipyard.llm.corpus import SCHEMAS
from clipyard.sources.site import table_path
from tests.support import get_physical_plan

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "digest",
    "page",
    "salt",
    "block",
    "bucket",
    "node",
    "own",
    "cut",
    "size",
    "count",
    "label",
)


def documents(
    spark, texts: Iterable[str | None], ids: Iterable[int | None] | None = None
) -> DataFrame:
    """Create a documents DataFrame with at most three partitions. IDs default to a sequence starting at 0."""
    texts = pa.array(texts, pa.string())
    table = pa.table(
        {
            "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
            "text": texts,
        }
    )
    return spark.createDataFrame(table).coalesce(3)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns, each holding its name as a literal."""
    return df.withColumns(
        {name: F.lit(name) for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)}
    )


def make_labels_df(spark, labels: Iterable[int | None]) -> DataFrame:
    """Create a labels DataFrame with sequential document IDs starting at 0."""
    return spark.createDataFrame(
        list(enumerate(labels)), "doc_id bigint, label int"
    ).coalesce(1)


def generate_words(rng: random.Random, count: int) -> list[str]:
    """Generate random pronounceable words that are unlikely to repeat."""
    return [
        "".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(4))
        for _ in range(count)
    ]


def write_corpus(directory: Path, **tables: list[dict]) -> str:
    """Write every corpus table as Parquet and return the directory. Tables not provided are written empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(StructType.fromDDL(schema))
        )
        pq.write_table(table, table_path(directory, name))
    return str(directory)


def get_tokenizer_path(filename: str) -> str:
    """Return the path to a public tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert that the DataFrame's physical plan contains no Python, pandas or Arrow UDFs."""
    assert not re.search("EvalPython|InPandas|InArrow", get_physical_plan(df))
