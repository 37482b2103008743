"""Helpers for building small test datasets and comparing results."""

from __future__ import annotations

import io
import json
import math
import uuid
from contextlib import redirect_stdout
from datetime import datetime, timedelta, timezone
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path
from threading import Lock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clipyard.sources.formats import JSON_LINES, PARQUET
from clipyard.sources.site import SCHEMAS, table_path
from clipyard.sources.tables import Outputs

# Jobs run steps in multiple threads, which all share stdout.
_STDOUT_LOCK = Lock()


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def uid(number: int) -> str:
    """Return a synthetic UUID that contains hex letters and sorts by `number`."""
    return f"abcdef00-0000-4000-8000-{number:012x}"


def make_time_uuid(timestamp: datetime, number: int = 0) -> str:
    """Return a synthetic version-1 UUID that encodes the timestamp."""
    ticks = (timestamp - parse_utc("1582-10-15")) // timedelta(
        microseconds=1
    ) * 10 + number % 10
    fields = (ticks & 0xFFFFFFFF, (ticks >> 32) & 0xFFFF, ticks >> 48, 0, 0, number)
    return str(uuid.UUID(fields=fields, version=1))


def write_rows(path: Path | str, table: str, rows: list[dict]) -> None:
    """Write rows to a Parquet file using the source table's schema. Missing columns are null."""
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))),
        path,
    )


def write_site(folder: Path, **tables: list[dict]) -> str:
    """Write all of a site's source tables, leaving any that are not provided empty."""
    for name in SCHEMAS:
        write_rows(table_path(folder, name), name, tables.pop(name, []))
    assert not tables
    return str(folder)


def read_raw_rows(data_dir: str, table: str) -> list[dict]:
    """Read the rows of a raw table without Spark."""
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    return sorted(
        (tuple(row.values()) for row in collect_dicts(df.select(*columns or ["*"]))),
        key=_order,
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's formatted physical plan, including the details of each operator."""
    with _STDOUT_LOCK, redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def read_output_table(
    spark, output_dir: str, name: str, file_format=PARQUET
) -> DataFrame:
    """Read a job's output table."""
    return Outputs(spark, output_dir).table(name, file_format).read()


def report(spark, output_dir: str, name: str) -> list[dict]:
    """Return the sorted rows of a JSON report written by a job."""
    return sorted(
        collect_dicts(read_output_table(spark, output_dir, name, JSON_LINES)),
        key=_order,
    )


def read_output_json(output_dir: str, name: str) -> list[dict]:
    """Parse every record of a JSON Lines output table without Spark."""
    return [
        json.loads(line)
        for path in list_output_files(output_dir, name)
        for line in path.read_bytes().splitlines()
    ]


def delivery(**files: list[str]) -> list[dict]:
    """Build `csv_lines` rows from each file's header and data lines."""
    lines = [
        (name, header, line)
        for name, (header, *data_lines) in files.items()
        for line in data_lines
    ]
    return [
        dict(line_id=line_id, file_name=name, header_line=header, line=line)
        for line_id, (name, header, line) in enumerate(lines)
    ]


def list_output_files(output_dir: str, name: str) -> list[Path]:
    """Return the sorted paths of an output table's data files."""
    return sorted(Path(output_dir, name).rglob("part-*"))


def get_reference_sql(job) -> str | None:
    """Return a job's reference DuckDB query, or None if it has none."""
    module_name = f"{job.__module__}_sql"
    return (
        getattr(import_module(module_name), job.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in query:
                connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that both lists contain the same rows in any order, comparing floats to nine significant digits."""
    actual = sorted(actual, key=_order)
    expected = sorted(expected, key=_order)
    for actual_row, expected_row in zip(actual, expected):
        assert _same(
            actual_row, expected_row
        ), f"{str(actual_row)[:1000]} != {str(expected_row)[:1000]}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the query result."""
    expected = run_sql(data_dir, query)
    assert df.columns == expected.column_names
    assert_same_rows(collect_dicts(df), expected.to_pylist())


def _order(value):
    if isinstance(value, dict):
        return _order(list(value.values()))
    if isinstance(value, (list, tuple)):
        return 1, [_order(item) for item in value]
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, round(value, 6))
    return (0, 0) if value is None else (1, value)


def _same(ours, theirs) -> bool:
    if isinstance(ours, dict) and isinstance(theirs, dict):
        return ours.keys() == theirs.keys() and all(
            _same(ours[key], theirs[key]) for key in ours
        )
    if isinstance(ours, (list, tuple)) and isinstance(theirs, (list, tuple)):
        return len(ours) == len(theirs) and all(map(_same, ours, theirs))
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return type(ours) is type(theirs) and ours == theirs


def measure_shuffle(df: DataFrame, metric: str = "dataSize") -> int:
    """Execute a query and sum a metric over its shuffle exchanges (uncompressed bytes by default)."""

    def sum_metric(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_metric(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_metric(node.plan())
        node_value = (
            node.metrics().apply(metric).value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return node_value + sum(
            sum_metric(node.children().apply(i)) for i in range(node.children().size())
        )

    df.collect()
    return sum_metric(df._jdf.queryExecution().executedPlan())
