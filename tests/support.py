"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import datetime as dt
import inspect
import math
from collections.abc import Iterable, Mapping
from pathlib import Path
from typing import Any

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattpanel.queries import (
    access,
    imputation,
    insights,
    loading,
    modelling,
    quality,
    streams,
)
from wattpanel.queries.statements import get_sql_statements
from wattpanel.schema import BILL_COLUMNS
from wattpanel.sources.inputs import SCHEMAS

Record = Mapping[str, Any]

QUERIES = {
    name: function
    for module in (access, imputation, insights, loading, modelling, quality, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


class Stop(Exception):
    """Raised by tests to simulate a job failing mid-run."""


def make_bill(**values: Any) -> dict[str, Any]:
    """Build a bill that passes staging validation, with optional columns defaulting to null."""
    defaults = {"hh_id": "H1", "year": 2010, "month": 4, "zipcode": "Z1", "mozip": "M1"}
    return {**dict.fromkeys(BILL_COLUMNS), **defaults, **values}


def make_delivery(delivery_id: int, day: int, **values: Any) -> dict[str, Any]:
    """Build a feed record for a bill sent ``day`` days after 2010-05-01."""
    sent_at = dt.datetime(2010, 5, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)
    return {"delivery_id": delivery_id, "sent_at": sent_at, **make_bill(**values)}


def make_arrow_table(table_name: str, rows: Iterable[Record]) -> pa.Table:
    """Build an Arrow table using the schema of the named input table."""
    schema = (
        StructType.fromDDL(SCHEMAS[table_name])
        if isinstance(SCHEMAS[table_name], str)
        else SCHEMAS[table_name]
    )
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Record], table_name: str = "raw_usage"
) -> DataFrame:
    """Build a DataFrame using the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(data_dir: Path, **tables: Iterable[Record]) -> str:
    """Write all input tables to ``data_dir`` as Parquet and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def run_duckdb_query(query_name: str, data_dir: str) -> pa.Table:
    """Run a query's reference SQL in DuckDB and return the result."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(get_sql_statements()[query_name]).to_arrow_table()


def get_expected_staging(data_dir: str) -> pd.DataFrame:
    """Compute the expected staged bills with DuckDB."""
    return run_duckdb_query("build_layers", data_dir).to_pandas()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert to pandas via Arrow, preserving null strings and booleans as None."""
    return df.toArrow().to_pandas()


def values(df: DataFrame, *columns: str) -> list[Any]:
    """Collect sorted rows as tuples, or as scalars if a single column is requested."""
    rows = _sort_rows(_as_tuples(df.select(*columns) if columns else df))
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_same_rows(actual: Any, expected: Any, tolerance: float = 1e-9) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order."""
    actual = _as_arrow(actual)
    expected = _as_arrow(expected)
    assert actual.column_names == expected.column_names
    actual_rows = _sort_rows(_as_tuples(actual))
    expected_rows = _sort_rows(_as_tuples(expected))
    assert len(actual_rows) == len(expected_rows)
    for left, right in zip(actual_rows, expected_rows):
        assert left == right or _is_close(left, right, tolerance), f"{left} != {right}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def list_data_files(directory: str) -> set[Path]:
    """Recursively list the Parquet files in a local directory. Spark generates new file names on every write."""
    return set(Path(directory.removeprefix("file:")).rglob("*.parquet"))


def count_file_rows(files: Iterable[Path]) -> int:
    """Return the total row count of the given Parquet files."""
    return sum(pq.read_metadata(file).num_rows for file in files)


def _as_arrow(data: Any) -> pa.Table:
    if isinstance(data, pd.DataFrame):
        return pa.Table.from_pandas(data, preserve_index=False)
    return data.toArrow() if isinstance(data, DataFrame) else data


def _as_tuples(data: Any) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in _as_arrow(data).columns)))


def _sort_rows(rows: list[tuple]) -> list[tuple]:
    """Sort by non-float columns first so that floating-point error does not misalign the rows being compared."""

    def sort_key(value: Any) -> tuple:
        if value is None or value != value:
            return (0, value is None)
        return (1, tuple(map(sort_key, value)) if isinstance(value, list) else value)

    is_float_column = [
        any(isinstance(value, float) for value in column) for column in zip(*rows)
    ]
    column_order = sorted(range(len(is_float_column)), key=is_float_column.__getitem__)
    return sorted(rows, key=lambda row: [sort_key(row[i]) for i in column_order])


def _is_close(left: Any, right: Any, tolerance: float) -> bool:
    if isinstance(left, (tuple, list)) and isinstance(right, (tuple, list)):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance) or (
            left != left and right != right
        )
    return left == right
