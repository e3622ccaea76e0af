"""Helpers for comparing a DataFrame with a DuckDB reference query over the same data folder."""

from __future__ import annotations

import json
import math
import os
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def get_data_folder(scale: str) -> str:
    """Return the data folder for a scale factor under ``TEST_DATA_DIR``."""
    if not (root := os.environ.get("TEST_DATA_DIR")):
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(root, scale)


def run_sql(sql: str, folder: str) -> list[tuple]:
    """Run a query in DuckDB with the folder's tables registered as views, and return its rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls last."""
    rows = map(tuple, (df.selectExpr(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_matches_sql(result: DataFrame, sql: str, folder: str) -> None:
    """Assert that schema and rows match the query, ignoring row order and comparing payloads as JSON."""
    expected_schema = run_sql(f"DESCRIBE {sql}", folder)
    assert result.dtypes == [
        (name, SPARK_TYPES[dtype]) for name, dtype, *_ in expected_schema
    ]
    actual = _normalize_and_sort(result.collect(), result.columns)
    expected = _normalize_and_sort(run_sql(sql, folder), result.columns)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def _normalize_and_sort(rows: list[tuple], columns: list[str]) -> list[list]:
    def normalize(name: str, value: object) -> object:
        if name != "raw_payload" or value is None:
            return value
        return json.dumps(json.loads(value, parse_int=float), sort_keys=True)

    def sort_key(row: list) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        floats = [value + 0.0 for value in row if isinstance(value, float)]
        return non_floats, [f"{value:.6g}" for value in floats], list(map(repr, floats))

    return sorted(
        ([normalize(*cell) for cell in zip(columns, row)] for row in rows), key=sort_key
    )


def _values_equal(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-7)
    return ours == theirs
