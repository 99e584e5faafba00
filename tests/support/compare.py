"""Helpers for comparing DataFrames, query plans and DuckDB query results."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from tests.support.rows import SCHEMAS
from tripframe.sources.tables import table_path


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns and rows, including duplicates, ignoring order and float rounding."""
    actual = _as_arrow(actual)
    expected = _as_arrow(expected)
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    columns = actual.column_names
    for actual_row, expected_row in zip(
        _sorted_rows(actual, columns), _sorted_rows(expected, columns)
    ):
        if actual_row != expected_row:
            assert actual_row == {
                name: _approx(value) for name, value in expected_row.items()
            }


def _as_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data if isinstance(data, pa.Table) else data.toArrow()


def _sorted_rows(table: pa.Table, columns: list[str]) -> list[dict]:
    def sort_key(row: dict) -> list[str]:
        return [
            f"{v + 0.0:.7g}" if isinstance(v, float) else str(v) for v in row.values()
        ]

    return sorted(table.select(columns).to_pylist(), key=sort_key)


def _approx(value):
    return (
        pytest.approx(value, rel=1e-9, nan_ok=True)
        if isinstance(value, float)
        else value
    )


def values(df: DataFrame, *columns: str | Column) -> list:
    """Collect the columns in row order, as tuples or as scalars for a single column."""
    rows = df.select(*columns or ["*"]).collect()
    return [row[0] if len(row) == 1 else tuple(row) for row in rows]


def sorted_values(df: DataFrame, *columns: str | Column) -> list:
    """Return `values` sorted in ascending order, nulls first."""
    selected_df = df.select(*columns or ["*"])
    return values(selected_df.orderBy(*range(1, len(selected_df.columns) + 1)))


def evaluate(spark: SparkSession, expression: Column, schema: str, rows: list) -> list:
    """Evaluate the expression on each input row. A non-tuple is treated as a single-column row."""
    tuples = [row if isinstance(row, tuple) else (row,) for row in rows]
    return values(spark.createDataFrame(tuples, schema), expression)


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), mode)


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, as a measure of skew."""
    sizes = values(df.groupBy(spark_partition_id()).count(), "count")
    return max(sizes) / sum(sizes)
