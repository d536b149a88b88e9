"""Helpers for comparing results."""

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame as ClassicFrame

from tillbook.sources.tables import DUMP_TABLES, FEED_RESPONSE


def rows(df: DataFrame, columns: str | None = None) -> list[tuple]:
    """Collect the space-separated ``columns`` of a small DataFrame as tuples, keeping row order."""
    selected_df = df.select(*columns.split()) if columns else df
    return [tuple(row) for row in selected_df.collect()]


def sorted_rows(df: DataFrame, columns: str | None = None) -> list[tuple]:
    """Return the result of ``rows`` sorted in ascending order with nulls first."""
    return sorted(rows(df, columns), key=lambda row: [(v is not None, v) for v in row])


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan Spark will execute or, after an action, the one it executed."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stored_plans(inspect: Callable[[str], object]) -> Iterator[None]:
    """Call ``inspect`` with the physical plan of each Parquet write and checkpoint in the block."""

    def with_plan_inspection(method: Callable, get_df: Callable) -> Callable:
        def wrapper(instance, *args, **kwargs):
            inspect(physical_plan(get_df(instance)))
            return method(instance, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patched_parquet = with_plan_inspection(
            DataFrameWriter.parquet, lambda writer: writer._df
        )
        patch.setattr(DataFrameWriter, "parquet", patched_parquet)
        patch.setattr(
            ClassicFrame,
            "checkpoint",
            with_plan_inspection(ClassicFrame.checkpoint, lambda df: df),
        )
        yield


def connect_duckdb(dump_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in the dump."""
    connection = duckdb.connect()
    for table in (*DUMP_TABLES, FEED_RESPONSE):
        path = Path(table.path_in(dump_dir))
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table.name} AS FROM read_parquet('{files}')")
    return connection


def assert_matches_sql(df: DataFrame, sql: str, dump_dir: str) -> None:
    """Assert that the schema and rows match the DuckDB result, with a tolerance for doubles only."""
    actual = df.toArrow()
    expected = connect_duckdb(dump_dir).sql(sql).to_arrow_table()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]

    float_columns = [field.name for field in actual.schema if field.type == "double"]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    actual_rows, expected_rows = (
        Counter(zip(*table.select(exact_columns).to_pydict().values()))
        for table in (actual, expected)
    )
    unexpected = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert sorted(unexpected, key=repr)[:3] == sorted(missing, key=repr)[:3] == []

    sort_keys = [(name, "ascending") for name in exact_columns]
    for name in float_columns:
        actual_values, expected_values = (
            table.sort_by(sort_keys)[name] for table in (actual, expected)
        )
        assert actual_values.is_null() == expected_values.is_null()
        np.testing.assert_allclose(
            actual_values.drop_null(), expected_values.drop_null(), rtol=1e-9
        )
