"""Helpers for building small tables and comparing results."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.sources.tables import create_local_df
from tests.marketplace import INPUT_TABLES, coerce_rows


def table(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from tuples. Timestamps and amounts may be strings, and trailing nulls may be omitted."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return create_local_df(spark, schema, coerce_rows(schema, rows))


def collect_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting only the given columns."""
    data = data.toArrow() if isinstance(data, DataFrame) else data
    selected = data.select(columns) if columns else data
    return sorted(
        zip(*(column.to_pylist() for column in selected.columns)), key=_sort_key
    )


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run a DuckDB SQL statement against the input tables in a folder."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in INPUT_TABLES:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return pa.table(connection.sql(statement))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a small tolerance."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    actual_rows = collect_tuples(actual)
    expected_rows = collect_tuples(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            assert actual_row == tuple(
                _approx_if_float(value) for value in expected_row
            )
    assert len(actual_rows) == len(expected_rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on ``df`` itself, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def submit_queries(
    spark: SparkSession, queries: Mapping[str, Callable], folder: str
) -> dict[str, Future[pa.Table]]:
    """Submit queries concurrently, since planning small queries leaves most cores idle."""
    pool = ThreadPoolExecutor(max_workers=6)
    futures = {
        name: pool.submit(_run_query, query, spark.newSession(), folder)
        for name, query in queries.items()
    }
    pool.shutdown(wait=False)
    return futures


def get_selected_param_values(
    request: pytest.FixtureRequest, param_name: str
) -> set[str]:
    """Return a parameter's values across the selected tests in the requesting module."""
    tests = (
        test
        for test in request.session.items
        if test.module is request.module and hasattr(test, "callspec")
    )
    return {test.callspec.params.get(param_name) for test in tests}


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a separate session so that its settings do not leak into other tests."""
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def list_data_files(folder: str) -> set[Path]:
    """List the Parquet part files under a folder. Spark names each uniquely, so a rewritten file appears as new."""
    return set(Path(folder).rglob("part-*.parquet"))


def _run_query(query: Callable, spark: SparkSession, folder: str) -> pa.Table:
    return query(spark, folder).toArrow()


def _approx_if_float(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-9, abs=1e-12) if isinstance(value, float) else value
    )


def _sort_key(row: tuple) -> list:
    return [
        (False, 0) if value is None else (True, _round_if_float(value)) for value in row
    ]


def _round_if_float(value: object) -> object:
    return float(f"{value:.7g}") if isinstance(value, float) else value
