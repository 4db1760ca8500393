"""Test helpers for comparing results and controlling Spark query plans."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.catalog import QUERIES, get_reference_sql
from tillroll.operators import lists, skew
from tillroll.session import overridden
from tillroll.sources.schemas import SCHEMAS

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def run_reference_sql(query_name: str, data_dir: Path | str) -> pa.Table:
    """Run the query's reference SQL in DuckDB and return the result as an Arrow table."""
    with connect_duckdb(data_dir) as connection:
        return pa.table(connection.sql(get_reference_sql(QUERIES[query_name])))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    """Return the rows in ascending order, with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_rows_equal(
    result: DataFrame | list[tuple], expected: Iterable[tuple], ordered: bool = False
) -> None:
    """Assert that the rows match, including duplicates. Doubles are compared with a small tolerance."""
    actual = collect_rows(result) if isinstance(result, DataFrame) else result
    actual, expected = (
        (actual, list(expected))
        if ordered
        else (sort_nulls_first(actual), sort_nulls_first(expected))
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row)
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected


def assert_matches_sql(
    df: DataFrame, query_name: str, data_dir: Path | str, ordered: bool = False
) -> None:
    """Assert that the column names, types and rows match the result of the query's reference SQL."""
    expected = run_reference_sql(query_name, data_dir)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in expected_schema
    ]
    assert_rows_equal(df, collect_rows(expected), ordered)


@contextmanager
def large_data_plans(spark: SparkSession) -> Iterator[None]:
    """Force large-data plans on tiny tables: avoid broadcasts and inline lookups, and treat frequent keys as skewed."""
    with pytest.MonkeyPatch.context() as patch, overridden(spark, NO_BROADCAST_CONF):
        patch.setattr(skew, "SAMPLE_RATE", 1.0)
        patch.setattr(skew, "MIN_HOT_ROWS", 10)
        patch.setattr(lists, "MAX_INLINE_LOOKUP_ROWS", 2)
        yield


def run_concurrently(
    request: pytest.FixtureRequest, func: Callable[[str], object]
) -> dict[str, Future]:
    """Run `func` concurrently on the `name` parameter of every selected test that uses the calling fixture.

    Tiny queries are dominated by Spark's fixed overhead, so running them concurrently is much faster. Each test then
    gets its own result or exception from its future.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(func, name)
            for name in (test.callspec.params["name"] for test in tests)
        }


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of Spark jobs triggered by `action`."""
    job_group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(job_group, "counted jobs")
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Map every file under `folder` to its modification time, for checking that nothing was modified."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }
