"""Helpers for reading tables without Spark and comparing query results."""

import datetime
import math
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from driftwell.operators.classifier import Forest
from driftwell.plans.settings import Settings
from driftwell.session import BROADCAST_ROWS, ROWS_PER_SLICE

NAN, INF = math.nan, math.inf
READINGS_SCHEMA = "reading_id long, mean_intensity double, contrast double, sharpness double, noise_level double, label string"
SMALL_FOREST = Forest(trees=10, max_depth=6)
FAST_SETTINGS = Settings(forest=SMALL_FOREST)

# Thresholds low enough for a few hundred rows to trigger the code paths meant for billions.
SCALE_OUT_CONF = {
    ROWS_PER_SLICE: 40,
    BROADCAST_ROWS: 2,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_queries_concurrently(spark, queries, data_dir, conf):
    """Run queries concurrently, since they mostly wait on planning. Return a function mapping a query to its result."""

    def run_query(query):
        df = query(spark, data_dir)
        return spark.createDataFrame(df.toArrow(), df.schema)

    with settings(spark, conf), ThreadPoolExecutor(6) as pool:
        futures = {query: pool.submit(run_query, query) for query in queries}
    return lambda query: futures[query].result()


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def records(df):
    return df.toArrow().to_pylist()


def group_rows(rows, key):
    """Group rows by a column name or key function, dropping rows with a null key."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[key] if isinstance(key, str) else key(row)].append(row)
    groups.pop(None, None)
    return groups


def _normalize_value(value):
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def _sort_rows(rows, double_mask):
    def sort_key(row):
        exact_values = [
            repr(value) for value, is_double in zip(row, double_mask) if not is_double
        ]
        return exact_values, [
            repr(v) if v is None else f"{v + 0.0:.6e}"
            for v, is_double in zip(row, double_mask)
            if is_double
        ]

    return sorted((tuple(map(_normalize_value, row)) for row in rows), key=sort_key)


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows(df, expected):
    """Assert that the DataFrame matches the expected rows, ignoring order and comparing doubles with a tolerance."""
    double_mask = [dtype == "double" for _, dtype in df.dtypes]
    actual = _sort_rows((row.values() for row in records(df)), double_mask)
    expected = _sort_rows(expected, double_mask)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df, sql, data_dir):
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        result = conn.execute(sql)
        assert df.columns == [column[0] for column in result.description]
        assert_rows(df, result.fetchall())


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
