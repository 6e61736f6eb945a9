"""Helpers for building small test warehouses and comparing results."""

import importlib.util
import itertools
import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from visitloom.operators.sequences import HOT_KEY_ROWS_SETTING
from visitloom.sources.schemas import SCHEMAS
from visitloom.storage.files import SharedPath

# Force small tables through the large-data code paths: hot key splitting and shuffle joins.
LARGE_DATA_CONF = {
    HOT_KEY_ROWS_SETTING: "12",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "long": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def at(text):
    return datetime.fromisoformat(text)


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples and a schema string such as ``'k string, v long'``."""
    fields = [field.split() for field in schema.split(",")]
    columns = zip(fields, zip(*rows), strict=True)
    arrays = {
        name: pa.array(values, _ARROW_TYPES[dtype]) for (name, dtype), values in columns
    }
    return spark.createDataFrame(pa.table(arrays))


def to_arrow(table, rows):
    """Convert dict rows to an Arrow table with the source table's schema.

    Missing columns are null, and timestamps may be given as ISO strings.
    """

    def get_value(row, column, dtype):
        value = row.get(column)
        return (
            at(value) if dtype == "timestamp_ntz" and isinstance(value, str) else value
        )

    assert all(row.keys() <= SCHEMAS[table].keys() for row in rows)
    return pa.table(
        {
            column: pa.array(
                [get_value(row, column, dtype) for row in rows], _ARROW_TYPES[dtype]
            )
            for column, dtype in SCHEMAS[table].items()
        }
    )


def append_source_file(warehouse_dir, table, rows):
    """Write rows to a new Parquet part file in the table's directory."""
    path = Path(warehouse_dir) / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow(table, rows), path / f"part-{len(list(path.iterdir())):04}.parquet"
    )


def write_warehouse(warehouse_dir, **tables):
    """Write all source tables and return the warehouse path. Omitted tables are written empty."""
    for table in SCHEMAS:
        append_source_file(warehouse_dir, table, tables.get(table, []))
    return str(warehouse_dir)


def visit(mrn, csn, timestamp, **columns):
    return {
        "mrn": mrn,
        "csn": csn,
        "appt_date": timestamp,
        "appt_status": "Completed",
    } | columns


def make_scheduled_visit(mrn, csn, timestamp, **columns):
    return visit(mrn, csn, timestamp, **({"appt_status": "Scheduled"} | columns))


def change(change_id, operation, changed_at, row):
    return {
        "change_id": change_id,
        "change_kind": operation,
        "changed_at": changed_at,
    } | row


def run_sql(warehouse_dir, query):
    """Run a DuckDB query against a warehouse and return its (column, type) pairs and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(warehouse_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"create view {table} as select * from '{files}'")
        result = connection.sql(query)
        dtypes = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, dtypes)), result.fetchall()


def fetch_sql_rows(warehouse_dir, query):
    return run_sql(warehouse_dir, query)[1]


def get_reference_sql(job):
    """Return the job's reference SQL from its sibling ``sql`` module, or None if it has none."""
    module_name = f"{job.__module__.rpartition('.')[0]}.sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""

    def sort_key(row):
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]

    def values_match(a, b):
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (a != a and b != b)
        return a == b

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, warehouse_dir, query):
    columns, expected = run_sql(warehouse_dir, query)
    assert df.dtypes == columns
    assert_same_rows(collect_rows(df), expected)


@contextmanager
def stopping_at_commit(number, after=False):
    """Inject a failure just before or after the n-th table commit and expect the job to raise it."""
    commit = SharedPath.create_text
    counter = itertools.count(1)

    def commit_or_fail(path, text):
        should_fail = "/_versions/" in str(path) and next(counter) == number
        if after or not should_fail:
            commit(path, text)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with mock.patch.object(SharedPath, "create_text", commit_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def solve_page_rank(nodes, weights, damping=0.85):
    """Compute exact PageRank scores from edge weights keyed by (source, destination)."""
    index = {node: position for position, node in enumerate(nodes)}
    transitions = np.zeros((len(index), len(index)))
    for (src, dst), weight in weights.items():
        transitions[index[src], index[dst]] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport = np.full(len(index), (1 - damping) / len(index))
    return dict(
        zip(
            index,
            np.linalg.solve(np.eye(len(index)) - damping * transitions.T, teleport),
        )
    )


def edit_distance(a, b):
    previous = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        current = [i]
        for j, y in enumerate(b, start=1):
            current.append(
                min(previous[j] + 1, current[-1] + 1, previous[j - 1] + (x != y))
            )
        previous = current
    return previous[-1]
