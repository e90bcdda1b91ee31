"""Helpers to write small source tables and to compare results."""

from collections import Counter
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from fleetloom.settings import AS_OF
from fleetloom.sources.schemas import SCHEMAS
from fleetloom.sources.tables import table_path
from fleetloom.spec_sql import spec_sql


def add_rows(data_dir, table_name, rows):
    """Append rows, given as dicts, to a table as a new Parquet file. Missing columns are null."""
    table_dir = Path(table_path(str(data_dir), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))
    pq.write_table(table, table_dir / f"{uuid4().hex}.parquet")


def write_tables(data_dir, **tables):
    """Write all source tables and return the data directory path. Omitted tables are empty."""
    for table_name in SCHEMAS:
        add_rows(data_dir, table_name, tables.get(table_name, ()))
    return str(data_dir)


def read_rows(data_dir, table_name):
    """Read a source table's rows as dicts."""
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def count_rows_per_write(table_dir):
    """Return the on-disk row count for each write to a stored table, oldest first."""
    write_dirs = sorted(Path(table_dir).glob("write=*"))
    return [
        sum(pq.read_metadata(f).num_rows for f in write_dir.rglob("*.parquet"))
        for write_dir in write_dirs
    ]


def run_spec(data_dir, spec_name, as_of=AS_OF):
    """Run a job's SQL spec on a data directory with DuckDB and return the column names and rows."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            path = Path(table_path(str(data_dir), table))
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).to_view(table)
        result = conn.execute(spec_sql(spec_name, as_of))
        return [column[0] for column in result.description], result.fetchall()


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_order)


def assert_same_rows(actual, expected):
    """Assert that two collections of rows match, ignoring order, with a float tolerance of 1e-9."""
    actual, expected = (
        sorted(map(tuple, rows), key=_order) for rows in (actual, expected)
    )
    actual_counts, expected_counts = (
        Counter(map(_mask_floats, rows)) for rows in (actual, expected)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"unexpected {unexpected[:3]}, missing {missing[:3]}"
    assert _extract_floats(actual) == pytest.approx(
        _extract_floats(expected), rel=1e-9, abs=1e-9
    )


def assert_result_matches_spec(columns, rows, data_dir, spec_name):
    """Assert that the column names and rows match the output of the named SQL spec."""
    expected_columns, expected_rows = run_spec(data_dir, spec_name)
    assert (
        list(columns) == expected_columns
    ), f"{list(columns)} should be {expected_columns}"
    assert_same_rows(rows, expected_rows)


def assert_matches_spec(df, data_dir, spec_name):
    """Assert that a DataFrame matches the output of the named SQL spec."""
    assert_result_matches_spec(df.columns, df.collect(), data_dir, spec_name)


def final_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _order(row):
    return [
        (value is not None, value)
        for value in (*_mask_floats(row), *_extract_floats([row]))
    ]


def _mask_floats(row):
    return tuple(0.0 if isinstance(value, float) else value for value in row)


def _extract_floats(rows):
    return [value for row in rows for value in row if isinstance(value, float)]
