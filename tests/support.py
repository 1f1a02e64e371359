"""Helpers for building small test tables and comparing results."""

import io
import json
import math
from collections import defaultdict
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lyrictide.sources.tables import SCHEMAS

# Test timestamps are offsets from the start of this 240-second batch.
FIRST_BATCH_ID = 7_000_000


def at(seconds):
    return datetime.fromtimestamp(FIRST_BATCH_ID * 240 + seconds, UTC)


def make_message_payload(text, **fields):
    return json.dumps({"text": text, **fields})


def numbered(lines):
    """Assign increasing, non-consecutive line numbers to lines."""
    return [(3 * index + 1, line) for index, line in enumerate(lines)]


def create_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark, rows, schema):
    """Build a DataFrame from tuples; ``schema`` is DDL or the name of an input table."""
    return spark.createDataFrame(create_arrow_table(rows, schema))


def write_tables(tables_dir, **tables):
    tables_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(create_arrow_table(rows, name), tables_dir / f"{name}.parquet")
    return str(tables_dir)


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def collect_dicts(table):
    """Return the rows of a DataFrame or an Arrow table as dictionaries."""
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def group_rows(table, *keys):
    groups = defaultdict(list)
    for row in collect_dicts(table):
        groups[tuple(row[key] for key in keys)].append(row)
    return dict(groups)


def get_physical_plan(df):
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def run_sql(sql, tables_dir):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(tables_dir).glob("*.parquet"):
            file_glob = f"{path}/*.parquet" if path.is_dir() else str(path)
            connection.read_parquet(file_glob).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_tuples(table):
    """Return the rows of a DataFrame, an Arrow table or a list in a canonical order."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*[column.to_pylist() for column in table.columns])
    return sorted(
        map(tuple, table), key=lambda row: [_sort_key(value) for value in row]
    )


def _sort_key(value):
    if isinstance(value, list):
        return 1, [_sort_key(element) for element in value]
    return (
        (0, 0)
        if value is None
        else (1, round(value, 6) if isinstance(value, float) else value)
    )


def _values_match(left, right):
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def assert_same_rows(actual, expected):
    actual = collect_sorted_tuples(actual)
    expected = collect_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_same_table(actual, expected):
    assert actual.column_names == expected.column_names, expected.column_names
    assert_same_rows(actual, expected)
