"""Test helpers for building small data directories and comparing results."""

import io
import math
import os
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from creditroll import sql_specs
from creditroll.schema import (
    FEED_COLUMNS,
    FEED_SCHEMA,
    LINES_SCHEMA,
    TABLES,
    UPDATES_SCHEMA,
)

INPUT_SCHEMAS = {
    "catalog_feed": FEED_SCHEMA,
    "feed_updates": UPDATES_SCHEMA,
    "feed_lines": LINES_SCHEMA,
    **{f"stored_{name}": table.schema for name, table in TABLES.items()},
}
START_TIME = datetime(2025, 3, 3, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}
_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "VARCHAR[]": "array<string>"}


def get_test_data_dir(scale: str) -> str:
    """Return the directory of the supplied test tables for a scale factor, such as `sf0.01`."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def write_table(path: Path, schema: str, rows: Iterable[dict | tuple]) -> None:
    fields = [column.split() for column in schema.split(", ")]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, arrow_schema), path)


def write_data_dir(data_dir: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write all input tables to a data directory. Omitted tables are written empty."""
    assert tables.keys() <= INPUT_SCHEMAS.keys()
    for name, schema in INPUT_SCHEMAS.items():
        write_table(data_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(data_dir)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_feed_values(**overrides: str | None) -> dict:
    """Return the column values of a valid feed row, with any overrides applied."""
    defaults = {
        "title": "Name",
        "tconst": "tt1",
        "title_type": "movie",
        "primary_title": "Film",
        "nconst": "nm1",
        "primary_name": "Person",
        "category": "actor",
    }
    assert overrides.keys() <= set(FEED_COLUMNS)
    return dict.fromkeys(FEED_COLUMNS) | defaults | overrides


def make_feed_row(line_no: int, **overrides: str | None) -> dict:
    return {"line_no": line_no} | make_feed_values(**overrides)


def make_update_row(
    update_id: int, batch_no: int, hour: float | None, **overrides: str | None
) -> dict:
    """Build an update changed `hour` hours and received `batch_no` days after `START_TIME`."""
    return {
        "update_id": update_id,
        "batch_no": batch_no,
        "received_at": START_TIME + timedelta(days=batch_no),
        "changed_at": None if hour is None else START_TIME + timedelta(hours=hour),
    } | make_feed_values(**overrides)


def make_credit_rows(edges: Iterable[tuple[int, int]]) -> list[tuple]:
    return [
        (person, content, 1, None, None, False)
        for person, content in sorted(set(edges))
    ]


def create_test_session(
    spark: SparkSession, settings: dict[str, object]
) -> SparkSession:
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, str(value))
    return session


@contextmanager
def side_by_side(request: pytest.FixtureRequest, run: Callable) -> Iterator[Callable]:
    """Submit `run` for each selected case in a module and yield a function to await a case's result.

    Cases run concurrently because a single job on small tables leaves most cores idle.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    ]
    with ThreadPoolExecutor(4) as pool:
        futures = {frozenset(case.items()): pool.submit(run, **case) for case in cases}
        yield lambda **case: futures[frozenset(case.items())].result()
        pool.shutdown(cancel_futures=True)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(data_dir: str, query: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a query in DuckDB and return its schema, using Spark type names, and its sorted rows."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(query)
        dtypes = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, dtypes)), _sort_rows(result.fetchall())


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    if actual == expected:
        return
    for row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), (row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def assert_matches_sql(df: DataFrame, spec_name: str, data_dir: str) -> None:
    columns, expected = run_sql(data_dir, sql_specs.load(spec_name))
    assert df.dtypes == columns, (df.dtypes, columns)
    assert_same_rows(collect_sorted_rows(df), expected)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9)
    return found == wanted


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def normalise_timestamp(value: object) -> object:
        if isinstance(value, datetime) and value.tzinfo:
            return value.astimezone(UTC).replace(tzinfo=None)
        return value

    def sort_key(row: tuple) -> tuple:
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), [value for value in row if isinstance(value, float)]

    return sorted((tuple(map(normalise_timestamp, row)) for row in rows), key=sort_key)
