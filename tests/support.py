"""Helpers for building small inputs and comparing results."""

import json
import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from aislepulse import schemas
from aislepulse.rules import EVENT_WEIGHTS

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def create_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    """Create an Arrow table from rows and a DDL schema such as 'name string, size int'."""
    types = {
        name: _ARROW_TYPES[type_name]
        for name, type_name in map(str.split, schema.split(","))
    }
    records = [dict(zip(types, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(types))


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema."""
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def event(
    time, kind="view", product="p", category="toys", user="u", session="s", weight=None
):
    """Build one row of the refined events table."""
    time = parse_utc(time) if isinstance(time, str) else time
    date_parts = (time.year, time.month, time.day) if time else (None, None, None)
    weight = EVENT_WEIGHTS.get(kind, 0) if weight is None else weight
    return (time, kind, product, "1", category, user, session, *date_parts, weight)


def create_events_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with the refined events schema."""
    return create_df(spark, rows, schemas.REFINED_EVENTS)


def make_payload(
    time, kind="view", product="p", category="toys.cars", user="u", **overrides
) -> bytes:
    """Build the JSON payload for one event."""
    values = (time and f"{time} UTC", kind, product, "1", category, user, "s")
    return json.dumps(
        dict(zip(schemas.RAW_FIELDS, values, strict=True)) | overrides
    ).encode()


def create_messages_df(
    spark: SparkSession, payloads: Iterable, received_at="2024-03-03"
) -> DataFrame:
    """Create a DataFrame of messages with the same arrival time and offsets starting at 0."""
    rows = [
        (0, offset, parse_utc(received_at), payload)
        for offset, payload in enumerate(payloads)
    ]
    return create_df(spark, rows, schemas.MESSAGES)


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as sorted tuples, with timestamps normalized to UTC."""
    columns = [
        map(_normalize_value, column.to_pylist())
        for column in _as_arrow(result).columns
    ]
    return sort_rows(zip(*columns, strict=True))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, comparing non-float columns before float columns."""
    return sorted(
        rows,
        key=lambda row: (
            [
                (value is not None, 0 if isinstance(value, float) else value)
                for value in row
            ],
            [value for value in row if isinstance(value, float)],
        ),
    )


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL with a view for each Parquet table in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in order, comparing floats with a relative tolerance."""
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    result: DataFrame | pa.Table, data_dir: str, statement: str
) -> None:
    """Assert that a result has the same column names, types and rows as the SQL output."""
    actual = _as_arrow(result)
    expected = run_sql(data_dir, statement)
    assert expected.num_rows, "the input gives the statement nothing to return"
    assert _layout(actual) == _layout(
        expected
    ), f"{_layout(actual)} != {_layout(expected)}"
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _normalize_value(value):
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9)
    return got == wanted


def _layout(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).split("[")[0].split("<")[0])
        for field in table.schema
    ]
