"""Test data builders and assertion helpers."""

import json
import math
from collections import Counter
from collections.abc import Iterator
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from watchtide import schema

TABLE_SCHEMAS = {
    "user_events": schema.EVENTS,
    "event_messages": schema.MESSAGES,
    "outbound_events": schema.EVENT_FIELDS,
    "offset_commits": schema.OFFSET_COMMITS,
    "hourly_increments": schema.HOURLY_ENGAGEMENT,
}
NOON = datetime(2024, 1, 30, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(value: str | int | datetime) -> datetime:
    """Convert an ISO string or an offset in seconds from ``NOON`` to a datetime."""
    if isinstance(value, int):
        return NOON + timedelta(seconds=value)
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def event(event_time=0, user="u1", video="c1", action="view", **overrides) -> dict:
    """Build a stored event row, using defaults for unspecified fields."""
    timestamp = at(event_time)
    values = (
        "e1",
        user,
        video,
        action,
        "web",
        "North",
        "s1",
        timestamp,
        None,
        timestamp.date(),
    )
    return dict(zip(schema.EVENTS, values, strict=True)) | overrides


def wire_text(row: dict) -> str:
    """Serialize an event to the JSON payload a producer would send."""
    return json.dumps(
        {name: row[name] for name in schema.EVENT_FIELDS}
        | {"timestamp": row["timestamp"].isoformat()}
    )


def make_message(
    offset: int, value: dict | str | None, partition=0, arrival=0, key=None
) -> dict:
    """Build a message row from an event or a raw payload."""
    payload = wire_text(value) if isinstance(value, dict) else value
    return dict(
        zip(
            schema.MESSAGES, (partition, offset, at(arrival), key, payload), strict=True
        )
    )


def create_arrow_table(rows: list, columns: schema.Columns) -> pa.Table:
    """Create an Arrow table from dict or tuple rows."""
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def create_df(
    spark: SparkSession, rows: list, columns: schema.Columns = schema.EVENTS
) -> DataFrame:
    """Create a DataFrame from dict or tuple rows."""
    return spark.createDataFrame(
        create_arrow_table(rows, columns), schema.to_ddl(columns)
    )


def create_messages_df(spark: SparkSession, values: list) -> DataFrame:
    """Create a DataFrame of messages in one topic partition from events or raw payloads."""
    return create_df(
        spark,
        [make_message(offset, value) for offset, value in enumerate(values)],
        schema.MESSAGES,
    )


def collect_tuples(result: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, preserving row order."""
    return [tuple(row) for row in result.collect()]


def to_multiset(rows: DataFrame | list[dict]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(
        collect_tuples(rows)
        if isinstance(rows, DataFrame)
        else (tuple(row.values()) for row in rows)
    )


def list_data_files(location: str) -> set[Path]:
    """Return the table's Parquet files that are visible to readers."""
    paths = Path(location).rglob("*.parquet")
    return {
        path
        for path in paths
        if not any(part.startswith("_") for part in path.relative_to(location).parts)
    }


def plan_of(result: DataFrame) -> str:
    """Return the physical plan as a string."""
    return result._jdf.queryExecution().executedPlan().toString()


def collect_shuffle_stats(result: DataFrame) -> list[tuple[int, int]]:
    """Execute the query and return the partition count and records written for each shuffle."""

    def walk_plan(node) -> Iterator[tuple[int, int]]:
        if node.nodeName() == "Exchange":
            yield node.numPartitions(), node.metrics().apply(
                "shuffleRecordsWritten"
            ).value()
        if node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        for child_index in range(node.children().size()):
            yield from walk_plan(node.children().apply(child_index))

    result.collect()
    return list(walk_plan(result._jdf.queryExecution().executedPlan().executedPlan()))


def connect_duckdb(data_dir: str):
    """Open a DuckDB connection with the dataset's tables registered as views."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        connection.sql(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    return connection


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], ordered: bool = False
) -> None:
    """Assert that rows are equal, comparing floats with a relative tolerance."""
    if not ordered:
        actual, expected = (sorted(rows, key=_sort_key) for rows in (actual, expected))
    mismatches = [
        (a, b)
        for a, b in zip(actual, expected, strict=False)
        if not all(map(_is_close, a, b))
    ]
    assert not mismatches, mismatches[:3]
    assert len(actual) == len(expected)


def assert_matches_sql(
    result: DataFrame, sql: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that a DataFrame has the same columns and rows as the DuckDB query result."""
    expected = connect_duckdb(data_dir).sql(sql)
    assert result.columns == list(expected.columns)
    assert_same_rows(collect_tuples(result), expected.fetchall(), ordered)


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _is_close(a, b) -> bool:
    return type(a) is type(b) and (
        math.isclose(a, b, rel_tol=1e-9) if isinstance(a, float) else a == b
    )
