"""Helpers for building test data and comparing results."""

import json
import math
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickmill.publishing import Storage
from clickmill.schema import (
    ARCHIVED_EVENT_SCHEMA,
    LANDED_LINE_SCHEMA,
    MESSAGE_SCHEMA,
    PROCESSED_SCHEMA,
    PROCESSED_FIELDS,
)

START = datetime(2025, 3, 8, 23, 0, tzinfo=UTC)
START_MS = int(START.timestamp()) * 1000
MINUTE_MS = 60_000

# Sentinel: pass as a field value to omit that field from the event.
ABSENT = object()


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_event(**fields) -> dict:
    """Build an event from valid purchase defaults, overridden by `fields`."""
    defaults = {
        "user_id": "u1",
        "event_timestamp": START_MS,
        "event_type": "purchase",
        "product_id": "p1",
        "session_id": "s1",
        "event_properties": {"price": "12.5"},
    }
    return {
        name: value
        for name, value in {**defaults, **fields}.items()
        if value is not ABSENT
    }


def make_event_line(**fields) -> str:
    return json.dumps(make_event(**fields))


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts via Arrow."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def events(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a DataFrame of archived events; `archived_at` defaults to the event time."""

    def get_archived_at(row: dict) -> datetime:
        return at(((row.get("event_timestamp") or START_MS) - START_MS) / 1000)

    return make_df(
        spark,
        ARCHIVED_EVENT_SCHEMA,
        [{"archived_at": get_archived_at(row), **row} for row in rows],
    )


def make_landing_df(spark: SparkSession, lines: list[str]) -> DataFrame:
    """Create a DataFrame of lines from a single landing file, timestamped one second apart."""
    rows = [("shop/a.json", n + 1, "shop", at(n), line) for n, line in enumerate(lines)]
    return make_df(spark, LANDED_LINE_SCHEMA, rows)


def make_deliveries_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of messages from (partition, offset, seconds after START, payload)."""
    return make_df(
        spark,
        MESSAGE_SCHEMA,
        [(*position, at(seconds), payload) for *position, seconds, payload in rows],
    )


def append(df: DataFrame, directory: Path) -> None:
    """Append `df` to a source directory as one Parquet file to simulate newly arrived data."""
    df.coalesce(1).write.mode("append").parquet(str(directory))


def write_files(root: Path, files: dict[str, str | bytes]) -> str:
    for name, content in files.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(root)


@contextmanager
def failing_rename(monkeypatch, ending: str, stays_down: bool = False):
    """Inject a rename failure and assert that the `with` block raises it.

    The first rename whose target ends with `ending` fails. If `stays_down` is set, all
    subsequent renames fail too.
    """
    original_rename, failures = Storage.rename, []

    def flaky_rename(storage: Storage, source: str, target: str) -> None:
        if stays_down if failures else target.endswith(ending):
            failures.append(target)
            raise OSError("storage is down")
        original_rename(storage, source, target)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="storage is down"
    ):
        patch.setattr(Storage, "rename", flaky_rename)
        yield


def list_visible_files(root: Path) -> list[str]:
    """Return the sorted relative paths of the files that Spark would read."""
    paths = (path.relative_to(root) for path in root.rglob("*") if path.is_file())
    return sorted(str(p) for p in paths if not any(part[0] in "_." for part in p.parts))


def read_processed(spark: SparkSession, path: str) -> DataFrame:
    """Read the processed table, restoring its partition columns to their schema positions."""
    return spark.read.schema(PROCESSED_SCHEMA).parquet(path).select(*PROCESSED_FIELDS)


def _normalize_value(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.10g}")
    return tuple(map(_normalize_value, value)) if isinstance(value, list) else value


def collect_tuples(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows with UTC timestamps, lists as tuples and floats to ten significant digits."""
    if isinstance(table, DataFrame):
        table = (table.select(*columns) if columns else table).toArrow()
    return [
        tuple(map(_normalize_value, row))
        for row in zip(*(c.to_pylist() for c in table.columns))
    ]


def collect_multiset(table: DataFrame | pa.Table, *columns: str) -> Counter:
    return Counter(collect_tuples(table, *columns))


def run_sql(statement: str, tables_dir: str) -> pa.Table:
    """Run a DuckDB statement over a directory of Parquet tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(tables_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(result: pa.Table, statement: str, tables_dir: str) -> None:
    expected = run_sql(statement, tables_dir)
    assert result.column_names == expected.column_names
    assert collect_multiset(result) == collect_multiset(expected)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by the session's tasks so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()
