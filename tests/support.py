"""Helpers for building small test DataFrames and comparing results."""

import json
import math
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from paywarden.schemas import TABLE_SCHEMAS

START = datetime(2024, 1, 1, tzinfo=UTC)


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def table(spark, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of `table_name`. Columns missing from a row are null."""
    columns = StructType.fromDDL(TABLE_SCHEMAS[table_name]).fieldNames()
    if not rows:
        return spark.createDataFrame([], TABLE_SCHEMAS[table_name])
    return spark.createDataFrame(
        pa.table({column: [row.get(column) for row in rows] for column in columns}),
        TABLE_SCHEMAS[table_name],
    )


def make_event(
    seq: int,
    user: str | None,
    arrival_seconds: float,
    amount: str | int | None,
    **overrides,
) -> dict:
    decimal_amount = None if amount is None else Decimal(amount)
    return {
        "seq": seq,
        "txn_id": f"t{seq}",
        "user_id": user,
        "arrived_at": timestamp_at(arrival_seconds),
        "amount": decimal_amount,
        **overrides,
    }


def make_message(
    offset: int, arrival_seconds: float, payload: dict | str | None, partition: int = 0
) -> dict:
    payload_text = json.dumps(payload) if isinstance(payload, dict) else payload
    return {
        "topic_partition": partition,
        "topic_offset": offset,
        "arrived_at": timestamp_at(arrival_seconds),
        "payload": payload_text,
    }


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` (all by default) as tuples, sorted with nulls first."""
    return sorted(
        (tuple(row.values()) for row in collect_records(df.select(*columns or "*"))),
        key=_nulls_first_key,
    )


def run_sql(data_dir: Path | str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that columns and rows match, ignoring order. Floats are compared with a small tolerance."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert sorted(actual_table.column_names) == sorted(expected_table.column_names)
    assert actual_table.num_rows == expected_table.num_rows
    sort_columns = sorted(
        actual_table.column_names,
        key=lambda name: pa.types.is_floating(actual_table[name].type),
    )
    sorted_tables = [
        sorted(
            zip(*[arrow_table[name].to_pylist() for name in sort_columns]),
            key=_nulls_first_key,
        )
        for arrow_table in (actual_table, expected_table)
    ]
    for left, right in zip(*sorted_tables):
        assert all(map(_values_match, left, right)), f"{sort_columns}:\n{left}\n{right}"


@contextmanager
def capture_task_metrics(spark, folder: Path) -> Iterator[Counter]:
    """Yield a Counter of the rows that the block's tasks `read`, `shuffled` and `wrote`.

    It is populated on exit from an event log in `folder`. Spark counts a cached batch of rows as one row read.
    """
    context = spark._jsc.sc()
    jvm = spark._jvm
    metrics = Counter()
    log_path = folder / f"events-{uuid4().hex}"
    log_conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_path.name,
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        log_conf,
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        yield metrics
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    for line in log_path.read_bytes().splitlines():
        if task_metrics := json.loads(line).get("Task Metrics"):
            metrics["read"] += task_metrics["Input Metrics"]["Records Read"]
            metrics["shuffled"] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            metrics["wrote"] += task_metrics["Output Metrics"]["Records Written"]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _nulls_first_key(row: tuple) -> tuple:
    return tuple(
        (0,) if value is None else (2,) if value != value else (1, value)
        for value in row
    )
