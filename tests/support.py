"""Test helpers for comparing Spark and DuckDB results and capturing Spark execution metrics."""

import json
import re
import tomllib
from collections import Counter
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierhouse.session import new_scratch_path
from tierhouse.sources.tables import SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the source tables in `data_dir`."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            if name in sql:
                conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order. Only floats are compared with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    expected = expected.cast(
        pa.schema([field.with_nullable(True) for field in actual.schema])
    )
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in sort_fields:
        left, right = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert left.is_null().equals(
                right.is_null()
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=field.name,
            )
        elif not left.equals(right):
            idx = next(
                i
                for i, pair in enumerate(zip(left.to_pylist(), right.to_pylist()))
                if pair[0] != pair[1]
            )
            raise AssertionError(
                f"{field.name}: {actual.take([idx]).to_pylist()} != {expected.take([idx]).to_pylist()}"
            )


def assert_columns(df: DataFrame, query_name: str, test_file: str) -> None:
    """`rows` has the names and types that `result_columns.toml`, beside the test file, lists for the query."""
    expected = tomllib.loads(
        Path(test_file).with_name("result_columns.toml").read_text()
    )[query_name]
    assert [f"{name} {dtype}" for name, dtype in df.dtypes] == re.split(
        r",\s+", expected.strip()
    )


def create_df(
    spark: SparkSession, schema: str, rows: list[tuple] | list[dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts (missing fields become null). `schema` is DDL or a source table name."""
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    assert all(set(record) <= set(struct.names) for record in records)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a Counter of tuples, optionally selecting only `columns`."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def assert_rows(actual: DataFrame, expected: list[tuple]) -> None:
    assert to_multiset(actual) == Counter(expected)


def roc_auc(rows: Collection[Row], score_col: str) -> float:
    """Compute ROC AUC: the fraction of positive-negative pairs ranked correctly, with ties counting as half."""
    positives, negatives = (
        [row[score_col] for row in rows if row.label == label] for label in (1, 0)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / len(positives) / len(negatives)


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@dataclass
class ExecutionMetrics:
    """Physical plans for all actions, including writes, and input, output and shuffle totals across tasks."""

    plans: list[str]
    rows_read: int = 0
    rows_written: int = 0
    rows_shuffled: int = 0
    bytes_shuffled: int = 0

    def slow_operators(self) -> set[str]:
        """Return any Cartesian product, nested loop join or row-at-a-time Python UDF operators in the plans."""
        return set(
            re.findall(
                "CartesianProduct|NestedLoopJoin|BatchEvalPython", "".join(self.plans)
            )
        )


@contextmanager
def watched(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Record a Spark event log for the block. The yielded metrics are populated from it only on exit."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_dir = Path(new_scratch_path(spark, "events"))
    log_dir.mkdir(parents=True)
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        log_conf,
        sc.hadoopConfiguration(),
    )
    metrics = ExecutionMetrics([])
    sc.listenerBus().waitUntilEmpty(60_000)
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty(60_000)
        sc.removeSparkListener(listener)
        listener.stop()
    with (log_dir / "events").open() as event_log:
        for line in event_log:
            if "SQLExecutionStart" in line[:100]:
                metrics.plans.append(json.loads(line)["physicalPlanDescription"])
            elif "TaskEnd" in line[:100] and (
                task_metrics := json.loads(line).get("Task Metrics")
            ):
                metrics.rows_read += task_metrics["Input Metrics"]["Records Read"]
                metrics.rows_written += task_metrics["Output Metrics"][
                    "Records Written"
                ]
                metrics.rows_shuffled += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                metrics.bytes_shuffled += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
