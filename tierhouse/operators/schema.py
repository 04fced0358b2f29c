"""Helpers for creating DataFrames and conforming them to a schema."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierhouse.functions.columns import quoted
from tierhouse.functions.dates import timestamp_ntz_literal
from tierhouse.session import estimate_partition_count


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    # limit(0) tells the optimiser that the DataFrame is empty, so it can prune joins and unions with it.
    return spark.createDataFrame([], schema).limit(0)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark knows its size and can read it without a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def numbers(spark: SparkSession, count: int) -> DataFrame:
    """Return `id` values from 0 to `count` - 1, with the partition count sized for generating that many rows."""
    return spark.range(0, count, numPartitions=estimate_partition_count(spark, count))


def conform_to_schema(rows: DataFrame, schema: StructType | str) -> DataFrame:
    """Select the columns in `schema` by name and cast them to its types, filling missing columns with null."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if rows.dtypes == [
        (field.name, field.dataType.simpleString()) for field in struct_type
    ]:
        return rows
    columns = {name: F.col(quoted(name)) for name in rows.columns}
    return rows.select(
        [
            columns.get(field.name, F.lit(None)).cast(field.dataType).alias(field.name)
            for field in struct_type
        ]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_literal_columns(rows: DataFrame, **labels: object) -> DataFrame:
    """Prepend literal columns to `rows` to identify their source after a union."""
    return rows.select(
        *(F.lit(value).alias(name) for name, value in labels.items()), "*"
    )


def with_lineage(rows: DataFrame, source_system: str, as_of: date) -> DataFrame:
    """Add lineage columns to raw rows. The timestamp and batch ID derive from `as_of`, so reruns are idempotent."""
    return rows.withColumns(
        {
            "_ingested_at": timestamp_ntz_literal(as_of),
            "_source_system": F.lit(source_system),
            "_batch_id": F.lit(f"{source_system}-{as_of:%Y%m%d}"),
        }
    )
