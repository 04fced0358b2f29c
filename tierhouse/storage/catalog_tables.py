"""Register lake tables in the Spark catalog, with statistics for cost-based join planning."""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from tierhouse.functions.columns import quoted
from tierhouse.operators.schema import create_small_df
from tierhouse.storage.folder import Folder
from tierhouse.storage.lake import Lake

_STATISTICS_SCHEMA = """table_name string, column_name string, row_count bigint, null_count bigint, distinct_count bigint,
    min_value double, max_value double"""


def publish_to_catalog(lake: Lake, database: str, name: str, rows: DataFrame) -> str:
    """Write `rows` to the lake, register `database.name` and analyse all columns. Return the qualified table name.

    The catalog table is external, so replacing it deletes no files. Raises `ValueError` rather than replacing a
    managed table of the same name. Spark uses the column statistics if `spark.sql.cbo.enabled` is set.
    """
    spark = lake.spark
    table = lake.table(name)
    qualified_name = f"{quoted(database)}.{quoted(name)}"
    if (
        spark.catalog.tableExists(qualified_name)
        and spark.catalog.getTable(qualified_name).tableType != "EXTERNAL"
    ):
        raise ValueError(
            f"{qualified_name} is not an external table, and replacing it would delete its data"
        )
    stored_df = table.overwrite(rows)
    [location] = Folder(spark, table.path).absolute(table.latest().paths)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {{path}}",
        path=lake.path("_database"),
    )
    spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
    spark.catalog.createTable(qualified_name, location, "parquet", stored_df.schema)
    spark.sql(f"ANALYZE TABLE {qualified_name} COMPUTE STATISTICS FOR ALL COLUMNS")
    return qualified_name


def get_catalog_statistics(spark: SparkSession, tables: Mapping[str, str]) -> DataFrame:
    """Return the catalog's column statistics for analysed tables, without scanning any data.

    `tables` maps labels to qualified table names. `distinct_count` is approximate. Only numeric columns have a
    `min_value` and a `max_value`.
    """
    stats_rows = []
    for label, qualified_name in tables.items():
        table_metadata = json.loads(
            spark.sql(f"DESCRIBE TABLE EXTENDED {qualified_name} AS JSON").first()[0]
        )
        for field in spark.table(qualified_name).schema:
            column_stats = dict(
                spark.sql(
                    f"DESCRIBE TABLE EXTENDED {qualified_name} {quoted(field.name)}"
                ).collect()
            )
            has_range = (
                isinstance(field.dataType, NumericType)
                and column_stats["min"] != "NULL"
            )
            counts = (
                table_metadata["statistics"]["num_rows"],
                int(column_stats["num_nulls"]),
                int(column_stats["distinct_count"]),
            )
            min_max = (
                float(column_stats[stat]) if has_range else None
                for stat in ("min", "max")
            )
            stats_rows.append((label, field.name, *counts, *min_max))
    return create_small_df(spark, stats_rows, _STATISTICS_SCHEMA)
