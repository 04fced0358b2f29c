"""JSON ingestion with schema evolution for sources that add fields over time."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tierhouse.sources.files import with_file_lineage
from tierhouse.storage.lake import Lake
from tierhouse.storage.table import BatchId
from tierhouse.streaming.runner import run_foreach_batch

RESCUED_DATA_COLUMN = "_rescued_data"
CORRUPT_RECORD_COLUMN = "_unreadable_record"

_MAX_FIELDS_IN_ERROR = 20

# Maps a new field's inferred JSON type to a Spark type. Nested and mixed-type values are stored as JSON strings.
_COLUMN_TYPES: dict[str, DataType] = {
    "BOOLEAN": BooleanType(),
    "BIGINT": LongType(),
    "DECIMAL": DoubleType(),
    "DOUBLE": DoubleType(),
}


class SchemaChangedError(ValueError):
    """Raised when the source has fields outside the table schema and schema evolution is not allowed."""


def ingest_json(
    lake: Lake,
    name: str,
    source_dir: str,
    schema: str,
    on_new_field: Literal["add", "rescue", "fail"] = "add",
) -> DataFrame:
    """Append new JSON Lines files from `source_dir` to a table whose initial schema is `schema`.

    A new field is added as a column that is null for existing rows (`add`), is stored as JSON in `_rescued_data`
    (`rescue`), or fails the run before its batch is written (`fail`). After a failure, the same files can be ingested
    in another mode. A record that cannot be parsed with the schema is preserved in full in `_unreadable_record`.
    Add mode does not limit the number of new columns, so use rescue mode for sources with dynamic keys.
    """
    raw_df = with_file_lineage(lake.spark.readStream.text(source_dir))
    metadata_columns = [
        RESCUED_DATA_COLUMN,
        CORRUPT_RECORD_COLUMN,
        *raw_df.drop("value").columns,
    ]
    table = lake.table(name).create(
        _parse_records(raw_df, StructType.fromDDL(schema)).schema
    )

    def ingest_batch(batch_df: DataFrame, batch: BatchId) -> None:
        data_fields = [
            field for field in table.read().schema if field.name not in metadata_columns
        ]
        if on_new_field == "fail":
            _reject_new_fields(batch_df, StructType(data_fields))
        new_fields = (
            _infer_new_fields(batch_df, StructType(data_fields))
            if on_new_field == "add"
            else []
        )
        parsed_df = _parse_records(batch_df, StructType(data_fields + new_fields))
        table.append(
            (
                parsed_df
                if on_new_field == "rescue"
                else parsed_df.drop(RESCUED_DATA_COLUMN)
            ),
            batch=batch,
            add_columns=True,
        )

    run_foreach_batch(raw_df, lake, name, ingest_batch)
    return table.read()


def _extract_unknown_fields(schema: StructType) -> Column:
    return F.map_filter(
        F.from_json("value", "map<string,variant>"),
        lambda key, _: ~key.isin(schema.names),
    )


def _parse_records(df: DataFrame, schema: StructType) -> DataFrame:
    permissive_schema = StructType(
        [*schema.fields, StructField(CORRUPT_RECORD_COLUMN, StringType())]
    )
    record = F.from_json(
        "value", permissive_schema, {"columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN}
    )
    rescued_data = F.nullif(F.to_json(_extract_unknown_fields(schema)), F.lit("{}"))
    parsed_df = df.withColumns(
        {"_record": record, RESCUED_DATA_COLUMN: rescued_data}
    ).drop("value")
    return parsed_df.select("_record.*", *parsed_df.drop("_record").columns)


def _reject_new_fields(df: DataFrame, schema: StructType) -> None:
    """Raise `SchemaChangedError` if any record has a field outside `schema`, even if its value is null."""
    unknown_fields = (
        df.select(F.explode(F.map_keys(_extract_unknown_fields(schema))))
        .distinct()
        .take(_MAX_FIELDS_IN_ERROR)
    )
    if unknown_fields:
        raise SchemaChangedError(
            f"unexpected fields: {sorted(name for (name,) in unknown_fields)}"
        )


def _infer_new_fields(df: DataFrame, schema: StructType) -> list[StructField]:
    """Infer the fields missing from `schema`. All-null fields have no type yet and are deferred to a later batch."""
    field_values_df = df.select(
        F.explode(_extract_unknown_fields(schema)).alias("name", "content")
    )
    field_types_df = field_values_df.groupBy("name").agg(
        F.schema_of_variant_agg("content").alias("json_type")
    )
    inferred_fields = field_types_df.filter("json_type != 'VOID'").collect()
    return [
        StructField(name, _COLUMN_TYPES.get(json_type.partition("(")[0], StringType()))
        for name, json_type in sorted(inferred_fields)
    ]
