"""Extract typed fields from the JSON bodies of app messages."""

from functools import partial

from pyspark.sql import DataFrame

from tierhouse.functions.columns import alias_columns
from tierhouse.functions.json_fields import (
    json_decimal,
    json_integer,
    json_string,
    parse_object,
)

AMOUNT_FIELD = "transaction_amount_usd"
FIELD_PARSERS = {
    "app_version": json_string,
    "os": json_string,
    "error_code": json_string,
    "session_duration_sec": json_integer,
    AMOUNT_FIELD: partial(
        json_decimal, text="metadata_json", key=AMOUNT_FIELD, data_type="decimal(18,2)"
    ),
}


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse batch or streaming messages into one row each. Malformed JSON and type mismatches produce nulls."""
    parsed = messages.withColumn(
        "_body", parse_object("metadata_json", list(FIELD_PARSERS))
    )
    fields = {name: parser(f"_body.{name}") for name, parser in FIELD_PARSERS.items()}
    is_malformed = "metadata_json IS NOT NULL AND _body IS NULL"
    return parsed.select(
        "event_id", "ingest_ts", *alias_columns(**fields, is_malformed=is_malformed)
    )
