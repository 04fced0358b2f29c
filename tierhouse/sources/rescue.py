"""Permissive parsing of string columns: unparseable values are rescued as strings instead of failing the job."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Parser = Callable[[Column], Column]


def parse_with_rescue(df: DataFrame, parsers: Mapping[str, Parser]) -> DataFrame:
    """Replace each string column named in `parsers` with its parsed value.

    Nulls and empty strings count as missing, not invalid. Any other value that parses to null is preserved in
    `rescued_<field>`. `bad_fields` is a comma-separated list of those fields, and is empty for a valid row.
    """
    parsed_columns = {name: parser(F.col(name)) for name, parser in parsers.items()}
    invalid_flags = {
        name: (F.col(name) != "") & value.isNull()
        for name, value in parsed_columns.items()
    }
    rescued_columns = {
        f"rescued_{name}": F.when(is_invalid, F.col(name))
        for name, is_invalid in invalid_flags.items()
    }
    bad_fields = F.concat_ws(
        ",", *(F.when(is_invalid, name) for name, is_invalid in invalid_flags.items())
    )
    return df.withColumns(
        {**parsed_columns, "bad_fields": bad_fields, **rescued_columns}
    )
