"""Read and write Parquet, CSV or JSON files in landing directories."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierhouse.functions.columns import any_of, quoted
from tierhouse.functions.dates import utc_now

FILE_LINEAGE_COLUMNS = ("_source_file", "_file_time", "_ingested_at")

# Spark's default formats truncate timestamps to milliseconds.
MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# RFC 4180 quoting with a header, and no whitespace trimming.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_WRITE_OPTIONS = {
    "csv": _CSV_DIALECT | MICROSECOND_TIMESTAMP_OPTIONS,
    "json": MICROSECOND_TIMESTAMP_OPTIONS,
}


def write_files(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    *,
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
) -> None:
    """Write `df` with the given Spark save mode, using options that round-trip losslessly through a `Feed`."""
    options = _WRITE_OPTIONS.get(file_format, {})
    df.write.save(
        path,
        format=file_format,
        mode=mode,
        partitionBy=list(partition_by) or None,
        **options,
    )


@dataclass(frozen=True)
class Feed:
    """A file source with a declared schema, readable as a batch or incrementally as a stream.

    A batch read infers the schema if none is given. `options` are passed to Spark's reader, e.g. `dateFormat`,
    `nullValue` or `maxFilesPerTrigger`.

    A large CSV file is splittable across tasks only if each record is on one line. Set `line_breaks` if quoted values
    may contain line breaks. Otherwise a malformed line fails the read instead of being silently lost.
    """

    spark: SparkSession
    path: str
    schema: StructType | str | None
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    line_breaks: bool = False

    def read(self) -> DataFrame:
        options = self._options() | ({} if self.schema else {"inferSchema": "true"})
        return self.spark.read.load(self.path, self.file_format, self.schema, **options)

    def stream(self) -> DataFrame:
        return self.spark.readStream.load(
            self.path, self.file_format, self.schema, **self._options()
        )

    def land(self, df: DataFrame) -> "Feed":
        """Append `df` to the landing directory as new files."""
        write_files(df, self.path, self.file_format, mode="append")
        return self

    def _options(self) -> dict[str, str]:
        if self.file_format != "csv":
            return dict(self.options)
        parser_options = (
            {"multiLine": "true"}
            if self.line_breaks
            else {"mode": "FAILFAST", "columnPruning": "false"}
        )
        # Spark's default `nullValue` is empty, so quoted empty strings are also read as null. With a sentinel that
        # never occurs in the data, only unquoted empty fields become null.
        return {
            **_CSV_DIALECT,
            **parser_options,
            "nullValue": uuid.uuid4().hex,
            **self.options,
        }


def has_line_breaks(df: DataFrame) -> bool:
    """Return whether any string value in `df` would span multiple lines in a CSV file."""
    string_columns = [quoted(name) for name, dtype in df.dtypes if dtype == "string"]
    return not df.filter(
        any_of(F.col(name).contains(char) for name in string_columns for char in "\r\n")
    ).isEmpty()


def with_file_lineage(df: DataFrame) -> DataFrame:
    """Add lineage columns: source file path, file modification time and ingestion time."""
    lineage_exprs = [
        F.col("_metadata.file_path"),
        F.col("_metadata.file_modification_time"),
        utc_now(),
    ]
    return df.withColumns(dict(zip(FILE_LINEAGE_COLUMNS, lineage_exprs)))
