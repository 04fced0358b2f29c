"""Shared helpers for corpus operators: batched text annotation, skew-tolerant joins and labelled sampling."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BooleanType, NumericType, StructType

from tierhouse.functions.columns import present, quoted, unique_column_name
from tierhouse.functions.draws import RandomDraws
from tierhouse.operators.joins import join_null_safe
from tierhouse.session import materialize, estimate_partition_count

CHUNK_BYTES = 2 << 20
MAX_BROADCAST_BYTES = 32 << 20
HOT_KEYS = 50_000

_BYTES_PER_FIELD = 16
# A Bloom filter of this size has a false positive rate of about 1% at ten million keys.
_FILTER_WORDS = 1 << 21
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def encode_utf8(text: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `CHUNK_BYTES` unless the session already configures a batch size.

    With long texts, Spark's default batch uses about 100 MB of off-heap memory per task, which is scarce on executors.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(CHUNK_BYTES))


def chunk_texts(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield whole texts in chunks of about `CHUNK_BYTES` to bound the consumer's memory usage."""
    chunk, chunk_bytes = [], 0
    for text in texts:
        chunk.append(text.as_py())
        chunk_bytes += len(chunk[-1])
        if chunk_bytes >= CHUNK_BYTES:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def annotate_documents(
    docs: DataFrame, columns: str, annotate: Callable[[list[bytes]], Iterable[tuple]]
) -> DataFrame:
    """Add `columns`, given as DDL, without a shuffle. `annotate` maps a chunk of texts to one tuple per text.

    Only the text column is serialized to Python, so the other columns may be of any type.
    """
    limit_arrow_batch_size(docs.sparkSession)
    schema = StructType.fromDDL(columns)
    arrow_type = to_arrow_type(schema)

    def annotate_batch(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(list(annotate(chunk)), arrow_type) for chunk in chunk_texts(texts)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # Spark would inline a deterministic UDF into a downstream filter on its result and evaluate it twice.
    annotate_udf = F.arrow_udf(annotate_batch, schema).asNondeterministic()
    struct_col = unique_column_name("_described", docs)
    output_cols = {name: F.col(struct_col)[name] for name in schema.names}
    return (
        docs.withColumn(struct_col, annotate_udf(encode_utf8()))
        .withColumns(output_cols)
        .drop(struct_col)
    )


def materialize_compact(rows: DataFrame, size: int, label: str) -> DataFrame:
    """Coalesce and `materialize` a shuffle output of about `size` narrow rows to avoid writing many small files."""
    return materialize(
        rows.coalesce(estimate_partition_count(rows.sparkSession, size)), label
    )


def _fits_in_bytes(df: DataFrame, max_bytes: int) -> bool:
    size = df.count() * len(df.columns) * _BYTES_PER_FIELD
    wide_cols = [
        quoted(field.name)
        for field in df.schema
        if not isinstance(field.dataType, NumericType | BooleanType)
    ]
    if wide_cols and 0 < size <= max_bytes:
        size += df.agg(F.sum(F.octet_length(F.to_json(F.struct(*wide_cols))))).first()[
            0
        ]
    return size <= max_bytes


def broadcast_if_small(df: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Broadcast a materialized table if its estimated size is within `max_bytes`. Larger tables are shuffled."""
    return (
        F.broadcast(df) if _fits_in_bytes(df, max_bytes or MAX_BROADCAST_BYTES) else df
    )


def join_with_bloom_filter(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner-join a materialized lookup table that matches only a small fraction of `rows`.

    If the table is too large to broadcast, a Bloom filter of at most `_FILTER_WORDS` 64-bit words is built from its
    keys and broadcast instead. Only rows that pass the filter are shuffled for the exact join.
    """
    if _fits_in_bytes(lookup, MAX_BROADCAST_BYTES):
        return rows.join(F.broadcast(lookup), key)
    word_col, bits_col = (unique_column_name(name, rows) for name in ("_word", "_bits"))
    hash_sql = f"xxhash64({quoted(key)})"
    word_index = F.expr(f"{hash_sql} & {_FILTER_WORDS - 1}")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (32, 40, 48)
        )
    )
    bloom_filter = F.broadcast(
        lookup.groupBy(word_index.alias(word_col)).agg(F.bit_or(mask).alias(bits_col))
    )
    candidates = rows.join(
        bloom_filter,
        (word_index == F.col(word_col)) & (F.col(bits_col).bitwiseAND(mask) == mask),
    )
    return candidates.drop(word_col, bits_col).join(lookup, key)


def join_skewed_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, count_col: str
) -> DataFrame:
    """Left-join a materialized lookup table with one row per `key` and that key's frequency in `rows` in `count_col`.

    At most `HOT_KEYS` keys are broadcast: all keys if they fit, otherwise those in more than 1 / `HOT_KEYS` of the
    rows. Only rows with the remaining keys are shuffled, so hot keys cannot skew a task. The join is null-safe.
    """
    n_keys, n_rows = lookup.agg(F.count("*"), F.sum(count_col)).first()
    if n_keys <= HOT_KEYS:
        return join_null_safe(rows, F.broadcast(lookup.drop(count_col)), [key], "left")
    hot_lookup = F.broadcast(
        lookup.where(F.col(count_col) > n_rows // HOT_KEYS).drop(count_col)
    )
    cold_rows = join_null_safe(
        join_null_safe(rows, hot_lookup, [key], "left_anti"),
        lookup.drop(count_col),
        [key],
        "left",
    )
    return join_null_safe(rows, hot_lookup, [key]).union(cold_rows)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label: str, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` labelled documents by ID hash, returning `doc_id`, `text` and a 0/1 `label`.

    Null labels and labels for unknown documents are ignored. If an ID has several labels, the highest is used.
    Examples are deduplicated on text and label, keeping the smallest ID.
    """
    binarized = labels.select(
        "doc_id", (F.col(label).cast("int") > 0).cast("int").alias("label")
    )
    valid_labels = (
        binarized.where(present("doc_id", "label"))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sample_key = RandomDraws("doc_id").fraction("example")
    # Pre-filter so that the final sort handles only a small multiple of the sample size.
    candidates = valid_labels.where(
        sample_key * valid_labels.count() < 2 * max_examples + 100
    )
    sampled = F.broadcast(candidates.orderBy(sample_key, "doc_id").limit(max_examples))
    examples = docs.select("doc_id", "text").join(sampled, "doc_id")
    return examples.groupBy("text", "label").agg(F.min("doc_id").alias("doc_id"))
