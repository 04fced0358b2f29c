"""Helpers for building small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import create_df
from tierhouse.llm.queries import LABEL_SCHEMA
from tierhouse.sources.tables import SCHEMAS

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two WORDS",
    "ÉCOLE école İ ß 😀 x y",
    "a\0b\x1cc\x0bd\x0ce\x7ff",
    "12 34 ...",
]


def prose(seed: int, words: int = 80, letters: str = "aeioubdklmnprst") -> str:
    """Generate deterministic random text. Texts from different seeds have almost no words in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(words)
    )


def create_texts_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a DataFrame of texts, using each text's index as its `doc_id`."""
    return create_df(spark, "doc_id bigint, text string", list(enumerate(texts)))


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def write_tables(
    data_dir: Path,
    documents: list[dict],
    labels: list[dict] = (),
    benchmark: list[dict] = (),
) -> str:
    """Write the source tables as Parquet and return their directory. `doc_id` defaults to the document's index."""
    tables = {
        "documents": (
            SCHEMAS["documents"],
            [{"doc_id": doc_id, **row} for doc_id, row in enumerate(documents)],
        ),
        "labels": (LABEL_SCHEMA, labels),
        "benchmark": (SCHEMAS["benchmark"], benchmark),
    }
    for name, (schema, rows) in tables.items():
        table = pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(schema))
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)
