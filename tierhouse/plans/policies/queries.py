"""Retrieval queries over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tierhouse.operators.schema import with_lineage
from tierhouse.plans import REPORTING_DATE
from tierhouse.plans.policies import retrieval
from tierhouse.sources.tables import load
from tierhouse.storage.lake import published


def _load_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return retrieval.chunk_documents(load(spark, data_dir, "documents"))


def policy_chunk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the documents into numbered chunks and publish them as a table."""
    chunks = _load_chunks(spark, data_dir)
    stored = published(
        "bronze_policy_chunks", with_lineage(chunks, "policy_library", REPORTING_DATE)
    )
    return stored.select(chunks.columns)


def policy_text_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three chunks for each question by TF-IDF similarity."""
    return retrieval.retrieve_top_chunks(
        retrieval.index(_load_chunks(spark, data_dir)),
        load(spark, data_dir, "benchmark"),
    )


def policy_grounded_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a short extractive answer to each question from its three most relevant chunks."""
    chunks = _load_chunks(spark, data_dir)
    return retrieval.answer_questions(
        chunks, retrieval.index(chunks), load(spark, data_dir, "benchmark")
    )
