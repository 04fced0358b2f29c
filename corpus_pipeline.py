"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage writes Parquet that the next stage reads back, so losing an executor never recomputes an earlier stage.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.llm.decontamination import drop_contaminated
from tierhouse.llm.mixing import mix_sources, compute_source_sizes
from tierhouse.llm.quality_rules import drop_low_quality
from tierhouse.llm.queries import (
    CONTAINMENT_PARAMS,
    NUM_SHARDS,
    SIMHASH_PARAMS,
    plan_standard_mix,
)
from tierhouse.llm.sharding import row_size, shard_corpus
from tierhouse.llm.simhash import drop_near_duplicates
from tierhouse.session import (
    build_session,
    new_scratch_path,
    repartition_if_few_files,
    temporary_scratch,
)
from tierhouse.sources.tables import load


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass all quality rules."""
    return drop_low_quality(repartition_if_few_files(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate group."""
    return drop_near_duplicates(docs, **SIMHASH_PARAMS)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`."""
    return drop_contaminated(
        docs, load(spark, sf_dir, "benchmark"), **CONTAINMENT_PARAMS
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times so that sources reach their target weights."""
    return mix_sources(docs, plan_standard_mix(compute_source_sizes(docs)))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a `shard` and `slot`, keeping shards roughly equal in byte size."""
    return shard_corpus(docs, NUM_SHARDS)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, writing each result to `output_dir/<stage name>`.

    The final output is partitioned by shard. `output_dir` defaults to a new path in the shared scratch directory.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with temporary_scratch():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(
                f"{output_dir}/{name}", partitionBy="shard" if stage is shard else None
            )
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs.select(result.columns)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the result of each stage")
    arguments = parser.parse_args()
    shards = run(
        build_session("corpus-pipeline"), arguments.data_dir, arguments.output_dir
    )
    shards.groupBy("shard").agg(
        F.count("*").alias("rows"), F.sum(row_size()).alias("bytes")
    ).sort("shard").show(NUM_SHARDS)
