"""Erasure queries over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tierhouse.plans import REPORTING_DATE
from tierhouse.plans.erasure import job
from tierhouse.sources.tables import load_all
from tierhouse.storage.lake import Lake


def customer_erasure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the erasure job and return before and after row counts per customer for each of the four tables."""
    sources = load_all(spark, data_dir, "customer_feed", "crm_notes", "core_txns")
    return job.run(Lake.scratch(spark), *sources, REPORTING_DATE)
