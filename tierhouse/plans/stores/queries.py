"""Store sales queries over a directory of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions.dates import timestamp_ntz_literal
from tierhouse.plans.stores import job, marts
from tierhouse.sources.tables import load
from tierhouse.storage.lake import Lake

FIRST_LOAD_DAY = date(2025, 6, 17)


def store_loyalty_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial and an incremental load, and return daily revenue by store and loyalty tier."""
    lake = Lake.scratch(spark)
    sales = load(spark, data_dir, "store_sales")
    is_initial_load = F.col("ingest_ts") < timestamp_ntz_literal(FIRST_LOAD_DAY)
    job.run(lake, sales.filter(is_initial_load))
    return job.run(lake, sales.filter(~is_initial_load))


def retail_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by store, month and payment method, with each method's share of monthly store revenue."""
    return marts.compute_payment_mix(load(spark, data_dir, "store_sales"))
