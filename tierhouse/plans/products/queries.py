"""Product queries over a directory of source tables."""

from datetime import datetime, time
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from tierhouse.operators.merge import compute_change_feed
from tierhouse.operators.schema import with_literal_columns, union_all
from tierhouse.plans import LOAD_DAYS
from tierhouse.plans.products import job, journal
from tierhouse.sources.tables import load
from tierhouse.storage.lake import Lake, published

AUDIT_TIMESTAMP = datetime(2025, 3, 15)
_ATTRIBUTES = journal.PRODUCT_CHANGES.attributes


def _load_half_year_snapshots(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    changes = load(spark, data_dir, "product_journal")
    return [journal.get_snapshot_before(changes, load_date) for load_date in LOAD_DAYS]


def product_cdc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension after CDC runs for the first two load dates and a final run on the full journal."""
    lake = Lake.scratch(spark)
    changes = load(spark, data_dir, "product_journal")
    for load_date in LOAD_DAYS[:-1]:
        job.capture_changes(lake, journal.filter_arrived_before(changes, load_date))
    return job.capture_changes(lake, changes)


def product_history_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 product history after three half-yearly loads."""
    lake = Lake.scratch(spark)
    changes = load(spark, data_dir, "product_journal")
    for load_date in LOAD_DAYS:
        job.load_history(lake, changes, load_date)
    return lake.read(job.HISTORY_TABLE)


def product_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change data feed for three half-yearly catalogue versions, starting from an empty table."""
    snapshots = _load_half_year_snapshots(spark, data_dir)
    feeds = [
        with_literal_columns(
            compute_change_feed(before, after, journal.KEYS), commit_version=version
        )
        for version, (before, after) in enumerate(
            pairwise([snapshots[0].limit(0), *snapshots]), start=1
        )
    ]
    return union_all(feeds).select(
        "commit_version", "product_id", "change_type", *_ATTRIBUTES
    )


def product_time_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write three catalogue versions, then read by version, by timestamp, from a clone and at the latest version."""
    lake = Lake.scratch(spark)
    table = lake.table(job.CATALOGUE_TABLE)
    for load_date, snapshot in zip(
        LOAD_DAYS, _load_half_year_snapshots(spark, data_dir)
    ):
        if load_date == LOAD_DAYS[-1]:
            clone = table.clone(lake.path("product_catalogue_clone"))
        table.overwrite(snapshot, stamp=datetime.combine(load_date, time()))
    reads = {
        "version_1": (table, 1),
        "as_of": (table, table.version_at(AUDIT_TIMESTAMP)),
        "clone": (clone, clone.latest().number),
        "latest": (table, table.latest().number),
    }
    dfs = [
        with_literal_columns(source.read(version), read_as=name, version_no=version)
        for name, (source, version) in reads.items()
    ]
    return union_all(dfs).select("read_as", "product_id", "version_no", *_ATTRIBUTES)


def product_snapshot_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the previous half-year's catalogue with the latest snapshot, and return each product's sync action."""
    lake, (*_, previous_snapshot, latest_snapshot) = Lake.scratch(
        spark
    ), _load_half_year_snapshots(spark, data_dir)
    lake.publish(job.CATALOGUE_TABLE, previous_snapshot)
    return job.sync_snapshot(lake, latest_snapshot)


def product_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot fact table with the running total of prices per product, accumulated in `change_seq` order."""
    return published(
        "gold_product_running_totals",
        journal.compute_running_totals(load(spark, data_dir, "product_journal")),
    )
