"""Customer master queries over a directory of source tables."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.functions.dates import timestamp_ntz_literal
from tierhouse.functions.scoring import first_match
from tierhouse.operators.governance import build_role_views
from tierhouse.operators.history import END, START, get_deleted_histories
from tierhouse.plans import LOAD_DAYS, REPORTING_DATE
from tierhouse.plans.customers import access, history, loads
from tierhouse.session import materialize
from tierhouse.sources.tables import load
from tierhouse.storage.lake import Lake, published
from tierhouse.streaming.replay import replay_with_restarts

QUARTER_ENDS = (
    date(2024, 3, 31),
    date(2024, 6, 30),
    date(2024, 9, 30),
    date(2024, 12, 31),
)


def _load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.full_history(load(spark, data_dir, "customer_feed"))


def _materialize_history(
    spark: SparkSession, data_dir: str, *attributes: str
) -> DataFrame:
    return materialize(
        _load_history(spark, data_dir).select("customer_id", START, END, *attributes)
    )


def _merge_half_year_batches(
    spark: SparkSession, data_dir: str, *, audit: bool
) -> Lake:
    lake = Lake.scratch(spark)
    changes = load(spark, data_dir, "customer_feed")
    batch_cases = [
        (F.col("ingest_ts") < timestamp_ntz_literal(day), batch_no)
        for batch_no, day in enumerate(LOAD_DAYS, start=1)
    ]
    batch_no_col = first_match(batch_cases, default=len(LOAD_DAYS))
    for _, batch_no in batch_cases:
        loads.merge_batch(
            lake, changes.filter(batch_no_col == batch_no), batch_no, audit=audit
        )
    return lake


def customer_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full customer history by replaying the CDC stream in ingestion order, with a restart."""
    maintain_history = partial(history.maintain_history, Lake.scratch(spark))
    return replay_with_restarts(
        load(spark, data_dir, "customer_feed"),
        maintain_history,
        in_order_of="ingest_ts",
    )


def customer_history_selective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of segment, KYC status and AML risk score, with contact attributes updated in place."""
    return published(
        "silver_compliance_history",
        history.build_compliance_history(load(spark, data_dir, "customer_feed")),
    )


def customer_dim_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current customer dimension."""
    return published(
        "gold_dim_customer",
        history.build_current_dimension(_load_history(spark, data_dir)),
    )


def customer_masked_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current customers with each role's row filter and column masks applied. The guest role gets no rows."""
    customers = history.CUSTOMER_CHANGES.only(access.EXPOSED_ATTRIBUTES).current(
        load(spark, data_dir, "customer_feed")
    )
    return build_role_views(
        materialize(customers), access.GRANTS, [*access.GRANTS, "guest"]
    )


def customer_version_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version's number, duration and attribute changes."""
    versions = _materialize_history(
        spark, data_dir, "last_name", "customer_segment", "kyc_status"
    )
    return history.build_version_audit(versions, REPORTING_DATE)


def customer_score_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical credit scores that differ from the customer's current score."""
    return history.find_credit_score_changes(
        _materialize_history(spark, data_dir, "credit_score")
    )


def customer_quarter_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of every customer at each quarter end of 2024."""
    return published(
        "gold_customer_snapshots",
        history.build_compliance_snapshots(
            _load_history(spark, data_dir), QUARTER_ENDS
        ),
    )


def customer_deleted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all versions of customers who were deleted and not reinserted."""
    return get_deleted_histories(
        _materialize_history(spark, data_dir, "last_name"), ["customer_id"]
    )


def customer_guarded_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current table after three half-yearly merges that ignore stale changes."""
    return _merge_half_year_batches(spark, data_dir, audit=False).read(
        loads.CURRENT_TABLE
    )


def customer_merge_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of rows read, inserted, updated, deleted and ignored by each of the three merges."""
    return _merge_half_year_batches(spark, data_dir, audit=True).read(loads.AUDIT_TABLE)


def customer_previous_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's current and previous city after three half-yearly loads."""
    lake = Lake.scratch(spark)
    changes = load(spark, data_dir, "customer_feed")
    for day in LOAD_DAYS:
        loads.load_cities(lake, changes, day)
    return lake.read(loads.CITY_TABLE)
