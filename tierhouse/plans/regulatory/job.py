"""Incremental regulatory reporting job."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.dates import truncate_to_month
from tierhouse.operators.aggregates import summarize
from tierhouse.operators.joins import join_dimension, semi_join
from tierhouse.operators.schema import with_literal_columns, numbers
from tierhouse.plans.customers.history import (
    HISTORY_TABLE,
    build_current_dimension,
    maintain_history,
)
from tierhouse.plans.regulatory import marts
from tierhouse.plans.regulatory.transactions import CLEAN_TABLE, ingest
from tierhouse.session import run_in_parallel, materialize
from tierhouse.sources.files import Feed
from tierhouse.storage.lake import Lake
from tierhouse.storage.layout import build_isin_filter, cluster_rows
from tierhouse.streaming.sinks import get_input_log

FACT_TABLE = "gold_fact_transactions"
DIMENSION_TABLE = "gold_dim_customer"
EXPOSURE_TABLE = "gold_daily_exposure"
RUN_LOG_TABLE = "regulatory_runs"

MONTH_COLUMN = "posting_month_start"
ACCOUNT_DAY_KEYS = ["posting_date", "account_id"]


def run(
    lake: Lake, transactions: Feed, customer_changes: Feed, as_of: date
) -> DataFrame:
    """Ingest new files from both feeds, update the fact table, and return the daily exposure per account.

    The run log records the last processed version of each input. It is written last, so if a run fails partway
    through, the next run reprocesses the same data.
    """
    cleaned, history = run_in_parallel(
        lake.spark,
        lambda: ingest(lake, transactions, as_of),
        lambda: maintain_history(lake, customer_changes),
    )
    inputs = {
        "transactions": lake.table(CLEAN_TABLE),
        "customer_changes": get_input_log(lake, HISTORY_TABLE),
    }
    if lake.table(RUN_LOG_TABLE).exists():
        watermarks = lake.read(RUN_LOG_TABLE).agg(*map(F.max, inputs)).first()
        _refresh_affected_days(
            lake,
            cleaned,
            history,
            *(
                table.written_since(version)
                for table, version in zip(inputs.values(), watermarks)
            )
        )
    else:
        facts, _ = run_in_parallel(
            lake.spark,
            lambda: publish_facts(lake, marts.build_transaction_fact(cleaned, history)),
            lambda: lake.publish(DIMENSION_TABLE, build_current_dimension(history)),
        )
        lake.publish(EXPOSURE_TABLE, marts.compute_daily_exposure(facts))
    latest_versions = {name: table.latest().number for name, table in inputs.items()}
    lake.log(
        RUN_LOG_TABLE,
        with_literal_columns(numbers(lake.spark, 1).drop("id"), **latest_versions),
    )
    return lake.read(EXPOSURE_TABLE)


def publish_facts(lake: Lake, facts: DataFrame) -> DataFrame:
    """Write the fact table in one pass, partitioned by posting month and sorted by posting date and account."""
    return lake.publish(
        FACT_TABLE,
        _with_month(facts),
        cluster_by=ACCOUNT_DAY_KEYS,
        partition_by=[MONTH_COLUMN],
    ).drop(MONTH_COLUMN)


def _with_month(facts: DataFrame) -> DataFrame:
    return facts.withColumn(MONTH_COLUMN, truncate_to_month("posting_date"))


def _refresh_affected_days(
    lake: Lake,
    cleaned: DataFrame,
    history: DataFrame,
    new_transactions: DataFrame,
    customer_changes: DataFrame,
) -> None:
    """Recompute and upsert the account-days affected by new transactions or late-arriving customer changes."""
    changed_customers = summarize(
        customer_changes, ["customer_id"], _since="min(last_updated_ts)"
    )
    restated_transactions = join_dimension(
        cleaned, changed_customers, "customer_id", "_since", how="inner"
    ).filter("transaction_ts >= _since")
    affected_keys = materialize(
        new_transactions.select(ACCOUNT_DAY_KEYS)
        .union(restated_transactions.select(ACCOUNT_DAY_KEYS))
        .distinct(),
        "account-days",
    )
    transactions = materialize(
        semi_join(
            cleaned.filter(build_isin_filter(affected_keys, "posting_date")),
            affected_keys,
            ACCOUNT_DAY_KEYS,
        )
    )
    customer_ids = transactions.select("customer_id").union(
        changed_customers.select("customer_id")
    )
    customer_versions = materialize(
        semi_join(history, customer_ids, ["customer_id"]), "versions"
    )
    facts = materialize(
        marts.build_transaction_fact(transactions, customer_versions), "facts"
    )
    dimension = build_current_dimension(
        semi_join(customer_versions, changed_customers, ["customer_id"])
    )
    run_in_parallel(
        lake.spark,
        lambda: lake.table(FACT_TABLE).upsert(
            cluster_rows(_with_month(facts), [MONTH_COLUMN, *ACCOUNT_DAY_KEYS]),
            ACCOUNT_DAY_KEYS,
        ),
        lambda: lake.table(EXPOSURE_TABLE).upsert(
            marts.compute_daily_exposure(facts), ACCOUNT_DAY_KEYS
        ),
        lambda: lake.table(DIMENSION_TABLE).upsert(
            dimension, ["customer_id"], removed=changed_customers
        ),
    )
