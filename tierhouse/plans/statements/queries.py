"""Bank statement queries over a directory of source tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tierhouse.plans.statements import job, ledger, marts
from tierhouse.sources.tables import load, load_all
from tierhouse.storage.lake import Lake, published
from tierhouse.streaming.replay import replay_with_restarts


def _transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.transactions(ledger.parse_lines(load(spark, data_dir, "ledger_rows")))


def cash_flow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay statement lines as CSV files through the ingestion job and return monthly cash flow per account."""
    run_job = partial(job.run_cash_flow, Lake.scratch(spark))
    return replay_with_restarts(
        load(spark, data_dir, "ledger_rows"), run_job, deliveries=1, file_format="csv"
    )


def warehouse_star_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse star schema and return monthly spend per current customer and merchant category."""
    return job.run_warehouse(
        Lake.scratch(spark), *load_all(spark, data_dir, "ledger_rows", "customer_feed")
    )


def ledger_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed, deduplicated statement transactions."""
    return published("silver_statement_transactions", _transactions(spark, data_dir))


def spend_velocity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all debits, flagging those far above the customer's mean spend in the same category."""
    return published(
        "gold_spend_signals",
        marts.compute_velocity_flags(_transactions(spark, data_dir)),
    )


def ledger_rescue_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined lines with the raw values of the fields that failed to parse."""
    quarantine = job.load_with_rescue(
        Lake.scratch(spark), load(spark, data_dir, "ledger_rows")
    )
    rescued_columns = [f"rescued_{name}" for name in ledger.PARSERS]
    return quarantine.select(
        *ledger.LINE_POSITION_COLUMNS, "transaction_id", "bad_fields", *rescued_columns
    )


def ledger_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running balance per account and each transaction's rank by absolute amount within its month."""
    return marts.compute_running_balances(
        _transactions(spark, data_dir),
        derived_from=load(spark, data_dir, "ledger_rows"),
    )


def customer_top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's top three merchants by spend."""
    return marts.top_merchants(_transactions(spark, data_dir))


def cash_flow_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month change in each account's net cash flow."""
    return marts.compute_month_over_month(_transactions(spark, data_dir))
