"""Ingestion jobs for bank statement files."""

from pyspark.sql import DataFrame

from tierhouse.functions.keys import numeric_surrogate_key, text_surrogate_key
from tierhouse.operators.history import START
from tierhouse.operators.joins import join_dimension
from tierhouse.operators.quality import get_accepted_rows, compute_rule_metrics
from tierhouse.operators.reconcile import Layer, assert_expectations, validate_layers
from tierhouse.operators.schema import with_literal_columns
from tierhouse.plans.customers.history import build_current_dimension, full_history
from tierhouse.plans.statements import ledger, marts
from tierhouse.session import run_in_parallel
from tierhouse.sources.bulk_load import BulkLoader
from tierhouse.sources.files import Feed
from tierhouse.sources.rescue import parse_with_rescue
from tierhouse.storage.lake import Lake
from tierhouse.storage.table import BatchId
from tierhouse.streaming.runner import run_foreach_batch

RAW_TABLE = "bronze_statement_lines"


def run_cash_flow(lake: Lake, statements: Feed) -> DataFrame:
    """Append new statement files to the bronze table, rebuild downstream tables, and return the monthly cash flow."""
    parsed_stream = ledger.parse_lines(statements.stream())
    raw_table = lake.table(RAW_TABLE).create(parsed_stream.schema)
    metrics_table = lake.table("statement_rule_metrics")

    def append_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        metrics = with_literal_columns(
            compute_rule_metrics(batch_df, ledger.RULES), batch_no=batch_id.number
        )
        run_in_parallel(
            lake.spark,
            lambda: raw_table.append(
                get_accepted_rows(batch_df, ledger.RULES), batch=batch_id
            ),
            lambda: metrics_table.append(metrics, batch=batch_id),
        )

    run_foreach_batch(parsed_stream, lake, RAW_TABLE, append_batch)
    transactions = lake.publish(
        "silver_statement_transactions", ledger.transactions(raw_table.read())
    )
    cash_flow, _ = lake.publish_all(
        gold_monthly_cash_flow=marts.compute_monthly_cash_flow(transactions),
        gold_spend_signals=marts.compute_velocity_flags(transactions),
    )
    return cash_flow


def run_warehouse(
    lake: Lake, lines: DataFrame, customer_changes: DataFrame
) -> DataFrame:
    """Rebuild the dimension and fact tables, and return each current customer's monthly spend per category."""
    history, transactions = lake.publish_all(
        silver_customer_versions=full_history(customer_changes).withColumn(
            "version_sk", text_surrogate_key("customer_id", START)
        ),
        silver_statement_transactions=ledger.transactions(ledger.parse_lines(lines)),
    )
    customers, accounts = lake.publish_all(
        gold_dim_customer=build_current_dimension(history),
        gold_dim_account=marts.build_account_dimension(transactions),
    )
    facts = join_dimension(transactions, customers, "customer_id", "customer_sk")
    dimensions = {
        "customers": Layer(customers, ["customer_sk"]),
        "accounts": Layer(accounts, ["account_sk"]),
    }
    category_spend, _, dimension_stats = run_in_parallel(
        lake.spark,
        lambda: lake.publish(
            "gold_category_spend", marts.compute_category_spend(transactions, customers)
        ),
        lambda: lake.publish(
            "gold_fact_statements",
            facts.withColumn("account_sk", numeric_surrogate_key("account_id")),
        ),
        lambda: validate_layers(lake, "warehouse", **dimensions),
    )
    assert_expectations(
        no_surrogate_keys_collide=not any(
            stats.duplicate_keys for stats in dimension_stats
        )
    )
    return category_spend


def load_with_rescue(lake: Lake, lines: DataFrame) -> DataFrame:
    """Publish successfully parsed lines. Quarantine and return malformed lines with their raw values."""
    parsed = parse_with_rescue(lines, ledger.PARSERS)
    quarantine, _ = lake.publish_all(
        quarantine_statement_lines=parsed.filter("bad_fields != ''"),
        bronze_typed_lines=parsed.filter("bad_fields = ''").select(lines.columns),
    )
    return quarantine


def create_bulk_loader(lake: Lake, statements: Feed) -> BulkLoader:
    """Create a loader that appends each statement file to a typed table once. The string "NULL" is parsed as null."""

    def parse_statement_lines(lines: DataFrame) -> DataFrame:
        return ledger.parse_lines(lines, "NULL").drop("customer_id", "txn_ts")

    return BulkLoader(lake, "bronze_loaded_lines", statements, parse_statement_lines)
