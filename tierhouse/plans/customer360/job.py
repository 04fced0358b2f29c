"""Customer 360 batch pipeline."""

from datetime import date

from pyspark.sql import DataFrame

from tierhouse.operators.reconcile import Layer, assert_expectations, validate_layers
from tierhouse.operators.schema import with_lineage
from tierhouse.plans.customer360 import marts
from tierhouse.session import run_in_parallel
from tierhouse.storage.lake import Lake

FEATURE_TABLE = "gold_customer_features"


def run(
    lake: Lake,
    transactions: DataFrame,
    notes: DataFrame,
    customers: DataFrame,
    as_of: date,
) -> DataFrame:
    """Rebuild and reconcile the bronze, silver and gold tables, and return KPIs by segment and region."""
    raw_transactions, raw_notes, raw_customers = lake.publish_all(
        bronze_transactions=with_lineage(transactions, "core_banking", as_of),
        bronze_notes=with_lineage(notes, "crm", as_of),
        bronze_customers=with_lineage(customers, "core_banking", as_of),
    )
    ledger, clean_notes = lake.publish_all(
        silver_transactions=marts.build_ledger(raw_transactions, raw_customers),
        silver_notes=marts.clean_notes(raw_notes),
    )
    features = lake.publish(
        FEATURE_TABLE, marts.build_customer_features(ledger, clean_notes, as_of)
    )

    def publish_risk_and_kpis() -> DataFrame:
        churn_risk = lake.publish(
            "gold_churn_risk", marts.score_churn_risk(features, raw_customers)
        )
        return lake.publish("gold_segment_kpis", marts.build_segment_kpis(churn_risk))

    layers = marts.get_revenue_layers(raw_transactions, ledger, features)
    layers["silver_with_customer"] = Layer(
        ledger.filter("customer_id IS NOT NULL"), amount="amount"
    )
    segment_kpis, (bronze, silver, gold, silver_with_customer) = run_in_parallel(
        lake.spark,
        publish_risk_and_kpis,
        lambda: validate_layers(lake, "customer360", **layers),
    )
    assert_expectations(
        cleaning_adds_no_rows=silver.row_count <= bronze.row_count,
        clean_transactions_have_an_id_and_an_amount=silver.null_keys
        == silver.null_amounts
        == 0,
        each_customer_has_one_feature_row=gold.duplicate_keys == gold.null_keys == 0,
        features_add_up_to_the_revenue_from_customers=gold.total_amount
        == silver_with_customer.total_amount,
    )
    return segment_kpis
