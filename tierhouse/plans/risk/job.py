"""Risk scoring job."""

from datetime import date

from pyspark.sql import DataFrame

from tierhouse.operators.quality import Rule, with_constraints
from tierhouse.operators.reconcile import Layer, assert_expectations, validate_layers
from tierhouse.operators.schema import with_lineage
from tierhouse.plans.risk import scoring
from tierhouse.storage.lake import Lake

SCORE_RULES = [Rule("score_is_in_range", "risk_score BETWEEN 0 AND 100", "fail")]

# Source columns that no risk report uses; they are kept only in the bronze table.
_RAW_ONLY_COLUMNS = (
    "card_last4",
    "reference_number",
    "posting_date",
    "merchant_category_code",
)


def run(
    lake: Lake,
    transactions: DataFrame,
    customers: DataFrame,
    merchants: DataFrame,
    as_of: date,
) -> DataFrame:
    """Rebuild the enriched, scored and summary tables, and return risk metrics per day and channel."""
    enriched = with_lineage(
        scoring.enrich_transactions(transactions, customers, merchants),
        "core_banking",
        as_of,
    )
    raw = lake.publish("bronze_enriched_transactions", enriched)
    scored = lake.publish(
        "silver_scored_transactions",
        with_constraints(scoring.score_transactions(raw), SCORE_RULES).drop(
            *_RAW_ONLY_COLUMNS
        ),
    )
    daily_risk, _, _, buckets = lake.publish_all(
        gold_daily_risk=scoring.summarize_by_day(scored),
        gold_segment_risk=scoring.summarize_by_segment(scored),
        gold_merchant_exposure=scoring.summarize_by_merchant(scored),
        gold_risk_buckets=scoring.compute_bucket_distribution(scored),
    )
    bronze, silver, gold = validate_layers(
        lake,
        "risk",
        scale=4,
        bronze=Layer(raw, ["transaction_id"], "amount"),
        silver=Layer(scored, ["transaction_id"], "amount"),
        gold=Layer(daily_risk, ["txn_date", "channel"], "total_amount"),
    )
    bucket_rows = buckets.collect()
    assert_expectations(
        scoring_adds_no_rows=silver.row_count <= bronze.row_count,
        scoring_repeats_no_further_ids=silver.duplicate_keys <= bronze.duplicate_keys,
        daily_totals_add_up_to_the_transactions=gold.amount_delta == 0,
        every_risk_bucket_is_known={row.risk_bucket for row in bucket_rows}
        <= {"HIGH", "MEDIUM", "LOW"},
        the_risk_buckets_hold_every_transaction=sum(
            row.transactions for row in bucket_rows
        )
        == silver.row_count,
        the_risk_buckets_hold_the_whole_amount=sum(
            row.total_amount for row in bucket_rows
        )
        == silver.total_amount,
    )
    return daily_risk
