"""Validate card authorisations, mask PII and add risk signals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import alias_columns
from tierhouse.functions.dates import utc_now
from tierhouse.functions.masking import mask_card_number, pseudonymize_name
from tierhouse.functions.scoring import sum_points, bucket_below, translate
from tierhouse.operators.dedup import keep_latest
from tierhouse.operators.quality import Rule, get_accepted_rows, get_quarantined_rows

# Merchant category codes (MCCs) accepted by the issuer, mapped to category names.
MCC_CATEGORIES = {
    "5411": "Grocery",
    "5541": "Gas",
    "5812": "Restaurant",
    "5912": "Pharmacy",
    "5999": "Retail",
    "6011": "ATM",
    "4829": "Wire Transfer",
    "7011": "Hotel",
    "5732": "Electronics",
    "3000": "Airlines",
}
HIGH_RISK_CODES = ("6011", "4829")
AMOUNT_BUCKET_UPPER_BOUNDS = {25: "micro", 100: "small", 500: "medium"}
RISK_POINTS = {
    "velocity_flag": 30,
    "amount_anomaly_flag": 25,
    "is_high_risk_mcc": 20,
    "is_international": 15,
    "is_online": 10,
}

RULES = [
    Rule("transaction_id", "transaction_id IS NOT NULL", "quarantine"),
    Rule("amount", "amount > 0 AND amount < double('inf')", "quarantine"),
    Rule("card_number", "length(card_number) = 16", "quarantine"),
    Rule("mcc_code", f"mcc_code IN {tuple(MCC_CATEGORIES)}", "quarantine"),
]


def get_rejected_authorisations(authorisations: DataFrame) -> DataFrame:
    """Return invalid authorisations with their failed rules and audit columns, with PII masked."""
    audit_columns = {
        "quarantine_reason": F.lit("DQ_VALIDATION_FAILED"),
        "quarantined_at": utc_now(),
    }
    return _mask_pii(get_quarantined_rows(authorisations, RULES)).withColumns(
        audit_columns
    )


def clean_transactions(authorisations: DataFrame) -> DataFrame:
    """Return the latest valid authorisation per transaction, masked, categorised and risk-scored."""
    return enrich_authorisations(get_latest_valid_authorisations(authorisations))


def get_latest_valid_authorisations(authorisations: DataFrame) -> DataFrame:
    """Keep the most recently ingested valid authorisation per transaction, breaking ties by highest column values."""
    return keep_latest(
        get_accepted_rows(authorisations, RULES),
        ["transaction_id"],
        ["ingestion_timestamp"],
        break_ties=True,
    )


def enrich_authorisations(
    authorisations: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Mask, categorise and risk-score valid authorisations, keeping `passthrough_columns` unchanged."""
    categorised = _mask_pii(authorisations).select(
        "transaction_id",
        "card_number_masked",
        "cardholder_token",
        "amount",
        "currency",
        "mcc_code",
        translate("mcc_code", MCC_CATEGORIES).alias("mcc_category"),
        "merchant_name",
        "merchant_state",
        "card_network",
        "card_type",
        "is_online",
        "is_international",
        "velocity_flag",
        "amount_anomaly_flag",
        "event_timestamp",
        "ingestion_timestamp",
        *alias_columns(
            amount_bucket=bucket_below("amount", AMOUNT_BUCKET_UPPER_BOUNDS, "large"),
            is_high_risk_mcc=F.col("mcc_code").isin(*HIGH_RISK_CODES),
        ),
        *passthrough_columns,
    )
    return categorised.withColumn("risk_score_raw", sum_points(RISK_POINTS))


def _mask_pii(authorisations: DataFrame) -> DataFrame:
    masked_columns = {
        "card_number_masked": mask_card_number("card_number"),
        "cardholder_token": pseudonymize_name("cardholder_name"),
    }
    return authorisations.withColumns(masked_columns).drop(
        "card_number", "cardholder_name"
    )
