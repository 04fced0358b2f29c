"""Gold-layer aggregates of clean card transactions."""

from pyspark.sql import DataFrame

from tierhouse.functions.columns import alias_columns, present
from tierhouse.functions.dates import truncate_to_hour
from tierhouse.functions.measures import percent, safe_divide
from tierhouse.operators.aggregates import summarize

HIGH_RISK_SCORE = 50
SUSPICIOUS = "avg_risk_score >= 40 OR velocity_alerts >= 2 OR amount_anomalies >= 3"
HOURLY_KEYS = ["hour_start", "card_network", "mcc_category"]


def build_merchant_risk(transactions: DataFrame) -> DataFrame:
    """Aggregate volume, distinct cardholders and risk signals by merchant, category and state."""
    merchant_metrics = summarize(
        transactions,
        ["merchant_name", "mcc_category", "merchant_state", "is_high_risk_mcc"],
        total_transactions="count(*)",
        total_volume="sum(amount)",
        avg_ticket_size="avg(amount)",
        max_transaction="max(amount)",
        unique_cardholders="count(DISTINCT cardholder_token)",
        avg_risk_score="avg(risk_score_raw)",
        high_risk_txns=f"count_if(risk_score_raw >= {HIGH_RISK_SCORE})",
        online_txns="count_if(is_online)",
        intl_txns="count_if(is_international)",
        velocity_alerts="count_if(velocity_flag)",
    )
    percentage_columns = alias_columns(
        high_risk_pct=percent("high_risk_txns", "total_transactions"),
        online_pct=percent("online_txns", "total_transactions"),
    )
    return merchant_metrics.select("*", *percentage_columns)


def build_cardholder_features(transactions: DataFrame) -> DataFrame:
    """Build spending features per cardholder, with the rule-based training label `is_suspicious`."""
    base_features = summarize(
        transactions,
        ["cardholder_token"],
        total_txns="count(*)",
        total_spend="sum(amount)",
        avg_amount="avg(amount)",
        std_amount="stddev_samp(amount)",
        max_amount="max(amount)",
        min_amount="min(amount)",
        mcc_diversity="count(DISTINCT mcc_category)",
        merchant_diversity="count(DISTINCT merchant_name)",
        geo_spread="count(DISTINCT merchant_state)",
        card_type_count="count(DISTINCT card_type)",
        network_count="count(DISTINCT card_network)",
        online_txns="count_if(is_online)",
        instore_txns="count_if(NOT is_online)",
        intl_txns="count_if(is_international)",
        velocity_alerts="count_if(velocity_flag)",
        amount_anomalies="count_if(amount_anomaly_flag)",
        avg_risk_score="avg(risk_score_raw)",
        max_risk_score="max(risk_score_raw)",
        first_seen="min(event_timestamp)",
        last_seen="max(event_timestamp)",
    )
    derived_columns = alias_columns(
        online_ratio=safe_divide("online_txns", "total_txns"),
        intl_ratio=safe_divide("intl_txns", "total_txns"),
        avg_amount_per_merchant=safe_divide("total_spend", "merchant_diversity"),
        coefficient_of_variation=safe_divide("std_amount", "avg_amount"),
        is_suspicious=f"int({SUSPICIOUS})",
    )
    return base_features.select("*", *derived_columns)


def prepare_hourly_input(transactions: DataFrame) -> DataFrame:
    """Drop rows with no event timestamp and select the `hourly_volume` inputs. Supports batch and streaming."""
    with_hour = transactions.filter(present("event_timestamp")).withColumn(
        "hour_start", truncate_to_hour("event_timestamp")
    )
    return with_hour.select(
        *HOURLY_KEYS, "cardholder_token", "amount", "risk_score_raw"
    )


def hourly_volume(transactions_by_hour: DataFrame) -> DataFrame:
    """Aggregate volume, exact distinct cardholders and mean risk score by hour, network and category."""
    return summarize(
        transactions_by_hour,
        HOURLY_KEYS,
        txn_count="count(*)",
        total_volume="sum(amount)",
        avg_amount="avg(amount)",
        unique_cardholders="count(DISTINCT cardholder_token)",
        avg_risk="avg(risk_score_raw)",
    )
