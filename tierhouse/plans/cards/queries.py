"""Card queries over a directory of source tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tierhouse.plans.cards import cleansing, job, marts, model
from tierhouse.sources.tables import feed, load
from tierhouse.storage.lake import Lake, published
from tierhouse.streaming.replay import replay_with_restarts


def _transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleansing.clean_transactions(load(spark, data_dir, "card_auths"))


def card_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline and return volume and risk metrics per merchant."""
    return job.run(Lake.scratch(spark), feed(spark, data_dir, "card_auths"))


def card_bronze_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay authorisations in two batches with a restart in between, and return the bronze table."""
    ingest = partial(job.land_raw, Lake.scratch(spark))
    return replay_with_restarts(
        load(spark, data_dir, "card_auths"), ingest, in_order_of="ingestion_timestamp"
    ).read()


def card_silver_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay two out-of-order batches across a restart, and return one masked, scored row per transaction."""
    cleanse = partial(job.cleanse, Lake.scratch(spark))
    return replay_with_restarts(load(spark, data_dir, "card_auths"), cleanse).drop(
        "ingestion_timestamp"
    )


def card_quarantine_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all quarantined authorisations with their failed rules."""
    rejected = job.quarantine_invalid(
        Lake.scratch(spark), feed(spark, data_dir, "card_auths")
    )
    return rejected.select(
        "transaction_id",
        "amount",
        "mcc_code",
        "ingestion_timestamp",
        "failed_rules",
        "quarantine_reason",
    )


def card_hourly_volume_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly volume, cardholder and risk metrics by network and category, streamed across a restart."""
    return replay_with_restarts(
        _transactions(spark, data_dir),
        partial(job.track_hourly_volume, Lake.scratch(spark)),
    )


def cardholder_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return behavioural features per cardholder."""
    return published(
        job.FEATURE_TABLE,
        marts.build_cardholder_features(_transactions(spark, data_dir)),
    )


def card_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each cardholder's fraud probability using the better of two tree ensembles."""
    return model.train_and_score(
        Lake.scratch(spark), cardholder_features(spark, data_dir)
    )


def card_fraud_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cardholder features by their importance in the GBT model."""
    return published(
        "gold_feature_importance",
        model.compute_feature_importance(cardholder_features(spark, data_dir)),
    )
