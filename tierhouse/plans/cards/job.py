"""Streaming stages of the card pipeline. Each stage is incremental and can be stopped and restarted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.dates import truncate_to_day
from tierhouse.operators.joins import semi_join, anti_join
from tierhouse.operators.schema import create_empty_df
from tierhouse.plans.cards import cleansing, marts
from tierhouse.session import run_in_parallel, materialize
from tierhouse.sources.files import MICROSECOND_TIMESTAMP_OPTIONS, Feed
from tierhouse.storage.lake import Lake
from tierhouse.storage.layout import build_isin_filter
from tierhouse.storage.table import BatchId
from tierhouse.streaming.runner import append_to_folder, run_foreach_batch
from tierhouse.streaming.sinks import recompute_per_key

CLEAN_TABLE = "silver_card_transactions"
FEATURE_TABLE = "gold_cardholder_features"

_DELIVERY_KEYS = ["transaction_id", "ingestion_timestamp"]
_DAY, _RAW_HASH = "ingestion_date", "raw_row_hash"


def _with_ingestion_date(authorisations: DataFrame) -> DataFrame:
    """Add the ingestion date if it is missing. The bronze table already has it as its partition column."""
    if _DAY in authorisations.columns:
        return authorisations
    return authorisations.withColumn(_DAY, truncate_to_day("ingestion_timestamp"))


def _with_raw_hash(authorisations: DataFrame) -> DataFrame:
    return authorisations.withColumn(
        _RAW_HASH, F.xxhash64(F.to_json(F.struct("*"), MICROSECOND_TIMESTAMP_OPTIONS))
    )


def land_raw(lake: Lake, authorisations: Feed) -> Feed:
    """Append all raw authorisations to the bronze table, partitioned by ingestion date."""
    return append_to_folder(
        _with_ingestion_date(authorisations.stream()),
        lake,
        "bronze_card_auths",
        partition_by=[_DAY],
    )


def quarantine_invalid(lake: Lake, authorisations: Feed) -> DataFrame:
    """Append new invalid authorisations to the quarantine table for auditing, and return the table."""
    return append_to_folder(
        cleansing.get_rejected_authorisations(authorisations.stream()),
        lake,
        "quarantine_card_auths",
    ).read()


def upsert_clean(lake: Lake, authorisations: Feed) -> DataFrame:
    """Upsert the latest valid authorisation per transaction into the silver table, with PII masked.

    Ties on ingestion timestamp are broken by raw column values, which the silver table must not store. It stores a
    hash of them instead to detect exact duplicates. The feed is only re-read when different rows tie across batches,
    and then only for the affected ingestion dates.
    """

    def to_silver(latest: DataFrame) -> DataFrame:
        return cleansing.enrich_authorisations(latest, _DAY, _RAW_HASH)

    empty_df = _with_raw_hash(
        _with_ingestion_date(create_empty_df(lake.spark, authorisations.schema))
    )
    table = lake.table(CLEAN_TABLE).create(to_silver(empty_df).schema)

    def upsert_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        latest = _with_raw_hash(cleansing.get_latest_valid_authorisations(batch_df))
        if table.latest().paths:
            existing = table.written_since().filter(build_isin_filter(batch_df, _DAY))
            latest = materialize(
                anti_join(latest, existing, [*_DELIVERY_KEYS, _RAW_HASH]),
                "authorisations",
            )
            ties = semi_join(latest, existing, _DELIVERY_KEYS)
            if not ties.isEmpty():
                tied_raw_rows = semi_join(
                    _with_ingestion_date(authorisations.read()).filter(
                        build_isin_filter(ties, _DAY)
                    ),
                    ties,
                    _DELIVERY_KEYS,
                )
                latest = _with_raw_hash(
                    cleansing.get_latest_valid_authorisations(
                        latest.drop(_RAW_HASH).unionByName(tied_raw_rows)
                    )
                )
        table.upsert(
            to_silver(latest),
            ["transaction_id"],
            order_by=["ingestion_timestamp"],
            batch=batch_id,
        )

    run_foreach_batch(
        _with_ingestion_date(authorisations.stream()), lake, CLEAN_TABLE, upsert_batch
    )
    return table.read().drop(_DAY, _RAW_HASH)


def cleanse(lake: Lake, authorisations: Feed) -> DataFrame:
    """Route new authorisations to the silver or quarantine table, and return the silver table."""
    transactions, _ = run_in_parallel(
        lake.spark,
        lambda: upsert_clean(lake, authorisations),
        lambda: quarantine_invalid(lake, authorisations),
    )
    return transactions


def track_hourly_volume(lake: Lake, transactions: Feed) -> DataFrame:
    """Incrementally update the hourly volume table from a feed of finalised clean transactions.

    A streaming aggregation cannot compute exact distinct cardholder counts or handle arbitrarily late data with
    bounded state, so each micro-batch recomputes the affected hours.
    """
    stream = marts.prepare_hourly_input(transactions.stream())
    event_date = truncate_to_day("hour_start")
    return recompute_per_key(
        stream,
        lake,
        "gold_live_hourly_volume",
        marts.HOURLY_KEYS,
        marts.hourly_volume,
        event_date,
    )


def run(lake: Lake, authorisations: Feed) -> DataFrame:
    """Ingest and cleanse new authorisations, rebuild the gold tables, and return the merchant risk table."""
    transactions = cleanse(lake, land_raw(lake, authorisations))
    merchant_risk, *_ = lake.publish_all(
        gold_merchant_risk=marts.build_merchant_risk(transactions),
        gold_hourly_volume=marts.hourly_volume(
            marts.prepare_hourly_input(transactions)
        ),
        **{FEATURE_TABLE: marts.build_cardholder_features(transactions)},
    )
    return merchant_risk
