"""Normalization and aggregation of trades reported in each desk's local time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import present
from tierhouse.functions.dates import truncate_to_day, truncate_to_hour, local_to_utc
from tierhouse.functions.measures import total
from tierhouse.operators.aggregates import summarize
from tierhouse.sources.files import Feed
from tierhouse.storage.lake import Lake
from tierhouse.streaming.runner import append_to_folder

TRADE_SCHEMA = "trade_id string, desk_timezone string, trade_local_ts timestamp_ntz, amount decimal(18,4)"


def normalize_trade_times(trades: DataFrame) -> DataFrame:
    """Add a UTC timestamp for ordering trades across desks, and the business date in the desk's time zone."""
    return trades.filter(present("trade_local_ts", "amount")).withColumns(
        {
            "trade_utc": local_to_utc("trade_local_ts", "desk_timezone"),
            "trade_business_date": truncate_to_day("trade_local_ts"),
        }
    )


def compute_daily_volume(trades: DataFrame) -> DataFrame:
    """Aggregate trade count, volume, first and last trade times and distinct UTC hours by desk and business date."""
    return summarize(
        trades,
        ["desk_timezone", "trade_business_date"],
        trade_count="count(*)",
        total_volume=total("amount", 4),
        first_trade_utc="min(trade_utc)",
        last_trade_utc="max(trade_utc)",
        active_utc_hours=F.count_distinct(truncate_to_hour("trade_utc")),
    )


def run(lake: Lake, trades: Feed) -> DataFrame:
    """Append new trade files to the normalized table, then rebuild and return volume by desk and business date."""
    normalized_trades = append_to_folder(
        normalize_trade_times(trades.stream()), lake, "silver_trades"
    ).read()
    return lake.publish("gold_desk_volume", compute_daily_volume(normalized_trades))
