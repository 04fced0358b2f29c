"""Synthetic accounts and transactions for existing customers, following the distribution of a real ledger."""

from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.dates import truncate_to_day, timestamp_ntz_literal
from tierhouse.functions.draws import RandomDraws
from tierhouse.functions.keys import padded_key
from tierhouse.functions.measures import round_to_cents, mean
from tierhouse.operators.aggregates import summarize
from tierhouse.operators.schema import conform_to_schema, create_empty_df
from tierhouse.sources.tables import SCHEMAS

HISTORY_PERIOD = timedelta(days=365)

_PROFILE_COLUMNS = ("transaction_type", "channel", "status", "currency_code")


class TransactionProfile(NamedTuple):
    """A combination of transaction attributes, with its frequency and mean amount."""

    transaction_type: str
    channel: str
    status: str
    currency_code: str
    weight: float
    mean_amount: float


def get_top_profiles(ledger: DataFrame, limit: int = 40) -> list[TransactionProfile]:
    """Return the `limit` most frequent profiles among complete ledger transactions with a positive amount."""
    valid_txns = ledger.dropna(subset=_PROFILE_COLUMNS).filter(
        "amount > 0 AND length(currency_code) = 3"
    )
    profiles = summarize(
        valid_txns, _PROFILE_COLUMNS, weight="count(*)", mean_amount=mean("amount")
    )
    return [
        TransactionProfile(*row)
        for row in profiles.orderBy(F.desc("weight"), *_PROFILE_COLUMNS).take(limit)
    ]


def accounts(customers: DataFrame, max_accounts: int = 4) -> DataFrame:
    """Generate between one and `max_accounts` accounts per customer."""
    account_count = RandomDraws("customer_id").integer("accounts", 1, max_accounts)
    exploded_df = customers.select(
        "customer_id", F.explode(F.sequence(F.lit(1), account_count)).alias("_number")
    )
    return exploded_df.select(
        F.expr("customer_id || '-A' || _number").alias("account_id"), "customer_id"
    )


def transactions(
    accounts_df: DataFrame,
    profiles: Sequence[TransactionProfile],
    as_of: date,
    mean_per_account: int = 10,
) -> DataFrame:
    """Generate a year of core banking transactions from `profiles`, with exponentially distributed amounts.

    Transaction counts per account are right-skewed. Returns an empty DataFrame if `profiles` is empty.
    """
    if not profiles:
        return create_empty_df(accounts_df.sparkSession, SCHEMAS["core_txns"])
    # Scale by 3 because a squared uniform sample has a mean of 1/3.
    txn_count = (
        F.round(
            F.pow(RandomDraws("account_id").fraction("activity"), 2)
            * 3
            * (mean_per_account - 1)
        ).cast("int")
        + 1
    )
    exploded_df = accounts_df.withColumn(
        "_number", F.explode(F.sequence(F.lit(1), txn_count))
    )
    draws = RandomDraws("account_id", "_number")
    txn_ts = draws.timestamp("time", as_of - HISTORY_PERIOD, as_of)
    profile_fields = {
        name: F.get(F.lit(list(values)), "_kind")
        for name, values in zip(TransactionProfile._fields, zip(*profiles))
    }
    with_profile_df = exploded_df.withColumn(
        "_kind",
        draws.weighted(
            "kind", {i: profile.weight for i, profile in enumerate(profiles)}
        ),
    )
    transactions_df = with_profile_df.withColumns(
        {
            **{name: profile_fields[name] for name in _PROFILE_COLUMNS},
            "transaction_id": F.concat("account_id", padded_key("-T", "_number", 6)),
            "amount": round_to_cents(
                0.01
                - profile_fields["mean_amount"] * F.log1p(-draws.fraction("amount")),
                16,
            ),
            "transaction_ts": txn_ts,
            "posting_date": truncate_to_day(txn_ts),
            "ingest_ts": timestamp_ntz_literal(as_of),
        }
    )
    return conform_to_schema(transactions_df, SCHEMAS["core_txns"])
