"""Trading and portfolio summaries. Totals are published at a decimal scale of 10 with no loss of precision."""

from pyspark.sql import DataFrame

from tierhouse.functions.columns import alias_columns, present
from tierhouse.functions.dates import truncate_to_day, truncate_to_month
from tierhouse.functions.measures import percent, total, widen_decimal
from tierhouse.operators.aggregates import summarize
from tierhouse.operators.history import START, join_as_of
from tierhouse.operators.joins import join_dimension
from tierhouse.operators.reconcile import compute_precision_drift
from tierhouse.session import materialize
from tierhouse.storage.lake import Lake

DECIMAL_SCALE = 10
RECONCILIATION_TABLE = "precision_reconciliation"


def build_trading_summary(
    trades: DataFrame, securities: DataFrame, customer_history: DataFrame
) -> DataFrame:
    """Aggregate daily volume by asset class and by customer segment as of the trade time.

    Trades with an unknown security, or with no customer record valid at the trade time, are excluded.
    """
    trades_with_asset_class = join_dimension(
        trades.filter(present("amount")),
        securities,
        "security_id",
        "asset_class",
        how="inner",
    )
    enriched_trades = join_as_of(
        trades_with_asset_class,
        customer_history,
        "customer_id",
        "trade_ts",
        ["customer_segment"],
    )
    return summarize(
        enriched_trades.filter(present(START)),
        [
            truncate_to_day("trade_ts").alias("trade_date"),
            "customer_segment",
            "asset_class",
        ],
        trade_count="count(*)",
        customers="count(DISTINCT customer_id)",
        total_volume=total("amount", DECIMAL_SCALE),
    )


def build_portfolio_summary(positions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Sum the decimal `market_value` and `cost_basis` by known account and month, with unrealized P&L and return."""
    monthly_totals = summarize(
        positions.filter(present("as_of_date", "market_value", "cost_basis")),
        ["account_key", truncate_to_month("as_of_date").alias("as_of_month")],
        position_count="count(*)",
        # Precision 37 leaves a carry digit for the subtraction; at 38, Spark would reduce the result's scale.
        _value=f"CAST(sum(market_value) AS decimal(37,{DECIMAL_SCALE}))",
        _cost=f"CAST(sum(cost_basis) AS decimal(37,{DECIMAL_SCALE}))",
    )
    metric_columns = alias_columns(
        total_market_value=widen_decimal("_value", DECIMAL_SCALE),
        total_cost_basis=widen_decimal("_cost", DECIMAL_SCALE),
        total_unrealized_pnl=widen_decimal("_value - _cost", DECIMAL_SCALE),
        return_pct=percent("_value - _cost", "_cost"),
    )
    joined_df = monthly_totals.join(accounts, "account_key")
    return joined_df.select(
        "account_key", "as_of_month", "account_name", "position_count", *metric_columns
    )


def reconcile_migration(
    lake: Lake, source_df: DataFrame, migrated_df: DataFrame
) -> DataFrame:
    """Compare monthly totals per currency before and after a migration, log the result to the lake and return it."""

    def with_txn_month(transactions: DataFrame) -> DataFrame:
        valid_txns = transactions.filter(present("amount", "transaction_ts"))
        return valid_txns.withColumn("txn_month", truncate_to_month("transaction_ts"))

    drift_df = materialize(
        compute_precision_drift(
            with_txn_month(source_df),
            with_txn_month(migrated_df),
            ["txn_month", "currency_code"],
            "amount",
        )
    )
    lake.log(RECONCILIATION_TABLE, drift_df)
    return drift_df
