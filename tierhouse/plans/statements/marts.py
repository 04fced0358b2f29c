"""Statement data marts. Amount signs are unreliable in the source data, so `is_debit` determines the direction."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.functions.columns import alias_columns, present
from tierhouse.functions.dates import format_year_month
from tierhouse.functions.keys import numeric_surrogate_key
from tierhouse.functions.measures import mean, safe_divide, total, sum_if, widen_decimal
from tierhouse.functions.scoring import first_match
from tierhouse.operators.aggregates import summarize, get_top_n_per_group
from tierhouse.operators.joins import with_group_measures
from tierhouse.operators.scans import RunningSum
from tierhouse.operators.windows import GroupWindows

ABS_AMOUNT = "abs(amount)"
SIGNED_FLOW = "if(is_debit, -abs(amount), abs(amount))"

# Threshold a debit must exceed for each flag, as a multiple of the customer's mean spend in the category.
VELOCITY_MULTIPLES = {"HIGH": 3, "MEDIUM": 2}


def _month() -> Column:
    return format_year_month("txn_date").alias("txn_month")


def compute_monthly_cash_flow(transactions: DataFrame) -> DataFrame:
    """Aggregate debits, credits and net flow per customer, account and month."""
    return summarize(
        transactions,
        ["customer_id", "account_id", _month()],
        txn_count="count(*)",
        total_debits=sum_if("is_debit", ABS_AMOUNT),
        total_credits=sum_if("NOT is_debit", ABS_AMOUNT),
        net_flow=total(SIGNED_FLOW),
        avg_txn_amount=mean(ABS_AMOUNT),
        largest_txn=f"max({ABS_AMOUNT})",
        unique_categories="count(DISTINCT mcc_code)",
    )


def compute_month_over_month(transactions: DataFrame) -> DataFrame:
    """Compare each account's monthly net flow with that of its previous active month.

    Each window partition holds only one row per month.
    """
    monthly_flow = summarize(
        transactions.filter(present("txn_date")),
        ["account_id", _month()],
        net_flow=total(SIGNED_FLOW),
    )
    prior_net_flow = F.lag("net_flow").over(
        Window.partitionBy("account_id").orderBy("txn_month")
    )
    return monthly_flow.select(
        "*",
        *alias_columns(
            prior_month_net=prior_net_flow,
            mom_change=widen_decimal(F.col("net_flow") - prior_net_flow),
        ),
    )


def compute_velocity_flags(transactions: DataFrame) -> DataFrame:
    """Flag each debit by comparing it with the customer's mean debit in the same merchant category."""
    debits = transactions.filter("is_debit").select(
        "transaction_id",
        "customer_id",
        "mcc_code",
        *alias_columns(abs_amount=ABS_AMOUNT),
    )
    with_totals = with_group_measures(
        debits,
        ["customer_id", "mcc_code"],
        _spend="sum(abs_amount)",
        _debits="count(*)",
    )
    # Multiply both sides by the count so that rounding error in the mean cannot affect the flag.
    flag_rules = [
        (f"abs_amount * _debits > {multiplier} * _spend", flag)
        for flag, multiplier in VELOCITY_MULTIPLES.items()
    ]
    signal_columns = alias_columns(
        avg_spend_this_mcc=safe_divide("_spend", "_debits"),
        spend_ratio=safe_divide("abs_amount * _debits", "_spend"),
        velocity_flag=first_match(flag_rules, "NORMAL"),
    )
    return with_totals.select(*debits.columns, *signal_columns)


def compute_running_balances(
    transactions: DataFrame, *, derived_from: DataFrame | None = None
) -> DataFrame:
    """Compute each account's running balance and rank its transactions by absolute amount within each month.

    The balance uses the amount signs from the source data rather than `is_debit`.
    """
    with_month = transactions.select(
        "transaction_id", "account_id", "txn_ts", _month(), "amount"
    )
    windowed = (
        GroupWindows.over(with_month, ["account_id"], derived_from=derived_from)
        .ordered_by("txn_ts IS NULL", "txn_ts", "transaction_id")
        .scan(_balance=RunningSum("amount"))
        .split_by("txn_month")
        .ordered_by(f"-{ABS_AMOUNT}")
        .rank("_rank")
        .rows()
    )
    metric_columns = alias_columns(
        running_balance=widen_decimal("_balance"), rank_by_size_in_month="int(_rank)"
    )
    return windowed.select(*with_month.columns, *metric_columns)


def top_merchants(transactions: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each customer's `top_n` merchants by spend. Tied merchants share a rank and are all included."""
    debits = transactions.filter("is_debit AND customer_id IS NOT NULL")
    merchant_spend = summarize(
        debits,
        ["customer_id", "merchant_name", "mcc_code"],
        total_spend=total(ABS_AMOUNT),
    )
    return get_top_n_per_group(
        merchant_spend,
        ["customer_id"],
        [F.desc("total_spend")],
        top_n,
        "spend_rank",
        keep_ties=True,
    )


def build_account_dimension(transactions: DataFrame) -> DataFrame:
    """Build one row per account with its first and last transaction dates and its latest non-null customer ID."""
    latest_owner = F.max(
        F.when(
            present("customer_id"),
            F.struct("txn_date", "transaction_id", "customer_id"),
        )
    )
    return summarize(
        transactions,
        ["account_id"],
        account_sk=numeric_surrogate_key("account_id"),
        customer_id=latest_owner["customer_id"],
        first_txn_date="min(txn_date)",
        last_txn_date="max(txn_date)",
    )


def compute_category_spend(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate monthly debits per customer and merchant category, then inner join the customer dimension."""
    category_spend = summarize(
        transactions.filter("is_debit"),
        ["customer_id", "mcc_code", _month()],
        txn_count="count(*)",
        total_spend=total(ABS_AMOUNT),
        avg_spend=mean(ABS_AMOUNT),
        max_single_txn=f"max({ABS_AMOUNT})",
    )
    grain = ["customer_id", "mcc_code", "txn_month"]
    attributes = ["full_name", "credit_band", "state_province"]
    return category_spend.join(customers, "customer_id").select(
        *grain, *attributes, *category_spend.drop(*grain).columns
    )
