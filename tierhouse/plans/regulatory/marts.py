"""The point-in-time transaction fact table and the regulatory reports derived from it."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import is_true, alias_columns
from tierhouse.functions.measures import safe_divide, total, widen_decimal
from tierhouse.functions.scoring import translate
from tierhouse.operators.aggregates import summarize
from tierhouse.operators.history import join_as_of
from tierhouse.plans.customers.access import IN_EU

# Risk weights by regulatory category.
RISK_WEIGHTS = {
    "high_risk": Decimal("1.50"),
    "retail": Decimal("0.75"),
    "hospitality": Decimal("0.75"),
    "travel": Decimal("1.00"),
    "general": Decimal("0.85"),
}
CAPITAL_RATIO = Decimal("0.08")
HIGH_AML_SCORE = 7.5
RETENTION_PERIOD = timedelta(days=7 * 365)

CUSTOMER_ATTRIBUTES = [
    "customer_segment",
    "country_code",
    "kyc_status",
    "aml_risk_score",
]


def build_transaction_fact(transactions: DataFrame, history: DataFrame) -> DataFrame:
    """Enrich cleaned transactions with risk weights and customer attributes as of the transaction time."""
    risk_weight = translate("mcc_category", RISK_WEIGHTS).cast("decimal(3,2)")
    return join_as_of(
        transactions, history, "customer_id", "transaction_ts", CUSTOMER_ATTRIBUTES
    ).select(
        "transaction_id",
        "account_id",
        "customer_id",
        "transaction_ts",
        "posting_date",
        "amount",
        "currency_code",
        "mcc_category",
        "channel",
        *alias_columns(
            rwa_weight=risk_weight, risk_weighted_amount=F.col("amount") * risk_weight
        ),
        *CUSTOMER_ATTRIBUTES,
    )


def _required_capital() -> Column:
    # Multiply before widening: multiplying a precision-38 decimal would round the result to six decimal places.
    return widen_decimal(F.sum("risk_weighted_amount") * CAPITAL_RATIO, 8)


def compute_daily_exposure(facts: DataFrame) -> DataFrame:
    """Compute gross exposure, risk-weighted exposure and required capital per posting date and account."""
    return summarize(
        facts,
        ["posting_date", "account_id", "customer_segment", "country_code"],
        transaction_count="count(*)",
        gross_exposure=total("amount", 4),
        risk_weighted_exposure=total("risk_weighted_amount", 6),
        min_capital_requirement=_required_capital(),
        avg_aml_risk_score="avg(aml_risk_score)",
        max_aml_risk_score="max(aml_risk_score)",
    )


def build_monthly_summary(facts: DataFrame) -> DataFrame:
    """Build the monthly regulatory report of volume, risk-weighted assets, capital and channel mix."""
    month_columns = alias_columns(
        posting_year="year(posting_date)", posting_month="month(posting_date)"
    )
    return summarize(
        facts,
        [
            *month_columns,
            "customer_segment",
            "mcc_category",
            "country_code",
            "currency_code",
        ],
        active_accounts="count(DISTINCT account_id)",
        total_transactions="count(*)",
        total_volume=total("amount", 4),
        total_rwa=total("risk_weighted_amount", 6),
        regulatory_capital_required=_required_capital(),
        avg_aml_score="avg(aml_risk_score)",
        **{
            f"{channel}_count": f"count_if(channel = '{channel}')"
            for channel in ("online", "branch", "mobile")
        },
    )


def compute_executive_kpis(facts: DataFrame, as_of: date) -> DataFrame:
    """Compute volume and risk KPIs per segment for transactions posted on or after `as_of` minus 30 days."""
    return summarize(
        facts.filter(F.col("posting_date") >= as_of - timedelta(days=30)),
        ["customer_segment"],
        snapshot_date=F.lit(as_of),
        active_accounts="count(DISTINCT account_id)",
        total_transactions_30d="count(*)",
        total_volume_30d=total("amount", 4),
        total_rwa_30d=total("risk_weighted_amount", 6),
        avg_revenue_per_account=safe_divide(
            "sum(amount)", "count(DISTINCT account_id)"
        ),
        high_risk_accounts=f"count(DISTINCT if(aml_risk_score > {HIGH_AML_SCORE}, account_id, NULL))",
    )


def retention_status(facts: DataFrame, as_of: date) -> DataFrame:
    """For each customer and country, flag EU residency and whether the oldest record is past the retention period."""
    is_expired = F.min("posting_date") < as_of - RETENTION_PERIOD
    return summarize(
        facts,
        ["customer_id", "country_code"],
        earliest_transaction_date="min(posting_date)",
        latest_transaction_date="max(posting_date)",
        total_transactions="count(*)",
        retention_status=F.when(is_expired, "eligible_for_review").otherwise(
            "within_retention"
        ),
        is_eu_subject=is_true(IN_EU),
    )
