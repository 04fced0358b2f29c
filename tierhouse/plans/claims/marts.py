"""Fraud signals for a table with one row per claim. Reports expect the materialized output of `clean_claims`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import is_true, alias_columns, present
from tierhouse.functions.dates import truncate_to_month
from tierhouse.functions.measures import mean, safe_divide, share, total
from tierhouse.operators.aggregates import summarize
from tierhouse.operators.dedup import flag_duplicates
from tierhouse.operators.joins import join_dimension, with_group_measures

CLAIM_SCHEMA = """
    claim_id string, member_id string, provider_id string, procedure_code string, service_date date, filed_date date,
    amount decimal(18,4), is_denied boolean"""
PROVIDER_SCHEMA = "provider_id string, specialty string"

# Claims that match on all of these columns are duplicates: they bill the same service.
SERVICE_KEYS = ["member_id", "provider_id", "service_date", "procedure_code"]

OUTLIER_DEVIATIONS = 3
FILING_DAYS = 90
EXPENSIVE_PROVIDER_FACTOR = 2


def clean_claims(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Keep claims with the required fields, a positive amount and a known provider, and add `specialty`."""
    valid_claims = claims.filter(
        present("claim_id", "member_id", "service_date") & (F.col("amount") > 0)
    )
    return join_dimension(
        valid_claims, providers, "provider_id", "specialty", how="inner"
    )


def build_provider_metrics(claims: DataFrame) -> DataFrame:
    """Aggregate denials, duplicates and amounts by provider.

    `anomaly_flag` marks providers whose mean claim amount is more than twice their specialty's mean.
    """
    provider_metrics = summarize(
        flag_duplicates(claims, SERVICE_KEYS),
        ["provider_id", "specialty"],
        total_claims="count(*)",
        total_billed=total("amount", 4),
        avg_claim=mean("amount"),
        std_claim="stddev_samp(amount)",
        denial_rate=share("is_denied"),
        duplicate_claim_count="count_if(is_duplicate)",
        claims_per_member=safe_divide("count(*)", "count(DISTINCT member_id)"),
    )
    with_specialty_stats = with_group_measures(
        provider_metrics,
        ["specialty"],
        claims,
        _claims="count(*)",
        _billed="sum(amount)",
    )
    # Cross-multiply instead of comparing means so that rounding cannot affect the flag.
    is_high_cost = F.expr(
        f"total_billed * _claims > {EXPENSIVE_PROVIDER_FACTOR} * _billed * total_claims"
    )
    return with_specialty_stats.select(
        *provider_metrics.columns, is_high_cost.alias("anomaly_flag")
    )


def anomalies(claims: DataFrame) -> DataFrame:
    """Return claims flagged as amount outliers within their specialty, duplicates or late filings."""
    with_specialty_stats = with_group_measures(
        flag_duplicates(claims, SERVICE_KEYS),
        ["specialty"],
        claims,
        _mean=mean("amount"),
        _deviation="stddev_samp(amount)",
    )
    flags = alias_columns(
        is_outlier=is_true(
            f"abs(amount - _mean) > {OUTLIER_DEVIATIONS} * nullif(_deviation, 0)"
        ),
        is_duplicate="is_duplicate",
        is_late=is_true(F.datediff("filed_date", "service_date") > FILING_DAYS),
    )
    flagged = with_specialty_stats.select(
        "claim_id", "provider_id", "specialty", "amount", *flags
    )
    return flagged.filter("is_outlier OR is_duplicate OR is_late")


def build_monthly_summary(claims: DataFrame) -> DataFrame:
    """Aggregate claim count, billed amount and denial rate by service month and specialty."""
    return summarize(
        claims,
        [truncate_to_month("service_date").alias("service_month"), "specialty"],
        total_claims="count(*)",
        total_billed=total("amount", 4),
        avg_claim=mean("amount"),
        denial_rate=share("is_denied"),
    )
