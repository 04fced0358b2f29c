"""Churn flags and monthly recurring revenue (MRR) derived from subscription versions."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import is_true, alias_columns, present
from tierhouse.functions.dates import truncate_to_month
from tierhouse.functions.measures import null_to_zero, sum_if
from tierhouse.operators.aggregates import summarize
from tierhouse.operators.dedup import keep_latest

KEYS = ["subscription_id"]
VERSION_ORDER = ["updated_ts"]


def get_current_subscriptions(versions: DataFrame) -> DataFrame:
    return keep_latest(versions, KEYS, VERSION_ORDER)


def with_churn_flag(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Add `churn_flag`: 1 if `end_date` is before `as_of`, otherwise 0."""
    return subscriptions.withColumn(
        "churn_flag", is_true(F.col("end_date") < as_of).cast("int")
    )


def compute_recurring_revenue(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Compute MRR and active, new and churned counts by plan and month, through the month of the day before `as_of`.

    A subscription counts as churned, not active, in the month of its end date. Subscriptions with a null start date or
    an end date before the start date are excluded. Rows are pre-aggregated into cohorts by plan, first month and last
    month, so only the small cohort table is exploded to one row per month.
    """
    last_report_month = (as_of - timedelta(days=1)).replace(day=1)
    valid_subscriptions = subscriptions.filter(
        present("start_date") & ~is_true("end_date < start_date")
    )
    cohorts = summarize(
        valid_subscriptions,
        [
            "plan_type",
            *alias_columns(
                first_month=truncate_to_month("start_date"),
                last_month=truncate_to_month("end_date"),
            ),
        ],
        members="count(*)",
        fees="sum(monthly_fee)",
    ).filter(F.col("first_month") <= last_report_month)
    max_month_offset = F.months_between(
        F.least("last_month", F.lit(last_report_month)), "first_month"
    ).cast("int")
    cohort_months = cohorts.withColumn(
        "age", F.explode(F.sequence(F.lit(0), max_month_offset))
    )
    is_churn_month = F.col("last_month").eqNullSafe(F.col("revenue_month"))
    return summarize(
        cohort_months.withColumn("revenue_month", F.add_months("first_month", "age")),
        ["revenue_month", "plan_type"],
        active_subscriptions=_sum_members_if(~is_churn_month),
        new_subscriptions=_sum_members_if(F.col("age") == 0),
        churned_subscriptions=_sum_members_if(is_churn_month),
        mrr=null_to_zero(sum_if(~is_churn_month, "fees")),
        churned_mrr=null_to_zero(sum_if(is_churn_month, "fees")),
    )


def _sum_members_if(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("members")).otherwise(0))
