"""Current payment state and the reports derived from it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import alias_columns, present
from tierhouse.functions.dates import truncate_to_day, truncate_to_month
from tierhouse.functions.measures import safe_divide, share, total
from tierhouse.operators.aggregates import summarize, get_top_n
from tierhouse.operators.dedup import keep_latest
from tierhouse.operators.joins import join_dimension
from tierhouse.operators.reconcile import detect_mart_drift
from tierhouse.operators.schema import with_literal_columns, union_all
from tierhouse.operators.windows import with_global_row_number

MIN_PAYMENTS_FOR_RATE = 3
LARGE_DECLINED_OR_REVIEW = "amount > 1000 AND status IN ('DECLINED', 'REVIEW')"


def with_event_date(events: DataFrame) -> DataFrame:
    return events.withColumn("event_date", truncate_to_day("event_ts"))


def current_payments(events: DataFrame) -> DataFrame:
    """Return the latest record for each payment by ingestion time, with its event date."""
    return with_event_date(keep_latest(events, ["txn_id"], ["ingest_ts"]))


def build_daily_metrics(payments: DataFrame) -> DataFrame:
    """Aggregate payment count, volume, status counts and decline rate by day, merchant and currency."""
    return summarize(
        payments,
        ["event_date", "merchant_id", "currency"],
        txn_count="count(*)",
        total_amount=total("amount"),
        approved_count="count_if(status = 'APPROVED')",
        declined_count="count_if(status = 'DECLINED')",
        review_count="count_if(status = 'REVIEW')",
        decline_rate=share("status = 'DECLINED'"),
    )


def detect_daily_drift(daily: DataFrame, events: DataFrame) -> DataFrame:
    """Return dates where stored `build_daily_metrics` output differs from current payments, e.g. after late events."""
    measures = {
        "mart_count": "txn_count",
        "mart_total": "total_amount",
        "detail_amount": "amount",
    }
    return detect_mart_drift(
        daily, current_payments(events), ["event_date"], **measures
    )


def build_status_trend(daily: DataFrame) -> DataFrame:
    """Roll up status counts and volume by day and currency, recomputing the decline rate from the counts."""
    counts = {
        name: f"sum({name})"
        for name in ("txn_count", "approved_count", "declined_count", "review_count")
    }
    daily_totals = summarize(
        daily, ["event_date", "currency"], total_amount=total("total_amount"), **counts
    )
    return daily_totals.withColumn(
        "decline_rate", safe_divide("declined_count", "txn_count")
    )


def compute_currency_totals(daily: DataFrame) -> DataFrame:
    """Roll up the daily table to payment count and volume per currency, without currency conversion."""
    return summarize(
        daily,
        ["currency"],
        txn_count="sum(txn_count)",
        total_volume=total("total_amount"),
    )


def build_processor_mix(events: DataFrame, merchants: DataFrame) -> DataFrame:
    """Aggregate monthly volume by merchant category and processor.

    Events are pre-aggregated by merchant and month so that high-volume merchants do not skew the join.
    """
    per_merchant = summarize(
        events,
        [truncate_to_month("event_ts").alias("txn_month"), "merchant_id"],
        _events="count(*)",
        _amounts="count(amount)",
        _total="sum(amount)",
    )
    enriched = join_dimension(
        per_merchant, merchants, "merchant_id", "category", "processor"
    )
    return summarize(
        enriched.fillna("unknown", ["category", "processor"]),
        ["txn_month", "category", "processor"],
        txn_count="sum(_events)",
        total_amount=total("_total"),
        avg_amount=safe_divide("sum(_total)", "sum(_amounts)"),
    )


def build_top_lists(payments: DataFrame) -> DataFrame:
    """Build the dashboard's four top-N lists from a materialized table of current payments."""

    def build_top_list(
        name: str,
        df: DataFrame,
        id_col: str,
        metric: str,
        limit: int,
        order_by: Column | None = None,
    ) -> DataFrame:
        order = [F.desc(metric) if order_by is None else order_by, F.asc(id_col)]
        top_n = get_top_n(df.filter(present(id_col, metric)), order, limit, "list_rank")
        return with_literal_columns(
            top_n.select(
                "list_rank",
                *alias_columns(entity_id=id_col, metric=f"double({metric})"),
            ),
            list_name=name,
        )

    merchants = summarize(payments, ["merchant_id"], volume="sum(amount)")
    accounts = summarize(
        payments,
        ["account_id"],
        payments="count(*)",
        decline_rate=share("status = 'DECLINED'"),
    )
    eligible_accounts = accounts.filter(F.col("payments") >= MIN_PAYMENTS_FOR_RATE)
    return union_all(
        [
            build_top_list("top_merchants", merchants, "merchant_id", "volume", 10),
            build_top_list(
                "declined_accounts", eligible_accounts, "account_id", "decline_rate", 10
            ),
            build_top_list(
                "latest_payments",
                payments,
                "txn_id",
                "amount",
                100,
                order_by=F.desc("event_ts"),
            ),
            build_top_list(
                "anomalies",
                payments.filter(LARGE_DECLINED_OR_REVIEW),
                "txn_id",
                "amount",
                20,
            ),
        ]
    )


def split_initial_load(events: DataFrame, initial_rows: int) -> DataFrame:
    """Number payments by event time, labelling the first `initial_rows` as the initial load and the rest as incremental."""
    payments = current_payments(events).select("txn_id", "event_ts")
    numbered = with_global_row_number(
        payments, ["event_ts", "txn_id"], "row_no", derived_from=events
    )
    return numbered.withColumn(
        "load_name",
        F.when(F.col("row_no") <= initial_rows, "initial").otherwise("increment"),
    )
