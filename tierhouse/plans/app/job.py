"""App churn pipeline and event archival."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import present
from tierhouse.functions.dates import timestamp_ntz_literal
from tierhouse.operators.dedup import keep_latest
from tierhouse.operators.merge import Merge
from tierhouse.operators.reconcile import Layer, assert_expectations, validate_layers
from tierhouse.plans.app import marts
from tierhouse.session import run_in_parallel
from tierhouse.sources.files import Feed
from tierhouse.storage.lake import Lake
from tierhouse.storage.table import Table
from tierhouse.streaming.runner import append_to_folder

WEEKLY_TABLE = "silver_weekly_engagement"
QUEUE_TABLE = "gold_interventions"
CONTACTED_TABLE = "gold_closed_interventions"

# Nulls sort first in struct comparisons, so rows with no outcome yet are also updated.
_LATEST_OUTCOME_MERGE = Merge(
    ["user_id"],
    insert_when="false",
    update_when="(source.outcome_ts, source.outcome_id) > (target.outcome_ts, target.outcome_id)",
)


def run(lake: Lake, events: Feed, as_of: date) -> DataFrame:
    """Ingest new event files into bronze, rebuild the downstream tables, and return the churn risk per user."""
    raw_events = append_to_folder(events.stream(), lake, "bronze_app_events").read()
    cleaned_events = lake.publish("silver_app_events", marts.clean_events(raw_events))
    weekly_engagement = lake.publish(
        WEEKLY_TABLE, marts.build_weekly_engagement(cleaned_events, as_of)
    )
    risk_scores = lake.publish(
        "gold_app_churn_risk", marts.score_churn_risk(weekly_engagement)
    )
    layers = {
        "bronze": Layer(raw_events, ["event_id"]),
        "silver": Layer(cleaned_events, ["event_id"]),
        "gold": Layer(risk_scores, ["user_id"]),
    }
    (bronze, silver, gold), *_ = run_in_parallel(
        lake.spark,
        lambda: validate_layers(lake, "app_churn", **layers),
        lambda: lake.publish(
            QUEUE_TABLE, marts.build_intervention_queue(risk_scores, as_of)
        ),
        lambda: lake.publish(
            "gold_risk_distribution", marts.build_risk_distribution(risk_scores)
        ),
    )
    assert_expectations(
        no_layer_is_larger_than_the_one_before=gold.row_count
        <= silver.row_count
        <= bronze.row_count,
        clean_events_have_an_id=silver.null_keys == 0,
        each_user_has_one_score=gold.duplicate_keys == gold.null_keys == 0,
    )
    return risk_scores


def record_outcomes(lake: Lake, outcomes: DataFrame, as_of: date) -> DataFrame:
    """Merge each queued user's latest outcome into the queue, and return success metrics per action.

    Handles duplicate and out-of-order outcomes, and ignores users who are not queued. Interventions with an outcome
    are also upserted into a separate table, because the next run overwrites the queue.
    """
    queue = lake.table(QUEUE_TABLE)
    valid_outcomes = outcomes.filter(present("user_id"))
    _LATEST_OUTCOME_MERGE.into(
        queue, keep_latest(valid_outcomes, ["user_id"], ["outcome_ts", "outcome_id"])
    )
    lake.table(CONTACTED_TABLE).upsert(
        queue.read().filter(present("outcome_id")), ["intervention_id"]
    )
    return marts.compute_intervention_success(queue.read(), as_of)


def archive(
    table: Table, events: DataFrame, as_of: date, retention_days: int = 90
) -> DataFrame:
    """Copy events ingested more than `retention_days` days before `as_of` to the archive, and return the archive.

    Only rows missing from the archive are appended, preserving duplicate counts. Reruns are therefore idempotent, and
    the archive retains rows that have since been deleted from the source.
    """
    expired_events = events.filter(
        F.col("ingest_ts")
        < timestamp_ntz_literal(as_of - timedelta(days=retention_days))
    )
    table.append(
        expired_events.exceptAll(table.read()) if table.exists() else expired_events
    )
    return table.read()
