"""Data quality gate that accepts or rejects each incoming batch as a whole."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import all_of, any_of, is_true, present
from tierhouse.functions.measures import null_to_zero
from tierhouse.operators.aggregates import summarize
from tierhouse.operators.joins import semi_join, anti_join
from tierhouse.operators.quality import Rule, enforce_rules
from tierhouse.session import materialize
from tierhouse.storage.lake import Lake
from tierhouse.storage.layout import build_range_filter

RAW_TABLE = "bronze_payment_events"
CURRENCIES = ("USD", "EUR", "GBP")
STATUSES = ("APPROVED", "DECLINED", "REVIEW")


def _defect_conditions(events: DataFrame) -> dict[str, Column]:
    return {
        "null_rows": ~present(*events.columns),
        "negative_amounts": F.col("amount") < 0,
        "bad_currencies": ~F.col("currency").isin(*CURRENCIES),
        "bad_statuses": ~F.col("status").isin(*STATUSES),
    }


def validate_batches(events: DataFrame) -> DataFrame:
    """Return each batch's row count, defect counts and a `published` flag that is true if it has no defects."""
    defect_counts = {
        name: F.count_if(condition)
        for name, condition in _defect_conditions(events).items()
    }
    batch_stats = summarize(events, ["batch_id"], row_count="count(*)", **defect_counts)
    return batch_stats.withColumn(
        "published", all_of(f"{name} = 0" for name in defect_counts)
    )


def filter_valid_batches(events: DataFrame) -> DataFrame:
    """Keep only events from batches with no invalid rows."""
    return anti_join(
        events, events.filter(any_of(_defect_conditions(events).values())), ["batch_id"]
    )


def reject_defects(events: DataFrame) -> None:
    """Raise `QualityError` if any event has a defect."""
    enforce_rules(
        events,
        [
            Rule(f"no_{name}", ~is_true(condition), "fail")
            for name, condition in _defect_conditions(events).items()
        ],
    )


def read_stored_batches(lake: Lake, batches: DataFrame) -> DataFrame:
    """Read the raw table's rows for the given `batch_id`s. A range filter prunes files from earlier batches."""
    return semi_join(
        lake.read(RAW_TABLE).filter(build_range_filter(batches, "batch_id")),
        batches,
        ["batch_id"],
    )


def load_batches(lake: Lake, events: DataFrame) -> DataFrame:
    """Atomically load valid batches into the raw table and return the validation result for every batch.

    A batch may be redelivered or arrive in parts, so it is validated together with its existing rows. Only new rows
    (by `exceptAll`, which preserves duplicates) are staged, revalidated as written, and published in one commit. A
    defect in a later part also removes the parts already loaded, which rewrites the table.
    """
    raw = lake.table(RAW_TABLE)
    existing = read_stored_batches(lake, events) if raw.exists() else None
    new_rows = (
        events
        if existing is None
        else materialize(events.select(existing.columns).exceptAll(existing), "missing")
    )
    batch_results = lake.publish(
        "payment_batch_verdicts",
        validate_batches(new_rows if existing is None else existing.union(new_rows)),
    )
    accepted = semi_join(new_rows, batch_results.filter("published"), ["batch_id"])
    rejected = batch_results.filter("NOT published")
    if existing is None or semi_join(existing, rejected, ["batch_id"]).isEmpty():
        raw.append(accepted, check=reject_defects)
    else:
        raw.overwrite(
            anti_join(raw.read(), rejected, ["batch_id"]).union(accepted),
            check=reject_defects,
        )
    return batch_results


def with_published_row_count(lake: Lake, batch_results: DataFrame) -> DataFrame:
    """Add `published_rows`, the batch's row count in the raw table, to each validation result."""
    row_counts = summarize(
        read_stored_batches(lake, batch_results),
        ["batch_id"],
        published_rows="count(*)",
    )
    return batch_results.join(row_counts, "batch_id", "left").withColumn(
        "published_rows", null_to_zero("published_rows")
    )
