"""Tests for streaming queries across stops, restarts and micro-batch replays."""

import json
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_rows, to_multiset, create_df, watched
from tierhouse import Lake
from tierhouse.operators.cdc import ChangeFeed
from tierhouse.plans.cards import job as cards
from tierhouse.plans.subscriptions import job as subscriptions
from tierhouse.sources.files import Feed
from tierhouse.sources.tables import SCHEMAS
from tierhouse.streaming.dedup import deduplicate_stream
from tierhouse.streaming.evolution import (
    RESCUED_DATA_COLUMN,
    CORRUPT_RECORD_COLUMN,
    ingest_json,
)
from tierhouse.streaming.replay import create_batched_feed
from tierhouse.streaming.runner import run_foreach_batch
from tierhouse.streaming.sinks import (
    append_flows,
    append_updates,
    apply_changes,
    recompute_per_key,
    upsert_stream,
)

SCHEMA = "id string, seq int, op string"


@pytest.fixture
def feed(spark, lake):
    return Feed(spark, lake.path("landing"), SCHEMA)


def land_batch(feed, *rows):
    return feed.land(create_df(feed.spark, feed.schema, list(rows)))


def delete_last_commit(lake, checkpoint_name):
    """Delete the latest checkpoint commit to simulate a crash after a batch is written, so Spark replays it."""
    commits_dir = Path(lake.path(f"_checkpoints/{checkpoint_name}/commits"))
    last_batch_id = max(int(commit.name) for commit in commits_dir.glob("[0-9]*"))
    for file_name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / file_name).unlink(missing_ok=True)


def test_out_of_order_change_does_not_restore_deleted_key(lake, feed):
    change_feed = ChangeFeed(["id"], "seq", ["op"], delete_when="op = 'D'")
    apply_changes(
        land_batch(feed, ("a", 2, "D"), ("b", 2, "D"), ("c", 2, "U")).stream(),
        lake,
        "state",
        change_feed,
    )
    delete_last_commit(lake, "state")
    land_batch(feed, ("a", 1, "I"), ("b", 3, "U"), ("c", 1, "I"))
    assert_rows(
        apply_changes(feed.stream(), lake, "state", change_feed),
        [("b", "U"), ("c", "U")],
    )


def test_replayed_batch_is_not_double_counted(lake, feed):
    def update_counts():
        return recompute_per_key(
            feed.stream(), lake, "counts", ["id"], lambda df: df.groupBy("id").count()
        )

    land_batch(feed, ("a", 1, "I"), (None, 1, "I"), ("b", 1, "I"))
    update_counts()
    delete_last_commit(lake, "counts")
    land_batch(feed, ("a", 2, "U"), (None, 2, "U"))
    assert_rows(update_counts(), [("a", 2), (None, 2), ("b", 1)])


def test_small_batch_reads_only_affected_buckets_and_writes_only_affected_keys(
    spark, lake, feed
):
    def update_counts():
        return recompute_per_key(
            feed.stream(), lake, "counts", ["id"], lambda df: df.groupBy("id").count()
        )

    feed.land(
        spark.range(32_000).selectExpr("string(id) AS id", "1 AS seq", "'I' AS op")
    )
    update_counts()
    land_batch(feed, ("7", 2, "U"), ("31000", 2, "U"))
    with watched(spark) as activity:
        counts_df = update_counts()
    assert activity.rows_read < 2_500 and activity.rows_written <= 10
    assert to_multiset(counts_df, "count") == {(1,): 31_998, (2,): 2}


def test_running_stream_processes_new_files_and_resumes_after_restart(spark, lake):
    feed = Feed(spark, lake.path("landing"), SCHEMAS["subscriptions"])
    today = date(2025, 7, 1)

    def make_subscription(subscription_id, updated_day, end_date):
        return {
            "subscription_id": subscription_id,
            "updated_ts": datetime(2025, 1, updated_day),
            "end_date": end_date,
        }

    def await_churn_flags(query):
        for _ in range(2):
            query.processAllAvailable()
        return dict(
            lake.read(subscriptions.CURRENT_TABLE)
            .select("subscription_id", "churn_flag")
            .collect()
        )

    land_batch(
        feed, make_subscription(1, 2, date(2025, 6, 30)), make_subscription(2, 2, today)
    )
    query = subscriptions.start(lake, feed, today, "100 milliseconds")
    try:
        assert await_churn_flags(query) == {1: 1, 2: 0} and not query.awaitTermination(
            0.5
        )
        land_batch(
            feed,
            make_subscription(1, 3, None),
            make_subscription(2, 1, date(2020, 1, 1)),
        )
        assert await_churn_flags(query) == {1: 0, 2: 0}
        query.stop()
        query = subscriptions.start(
            lake,
            land_batch(feed, make_subscription(3, 1, date(2020, 1, 1))),
            today,
            "100 milliseconds",
        )
        assert await_churn_flags(query) == {1: 0, 2: 0, 3: 1}
    finally:
        query.stop()
    assert lake.table(subscriptions.CURRENT_TABLE).written_since().count() == 5


def test_sink_keeps_running_when_lake_has_trigger_interval(spark, lake, feed):
    def wait_for_row_count(expected_count):
        deadline = time.monotonic() + 60
        while not (
            lake.table("state").exists()
            and lake.read("state").count() == expected_count
        ):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    streaming_lake = Lake(spark, lake.root, "100 milliseconds")
    stream_df = land_batch(feed, ("a", 1, "I")).stream()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            upsert_stream, stream_df, streaming_lake, "state", ["id"], ["seq"]
        )
        try:
            wait_for_row_count(1)
            land_batch(feed, ("b", 1, "I"))
            wait_for_row_count(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert future.result().count() == 2


def test_flows_resume_from_independent_checkpoints(lake, feed):
    def run_flows(*names):
        flows = {
            "all": feed.stream().select("seq", "id"),
            "bare": feed.stream().select("seq"),
        }
        return append_flows(
            {name: flows[name] for name in names},
            lake,
            "both",
            "flow string, id string, seq int",
        )

    land_batch(feed, ("a", 1, "I"))
    run_flows("all")
    delete_last_commit(lake, "both.all")
    land_batch(feed, ("b", 2, "I"))
    assert_rows(
        run_flows("all", "bare"),
        [("all", "a", 1), ("all", "b", 2), ("bare", None, 1), ("bare", None, 2)],
    )


def test_table_replay_reports_progress_per_batch(spark, lake):
    stream_df = create_batched_feed(spark.range(0, 90, numPartitions=1), 3).stream()
    target_table = lake.table("copy")
    progress = run_foreach_batch(
        stream_df,
        lake,
        "copy",
        lambda batch_df, batch_id: target_table.append(batch_df, batch=batch_id),
    )
    assert [entry.batch for entry in progress] == [0, 1, 2]
    assert (
        sum(entry.rows for entry in progress)
        == target_table.read().distinct().count()
        == 90
    )


def test_stream_deduplication_bounds_state_and_keeps_on_time_events(spark, lake):
    feed = Feed(
        spark,
        lake.path("landing"),
        "id string, at timestamp_ntz, arrived timestamp_ntz",
    )

    def process_batch(*events):
        rows = [
            (
                key,
                *(
                    datetime(2025, 1, 1) + timedelta(days=offset)
                    for offset in day_offsets
                ),
            )
            for key, *day_offsets in events
        ]
        deduplicated_df = deduplicate_stream(
            land_batch(feed, *rows).stream(),
            ["id", "at"],
            "at",
            "arrived",
            timedelta(days=10),
        )
        return append_updates(deduplicated_df, lake, "distinct")

    process_batch(("a", 0, 0), ("a", 0, 1), ("future", 500, 2), ("clock", 10, 10))
    process_batch(("a", 0, 10), ("just in time", 0, 10), ("too late", 0, 11))
    delete_last_commit(lake, "distinct")
    result_df = process_batch(("last", 40, 40), ("future", 500, 40))
    assert_rows(
        result_df.select("id"),
        [("a",), ("future",), ("clock",), ("just in time",), ("last",)],
    )
    state_df = spark.read.format("statestore").load(lake.path("_checkpoints/distinct"))
    assert_rows(state_df.select("key.id"), [("future",), ("last",)])


def test_card_deduplication_breaks_ties_across_batches(spark, lake):
    # The card numbers and names are synthetic test data.
    base_row = {
        "amount": 5.0,
        "mcc_code": "5411",
        "cardholder_name": "A B",
        "ingestion_timestamp": datetime(2025, 6, 1),
    }
    higher_card_row = {**base_row, "card_number": "9000000000000001"}
    lower_card_row = {**base_row, "card_number": "1000000000000009"}
    feed = Feed(spark, lake.path("landing"), SCHEMAS["card_auths"])
    cards.cleanse(
        lake,
        land_batch(
            feed,
            {**higher_card_row, "transaction_id": "a"},
            {**lower_card_row, "transaction_id": "b"},
            base_row,
        ),
    )
    clean_df = cards.cleanse(
        lake,
        land_batch(
            feed,
            {**lower_card_row, "transaction_id": "a"},
            {**higher_card_row, "transaction_id": "b"},
        ),
    )
    assert to_multiset(clean_df, "card_number_masked") == {("****-****-****-0001",): 2}
    quarantine_df = lake.read("quarantine_card_auths")
    assert_rows(quarantine_df.select("failed_rules"), [("transaction_id,card_number",)])
    assert not {"card_number", "cardholder_name"} & {
        *clean_df.columns,
        *quarantine_df.columns,
    }


def test_raw_table_is_scanned_only_for_tie_breaking_and_pruned_by_day(spark, lake):
    # The card numbers are synthetic test data.
    base_row = {"amount": 5.0, "mcc_code": "5411"}
    feed = Feed(spark, lake.path("landing"), SCHEMAS["card_auths"])
    rows = [
        {
            **base_row,
            "transaction_id": str(key),
            "card_number": "1" * 16,
            "ingestion_timestamp": datetime(2025, 6, day),
        }
        for key, day in enumerate([1] * 3_000 + [2] * 10)
    ]

    def process_batch(*batch_rows):
        raw = cards.land_raw(lake, land_batch(feed, *batch_rows))
        with watched(spark) as activity:
            clean_df = cards.upsert_clean(lake, raw)
        # A micro-batch lists its files directly. Only a read of the whole raw table uses the file sink's metadata log.
        return (
            to_multiset(clean_df, "amount"),
            "MetadataLogFileIndex" in "".join(activity.plans),
            activity,
        )

    process_batch(*rows[:3_000])
    process_batch(*rows[3_000:])
    amounts, scanned_raw, activity = process_batch(*rows[3_000:])
    assert (amounts, scanned_raw, activity.rows_written) == (
        {(5,): 3_010},
        False,
        0,
    ) and activity.rows_read < 100
    amounts, scanned_raw, activity = process_batch(
        {**rows[-1], "amount": 6.0}, {**rows[-2], "amount": 4.0}
    )
    assert (amounts, scanned_raw) == (
        {(5,): 3_009, (6,): 1},
        True,
    ) and activity.rows_read < 300


class TestNewFields:
    @pytest.fixture
    def ingest(self, lake, tmp_path):
        def run_ingest(mode):
            return ingest_json(lake, "events", str(tmp_path), "id int", mode)

        # The second line is deliberately truncated to produce a corrupt record.
        (tmp_path / "1.json").write_text('{"id": 1}\n{"id": \n')
        run_ingest("fail")
        (tmp_path / "2.json").write_text(
            '{"id": 2, "urgent": true, "extra": {"a": 1}}\n'
        )
        return run_ingest

    def test_add_mode_preserves_existing_rows(self, ingest):
        result_df = ingest("add").select("id", "urgent", "extra", CORRUPT_RECORD_COLUMN)
        assert_rows(
            result_df,
            [
                (1, None, None, None),
                (None, None, None, '{"id": '),
                (2, True, '{"a":1}', None),
            ],
        )

    def test_fail_mode_writes_nothing_and_rescue_mode_recovers(self, ingest, lake):
        with pytest.raises(StreamingQueryException, match="unexpected fields"):
            ingest("fail")
        assert lake.read("events").count() == 2
        rescued_df = (
            ingest("rescue").filter("id IS NOT NULL").select("id", RESCUED_DATA_COLUMN)
        )
        assert_rows(rescued_df, [(1, None), (2, '{"urgent":true,"extra":{"a":1}}')])

    def test_fail_mode_rejects_new_field_with_null_value(self, lake, tmp_path):
        (tmp_path / "1.json").write_text('{"id": 1, "later": null}\n')
        with pytest.raises(StreamingQueryException, match="later"):
            ingest_json(lake, "events", str(tmp_path), "id int", "fail")

    def test_add_mode_supports_wide_schemas(self, lake, tmp_path):
        (tmp_path / "1.json").write_text(
            json.dumps({f"field{i}": i for i in range(1_050)})
        )
        assert_rows(
            ingest_json(lake, "events", str(tmp_path), "id int").select(
                "field0", "field1049"
            ),
            [(0, 1_049)],
        )
