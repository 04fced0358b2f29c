"""Test CDC feeds and SCD Type 2 histories against a reference implementation that applies changes sequentially."""

import random
from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest

from tests.support import assert_rows, create_df, settings
from tierhouse.operators.cdc import ChangeFeed
from tierhouse.operators.history import (
    find_invalid_histories,
    get_deleted_histories,
    join_as_of,
    build_snapshots,
    get_versions_as_of,
)
from tierhouse.operators.windows import MIN_HOT_ROWS_SETTING

SCHEMA = "id string, seq int, arrival int, op string, tier string, score int"
HISTORY_SCHEMA = "id string, start_at timestamp_ntz, end_at timestamp_ntz, tier string"
FEED = ChangeFeed(
    ["id"], "seq", ["tier", "score"], delete_when="op = 'D'", arrival=["arrival"]
)


def day(offset):
    return None if offset is None else datetime(2024, 1, 1) + timedelta(days=offset)


def history(spark, versions):
    return create_df(
        spark,
        HISTORY_SCHEMA,
        [(key, day(start), day(end), tier) for key, start, end, tier in versions],
    )


@pytest.fixture(scope="module")
def changes():
    rng = random.Random(2)
    rows = [
        (
            rng.choice(["hot"] * 10 + list("abcdefghijklmnopqrst")),
            rng.randrange(150),
            arrival,
            rng.choice(["I", "U", "U", "U", None, "?", "D"]),
            rng.choice([None, None, "gold", "Gold"]),
            rng.choice([None, None, 1, 2]),
        )
        for arrival in range(300)
    ]
    return rows + rows[:20]


def apply_changes_sequentially(changes, sparse, num_tracked):
    deduplicated = {
        change[:2]: change for change in sorted(changes, key=lambda change: change[:3])
    }
    versions, current = [], {}
    for key, seq, _, op, *values in deduplicated.values():
        version = current.pop(key, None)
        if version and sparse:
            values = [
                old if new is None else new for old, new in zip(version[3:], values)
            ]
        if (
            version
            and op != "D"
            and version[3 : 3 + num_tracked] == values[:num_tracked]
        ):
            version[3:], current[key] = values, version
            continue
        if version:
            version[2] = seq
        if op != "D":
            current[key] = [key, seq, None, *values]
            versions.append(current[key])
    return [tuple(version) for version in versions]


@pytest.mark.parametrize("hot_rows", [30, 100_000], ids=["sliced", "plain"])
@pytest.mark.parametrize(("sparse", "tracked"), [(True, 2), (True, 1), (False, 2)])
def test_history_matches_sequential_reference(
    spark, changes, sparse, tracked, hot_rows
):
    with settings(spark, {MIN_HOT_ROWS_SETTING: hot_rows}):
        history_df = replace(FEED, sparse=sparse).history(
            create_df(spark, SCHEMA, changes), FEED.attributes[:tracked]
        )
    assert_rows(history_df, apply_changes_sequentially(changes, sparse, tracked))


@pytest.mark.parametrize("sparse", [True, False])
def test_current_state_matches_open_versions(spark, changes, sparse):
    expected = [
        (key, *values)
        for key, _, end, *values in apply_changes_sequentially(changes, sparse, 2)
        if end is None
    ]
    assert_rows(
        replace(FEED, sparse=sparse).current(create_df(spark, SCHEMA, changes)),
        expected,
    )


@pytest.mark.parametrize("hot_rows", [30, 100_000], ids=["sliced", "plain"])
def test_history_query_planning_handles_wide_schema(spark, hot_rows):
    columns = [f"c{i}" for i in range(32)]
    exprs = [
        f"if(id % 32 = {i}, id, NULL) AS {column}" for i, column in enumerate(columns)
    ]
    df = spark.range(40).selectExpr("id div 100 AS owner", "id AS seq", *exprs)
    with settings(spark, {MIN_HOT_ROWS_SETTING: hot_rows}):
        assert (
            len(
                ChangeFeed(["owner"], "seq", columns, sparse=True).history(df).collect()
            )
            == 40
        )


def test_truncate_discards_earlier_changes_regardless_of_arrival_order(spark):
    rows = [
        ("a", 1, 9, "I", "x", 1),
        ("b", 2, 1, "I", "x", 2),
        (None, 3, 2, "T", None, None),
        ("b", 4, 3, "U", "y", 3),
    ]
    assert_rows(
        replace(FEED, truncate_when="op = 'T'").current(create_df(spark, SCHEMA, rows)),
        [("b", "y", 3)],
    )


@pytest.mark.parametrize("long_history", [2, 256], ids=["timeline", "range"])
def test_as_of_join_matches_version_valid_at_event_time(spark, long_history):
    versions = [
        ("a", 1, 3, "x"),
        ("a", 3, 3, "void"),
        ("a", 3, 5, None),
        ("a", 7, None, "z"),
        ("b", 2, 4, "y"),
    ]
    events = [
        (key, event_day)
        for key in ("a", "a", "b", "unknown", None)
        for event_day in (*range(9), None)
    ]
    facts_df = create_df(
        spark,
        "id string, at timestamp_ntz",
        [(key, day(event_day)) for key, event_day in events],
    )

    def lookup_version(key, event_day):
        for version_key, start, end, tier in versions:
            if (
                version_key == key
                and event_day is not None
                and start <= event_day < (end or 99)
            ):
                return day(start), tier
        return None, None

    joined_df = join_as_of(
        facts_df,
        history(spark, versions),
        "id",
        "at",
        ["tier"],
        long_history=long_history,
    )
    assert_rows(
        joined_df,
        [
            (key, day(event_day), *lookup_version(key, event_day))
            for key, event_day in events
        ],
    )


def test_overlap_detection_matches_brute_force(spark):
    rng = random.Random(3)
    starts = [(f"k{rng.randrange(30)}", rng.randrange(1, 30)) for _ in range(100)]
    versions = [
        (key, start, rng.choice([None, *range(start, start + 6)]), "x")
        for key, start in starts
    ]
    expected = []
    for key in {version[0] for version in versions}:
        intervals = [
            (start, end or 99)
            for version_key, start, end, _ in versions
            if version_key == key
        ]
        overlap_count = sum(
            sum(max(a, c) < min(b, d) for c, d in intervals) > 1 for a, b in intervals
        )
        if overlap_count:
            expected.append(
                (
                    key,
                    len(intervals),
                    sum(end == 99 for _, end in intervals),
                    overlap_count,
                )
            )
    assert_rows(find_invalid_histories(history(spark, versions), ["id"]), expected)


def test_reads_as_of_versions_deleted_histories_and_snapshots(spark):
    history_df = history(
        spark,
        [("a", 0, 2, "x"), ("a", 2, None, "y"), ("b", 0, 1, "p"), ("b", 1, 2, "q")],
    )
    assert_rows(
        get_versions_as_of(history_df, date(2024, 1, 3)).select("id", "tier"),
        [("a", "y")],
    )
    assert_rows(
        get_deleted_histories(history_df, ["id"]).select("tier", "deleted_at"),
        [("p", day(2)), ("q", day(2))],
    )
    snapshots_df = build_snapshots(
        history_df, [date(2023, 12, 31), date(2024, 1, 2)], "day"
    ).select("day", "tier")
    assert_rows(snapshots_df, [(date(2024, 1, 2), "x"), (date(2024, 1, 2), "q")])
