"""Test skew-aware window functions against row-by-row Python reference implementations."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, create_df, settings
from tierhouse.operators import scans
from tierhouse.operators.windows import (
    MAX_TASK_ROWS_SETTING,
    MIN_HOT_ROWS_SETTING,
    GroupWindows,
    with_global_row_number,
)

SCHEMA = "id int, owner string, tick int, amount int"


@pytest.fixture(params=[30, 100_000], ids=["sliced", "plain"])
def slicing(request, spark):
    with settings(spark, {MIN_HOT_ROWS_SETTING: request.param}):
        yield


@pytest.fixture(scope="module")
def records():
    """Return records with two hot keys (one of them null), many ties and long runs of null amounts."""
    rng = random.Random(1)
    owners = ["hot"] * 5 + [None] * 3 + list("abcdefg")
    ticks = [rng.choice([0, rng.randrange(-40, 40)]) for _ in range(400)]
    return [
        (
            row_id,
            rng.choice(owners),
            tick,
            None if tick < -20 or 5 < tick < 25 else rng.choice([None, 1, 1, -3, 8]),
        )
        for row_id, tick in enumerate(ticks)
    ] + [(400, "single", 3, None)]


def group_and_sort(records):
    groups = defaultdict(list)
    for record in sorted(records, key=lambda record: (record[2], record[0])):
        groups[record[1]].append(record)
    return groups


def drop_nulls(values):
    return [value for value in values if value is not None]


def test_scans_match_reference_implementation(spark, records, slicing):
    result_df = (
        GroupWindows.over(create_df(spark, SCHEMA, records), ["owner"])
        .ordered_by("tick", "id")
        .scan(
            number=scans.RowNumber(),
            balance=scans.RunningSum("amount"),
            highest=scans.PrecedingMax("amount"),
            last=scans.PrecedingLastValue("amount"),
            previous=scans.Lag("amount"),
            following=scans.Lead("amount"),
            mean=scans.RollingMean("amount", 5),
        )
        .rows()
    )
    expected = []
    for group in group_and_sort(records).values():
        amounts = [record[3] for record in group]
        for i, record in enumerate(group):
            preceding = drop_nulls(amounts[:i])
            cumulative = drop_nulls(amounts[: i + 1])
            rolling = drop_nulls(amounts[: i + 1][-5:])
            running = (
                i + 1,
                sum(cumulative) if cumulative else None,
                max(preceding, default=None),
                [None, *preceding][-1],
            )
            lag_lead = [None, *amounts][i], [*amounts, None][i + 1]
            expected.append(
                (
                    *record,
                    *running,
                    *lag_lead,
                    sum(rolling) / len(rolling) if rolling else None,
                )
            )
    assert_rows(result_df, expected)


def test_rolling_mean_is_identical_with_and_without_slicing(spark):
    df = spark.range(2_000).selectExpr("id", "1 / (id + 1) + id % 7 AS amount")
    means = []
    for min_hot_rows in (30, 100_000):
        with settings(spark, {MIN_HOT_ROWS_SETTING: min_hot_rows}):
            windows = GroupWindows.over(df, []).ordered_by("id")
            means.append(
                sorted(
                    windows.scan(mean=scans.RollingMean("amount", 5)).rows().collect()
                )
            )
    assert means[0] == means[1]


def test_chained_counts_totals_and_ranks(spark, records, slicing):
    result_df = (
        GroupWindows.over(create_df(spark, SCHEMA, records), ["owner"])
        .trailing_count("recent", "tick", 7)
        .totals(size=F.count("*"))
        .ordered_by("-tick")
        .rank("place")
        .split_by("amount")
        .ordered_by("tick")
        .rank("place_among_equals")
        .rows()
    )
    expected = [
        (
            *record,
            sum(record[2] - 7 <= other[2] <= record[2] for other in group),
            len(group),
            1 + sum(other[2] > record[2] for other in group),
            1 + sum(other[2] < record[2] and other[3] == record[3] for other in group),
        )
        for group in group_and_sort(records).values()
        for record in group
    ]
    assert_rows(result_df, expected)


def test_concatenate_preserves_order(spark, records, slicing):
    windows = GroupWindows.over(
        create_df(spark, SCHEMA, records), ["owner"]
    ).ordered_by("tick", "id")
    expected = [
        (owner, " ".join(str(row[0]) for row in group))
        for owner, group in group_and_sort(records).items()
    ]
    assert_rows(windows.concatenate("ids", "string(id)", " "), expected)
    with_counts_df = windows.concatenate(
        "ids", "string(id)", " ", size=(F.sum, F.lit(1))
    )
    assert_rows(
        with_counts_df, [(owner, len(ids.split()), ids) for owner, ids in expected]
    )


def test_global_row_numbers_are_consecutive(spark, records, slicing):
    numbered_df = with_global_row_number(
        create_df(spark, SCHEMA, records), ["tick", "id"], "number"
    )
    sorted_records = sorted(records, key=lambda record: (record[2], record[0]))
    assert_rows(
        numbered_df,
        [
            (*record, row_number)
            for row_number, record in enumerate(sorted_records, start=1)
        ],
    )


def test_global_row_number_handles_empty_input(spark):
    assert_rows(
        with_global_row_number(create_df(spark, SCHEMA, []), ["id"], "number"), []
    )


@pytest.mark.parametrize("order", ["id", "id % 2"], ids=["distinct", "tied"])
@pytest.mark.parametrize(
    "limit",
    [{MIN_HOT_ROWS_SETTING: 500}, {MAX_TASK_ROWS_SETTING: 5_000}],
    ids=["share", "size"],
)
def test_hot_key_is_split_across_partitions(spark, order, limit):
    df = spark.range(40_000).withColumn("owner", F.lit("hot"))
    with settings(spark, limit):
        ranked_df = (
            GroupWindows.over(df, ["owner"]).ordered_by(order).rank("place").rows()
        )
        partitions = (
            ranked_df.groupBy(F.spark_partition_id())
            .agg(F.count_if(F.col("place") > 0).alias("rows"))
            .collect()
        )
    assert max(partition.rows for partition in partitions) < 40_000 / 3
