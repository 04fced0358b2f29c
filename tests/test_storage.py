"""Tests for versioned tables, landing files and bulk loads."""

import shutil
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import functions as F

from tests.support import assert_rows, assert_tables_equal, create_df, settings, watched
from tierhouse import Table
from tierhouse.operators.merge import Merge
from tierhouse.plans.maintenance.compaction import (
    TRANSACTION_LAYOUT,
    compute_account_totals,
    compact,
    with_transaction_date,
)
from tierhouse.session import (
    SHARED_DIR_CONFIG_KEY,
    run_in_parallel,
    materialize,
    new_scratch_path,
    temporary_scratch,
)
from tierhouse.sources.bulk_load import BulkLoader
from tierhouse.sources.files import Feed, has_line_breaks, write_files
from tierhouse.sources.tables import resolve_table
from tierhouse.storage.catalog_tables import get_catalog_statistics, publish_to_catalog
from tierhouse.storage.layout import (
    build_isin_filter,
    in_ranges,
    get_partition_filters,
    get_query_plan,
    get_pushed_filters,
)
from tierhouse.storage.table import BatchId
from tierhouse.streaming.sinks import upsert_latest

# Synthetic values that exercise quoting, escaping, encoding and null handling in text formats.
EDGE_CASE_TEXTS = [
    "",
    None,
    " a ",
    'say "x", y',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\\",
    '\\"',
    '""',
    "#",
    "NULL",
    "ß😀",
    '\t"\0',
]


def ids(df):
    return sorted(row.id for row in df.collect())


def crash(_):
    raise InterruptedError


def test_old_versions_and_clones_are_isolated_from_later_writes(spark, lake):
    table = lake.table("numbers")
    table.overwrite(spark.range(1), stamp=datetime(2024, 1, 1))
    table.overwrite(spark.range(2), stamp=datetime(2024, 2, 1))
    clone = table.clone(lake.path("clone"))
    table.append(spark.range(5, 6))
    clone.append(spark.range(9, 10))
    reopened = Table(spark, table.path)
    assert [ids(df) for df in (reopened.read(1), reopened.read(), clone.read())] == [
        [0],
        [0, 1, 5],
        [0, 1, 9],
    ]
    assert [reopened.version_at(datetime(2024, month, 1)) for month in (1, 2, 3)] == [
        1,
        2,
        2,
    ]
    with pytest.raises(LookupError):
        reopened.version_at(datetime(2023, 12, 31))


def test_copied_table_reads_files_from_new_location(spark, tmp_path):
    table = Table(spark, str(tmp_path / "original"))
    table.overwrite(spark.range(0, 4, numPartitions=2))
    table.upsert(spark.range(0), ["id"], removed=spark.range(1))
    backup_df = Table(
        spark, str(shutil.copytree(table.path, tmp_path / "backup"))
    ).read()
    assert ids(backup_df) == [1, 2, 3]
    assert all("/backup/" in file for file in backup_df.inputFiles())


def test_interrupted_write_is_not_visible(spark, lake):
    table = lake.table("numbers")
    table.overwrite(spark.range(2))
    for write in (table.overwrite, table.append):
        with pytest.raises(InterruptedError):
            write(spark.range(5), check=crash)
    assert ids(lake.read("numbers")) == [0, 1]


def test_append_is_idempotent_per_writer_and_batch(spark, lake):
    for batch_id in (
        BatchId("a", 0),
        BatchId("a", 0),
        BatchId("b", 0),
        BatchId("a", 1),
        BatchId("a", 0),
    ):
        lake.table("numbers").append(spark.range(1), batch=batch_id)
    assert ids(lake.read("numbers")) == [0, 0, 0]


def test_schema_evolution_is_opt_in(spark, lake):
    table = lake.table("numbers")
    evolved_df = spark.range(1, 2).selectExpr("'x' AS note", "id")
    table.append(spark.range(1))
    with pytest.raises(ValueError, match="note"):
        table.append(evolved_df)
    table.append(evolved_df, add_columns=True)
    assert_rows(table.read(), [(0, None), (1, "x")])


@pytest.mark.parametrize("merged", [True, False], ids=["merge", "upsert"])
def test_small_update_to_large_table_writes_only_changed_rows(spark, tmp_path, merged):
    table = Table(spark, str(tmp_path / "a lake" / "numbers"))
    table.overwrite(spark.range(200_000).withColumn("seq", F.lit(0)))
    changes_df = spark.range(0, 200_000, 1_000).withColumn("seq", F.lit(1))
    with watched(spark) as activity:
        (
            Merge(["id"]).into(table, changes_df)
            if merged
            else upsert_latest(table, changes_df, ["id"], ["seq"])
        )
    assert activity.rows_written == 200 and (merged or activity.rows_read == 200)
    assert len(table.latest().paths) == 2 and not any(
        path.endswith(".parquet") for path in table.latest().paths
    )
    for df in (table.read(), table.compact()):
        assert_rows(
            df.groupBy("seq").agg(F.count("*"), F.count_distinct("id")),
            [(0, *[199_800] * 2), (1, 200, 200)],
        )
    assert "Join" in get_query_plan(table.read(2)) and "Join" not in get_query_plan(
        table.read()
    )


def test_upsert_replaces_all_rows_with_matching_keys(spark, lake):
    def create_items_df(*rows):
        return create_df(spark, "day int, item string", list(rows))

    table = lake.table("days")
    table.append(create_items_df((1, "a"), (2, "b"), (None, "c")))
    table.append(create_items_df((1, "d"), (3, "e")))
    table.upsert(create_items_df((2, "f"), (2, "f"), (None, "g")), ["day"])
    table.replace_days("day", "day >= 3", create_items_df((1, "outside"), (4, "h")))
    expected = [(1, "a"), (1, "d"), (2, "f"), (2, "f"), (None, "g"), (4, "h")]
    assert_rows(table.read(), expected)
    table.compact()
    table.upsert(
        create_items_df((3, "back")),
        ["day"],
        removed=create_items_df((1, None), (3, None)),
    )
    assert_rows(table.read(), [*expected[2:], (3, "back")])
    for write in (table.append, lambda df: table.upsert(df, ["item"])):
        with pytest.raises(ValueError, match="day"):
            write(create_items_df())


def test_upsert_ignores_stale_rows_before_and_after_compaction(spark, lake):
    table = lake.table("state")
    schema = "id string, seq int, load int"
    for load_id, rows in enumerate(
        [[("a", 5), ("b", 5), ("c", 5)], [("a", 4), ("b", 5)], [("a", None), ("c", 6)]]
    ):
        upsert_latest(
            table,
            create_df(spark, schema, [(*row, load_id) for row in rows]),
            ["id"],
            ["seq"],
        )
        if load_id == 1:
            table.compact()
    assert_rows(table.read(), [("a", 5, 0), ("b", 5, 1), ("c", 6, 2)])


def test_compaction_does_not_lose_concurrent_append(spark, lake, monkeypatch):
    def simulate_concurrent_append(df, *_):
        lake.table("numbers").append(spark.range(7, 8))
        return df

    lake.publish("numbers", spark.range(1))
    monkeypatch.setattr("tierhouse.storage.table.in_ranges", simulate_concurrent_append)
    with pytest.raises(RuntimeError, match="during the compact"):
        lake.table("numbers").compact(files=1)
    assert ids(lake.read("numbers")) == [0, 7]


def test_partitions_are_pruned_across_appends_and_clones(spark, lake):
    df = spark.range(40).selectExpr("nullif(id % 4, 0) AS bucket", "id")
    lake.publish("buckets", df, partition_by=["bucket"])
    lake.table("buckets").append(df.limit(0))
    clone = lake.table("buckets").clone(lake.path("clone"))
    clone.append(df)
    filtered_df = clone.read().filter(build_isin_filter(df.filter("id < 2"), "bucket"))
    with watched(spark) as activity:
        assert_rows(
            filtered_df, [(i % 4 or None, i) for i in range(40) if i % 4 < 2] * 2
        )
    assert len(get_partition_filters(filtered_df)) == 2 and activity.rows_read == 40


def test_compaction_preserves_rows_and_clusters_files_by_range(spark, lake):
    df = spark.range(0, 2_000, numPartitions=20).selectExpr(
        "nullif(id % 100, 7) AS day"
    )
    lake.publish("days", df)
    compacted_df = compact(lake, "days", ["day"], files=4)
    assert_tables_equal(compacted_df, df)
    ranges = sorted(
        (row.day_min, row.day_max) for row in lake.read("days_statistics").collect()
    )
    assert len(ranges) == 4 and all(
        prev[1] <= curr[0] for prev, curr in zip(ranges, ranges[1:])
    )
    assert (
        "GreaterThan(day,90)" in get_pushed_filters(compacted_df.filter("day > 90"))[0]
    )


def test_date_range_query_reads_only_matching_and_newly_appended_files(spark, lake):
    timestamp_expr = (
        "timestamp_ntz '2025-01-01' + make_dt_interval(int(id)) AS transaction_ts"
    )
    transactions_df = with_transaction_date(
        spark.range(360).selectExpr(
            timestamp_expr, "'a' AS account_id", "1.5 AS amount"
        )
    )
    lake.publish("days", transactions_df.repartition(12))
    assert len(compact(lake, "days", TRANSACTION_LAYOUT, files=4).inputFiles()) == 4
    lake.table("days").append(transactions_df.coalesce(1))
    with watched(spark) as activity:
        assert_rows(
            compute_account_totals(
                lake.read("days"), date(2025, 3, 1), date(2025, 4, 1)
            ),
            [("a", 62, 93)],
        )
    assert activity.rows_read == 90 + 360


@pytest.mark.parametrize("other", ["id", "0"], ids=["hot value", "copies"])
def test_clustering_spreads_skewed_key_across_partitions(spark, other):
    df = spark.range(20_000).selectExpr(
        "if(id % 2 = 0, 0, id) AS day", f"{other} AS other"
    )
    partition_counts = (
        in_ranges(df, ["day"], 8).groupBy(F.spark_partition_id()).count().collect()
    )
    assert max(row["count"] for row in partition_counts) < 20_000 / 4


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_landing_files_round_trip_losslessly(spark, lake, file_format):
    values = (
        Decimal("12345678901234.5678"),
        datetime(2024, 3, 10, 2, 30, 0, 123_456),
        date(2024, 2, 29),
    )
    schema = (
        "first string, amount decimal(18,4), at timestamp_ntz, day date, last string"
    )
    df = create_df(
        spark,
        schema,
        [(text, *values, text) for text in EDGE_CASE_TEXTS] + [(None,) * 5],
    )
    feed = Feed(
        spark,
        lake.path("landing"),
        schema,
        file_format,
        line_breaks=has_line_breaks(df),
    )
    assert_tables_equal(feed.land(df).read(), df)


def test_large_csv_file_is_split_across_tasks(spark, lake):
    texts = [text for text in EDGE_CASE_TEXTS if not {"\r", "\n"} & set(text or "")]
    df = create_df(spark, "id int, text string", list(enumerate(texts * 500))).coalesce(
        1
    )
    loaded_df = (
        Feed(
            spark,
            lake.path("landing"),
            df.schema,
            "csv",
            line_breaks=has_line_breaks(df),
        )
        .land(df)
        .read()
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        assert (
            len(loaded_df.inputFiles()) == 1
            and loaded_df.select(F.spark_partition_id()).distinct().count() > 4
        )
        assert_tables_equal(loaded_df, df)


@pytest.mark.parametrize("row", [("a\nb", "c"), ("a", "b\nc")])
def test_csv_read_fails_on_undeclared_line_breaks(spark, lake, row):
    df = create_df(spark, "first string, last string", [row])
    with pytest.raises(Exception, match="MALFORMED"):
        Feed(spark, lake.path("landing"), df.schema, "csv").land(df).read().select(
            "first"
        ).collect()


def test_save_modes(spark, lake):
    path = lake.path("landing")
    for num_rows, mode in enumerate(
        ["overwrite", "overwrite", "append", "ignore"], start=1
    ):
        write_files(spark.range(num_rows), path, "csv", mode=mode)
    with pytest.raises(AnalysisException):
        write_files(spark.range(9), path, "csv")
    assert ids(Feed(spark, path, None, "csv").read()) == [0, 0, 1, 1, 2]


def test_bulk_load_ingests_each_file_exactly_once_across_failures(
    spark, lake, tmp_path
):
    feed = Feed(
        spark,
        str(tmp_path),
        "id int, day date",
        "csv",
        {"dateFormat": "dd.MM.yyyy", "nullValue": "NULL"},
    )

    def run_load(transform=lambda df: df, **options):
        return BulkLoader(lake, "rows", feed, transform).run(**options)

    (tmp_path / "first [1].csv").write_text("id,day\n1,29.02.2024\n")
    assert (run_load(), run_load()) == (1, 0)
    (tmp_path / "second.csv").write_text("id,day\n2,NULL\n")
    with pytest.raises(StreamingQueryException, match="interrupted"):
        run_load(lambda df: df.filter("raise_error('interrupted') IS NULL"))
    assert run_load() == 1
    assert_rows(lake.read("rows"), [(1, date(2024, 2, 29), 1), (2, None, 3)])
    assert run_load(force=True) == 2
    assert ids(lake.read("rows")) == [1, 1, 2, 2]


def test_scratch_path_is_under_shared_directory(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get(SHARED_DIR_CONFIG_KEY)
    )


def test_temporary_scratch_removes_only_directories_created_in_scope(spark):
    def get_data_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    existing_dir = get_data_dir(materialize(spark.range(1)))
    with temporary_scratch():
        scoped_dirs = [
            get_data_dir(materialize(spark.range(1))),
            *run_in_parallel(spark, lambda: get_data_dir(materialize(spark.range(1)))),
        ]
        assert all(path.exists() for path in scoped_dirs)
    assert existing_dir.exists() and not any(path.exists() for path in scoped_dirs)


def test_catalog_statistics_reflect_latest_publish(spark, lake):
    schema = "name string, amount decimal(18,4), years int, at timestamp_ntz"
    publish_to_catalog(lake, "tested", "facts", create_df(spark, schema, []))
    empty_stats_df = get_catalog_statistics(spark, {"facts": "tested.facts"}).drop(
        "table_name", "column_name"
    )
    assert_rows(empty_stats_df, [(0, 0, 0, None, None)] * 4)
    rows = [
        ("", Decimal("-1.5"), None, None),
        ("", Decimal(7), None, datetime(2025, 1, 1)),
        (None, None, None, None),
    ]
    table_name = publish_to_catalog(
        lake, "tested", "facts", create_df(spark, schema, rows)
    )
    expected_stats = [("name", 1, 1, None, None), ("amount", 1, 2, -1.5, 7)]
    expected_stats += [("years", 3, 0, None, None), ("at", 2, 1, None, None)]
    assert_rows(
        get_catalog_statistics(spark, {"facts": table_name}),
        [("facts", column, 3, *stats) for column, *stats in expected_stats],
    )
    assert_rows(resolve_table(spark, "tested.facts"), rows)
    with settings(spark, {"spark.sql.cbo.enabled": "true"}):
        assert "rowCount=3" in get_query_plan(spark.table(table_name), "cost")
