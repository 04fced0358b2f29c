from datetime import date

import pytest

from tests.support import assert_rows, create_df
from tierhouse.operators.dedup import duplicate_keys, flag_duplicates, keep_latest
from tierhouse.operators.dimensions import OPEN_END, load_scd2, load_scd3
from tierhouse.operators.merge import (
    Merge,
    compute_change_feed,
    any_column_changed,
    count_merge_actions,
)

SCHEMA = "id string, seq int, city string"
JANUARY = date(2024, 1, 1)
MARCH = date(2024, 3, 1)
MAY = date(2024, 5, 1)


def test_keep_latest_breaks_ties_descending_with_nulls_last(spark):
    rows = [
        ("a", 2, None),
        ("a", 2, "Bonn"),
        ("a", 2, "Bern"),
        ("a", None, "Zug"),
        (None, 1, "Rom"),
        (None, 0, "Ulm"),
    ]
    latest_df = keep_latest(
        create_df(spark, SCHEMA, rows), ["id"], ["seq"], break_ties=True
    )
    assert_rows(latest_df, [("a", 2, "Bonn"), (None, 1, "Rom")])


def test_distinguishes_exact_duplicates_from_conflicting_rows(spark):
    exact_duplicates = [("a", 1, None), (None, None, None)] * 2
    df = create_df(
        spark, SCHEMA, [*exact_duplicates, ("b", 1, "x"), ("b", 1, None), ("c", 1, "x")]
    )
    assert_rows(duplicate_keys(df, ["id"]), [("a", 2, 1), ("b", 2, 2)])
    assert_rows(
        flag_duplicates(df, ["id"]).filter("NOT is_duplicate").select("id"), [("c",)]
    )


def test_conditional_merge_ignores_stale_changes(spark):
    merge = Merge(
        ["id"],
        insert_when="NOT source.deletes",
        update_when="NOT source.deletes AND source.seq > target.seq",
        delete_when="source.deletes AND source.seq >= target.seq",
    )
    target_df = create_df(
        spark,
        SCHEMA,
        [(key, 5, "old") for key in ("newer", "tied", "deleted", "stale", "absent")],
    )
    changes = [
        ("newer", 6, False),
        ("tied", 5, False),
        ("deleted", 5, True),
        ("stale", 4, True),
        ("new", 1, False),
    ]
    source_df = create_df(
        spark, "id string, seq int, deletes boolean", [*changes, ("unknown", 9, True)]
    )
    unchanged_rows = [("tied", 5, "old"), ("stale", 5, "old"), ("absent", 5, "old")]
    assert_rows(
        merge.apply(target_df, source_df),
        [*unchanged_rows, ("newer", 6, "old"), ("new", 1, None)],
    )
    assert_rows(
        count_merge_actions(merge.plan(target_df, source_df)), [(1, 1, 1, 3, 5)]
    )


def test_merge_updates_selected_columns_and_deletes_rows_missing_from_source(
    spark, lake
):
    table = lake.table("cities")
    table.overwrite(create_df(spark, SCHEMA, [("a", 1, "Bonn"), ("b", 1, "Bern")]))
    merge = Merge(
        ["id"],
        update_when=any_column_changed(["city"]),
        update={"city": "source.city"},
        delete_missing=True,
    )
    merge.into(table, create_df(spark, SCHEMA, [("a", 2, None), ("c", 2, "Rom")]))
    assert_rows(table.read(), [("a", 1, None), ("c", 2, "Rom")])


@pytest.mark.parametrize("keys", [["a", "a"], ["new", "new"], [None]])
def test_merge_rejects_duplicate_or_null_source_keys_without_modifying_target(
    spark, lake, keys
):
    table = lake.table("cities")
    table.overwrite(create_df(spark, SCHEMA, [("a", 1, "Bonn")]))
    with pytest.raises(Exception, match="exactly one row per id"):
        Merge(["id"]).into(
            table, create_df(spark, SCHEMA, [(key, 2, "Rom") for key in keys])
        )
    assert_rows(table.read(), [("a", 1, "Bonn")])


def test_change_feed_includes_update_preimage_and_postimage(spark):
    before_df = create_df(
        spark, SCHEMA, [("same", None, None), ("changed", 1, None), ("gone", 1, "x")]
    )
    after_df = create_df(
        spark, SCHEMA, [("same", None, None), ("changed", 1, "x"), ("new", None, None)]
    )
    expected = [
        ("update_preimage", "changed", 1, None),
        ("update_postimage", "changed", 1, "x"),
    ]
    expected += [("delete", "gone", 1, "x"), ("insert", "new", None, None)]
    assert_rows(compute_change_feed(before_df, after_df, ["id"]), expected)


def test_scd2_expires_and_inserts_versions_in_one_commit(spark, lake):
    table = lake.table("history")
    loads = [
        (JANUARY, [("a", "x"), ("b", None)]),
        (MARCH, [("a", "y")]),
        (MAY, [("a", "y"), ("b", None)]),
    ]
    for load_date, snapshot in [*loads, loads[-1]]:
        load_scd2(
            table,
            create_df(spark, "id string, city string", snapshot),
            ["id"],
            load_date,
            "sk",
        )
    leap_day = date(2024, 2, 29)
    expired = [
        ("a", JANUARY, leap_day, False, "x"),
        ("b", JANUARY, leap_day, False, None),
    ]
    assert_rows(table.read(2).drop("sk"), [*expired, ("a", MARCH, OPEN_END, True, "y")])
    assert_rows(
        table.read().drop("sk"),
        [*expired, ("a", MARCH, OPEN_END, True, "y"), ("b", MAY, OPEN_END, True, None)],
    )


def test_scd2_reload_replaces_same_day_versions(spark, lake):
    table = lake.table("history")
    for snapshot in ([("a", "x"), ("b", "x")], [("a", "y")]):
        load_scd2(
            table,
            create_df(spark, "id string, city string", snapshot),
            ["id"],
            MAY,
            "sk",
        )
    assert_rows(table.read().drop("sk"), [("a", MAY, OPEN_END, True, "y")])


def test_scd3_preserves_previous_value_on_unchanged_reload(spark, lake):
    table = lake.table("cities")
    for load_date, city in [(JANUARY, "Bonn"), (MARCH, "BONN"), (MAY, "BONN")]:
        load_scd3(
            table,
            create_df(spark, "id string, city string", [("a", city)]),
            ["id"],
            "city",
            load_date,
        )
    assert_rows(table.read(), [("a", "BONN", "Bonn", MARCH)])
