"""Tests for data quality rules, reconciliation, profiling, access control and metric views."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, to_multiset, create_df
from tierhouse.operators import profiling, reconcile
from tierhouse.operators.governance import Grant, constant_mask, build_role_view
from tierhouse.operators.metrics import Alert, Lookup, MetricView, evaluate_alerts
from tierhouse.operators.quality import (
    QualityError,
    Rule,
    get_accepted_rows,
    with_constraints,
    enforce_rules,
    get_quarantined_rows,
    compute_rule_metrics,
)

SCHEMA = "id string, amount decimal(18,4)"
RULES = [
    Rule("has_id", "id IS NOT NULL", "quarantine"),
    Rule("short_id", "length(id) = 1", "quarantine"),
    Rule("positive", "amount > 0"),
    Rule("small", "amount < 10", "warn"),
]


def create_amounts_df(spark, rows):
    return create_df(
        spark,
        SCHEMA,
        [(key, None if amount is None else Decimal(amount)) for key, amount in rows],
    )


@pytest.fixture
def rows(spark):
    return create_amounts_df(
        spark,
        [
            ("a", 1),
            ("a", 50),
            ("b", None),
            ("c", -1),
            ("long", 2),
            (None, 3),
            (None, 3),
        ],
    )


def test_all_rule_actions_treat_null_as_violation(rows):
    assert_rows(get_accepted_rows(rows, RULES), [("a", 1), ("a", 50)])
    assert_rows(
        get_quarantined_rows(rows, RULES),
        [("long", 2, "short_id")] + [(None, 3, "has_id,short_id")] * 2,
    )
    expected_counts = [
        ("has_id", 5, 2),
        ("short_id", 4, 3),
        ("positive", 2, 2),
        ("small", 2, 2),
    ]
    assert_rows(compute_rule_metrics(rows, RULES).drop("rule_action"), expected_counts)


def test_fail_rule_violation_aborts_publish(rows, lake):
    fail_rules = [Rule("positive", "amount > 0", "fail")]
    with pytest.raises(QualityError, match="2 rows break positive"):
        enforce_rules(rows, fail_rules)
    with pytest.raises(Exception, match="a row breaks positive"):
        lake.publish("checked", with_constraints(rows, fail_rules))
    assert not lake.table("checked").exists()


def test_layers_are_validated(rows, lake):
    layers = {
        "raw": reconcile.Layer(rows, ["id"], "amount"),
        "none": reconcile.Layer(rows.limit(0), amount="amount"),
    }
    raw_metrics, empty_metrics = reconcile.validate_layers(lake, "demo", **layers)
    assert (raw_metrics, empty_metrics) == (
        ("raw", 7, 1, 2, 1, 58, None),
        ("none", 0, 0, 0, 0, 0, -58),
    )
    with pytest.raises(QualityError, match="expected that no revenue is lost"):
        reconcile.assert_expectations(
            rows_arrived=raw_metrics.row_count > 0,
            no_revenue_is_lost=empty_metrics.amount_delta == 0,
        )


def test_reconciliation_reports_mismatched_and_missing_rows(spark):
    source_df = create_amounts_df(
        spark, [("same", 1), ("other", 1), ("null", None), ("lost", 1)]
    )
    target_df = create_amounts_df(
        spark, [("same", 1), ("other", 2), ("null", 1), ("extra", None)]
    )
    status_by_id = dict(
        reconcile.reconcile(source_df, target_df, ["id"], ["amount"])
        .select("id", "recon_status")
        .collect()
    )
    expected_missing = {"lost": "MISSING_IN_TARGET", "extra": "MISSING_IN_SOURCE"}
    assert status_by_id == {
        "same": "MATCH",
        "other": "MISMATCH",
        "null": "MISMATCH",
        **expected_missing,
    }
    assert to_multiset(
        reconcile.reconcile(source_df, source_df, ["id"], ["amount"]), "recon_status"
    ) == {("MATCH",): 4}


def test_tables_are_compared_as_multisets(spark):
    left_df = create_amounts_df(spark, [("a", None)] * 3 + [("b", 1)]).withColumn(
        "note", F.lit("")
    )
    right_df = create_amounts_df(spark, [("a", None), ("b", 2)])
    comparison_df = reconcile.compare_tables(left_df, right_df, ["id"])
    assert_rows(
        comparison_df, [("left", 4, 3, "note", 1, 3), ("right", 2, 2, "", 0, 1)]
    )
    assert not reconcile.has_same_rows(right_df, right_df.union(right_df))


def test_precision_drift_thresholds_are_exact(spark):
    source_df = create_amounts_df(
        spark, [("on", 10_000), ("over", 10_000), ("zero", 0)]
    )
    migrated_df = create_amounts_df(
        spark, [("on", "10000.01"), ("over", "10000.0101"), ("zero", 1)]
    )
    drift_df = reconcile.compute_precision_drift(
        source_df, migrated_df, ["id"], "amount"
    ).select("id", "status", "drift_alert")
    assert_rows(
        drift_df,
        [("on", "PASS", False), ("over", "FAIL", True), ("zero", "PASS", True)],
    )


def test_profiling_handles_arbitrary_column_names_and_types(spark):
    df = create_df(
        spark,
        "`a.b` int, `c d` array<string>",
        [(1, None), (3, []), (5, None), (None, None)],
    )
    numeric_col = ("a.b", 1, "int")
    array_col = ("c d", 2, "array<string>")
    null_stats = (None,) * 4
    assert_rows(
        profiling.profile_columns(df),
        [(*numeric_col, 4, 1, 25, 1, 5, 3, 2), (*array_col, 4, 3, 75, *null_stats)],
    )
    empty_profile = [
        (*column, 0, 0, None, *null_stats) for column in (numeric_col, array_col)
    ]
    assert_rows(profiling.profile_columns(df.limit(0)), empty_profile)


def test_partition_skew_estimate_matches_actual_shuffle(rows):
    estimates = profiling.estimate_partition_skew(rows, ["id"], 16).collect()
    actual_counts = dict(
        profiling.count_rows_per_partition(rows.repartition(16, "id")).collect()
    )
    assert {row.partition_id: row.row_count for row in estimates} == dict.fromkeys(
        range(16), 0
    ) | actual_counts
    assert {(row.total_rows, row.avg_rows) for row in estimates} == {(7, 7 / 16)}


def test_approximate_median_is_within_error_bound(spark):
    large_amount = Decimal("12345678901234.5678")
    large_group_df = spark.range(1, 50_001).selectExpr(
        "'many' AS id", "cast(id AS decimal(18,4)) AS amount"
    )
    df = large_group_df.union(
        create_amounts_df(spark, [(None, large_amount), (None, None)])
    )
    medians = {
        row.id: row
        for row in profiling.approximate_median(df, ["id"], "amount").collect()
    }
    assert abs(medians["many"].median - 25_000) <= 0.001 * 50_000 + 1
    assert (medians[None].value_count, medians[None].median) == (1, large_amount)


def test_role_view_filters_before_masking_and_is_empty_for_unknown_roles(rows):
    grants = {
        "analyst": Grant(rows="amount > 10", masks={"amount": constant_mask(None)})
    }
    assert_rows(build_role_view(rows, grants, "analyst"), [("a", None)])
    assert_rows(build_role_view(rows, grants, "stranger"), [])


def test_metric_view_recomputes_measures_at_each_grain(spark, rows):
    team_lookup = Lookup(
        create_df(spark, "id string, team string", [("a", "x"), ("b", "x")]),
        "id",
        {"team": "upper(team)"},
    )
    view = MetricView(
        rows, {"large": "amount > 2"}, {"ids": "count(DISTINCT id)"}, [team_lookup]
    )
    assert_rows(view.query(), [(4,)])
    assert_rows(view.query(["team"]), [("X", 2), (None, 2)])
    assert_rows(
        view.query(["large"], where={"team": ["X"]}), [(True, 1), (False, 1), (None, 1)]
    )
    with pytest.raises(KeyError, match="colour"):
        view.query(["colour"])


def test_alerts_are_evaluated_on_empty_and_non_empty_input(rows):
    alerts = [Alert("any", "count(*)", 0, "max(amount)"), Alert("many", "count(*)", 7)]
    assert_rows(
        evaluate_alerts(rows, alerts),
        [("any", 7, 0, 50, True), ("many", 7, 7, None, False)],
    )
    assert_rows(
        evaluate_alerts(rows.limit(0), alerts),
        [("any", 0, 0, None, False), ("many", 0, 7, None, False)],
    )
