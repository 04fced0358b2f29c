"""Named data quality rules. A condition that evaluates to null counts as a violation."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import Expr, all_of, is_true, alias_columns
from tierhouse.operators.aggregates import build_report

Action = Literal["fail", "quarantine", "drop", "warn"]


class QualityError(ValueError):
    """Raised when data violates a `fail` rule."""


@dataclass(frozen=True)
class Rule:
    """A data quality rule, whose `action` determines how rows that violate `condition` are handled.

    `fail` aborts the run, `quarantine` routes the row to quarantine, `drop` discards it, and `warn` only counts it.
    """

    name: str
    condition: Expr
    action: Action = "drop"


def _filter_rules_by_action(rules: Iterable[Rule], *actions: Action) -> list[Rule]:
    return [rule for rule in rules if rule.action in actions]


def _passes_all_rules(rules: Iterable[Rule]) -> Column:
    return all_of(rule.condition for rule in rules)


def get_accepted_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that are neither quarantined nor dropped."""
    return df.filter(
        _passes_all_rules(_filter_rules_by_action(rules, "quarantine", "drop"))
    )


def get_quarantined_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that violate a `quarantine` rule, including duplicates.

    The `failed_rules` column holds the comma-separated names of the violated `quarantine` rules.
    """
    rules = _filter_rules_by_action(rules, "quarantine")
    failed_rule_names = F.concat_ws(
        ",", *(F.when(~is_true(rule.condition), rule.name) for rule in rules)
    )
    return df.filter(~is_true(_passes_all_rules(rules))).withColumn(
        "failed_rules", failed_rule_names
    )


def compute_rule_metrics(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count passed and failed rows per rule in a single pass. `drop` and `warn` rules exclude quarantined rows."""
    not_quarantined = is_true(
        _passes_all_rules(_filter_rules_by_action(rules, "quarantine"))
    )
    result_cols = [
        F.when(
            not_quarantined if rule.action in ("drop", "warn") else F.lit(True),
            is_true(rule.condition),
        ).alias(rule.name)
        for rule in rules
    ]
    report_rows = [
        alias_columns(
            rule_name=F.lit(rule.name),
            rule_action=F.lit(rule.action),
            passed_rows=f"count_if({rule.name})",
            failed_rows=f"count_if(NOT {rule.name})",
        )
        for rule in rules
    ]
    return build_report(df.select(result_cols), report_rows)


def enforce_rules(df: DataFrame, rules: Sequence[Rule]) -> None:
    """Raise `QualityError` if any row violates a `fail` rule."""
    fail_rules = _filter_rules_by_action(rules, "fail")
    violations = (
        compute_rule_metrics(df, fail_rules).filter("failed_rows > 0").collect()
        if fail_rules
        else []
    )
    if violations:
        raise QualityError(
            "; ".join(
                f"{row.failed_rows} rows break {row.rule_name}" for row in violations
            )
        )


def with_constraints(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add lazy assertions that abort the write if a row violates a `fail` rule, without an extra pass over the data."""
    for rule in _filter_rules_by_action(rules, "fail"):
        df = df.filter(
            F.assert_true(is_true(rule.condition), f"a row breaks {rule.name}").isNull()
        )
    return df
