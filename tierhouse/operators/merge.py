"""MERGE as a DataFrame operator, and change feeds computed from two table snapshots."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.functions.columns import present, quoted
from tierhouse.functions.scoring import first_match
from tierhouse.operators.aggregates import summarize
from tierhouse.storage.changes import REMOVED
from tierhouse.storage.table import BatchId, Table

ACTION_COLUMN = "merge_action"


def any_column_changed(columns: Iterable[str]) -> str:
    """Build a null-safe merge condition that is true when source and target differ in any of `columns`."""
    return " OR ".join(
        f"NOT source.{quoted(name)} <=> target.{quoted(name)}" for name in columns
    )


def join_target_and_source(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join on `keys`, returning the two sides as `target` and `source` structs (null where absent)."""
    return target_df.select(*keys, F.struct("*").alias("target")).join(
        source_df.select(*keys, F.struct("*").alias("source")), list(keys), "full"
    )


@dataclass(frozen=True)
class Merge:
    """Merge clauses, written as SQL expressions that reference columns as `source.x` and `target.x`.

    Both sides must have one row per key. Duplicate or null source keys fail the merge before anything is committed,
    so deduplicate a feed with `keep_latest` first. For matched rows, `delete_when` is evaluated before `update_when`.
    An update takes all values from the source unless `update` provides explicit assignments. Target columns missing
    from the source are null on insert and preserved on update.
    """

    keys: Sequence[str]
    insert_when: str = "true"
    update_when: str = "true"
    delete_when: str = "false"
    update: Mapping[str, str] | None = None
    delete_missing: bool = False

    def plan(self, target_df: DataFrame, source_df: DataFrame) -> DataFrame:
        """Return one row per key with its `merge_action` and post-merge values (or last values, if deleted).

        The action is `inserted`, `updated` or `deleted`; `unchanged` for a matched row that satisfies no clause;
        `skipped` for a new key that was not inserted; or `untouched` for a target row with no match in the source.
        """
        action_expr = f"""
            CASE WHEN source IS NULL THEN if({self.delete_missing}, 'deleted', 'untouched')
                 WHEN target IS NULL THEN if({self.insert_when}, 'inserted', 'skipped')
                 WHEN {self.delete_when} THEN 'deleted'
                 WHEN {self.update_when} THEN 'updated'
                 ELSE 'unchanged' END"""
        source_values = {name: f"source.{quoted(name)}" for name in source_df.columns}
        assignments = source_values if self.update is None else self.update

        def build_column_expr(name: str) -> str:
            target_value = f"target.{quoted(name)}"
            matched_value = f"if({ACTION_COLUMN} = 'updated', {assignments.get(name, target_value)}, {target_value})"
            return f"if(target IS NULL, {source_values.get(name, 'NULL')}, {matched_value}) AS {quoted(name)}"

        joined_df = join_target_and_source(
            target_df, self._checked(source_df), self.keys
        ).selectExpr("*", f"{action_expr} AS {ACTION_COLUMN}")
        return joined_df.selectExpr(
            *map(build_column_expr, target_df.columns), ACTION_COLUMN
        )

    def apply(self, target_df: DataFrame, source_df: DataFrame) -> DataFrame:
        """Return the result of merging `source_df` into `target_df`."""
        return get_merged_rows(self.plan(target_df, source_df))

    def into(
        self, table: Table, source_df: DataFrame, *, batch: BatchId | None = None
    ) -> None:
        """Merge into a stored table in one commit, writing only the changed rows.

        If the table does not exist, it is created with the source schema.
        """
        if table.has_taken(batch):
            return
        target_df = table.create(source_df.schema).read()
        if not self.delete_missing:
            target_df = target_df.join(
                source_df.select(*self.keys), list(self.keys), "left_semi"
            ).select(target_df.columns)
        changed_df = self.plan(target_df, source_df).filter(
            f"{ACTION_COLUMN} IN ('inserted', 'updated', 'deleted')"
        )
        table.upsert(
            changed_df.withColumn(REMOVED, F.col(ACTION_COLUMN) == "deleted"),
            self.keys,
            batch=batch,
        )

    def _checked(self, source_df: DataFrame) -> DataFrame:
        """Add an assertion that source keys are unique and non-null. The check shares the join's shuffle."""
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(*self.keys)
        )
        message = f"the source of a merge must have exactly one row per {', '.join(self.keys)}"
        key_check = F.assert_true(
            (F.col("_copy") == 1) & present(*self.keys), message
        ).isNull()
        return source_df.withColumn("_copy", row_number).filter(key_check).drop("_copy")


def get_merged_rows(plan_df: DataFrame) -> DataFrame:
    """Return the rows in the target after applying a merge plan."""
    return plan_df.filter(f"{ACTION_COLUMN} NOT IN ('deleted', 'skipped')").drop(
        ACTION_COLUMN
    )


def count_merge_actions(plan_df: DataFrame) -> DataFrame:
    """Return one row of audit metrics for a merge plan. `ignored` counts source rows that had no effect."""
    return summarize(
        plan_df,
        inserted=f"count_if({ACTION_COLUMN} = 'inserted')",
        updated=f"count_if({ACTION_COLUMN} = 'updated')",
        deleted=f"count_if({ACTION_COLUMN} = 'deleted')",
        ignored=f"count_if({ACTION_COLUMN} IN ('unchanged', 'skipped'))",
        target_rows=f"count_if({ACTION_COLUMN} NOT IN ('deleted', 'skipped'))",
    )


def compute_change_feed(
    before_df: DataFrame, after_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the change records from `before_df` to `after_df`. An update yields a preimage and a postimage."""

    def build_record(change_type: str, side: str) -> Column:
        return F.struct(
            F.lit(change_type).alias("change_type"), F.col(side).alias("row")
        )

    change_records = first_match(
        [
            ("target IS NULL", F.array(build_record("insert", "source"))),
            ("source IS NULL", F.array(build_record("delete", "target"))),
            (
                any_column_changed(before_df.columns),
                F.array(
                    build_record("update_preimage", "target"),
                    build_record("update_postimage", "source"),
                ),
            ),
        ]
    )
    joined_df = join_target_and_source(
        before_df, after_df.select(*before_df.columns), keys
    )
    return joined_df.select(F.inline(change_records)).select("change_type", "row.*")
