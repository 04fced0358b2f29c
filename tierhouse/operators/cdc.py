"""Change data capture (CDC): derive the current state or full history of each key from a change feed.

Results depend only on the set of changes, not on their arrival order or batching.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import Expr, any_of, is_true, alias_columns
from tierhouse.functions.scoring import translate
from tierhouse.operators.aggregates import global_aggregate
from tierhouse.operators.dedup import keep_latest
from tierhouse.operators.history import END, START, open_versions
from tierhouse.operators.scans import Lead, PrecedingLastValue, Lag
from tierhouse.operators.windows import GroupWindows

# Maps source system operation codes to their canonical names.
OPERATION_CODES = {
    "I": "INSERT",
    "INSERT": "INSERT",
    "U": "UPDATE",
    "UPDATE": "UPDATE",
    "UPSERT": "UPDATE",
    "D": "DELETE",
    "DELETE": "DELETE",
}


def normalize_operation(code: Expr) -> Column:
    """Normalize an operation code to INSERT, UPDATE or DELETE. Unknown codes become null."""
    return translate(code, OPERATION_CODES)


@dataclass(frozen=True)
class ChangeFeed:
    """Configuration for interpreting a CDC feed.

    `sequence` orders the changes for each key. Rows with the same key and sequence are deduplicated by keeping the
    highest `arrival`. In a `sparse` feed (partial updates), a null attribute means "unchanged". A row matching
    `truncate_when` discards all changes up to and including its own sequence.
    """

    keys: Sequence[str]
    sequence: str
    attributes: Sequence[str]
    delete_when: str = "false"
    arrival: Sequence[str] = ()
    sparse: bool = False
    truncate_when: str | None = None

    def only(self, attributes: Sequence[str]) -> "ChangeFeed":
        """Return a copy of this feed restricted to `attributes`."""
        return replace(self, attributes=attributes)

    def current(self, changes_df: DataFrame) -> DataFrame:
        """Apply all changes and return one row per remaining key, with its attributes."""
        if self.sparse:
            return open_versions(self.history(changes_df, track=[])).select(
                *self.keys, *self.attributes
            )
        return self.live(
            keep_latest(
                self._after_truncates(changes_df),
                self.keys,
                [self.sequence, *self.arrival],
            )
        )

    def live(self, latest_changes_df: DataFrame) -> DataFrame:
        """Return the current state from a DataFrame already deduplicated to the latest change per key."""
        return latest_changes_df.filter(~is_true(self.delete_when)).select(
            *self.keys, *self.attributes
        )

    def history(
        self, changes_df: DataFrame, track: Sequence[str] | None = None
    ) -> DataFrame:
        """Build an SCD Type 2 history: one row per version, valid from `start_at` until `end_at` (null while open).

        A delete closes the open version and resets its values. Any other change starts a new version if none is open
        or it modifies an attribute in `track` (default: all). Untracked attributes are overwritten in place.
        """
        tracked_cols = self.attributes if track is None else track
        untracked_cols = [name for name in self.attributes if name not in tracked_cols]
        deduped_df = keep_latest(
            self._after_truncates(changes_df),
            [*self.keys, self.sequence],
            self.arrival or self.attributes,
        )
        events_df = deduped_df.select(
            *self.keys,
            self.sequence,
            *self.attributes,
            is_true(self.delete_when).alias("_deletes"),
        )
        # Each boundary row supplies the end time and final untracked values of the preceding version.
        closing_cols = alias_columns(
            at=f"if(_starts OR _deletes, {self.sequence}, NULL)",
            **{
                f"last_{name}": f"if(_starts OR _deletes, _before_{name}.value, {name})"
                for name in untracked_cols
            },
        )
        boundaries_df = (
            GroupWindows.over(events_df, self.keys, derived_from=changes_df)
            .ordered_by(self.sequence)
            .scan(
                _was_open=Lag("NOT _deletes"),
                _next_change=Lead(self.sequence),
                **{
                    f"_before_{name}": PrecedingLastValue(self._assignment(name))
                    for name in self.attributes
                },
            )
            .transform(lambda df: self._boundaries(df, tracked_cols))
            .scan(_closing=Lead(F.struct(*closing_cols)))
            .rows()
        )
        final_values = {
            name: F.expr(f"if(_closing IS NULL, {name}, _closing.last_{name})")
            for name in untracked_cols
        }
        validity_cols = alias_columns(**{START: self.sequence, END: "_closing.at"})
        return (
            boundaries_df.filter("_starts")
            .withColumns(final_values)
            .select(*self.keys, *validity_cols, *self.attributes)
        )

    def _assignment(self, attribute: str) -> str:
        """Return SQL for the value a change assigns, wrapped in a struct to tell "set to null" from "unchanged"."""
        struct_expr = f"named_struct('value', if(_deletes, NULL, {attribute}))"
        return (
            f"if(_deletes OR {attribute} IS NOT NULL, {struct_expr}, NULL)"
            if self.sparse
            else struct_expr
        )

    def _boundaries(
        self, events_df: DataFrame, tracked_cols: Sequence[str]
    ) -> DataFrame:
        """Return the changes that open or close a version, plus each key's last change, with the resulting state."""
        # Detect changes on the raw values. Sharing an expression with each forward-filled column would make Spark's
        # constraint propagation take time and memory exponential in the number of attributes.
        is_set_template = "{0} IS NOT NULL" if self.sparse else "true"
        has_changed = any_of(
            f"{is_set_template.format(name)} AND NOT {name} <=> _before_{name}.value"
            for name in tracked_cols
        )
        starts_version = ~F.col("_deletes") & (~is_true("_was_open") | has_changed)
        boundaries_df = events_df.withColumn("_starts", starts_version).filter(
            "_starts OR _deletes OR _next_change IS NULL"
        )
        if not self.sparse:
            return boundaries_df
        return boundaries_df.withColumns(
            {
                name: F.coalesce(name, f"_before_{name}.value")
                for name in self.attributes
            }
        )

    def _after_truncates(self, changes_df: DataFrame) -> DataFrame:
        if self.truncate_when is None:
            return changes_df
        last_truncate = global_aggregate(
            changes_df.filter(self.truncate_when), F.max(self.sequence)
        )
        return changes_df.filter(
            ~is_true(self.truncate_when)
            & ~is_true(F.col(self.sequence) <= last_truncate)
        )
