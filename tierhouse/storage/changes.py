"""Merge-on-read for tables stored as base data plus appended change records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tierhouse.functions.columns import is_true
from tierhouse.operators.dedup import keep_latest
from tierhouse.operators.joins import semi_join, anti_join, with_group_measures

# Metadata columns: the sequence number of the change that wrote a row, and a tombstone flag for deleted keys.
CHANGE, REMOVED = "_change", "_removed"


def get_current_rows(
    base_df: DataFrame,
    changes_df: DataFrame | None,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return each key's latest row by `order_by` or, without an ordering, all rows from its latest change.

    Tombstones are dropped from the result. Only rows with changed keys are ranked. While the change set is small,
    Spark broadcasts its keys and `base_df` is not shuffled; filters on the result are still pushed down to its files.
    """
    if changes_df is not None:
        if order_by:
            latest_df = keep_latest(
                semi_join(base_df, changes_df, keys).union(changes_df),
                keys,
                [*order_by, CHANGE],
            )
        else:
            with_last_change_df = with_group_measures(
                changes_df, keys, _last=f"max({CHANGE})"
            )
            latest_df = with_last_change_df.filter(f"{CHANGE} = _last").drop("_last")
        base_df = anti_join(base_df, changes_df, keys).union(latest_df)
    return base_df.filter(~is_true(REMOVED)).drop(CHANGE, REMOVED)
