"""Slowly changing dimensions (SCD) maintained from periodic loads."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import alias_columns
from tierhouse.functions.keys import text_surrogate_key
from tierhouse.operators.joins import semi_join
from tierhouse.operators.merge import Merge, compute_change_feed, any_column_changed
from tierhouse.session import materialize
from tierhouse.storage.table import Table

OPEN_END = date(9999, 12, 31)


def load_scd2(
    table: Table,
    snapshot_df: DataFrame,
    keys: Sequence[str],
    load_date: date,
    surrogate_key_col: str,
) -> None:
    """Load a full source snapshot into an SCD Type 2 dimension with inclusive effective dates.

    Versions of changed and missing keys expire the day before `load_date`, and changed and new keys get a version
    effective from `load_date`. Both are written in one commit, and reloading the same snapshot is idempotent.
    Loading a different snapshot for the same date replaces that date's versions.
    """
    attributes = [name for name in snapshot_df.columns if name not in keys]
    validity_cols = alias_columns(
        eff_start_dt=F.lit(load_date),
        eff_end_dt=F.lit(OPEN_END),
        is_current=F.lit(True),
    )
    new_version_cols = [
        *keys,
        *validity_cols,
        text_surrogate_key(*keys, F.lit(load_date)).alias(surrogate_key_col),
        *attributes,
    ]
    if not table.exists():
        table.overwrite(snapshot_df.select(new_version_cols))
        return
    current_df = table.read().filter("is_current")
    changes_df = materialize(
        compute_change_feed(current_df.select(snapshot_df.columns), snapshot_df, keys)
    )
    to_expire_df = semi_join(
        current_df,
        changes_df.filter("change_type IN ('delete', 'update_preimage')"),
        keys,
    )
    expired_df = to_expire_df.withColumns(
        {"eff_end_dt": F.lit(load_date - timedelta(days=1)), "is_current": F.lit(False)}
    )
    new_versions_df = changes_df.filter(
        "change_type IN ('insert', 'update_postimage')"
    ).select(new_version_cols)
    valid_expired_df = expired_df.filter("eff_start_dt <= eff_end_dt")
    table.upsert(
        valid_expired_df.unionByName(new_versions_df),
        [*keys, "eff_start_dt"],
        removed=changes_df.select(new_version_cols),
    )


def load_scd3(
    table: Table,
    source_df: DataFrame,
    keys: Sequence[str],
    attribute: str,
    load_date: date,
) -> None:
    """Update an SCD Type 3 dimension, tracking `attribute` in `previous_<attribute>` and `<attribute>_changed_date`."""
    previous_col = f"previous_{attribute}"
    changed_date_col = f"{attribute}_changed_date"
    table.create(
        source_df.withColumns(
            {previous_col: F.col(attribute), changed_date_col: F.lit(None).cast("date")}
        ).schema
    )
    assignments = {
        attribute: f"source.{attribute}",
        previous_col: f"target.{attribute}",
        changed_date_col: f"DATE '{load_date}'",
    }
    Merge(keys, update_when=any_column_changed([attribute]), update=assignments).into(
        table, source_df
    )
