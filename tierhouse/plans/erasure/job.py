"""Customer data erasure job."""

import logging
from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import any_of, is_true, alias_columns, present
from tierhouse.operators.aggregates import summarize
from tierhouse.operators.history import open_versions
from tierhouse.operators.joins import join_dimension, anti_join
from tierhouse.operators.reconcile import assert_expectations
from tierhouse.operators.schema import with_literal_columns, create_small_df, union_all
from tierhouse.plans.customers.history import full_history
from tierhouse.plans.regulatory.marts import CUSTOMER_ATTRIBUTES, build_transaction_fact
from tierhouse.plans.regulatory.transactions import clean_transactions
from tierhouse.session import run_in_parallel, materialize, temporary_scratch
from tierhouse.storage.lake import Lake
from tierhouse.storage.table import Table

log = logging.getLogger(__name__)

# Tables that hold personal data, keyed by their label in the erasure report.
TABLES = {
    "changes": "personal_customer_changes",
    "notes": "personal_service_notes",
    "history": "personal_customer_history",
    "facts": "personal_transaction_facts",
}
FINANCIAL_RECORDS = "facts"
REGISTER_TABLE = "erased_customers"
REPORT_TABLE = "erasure_report"
LEFTOVER_TABLE = "erasure_leftover_folders"


def run(
    lake: Lake,
    changes: DataFrame,
    notes: DataFrame,
    transactions: DataFrame,
    as_of: date,
) -> DataFrame:
    """Write the four tables, erase customers who were deleted and not reinserted, and return the erasure report.

    An erased customer's rows are deleted, except for transactions, where only the customer attributes are nulled.
    The job then deletes everything it wrote before the erasure, including intermediate results, and nothing else.
    Orphaned directories left in the four tables by earlier or interrupted runs are listed in
    `erasure_leftover_folders`. The erasure is not complete until the lake's owner removes them.
    """
    tables = {label: lake.table(name) for label, name in TABLES.items()}
    with temporary_scratch():
        _write_tables(
            lake, tables, changes, notes, clean_transactions(transactions, as_of)
        )
        all_ids = changes.select("customer_id").dropna().distinct()
        active = open_versions(tables["history"].read())
        erased = lake.publish(
            REGISTER_TABLE,
            with_literal_columns(
                anti_join(all_ids, active, ["customer_id"]), is_erased=True
            ),
        )
        counts_before = materialize(
            _count_stored_rows(tables).select(
                "table_name", "customer_id", *alias_columns(rows_before="rows")
            )
        )
        orphaned_dirs = run_in_parallel(
            lake.spark,
            *(
                partial(_erase_personal_data, label, table, erased)
                for label, table in tables.items()
            ),
        )
        report = lake.publish(
            REPORT_TABLE,
            _build_erasure_report(counts_before, _count_stored_rows(tables), erased),
        )
    _publish_leftovers(
        lake,
        [
            (label, path)
            for label, paths in zip(tables, orphaned_dirs)
            for path in paths
        ],
    )
    _validate(report)
    return report


def _write_tables(
    lake: Lake,
    tables: Mapping[str, Table],
    changes: DataFrame,
    notes: DataFrame,
    transactions: DataFrame,
) -> None:
    run_in_parallel(
        lake.spark,
        lambda: tables["changes"].overwrite(changes),
        lambda: tables["notes"].overwrite(notes),
        lambda: tables["facts"].overwrite(
            build_transaction_fact(
                transactions, tables["history"].overwrite(full_history(changes))
            )
        ),
    )


def _erase_personal_data(label: str, table: Table, erased: DataFrame) -> list[str]:
    """Rewrite a table without the erased customers' personal data and return orphaned directories it cannot delete."""
    flagged = join_dimension(table.read(), erased, "customer_id", "is_erased")
    is_retained = ~is_true("is_erased")
    if label == FINANCIAL_RECORDS:
        remaining = flagged.withColumns(
            {name: F.when(is_retained, F.col(name)) for name in CUSTOMER_ATTRIBUTES}
        )
    else:
        remaining = flagged.filter(is_retained)
    table.overwrite(remaining.drop("is_erased"))
    return table.discard_superseded()


def _count_stored_rows(tables: Mapping[str, Table]) -> DataFrame:
    """Count all rows (`rows`) and rows containing personal data (`detail_rows`) per table and customer."""

    def count_rows(label: str) -> DataFrame:
        has_pii = (
            any_of(map(present, CUSTOMER_ATTRIBUTES))
            if label == FINANCIAL_RECORDS
            else F.lit(True)
        )
        counts = summarize(
            tables[label].read(),
            ["customer_id"],
            rows="count(*)",
            detail_rows=F.count_if(has_pii),
        )
        return with_literal_columns(counts, table_name=label)

    return union_all(map(count_rows, tables))


def _build_erasure_report(
    counts_before: DataFrame, counts_after: DataFrame, erased: DataFrame
) -> DataFrame:
    sum_columns = {
        "rows_before": "rows_before",
        "rows_after": "rows",
        "detail_rows_after": "detail_rows",
    }
    measures = {
        name: f"coalesce(sum({source}), 0)" for name, source in sum_columns.items()
    }
    counts = summarize(
        union_all([counts_before, counts_after]),
        ["table_name", "customer_id"],
        **measures,
    )
    flagged = join_dimension(counts, erased, "customer_id", "is_erased")
    return flagged.select(
        "table_name",
        "customer_id",
        is_true("is_erased").alias("is_erased"),
        *sum_columns,
    )


def _publish_leftovers(lake: Lake, orphaned_dirs: list[tuple[str, str]]) -> None:
    lake.publish(
        LEFTOVER_TABLE,
        create_small_df(lake.spark, orphaned_dirs, "table_name string, folder string"),
    )
    if orphaned_dirs:
        log.warning(
            "%s folders of earlier runs may still hold erased data; see %s",
            len(orphaned_dirs),
            LEFTOVER_TABLE,
        )


def _validate(report: DataFrame) -> None:
    violations = summarize(
        report,
        exposed="count_if(is_erased AND detail_rows_after > 0)",
        lost=f"count_if((NOT is_erased OR table_name = '{FINANCIAL_RECORDS}') AND rows_after != rows_before)",
    ).first()
    assert_expectations(
        no_erased_customer_has_details_left=not violations.exposed,
        no_other_row_is_lost=not violations.lost,
    )
