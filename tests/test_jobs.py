"""Tests for rerunning jobs on the same lake: idempotency, incremental loads and crash recovery."""

from datetime import date, datetime
from decimal import Decimal
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows,
    assert_tables_equal,
    to_multiset,
    create_df,
    run_sql,
    watched,
)
from tierhouse import Lake, Table, catalog
from tierhouse.plans import REPORTING_DATE
from tierhouse.plans.app import job as app
from tierhouse.plans.app.sql import (
    APP_CHURN_JOB,
    APP_EVENTS_ARCHIVE,
    APP_INTERVENTION_OUTCOMES,
)
from tierhouse.plans.cards import job as cards
from tierhouse.plans.cards.cleansing import clean_transactions
from tierhouse.plans.cards.sql import CARD_HOURLY_VOLUME_STREAM, CARD_RISK_JOB
from tierhouse.plans.customer360 import job as customer360
from tierhouse.plans.customers import loads
from tierhouse.plans.customers.sql import CURRENT_CUSTOMER_ATTRIBUTES
from tierhouse.plans.erasure import job as erasure
from tierhouse.plans.payments import gate
from tierhouse.plans.payments import job as payments
from tierhouse.plans.payments.sql import PAYMENTS_DAILY_JOB
from tierhouse.plans.products import job as products
from tierhouse.plans.products.journal import filter_arrived_before, get_snapshot_before
from tierhouse.plans.products.sql import PRODUCT_CDC_JOB
from tierhouse.plans.regulatory import job as regulatory
from tierhouse.plans.regulatory import transactions
from tierhouse.plans.regulatory.sql import REGULATORY_EXPOSURE_JOB, REGULATORY_FACT
from tierhouse.plans.statements import job as statements
from tierhouse.plans.statements.sql import CASH_FLOW_JOB
from tierhouse.plans.stores import job as stores
from tierhouse.sources.files import Feed
from tierhouse.sources.tables import SCHEMAS, feed, load, load_all
from tierhouse.streaming.replay import replay_with_restarts


@pytest.fixture
def table(spark, small_data):
    return partial(load, spark, small_data)


def crash(*_):
    raise InterruptedError


def test_customer360_job_is_idempotent(spark, lake, small_data):
    sources = load_all(spark, small_data, "core_txns", "crm_notes", "bank_customers")
    for _ in range(2):
        customer360.run(lake, *sources, REPORTING_DATE)
    table_names = lake.register_views()
    assert len(table_names) == 9
    for name in table_names:
        assert_tables_equal(spark.table(name), lake.table(name).read(1))


@pytest.mark.parametrize(
    "job", ["card-risk", "media-capture", "warehouse", "store-loyalty", "subscriptions"]
)
def test_rerun_without_new_input_adds_no_rows(lake, small_data, job):
    def run_and_count_rows():
        catalog.JOBS[job](catalog.Run(lake, small_data, REPORTING_DATE))
        return {name: lake.read(name).count() for name in lake.register_views()}

    initial_counts = run_and_count_rows()
    assert all(initial_counts.values()) and run_and_count_rows() == initial_counts


def test_late_arriving_customer_changes_update_exposures(
    spark, lake, small_data, table
):
    def run_job(customer_feed):
        return regulatory.run(
            lake, feed(spark, small_data, "core_txns"), customer_feed, REPORTING_DATE
        )

    assert_tables_equal(
        replay_with_restarts(table("customer_feed"), run_job),
        run_sql(small_data, REGULATORY_EXPOSURE_JOB),
    )
    assert_tables_equal(
        lake.read(regulatory.FACT_TABLE).drop(regulatory.MONTH_COLUMN),
        run_sql(small_data, REGULATORY_FACT),
    )
    dimension_df = lake.read(regulatory.DIMENSION_TABLE).drop("customer_sk")
    assert_tables_equal(dimension_df, run_sql(small_data, CURRENT_CUSTOMER_ATTRIBUTES))


def test_incremental_load_rewrites_only_affected_account_days(
    spark, lake, small_data, table
):
    txn_feed = Feed(spark, lake.path("landing"), SCHEMAS["core_txns"])
    customer_feed = feed(spark, small_data, "customer_feed")
    txns_df = table("core_txns")
    is_late = F.pmod(F.hash("transaction_id", "ingest_ts"), 100) == 0
    regulatory.run(
        lake, txn_feed.land(txns_df.filter(~is_late)), customer_feed, REPORTING_DATE
    )
    txn_feed.land(txns_df.filter(is_late))
    with watched(spark) as metrics:
        exposure_df = regulatory.run(lake, txn_feed, customer_feed, REPORTING_DATE)
    assert 0 < metrics.rows_written < txns_df.count() / 4
    assert_tables_equal(exposure_df, run_sql(small_data, REGULATORY_EXPOSURE_JOB))


def test_missing_ingest_ts_fails_before_any_write(spark, lake):
    txn_feed = Feed(spark, lake.path("landing"), SCHEMAS["core_txns"])
    txn_feed.land(create_df(spark, "core_txns", [{"posting_date": "soon"}]))
    with pytest.raises(Exception, match="break has_ingest_ts"):
        transactions.ingest(lake, txn_feed, REPORTING_DATE)
    assert not lake.table(transactions.QUARANTINE_TABLE).exists()


def test_card_results_are_independent_of_input_batching(lake, small_data, table):
    assert_tables_equal(
        replay_with_restarts(table("card_auths"), partial(cards.run, lake)),
        run_sql(small_data, CARD_RISK_JOB),
    )
    hourly_df = replay_with_restarts(
        clean_transactions(table("card_auths")),
        partial(cards.track_hourly_volume, lake),
    )
    assert_tables_equal(hourly_df, run_sql(small_data, CARD_HOURLY_VOLUME_STREAM))


def test_cash_flow_is_independent_of_input_batching(lake, small_data, table):
    cash_flow_df = replay_with_restarts(
        table("ledger_rows"), partial(statements.run_cash_flow, lake), file_format="csv"
    )
    assert_tables_equal(cash_flow_df, run_sql(small_data, CASH_FLOW_JOB))


def test_app_churn_resumes_and_outcomes_are_recorded(spark, lake, small_data, table):
    risk_df = replay_with_restarts(
        table("app_events"), lambda events: app.run(lake, events, REPORTING_DATE)
    )
    assert_tables_equal(risk_df, run_sql(small_data, APP_CHURN_JOB))
    outcomes_df = table("outreach_outcomes")
    bucket = F.col("outcome_id") % 2
    for batch_df in (
        outcomes_df.filter(bucket == 0),
        outcomes_df.union(outcomes_df).filter(bucket == 1),
        outcomes_df.filter(bucket == 0),
    ):
        success_df = app.record_outcomes(lake, batch_df, REPORTING_DATE)
    assert_tables_equal(success_df, run_sql(small_data, APP_INTERVENTION_OUTCOMES))
    queue_table = lake.table(app.QUEUE_TABLE)
    assert queue_table.written_since(queue_table.latest().number - 1).isEmpty()
    assert (
        lake.read(app.CONTACTED_TABLE).count()
        == sum(row.contacted_count for row in success_df.collect())
        > 0
    )


def test_archive_rerun_adds_only_newly_expired_events(lake, small_data, table):
    for as_of in (date(2025, 6, 10), REPORTING_DATE, REPORTING_DATE):
        archive_df = app.archive(lake.table("archive"), table("app_events"), as_of)
    assert_tables_equal(archive_df, run_sql(small_data, APP_EVENTS_ARCHIVE))


def test_payments_job_handles_incremental_and_redelivered_batches(
    lake, small_data, table
):
    events_df = table("payment_events")
    bucket = F.pmod(F.hash("batch_id"), 3)
    payments.run(lake, events_df.filter(bucket < 2))
    assert_tables_equal(
        payments.run(lake, events_df.filter(bucket > 0)),
        run_sql(small_data, PAYMENTS_DAILY_JOB),
    )


def create_payments_df(spark, *rows):
    def make_event(txn_id, amount=1, event_day=1, batch_id="B1", ingest_day=1):
        fields = (
            datetime(2025, 6, event_day),
            Decimal(amount),
            "USD",
            "APPROVED",
            "MOBILE_APP",
            datetime(2025, 6, ingest_day),
        )
        return txn_id, "account", "merchant", *fields, batch_id

    return create_df(spark, "payment_events", [make_event(*row) for row in rows])


@pytest.mark.parametrize(
    "second", [["a", "a", "b"], ["b", "b"]], ids=["sent whole again", "only the rest"]
)
def test_batch_split_across_two_runs_is_complete_in_every_layer(spark, lake, second):
    payments.run(lake, create_payments_df(spark, "a"))
    for _ in range(2):
        daily_df = payments.run(lake, create_payments_df(spark, *second))
    batch_results_df = gate.with_published_row_count(
        lake, lake.read("payment_batch_verdicts")
    )
    assert_rows(
        batch_results_df.select("row_count", "published", "published_rows"),
        [(3, True, 3)],
    )
    assert to_multiset(lake.read(payments.CURRENT_TABLE), "txn_id") == {
        ("a",): 1,
        ("b",): 1,
    }
    assert_rows(daily_df.select("txn_count", "total_amount"), [(2, 2)])


def test_correction_removes_stale_daily_total_and_late_invalid_row_retracts_batch(
    spark, lake
):
    def run_and_get_daily_totals(*rows):
        return to_multiset(
            payments.run(lake, create_payments_df(spark, *rows)).selectExpr(
                "day(event_date)", "total_amount"
            )
        )

    assert run_and_get_daily_totals(("a", 5, 1)) == {(1, 5): 1}
    assert run_and_get_daily_totals(("a", 7, 2, "B2", 2)) == {(2, 7): 1}
    assert run_and_get_daily_totals(("b", -1, 2, "B2", 2), ("c", 9, 3, "B3", 3)) == {
        (1, 5): 1,
        (3, 9): 1,
    }
    assert to_multiset(lake.read(gate.RAW_TABLE), "batch_id") == {
        ("B1",): 1,
        ("B3",): 1,
    }


def test_corrected_sale_is_removed_from_old_aggregate_after_crash_recovery(
    spark, lake, monkeypatch
):
    def make_sale(sale_id, sale_day, ingest_day, amount=None, status="COMPLETED"):
        timestamps = {
            "sale_ts": sale_day and datetime(2025, 1, sale_day),
            "ingest_ts": datetime(2025, 6, ingest_day),
        }
        return {
            "sale_id": sale_id,
            "total_amount": amount,
            "status": status,
            **timestamps,
        }

    stores.run(
        lake,
        create_df(
            spark,
            "store_sales",
            [make_sale(1, 1, 2, 5), make_sale(2, None, 2), make_sale(3, 3, 2, 1)] * 2,
        ),
    )
    updates_df = create_df(
        spark,
        "store_sales",
        [
            make_sale(1, 2, 3, 6),
            make_sale(2, 2, 3),
            make_sale(3, 4, 1, 9),
            make_sale(3, 4, 3, 9, None),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace_days", crash)
        stores.run(lake, updates_df)
    daily_df = stores.run(lake, updates_df).selectExpr(
        "day(order_date)", "order_count", "total_revenue", "avg_basket"
    )
    assert_rows(daily_df, [(2, 2, 6, 6), (3, 1, 1, 1)])
    assert lake.read(stores.RAW_TABLE).count() == 10


def test_erasure_purges_pii_from_files_and_reports_leftovers_after_crash(
    spark, tmp_path, monkeypatch
):
    # The customers and their notes are synthetic test data.
    def make_change(customer_id, day, operation):
        timestamps = dict.fromkeys(
            ["last_updated_ts", "ingest_ts"], datetime(2025, 1, day)
        )
        return {
            "customer_id": customer_id,
            "operation_type": operation,
            "kyc_status": f"detail of {customer_id}",
            **timestamps,
        }

    ops_by_customer = {"gone": "ID", "back": "IDI", "unknown": "D"}
    changes = [
        make_change(key, 2 * i + 1, op)
        for key in ops_by_customer
        for i, op in enumerate(ops_by_customer[key])
    ]
    base_txn = {
        "transaction_id": "t",
        "account_id": "a",
        "amount": 1,
        "currency_code": "EUR",
    }
    base_txn["transaction_ts"] = datetime(2025, 1, 2)
    sources = [
        create_df(spark, "customer_feed", changes),
        create_df(
            spark,
            "crm_notes",
            [
                {"customer_id": key, "note_text": f"detail of {key}"}
                for key in ("gone", None)
            ],
        ),
        create_df(
            spark,
            "core_txns",
            [{**base_txn, "customer_id": key} for key in ops_by_customer],
        ),
    ]

    def find_folders_with_pii(lake):
        files = Path(lake.root).rglob("*.parquet")
        return {
            file.parent.name
            for file in files
            if "detail of gone" in str(pq.ParquetFile(file).read().to_pylist())
        }

    lake = Lake(spark, f"{tmp_path}/whole")
    crashed_lake = Lake(spark, f"{tmp_path}/interrupted")
    report_df = erasure.run(lake, *sources, REPORTING_DATE)
    expected_facts = [
        ("facts", "gone", True, 1, 1, 0),
        ("facts", "back", False, 1, 1, 1),
        ("facts", "unknown", True, 1, 1, 0),
    ]
    expected_notes = [("notes", "gone", True, 1, 0, 0), ("notes", None, False, 1, 1, 1)]
    assert_rows(
        report_df.filter("table_name IN ('facts', 'notes')"),
        expected_facts + expected_notes,
    )
    assert (
        not find_folders_with_pii(lake) and lake.read(erasure.LEFTOVER_TABLE).isEmpty()
    )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "discard_superseded", crash)
        erasure.run(crashed_lake, *sources, REPORTING_DATE)
    erasure.run(crashed_lake, *sources, REPORTING_DATE)
    assert all(
        to_multiset(crashed_lake.read(name)) == to_multiset(lake.read(name))
        for name in erasure.TABLES.values()
    )
    reported_folders = {
        Path(row.folder).name
        for row in crashed_lake.read(erasure.LEFTOVER_TABLE).collect()
    }
    assert (
        len(find_folders_with_pii(crashed_lake) & reported_folders)
        == len(find_folders_with_pii(crashed_lake))
        == 4
    )


def test_cdc_recovers_from_crash_between_merge_and_run_log(
    lake, small_data, table, monkeypatch
):
    journal_df = table("product_journal")
    for cutoff_date in (date(2024, 7, 1), date(2025, 1, 1)):
        products.capture_changes(lake, filter_arrived_before(journal_df, cutoff_date))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Lake, "log", crash)
        products.capture_changes(lake, journal_df)
    for _ in range(2):
        assert_tables_equal(
            products.capture_changes(lake, journal_df),
            run_sql(small_data, PRODUCT_CDC_JOB),
        )
    *_, recovery_run, noop_run = (
        lake.read(products.RUN_LOG_TABLE).orderBy("logged_at").collect()
    )
    assert (noop_run.journal_rows, noop_run.watermark) == (0, recovery_run.watermark)


def test_repeated_sync_reports_all_products_unchanged(lake, table):
    snapshot_df = get_snapshot_before(table("product_journal"), REPORTING_DATE)
    actions = [
        set(to_multiset(products.sync_snapshot(lake, snapshot_df), "sync_action"))
        for _ in range(2)
    ]
    assert actions == [{("inserted",)}, {("unchanged",)}]


def test_customer_batch_is_merged_and_audited_once(lake, table):
    for batch_no in (1, 1, 2):
        loads.merge_batch(lake, table("customer_feed"), batch_no)
    first_audit, second_audit = (
        lake.read(loads.AUDIT_TABLE).orderBy("batch_no").collect()
    )
    assert second_audit.ignored == second_audit.source_rows
    assert to_multiset(lake.read(loads.CURRENT_TABLE), "batch_no") == {
        (1,): first_audit.inserted
    }
