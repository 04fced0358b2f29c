"""Registry of named jobs and predefined queries for the CLI and schedulers."""

import importlib
import importlib.util
import inspect
import pkgutil
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tierhouse import plans
from tierhouse.plans.app import job as app
from tierhouse.plans.app import model as app_model
from tierhouse.plans.cards import job as cards
from tierhouse.plans.cards import model as fraud_model
from tierhouse.plans.claims import job as claims
from tierhouse.plans.claims.marts import CLAIM_SCHEMA, PROVIDER_SCHEMA
from tierhouse.plans.customer360 import job as customer360
from tierhouse.plans.customer360 import model as bank_model
from tierhouse.plans.customers.history import maintain_history
from tierhouse.plans.erasure import job as erasure
from tierhouse.plans.media import job as media
from tierhouse.plans.payments import job as payments
from tierhouse.plans.payments import streams as payment_streams
from tierhouse.plans.products import job as products
from tierhouse.plans.regulatory import job as regulatory
from tierhouse.plans.regulatory.transactions import ingest
from tierhouse.plans.retail import job as retail
from tierhouse.plans.risk import job as risk
from tierhouse.plans.statements import job as statements
from tierhouse.plans.stores import job as stores
from tierhouse.plans.subscriptions import job as subscriptions
from tierhouse.plans.trading import desks
from tierhouse.sources.files import Feed
from tierhouse.sources.tables import SCHEMAS, feed, load_all
from tierhouse.storage.lake import Lake

Query = Callable[[SparkSession, str], DataFrame]


@dataclass(frozen=True)
class Run:
    """Settings for a job run: target lake, source directory, reporting date and multiline CSV flag."""

    lake: Lake
    data_dir: str
    as_of: date
    line_breaks: bool = False

    def tables(self, *names: str) -> list[DataFrame]:
        return load_all(self.lake.spark, self.data_dir, *names)

    def feeds(self, *names: str) -> list[Feed]:
        return [feed(self.lake.spark, self.data_dir, name) for name in names]

    def folder(self, name: str, schema: str, file_format: str) -> Feed:
        return Feed(
            self.lake.spark,
            f"{self.data_dir}/{name}",
            schema,
            file_format,
            line_breaks=self.line_breaks,
        )


def _get_statement_feed(run: Run) -> Feed:
    return run.folder("statements", SCHEMAS["ledger_rows"], "csv")


def _load_statements(run: Run) -> DataFrame:
    loader = statements.create_bulk_loader(run.lake, _get_statement_feed(run))
    loader.run()
    return loader.rows()


def _claims(run: Run) -> DataFrame:
    sources = run.folder("claims", CLAIM_SCHEMA, "parquet"), run.folder(
        "providers", PROVIDER_SCHEMA, "parquet"
    )
    return claims.run(run.lake, *(source.read() for source in sources))


JOBS: dict[str, Callable[[Run], DataFrame]] = {
    "customer360": lambda run: customer360.run(
        run.lake, *run.tables("core_txns", "crm_notes", "bank_customers"), run.as_of
    ),
    "customer360-model": lambda run: bank_model.train_and_score(
        run.lake, run.lake.read(customer360.FEATURE_TABLE)
    ),
    "app-churn": lambda run: app.run(run.lake, *run.feeds("app_events"), run.as_of),
    "app-churn-model": lambda run: app_model.train_and_score(
        run.lake, run.lake.read(app.WEEKLY_TABLE), run.as_of
    ),
    "card-risk": lambda run: cards.run(run.lake, *run.feeds("card_auths")),
    "card-risk-model": lambda run: fraud_model.train_and_score(
        run.lake, run.lake.read(cards.FEATURE_TABLE)
    ),
    "regulatory": lambda run: regulatory.run(
        run.lake, *run.feeds("core_txns", "customer_feed"), run.as_of
    ),
    "erasure": lambda run: erasure.run(
        run.lake, *run.tables("customer_feed", "crm_notes", "core_txns"), run.as_of
    ),
    "cash-flow": lambda run: statements.run_cash_flow(
        run.lake, _get_statement_feed(run)
    ),
    "statement-load": _load_statements,
    "warehouse": lambda run: statements.run_warehouse(
        run.lake, *run.tables("ledger_rows", "customer_feed")
    ),
    "payments": lambda run: payments.run(run.lake, *run.tables("payment_events")),
    "risk": lambda run: risk.run(
        run.lake, *run.tables("core_txns", "bank_customers", "merchants"), run.as_of
    ),
    "claims": _claims,
    "product-capture": lambda run: products.capture_changes(
        run.lake, *run.tables("product_journal")
    ),
    "product-history": lambda run: products.load_history(
        run.lake, *run.tables("product_journal"), run.as_of
    ),
    "desk-trades": lambda run: desks.run(
        run.lake, run.folder("trades", desks.TRADE_SCHEMA, "json")
    ),
    "retail-sales": lambda run: retail.run_sales(
        run.lake, *run.tables("lineitem", "part"), run.as_of
    ),
    "retail-orders": lambda run: retail.run_orders(
        run.lake, *run.feeds("orders", "lineitem")
    ),
    "store-loyalty": lambda run: stores.run(run.lake, *run.tables("store_sales")),
    "subscriptions": lambda run: subscriptions.run(
        run.lake, *run.feeds("subscriptions"), run.as_of
    ),
    "media-capture": lambda run: media.apply_session_changes(
        run.lake, *run.feeds("watch_events")
    ),
    "media-viewing": lambda run: media.publish_viewing_reports(
        run.lake, *run.tables("watch_events", "media_titles"), run.as_of
    ),
}

# Streaming stages. These run continuously when the lake has a trigger interval.
STREAMS: dict[str, Callable[[Run], object]] = {
    "card-transactions": lambda run: cards.cleanse(run.lake, *run.feeds("card_auths")),
    "core-transactions": lambda run: ingest(
        run.lake, *run.feeds("core_txns"), run.as_of
    ),
    "customer-history": lambda run: maintain_history(
        run.lake, *run.feeds("customer_feed")
    ),
    "current-payments": lambda run: payment_streams.track_current_payments(
        run.lake, *run.feeds("payment_events")
    ),
    "distinct-payments": lambda run: payment_streams.append_distinct_events(
        run.lake, *run.feeds("payment_events")
    ),
    "subscriptions": JOBS["subscriptions"],
}


def queries() -> dict[str, Query]:
    """Return the public functions of each domain's `queries` module, keyed by name."""
    module_names = [
        f"{domain.name}.queries"
        for domain in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    ]
    modules = [
        importlib.import_module(name)
        for name in module_names
        if importlib.util.find_spec(name)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
