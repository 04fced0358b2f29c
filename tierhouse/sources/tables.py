"""Source table schemas and readers. Each table is a `<name>.parquet` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from tierhouse.sources.files import Feed
from tierhouse.storage.folder import Folder
from tierhouse.storage.table import Table

# Timestamps are timezone-naive and represent UTC.
SCHEMAS = {
    "core_txns": """
        transaction_id string, account_id string, customer_id string, transaction_type string, amount decimal(18,4),
        currency_code string, merchant_id string, merchant_category_code string, card_last4 string,
        transaction_ts timestamp_ntz, posting_date string, channel string, status string, reference_number string,
        is_flagged boolean, ingest_ts timestamp_ntz""",
    "bank_customers": """
        customer_id string, segment string, region string, risk_tier string, tenure_years int, age_band string,
        country string""",
    "merchants": """
        merchant_id string, merchant_name string, category string, mcc_code string, is_high_risk boolean,
        processor string""",
    "customer_feed": """
        customer_id string, first_name string, last_name string, email string, phone_number string,
        date_of_birth date, national_id string, address_line1 string, address_line2 string, city string,
        state_province string, postal_code string, country_code string, customer_segment string,
        relationship_manager_id string, kyc_status string, aml_risk_score double, credit_score int,
        annual_income decimal(15,2), onboarded_date date, last_updated_ts timestamp_ntz, operation_type string,
        ingest_ts timestamp_ntz""",
    "crm_notes": """
        interaction_id string, customer_id string, interaction_date date, channel string, note_text string,
        intent_label string, sentiment_label string, ingest_ts timestamp_ntz""",
    "app_events": """
        event_id string, user_id string, event_type string, event_time string, is_risk_signal boolean,
        metadata_json string, ingest_ts timestamp_ntz""",
    "card_auths": """
        transaction_id string, card_number string, cardholder_name string, amount double, currency string,
        mcc_code string, merchant_name string, merchant_state string, merchant_country string, card_network string,
        card_type string, auth_code string, is_online boolean, is_international boolean, velocity_flag boolean,
        amount_anomaly_flag boolean, event_timestamp timestamp_ntz, ingestion_timestamp timestamp_ntz""",
    "ledger_rows": """
        source_file string, line_no int, transaction_id string, account_id string, customer_id string,
        txn_date string, txn_ts string, amount string, txn_type string, merchant_name string, mcc_code string""",
    "payment_events": """
        txn_id string, account_id string, merchant_id string, event_ts timestamp_ntz, amount decimal(18,2),
        currency string, status string, source_system string, ingest_ts timestamp_ntz, batch_id string""",
    "product_journal": """
        product_id string, product_name string, category string, price decimal(10,2), is_active boolean, op string,
        change_ts timestamp_ntz, change_seq bigint, ingest_ts timestamp_ntz""",
    "watch_events": """
        event_id string, subscriber_id string, content_id string, event_type string, event_ts timestamp_ntz,
        stream_duration_sec int, quality string, buffering_events int, completed boolean, plan_type string,
        country string, age_group string, change_type string, commit_ts timestamp_ntz""",
    "media_titles": """
        content_id string, title string, genre string, content_type string, duration_min int, release_year int""",
    "outreach_outcomes": """
        outcome_id bigint, user_id string, intervention_type string, intervention_result string,
        intervention_ts timestamp_ntz, outcome_ts timestamp_ntz, retained_after_intervention boolean,
        ingest_ts timestamp_ntz""",
    "store_sales": """
        sale_id bigint, store_id string, shopper_id string, sku string, sale_ts timestamp_ntz, quantity int,
        unit_price decimal(10,2), total_amount decimal(18,2), payment_method string, loyalty_tier string, status string,
        ingest_ts timestamp_ntz""",
    "subscriptions": """
        subscription_id bigint, subscriber_id string, plan_type string, start_date date, end_date date,
        monthly_fee decimal(10,2), updated_ts timestamp_ntz""",
    "region": "r_regionkey int, r_name string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "part": "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, p_retailprice double",
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, o_orderdate timestamp_ntz,
        o_orderpriority string""",
    "lineitem": """
        l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double,
        l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_linestatus string,
        l_shipdate timestamp_ntz""",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "benchmark": "item_id bigint, text string",
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema, which avoids schema inference from the Parquet footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def load_all(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [load(spark, data_dir, name) for name in names]


def feed(spark: SparkSession, data_dir: str, name: str) -> Feed:
    """Return a `Feed` that streams a source table in place."""
    # A file stream requires a directory unless its path is a glob; the braces make it one. Spark accepts a glob with
    # no matches, so check that the path exists to avoid treating a typo as an empty source.
    if not Folder(spark, data_dir).has(f"{name}.parquet"):
        raise FileNotFoundError(f"{data_dir}/{name}.parquet")
    return Feed(spark, f"{data_dir}/{{{name}.parquet}}", SCHEMAS[name])


def resolve_table(spark: SparkSession, table: DataFrame | str) -> DataFrame:
    """Resolve a catalog name or a path (a lake table, falling back to Parquet). Return a DataFrame unchanged."""
    if isinstance(table, DataFrame):
        return table
    if "/" not in table:
        return spark.table(table)
    versioned_table = Table(spark, table)
    return (
        versioned_table.read()
        if versioned_table.exists()
        else spark.read.parquet(table)
    )
