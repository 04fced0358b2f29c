"""Parse, validate and deduplicate raw statement lines into one typed row per transaction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.parsing import (
    blank_to_null,
    parse_amount,
    parse_date,
    parse_timestamp,
)
from tierhouse.functions.scoring import translate
from tierhouse.operators.dedup import keep_latest
from tierhouse.operators.quality import Rule, get_accepted_rows

# File names sort in arrival order, so these two columns define a total ordering of all ingested lines.
LINE_POSITION_COLUMNS = ["source_file", "line_no"]
PARSERS = {"txn_date": parse_date, "txn_ts": parse_timestamp, "amount": parse_amount}
HAS_DIRECTION = "txn_type IN ('DEBIT', 'CREDIT')"

RULES = [
    Rule("has_account", "account_id IS NOT NULL"),
    Rule("readable_amount", "amount IS NOT NULL"),
    Rule("has_transaction_id", "transaction_id IS NOT NULL", "warn"),
    Rule("known_type", HAS_DIRECTION, "warn"),
    Rule("four_digit_code", r"mcc_code RLIKE r'\A[0-9]{4}\z'", "warn"),
]

# Names of merchant category codes as they appear on statements.
MCC_NAMES = {
    "0000": "Payroll / Internal",
    "4511": "Airlines",
    "5200": "Home Improvement",
    "5411": "Grocery Stores",
    "5541": "Service Stations / Fuel",
    "5732": "Electronics Stores",
    "5734": "Electronics / Software",
    "5912": "Drug Stores / Pharmacies",
    "5944": "Jewelry Stores",
    "5999": "Online Retail / Misc",
    "6012": "Financial Institutions / Transfers",
    "6552": "Real Estate / Mortgage",
}


def parse_lines(lines: DataFrame, *null_tokens: str) -> DataFrame:
    """Parse dates, timestamps and amounts. Blank strings, `null_tokens` and unparseable values become null."""
    string_columns = [
        name for name in lines.columns if name not in (*LINE_POSITION_COLUMNS, *PARSERS)
    ]
    parsed_columns = {name: parse(name) for name, parse in PARSERS.items()}
    return lines.withColumns(
        parsed_columns
        | {name: blank_to_null(name, *null_tokens) for name in string_columns}
    )


def transactions(parsed_lines: DataFrame) -> DataFrame:
    """Deduplicate debits and credits, keeping the latest valid record for each transaction."""
    valid_lines = get_accepted_rows(parsed_lines, RULES).filter(
        f"transaction_id IS NOT NULL AND {HAS_DIRECTION}"
    )
    return keep_latest(valid_lines, ["transaction_id"], LINE_POSITION_COLUMNS).select(
        "transaction_id",
        "account_id",
        "customer_id",
        "txn_date",
        "txn_ts",
        "amount",
        F.expr("txn_type = 'DEBIT'").alias("is_debit"),
        "merchant_name",
        "mcc_code",
        translate("mcc_code", MCC_NAMES, F.expr("'Other (' || mcc_code || ')'")).alias(
            "mcc_category"
        ),
        "source_file",
    )
