"""SCD Type 2 history of the customer master and the reports derived from it."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import alias_columns
from tierhouse.functions.dates import elapsed_units, timestamp_ntz_literal
from tierhouse.functions.keys import numeric_surrogate_key
from tierhouse.functions.measures import clip
from tierhouse.functions.parsing import digits_only
from tierhouse.functions.scoring import bucket_at_least
from tierhouse.operators.cdc import ChangeFeed
from tierhouse.operators.history import END, START, open_versions, build_snapshots
from tierhouse.operators.scans import Lag, RowNumber
from tierhouse.operators.windows import GroupWindows
from tierhouse.sources.files import Feed, with_file_lineage
from tierhouse.storage.lake import Lake
from tierhouse.streaming.sinks import recompute_per_key

HISTORY_TABLE = "silver_customer_history"

CUSTOMER_CHANGES = ChangeFeed(
    keys=["customer_id"],
    sequence="last_updated_ts",
    arrival=["ingest_ts"],
    delete_when="operation_type IN ('DELETE', 'D')",
    sparse=True,
    attributes=[
        "first_name",
        "last_name",
        "email",
        "phone_number",
        "date_of_birth",
        "national_id",
        "address_line1",
        "address_line2",
        "city",
        "state_province",
        "postal_code",
        "country_code",
        "customer_segment",
        "relationship_manager_id",
        "kyc_status",
        "aml_risk_score",
        "credit_score",
        "annual_income",
        "onboarded_date",
    ],
)

COMPLIANCE_ATTRIBUTES = ["customer_segment", "kyc_status", "aml_risk_score"]
CONTACT_ATTRIBUTES = ["last_name", "email", "phone_number", "city"]

CREDIT_SCORE_RANGE = (300, 850)
CREDIT_BAND_LOWER_BOUNDS = {750: "EXCELLENT", 700: "GOOD", 650: "FAIR"}
INCOME_BAND_LOWER_BOUNDS = {150_000: "HIGH", 75_000: "MID"}


def full_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history that tracks all attributes."""
    return CUSTOMER_CHANGES.history(changes)


def build_attribute_history(changes: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Build the history of `attributes` only, with the same point-in-time values in fewer rows and columns."""
    return CUSTOMER_CHANGES.only(attributes).history(changes)


def build_compliance_history(changes: DataFrame) -> DataFrame:
    """Track compliance attributes as SCD Type 2 and update contact attributes in place."""
    feed = CUSTOMER_CHANGES.only([*COMPLIANCE_ATTRIBUTES, *CONTACT_ATTRIBUTES])
    return feed.history(changes, track=COMPLIANCE_ATTRIBUTES)


def maintain_history(lake: Lake, changes: Feed) -> DataFrame:
    """Apply new CDC files to the history table. Late-arriving changes split or correct the affected versions."""
    stream = with_file_lineage(changes.stream())
    return recompute_per_key(
        stream, lake, HISTORY_TABLE, CUSTOMER_CHANGES.keys, full_history
    )


def build_current_dimension(history: DataFrame) -> DataFrame:
    """Return one row per current customer with a surrogate key, normalized contact data, and credit and income bands."""
    credit_score = clip("credit_score", *CREDIT_SCORE_RANGE)
    return open_versions(history).select(
        "customer_id",
        *alias_columns(
            customer_sk=numeric_surrogate_key("customer_id"),
            effective_from=START,
            full_name="first_name || ' ' || last_name",
            phone_digits=digits_only("phone_number"),
        ),
        "state_province",
        "country_code",
        "customer_segment",
        "kyc_status",
        *alias_columns(
            credit_score=credit_score,
            credit_band=bucket_at_least(credit_score, CREDIT_BAND_LOWER_BOUNDS, "POOR"),
            income_band=bucket_at_least(
                "annual_income", INCOME_BAND_LOWER_BOUNDS, "LOW"
            ),
        ),
    )


def build_version_audit(history: DataFrame, as_of: date) -> DataFrame:
    """Return each version of a materialized history with its number, duration and changes from the previous version."""

    def format_change(col_name: str) -> Column:
        return F.expr(
            f"if(_before.{col_name} != {col_name}, _before.{col_name} || ' -> ' || {col_name}, NULL)"
        )

    numbered = (
        GroupWindows.over(history, ["customer_id"])
        .ordered_by(START)
        .scan(
            _number=RowNumber(),
            _before=Lag("struct(last_name, customer_segment, kyc_status)"),
        )
        .rows()
    )
    return numbered.select(
        "customer_id",
        F.col("_number").cast("int").alias("version_num"),
        START,
        END,
        *alias_columns(
            status=f"if({END} IS NULL, 'CURRENT', 'expired')",
            days_in_version=elapsed_units(
                START, F.coalesce(END, timestamp_ntz_literal(as_of)), "24 HOURS"
            ).cast("int"),
            name_changed=format_change("last_name"),
            segment_changed=format_change("customer_segment"),
            kyc_changed=format_change("kyc_status"),
        ),
    )


def find_credit_score_changes(history: DataFrame) -> DataFrame:
    """Return the closed versions whose credit score differs from the customer's current score."""
    closed = history.filter(F.col(END).isNotNull())
    old = closed.select(
        "customer_id", *alias_columns(old_version_from=START, old_score="credit_score")
    )
    new = open_versions(history).select(
        "customer_id", *alias_columns(new_version_from=START, new_score="credit_score")
    )
    changed = old.join(new, "customer_id").filter("old_score != new_score")
    delta = alias_columns(score_delta="bigint(new_score) - old_score")
    return changed.select(
        "customer_id",
        "old_version_from",
        "new_version_from",
        "old_score",
        "new_score",
        *delta,
    )


def build_compliance_snapshots(
    history: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Return every customer's compliance attributes as of the start of each snapshot date."""
    return build_snapshots(history, snapshot_dates, "reporting_date").select(
        "reporting_date",
        "customer_id",
        "last_name",
        *COMPLIANCE_ATTRIBUTES,
        F.col(START).alias("version_effective"),
    )
