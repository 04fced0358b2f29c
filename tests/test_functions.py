import hashlib
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import create_df
from tierhouse.functions import dates, keys, masking, measures, parsing, scoring, text
from tierhouse.plans.app.messages import parse_messages


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression over column `x` maps each key of `cases` to its value."""

    def assert_expression(data_type, expression, cases):
        df = create_df(spark, f"n int, x {data_type}", list(enumerate(cases)))
        results = dict(df.select("n", expression).collect())
        assert {input_value: results[n] for n, input_value in enumerate(cases)} == cases

    return assert_expression


def test_parse_date_requires_valid_iso_date(check):
    invalid = [
        "2023-02-29",
        "2024-2-9",
        " 2024-02-09",
        "2024-02-09\n",
        "2024-02-09 10:00:00",
        "0000-01-01",
        "",
        None,
    ]
    check(
        "string",
        parsing.parse_date("x"),
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid),
    )


def test_parse_timestamp_accepts_time_in_dst_gap(check):
    invalid = [
        "2024-03-10 24:00:00",
        "2024-03-10T02:30:00",
        "2024-03-10 02:30",
        "2024-03-10 02:30:60",
    ]
    valid = {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)}
    check("string", parsing.parse_timestamp("x"), valid | dict.fromkeys(invalid))


def test_parse_utc_instant_requires_z_suffix_and_at_most_six_fractional_digits(check):
    invalid = [
        "2025-03-09T02:30:00",
        "2025-03-09T02:30:00+01:00",
        "2025-03-09T02:30:00.1234567Z",
        "2025-03-09T02:30:00.Z",
    ]
    valid = {"2025-03-09T02:30:00.25Z": datetime(2025, 3, 9, 2, 30, 0, 250_000)}
    check("string", parsing.parse_utc_instant("x"), valid | dict.fromkeys(invalid))


def test_parse_amount_does_not_round_or_trim(check):
    invalid = ["1.005", "+1", " 1", "1e3", ".5", "1.", "1,000", "1" * 14, "NULL"]
    check(
        "string",
        parsing.parse_amount("x"),
        {"-007.5": Decimal("-7.50")} | dict.fromkeys(invalid),
    )


def test_round_to_cents_rounds_half_away_from_zero(check):
    cases = {
        1.005: Decimal("1.01"),
        -2.675: Decimal("-2.68"),
        1e30: None,
        float("inf"): None,
        float("nan"): None,
    }
    check("double", measures.round_to_cents("x"), cases)


def test_range_predicate_is_consistent_with_rounding(check):
    cases = {
        0.0049999: False,
        0.005: True,
        49999.99499: True,
        49999.995: False,
        float("nan"): False,
        None: None,
    }
    check("double", F.expr(measures.rounded_range_predicate("x", 0, 50_000)), cases)


def test_clip_preserves_null(check):
    check("int", measures.clip("x", 300, 850), {0: 300, 700: 700, 999: 850, None: None})


def test_nonexistent_and_ambiguous_local_times_use_pre_transition_offset(check):
    cases = {
        datetime(2024, 3, 31, 2, 30): datetime(2024, 3, 31, 1, 30),
        datetime(2024, 10, 27, 2, 30): datetime(2024, 10, 27, 0, 30),
    }
    check("timestamp_ntz", dates.local_to_utc("x", F.lit("Europe/Berlin")), cases)


def test_date_functions_ignore_session_time_zone(check):
    dst_gap_ts = datetime(2024, 3, 10, 2, 30, 1, 5)
    check(
        "timestamp_ntz",
        dates.truncate_to_hour("x"),
        {dst_gap_ts: datetime(2024, 3, 10, 2)},
    )
    check("timestamp_ntz", dates.truncate_to_week("x"), {dst_gap_ts: date(2024, 3, 4)})
    check(
        "timestamp_ntz",
        dates.epoch_seconds("x"),
        {dst_gap_ts: 1710037801, datetime(1969, 12, 31, 23, 59, 59, 5): -1},
    )
    check(
        "bigint",
        dates.to_utc_ntz("timestamp_seconds(x)"),
        {1710037801: dst_gap_ts.replace(microsecond=0)},
    )


def test_bucket_functions_differ_at_boundaries(check):
    buckets = {10: "a", 20: "b"}
    check(
        "int",
        scoring.bucket_at_least("x", buckets, "-"),
        {9: "-", 10: "a", 20: "b", None: "-"},
    )
    check(
        "int",
        scoring.bucket_above("x", buckets, "-"),
        {10: "-", 20: "a", 21: "b", None: "-"},
    )
    check(
        "int",
        scoring.bucket_below("x", buckets, "-"),
        {9: "a", 10: "b", 20: "-", None: "-"},
    )


def test_padded_key_does_not_truncate(check):
    check("int", keys.padded_key("T-", "x", 3), {7: "T-007", 12345: "T-12345"})


def test_pii_masking(check):
    # The card number, name and email addresses are synthetic test data.
    check(
        "string",
        masking.mask_card_number("x"),
        {"0000111122223333": "****-****-****-3333", None: None},
    )
    check(
        "string",
        masking.pseudonymize_name("x"),
        {" ZOË Li ": hashlib.sha256("zoë li".encode()).hexdigest(), None: None},
    )
    check(
        "string",
        masking.partial_email("x"),
        {"ann@a.example@b": "an***@a.example", "x": "x***@", None: None},
    )


def test_text_is_split_into_lines_sentences_and_words(check):
    check(
        "string",
        text.non_blank_lines("x"),
        {" a \n\n  \n\t\nb": [" a ", "\t", "b"], None: None},
    )
    check(
        "string",
        text.split_sentences("x"),
        {"Paid 1.5 now.  Why?\n ok ": ["Paid 1.5 now.", "Why?", "ok"], " ": []},
    )
    check(
        "string", text.words("x"), {"Grüße, it's no_2": ["Grüße", "it", "s", "no", "2"]}
    )
    check(
        "string",
        text.word_counts("x"),
        {"b A, a b É b": [("a", 2), ("b", 3), ("é", 1)], "...": [], None: None},
    )


def test_parse_messages_enforces_strict_field_types(spark):
    malformed = (None, None, None, True)
    all_null = (None, None, None, False)
    # The payloads are synthetic test data, and most are deliberately corrupted.
    cases = {
        '{"os": "i\\u00e9\\"", "session_duration_sec": 7, "transaction_amount_usd": 2.675}': (
            'ié"',
            7,
            Decimal("2.68"),
            False,
        ),
        ' {"os": 5, "session_duration_sec": "7", "transaction_amount_usd": 1e2} ': (
            None,
            None,
            Decimal(100),
            False,
        ),
        '{"os": "a", "session_duration_sec": 7.0, "transaction_amount_usd": "1"}': (
            "a",
            None,
            None,
            False,
        ),
        '{"os": null, "session_duration_sec": 3000000000, "transaction_amount_usd": 1e40}': all_null,
        '{"transaction_amount_usd": 1.234567890123456785e15}': (
            None,
            None,
            Decimal("1234567890123456.79"),
            False,
        ),
        '{"transaction_amount_usd": -4.99999999999999999999e-3}': (
            None,
            None,
            Decimal(0),
            False,
        ),
        '{"transaction_amount_usd": 1e-999999999}': (None, None, Decimal(0), False),
        '{"transaction_amount_usd": 1e16}': all_null,
        '{"OS": "a", "inner": {"os": "b"}}': all_null,
        '{"os": ["a"], "session_duration_sec": true}': all_null,
        '{"os": "a", "trace": 1, "trace": 2}': ("a", None, None, False),
        None: all_null,
        **dict.fromkeys(
            [
                "",
                "[1]",
                "null",
                '{"os": "a"',
                '{"os": "a"} x',
                '{"os": "a"},1]',
                "{'os': 'a'}",
            ],
            malformed,
        ),
    }
    messages_df = create_df(
        spark,
        "app_events",
        [{"event_id": payload, "metadata_json": payload} for payload in cases],
    )
    columns = [
        "event_id",
        "os",
        "session_duration_sec",
        "transaction_amount_usd",
        "is_malformed",
    ]
    assert {
        row[0]: row[1:] for row in parse_messages(messages_df).select(columns).collect()
    } == cases
