"""Test license and secret scans against reference regexes, and test structural validation of secrets.

All notices, passwords, keys and tokens are synthetic test data. None are real credentials.
"""

import base64
import hashlib
import json
import random
import re
import textwrap

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    prose,
    create_texts_df,
    write_tables,
)
from tierhouse.llm import queries
from tierhouse.llm.key_formats import detect_private_key_type
from tierhouse.llm.license_scan import scan_licenses
from tierhouse.llm.secret_scan import find_secrets
from tierhouse.llm.token_automaton import TokenAutomaton, split_words

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def find(markup, text):
    words = split_words(text.encode())
    return list(TokenAutomaton(markup).find(words, set(words)))


@given(st.lists(st.sampled_from(["a", "b", "c", "d", "x", "ab", "bxd"]), max_size=14))
def test_automaton_matches_equivalent_regex(fragments):
    letters, expected, start = "".join(fragments), [], 0
    while start < len(letters):
        ends = [
            end
            for end in range(len(letters) + 1)
            if re.fullmatch("(ac?)?b.{1,3}[cd]a?", letters[start:end])
        ]
        expected += [(start, max(ends))] if ends else []
        start = max(ends, default=start + 1)
    assert [
        (match.start, match.end)
        for match in find("[a [c]] b {gap:3} c|d [a]", " ".join(letters))
    ] == expected


@pytest.mark.parametrize(
    "markup", ["", "[a]", "a [b", "a ] b", "{x:2} a", "[a] {x:1} b", "a {x} b", "a | b"]
)
def test_invalid_markup_raises_value_error(markup):
    with pytest.raises(ValueError):
        TokenAutomaton(markup)


def test_license_template_allows_variation_only_in_marked_regions(spark):
    grant = """// Copyright (c) 2031 Nobody & Co.
        // Permission is hereby granted, free of charge, to any person obtaining a copy of this toy, to deal in the
        // Software without restriction, including without limitation the rights to use, copy, modify, merge, publish,
        // distribute, sublicense, and/or sell copies of the Software"""
    texts = [
        grant,
        grant[35:].replace("sublicense,", "").upper(),
        grant.replace("free of", "for a"),
        grant[:-9],
    ]
    complete, shortened, altered, truncated = (
        row.licenses
        for row in collect_sorted_by_id(scan_licenses(create_texts_df(spark, texts)))
    )
    assert [match.replaced for match in complete] == [
        {"holder": "2031 nobody co", "work": "this toy"}
    ]
    assert [match.label for match in shortened] == [
        "mit"
    ] and altered == truncated == []


def test_license_report_matches_reference_search(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "GNU General",
        "public",
        "License",
        "MIT",
        "apache",
        "CC",
        "by",
        "é",
        "licenseé",
    ]
    texts = [
        "Licensed under CC BY-NC 4.0. All rights reserved.",
        "Licensed under the Apache License, Version 2.0.",
    ]
    texts += [
        "".join(rng.choice(fragments) + rng.choice(" \n_-") for _ in range(60))
        for _ in range(60)
    ] + EDGE_CASE_TEXTS
    report = queries.license_report(
        spark, write_tables(tmp_path, [{"text": text} for text in texts])
    )
    assert [dtype for _, dtype in report.dtypes] == ["bigint"] * 5 + [
        "string",
        "string",
        "double",
    ]
    rows = collect_sorted_by_id(report)
    assert [row.labels for row in rows[:2]] == [
        "all-rights-reserved,cc-by,cc-by-nc",
        "apache,apache-2.0",
    ]
    for row, text in zip(rows, texts, strict=True):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        matches = {
            i: label
            for phrase, label in PHRASES.items()
            for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        }
        span = min(matches, default=None), max(matches, default=None)
        assert row[1:6] == (
            len(words),
            len(matches),
            *span,
            ",".join(sorted(set(matches.values()))),
        )
        assert set(matches.values()) <= set(row.labels.split(",")) and (
            row.score > 0
        ) == bool(row.labels)


def encode_der(tag, *parts):
    body = b"".join(parts)
    return (
        bytes([tag])
        + (bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2))
        + body
    )


def integers(*numbers):
    return b"".join(
        encode_der(2, number.to_bytes(number.bit_length() // 8 + 1))
        for number in numbers
    )


def encode_length_prefixed(*values):
    return b"".join(len(value).to_bytes(4) + value for value in values)


def encode_base64(data):
    return base64.b64encode(data).decode()


def encode_pem(data, line_break="\n"):
    return line_break.join(
        [
            "-----BEGIN TEST KEY-----",
            *textwrap.wrap(encode_base64(data), 64),
            "-----END TEST KEY-----",
        ]
    )


def make_jwt(header, signature_size):
    parts = [
        json.dumps(header).encode(),
        b'{"sub": "nobody"}',
        bytes(range(signature_size)),
    ]
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


P, Q = 2**521 - 1, 2**127 - 1
RSA_ALGORITHM = encode_der(
    0x30, encode_der(6, bytes.fromhex("2a864886f70d010101")), encode_der(5)
)
RSA_KEY = encode_der(0x30, integers(0, P * Q, 65537, 3, P, Q, 5, 7, 11))
OPENSSH_HEAD = (
    b"openssh-key-v1\0" + encode_length_prefixed(b"none", b"none", b"") + b"\0\0\0\1"
)
KEYS = {
    "rsa_private_key": RSA_KEY,
    "wrapped_private_key": encode_der(
        0x30, integers(0), RSA_ALGORITHM, encode_der(4, RSA_KEY)
    ),
    "ec_private_key": encode_der(0x30, integers(1), encode_der(4, bytes(range(32)))),
    "encrypted_private_key": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
        encode_der(4, bytes(48)),
    ),
    "openssh_private_key": OPENSSH_HEAD
    + encode_length_prefixed(b"public", b"abcd" * 4),
}
TOKEN = make_jwt({"alg": "HS256", "typ": "JWT"}, 32)


def confirmed(text):
    return [
        (kind, text[start:end])
        for kind, start, end, is_confirmed in find_secrets(text)
        if is_confirmed
    ]


@pytest.mark.parametrize("kind", KEYS)
def test_private_key_is_confirmed_in_all_encodings_unless_corrupted(kind):
    key, pem = KEYS[kind], encode_pem(KEYS[kind])
    wrapped_base64 = "\n".join(textwrap.wrap(encode_base64(key), 40))
    for encoded in (
        encode_base64(key),
        key.hex(),
        wrapped_base64,
        pem,
        encode_pem(key, "\\n"),
        encode_base64(pem.encode()),
    ):
        assert confirmed(f"é😀 value={encoded}\nand so on") == [(kind, encoded)]
    assert (
        confirmed(
            f"{encode_base64(key[:-1])} {encode_base64(key + b'x')} {encode_pem(key[1:])}"
        )
        == []
    )


def test_false_positives_are_not_confirmed():
    public_key = encode_der(
        0x30,
        RSA_ALGORITHM,
        encode_der(3, b"\0", encode_der(0x30, integers(P * Q, 65537))),
    )
    bad_modulus_key = encode_der(0x30, integers(0, P * Q + 2, 65537, 3, P, Q, 5, 7, 11))
    headers = [
        {"alg": "HS384"},
        {"alg": "none"},
        {"alg": ["HS256"]},
        {"typ": "JWT "},
        ["alg"] * 3,
    ]
    tokens = [make_jwt(header, 32) for header in headers]
    blobs = [
        encode_pem(public_key),
        encode_base64(bad_modulus_key),
        encode_base64(prose(1).encode()),
        "ab" * 50_000,
        "A" * 100_001,
    ]
    assert confirmed(" ".join(tokens + blobs)) == []
    assert (
        confirmed(f"Bearer {TOKEN}. {'x' * 20}.{TOKEN}")
        == [("signed_token", TOKEN)] * 2
    )


@given(
    st.binary(max_size=40),
    st.sampled_from([b"", b"\x30", b"\x30\x06\x30", b"openssh-key-v1\0"]),
)
def test_key_detection_handles_arbitrary_bytes(payload, prefix):
    assert detect_private_key_type(prefix + payload) in (None, *KEYS)


def test_secret_report_matches_reference_search(spark, tmp_path):
    patterns = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 16),
        "hex": ("[0-9a-f]+", 0, 32),
    }
    fragments = ["PassWord", "api_key'", "ſecret", "toKen=", " : ", '="', " ", "😀"]
    fragments += ["AKIA", "0123456789ab", "A1B2C3", "1234567"]
    rng = random.Random(2)
    texts = [
        f"😀 token={TOKEN}",
        *("".join(rng.choices(fragments, k=60)) for _ in range(300)),
    ]
    texts += ["f" * 31, "f" * 32, *EDGE_CASE_TEXTS]
    report = queries.secret_report(
        spark, write_tables(tmp_path, [{"text": text} for text in texts])
    )
    assert report.columns == [
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
        "spans",
    ]
    rows = collect_sorted_by_id(report)
    end = len(texts[0])
    assert rows[0].spans == f"assign:2:{end},signed_token:8:{end}"
    for row, text in zip(rows, texts, strict=True):
        matches = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in patterns.items()
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        ]
        expected_spans = ",".join(
            "{}:{}:{}".format(*span)
            for span in sorted(matches, key=lambda span: span[1])
        )
        counts = [sum(span[0] == kind for span in matches) for kind in patterns]
        assert row[1:5] == (
            *counts,
            hashlib.sha256(expected_spans.encode()).hexdigest(),
        )
        assert row.spans == expected_spans or row.doc_id == 0
    assert all(any(row[column] for row in rows) for column in (1, 2, 3))
