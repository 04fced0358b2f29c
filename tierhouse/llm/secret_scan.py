"""Detect credentials in text by pattern matching and decoding.

Three patterns flag suspected secrets: a value assigned to a sensitive keyword, a cloud access key id, and a long hex
string. In addition, candidate base64 and hex strings are decoded, and are reported only if they parse as a private key
or a signed token. This finds keys that have no keyword nearby without flagging images and checksums.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tierhouse.llm.frames import annotate_documents
from tierhouse.llm.key_formats import (
    from_base64,
    is_signed_jwt,
    detect_private_key_type,
)

_SECRET_KEYWORDS = "password|passwd|secret|token|api_?key"
# Maps each kind of secret to its regex and the minimum length of the last capture group.
PATTERNS = {
    "assign": (
        re.compile(
            rf"""({_SECRET_KEYWORDS})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        8,
    ),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile("([0-9a-f]{32,})"), 32),
}

_BASE64 = "[A-Za-z0-9+/_-]"
_URL_SAFE = "[A-Za-z0-9_-]"
_LINE_BREAK = r"(?:\s|\\[rn])"
_PEM_BLOCK = re.compile(
    rf"-----BEGIN [A-Z0-9 ]+-----((?:[A-Za-z0-9+/=]|{_LINE_BREAK})++)-----END [A-Z0-9 ]+-----"
)
_JWT = re.compile(
    rf"(?<!{_URL_SAFE})(?=({_URL_SAFE}{{16,}}+\.{_URL_SAFE}++\.{_URL_SAFE}{{32,}}+))"
)
_LONG_BASE64 = re.compile(f"{_BASE64}{{40,}}+={{0,2}}")
# Matches full lines of encoded text, plus an optional suffix that may be a shorter last line or just the next word.
_WRAPPED_BASE64 = re.compile(
    rf"((?:{_LONG_BASE64.pattern}{_LINE_BREAK}++)*{_LONG_BASE64.pattern})(?:{_LINE_BREAK}++{_BASE64}+=*)?"
)
_HEX = re.compile("(?:0x)?((?:[0-9a-fA-F]{2})++)")
# Matches every text that has a finding. Arrow evaluates it much faster than Python evaluates the patterns above.
_PREFILTER_PATTERN = (
    rf"""(?i:{_SECRET_KEYWORDS})["']? *[:=]|AKIA|-----BEGIN |{_BASE64}{{32}}"""
)
_ENCODING_LAYERS = 2

Finding = tuple[str, int, int, bool]


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Add a `secrets` array with each finding's `kind`, `start`, `end` and whether decoding `confirmed` it.

    Offsets are zero-based code points, and `end` is exclusive. Findings are sorted by start; ties follow the order of
    `PATTERNS`, with confirmed findings last. Null or empty texts have no findings, and long texts are scanned in full.
    An existing `secrets` column is replaced, duplicate rows get the same result, and empty input gives empty output.
    No shuffle is required.
    """

    def scan_batch(texts: list[bytes]) -> Iterator[tuple]:
        candidate_mask = pc.match_substring_regex(
            pa.array(texts, pa.large_binary()), _PREFILTER_PATTERN
        ).to_pylist()
        for text, is_candidate in zip(texts, candidate_mask):
            yield (find_secrets(text.decode(errors="replace")) if is_candidate else [],)

    return annotate_documents(
        docs,
        "secrets array<struct<kind: string, start: long, end: long, confirmed: boolean>>",
        scan_batch,
    )


def find_secrets(text: str) -> list[Finding]:
    suspected = [
        (kind, *match.span(), False)
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[pattern.groups]) >= min_length
    ]
    confirmed, max_end = [], 0
    for kind, start, end in sorted(
        _find_confirmed_secrets(text, _ENCODING_LAYERS),
        key=lambda finding: (finding[1], -finding[2]),
    ):
        if end > max_end:
            confirmed.append((kind, start, end, True))
            max_end = end
    return sorted(suspected + confirmed, key=lambda finding: finding[1])


def _find_confirmed_secrets(
    text: str, max_depth: int
) -> Iterator[tuple[str, int, int]]:
    """Yield the kind and span of each signed token and private key, decoding up to `max_depth` nested encodings."""
    for match in _JWT.finditer(text):
        if is_signed_jwt(match[1]):
            yield "signed_token", *match.span(1)
    if not max_depth:
        return
    for match in _PEM_BLOCK.finditer(text):
        if kind := _detect_encoded_secret_type(match[1], max_depth):
            yield kind, *match.span()
    for match in _WRAPPED_BASE64.finditer(text):
        # Prefer the narrowest span: try each line alone, then the full lines together, then those plus the suffix.
        line_spans = tuple(
            line.span() for line in _LONG_BASE64.finditer(text, *match.span(1))
        )
        for spans in dict.fromkeys([line_spans, (match.span(1),), (match.span(),)]):
            findings = [
                (kind, start, end)
                for start, end in spans
                if (kind := _detect_encoded_secret_type(text[start:end], max_depth))
            ]
            if findings:
                yield from findings
                break


def _detect_encoded_secret_type(encoded: str, max_depth: int) -> str | None:
    encoded = re.sub(_LINE_BREAK, "", encoded)
    hex_match = _HEX.fullmatch(encoded)
    decoded = bytes.fromhex(hex_match[1]) if hex_match else from_base64(encoded)
    nested_findings = (
        _find_confirmed_secrets(decoded.decode(), max_depth - 1)
        if decoded.isascii()
        else ()
    )
    return detect_private_key_type(decoded) or next(
        (kind for kind, _, _ in nested_findings), None
    )
